"""Tests for source profiles and readers."""

import gzip
import hashlib
import json
import re
from dataclasses import replace
from datetime import date
from itertools import product

import pytest

from loanlake.layout import FEED_SCHEMA, LOAN_ID
from loanlake.operators import queries as operator_queries
from loanlake.plans.all_sources import load_all_sources
from loanlake.profiles import (
    ProfileError,
    UnknownSource,
    find_profile,
    parse_schema,
    read_schema,
)
from loanlake.sinks.parquet import write_partitioned
from loanlake.sinks.warehouse import CatalogTable
from loanlake.sources import feeds
from loanlake.sources.delimited import parse_lines, read_delimited, read_inferred
from loanlake.sources.files import find_files, fingerprint_files, list_files, read_lines
from loanlake.sources.parquet import read_month_range
from loanlake.sources.quarters import read_quarter_range
from tests.builders import (
    PROFILE,
    make_curated_df,
    make_df,
    line,
    create_files,
    record,
    text,
)
from tests.support import assert_same_rows, collect_rows

PROFILES_SCHEMA = (
    "profile_id bigint, source_name string, options_doc string, schema_doc string, "
    "mapping_doc string"
)
SCHEMA = '{"s": {"type": "string"}, "i": {"type": "integer"}, "d": {"type": "double"}}'
YEAR_RANGE = {"start": 1999, "end": 2000}
QUARTERLY_PROFILE = replace(
    PROFILE, input_pattern="p+f {year}Q{quarter}.txt", date_range=YEAR_RANGE
)

# Synthetic malformed lines, mapped to their expected parsed rows.
LINE_PARSING_CASES = {
    "007 |+1| 2.5 ": ("007 ", 1, 2.5),
    "short": ("short", None, None),
    "long|1|2|3|4": ("long", 1, 2.0),
    '"a|b"|"1"|1e2': ("a|b", 1, 100.0),
    "é| 1|1,250.00": ("é", None, None),
    "#x|1.5|3": ("#x", None, 3.0),
    "|3000000000|": (None, None, None),
    '""|2|': (None, 2, None),
    "s|i|d": ("s", None, None),
    "suffix|12L|12d": ("suffix", None, None),
    "float|١٢|7F": ("float", None, None),
    "hex|0x1|0x1p3": ("hex", None, None),
    "\t": ("\t", None, None),
}


def test_read_delimited_and_parse_lines_return_same_rows(spark, tmp_path):
    lines = [*LINE_PARSING_CASES, "", "   "]
    schema = parse_schema(SCHEMA)
    input_dir = create_files(tmp_path, {"feed.txt": "\r\n".join(lines).encode()})
    assert_same_rows(
        collect_rows(read_delimited(spark, input_dir, schema)),
        LINE_PARSING_CASES.values(),
    )
    lines_df = make_df(spark, "line_text string", *zip(lines))
    assert_same_rows(
        collect_rows(parse_lines(lines_df, schema)), LINE_PARSING_CASES.values()
    )


def test_only_standard_numeric_formats_are_parsed(spark):
    tokens = [
        "",
        " ",
        "\t",
        "-",
        "+",
        "1",
        ".",
        "e2",
        "d",
        "F",
        "0x1",
        "p3",
        "NaN",
        "_",
    ]
    raw_values = {"".join(parts) for parts in product(tokens, repeat=3)}
    int_pattern = r"[+-]?\d+"
    double_pattern = r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *"
    lines_df = make_df(
        spark, "line_text string", *((f"<{raw}|{raw}|{raw}",) for raw in raw_values)
    )
    for label, integer, double in collect_rows(
        parse_lines(lines_df, parse_schema(SCHEMA))
    ):
        raw = label[1:]
        assert integer == (int(raw) if re.fullmatch(int_pattern, raw) else None), repr(
            raw
        )
        assert double == (
            float(raw) if re.fullmatch(double_pattern, raw) else None
        ), repr(raw)


def test_schema_is_inferred_across_all_files(spark, tmp_path):
    files = {
        "a.csv": b'n,s\r\n1,"x, ""y"""\r\n\r\n',
        "b.csv": b"n,s\n,NA\n2.5,",
        "c.csv": b"n,s\n",
    }
    df = read_inferred(spark, create_files(tmp_path, files))
    assert_same_rows(collect_rows(df), [(1.0, 'x, "y"'), (None, "NA"), (2.5, None)])


def test_unknown_type_names_default_to_string():
    type_names = ["integer", "double", "string", "long", "date", "Double", ["integer"]]
    document = {
        f"c{9 - i}": {"type": name, "nullable": False}
        for i, name in enumerate(type_names)
    }
    schema = parse_schema(json.dumps(document))
    assert schema.names == list(document) and all(field.nullable for field in schema)
    assert [field.dataType.typeName() for field in schema] == ["integer", "double"] + [
        "string"
    ] * 5


@pytest.mark.parametrize(
    "document", ['{"a": {"ty', "[]", '{"a": {"kind": "string"}}', '{"a": 1}']
)
def test_invalid_schemas_are_rejected(document):
    with pytest.raises(ProfileError):
        parse_schema(document)


def test_missing_schema_file_raises(tmp_path):
    with pytest.raises(FileNotFoundError):
        read_schema(str(tmp_path / "absent.json"))


def test_find_profile_uses_lowest_id_and_lists_known_sources_on_error(spark):
    profiles_df = make_df(
        spark,
        PROFILES_SCHEMA,
        (5, "a", '{"separator": ","}', SCHEMA, "{}"),
        (2, "a", "{}", SCHEMA, "{}"),
        (3, "b", "{}", SCHEMA, "{}"),
    )
    profile = find_profile(profiles_df, "a")
    assert (profile.file_format, profile.separator) == ("csv", "|")
    with pytest.raises(UnknownSource, match="a, b"):
        find_profile(profiles_df, "A")


def test_invalid_source_does_not_block_other_sources(spark):
    profiles_df = make_df(
        spark,
        PROFILES_SCHEMA,
        (0, "bad_schema 2", "{", "{", "{"),
        (1, "bad_schema", '{"file_format": "json"}', "{", "{"),
        (2, "unsupported_format", '{"file_format": "json"}', SCHEMA, "{"),
        (3, "bad_mapping", "{}", SCHEMA, '{"x": "nope"}'),
        (4, "bad_options", '{"separator": 3}', SCHEMA, "{}"),
        (5, "loaded", '{"date_range": 3}', SCHEMA, '{"is_prepaid": "i > 1"}'),
    )
    report_df = load_all_sources(
        profiles_df,
        lambda _: make_df(spark, "i int", (1,), (2,)),
        lambda _: CatalogTable.scratch(spark),
    )
    rows = collect_rows(report_df)
    assert len(rows) == 6
    for name, _, status, *counts in rows:
        assert status == name.split()[0]
        assert counts == ([2, 2, 0, 1, 0] if status == "loaded" else [0] * 5)


def test_all_rules_are_resolved_before_any_source_is_written(spark):
    calls = []

    def read_source(profile):
        calls.append("read")
        return make_df(spark, "i int", (1,))

    def get_target_table(profile):
        calls.append("write")
        return CatalogTable.scratch(spark)

    profiles_df = make_df(
        spark, PROFILES_SCHEMA, *((i, f"s{i}", "{}", SCHEMA, "{}") for i in range(10))
    )
    load_all_sources(profiles_df, read_source, get_target_table)
    assert calls == ["read"] * 10 + ["write"] * 10
    assert (
        load_all_sources(profiles_df.limit(0), read_source, get_target_table).collect()
        == []
    )


def test_quarter_range_reads_only_matching_names(spark, tmp_path):
    names = "1998Q4.txt 1999Q1.txt 2000Q4.txt/part-0 2000Q5.txt 2001Q1.txt 1999Q2.TXT".split()
    input_dir = create_files(
        tmp_path, {f"p+f {name}": text(line(name, "202001")) for name in names}
    )
    df = read_quarter_range(spark, QUARTERLY_PROFILE, input_dir).select(
        "year", "quarter", LOAN_ID
    )
    assert_same_rows(collect_rows(df), [(1999, 1, names[1]), (2000, 4, names[2])])


def test_quarter_range_without_files_is_empty(spark, tmp_path):
    df = read_quarter_range(spark, QUARTERLY_PROFILE, str(tmp_path))
    assert (
        df.columns == [*FEED_SCHEMA.names, "file_path", "year", "quarter"]
        and df.isEmpty()
    )


def test_month_range_prunes_out_of_range_partitions(spark, tmp_path):
    months = ["201912", "202001", "202002", None]
    write_partitioned(
        make_curated_df(spark, *(record(1, "A", month) for month in months)),
        str(tmp_path),
    )
    for file in tmp_path.glob("reporting_year=2020/reporting_month=2/*.parquet"):
        file.write_bytes(b"made-up damage, which a read of this folder would trip over")
    df = read_month_range(spark, str(tmp_path), date(2019, 12, 1), date(2020, 1, 1))
    actual = collect_rows(df.select("reporting_year", "reporting_month", LOAN_ID))
    assert_same_rows(actual, [(2019, 12, "A"), (2020, 1, "A")])


def test_reading_many_deliveries_prunes_partitions_without_a_join(
    spark, tmp_path, capsys
):
    part_files = {f"file_id={i}/part": text(line(f"L{i}", "202001")) for i in (1, 3)}
    part_files["file_id=2/part.gz"] = (
        b"made-up damage, which a read of this folder would trip over"
    )
    files_df = spark.range(1, 30_000, 2).toDF("file_id")
    df = feeds.Deliveries(files_df, create_files(tmp_path, part_files)).read(PROFILE)
    assert_same_rows(
        collect_rows(df.select("file_id", LOAN_ID)), [(1, "L1"), (3, "L3")]
    )
    df.explain()
    assert "Join" not in capsys.readouterr().out


def test_list_files_includes_hidden_nested_and_special_character_paths(spark, tmp_path):
    files = {"_x": b"1", ".y": b"2", "empty": b"", "a b/c?d=%20&[e]:*": b"3"}
    files |= {f"wide/{i}/deep/f": bytes([i]) for i in range(40)}
    input_dir = create_files(tmp_path, files)
    checksums_df = fingerprint_files(
        list_files(spark, f"file://{input_dir}/"), input_dir
    ).select("path", "md5")
    expected = [
        (path, hashlib.md5(content).hexdigest()) for path, content in files.items()
    ]
    assert_same_rows(collect_rows(checksums_df), expected)
    assert list_files(spark, f"{input_dir}/absent").isEmpty()


def test_find_files_prefers_literal_path_over_glob(spark, tmp_path):
    names = [
        "a[1].txt",
        "a1.txt",
        "a2.txt",
        "d/_b.txt",
        "d/_SUCCESS",
        "d/.b.crc",
        "e/c.csv",
    ]
    input_dir = create_files(tmp_path, dict.fromkeys(names, b""))
    files_df = find_files(
        spark,
        *(f"{input_dir}/{path}" for path in ("a[1].txt", "a[2].txt", "d", "*/*.csv")),
    )
    expected = ["a[1].txt", "a2.txt", "d/_b.txt", "e/c.csv"]
    assert_same_rows(
        collect_rows(files_df), [(f"{input_dir}/{name}", 0) for name in expected]
    )
    with pytest.raises(FileNotFoundError):
        find_files(spark, f"{input_dir}/absent.txt")


@pytest.mark.parametrize("split_bytes", [1, 2, 7, 1000])
def test_read_lines_preserves_lines_across_split_boundaries(
    spark, tmp_path, split_bytes
):
    files = {
        "_a": "one\r\ntwö\n\na much longer line\nx\nlast".encode(),
        "b": b"",
        "c": b"\n1\n",
    }
    input_dir = create_files(tmp_path, files | {"d.gz": gzip.compress(files["_a"])})
    files["d.gz"] = files["_a"]
    files_df = find_files(spark, input_dir).selectExpr(
        "substring_index(location, '/', -1) AS name", "*"
    )
    expected = [
        (path, line_text)
        for path, data in files.items()
        for line_text in data.decode().splitlines()
    ]
    assert_same_rows(
        collect_rows(read_lines(files_df, split_bytes)),
        [row for row in expected if row[1]],
    )


def test_both_readers_strip_byte_order_mark(spark, tmp_path):
    input_dir = create_files(tmp_path, {"a.txt": "A|1|2".encode("utf-8-sig")})
    assert collect_rows(read_delimited(spark, input_dir, parse_schema(SCHEMA))) == [
        ("A", 1, 2.0)
    ]
    assert collect_rows(read_lines(find_files(spark, input_dir), 2)) == [("A|1|2",)]


def test_event_mapping_extracts_only_scalars_from_valid_json(spark, tmp_path):
    expected = {'{"k": 7}': "7", '{"k": "a b"}': "a b", '{"k": true}': "true"}
    expected |= dict.fromkeys(
        [None, "{}", '{"k": null}', '{"k": [1]}', '{"k": {}}', '{"k": 1']
    )
    events_df = make_df(
        spark,
        "props string, ts timestamp_ntz, event_type string, value double",
        *((props, None, None, None) for props in expected),
    )
    events_df.write.parquet(f"{tmp_path}/events.parquet")
    mapped_df = operator_queries.apply_mapping(spark, str(tmp_path))
    assert dict(collect_rows(mapped_df.select("props", "k"))) == expected
