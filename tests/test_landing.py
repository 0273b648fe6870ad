"""Tests for link parsing, archive extraction, downloads and the landing zone on synthetic data."""

import io
import urllib.error
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from loanlake.operators import archives as unpacking
from loanlake.operators.archives import MemberReader, UnpackLimits, expand_archives
from loanlake.operators.links import (
    Portal,
    filter_download_links,
    extract_links,
    detect_link_changes,
)
from loanlake.plans.acquire import acquire, land_archives
from loanlake.quality.deliveries import audit_landing_zone
from loanlake.sinks.landing import LandingZone
from loanlake.sinks.raw_files import AtomicFileWriter, write_files
from loanlake.sources.downloads import list_archive_files, download
from loanlake.sources.web import Fetcher
from tests.builders import archives, read_files, make_df, create_files, make_zip
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    collect_rows,
    session_settings,
)

PORTAL = Portal("s", "https://loans.example", marker="m")


def make_nested_zip(depth):
    content = make_zip(("deep.txt", b"x"))
    for _ in range(depth - 1):
        content = make_zip(("inner.zip", content))
    return content


def test_extracts_links_only_from_anchor_tags(spark):
    html = """
        <A HREF='One'>1</A><a class=x href=two>unclosed <a href=" a&amp;b&#233; "><a name=none>
        <!-- <a href="comment"> --><script>'<a href="script">'</script> &lt;a href="escaped"&gt;
        <link href="style"><a data-href="other"><a href=""><a href><a title="a>b" href=two />
    """
    links_df = extract_links(
        make_df(spark, "page_id int, html string", (1, html), (2, None), (3, ""))
    )
    expected = ["One", "two", " a&bé ", "", "", "two"]
    assert collect_rows(links_df) == [
        (1, pos, href) for pos, href in enumerate(expected)
    ]


def test_unknown_markup_does_not_drop_links(spark):
    pages_df = make_df(
        spark, "html string", ("<a href=a><![foo]><a href=b><![ ]><![1]><a href=c>",)
    )
    assert collect_rows(extract_links(pages_df)) == list(enumerate("abc"))


def test_download_urls_are_concatenated_without_normalization(spark):
    html = '<a href="M"></a><a href="x">m</a><a href="../a/get?m=1">'
    links_df = filter_download_links(make_df(spark, "html string", (html,)), PORTAL)
    assert collect_rows(links_df) == [
        (2, "https://loans.example/Data/../a/get?m=1", "s/raw/get?m=1")
    ]


def test_reappearing_link_is_reported_as_added(spark):
    fetched_at = datetime(2024, 1, 1)
    crawls = ["<a href=m><a href=m>", None, "<a href=m>", "no links", "<a href=m>"]
    pages_df = make_df(
        spark,
        "page_id bigint, html string, page_url string, fetched_at timestamp_ntz",
        *((page_id, html, "page", fetched_at) for page_id, html in enumerate(crawls)),
    )
    changes_df = detect_link_changes(pages_df, PORTAL).select("page_id", "change")
    assert_same_rows(
        collect_rows(changes_df), [(0, "added"), (3, "removed"), (4, "added")]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.recursive(st.binary(max_size=8), st.lists, max_leaves=12)))
def test_nested_archives_are_extracted_depth_first(tree):
    leaves = []

    def build_member(node):
        if isinstance(node, bytes):
            leaves.append(node)
            return "same.txt", node
        return "same.zip", make_zip(*map(build_member, node))

    reader = MemberReader(build_member(tree)[1], UnpackLimits(max_depth=100))
    assert [content.read() for _, content in reader] == leaves


def test_extraction_preserves_innermost_member_names_and_content(spark):
    inner_zip = make_zip(("dir/", b""), ("dir/b.txt", b"b\r\n"), ("a.txt", b""))
    outer_zip = make_zip(
        ("a.txt", b"a"), ("sets/in.zip", inner_zip), ("OLD.ZIP", inner_zip)
    )
    members_df = expand_archives(
        archives(spark, outer_zip, make_zip(), make_nested_zip(8)), with_content=True
    )
    expected = [
        (1, 0, "a.txt", b"a"),
        (1, 1, "dir/b.txt", b"b\r\n"),
        (1, 2, "a.txt", b""),
    ]
    expected += [(1, 3, "OLD.ZIP", inner_zip), (3, 0, "deep.txt", b"x")]
    assert_same_rows(
        collect_rows(members_df.select("archive_id", "pos", "member", "content")),
        expected,
    )


def test_invalid_archive_yields_one_error_row_with_reason(spark):
    valid_member = ("good.txt", b"payload")
    invalid_archives = [
        None,
        b"",
        b"<html>error page</html>",
        make_zip(valid_member)[:-9],
        make_zip(valid_member).replace(b"payload", b"pAyload"),
        make_zip(valid_member, ("bad.zip", b"junk")),
        make_zip(valid_member, ("a/../b.txt", b"")),
        make_zip(valid_member, ("/abs.txt", b"")),
        make_zip(valid_member, ("../dir/", b"")),
        make_nested_zip(9),
    ]
    rows = expand_archives(
        archives(spark, *invalid_archives), with_content=True
    ).collect()
    assert sorted(row.archive_id for row in rows) == list(
        range(1, len(invalid_archives) + 1)
    )
    assert all(
        row.failed and row.reason and (row.pos, row.member) == (-1, None)
        for row in rows
    )


@pytest.mark.parametrize("in_files", [False, True])
def test_size_limit_applies_to_entire_archive(spark, tmp_path, in_files):
    contents = [
        make_zip(*((f"f{i}", bytes(40)) for i in range(n_files))) for n_files in (5, 6)
    ]
    contents += [make_nested_zip(3), make_zip()]
    downloads_df = archives(spark, *contents)
    if in_files:
        downloads_df = list_archive_files(
            spark, create_files(tmp_path, dict(zip("abc", contents)))
        )
    members_df = expand_archives(
        downloads_df, limits=UnpackLimits(max_bytes=200, part_bytes=50)
    )
    expected = [(pos, 40, False) for pos in range(5)] + [(-1, None, True)] * 2
    assert_same_rows(
        collect_rows(members_df.select("pos", "n_bytes", "failed")), expected
    )


def test_extracts_nested_zip_above_in_memory_threshold(monkeypatch):
    monkeypatch.setattr(unpacking, "_INNER_ZIP_IN_MEMORY", 0)
    actual = [
        (name, content.read())
        for name, content in MemberReader(make_nested_zip(4), UnpackLimits())
    ]
    assert actual == [("deep.txt", b"x")]


@pytest.mark.parametrize("in_files", [False, True])
def test_single_byte_corruption_does_not_fail_job(spark, tmp_path, in_files):
    valid_zip = make_zip(("a.txt", b"abc"), ("b.zip", make_zip(("c.txt", b"def"))))
    corrupt_zips = [
        valid_zip[:offset] + b"\xff" + valid_zip[offset + 1 :]
        for offset in range(len(valid_zip))
    ]
    if in_files:
        archive_dir = create_files(
            tmp_path, {f"{i}.zip": content for i, content in enumerate(corrupt_zips)}
        )
        members_df = expand_archives(list_archive_files(spark, archive_dir))
    else:
        members_df = expand_archives(archives(spark, *corrupt_zips))
    assert members_df.filter("failed").count() > len(valid_zip) / 2


@pytest.mark.parametrize("part_bytes", [7, 100])
def test_split_extraction_matches_unsplit_extraction(spark, tmp_path, part_bytes):
    inner_zip = make_zip(("twice", b"first"), ("inner", b"i"))
    entries = [
        ("in.zip", inner_zip),
        ("dir/", b""),
        ("empty", b""),
        ("twice", b"second"),
    ]
    entries += [(f"file {i}", bytes([i]) * 40) for i in range(6)]
    contents = [
        make_zip(*entries),
        make_zip(("lost", b"x" * 200), ("a.zip", b"x" * 200), ("/b", b"")),
    ]
    files_df = list_archive_files(
        spark, create_files(tmp_path / "in", dict(zip("ab", contents)))
    )
    limits = UnpackLimits(part_bytes=part_bytes)
    compare_cols = ["pos", "member", "md5", "reason"]

    split_df = expand_archives(files_df, limits=limits)
    assert split_df.select("part").distinct().count() > 2
    unsplit_df = expand_archives(archives(spark, *contents))
    assert_same_rows(
        collect_rows(split_df.select(compare_cols)),
        collect_rows(unsplit_df.select(compare_cols)),
    )

    land_archives(files_df, LandingZone(spark, f"{tmp_path}/zone", limits), "s")
    expected = dict(entries[2:]) | {"twice": b"first", "inner": b"i"}
    assert read_files(tmp_path / "zone/s/raw") == expected


@pytest.mark.parametrize("overwrite", [False, True])
def test_landing_keeps_first_duplicate_member_and_skips_failed_archives(
    spark, tmp_path, overwrite
):
    zone = LandingZone(spark, create_files(tmp_path, {"s/raw/old.txt": b"cut"}))
    downloads_df = archives(
        spark,
        make_zip(("lost.txt", b"x"), ("a.txt", b"0"), ("bad.zip", b"")),
        make_zip(
            ("a.txt", b"1"), ("a.txt", b"2"), ("old.txt", b"whole"), ("d e/_f.gz", b"")
        ),
        make_zip(("a.txt", b"3")),
    )
    manifest_df = land_archives(downloads_df, zone, "s", overwrite)
    expected_content = b"whole" if overwrite else b"cut"
    assert read_files(tmp_path) == {
        "s/raw/a.txt": b"1",
        "s/raw/old.txt": expected_content,
        "s/raw/d e/_f.gz": b"",
    }
    outcomes = collect_rows(manifest_df.select("archive_id", "status", "n_members"))
    assert_same_rows(
        outcomes, [(1, "failed", 0), (2, "new", 3), (2, "new", 1), (2, "existing", 1)]
    )


@pytest.mark.parametrize("overwrite", [False, True])
def test_rejects_invalid_paths_without_blocking_valid_files(spark, tmp_path, overwrite):
    existing_files = {"s/raw/file": b"old", "s/raw/folder/f": b"old"}
    zone = LandingZone(spark, create_files(tmp_path, existing_files))
    invalid_names = ["n" * 300, "a", "./x.txt", "d//e", "file/g", "folder"]
    valid_names = ["a/b.txt", "x.txt"]
    downloads_df = archives(
        spark,
        make_zip(*((name, name.encode()) for name in invalid_names + valid_names)),
    )
    for status in ("new", "existing"):
        manifest_df = land_archives(downloads_df, zone, "s", overwrite)
        expected = [(f"s/raw/{name}", "refused", True) for name in invalid_names]
        expected += [(f"s/raw/{name}", status, False) for name in valid_names]
        actual_df = manifest_df.selectExpr(
            "landing_path", "status", "reason IS NOT NULL"
        )
        assert_same_rows(collect_rows(actual_df), expected)
        assert read_files(tmp_path) == existing_files | {
            f"s/raw/{name}": name.encode() for name in valid_names
        }


def test_archive_joins_use_location_and_exclude_binary_columns(
    spark, tmp_path, monkeypatch
):
    joined_cols = set()
    original_join = type(spark.range(0)).join

    def join_spy(left, right, *args):
        joined_cols.update(left.columns, right.columns)
        return original_join(left, right, *args)

    monkeypatch.setattr(type(spark.range(0)), "join", join_spy)
    downloads_df = archives(spark, make_zip(("a", b"abc"))).selectExpr(
        "*", "'site/Data/m' AS url"
    )
    pages_df = make_df(
        spark, "html string, fetched_at timestamp_ntz", ("<a href=m>", None)
    )
    landed_df = make_df(
        spark, "landing_path string, file_bytes binary", ("s/raw/a", b"ab")
    )
    with session_settings(spark, LARGE_DATA_CONF):
        acquire(
            pages_df,
            downloads_df,
            LandingZone(spark, str(tmp_path)),
            Portal("s", "site", "m"),
        )
        assert collect_rows(
            audit_landing_zone(downloads_df, landed_df, "s").select("status")
        ) == [("truncated",)]
    assert read_files(tmp_path) == {"s/raw/a": b"abc"}
    assert "location" in joined_cols and joined_cols.isdisjoint(
        ["zip_bytes", "content", "file_bytes"]
    )


def test_landing_rerun_does_not_rewrite_files(spark, tmp_path):
    conflicting_archives = {
        "b.zip": make_zip(("x", b"b")),
        "a.zip": make_zip(("x", b"a")),
    }
    archive_dir = create_files(tmp_path / "in", conflicting_archives)
    zone = LandingZone(spark, f"{tmp_path}/zone")
    landed_path = tmp_path / "zone/s/raw/x"
    land_archives(list_archive_files(spark, archive_dir), zone, "s")
    original_mtime = landed_path.stat().st_mtime_ns
    rerun_df = land_archives(list_archive_files(spark, archive_dir), zone, "s")
    assert collect_rows(rerun_df.select("status")) == [("existing",)]
    assert (landed_path.read_bytes(), landed_path.stat().st_mtime_ns) == (
        b"a",
        original_mtime,
    )


def test_stored_size_is_null_unless_file_exists_in_landing_zone(spark, tmp_path):
    create_files(tmp_path, {"zone/s/a": b"abc", "zone/s/_empty": b"", "outside": b"x"})
    invalid_paths = [
        None,
        "",
        "s",
        "s/",
        "s/A",
        "s/a/b",
        "../outside",
        "/s/a",
        "s/\0",
        "s/" + "x" * 300,
    ]
    expected = {"s/a": 3, "s/_empty": 0, **dict.fromkeys(invalid_paths)}
    size_col = LandingZone(spark, f"{tmp_path}/zone").stored_size("path")
    paths_df = make_df(spark, "path string", *zip(expected))
    assert dict(collect_rows(paths_df.select("path", size_col))) == expected


class BrokenStream(io.BytesIO):
    def read(self, size=-1):
        if self.tell():
            raise ConnectionResetError
        return super().read(1)


def test_interrupted_write_leaves_no_files(spark, tmp_path):
    with pytest.raises(ConnectionResetError), AtomicFileWriter(
        spark, str(tmp_path), True
    ) as writer:
        writer.put("a.txt", BrokenStream(b"abc"))
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("path", ["../out.txt", "a/../../out.txt"])
def test_write_files_rejects_path_traversal(spark, tmp_path, path):
    with pytest.raises(PythonException, match="does not lie inside"):
        write_files(
            make_df(spark, "path string, content binary", (path, b"")),
            f"{tmp_path}/zone",
        )
    assert not read_files(tmp_path)


def test_audit_distinguishes_truncated_from_modified_files(spark):
    stored_files = {
        "same": b"abc",
        "truncated": b"ab",
        "truncated 0": b"",
        "orphan": b"",
    }
    stored_files |= {
        "different": b"abd",
        "different short": b"x",
        "different long": b"abcd",
    }
    members = [
        (name, b"abc") for name in [*stored_files, "not_landed"] if name != "orphan"
    ]
    landed_rows = [
        (f"s/raw/{name}", content) for name, content in stored_files.items()
    ] + [("s/tmp/x", b"")]
    audit_df = audit_landing_zone(
        archives(spark, make_zip(*members)),
        make_df(spark, "landing_path string, file_bytes binary", *landed_rows),
        "s",
    )
    expected = [
        (f"s/raw/{name}", name.split()[0]) for name in [*stored_files, "not_landed"]
    ]
    assert_same_rows(collect_rows(audit_df.select("landing_path", "status")), expected)


@dataclass(frozen=True)
class FakePortal(Fetcher):
    """Fetcher that returns stub responses offline and logs each attempt to a file named by URL."""

    notes: str = ""

    def open(self, url):
        log_path = Path(self.notes, url)
        prior_attempts = log_path.read_text() if log_path.exists() else ""
        log_path.write_text(prior_attempts + "x")
        if url == "refused":
            raise urllib.error.HTTPError(url, 404, "not found", None, None)
        if url == "flaky" and not prior_attempts:
            return BrokenStream(b"content")
        response = io.BytesIO(b"content")
        response.length = 5 if url == "cut" else 0
        return response


def test_download_retries_transient_errors_and_skips_existing_files(
    spark, tmp_path, sent_by_value
):
    (log_dir := tmp_path / "notes").mkdir()
    portal = FakePortal(
        attempts=3, first_pause_seconds=0, connections=2, notes=str(log_dir)
    )
    urls_df = make_df(
        spark, "url string", *zip(["good", "good", "flaky", "refused", "cut"])
    )
    results_by_url = {
        row.url: row for row in download(urls_df, f"{tmp_path}/zips", portal).collect()
    }
    assert {url for url, row in results_by_url.items() if row.error} == {
        "refused",
        "cut",
    }
    assert Path(results_by_url["flaky"].location).read_bytes() == b"content"
    assert list(read_files(tmp_path / "zips").values()) == [b"content"] * 2

    download(urls_df.filter("url = 'good'"), f"{tmp_path}/zips", portal)
    assert read_files(log_dir) == {
        "good": b"x",
        "flaky": b"xx",
        "refused": b"x",
        "cut": b"xxx",
    }
