"""CLI tests using the example configuration."""

import shutil
from pathlib import Path

import pytest
import yaml

from loanlake.cli import main
from tests.builders import line, create_files, record, text, write_records, make_zip
from tests.support import collect_rows

EXAMPLES = Path(__file__).parent.parent / "examples"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that uses the example configuration with paths under ``tmp_path``."""
    shutil.copytree(EXAMPLES, tmp_path / "config")
    config_path = tmp_path / "config/loanlake.yaml"
    config = yaml.safe_load(config_path.read_text().replace(" /data/", f" {tmp_path}/"))
    del config["spark"]
    alder, *other_sources = config["data_sources"]
    del alder["sign_in"]
    alder["portal"]["base_url"] = f"file://{tmp_path}/portal"
    for source in other_sources:
        source["table"] = {
            "format": "parquet",
            "options": {"path": f"{tmp_path}/table"},
        }
    config_path.write_text(yaml.safe_dump(config))
    return lambda command, source, *args: main(
        [command, "--config", str(config_path), "--source", source, *args]
    )


def test_fetch_loads_linked_archives_idempotently(spark, tmp_path, run, capsys):
    archive = make_zip(("in.zip", make_zip(("a.txt", text(line("A", "202001"))))))
    page = b'<a href="my data_time.zip">'
    create_files(tmp_path, {"portal/Data/my data_time.zip": archive, "page.html": page})
    for _ in range(2):
        run("fetch", "alder", f"{tmp_path}/page.html")
    assert spark.read.parquet(f"{tmp_path}/warehouse/alder").count() == 1
    assert "skipped" in capsys.readouterr().out


def test_ingest_then_backfill(spark, tmp_path, run, capsys):
    quarterly_file = ("perf_data_time_2001Q3.txt", text(line("A", "202001")))
    run(
        "ingest",
        "alder",
        create_files(
            tmp_path / "zips", {"a.zip": make_zip(quarterly_file), "b.zip": b""}
        ),
    )
    assert "the download is empty" in capsys.readouterr().out
    run("backfill", "alder")
    output_df = spark.read.parquet(f"{tmp_path}/quarters/alder/year=2001/quarter=3")
    assert collect_rows(output_df.select("reporting_year")) == [(2020,)]


def test_archive_is_reprocessed_only_on_refresh(spark, tmp_path, run):
    members = [(f"{name}.txt", text(line(name, "202001"))) for name in "ab"]
    for n_published, options, n_loaded in [
        (1, [], 1),
        (2, [], 1),
        (2, ["--refresh"], 2),
    ]:
        archive_dir = create_files(
            tmp_path / "zips", {"year.zip": make_zip(*members[:n_published])}
        )
        run("ingest", "alder", archive_dir, *options)
        assert spark.read.parquet(f"{tmp_path}/warehouse/alder").count() == n_loaded


def test_load_then_report(spark, tmp_path, run):
    feed = text(line("A", "202001", upb=5), line("A", "202002", code="01"))
    run("load", "alder", create_files(tmp_path / "in", {"a.txt": feed}))
    run(
        "report",
        "alder",
        f"{tmp_path}/out",
        "--only",
        "loan_lifetime_summary",
        "vintage_curves",
    )
    loans_df = spark.read.parquet(f"{tmp_path}/out/loan_lifetime_summary")
    assert collect_rows(loans_df.select("file_name", "first_upb", "outcome")) == [
        ("a", 5.0, "prepaid")
    ]
    assert spark.read.parquet(f"{tmp_path}/out/vintage_curves").count() == 2


def test_load_reads_layout_and_rules_from_config_files(spark, tmp_path, run):
    run(
        "load",
        "birch",
        create_files(tmp_path / "in", {"p.txt": b"007;x;07/2023;150;1;31;\n"}),
    )
    output_df = spark.read.parquet(f"{tmp_path}/table")
    actual_df = output_df.select(
        "dataset", "pool_number", "balance", "is_delinquent", "reporting_month"
    )
    assert collect_rows(actual_df) == [("p", "007", 1.5, True, 7)]


def test_load_preserves_parquet_source_columns(spark, tmp_path, run):
    run("load", "cedar", write_records(tmp_path / "in", [record(4, "A", "202001")]))
    output_df = spark.read.parquet(f"{tmp_path}/datasets/cedar")
    assert collect_rows(
        output_df.select("dataset", "record_id", "reporting_month")
    ) == [("in", 4, 1)]


@pytest.mark.parametrize(
    "source, message",
    [("oak", "alder, birch, cedar"), ("birch", "date_range"), ("alder", "No rows")],
)
def test_user_errors_exit_with_message(run, capsys, source, message):
    with pytest.raises(SystemExit):
        run("backfill", source)
    assert message in capsys.readouterr().err


@pytest.mark.parametrize("content", [None, b"a: [", b"a: 1"])
def test_rejects_missing_or_invalid_config(tmp_path, content):
    create_files(tmp_path, {"c.yaml": content} if content else {})
    with pytest.raises(SystemExit):
        main(["backfill", "--config", f"{tmp_path}/c.yaml", "--source", "alder"])


def test_named_queries_can_be_listed_and_run(spark, data_dir, tmp_path, capsys):
    main(["list"])
    assert "quarter_coverage: Check" in capsys.readouterr().out
    main(["query", "quarter_coverage", data_dir, "--output", f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == 100
