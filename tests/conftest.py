import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from loanlake import sizing, workspace
from loanlake.session import apply_defaults
from tests.builders import make_dirty_records, write_records


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = (
        # Allow one retry per task, since a cluster would also retry failed tasks.
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(scratch_dir / "warehouse"))
        # Use a time zone with DST to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(scratch_dir / "checkpoints"))
    return apply_defaults(session)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_capture(tmp_path_factory, data_dir):
    capture_dir = tmp_path_factory.mktemp("rough")
    profiles_file = "source_profiles.parquet"
    pq.write_table(
        pq.read_table(f"{data_dir}/{profiles_file}"), capture_dir / profiles_file
    )
    return write_records(capture_dir, make_dirty_records(seed=1))


@pytest.fixture(params=["data_dir", "rough_capture"])
def any_capture(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def sent_by_value(request):
    """Pickle the test module's classes by value, since workers may be unable to import it."""
    cloudpickle.register_pickle_by_value(request.module)
    yield
    cloudpickle.unregister_pickle_by_value(request.module)


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written to scratch storage during the test."""
    plans, original_store = [], workspace._stored

    def store_spy(df, location):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store(df, location)

    monkeypatch.setattr(workspace, "_stored", store_spy)
    return plans


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Reduce the task size to 100 rows so that a few thousand rows simulate a large table."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(sizing, "SHUFFLE_BYTES_PER_TASK", 1024)
