"""Shared pytest fixtures for the Spark session and test datasets."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from tagtable import sizing
from tagtable.jobs.writes import insert_rows
from tagtable.schema import DEVICE_TAGS
from tagtable.scratch import CHECKPOINT_DIR, materialize
from tagtable.session import build_session, session_settings
from tagtable.store import KeyedTable
from tests.awkward import write_edge_case_dataset
from tests.helpers import DEVICES_SCHEMA, get_physical_plan, write_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large, fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("tagtable-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder that holds the sample datasets")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(datasets):
    return f"{datasets}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(datasets):
    return f"{datasets}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture
def at_scale(spark):
    """Force large-scale code paths: disable small-input optimizations and treat keys with a dozen rows as hot."""
    settings = {
        sizing.SMALL_INPUT_BYTES: -1,
        sizing.ROWS_PER_BLOCK: 3,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def steps(spark, tmp_path):
    """Set a per-test checkpoint directory and yield a function that lists the checkpoints in it."""
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    ):
        with session_settings(spark, {CHECKPOINT_DIR: tmp_path}):
            yield lambda: set(tmp_path.glob("tagtable/step-*"))


@pytest.fixture
def device_table(spark, tmp_path):
    """Create a small device table on disk."""
    rows = [
        ("AA-01", ["a", "b"], 1),
        ("Cc03", ["x"], 0),
        ("bb02", ["b", "c"], 0),
        ("dd04", ["k"], 1),
    ]
    source_path = write_rows(tmp_path / "stored.parquet", DEVICES_SCHEMA, rows)
    return KeyedTable.adopt(spark, str(tmp_path / "devices"), DEVICE_TAGS, source_path)


@pytest.fixture
def large_table(spark, tmp_path, at_scale):
    """Create a device table whose size requires more buckets than there are cores or shuffle partitions."""
    devices_df = materialize(
        spark.range(4000).selectExpr(
            "'dev' || id AS did", "array(md5(string(id))) AS tag", "1 AS os"
        )
    )
    n_buckets = 4 * spark.sparkContext.defaultParallelism + 5
    with session_settings(
        spark, {sizing.BYTES_PER_TASK: sizing.get_input_bytes(devices_df) // n_buckets}
    ):
        table = KeyedTable.create(spark, str(tmp_path / "large"), DEVICE_TAGS)
        insert_rows(table, devices_df, strict=True)
        yield table


@pytest.fixture
def write_plans(monkeypatch):
    """Capture the physical plans of DataFrames written after this fixture is set up."""
    plans = []

    def with_plan_capture(write_method):
        def capture_and_write(writer, *args, **options):
            plans.append(get_physical_plan(writer._df))
            return write_method(writer, *args, **options)

        return capture_and_write

    for name in ("parquet", "saveAsTable", "text"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return plans
