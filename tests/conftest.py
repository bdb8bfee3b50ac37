import os
from pathlib import Path

import pytest

from tests.hostile_tables import generate_adversarial_tables
from tests.support import write_tables
from triloom.operators import components, hot_keys, joins
from triloom.operators.neighbours import blocked, partitioned, scans, tasks
from triloom.session import build_session, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving to expose time-zone-dependent behaviour."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("hostile"), **generate_adversarial_tables(seed=1)
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Yield the session with all size thresholds lowered so small tables exercise the large-table code paths."""
    monkeypatch.setattr(hot_keys, "ROWS_PER_TASK", 40)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(components, "FINISH_EDGES", 10)
    monkeypatch.setattr(scans, "FEW_ROWS", 3)
    monkeypatch.setattr(tasks, "SCAN_BLOCK_BYTES", 1)
    monkeypatch.setattr(blocked, "BLOCK_ROWS", 70)
    monkeypatch.setattr(partitioned, "CELL_VALUES", 100)
    monkeypatch.setattr(partitioned, "SAMPLE_PER_CELL", 4)
    monkeypatch.setattr(partitioned, "TRUNK_DEPTH", 2)
    monkeypatch.setattr(partitioned, "SMALLEST_SHARD", 10)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        "spark.sql.files.maxPartitionBytes": "4096",
    }
    with session_settings(spark, settings):
        yield spark
