import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="histdim-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("histdim-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sf01(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture()
def workdir(spark):
    from histdim.session import scratch_dir

    return scratch_dir(spark, "test")


@pytest.fixture()
def small_segments(monkeypatch):
    """Force many range segments so that values are carried across segment borders."""
    import histdim.operators.ordered as ordered

    monkeypatch.setattr(ordered, "ROWS_PER_SEGMENT", 23)
    monkeypatch.setattr(ordered, "CELL_BITS", 3)
    monkeypatch.setattr(ordered, "GROUP_BITS", 2)
