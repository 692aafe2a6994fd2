import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.master("local[8]")
        .appName("aerolayer-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "100000")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


def _drop_tables(spark):
    for db in ("silver", "staging", "gold", "quarantine"):
        spark.sql(f"DROP NAMESPACE IF EXISTS {db} CASCADE")


@pytest.fixture()
def workspace_session(spark):
    """The session with a fresh shared folder, so each test starts from empty tables and leaves none behind."""
    name = os.path.basename(tempfile.mkdtemp(prefix="ws-", dir="/tmp"))
    spark.conf.set("spark.aerolayer.workspace", name)
    _drop_tables(spark)
    yield spark
    _drop_tables(spark)
    spark.conf.unset("spark.aerolayer.workspace")
