import os

import pytest
from pyspark.sql import DataFrameWriter

from tests import awkward_fleet
from tests.support import write_tables
from tocsin.operators.skew import MAX_GROUP_ROWS_CONFIG_KEY
from tocsin.session import build_session
from tocsin.streaming.feeds import Feed
from tocsin.streaming.service import StreamingService

# Tests write thousands of tiny local files, and each accompanying checksum or marker file spawns a process.
MINIMAL_FILE_OUTPUT_CONF = {
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone far from UTC to expose time zone dependencies."""
    session = build_session(
        "tocsin-tests",
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
            **MINIMAL_FILE_OUTPUT_CONF,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session._jvm.org.apache.hadoop.fs.FileSystem.getLocal(
        session._jsc.hadoopConfiguration()
    ).setWriteChecksum(False)
    return session


@pytest.fixture(scope="session")
def tiny_data():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_data():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_fleet.generate_tables()
    )


@pytest.fixture(scope="session")
def no_data(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def max_group_rows(spark):
    """Yield a setter for the group size limit. A low limit forces ordinary groups through the skew-handling path."""
    yield lambda max_rows: spark.conf.set(MAX_GROUP_ROWS_CONFIG_KEY, str(max_rows))
    spark.conf.unset(MAX_GROUP_ROWS_CONFIG_KEY)


@pytest.fixture
def service(spark, tmp_path):
    return StreamingService(spark, f"{tmp_path}/output")


@pytest.fixture
def feed_of(spark, tmp_path):
    return lambda table: Feed(spark, f"{tmp_path}/inbox", table)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write during a test, across all threads."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans
