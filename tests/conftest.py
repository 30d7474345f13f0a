import pytest

from coursetally.operators.skew import HOT_KEY_ROWS_SETTING
from coursetally.session import build_session
from coursetally.sources.workspace import Workspace
from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import get_data_folder

# Tests run thousands of tiny plans and write as many tiny files, so start-up overhead dominates the runtime.
FAST_JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=VFORK"
SMALL_FILE_CONFIG = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving, to expose unintended time zone conversions."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "2m",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir / 'derby.log'} {FAST_JVM_OPTIONS}",
            **SMALL_FILE_CONFIG,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def space(spark):
    return Workspace.create(spark)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def spread_out(configure):
    """Simulate large data: disable partition coalescing and auto broadcast, and lower the hot key threshold."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            HOT_KEY_ROWS_SETTING: "20",
        }
    )


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request):
    """Return a folder of raw tables: realistic samples, edge cases run on many partitions, or empty tables."""
    if request.param == "sample":
        return get_data_folder("sf0.001")
    if request.param == "awkward":
        request.getfixturevalue("spread_out")
    return request.getfixturevalue(f"{request.param}_folder")
