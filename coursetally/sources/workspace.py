"""Temporary storage on a file system shared by all executors."""

import tempfile
import uuid
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="coursetally-"))
    return sc.getCheckpointDir()


def require_shared_warehouse(spark: SparkSession) -> None:
    """Raise if a cluster uses Spark's default warehouse directory, which is local to the submitting machine."""
    warehouse_uri = urlsplit(spark.conf.get("spark.sql.warehouse.dir"))
    is_default = (
        warehouse_uri.scheme in ("", "file")
        and Path(unquote(warehouse_uri.path)).parent == Path.cwd()
    )
    if is_default and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.sql.warehouse.dir to a folder that all executors share."
        )


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


@dataclass(frozen=True)
class Workspace:
    """An isolated directory and database for one run, under the shared checkpoint directory."""

    root: str
    database: str

    @classmethod
    def create(cls, spark: SparkSession) -> "Workspace":
        database = f"coursetally_{uuid.uuid4().hex}"
        root = f"{get_checkpoint_dir(spark).rstrip('/')}/{database}"
        spark.sql(
            f"CREATE DATABASE {database} LOCATION :folder", {"folder": f"{root}/tables"}
        )
        return cls(root, database)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"
