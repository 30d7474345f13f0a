"""Access the shop's raw tables, stored in one directory as `<name>.parquet` files or directories."""

from pyspark.sql import DataFrame, SparkSession


def dataset_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, name))


def register_table(
    spark: SparkSession, data_dir: str, name: str, table_name: str
) -> str:
    """Register a raw table in the catalog as the external table `table_name`, without copying it."""
    spark.catalog.createTable(
        table_name, path=dataset_path(data_dir, name), source="parquet"
    )
    return table_name


def max_files_per_trigger_option(batch_size: int | None) -> dict[str, str]:
    """Return the file source option that limits files per micro-batch, if `batch_size` is set."""
    return {"maxFilesPerTrigger": str(batch_size)} if batch_size else {}


def follow(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_size: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream a raw table's existing and new files, at most `batch_size` per micro-batch.

    `options` are passed to Spark's file source, for example `maxBytesPerTrigger`.
    """
    # The file source requires a directory or a glob; using a glob also supports single-file tables.
    glob_pattern = dataset_path(data_dir, f"{{{name}}}")
    schema = load(spark, data_dir, name).schema
    return (
        spark.readStream.schema(schema)
        .options(**max_files_per_trigger_option(batch_size), **options)
        .parquet(glob_pattern)
    )
