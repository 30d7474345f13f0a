"""Create, read and replace tables in the Spark catalog or a JDBC database."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import takewhile
from typing import Protocol
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

_PARTITIONED_BY_PROPERTY = "coursetally.partitioned_by"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FOLDER_SUFFIXES = ("-a", "-b")


def build_column_ddl(schema: StructType, text_limits: Mapping[str, int]) -> str:
    """Build the column list for CREATE TABLE, using VARCHAR for the columns in `text_limits`."""
    column_types = {column.name: column.dataType.simpleString() for column in schema}
    column_types.update(
        {name: f"VARCHAR({limit})" for name, limit in text_limits.items()}
    )
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in column_types.items())


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    text_limits: Mapping[str, int] | None = None,
) -> None:
    """Create an empty Parquet table if it does not exist.

    Partitioned tables use dynamic partition overwrite, which replaces only the partitions written.
    """
    column_ddl = build_column_ddl(schema, text_limits or {})
    statement = (
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({column_ddl}) USING parquet"
    )
    if partition_by:
        statement += f"""
            OPTIONS (partitionOverwriteMode = 'dynamic')
            PARTITIONED BY ({", ".join(partition_by)})
            TBLPROPERTIES ({_sql_literal(_PARTITIONED_BY_PROPERTY)} = {_sql_literal(", ".join(partition_by))})"""
    spark.sql(statement, {"name": name})


def get_partitioned_table_properties(
    spark: SparkSession, name: str, partition_by: Sequence[str]
) -> dict[str, str]:
    """Return a table's properties. Raises unless `create_table` created it with these partition columns.

    In any other table, overwriting some partitions could truncate all the others.
    """
    properties = dict(
        spark.sql("SHOW TBLPROPERTIES IDENTIFIER(:name)", {"name": name}).collect()
    )
    if properties.get(_PARTITIONED_BY_PROPERTY) != ", ".join(partition_by):
        raise ValueError(
            f"{name} was not created by this library with partitions by {partition_by}"
        )
    return properties


def _sql_literal(value: str | None) -> str:
    return (
        "NULL"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def set_table_property(spark: SparkSession, name: str, key: str, value: str) -> None:
    assignment = f"{_sql_literal(key)} = {_sql_literal(value)}"
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:name) SET TBLPROPERTIES ({assignment})",
        {"name": name},
    )


def partition_value(folder: str) -> str | None:
    """Extract the string value from a partition directory name such as `day=2026-01-31`."""
    value = unquote(folder.partition("=")[2])
    return None if value == _NULL_PARTITION else value


def list_partitions(spark: SparkSession, name: str) -> list[tuple[str | None, ...]]:
    """Return the string values of every partition registered in the catalog."""
    rows = spark.sql("SHOW PARTITIONS IDENTIFIER(:name)", {"name": name}).collect()
    return [tuple(map(partition_value, row.partition.split("/"))) for row in rows]


def drop_partitions(
    spark: SparkSession, name: str, partitions: Sequence[Mapping[str, str | None]]
) -> None:
    specs = (
        ", ".join(f"{key} = {_sql_literal(value)}" for key, value in partition.items())
        for partition in partitions
    )
    clauses = ", ".join(f"PARTITION ({spec})" for spec in specs)
    spark.sql(f"ALTER TABLE IDENTIFIER(:name) DROP IF EXISTS {clauses}", {"name": name})


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Refresh and read a table, so that writes from streams or other sessions are visible."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _describe_table(spark: SparkSession, name: str) -> tuple[str, str]:
    """Return a table's lowercase column DDL and its location, or empty strings if it does not exist."""
    if not spark.catalog.tableExists(name):
        return "", ""
    rows = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name}
    ).collect()
    column_ddl = ", ".join(
        f"`{row[0]}` {row[1]}" for row in takewhile(lambda row: row[0], rows)
    )
    return column_ddl.lower(), {row[0]: row[1] for row in rows}.get("Location", "")


def replace_table(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] = (),
    text_limits: Mapping[str, int] | None = None,
) -> None:
    """Create a table, or replace its schema and data. A failed write leaves the old data intact.

    The table alternates between two directories. New data is written to the inactive one before the
    catalog is switched to it, so in-flight reads can still finish.
    """
    spark, text_limits = df.sparkSession, text_limits or {}
    database, _, table = name.rpartition(".")
    database_uri = spark.catalog.getDatabase(
        database or spark.catalog.currentDatabase()
    ).locationUri
    old_column_ddl, old_location = _describe_table(spark, name)
    location = f"{database_uri}/{table.strip('`').lower()}{_FOLDER_SUFFIXES[old_location.endswith(_FOLDER_SUFFIXES[0])]}"

    validated_columns = {
        column: F.when(
            F.length(column) > limit,
            F.raise_error(f"{column} exceeds the length {limit}"),
        ).otherwise(F.col(column))
        for column, limit in text_limits.items()
    }
    writer = df.withColumns(validated_columns).write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(location, "overwrite", list(partition_by) or None)

    column_ddl = build_column_ddl(df.schema, text_limits)
    params = {"name": name, "folder": location}
    if (
        old_column_ddl == column_ddl.lower()
        and old_location.endswith(_FOLDER_SUFFIXES)
        and not partition_by
    ):
        spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder", params)
        spark.catalog.refreshTable(name)
        return
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})
    table_ddl = f"({column_ddl}) USING parquet {partition_clause}"
    spark.sql(f"CREATE TABLE IDENTIFIER(:name) {table_ddl} LOCATION :folder", params)
    if partition_by:
        spark.catalog.recoverPartitions(name)


class Target(Protocol):
    """The destination table of a load job."""

    def recreate(self, df: DataFrame, text_limits: Mapping[str, int]) -> None:
        """Recreate the table from `df` with declared column types, leaving it unchanged on failure."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table."""


# Resolves a table name to a catalog or database target.
Warehouse = Callable[[str], Target]


@dataclass(frozen=True)
class CatalogTarget:
    name: str

    def recreate(self, df: DataFrame, text_limits: Mapping[str, int]) -> None:
        replace_table(df, self.name, text_limits=text_limits)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.name)


@dataclass(frozen=True)
class JdbcTarget:
    """A database table, loaded in batches over at most `connections` parallel connections.

    Rows are staged in `<table>_pending`, which replaces the table once the load is complete.
    Decimals are narrowed to `max_precision` digits with their scale preserved, because a database may
    drop the fractional digits of a wider type than it supports. `options` are passed to Spark's JDBC
    source.
    """

    url: str = field(repr=False)
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000
    max_precision: int = 31

    def recreate(self, df: DataFrame, text_limits: Mapping[str, int]) -> None:
        decimal_casts = {
            column.name: df[column.name].cast(
                DecimalType(self.max_precision, data_type.scale)
            )
            for column in df.schema
            if isinstance(data_type := column.dataType, DecimalType)
            and data_type.precision > self.max_precision
        }
        options = {"numPartitions": self.connections, "batchsize": self.batch_size}
        if text_limits:
            options["createTableColumnTypes"] = build_column_ddl(
                StructType(), text_limits
            )
        writer = df.withColumns(decimal_casts).write.options(
            **{**options, **self.options}
        )
        writer.jdbc(self.url, f"{self.table}_pending", mode="overwrite")
        self._switch(df.sparkSession, f"{self.table}_pending")

    def _switch(self, spark: SparkSession, staging_table: str) -> None:
        """Replace the target table with the staging table in a single transaction."""
        java = spark.sparkContext._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.options))
        is_derby = self.url.startswith("jdbc:derby:")
        rename_sql = (
            "RENAME TABLE {} TO {}" if is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            try:
                connection.createStatement().execute(f"DROP TABLE {self.table}")
            except Py4JJavaError:
                # Assume the table does not exist yet. If the drop failed otherwise, the rename fails too.
                connection.rollback()
            connection.createStatement().execute(
                rename_sql.format(staging_table, self.table.rpartition(".")[2])
            )
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.options(**{"preferTimestampNTZ": "true", **self.options})
        return reader.jdbc(self.url, self.table)
