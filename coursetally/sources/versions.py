"""Merge-on-read tables for small, incremental updates, stored as a change log behind a view."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursetally.operators.dedup import first_per_key
from coursetally.operators.joins import null_safe_join
from coursetally.sources.deliveries import BatchPartitionedTable
from coursetally.sources.periods import Partitioning, Period

_VERSION, _DELETED = "row_version", "row_deleted"


@dataclass(frozen=True)
class VersionedTable:
    """An append-only change log, `<name>_versions`, with a view `name` of the latest row per `key`.

    Write cost depends on the number of changed rows, not on partition size. The key must include
    the `partitioning.dated_by` column, so changing that value requires a delete and an insert.
    """

    name: str
    partitioning: Partitioning
    key: Sequence[str]

    @property
    def log(self) -> BatchPartitionedTable:
        return BatchPartitionedTable(
            f"{self.name}_versions", self.partitioning, condense=self._living
        )

    def _living(self, versions_df: DataFrame) -> DataFrame:
        return first_per_key(
            versions_df, self.key, [F.desc(_VERSION), _DELETED]
        ).filter(~F.col(_DELETED))

    def create(self, spark: SparkSession, schema: StructType) -> None:
        """Create the change log and the view if they do not exist."""
        self.log.create(
            spark, StructType([*schema]).add(_VERSION, "long").add(_DELETED, "boolean")
        )
        columns, key_columns = (
            ", ".join([*names, self.partitioning.column])
            for names in (schema.names, self.key)
        )
        spark.sql(f"""CREATE VIEW IF NOT EXISTS {self.name} AS
                SELECT {columns} FROM (
                    SELECT *, row_number() OVER (
                            PARTITION BY {key_columns} ORDER BY {_VERSION} DESC, {_DELETED}) AS age
                    FROM {self.log.name}
                ) WHERE age = 1 AND NOT {_DELETED}""")

    def find(
        self, keys_df: DataFrame, periods: Collection[Period], without: str
    ) -> DataFrame:
        """Return the current rows in `periods` that match `keys_df`, ignoring the batch labelled `without`."""
        log_df = self.log.read(keys_df.sparkSession, periods, without)
        versions_df = null_safe_join(log_df, keys_df, keys_df.columns, "left_semi")
        return self._living(versions_df).drop(_VERSION, _DELETED)

    def write(
        self, df: DataFrame, label: str, version: int, deleted: DataFrame | None = None
    ) -> None:
        """Delete the keys in `deleted`, then upsert `df`. Reusing a label overwrites that batch."""
        changes_df = df.withColumn(_DELETED, F.lit(False))
        if deleted is not None:
            tombstones_df = deleted.select(*self.key, F.lit(True).alias(_DELETED))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.log.store(
            changes_df.withColumn(_VERSION, F.lit(version).cast("long")), label
        )
