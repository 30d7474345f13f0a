"""Append-only catalog tables with idempotent batch writes."""

import json
import logging
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from coursetally.sources.periods import Partitioning, Period, parse_periods
from coursetally.sources.warehouse import (
    create_table,
    drop_partitions,
    get_partitioned_table_properties,
    list_partitions,
    read_table,
    replace_table,
    set_table_property,
)

logger = logging.getLogger(__name__)

BATCH_LABEL_COLUMN = "delivery"

_MERGED = "merged-"
_UNFINISHED_MERGE = "coursetally.unfinished_merge"


@dataclass(frozen=True)
class BatchPartitionedTable:
    """A table partitioned by the label of the batch that wrote each row.

    A retried batch overwrites its own partitions, which makes appends exactly-once. If
    `partitioning` is set, rows are partitioned by period first so that reads can prune by period.
    `condense` optionally reduces whole periods to fewer, equivalent rows during compaction, for
    example by summing them.
    """

    name: str
    partitioning: Partitioning | None = None
    condense: Callable[[DataFrame], DataFrame] | None = None

    @property
    def _partition_columns(self) -> list[str]:
        return (
            [self.partitioning.column, BATCH_LABEL_COLUMN]
            if self.partitioning
            else [BATCH_LABEL_COLUMN]
        )

    def create(self, spark: SparkSession, schema: StructType) -> None:
        """Create the table from `schema` plus the partition columns, if it does not exist."""
        period_fields = (
            [StructField(self.partitioning.column, DateType())]
            if self.partitioning
            else []
        )
        table_schema = StructType([*schema, *period_fields]).add(
            BATCH_LABEL_COLUMN, StringType()
        )
        create_table(spark, self.name, table_schema, self._partition_columns)

    def store(self, df: DataFrame, label: str) -> None:
        if not label:
            raise ValueError("A delivery needs a label")
        logger.info("Storing delivery %s in %s", label, self.name)
        partitioned_df = self.partitioning.arrange(df) if self.partitioning else df
        labelled_df = partitioned_df.withColumn(BATCH_LABEL_COLUMN, F.lit(label))
        spark = df.sparkSession
        self.create(spark, df.schema)
        get_partitioned_table_properties(spark, self.name, self._partition_columns)
        labelled_df.select(spark.table(self.name).columns).write.insertInto(
            self.name, overwrite=True
        )

    def read(
        self,
        spark: SparkSession,
        periods: Collection[Period] | None = None,
        without: str | None = None,
    ) -> DataFrame:
        """Read the table, optionally filtering to `periods` and excluding the batch labelled `without`."""
        df = read_table(spark, self.name)
        if periods is not None:
            df = df.filter(self.partitioning.among(periods))
        if without is not None:
            df = df.filter(F.col(BATCH_LABEL_COLUMN) != without)
        return df.drop(*self._partition_columns)

    def stored_periods(self, spark: SparkSession) -> set[Period]:
        return parse_periods(period for period, _ in list_partitions(spark, self.name))

    def labels(self, spark: SparkSession) -> set[str]:
        """Return the labels of all stored batches, including merged ones. Empty if the table is missing."""
        partitions = (
            list_partitions(spark, self.name)
            if spark.catalog.tableExists(self.name)
            else []
        )
        return {partition[-1] for partition in partitions}

    def read_delivery(self, spark: SparkSession, label: str) -> DataFrame:
        df = read_table(spark, self.name).filter(F.col(BATCH_LABEL_COLUMN) == label)
        return df.drop(*self._partition_columns)

    def compact(self, spark: SparkSession, without: str) -> None:
        """Merge all batches except `without`, per period. Merged batches must not be written again.

        Periods with no new batch are skipped, as are earlier merges unless `condense` is set. The
        merged rows are staged first, so an interruption loses no data. The next call completes an
        interrupted merge and must run before the next read.
        """
        if not spark.catalog.tableExists(self.name):
            return
        properties = get_partitioned_table_properties(
            spark, self.name, self._partition_columns
        )
        if pending_merge := properties.get(_UNFINISHED_MERGE):
            self._publish_merge(spark, json.loads(pending_merge))

        candidates = [
            partition
            for partition in list_partitions(spark, self.name)
            if partition[-1] != without
        ]
        source_partitions = [
            partition
            for partition in candidates
            if not partition[-1].startswith(_MERGED)
        ]
        if not source_partitions:
            return
        periods = {partition[:-1] for partition in source_partitions}
        if self.condense:
            source_partitions = [
                partition for partition in candidates if partition[:-1] in periods
            ]
        df = read_table(spark, self.name).filter(
            F.col(BATCH_LABEL_COLUMN).isin(
                {partition[-1] for partition in source_partitions}
            )
        )
        if self.partitioning:
            df = df.filter(
                self.partitioning.among(parse_periods(period for (period,) in periods))
            )
        df = df.drop(*self._partition_columns)
        df = self.condense(df) if self.condense else df
        partitioned_df = (
            self.partitioning.arrange(df) if self.partitioning else df.hint("rebalance")
        )

        logger.info("Merging %d partitions of %s", len(source_partitions), self.name)
        label = _MERGED + uuid.uuid4().hex
        replace_table(
            partitioned_df.withColumn(BATCH_LABEL_COLUMN, F.lit(label)),
            f"{self.name}_pending",
        )
        set_table_property(
            spark, self.name, _UNFINISHED_MERGE, json.dumps(source_partitions)
        )
        self._publish_merge(spark, source_partitions)

    def _publish_merge(
        self, spark: SparkSession, source_partitions: Collection[Sequence[str | None]]
    ) -> None:
        staged_df = read_table(spark, f"{self.name}_pending").select(
            spark.table(self.name).columns
        )
        staged_df.write.insertInto(self.name, overwrite=True)
        drop_partitions(
            spark,
            self.name,
            [
                dict(zip(self._partition_columns, partition))
                for partition in source_partitions
            ],
        )
        set_table_property(spark, self.name, _UNFINISHED_MERGE, "")
