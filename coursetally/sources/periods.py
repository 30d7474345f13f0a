"""Catalog tables partitioned by day or month and updated by overwriting individual partitions."""

import hashlib
import json
import logging
import math
from calendar import monthrange
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import accumulate
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from coursetally.functions.columns import ColumnOrName
from coursetally.functions.times import DAY, day_of, month_start, in_dates
from coursetally.operators.joins import null_safe_join
from coursetally.session import shuffle_partitions
from coursetally.sources.warehouse import (
    create_table,
    partition_value,
    get_partitioned_table_properties,
    list_partitions,
    read_table,
    replace_table,
    set_table_property,
)

logger = logging.getLogger(__name__)

Grain = Literal["day", "month"]
Period = date | None

_STATE_PROPERTY = "coursetally.state"
_FILE_NUMBER_COLUMN = "_file_number"


@dataclass(frozen=True)
class Partitioning:
    """Partitioning by the day or month of one column. Rows with a null date belong to period None.

    Set `small` if a period's row count is bounded by its duration, as with one row per hour.
    """

    dated_by: str
    grain: Grain
    small: bool = False

    @property
    def column(self) -> str:
        return f"period_{self.grain}"

    def period_of(self, time_col: ColumnOrName) -> Column:
        return {"day": day_of, "month": month_start}[self.grain](time_col)

    def periods_in(
        self, df: DataFrame, time_col: ColumnOrName | None = None
    ) -> set[Period]:
        """Collect the distinct periods in `df`. Their count is bounded by date range, not data volume."""
        times_df = df.select(
            F.col(self.dated_by) if time_col is None else time_col
        ).toDF("moment")
        return {
            row[0]
            for row in times_df.select(self.period_of("moment")).distinct().collect()
        }

    def widen(
        self,
        periods: Collection[date],
        before: timedelta = timedelta(),
        after: timedelta = timedelta(),
    ) -> set[date]:
        """Expand `periods` to cover `before` ahead of each period's start and `after` past its end."""
        days = set()
        for period in periods:
            n_days = (
                1 if self.grain == "day" else monthrange(period.year, period.month)[1]
            )
            first = period.toordinal() - math.ceil(before / DAY)
            last = period.toordinal() + n_days - 1 + math.ceil(after / DAY)
            days.update(
                map(
                    date.fromordinal,
                    range(max(first, 1), min(last, date.max.toordinal()) + 1),
                )
            )
        return days if self.grain == "day" else {day.replace(day=1) for day in days}

    def among(self, periods: Collection[Period]) -> Column:
        """Build a partition filter that prunes all but `periods` from a scan."""
        date_filter = in_dates(self.column, set(periods) - {None})
        return (
            date_filter | F.col(self.column).isNull()
            if None in periods
            else date_filter
        )

    def within(self, df: DataFrame, periods: Collection[Period]) -> DataFrame:
        """Filter `df` to `periods`. It does not need to come from a partitioned table."""
        with_period_df = df.withColumn(self.column, self.period_of(self.dated_by))
        return with_period_df.filter(self.among(periods)).drop(self.column)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the partition column and repartition to write few files while splitting large periods.

        Small periods are not rebalanced, as a single task would then write all their files serially.
        """
        with_period_df = df.withColumn(self.column, self.period_of(self.dated_by))
        if self.small:
            partitioned_df = with_period_df.repartition(
                shuffle_partitions(df.sparkSession), self.column
            )
        else:
            partitioned_df = with_period_df.hint("rebalance", self.column)
        return partitioned_df.sortWithinPartitions(self.column, self.dated_by)


def read_period_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a period table without its partition column. Readers should use this, not `PeriodTable`."""
    return read_table(spark, name).drop(
        *(f"period_{grain}" for grain in get_args(Grain))
    )


class PeriodTable:
    """A single-writer interface to a partitioned table, with crash recovery.

    Spark overwrites a partition by deleting it and moving new files in, so a job killed between
    those steps loses rows that it had read from the same table. `replace` therefore writes the new
    rows to the staging table `<name>_pending` and records the pending write in a table property
    before publishing them. Opening the table completes or rolls back any interrupted write.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        partitioning: Partitioning,
        create_as: StructType | None = None,
    ) -> None:
        """Open the table. If it does not exist and `create_as` provides a schema, create it empty."""
        self.spark = spark
        self.name = name
        self.partitioning = partitioning
        if create_as is not None:
            schema = StructType(
                [*create_as, StructField(partitioning.column, DateType())]
            )
            create_table(spark, name, schema, [partitioning.column])
        properties = get_partitioned_table_properties(
            spark, name, [partitioning.column]
        )
        state = json.loads(properties.get(_STATE_PROPERTY, "{}"))
        self.marks: dict[str, str] = state.get("marks", {})
        if "publish" in state:
            logger.warning("Completing an interrupted write to %s", name)
            self._publish(parse_periods(state["publish"]))
        elif "first_load" in state:
            logger.warning("Undoing an interrupted first load of %s", name)
            self._sql("MSCK REPAIR TABLE IDENTIFIER(:name)")
            self._clear(self.stored_periods())
            self._record()

    def read(self, periods: Collection[Period] | None = None) -> DataFrame:
        """Read the table without its partition column, optionally filtering to `periods`."""
        df = read_table(self.spark, self.name)
        if periods is not None:
            df = df.filter(self.partitioning.among(periods))
        return df.drop(self.partitioning.column)

    def stored_periods(self) -> set[Period]:
        """Return the periods that have a partition registered in the catalog."""
        return parse_periods(
            [value for (value,) in list_partitions(self.spark, self.name)]
        )

    def versions(self) -> dict[Period, str]:
        """Return a hash of each period's file names, which change on every write. No file is opened."""
        hashes = defaultdict(hashlib.sha256)
        for file_path in sorted(read_table(self.spark, self.name).inputFiles()):
            *_, partition_dir, file_name = file_path.split("/")
            (period,) = parse_periods([partition_value(partition_dir)])
            hashes[period].update(file_name.encode())
        return {period: digest.hexdigest()[:16] for period, digest in hashes.items()}

    def derive(
        self, source: "PeriodTable", transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Incrementally refresh this table to match `transform(source.read())`.

        `transform` must process each period independently. Only periods written since the last call,
        by any job, are read. Their versions are recorded last, so an interrupted call is safe to retry.
        """
        source_versions = dict.fromkeys(self.stored_periods(), "") | source.versions()
        changed_periods = {
            period
            for period in source_versions
            if self.marks.get(str(period)) != source_versions[period]
        }
        previous_versions = self.versions()
        self.overwrite(transform(source.read(changed_periods)))
        self._clear(
            changed_periods
            & {
                period
                for period, _ in previous_versions.items() & self.versions().items()
            }
        )
        self._record(
            {str(period): source_versions[period] for period in changed_periods}
        )

    def replace(
        self,
        periods: Collection[Period],
        df: DataFrame,
        markers: Mapping[str, str] | None = None,
    ) -> None:
        """Replace the contents of `periods` with `df`, whose rows must all fall in those periods.

        `df` may be derived from this table. `markers` are progress markers committed together with
        the write, so that a rerun can tell whether it has already been applied.
        """
        if not periods:
            self._record(markers)
        elif self.stored_periods():
            self._stage_and_publish(periods, self.partitioning.arrange(df), markers)
        else:
            self._load_first(df, markers)

    def replace_all(
        self, df: DataFrame, markers: Mapping[str, str] | None = None
    ) -> None:
        """Replace the whole table with `df`. The old rows stay readable until the new ones are computed."""
        periods = self.stored_periods()
        if periods:
            self._stage_and_publish(periods, self.partitioning.arrange(df), markers)
        else:
            self._load_first(df, markers)

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Upsert `df` on `key_columns`, which must determine a row's period."""
        periods = self.partitioning.periods_in(df)
        unchanged_df = null_safe_join(
            self.read(periods), df.select(*key_columns), key_columns, "left_anti"
        )
        self.replace(periods, unchanged_df.unionByName(df))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the periods present in `df` without staging. Use only for data a rerun can rebuild."""
        self._insert(self.partitioning.arrange(df))

    def mark(self, markers: Mapping[str, str]) -> None:
        """Update progress markers without changing any rows."""
        self._record(markers)

    def layout(self) -> DataFrame:
        """Return `n_rows` and `n_files` for each stored `period`. Empty files are not counted."""
        period = F.col(self.partitioning.column).alias("period")
        # Counting each file's first row avoids grouping every row by file path.
        n_files = F.count_if(F.col("_metadata.row_index") == 0).alias("n_files")
        return (
            read_table(self.spark, self.name)
            .groupBy(period)
            .agg(F.count("*").alias("n_rows"), n_files)
        )

    def compact(self, rows_per_file: int) -> set[Period]:
        """Rewrite and return periods that have too many files or average over twice `rows_per_file`."""
        target_file_counts = {
            period: math.ceil(n_rows / rows_per_file)
            for period, n_rows, n_files in self.layout().collect()
            if not math.ceil(n_rows / rows_per_file / 2)
            <= n_files
            <= math.ceil(n_rows / rows_per_file)
        }
        if target_file_counts:
            period = F.coalesce(
                F.col(self.partitioning.column).cast("string"), F.lit(str(None))
            )
            period_position = F.array_position(
                F.lit([*map(str, target_file_counts)]), period
            ).cast("int")
            file_number_bounds = F.lit(
                [*accumulate(target_file_counts.values(), initial=0)]
            )
            start = F.get(file_number_bounds, period_position - 1)
            end = F.get(file_number_bounds, period_position)
            file_number = start + F.pmod(
                F.hash("_metadata.file_path", "_metadata.row_index"), end - start
            )
            df = read_table(self.spark, self.name).filter(
                self.partitioning.among(target_file_counts)
            )
            numbered_df = df.withColumn(_FILE_NUMBER_COLUMN, file_number)
            self._stage_and_publish(
                target_file_counts,
                numbered_df,
                n_files=sum(target_file_counts.values()),
            )
        return set(target_file_counts)

    @property
    def _pending(self) -> str:
        return f"{self.name}_pending"

    def _sql(self, statement: str, **params) -> DataFrame:
        return self.spark.sql(statement, {"name": self.name, **params})

    def _record(
        self, markers: Mapping[str, str] | None = None, **pending_state
    ) -> None:
        markers = {**self.marks, **(markers or {})}
        set_table_property(
            self.spark,
            self.name,
            _STATE_PROPERTY,
            json.dumps({"marks": markers, **pending_state}),
        )
        self.marks = markers

    def _insert(self, partitioned_df: DataFrame) -> None:
        columns = self.spark.table(self.name).columns
        partitioned_df.select(columns).write.insertInto(self.name, overwrite=True)

    def _load_first(
        self, df: DataFrame, markers: Mapping[str, str] | None = None
    ) -> None:
        """Run the initial load without staging. If interrupted, it is rolled back on the next open."""
        logger.info("Filling %s", self.name)
        self._record(first_load=True)
        self.overwrite(df)
        self._record(markers)

    def _stage_and_publish(
        self,
        periods: Collection[Period],
        partitioned_df: DataFrame,
        markers: Mapping[str, str] | None = None,
        n_files: int | None = None,
    ) -> None:
        logger.info(
            "Replacing %d %s(s) of %s", len(periods), self.partitioning.grain, self.name
        )
        replace_table(partitioned_df, self._pending)
        self._record(markers, publish=serialise_periods(periods))
        self._publish(periods, n_files)

    def _publish(self, periods: Collection[Period], n_files: int | None = None) -> None:
        staged_df = read_table(self.spark, self._pending)
        if _FILE_NUMBER_COLUMN in staged_df.columns:
            # Compaction never empties a period. Its file count is only recomputed after an interruption.
            n_files = (
                n_files or staged_df.agg(F.max(_FILE_NUMBER_COLUMN) + 1).first()[0]
            )
            self._insert(staged_df.repartitionById(n_files, F.col(_FILE_NUMBER_COLUMN)))
        else:
            self._insert(staged_df)
            self._clear(
                set(periods)
                - self.partitioning.periods_in(staged_df, self.partitioning.column)
            )
        self._record()

    def _clear(self, periods: Collection[Period]) -> None:
        """Truncate the non-empty partitions in `periods`. Dynamic overwrite skips those with no new rows."""
        if not periods:
            return
        stale_df = self.read(periods)
        null_columns = ", ".join("NULL" for _ in stale_df.columns)
        for period in self.partitioning.periods_in(stale_df):
            value = "NULL" if period is None else f"'{period}'"
            self._sql(
                f"INSERT OVERWRITE IDENTIFIER(:name) PARTITION ({self.partitioning.column} = {value})"
                f" SELECT {null_columns} WHERE false"
            )


def serialise_periods(periods: Collection[Period]) -> list[str | None]:
    return [period and period.isoformat() for period in periods]


def parse_periods(values: Iterable[str | None]) -> set[Period]:
    return {value and date.fromisoformat(value) for value in values}
