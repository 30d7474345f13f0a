from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from coursetally.sources.deliveries import BatchPartitionedTable
from coursetally.sources.periods import Partitioning, PeriodTable, read_period_table
from tests.support import (
    Interruption,
    assert_rows,
    get_executed_plan,
    list_partition_files,
    files_read,
    get_rewritten_partitions,
    run_with_injected_failures,
)

BY_MONTH = Partitioning("day", "month")
JANUARY, FEBRUARY, MARCH = (date(2026, month, 1) for month in (1, 2, 3))
ROWS = [(date(2026, 1, 5), 1), (date(2026, 1, 31), 2), (FEBRUARY, 3), (None, 4)]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "day date, n int")


@pytest.fixture
def reopen(spark, space, rows):
    return lambda: PeriodTable(spark, space.table("t"), BY_MONTH, create_as=rows.schema)


@pytest.fixture
def table(reopen, rows):
    reopen().replace_all(rows)
    return reopen()


def test_replace_rewrites_only_specified_partitions(spark, table):
    files_before = list_partition_files(spark, table.name)
    table.replace([JANUARY], table.read([JANUARY]).filter("n = 2"))
    assert_rows(table.read(), ROWS[1:])
    assert get_rewritten_partitions(
        files_before, list_partition_files(spark, table.name)
    ) == {"2026-01-01"}


def test_replace_truncates_partitions_without_new_rows(table):
    table.replace([FEBRUARY, None, MARCH], table.read().filter("false"))
    assert_rows(table.read(), ROWS[:2])


def test_replace_skips_already_empty_partitions(spark, table):
    table.replace([FEBRUARY], table.read().filter("false"))
    files_before = list_partition_files(spark, table.name)
    table.replace([FEBRUARY, MARCH], table.read().filter("false"))
    assert list_partition_files(spark, table.name) == files_before
    assert MARCH not in table.stored_periods()


def test_replace_all_removes_stale_rows(spark, table):
    table.replace_all(spark.createDataFrame([(MARCH, 9)], "day date, n int"))
    assert_rows(read_period_table(spark, table.name), [(MARCH, 9)])


def test_recovers_rows_after_interrupted_overwrite(
    spark, space, table, reopen, monkeypatch
):
    def fail_after_delete(*_, **__):
        spark.range(0).write.mode("overwrite").parquet(
            space.path(f"tables/t/period_month={JANUARY}")
        )
        raise Interruption

    with monkeypatch.context() as patch, pytest.raises(Interruption):
        patch.setattr(DataFrameWriter, "insertInto", fail_after_delete)
        table.replace([JANUARY], table.read([JANUARY]).withColumn("n", F.col("n") * 10))
    assert_rows(read_period_table(spark, table.name), ROWS[2:])
    assert sorted(row.n for row in reopen().read().collect()) == [3, 4, 10, 20]


def test_write_with_commit_marker_applies_exactly_once_despite_failures(reopen, rows):
    def append_once(label):
        table = reopen()
        if table.marks.get("added") != label:
            table.replace(
                BY_MONTH.periods_in(rows), table.read().union(rows), {"added": label}
            )

    run_with_injected_failures(lambda: append_once("first"))
    run_with_injected_failures(lambda: append_once("it's \\ second"))
    assert_rows(reopen().read(), ROWS * 2)


def test_period_table_rejects_externally_created_table(spark, space, rows):
    BY_MONTH.arrange(rows).write.partitionBy(BY_MONTH.column).saveAsTable(
        space.table("foreign")
    )
    with pytest.raises(ValueError, match="foreign"):
        PeriodTable(spark, space.table("foreign"), BY_MONTH, create_as=rows.schema)


def test_period_table_rejects_mismatched_partition_grain(spark, table):
    with pytest.raises(ValueError, match="period_day"):
        PeriodTable(spark, table.name, Partitioning("day", "day"))


def test_widen_includes_adjacent_periods():
    hour = timedelta(hours=1)
    assert BY_MONTH.widen([FEBRUARY], after=hour) == {FEBRUARY, MARCH}
    assert Partitioning("day", "day").widen([MARCH], before=hour) == {
        date(2026, 2, 28),
        MARCH,
    }
    assert Partitioning("day", "day").widen([date.max], after=hour) == {date.max}


@pytest.mark.parametrize("partitioning", [None, BY_MONTH])
def test_storing_same_batch_is_idempotent(spark, space, rows, partitioning):
    batch_table = BatchPartitionedTable(space.table("log"), partitioning)
    for label in ("01", "2026-06-08 a/b", "01"):
        batch_table.store(rows, label)
    assert_rows(batch_table.read(spark), ROWS * 2)
    assert_rows(batch_table.read(spark, without="01"), ROWS)
    assert_rows(batch_table.read_delivery(spark, "2026-06-08 a/b"), ROWS)


def test_externally_created_batch_table_is_rejected_and_left_intact(spark, space, rows):
    name = space.table("foreign")
    rows.withColumn("delivery", F.lit("old")).write.partitionBy("delivery").saveAsTable(
        name
    )
    with pytest.raises(ValueError, match="foreign"):
        BatchPartitionedTable(name).store(rows, "new")
    assert_rows(BatchPartitionedTable(name).read_delivery(spark, "old"), ROWS)


@pytest.mark.parametrize("partitioning", [None, BY_MONTH])
@pytest.mark.parametrize("adds_up", [False, True])
def test_batch_compaction_recovers_from_failure_at_any_step(
    spark, space, rows, partitioning, adds_up
):
    def sum_by_day(df):
        return df.groupBy("day").agg(F.sum("n").cast("int").alias("n"))

    batch_table = BatchPartitionedTable(
        space.table("log"), partitioning, sum_by_day if adds_up else None
    )
    for labels in ("abc", "de"):
        for label in labels:
            batch_table.store(rows, label)
        run_with_injected_failures(
            lambda: batch_table.compact(spark, without=labels[-1])
        )
    assert_rows(sum_by_day(batch_table.read(spark)), [(day, 5 * n) for day, n in ROWS])
    assert batch_table.read(spark).count() == len(ROWS) * (2 if adds_up else 5)
    assert len(batch_table.labels(spark)) == (2 if adds_up else 3)
    assert_rows(batch_table.read_delivery(spark, "e"), ROWS)


def test_compacts_only_partitions_with_too_many_or_oversized_files(spark, reopen):
    name = reopen().name
    for period, n_rows, n_files in [
        (JANUARY, 250, 9),
        (FEBRUARY, 150, 2),
        (MARCH, 450, 1),
        (None, 20, 3),
    ]:
        day = F.lit(period).cast("date")
        spark.range(0, n_rows, 1, n_files).select(day, "id", day).write.insertInto(name)
    rows_before = reopen().read().collect()
    files_before = list_partition_files(spark, name)

    run_with_injected_failures(lambda: reopen().compact(rows_per_file=100))
    assert_rows(
        reopen().layout(),
        [(JANUARY, 250, 3), (FEBRUARY, 150, 2), (MARCH, 450, 5), (None, 20, 1)],
    )
    assert_rows(reopen().read(), rows_before)
    assert str(FEBRUARY) not in get_rewritten_partitions(
        files_before, list_partition_files(spark, name)
    )
    assert reopen().compact(rows_per_file=100) == set()


def test_compaction_reads_staged_rows_once(spark, table, rows):
    BY_MONTH.arrange(rows).write.insertInto(table.name)
    with files_read(spark) as files:
        assert table.compact(rows_per_file=100) == {JANUARY, FEBRUARY, None}
    staged_files = [file for file in files if "/t_pending" in file]
    assert staged_files and len(staged_files) == len(set(staged_files))
    assert_rows(table.read(), ROWS * 2)
    assert_rows(table.layout(), [(JANUARY, 4, 1), (FEBRUARY, 2, 1), (None, 2, 1)])


def test_layout_counts_split_file_once_and_ignores_empty_files(
    spark, space, rows, reopen, configure
):
    table, day = reopen(), F.lit(JANUARY)
    assert_rows(table.layout(), [])
    configure(
        {"parquet.block.size": "1024", "spark.sql.files.maxPartitionBytes": "4096"}
    )
    spark.range(0, 5000, 1, 1).select(day, "id", day).write.insertInto(table.name)
    rows.filter("false").write.mode("append").parquet(
        space.path(f"tables/t/period_month={JANUARY}")
    )
    assert len(list_partition_files(spark, table.name)[str(JANUARY)]) == 2
    assert table.read().select(F.spark_partition_id()).distinct().count() > 1
    assert_rows(table.layout(), [(JANUARY, 5000, 1)])
    assert get_executed_plan(table.layout()).count("Exchange") == 1
