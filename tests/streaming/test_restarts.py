"""Test streaming jobs with incremental, out-of-order input and repeated restarts."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from coursetally.plans.staging.events import (
    PUBLISHED_FIELDS,
    decode_events,
    encode_visits,
)
from coursetally.schemas import ORDERS_SCHEMA, VISITS_SCHEMA
from coursetally.sources.datasets import follow, load
from coursetally.sources.deliveries import BATCH_LABEL_COLUMN, BatchPartitionedTable
from coursetally.sources.periods import Partitioning, read_period_table
from coursetally.sources.topics import FolderTopic, from_kafka_records
from coursetally.sources.warehouse import read_table, replace_table
from coursetally.streaming import (
    events,
    journeys,
    live_mart,
    orders,
    queries,
    sql,
    traffic,
    visits,
)
from coursetally.streaming.runner import StreamRun
from tests.awkward import generate_edge_case_tables, write_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    list_partition_files,
    files_read,
    make_df_from_csv,
    get_rewritten_partitions,
    run_with_injected_failures,
)

TABLES = generate_edge_case_tables()


class StreamHarness:
    """Feed input files to a streaming job incrementally and inspect its output tables."""

    def __init__(self, spark, space, folder, complete_folder):
        self.spark = spark
        self.folder = folder
        self.complete_folder = complete_folder
        self.table = space.table("result")
        self.quarantine = space.table("quarantine")
        self.run = StreamRun(space.path("progress"), compact_every=2)

    def deliver(self, source_name, rows):
        directory = Path(self.folder, f"{source_name}.parquet")
        directory.mkdir(exist_ok=True)
        write_table(
            directory / f"{len(list(directory.iterdir()))}.parquet", source_name, rows
        )

    def follow(self, source_name):
        return follow(self.spark, self.folder, source_name)

    def play(self, source_name, start_query, rows=None):
        """Write the rows in thirds, plus one empty file, and run the query after each file.

        Failures are injected while the second third is processed. The stream's logs are
        compacted before the last third arrives.
        """
        rows = rows or TABLES[source_name]
        third = len(rows) // 3
        for index, batch in enumerate(
            [rows[:third], rows[third:-third], [], rows[-third:]]
        ):
            self.deliver(source_name, batch)
            if index == 1:
                run_with_injected_failures(
                    lambda: start_query(self.follow(source_name)).awaitTermination()
                )
            else:
                start_query(self.follow(source_name)).awaitTermination()

    def stored(self):
        return read_period_table(self.spark, self.table).drop(BATCH_LABEL_COLUMN)

    def set_aside(self):
        return BatchPartitionedTable(self.quarantine).read(self.spark)

    def assert_stored(self, statement):
        assert_matches_sql(self.stored(), statement, self.complete_folder)


@pytest.fixture
def shop(spark, space, tmp_path, awkward_folder):
    return StreamHarness(spark, space, str(tmp_path), awkward_folder)


def sale(offset, sale_date):
    """Build a synthetic sale message."""
    payload = f'{{"order_id": "O{offset}", "price": 1, "payment_status": "COMPLETED", "sale_date": "{sale_date}"}}'
    return offset, datetime(2026, 3, 1), payload.encode()


def visit(visited_at, received_at=None):
    visit_time = datetime.fromisoformat(visited_at)
    return (
        "C",
        "U",
        visit_time,
        "MOBILE",
        "/",
        datetime.fromisoformat(received_at or visited_at),
    )


def test_publisher_resumes_and_new_subscriber_replays_topic(
    spark, space, shop, awkward_folder
):
    topic = FolderTopic(space.path("topic"))
    rows = TABLES["course_orders"]
    for batch in (rows[:100], rows[100:]):
        shop.deliver("course_orders", batch)
        events.publish_sales(
            shop.follow("course_orders"), topic, shop.run
        ).awaitTermination()
    source_df = load(spark, awkward_folder, "course_orders")
    assert_rows(
        decode_events(topic.read(spark)).select(PUBLISHED_FIELDS),
        source_df.select(PUBLISHED_FIELDS),
    )

    feed_path = space.path("feed")
    subscriber_run = StreamRun(space.path("newcomer"))
    events.stream_orders_to_sink(
        topic.subscribe(spark), subscriber_run, "parquet", {"path": feed_path}
    ).awaitTermination()
    columns = ["order_id", "course_id"]
    assert_rows(
        spark.read.parquet(feed_path).select(columns), source_df.select(columns)
    )


def test_each_message_is_loaded_or_quarantined_exactly_once(shop):
    shop.play(
        "sale_messages",
        lambda df: events.append_events(df, shop.table, shop.quarantine, shop.run),
    )
    shop.assert_stored(sql.APPENDED_EVENTS)
    loaded_offsets = {row.msg_offset for row in shop.stored().collect()}
    rejected_rows = [
        row for row in TABLES["sale_messages"] if row[0] not in loaded_offsets
    ]
    assert_rows(shop.set_aside().drop("reason"), rejected_rows)


def test_deduplicates_events_across_restarts(shop):
    messages = sorted(TABLES["sale_messages"])
    duplicates = [(offset + 10**6, *rest) for offset, *rest in messages[::2]]
    shop.play(
        "sale_messages",
        lambda df: events.deduplicate_events(df, shop.table, shop.quarantine, shop.run),
        messages + duplicates,
    )
    shop.assert_stored(sql.DISTINCT_EVENTS)
    assert {"no_order_id", "not_object"} <= {
        row.reason for row in shop.set_aside().collect()
    }


def test_streaming_mart_matches_batch_build(shop):
    shop.play(
        "sale_messages",
        lambda df: events.maintain_mart(df, shop.table, shop.quarantine, shop.run),
    )
    shop.assert_stored(sql.EVENT_MART)


def test_late_sale_rewrites_only_its_partition_and_new_checkpoint_is_rejected(
    spark, space, shop
):
    def run_stream(run):
        messages_df = shop.follow("sale_messages")
        events.maintain_mart(
            messages_df, shop.table, shop.quarantine, run
        ).awaitTermination()

    shop.deliver("sale_messages", [sale(1, "2026-01-31"), sale(2, "2026-02-01")])
    run_stream(shop.run)
    files_before = list_partition_files(spark, shop.table)
    shop.deliver("sale_messages", [sale(3, "2026-01-01")])
    run_stream(shop.run)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run_stream(StreamRun(space.path("fresh")))
    assert get_rewritten_partitions(
        files_before, list_partition_files(spark, shop.table)
    ) == {"2026-01-01"}
    assert [
        row.mtd_cumulative_revenue
        for row in shop.stored().orderBy("sale_date").collect()
    ] == [1, 2, 1]


def test_order_state_ignores_arrival_order(shop):
    shop.play(
        "order_changes",
        lambda df: orders.maintain_order_state(df, shop.table, shop.run),
    )
    shop.assert_stored(sql.ORDER_STATE)


def test_order_state_uses_rocksdb_without_changing_session_config(spark, shop):
    shop.deliver("order_changes", TABLES["order_changes"][:5])
    query = orders.maintain_order_state(
        shop.follow("order_changes"), shop.table, shop.run
    )
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert any(metric.startswith("rocksdb") for metric in state_operator.customMetrics)
    assert not any("stateStore" in key for key in spark.conf.getAll)


def test_leaderboard_retracts_sales(shop):
    shop.play(
        "sale_messages",
        lambda df: orders.maintain_leaderboard(df, shop.table, shop.run),
    )
    shop.assert_stored(sql.LEADERBOARD)


def test_late_visits_update_hourly_counts(shop):
    shop.play(
        "user_connections",
        lambda df: traffic.maintain_hourly_traffic(df, shop.table, shop.run),
    )
    shop.assert_stored(sql.LIVE_HOURLY_TRAFFIC)


def test_trending_page_windows_span_midnight(shop):
    shop.play(
        "user_connections",
        lambda df: traffic.maintain_trending_pages(df, shop.table, shop.run),
    )
    shop.assert_stored(sql.TRENDING_PAGES)


def test_closed_hour_and_quarantine_counts_sum_to_input_count(spark, shop):
    sorted_visits = sorted(TABLES["user_connections"], key=lambda row: row[-1])
    shop.play(
        "user_connections",
        lambda df: traffic.publish_closed_hours(
            df, shop.table, shop.quarantine, shop.run
        ),
        sorted_visits,
    )
    traffic.close_open_hours(spark, shop.table)
    shop.assert_stored(sql.CLOSED_HOUR_TRAFFIC)
    published_count = sum(row.total_visits for row in shop.stored().collect())
    assert published_count + shop.set_aside().count() == len(sorted_visits)


def test_hour_is_published_after_grace_period_and_never_updated(spark, shop):
    def ingest_and_get_counts(*rows):
        shop.deliver("user_connections", rows)
        visits_df = shop.follow("user_connections")
        traffic.publish_closed_hours(
            visits_df, shop.table, shop.quarantine, shop.run
        ).awaitTermination()
        return {
            row.hour_start.hour: row.total_visits for row in shop.stored().collect()
        }

    assert (
        ingest_and_get_counts(
            visit("2026-01-01 08:10"), visit("2026-01-01 08:20", "2026-01-01 09:59:59")
        )
        == {}
    )
    assert ingest_and_get_counts(
        visit("2026-01-01 10:00"), visit("2026-01-01 08:30", "2026-01-01 10:00")
    ) == {8: 2}
    assert ingest_and_get_counts(visit("2026-01-01 08:40")) == {8: 2}
    run_with_injected_failures(lambda: traffic.close_open_hours(spark, shop.table))
    assert ingest_and_get_counts(visit("2026-01-01 10:05")) == {8: 2, 10: 1}
    assert sorted(row.reason for row in shop.set_aside().collect()) == [
        "hour_closed",
        "hour_closed",
        "late",
    ]


def test_sessions_ignore_arrival_order(shop):
    shop.play(
        "user_connections",
        lambda df: journeys.maintain_sessions(df, shop.table, shop.run),
    )
    shop.assert_stored(sql.LIVE_SESSIONS)


def test_late_visit_merges_sessions_and_writes_only_affected_partitions(spark, shop):
    def ingest_and_list_files(*timestamps):
        shop.deliver("user_connections", [visit(ts) for ts in timestamps])
        journeys.maintain_sessions(
            shop.follow("user_connections"), shop.table, shop.run
        ).awaitTermination()
        return set(map(Path, read_table(spark, f"{shop.table}_versions").inputFiles()))

    files_before = ingest_and_list_files(
        "2025-12-01 12:00", "2026-01-01 23:40", "2026-01-02 00:40", "2026-02-01 12:00"
    )
    changed_files = files_before ^ ingest_and_list_files("2026-01-02 00:10")
    assert {file.parts[-3] for file in changed_files} == {
        "period_day=2026-01-01",
        "period_day=2026-01-02",
    }
    assert [
        row.n_visits for row in shop.stored().orderBy("session_start").collect()
    ] == [1, 3, 1]


def test_view_to_purchase_join_ignores_arrival_order(spark, shop, awkward_folder):
    def start_query(visits_df):
        catalog_df = load(spark, awkward_folder, "course_catalog")
        orders_df = shop.follow("course_orders")
        return journeys.match_views_to_purchases(
            visits_df, orders_df, catalog_df, shop.table, shop.run
        )

    shop.deliver("course_orders", TABLES["course_orders"][::2])
    shop.play("user_connections", start_query)
    shop.deliver("course_orders", TABLES["course_orders"][1::2])
    start_query(shop.follow("user_connections")).awaitTermination()
    shop.assert_stored(sql.PROMPT_PURCHASES)


def test_closed_hours_match_sql_with_unordered_files_in_small_batches(
    spark, shop, awkward_folder
):
    for start_index in range(3):
        shop.deliver("user_connections", TABLES["user_connections"][start_index::3])
    closed_hours_df = queries.stream_closed_hour_traffic(
        spark, shop.folder, batch_size=1
    )
    assert_matches_sql(closed_hours_df, sql.CLOSED_HOUR_TRAFFIC, awkward_folder)


def test_price_literals_are_preserved_regardless_of_json_nesting_depth(spark, shop):
    # Synthetic messages; only the first of the three prices has a valid format.
    template = (
        '{"memo": %s, "order_id": "O", "price": %s, "payment_status": "COMPLETED"}'
    )
    nested_arrays = ("[" * depth + "0" + "]" * depth for depth in (0, 32, 499))
    payloads = [
        template % (memo, price)
        for memo in nested_arrays
        for price in ("12345678.90", "1e2", "1.500")
    ]
    messages = [
        (offset, datetime(2026, 3, 1), payload.encode())
        for offset, payload in enumerate(payloads)
    ]
    shop.deliver("sale_messages", messages)
    mart_df = queries.stream_mtd_mart(spark, shop.folder)
    assert_rows(
        mart_df.select("daily_sales_count", "daily_revenue"),
        [(3, Decimal("37037036.70"))],
    )


def one_days_change(n):
    return (
        n,
        "INSERT",
        f"O{n}",
        "U",
        "A",
        Decimal(1),
        "COMPLETED",
        date(2026, 1, 1),
        datetime(2026, 1, 1),
    )


def one_days_visit(n):
    return "C", f"U{n}", datetime(2026, 1, 1, n), "MOBILE", "/", datetime(2026, 1, 1, n)


@pytest.mark.parametrize(
    ("start", "source", "row", "log", "n_written"),
    [
        (orders.maintain_order_state, "order_changes", one_days_change, "versions", 1),
        (
            orders.maintain_leaderboard,
            "sale_messages",
            lambda n: sale(n, "2026-01-01"),
            "sales_versions",
            1,
        ),
        (journeys.maintain_sessions, "user_connections", one_days_visit, "versions", 1),
        (
            traffic.maintain_trending_pages,
            "user_connections",
            one_days_visit,
            "versions",
            4,
        ),
    ],
)
def test_single_row_batch_does_not_rewrite_other_keys_in_partition(
    shop, start, source, row, log, n_written
):
    def ingest_and_list_files(row_ids):
        shop.deliver(source, [row(n) for n in row_ids])
        start(shop.follow(source), shop.table, shop.run).awaitTermination()
        return set(read_table(shop.spark, f"{shop.table}_{log}").inputFiles())

    before = ingest_and_list_files(range(1, 20))
    after = ingest_and_list_files([21])
    assert (
        before < after and shop.spark.read.parquet(*after - before).count() == n_written
    )


def test_new_view_rejoins_only_purchases_of_same_user(spark, shop):
    catalog_df = spark.createDataFrame(
        [("A", "/")], "course_id string, detail_page string"
    )
    purchase_times = {n: datetime(2026, 1, 1, n, 30) for n in range(22)}
    sales = [
        (f"O{n}", f"U{n}", "A", None, "COMPLETED", None, ts)
        for n, ts in purchase_times.items()
    ]
    shop.deliver("course_orders", sales)
    for user_ids in (range(20), [21]):
        shop.deliver("user_connections", [one_days_visit(n) for n in user_ids])
        streams = shop.follow("user_connections"), shop.follow("course_orders")
        journeys.match_views_to_purchases(
            *streams, catalog_df, shop.table, shop.run
        ).awaitTermination()
    assert (
        read_table(spark, f"{shop.table}_versions").count()
        == shop.stored().count()
        == 21
    )


def test_batch_is_joined_without_rereading_its_own_output(spark, shop):
    catalog_df = spark.createDataFrame(
        [("A", "/")], "course_id string, detail_page string"
    )

    def ingest_and_get_scanned_partitions(visit_rows, sale_rows):
        shop.deliver("user_connections", visit_rows)
        shop.deliver("course_orders", sale_rows)
        streams = shop.follow("user_connections"), shop.follow("course_orders")
        with files_read(spark) as files:
            journeys.match_views_to_purchases(
                *streams, catalog_df, shop.table, shop.run
            ).awaitTermination()
        return {
            Path(file).parts[-4:-2]
            for file in files
            if f"/{BATCH_LABEL_COLUMN}=" in file
        }

    first_visit = visit("2026-01-01 23:40")
    last_visit = visit("2026-01-02 00:10")
    paid_at = datetime(2026, 1, 2, 0, 30)
    null_time_visit = "C", "U", None, "MOBILE", "/", paid_at
    sales = [
        (order_id, "U", "A", None, "COMPLETED", None, paid_at)
        for order_id in ("O", "O", None)
    ]
    assert (
        ingest_and_get_scanned_partitions(
            [first_visit, first_visit, null_time_visit], []
        )
        == set()
    )
    assert ingest_and_get_scanned_partitions([last_visit], sales) == {
        ("result_views", "period_day=2026-01-01")
    }
    assert_rows(
        shop.stored(), [("O", "U", "A", paid_at, 2, first_visit[2], last_visit[2])]
    )


def test_leaderboard_applies_published_sales_in_order(spark, space, shop):
    def make_order(order_id, status, hour):
        return (
            order_id,
            "U",
            "A",
            Decimal(5),
            status,
            date(2026, 1, 1),
            datetime(2026, 1, 1, hour),
        )

    topic = FolderTopic(space.path("topic"))
    publisher_run = StreamRun(space.path("publisher"))
    first_batch = [
        make_order("O1", "CANCELLED", 9),
        *(make_order(f"O{n}", "COMPLETED", 8) for n in range(1, 5)),
    ]
    for batch in (first_batch, [], [make_order("O2", "REFUNDED", 10)]):
        shop.deliver("course_orders", batch)
        run_with_injected_failures(
            lambda: events.publish_sales(
                shop.follow("course_orders"), topic, publisher_run
            ).awaitTermination()
        )
    offsets = [row.msg_offset for row in topic.read(spark).collect()]
    assert len(offsets) == len(set(offsets)) == 6
    orders.maintain_leaderboard(
        topic.subscribe(spark), shop.table, shop.run
    ).awaitTermination()
    assert_rows(shop.stored(), [("A", Decimal(10), 2, 1)])


def test_kafka_records_are_ordered_by_timestamp_across_partitions(spark, space, shop):
    # Synthetic records: the cancellation has a lower offset but is in a different partition.
    template = (
        '{"order_id": "%s", "course_id": "A", "price": 5, "payment_status": "%s"}'
    )
    records = [
        (0, 7, datetime(2026, 1, 1, 8), (template % ("O1", "COMPLETED")).encode()),
        (1, 2, datetime(2026, 1, 1, 9), (template % ("O1", "CANCELLED")).encode()),
        (1, 7, datetime(2026, 1, 1, 9), (template % ("O2", "COMPLETED")).encode()),
    ]
    schema = "partition int, offset long, timestamp timestamp, value binary"
    spark.createDataFrame(records, schema).write.parquet(space.path("records"))
    messages_df = from_kafka_records(
        spark.readStream.schema(schema).parquet(space.path("records"))
    )
    orders.maintain_leaderboard(messages_df, shop.table, shop.run).awaitTermination()
    assert_rows(shop.stored(), [("A", Decimal(5), 1, 1)])


def test_leaderboard_fails_on_null_offset(shop):
    shop.deliver("sale_messages", [sale(None, "2026-01-01")])
    with pytest.raises(StreamingQueryException, match="no offset"):
        orders.maintain_leaderboard(
            shop.follow("sale_messages"), shop.table, shop.run
        ).awaitTermination()


def test_json_visits_are_loaded_intact_with_distinct_user_counts(
    spark, space, shop, awkward_folder
):
    source_df = load(spark, awkward_folder, "user_connections")
    visits_table = space.table("visits")
    # The last two messages are intentionally malformed.
    payloads = [
        *(row.payload for row in encode_visits(source_df).collect()),
        b"[]",
        b'{"visit_time": "noon"}',
    ]
    shop.play(
        "sale_messages",
        lambda df: visits.load_visit_messages(
            df, visits_table, shop.table, shop.quarantine, shop.run, "month"
        ),
        [
            (offset, datetime(2026, 3, 1), payload)
            for offset, payload in enumerate(payloads)
        ],
    )
    shop.assert_stored(sql.HOURLY_DEVICE_AUDIENCE)
    assert_rows(
        read_table(spark, visits_table).select(VISITS_SCHEMA.names),
        source_df.select(VISITS_SCHEMA.names),
    )
    assert_rows(
        shop.set_aside().select("payload", "reason"),
        zip(payloads[-2:], ["not_object", "bad_time"]),
    )


def test_partition_lookup_uses_only_aggregated_rows_of_later_batch(
    spark, space, shop, monkeypatch
):
    lookup_row_counts = []
    original_periods_in = Partitioning.periods_in

    def spy_periods_in(partitioning, df):
        lookup_row_counts.append(df.count())
        return original_periods_in(partitioning, df)

    def ingest_visits(*rows):
        messages = encode_visits(spark.createDataFrame(rows, VISITS_SCHEMA)).collect()
        shop.deliver(
            "sale_messages",
            [(n, hour, message.payload) for n, message in enumerate(messages)],
        )
        tables = space.table("visits"), shop.table, shop.quarantine
        visits.load_visit_messages(
            shop.follow("sale_messages"), *tables, shop.run
        ).awaitTermination()

    monkeypatch.setattr(Partitioning, "periods_in", spy_periods_in)
    hour = datetime(2026, 1, 1, 8)
    complete_row = ("C", "U", hour, "TV", "/")
    null_time_row = ("C", "U", None, None, "/")
    all_null_row = (None,) * 5
    ingest_visits(complete_row, complete_row, null_time_row, all_null_row)
    ingest_visits(
        complete_row,
        (None, "", hour, "TV", "/"),
        null_time_row,
        all_null_row,
        all_null_row,
    )
    assert_rows(shop.stored(), [(hour, "TV", 4, 3, 2), (None, None, 5, 2, 1)])
    assert lookup_row_counts == [2]


def test_closed_day_uses_only_batch_source(spark, space, shop):
    def ingest_sales(*days):
        shop.deliver("sale_messages", [sale(0, f"2026-01-0{day}") for day in days])
        args = shop.follow("sale_messages"), shop.table, shop.quarantine, shop.run
        run_with_injected_failures(
            lambda: live_mart.update_live_mart(*args).awaitTermination()
        )

    source_table = space.table("source")
    orders_csv = "\n".join(
        f"O,U,,{10 * day},COMPLETED,2026-01-0{day}" for day in (1, 2, 3)
    )
    replace_table(make_df_from_csv(spark, ORDERS_SCHEMA, orders_csv), source_table)
    live_mart.start_live_mart(spark, source_table, shop.table, date(2026, 1, 1))
    ingest_sales(1, 2, 2, 3)
    with pytest.raises(ValueError, match="Close 2026-01-02"):
        live_mart.close_day(spark, source_table, shop.table, date(2026, 1, 4))
    run_with_injected_failures(
        lambda: live_mart.close_day(spark, source_table, shop.table, date(2026, 1, 3))
    )
    ingest_sales(2, 3)
    totals = (
        shop.stored()
        .orderBy("sale_date")
        .select("fed_by", "mtd_cumulative_revenue")
        .collect()
    )
    assert totals == [("batch", 10), ("batch", 30), ("stream", 32)]
