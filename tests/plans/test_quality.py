from coursetally.plans.quality import constraints, feeds, queries, sql
from coursetally.schemas import REQUIRED_SALE_FIELDS
from tests.examples import clean_orders, dirty_orders
from tests.support import assert_matches_sql, assert_rows, parametrize_sql_cases


@parametrize_sql_cases(
    (queries.check_unique, sql.REPEATED_ORDER_IDS),
    (queries.check_not_null, sql.NULL_COUNTS),
    (queries.check_column_types, sql.LAYOUT_MISFITS),
    (queries.check_load_constraints, sql.LOAD_VIOLATIONS),
    (queries.batch_stream_reconciliation, sql.FEED_DISAGREEMENTS),
    (queries.late_arrival_report, sql.LATE_ARRIVALS),
    (queries.message_key_profile, sql.MESSAGE_KEY_PROFILE),
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    assert_matches_sql(query(spark, folder), statement, folder)


def test_checks_report_violations_only_for_dirty_rows(spark):
    clean = clean_orders(spark)
    dirty = dirty_orders(spark)
    assert constraints.count_duplicate_key_versions(clean, "order_id").isEmpty()
    assert constraints.count_nulls(clean, REQUIRED_SALE_FIELDS).isEmpty()
    assert_rows(
        constraints.count_duplicate_key_versions(dirty, "order_id"), [("O20", 2, 1)]
    )
    null_counts = constraints.count_nulls(dirty, REQUIRED_SALE_FIELDS)
    assert_rows(null_counts, [(name, 1) for name in REQUIRED_SALE_FIELDS])


def test_reconciliation_ignores_duplicates(spark):
    orders = dirty_orders(spark)
    assert feeds.reconcile(orders, orders.union(orders)).isEmpty()
