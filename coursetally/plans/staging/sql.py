"""DuckDB SQL equivalents of the staging queries."""

from coursetally.report_dates import INSERT_TIME

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|)'


def _parse_price_sql(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '-?[0-9]{{1,16}}(\.[0-9][0-9]?)?')
        THEN TRY_CAST({text} AS DECIMAL(18, 2)) END"""


def _parse_by_pattern_sql(text: str, pattern: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} >= '0001'
        THEN TRY_CAST({text} AS TIMESTAMP) END"""


def _parse_date_sql(text: str) -> str:
    return f"CAST({_parse_by_pattern_sql(text, f'{_DATE_PATTERN}( {_TIME_PATTERN})?')} AS DATE)"


def _parse_timestamp_sql(text: str) -> str:
    return _parse_by_pattern_sql(text, f"{_DATE_PATTERN} {_TIME_PATTERN}")


def _split_csv_sql(table: str, field_names: list[str]) -> str:
    """Build SQL that splits each CSV data line into `<name>_text` columns and adds a `complete` flag."""
    pattern = ",".join([_CSV_FIELD_PATTERN] * len(field_names))
    text_cols = ", ".join(
        f"""nullif(CASE WHEN starts_with(f.{name}, '"') THEN replace(f.{name}[2:-2], '""', '"')
            ELSE f.{name} END, '') AS {name}_text"""
        for name in field_names
    )
    return f"""
        SELECT file_name, line_no, complete, {text_cols}
        FROM (SELECT *, regexp_full_match(line_text, '{pattern}') AS complete,
                     regexp_extract(line_text, '^{pattern}$', {field_names}) AS f
              FROM {table} WHERE line_no <> 1 AND line_text <> '')"""


_ORDER_FIELDS = (
    "order_id user_id course_id price payment_status sale_date created_at".split()
)
_VISIT_FIELDS = "connection_id user_id visit_time device viewed_page".split()

TYPED_ORDER_LINES = f"""
SELECT *, price_text IS NOT NULL AND price IS NULL AS bad_price,
       sale_date_text IS NOT NULL AND sale_date IS NULL AS bad_sale_date,
       created_at_text IS NOT NULL AND created_at IS NULL AS bad_created_at
FROM (SELECT *, {_parse_price_sql("price_text")} AS price, {_parse_date_sql("sale_date_text")} AS sale_date,
             {_parse_timestamp_sql("created_at_text")} AS created_at
      FROM ({_split_csv_sql("order_csv_lines", _ORDER_FIELDS)}))
"""

TYPED_VISIT_LINES = f"""
SELECT *, {_parse_timestamp_sql("visit_time_text")} AS visit_time
FROM ({_split_csv_sql("connection_csv_lines", _VISIT_FIELDS)})
"""

WELL_FORMED_ORDER_LINES = f"""
SELECT order_id_text AS order_id, user_id_text AS user_id, course_id_text AS course_id, price,
       payment_status_text AS payment_status, sale_date, created_at
FROM ({TYPED_ORDER_LINES})
WHERE complete AND NOT (bad_price OR bad_sale_date OR bad_created_at)
"""

WELL_FORMED_VISIT_LINES = f"""
SELECT connection_id_text AS connection_id, user_id_text AS user_id, visit_time,
       device_text AS device, viewed_page_text AS viewed_page
FROM ({TYPED_VISIT_LINES})
WHERE complete AND (visit_time_text IS NULL OR visit_time IS NOT NULL)
"""

MESSAGE_OBJECTS = """
SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS doc
FROM (SELECT *, TRY(decode(payload)) AS text FROM sale_messages)
"""

DECODED_EVENTS = f"""
SELECT msg_offset,
       CASE WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN text IS NULL THEN 'not_utf8'
            WHEN doc IS NULL THEN 'not_object'
            WHEN price_text IS NOT NULL AND price IS NULL THEN 'bad_price'
            WHEN day_text IS NOT NULL AND sale_date IS NULL THEN 'bad_date'
            ELSE 'ok' END AS verdict,
       doc ->> 'order_id' AS order_id, doc ->> 'user_id' AS user_id,
       doc ->> 'course_id' AS course_id, price, doc ->> 'payment_status' AS payment_status, sale_date
FROM (SELECT *, {_parse_price_sql("price_text")} AS price, {_parse_date_sql("day_text")} AS sale_date
      FROM (SELECT *, doc ->> 'price' AS price_text, doc ->> 'sale_date' AS day_text
            FROM ({MESSAGE_OBJECTS})))
"""

WELL_FORMED_EVENTS = (
    f"SELECT * EXCLUDE (verdict) FROM ({DECODED_EVENTS}) WHERE verdict = 'ok'"
)

COMPLETED_PAYMENTS = "SELECT * FROM course_orders WHERE payment_status = 'COMPLETED'"

STAGED_FOREIGN_ORDERS = """
SELECT 'ORD_' || o_orderkey AS order_id, 'USER_' || o_custkey AS user_id,
       o_orderpriority AS course_id,
       TRY_CAST(CAST(o_totalprice AS VARCHAR) AS DECIMAL(18, 2)) AS price,
       CASE o_orderstatus WHEN 'F' THEN 'COMPLETED' WHEN 'P' THEN 'CANCELLED' ELSE 'PENDING' END
           AS payment_status,
       CAST(o_orderdate AS DATE) AS sale_date,
       year(o_orderdate)::INT AS sale_year, month(o_orderdate)::INT AS sale_month
FROM orders
"""

FIRST_VISITS = """
SELECT * FROM user_connections WHERE connection_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY connection_id ORDER BY received_at, visit_time, user_id, device, viewed_page) = 1
"""

LATEST_CHANGES = """
SELECT * FROM order_changes WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id DESC) = 1
"""

ORDER_STATUS_HISTORY = """
WITH changes AS (
    SELECT DISTINCT order_id, change_id, changed_at,
           CASE WHEN change_kind = 'DELETE' THEN 'DELETED' ELSE payment_status END AS state
    FROM order_changes WHERE order_id IS NOT NULL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY change_id)
            - row_number() OVER (PARTITION BY order_id, state ORDER BY change_id) AS island
    FROM changes
), runs AS (
    SELECT order_id, state, min(change_id) AS first_id,
           arg_min(changed_at, change_id) AS valid_from, count(*) AS n_changes
    FROM islands GROUP BY order_id, state, island
)
SELECT order_id, (row_number() OVER w)::INT AS version_no, state, valid_from,
       lead(valid_from) OVER w AS valid_to, n_changes
FROM runs WINDOW w AS (PARTITION BY order_id ORDER BY first_id)
"""

DELIVERED_VISIT_TIMES = f"""
SELECT file_name, line_no, visit_time_text AS text, visit_time FROM ({TYPED_VISIT_LINES})
"""

DELIVERED_SALE_DATES = f"""
SELECT file_name, line_no, sale_date_text AS text, sale_date FROM ({TYPED_ORDER_LINES})
"""

DELIVERED_PRICES = (
    f"SELECT file_name, line_no, price_text AS text, price FROM ({TYPED_ORDER_LINES})"
)

FOREIGN_KEYS_AS_TEXT = """
SELECT o_orderkey::VARCHAR AS order_id, o_custkey::VARCHAR AS user_id FROM orders
"""

FOREIGN_ORDER_LABELS = f"""
SELECT order_id, order_id || ' - ' || course_id AS label FROM ({STAGED_FOREIGN_ORDERS})
"""

SALE_MONTHS = """
SELECT order_id, sale_date, year(sale_date)::INT AS sale_year, month(sale_date)::INT AS sale_month
FROM course_orders
"""

VISIT_HOURS = """
SELECT connection_id, visit_time, hour(visit_time)::INT AS visit_hour FROM user_connections
"""

INBOX_INSERT_TIMES = f"""
SELECT inbox_seq, logged_at, coalesce(logged_at, TIMESTAMP '{INSERT_TIME}') AS stored_at
FROM activity_inbox
"""

RECORDING_DELAYS = """
SELECT order_id, (created_at::DATE - sale_date)::INT AS delay_days,
       sale_date + INTERVAL 27 HOUR AS extracted_at
FROM course_orders
"""
