import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coursetally.functions.csv_text import split_fields, unquote

FIELD_STRATEGY = st.text(alphabet='a,"\\ \t\x00 \u0085é\U0001f3a8', max_size=6)


def parse_csv_lines(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    return [
        row[0]
        for row in df.select(
            F.transform(split_fields(F.col("line")), unquote)
        ).collect()
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(FIELD_STRATEGY, min_size=1, max_size=5), min_size=20, max_size=40
    ),
    st.booleans(),
)
def test_csv_writer_output_round_trips(spark, records, quote_all):
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerows(records)
    lines = buffer.getvalue().split("\r\n")[:-1]
    assert parse_csv_lines(spark, lines) == [
        [field or None for field in record] for record in records
    ]


def test_unterminated_quote_returns_null(spark):
    assert parse_csv_lines(spark, ['a,"b', '"a,b', 'a,"b""', '"']) == [None] * 4


def test_long_field_is_not_truncated(spark):
    assert parse_csv_lines(spark, ['x,"' + 'a""' * 100_000 + '"']) == [
        ["x", 'a"' * 100_000]
    ]
