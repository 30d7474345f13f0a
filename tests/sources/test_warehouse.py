from datetime import datetime
from decimal import Decimal

import pytest

from coursetally.sources.warehouse import (
    CatalogTarget,
    JdbcTarget,
    read_table,
    replace_table,
)
from tests.support import assert_rows

SCHEMA = "name string, amount decimal(38, 2), seen timestamp_ntz"
# Every row has a non-null name because Spark cannot write nulls to a VARCHAR column in Derby.
ROWS = [
    ("서예", Decimal("12345678901234567.89"), datetime(2026, 3, 9, 2, 30)),
    ("", None, None),
]


@pytest.fixture(params=["catalog", "database"])
def target(request, space):
    """Return a catalog or JDBC target. The latter uses embedded Derby, so no server is started."""
    if request.param == "catalog":
        return CatalogTarget(space.table("loaded"))
    return JdbcTarget(f"jdbc:derby:memory:{space.database};create=true", "loaded")


def test_recreate_replaces_target_and_preserves_decimal_precision(spark, target):
    target.recreate(spark.range(3), {})
    target.recreate(spark.createDataFrame(ROWS, SCHEMA), {"name": 2})
    assert_rows(target.read(spark), ROWS)


def test_recreate_enforces_column_lengths_and_keeps_existing_rows_on_failure(
    spark, target
):
    target.recreate(spark.range(2), {})
    with pytest.raises(Exception, match="(?i)length"):
        target.recreate(spark.createDataFrame(ROWS, SCHEMA), {"name": 1})
    assert_rows(target.read(spark), [(0,), (1,)])


@pytest.mark.parametrize("partition_by", [[], ["n"]])
def test_replace_table_keeps_data_on_failure_and_supports_self_overwrite(
    spark, space, partition_by
):
    name = space.table("numbers")
    replace_table(spark.range(2).selectExpr("id", "id + 1 AS n"), name, partition_by)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        replace_table(
            spark.range(9).selectExpr("id", "8 div (8 - id) AS n"), name, partition_by
        )
    for _ in range(3):
        replace_table(
            read_table(spark, name).selectExpr("id", "n * 2 AS n"), name, partition_by
        )
    assert_rows(spark.table(name), [(0, 8), (1, 16)])


def test_jdbc_target_repr_omits_credentials():
    # The URL and password are dummy values.
    assert "hush" not in repr(
        JdbcTarget("jdbc:example://host?password=hush", "t", {"password": "hush"})
    )


def test_replace_table_overwrites_orphaned_files_from_interrupted_write(spark, space):
    spark.range(5).write.parquet(space.path("tables/ranking-a"))
    replace_table(spark.range(2), space.table("ranking"))
    assert_rows(read_table(spark, space.table("ranking")), [(0,), (1,)])
    replace_table(spark.createDataFrame(ROWS, SCHEMA), space.table("ranking"))
    assert_rows(read_table(spark, space.table("ranking")), ROWS)
