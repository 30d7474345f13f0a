from coursetally.plans.affinity import queries, sql
from tests.support import assert_matches_sql, get_data_folder, parametrize_sql_cases

CASES = parametrize_sql_cases(
    (queries.courses_bought_together, sql.BOUGHT_TOGETHER),
    (queries.course_bundles, sql.BUNDLES),
    (queries.similar_audiences, sql.SIMILAR_AUDIENCES),
)


@CASES
def test_query_matches_reference_sql(spark, folder, query, statement):
    assert_matches_sql(query(spark, folder), statement, folder)


@CASES
def test_query_matches_reference_sql_on_larger_catalog(spark, query, statement):
    folder = get_data_folder("sf0.01")
    assert_matches_sql(query(spark, folder), statement, folder)
