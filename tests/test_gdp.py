import pytest

from pyspark.sql import functions as F

from rivulet.plans import gdp
from tests.conftest import assert_same_rows, duck

CASES = [
    (gdp.gdp_name_length, gdp.GDP_NAME_LENGTH_SQL),
    (gdp.gdp_year_below, gdp.GDP_YEAR_BELOW_SQL),
    (gdp.gdp_s_without_a, gdp.GDP_S_WITHOUT_A_SQL),
    (gdp.gdp_country_year_range, gdp.GDP_COUNTRY_YEAR_RANGE_SQL),
    (gdp.gdp_country_series, gdp.GDP_COUNTRY_SERIES_SQL),
    (gdp.gdp_below_threshold, gdp.GDP_BELOW_THRESHOLD_SQL),
    (gdp.gdp_in_list_year, gdp.GDP_IN_LIST_YEAR_SQL),
    (gdp.gdp_in_list_flag, gdp.GDP_IN_LIST_FLAG_SQL),
    (gdp.gdp_short_names, gdp.GDP_SHORT_NAMES_SQL),
    (gdp.gdp_names_ending_l, gdp.GDP_NAMES_ENDING_L_SQL),
    (gdp.gdp_united_names, gdp.GDP_UNITED_NAMES_SQL),
    (gdp.gdp_above_reference, gdp.GDP_ABOVE_REFERENCE_SQL),
    (gdp.gdp_top_year, gdp.GDP_TOP_YEAR_SQL),
    (gdp.gdp_lowest_positive, gdp.GDP_LOWEST_POSITIVE_SQL),
    (gdp.gdp_shortest_names, gdp.GDP_SHORTEST_NAMES_SQL),
    (gdp.gdp_longest_names, gdp.GDP_LONGEST_NAMES_SQL),
    (gdp.gdp_year_total, gdp.GDP_YEAR_TOTAL_SQL),
    (gdp.gdp_country_average, gdp.GDP_COUNTRY_AVERAGE_SQL),
    (gdp.gdp_country_count, gdp.GDP_COUNTRY_COUNT_SQL),
    (gdp.gdp_count_above, gdp.GDP_COUNT_ABOVE_SQL),
    (gdp.gdp_pair_total, gdp.GDP_PAIR_TOTAL_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gdp_matches_sql(spark, query, sql, folder):
    import os
    from tests.conftest import data_root
    base = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, base), duck(base), sql)


def test_scalar_subquery_rejects_two_reference_rows(spark):
    rows = [("Germany", "DEU", 2015, 1.0), ("Germany", "DEU", 2015, 2.0),
            ("France", "FRA", 2010, 5.0)]
    df = spark.createDataFrame(rows, "Country string, Code string, Year int, GDP float")
    with pytest.raises(Exception):
        gdp.above_reference(df).collect()


def test_scalar_subquery_missing_reference_gives_no_rows(spark):
    rows = [("France", "FRA", 2010, 5.0)]
    df = spark.createDataFrame(rows, "Country string, Code string, Year int, GDP float")
    assert gdp.above_reference(df).count() == 0


def test_sql_session_answers_every_question(spark, data_dir):
    found = {name: [] for name in gdp.SESSION}
    for row in gdp.gdp_sql_session(spark, data_dir).collect():
        found[row.question].append(row.answer)
    for name, answers in found.items():
        single = getattr(gdp, f"gdp_{name}")(spark, data_dir)
        expected = single.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).collect()
        assert sorted(answers) == sorted(r[0] for r in expected), name
