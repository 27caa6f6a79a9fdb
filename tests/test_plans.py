"""Physical-plan checks: pushdown, join shapes, and no Python evaluation."""

import pytest

from rivulet.plans import gdp, orders, passengers, plays, profiles, ratings, sales_log


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    text = plan_text(gdp.gdp_country_year_range(spark, data_dir))
    assert "PushedFilters: [IsNotNull(Country), IsNotNull(Year), EqualTo(Country,Vietnam)" in text
    assert "ReadSchema: struct<Country:string,Year:int,GDP:float>" in text


def test_only_needed_message_columns_are_read(spark, data_dir):
    text = plan_text(orders.country_sales_by_hour(spark, data_dir))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in text


def test_sorted_limit_is_a_top_k(spark, data_dir):
    assert "TakeOrderedAndProject" in plan_text(gdp.gdp_top_year(spark, data_dir))


def test_unseen_titles_is_an_anti_join(spark, data_dir):
    text = plan_text(ratings.unseen_titles(spark, data_dir))
    assert "LeftAnti" in text and "CartesianProduct" not in text


def test_latest_batch_broadcasts_only_the_maximum(spark, data_dir):
    text = plan_text(sales_log.latest_batch_totals(spark, data_dir))
    assert "LeftSemi" in text and "BroadcastExchange" in text


@pytest.mark.parametrize("query", [
    orders.country_sales_by_hour, plays.daily_artist_counts, plays.top_artist_per_day,
    plays.play_quality_gate, profiles.flatten_profiles, profiles.profile_message_encode,
    passengers.passenger_features_full, passengers.fare_roc_curve,
    passengers.passenger_age_density, passengers.passenger_age_histogram,
])
def test_no_python_evaluation(spark, data_dir, query):
    text = plan_text(query(spark, data_dir))
    assert "EvalPython" not in text and "PythonUDF" not in text
