import os

import pytest

from rivulet.plans import sales_log
from tests.conftest import assert_same_rows, data_root, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_batch_totals(spark, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(sales_log.latest_batch_totals(spark, base), duck(base),
                     sales_log.LATEST_BATCH_TOTALS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dashboard_series(spark, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(sales_log.sales_dashboard_series(spark, base), duck(base),
                     sales_log.SALES_DASHBOARD_SERIES_SQL)


def test_empty_changelog_gives_no_rows(spark):
    empty = spark.createDataFrame([], "id long, batch_no int, card_type string, total_sales double")
    from rivulet.operators.relational import latest_batch
    assert latest_batch(empty).count() == 0
    assert sales_log.sales_series(empty, "card_type", "card_type").count() == 0
