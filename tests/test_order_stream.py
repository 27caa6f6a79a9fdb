import os

import pytest

from rivulet.plans import order_stream, orders
from tests.conftest import assert_same_rows, data_root, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return os.path.join(data_root(), request.param)


def test_stream_decode_equals_batch_sql(spark, base):
    assert_same_rows(order_stream.order_stream_decode(spark, base), duck(base),
                     orders.DECODED_ORDERS_SQL)


def test_running_totals_match_sql(spark, base):
    con = duck(base)
    out = order_stream.order_stream_analytics(spark, base)
    assert_same_rows(out.where("dimension = 'card_type'").select("label", "total_sales"),
                     con, orders.CARD_SALES_TOTALS_SQL)
    assert_same_rows(out.where("dimension = 'country'").select("label", "total_sales"),
                     con, orders.COUNTRY_SALES_TOTALS_SQL)


def test_archive_folders_follow_event_time(spark, data_dir):
    archive = order_stream.order_hourly_archive(spark, data_dir)
    files = archive.selectExpr("input_file_name() AS f", "partition_date", "partition_hour")
    bad = files.where(
        "NOT (f LIKE concat('%partition_date=', coalesce(cast(partition_date AS string), "
        "'__HIVE_DEFAULT_PARTITION__'), '/partition_hour=', coalesce(cast(partition_hour AS string), "
        "'__HIVE_DEFAULT_PARTITION__'), '/%'))")
    assert bad.count() == 0
