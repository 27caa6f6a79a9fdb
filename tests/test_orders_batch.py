import json
import os

import pytest

from rivulet.functions.records import decode_orders
from rivulet.plans import orders
from tests.conftest import assert_same_rows, data_root, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decoded_orders_match_sql(spark, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(orders.decoded_orders(spark, base), duck(base), orders.DECODED_ORDERS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_country_sales_by_hour_match_sql(spark, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(orders.country_sales_by_hour(spark, base), duck(base),
                     orders.COUNTRY_SALES_BY_HOUR_SQL)


def test_order_events_parse_to_same_json(spark, data_dir):
    got = {r.order_id: json.loads(r.value)
           for r in orders.order_events_from_orders(spark, data_dir).collect()}
    want = {r[0]: json.loads(r[1])
            for r in duck(data_dir).execute(orders.ORDER_EVENTS_FROM_ORDERS_SQL).fetchall()}
    assert got == want


def test_decoding_edge_values(spark):
    # Made-up order records covering quoted, missing and malformed members.
    values = [
        '{"order_id": 1, "order_amount": "12.50", "order_datetime": "2024-06-01 05:06:07"}',
        '{"order_id": 2, "order_amount": "N/A", "order_datetime": "2024-06-02"}',
        '{"order_id": 3, "order_amount": null, "order_datetime": "02/06/2024 10:00"}',
        '{"order_id": 4, "order_amount": 7, "order_country_name": "Brasil "',
        '{"order_id": 5, "order_amount": 3.456, "order_datetime": "2024-06-01 25:00:00"}',
    ]
    rows = [(v.encode(), "t", 0, i, None, 0) for i, v in enumerate(values)]
    df = spark.createDataFrame(
        rows, "value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    out = {r.offset: r for r in decode_orders(df).collect()}
    assert str(out[0].order_amount) == "12.50" and out[0].partition_hour == 5
    assert out[1].order_amount is None and str(out[1].partition_date) == "2024-06-02"
    assert out[1].partition_hour is None
    assert out[2].partition_date is None and out[2].partition_hour is None
    assert out[3].order_id is None and out[3].order_country_name is None
    assert str(out[4].order_amount) == "3.46" and out[4].partition_hour is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_events_match_sql(spark, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(orders.order_late_events(spark, base), duck(base), orders.ORDER_LATE_EVENTS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_resent_orders_match_sql(spark, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(orders.order_resent_orders(spark, base), duck(base),
                     orders.ORDER_RESENT_ORDERS_SQL)
