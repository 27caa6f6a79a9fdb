"""Curated orders, profile versions, published profiles, rebuilt play tables, ages and clusters."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.ml.features import group_mean_fill
from rivulet.plans import orders, passengers, plays, profiles
from rivulet.session import run_folder
from rivulet.sources.keyed import table_drop, table_exists
from tests.conftest import assert_same_rows, data_root, duck

CASES = [
    (orders.orders_curated, orders.ORDERS_CURATED_SQL),
    (profiles.profile_history, profiles.PROFILE_HISTORY_SQL),
    (passengers.passenger_age_group_fill, passengers.PASSENGER_AGE_GROUP_FILL_SQL),
    (plays.play_tables_rebuild, plays.PLAY_TABLES_REBUILD_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, query, sql, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, base), duck(base), sql, digits=4)


def test_each_order_is_in_one_table_with_its_reason(spark):
    """Made-up orders: re-sent, without id, amount or readable time, and a city of two countries."""
    rows = [(0, 1, "5", "2024-06-01 10:00:00", "x", "A"), (1, 1, "7", "01/06/2024 10:30", None, "A"),
            (2, None, "5", "2024-06-01", "x", "A"), (3, None, "5", "2024-06-01", "x", "A"), (4, 2, None, "2024-06-01", "x", "A"),
            (5, 3, "5", "31/02/2024 10:00", "x", "A"), (6, 4, "5", "2024-06-02", "y", "A"), (7, 5, "5", "2024-06-02", "x", "A"),
            (8, 6, "5", "2024-06-02\n", "x", None), (9, 7, "5", "2024-06-02", "x", None), (10, 8, "5", "2024-06-02 10:00:60", "x", "A")]
    table = spark.createDataFrame(rows, "offset long, order_id long, order_amount string, order_datetime string, "
                                        "order_country_name string, order_city_name string").selectExpr(
        "*", "'t' topic", "0 partition", "timestamp_seconds(offset) timestamp", "'p' order_product_name",
        "'c' order_card_type", "'w' order_ecommerce_website_name").withColumn("order_amount", F.col("order_amount").cast("decimal(18,2)"))
    clean, rejects = orders.curate_orders(table, run_folder(spark, "curated-test"))
    assert {r.order_id: (int(r.order_amount), r.country, r.deliveries) for r in clean.collect()} == {
        1: (7, "x", 2), 4: (5, "x", 1), 5: (5, "x", 1), 7: (5, None, 1)}
    assert sorted((r.offset, r.reason) for r in rejects.collect()) == [
        (2, "no order id"), (3, "no order id"), (4, "no amount"), (5, "no event time"), (8, "no event time"), (10, "no event time")]


def test_versions_of_one_busy_name(spark):
    """Made-up records of one name whose city changes back and forth, nulls included."""
    cities = ["a", "a", None, None, "a", "b"] * 50
    rows = [("n", None, None, city, None, None, None, None, None, k) for k, city in enumerate(cities)]
    table = spark.createDataFrame(rows, "full_name string, gender string, location string, city string, country string, "
                                        "postcode int, latitude float, longitude float, email string, offset long").selectExpr(
        "*", "0 partition", "timestamp_seconds(offset) timestamp").repartition(6)
    found = profiles.profile_versions(table).orderBy("version").collect()
    assert [(r.version, r.city, r.records) for r in found[:5]] == [(1, "a", 2), (2, None, 2), (3, "a", 1), (4, "b", 1), (5, "a", 2)]
    assert [r.valid_to for r in found[:-1]] == [r.valid_from for r in found[1:]] and found[-1].valid_to is None
    assert sum(r.records for r in found) == len(cities)


def test_a_record_delivered_again_counts_once_in_a_history(spark):
    """Made-up records of two topics; all are delivered twice, some have no name or no fields."""
    rows = [("t", 0, "n", "a"), ("t", 1, "n", "a"), ("u", 1, "n", "a"), ("t", 2, None, "a"), ("t", 3, "n", None), ("t", 4, "", "a")]
    table = spark.createDataFrame(rows * 2, "topic string, offset long, full_name string, city string").selectExpr(
        "*", "0 partition", "timestamp_seconds(offset) timestamp", *[f"cast(null as {kind}) {name}" for name, kind in (
            ("gender", "string"), ("location", "string"), ("country", "string"), ("postcode", "int"), ("latitude", "float"),
            ("longitude", "float"), ("email", "string"))])
    found = profiles.profile_versions(table.repartition(4)).collect()
    assert sorted((r.full_name, r.version, r.city, r.records) for r in found) == [("", 1, "a", 1), ("n", 1, "a", 3), ("n", 2, None, 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_published_profiles_keep_each_names_order(spark, folder):
    base = os.path.join(data_root(), folder)
    out = profiles.profile_topic_publish(spark, base)
    assert_same_rows(out.drop("partition", "offset"), duck(base), profiles.PROFILE_TOPIC_SQL, digits=4)


def test_a_second_publish_comes_after_the_first(spark, small_dir):
    fetches, topic = profiles.load_fetches(spark, small_dir), f"{run_folder(spark, 'publish-test')}/topic"
    early = F.col("fetched_at") < "2024-06-15"
    for part in (fetches.where(early), fetches, fetches):
        profiles.publish_profiles(part, topic)
    times = profiles.flatten_fetches(fetches).select("fetch_id", "fetched_at", "full_name")
    sent = spark.read.parquet(topic).withColumn("fetch_id", profiles.fetch_of_key()).join(times, "fetch_id").toPandas()
    assert len(sent) == times.count() and not sent.duplicated(["partition", "offset"]).any()
    for _, own in sent.dropna(subset="full_name").groupby("full_name"):
        assert own.partition.nunique() == 1
        assert own.sort_values("offset").fetch_id.tolist() == own.sort_values(["fetched_at", "fetch_id"]).fetch_id.tolist()


def test_dropped_tables_are_gone_and_foreign_ones_refused(spark, small_dir):
    target = run_folder(spark, "drop-test")
    pulls = plays.load_pulls(spark, small_dir)
    first = plays.load_play_history(pulls, target).daily_counts.collect()
    again = plays.rebuild_play_tables(pulls, target).daily_counts.collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    table_drop(spark, f"{target}/daily_counts")
    assert not table_exists(spark, f"{target}/daily_counts")
    for drop in (lambda: table_drop(spark, f"{target}/daily_counts"), lambda: plays.rebuild_play_tables(pulls, target)):
        with pytest.raises(FileNotFoundError):
            drop()
    assert table_exists(spark, f"{target}/plays")
    spark.range(1).write.parquet(f"{target}/other")
    with pytest.raises(PermissionError):
        table_drop(spark, f"{target}/other")


def test_group_means_fill_null_and_nan(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", None), ("a", float("nan")), ("b", None), (None, 4.0), (None, None)]
    found = group_mean_fill(spark.createDataFrame(rows, "g string, v double"), "v", "g", "filled").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        ("a", 1.0, False), ("a", 2.0, False), ("a", 2.0, True), ("a", 2.0, True), ("b", None, False), (None, 4.0, False), (None, 4.0, True)]))
