"""Batch views of the order topic: decoded rows, hourly country sales, and
the order table shaped as topic messages.

The landed topic holds exact copies of some records (same topic, partition
and offset).  Each plan removes them with one shuffle on that key, after the
JSON is decoded and pruned to the columns the plan needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.records import MONEY, decode_orders, format_order_events
from rivulet.session import run_folder
from rivulet.sources.tables import read_table

RECORD_KEY = ["topic", "partition", "offset"]


def decoded_orders(spark: SparkSession, base_dir: str, columns=None) -> DataFrame:
    """Every record of the landed order topic once, decoded and typed.

    Repeated records are exact copies, so a distinct over the record key and
    the wanted columns removes them: a hash aggregate that combines copies
    map-side, and only the wanted JSON members are extracted.
    """
    decoded = decode_orders(read_table(spark, base_dir, "order_messages"))
    if columns is not None:
        decoded = decoded.select(*RECORD_KEY, *[c for c in columns if c not in RECORD_KEY])
    return decoded.distinct()


def sales_by_hour(orders: DataFrame) -> DataFrame:
    """Orders and exact sales per event date, hour and country (nulls are
    groups).  Partial aggregation runs before the shuffle, so a country that
    carries a large share of orders adds one row per task, not its orders."""
    return (orders.groupBy("partition_date", "partition_hour",
                           F.col("order_country_name").alias("country"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count("order_amount").alias("amount_rows"),
                 F.sum("order_amount").cast("double").alias("total_sales")))


def country_sales_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    wanted = ["partition_date", "partition_hour", "order_country_name", "order_amount"]
    return sales_by_hour(decoded_orders(spark, base_dir, wanted))


def event_instant(text) -> F.Column:
    """The event time of an exact ``yyyy-MM-dd HH:mm:ss`` text, read as UTC
    whatever the session time zone; null for any other text."""
    def part(start: int, length: int) -> F.Column:
        return F.substring(text, start, length).cast("int")

    # A 60th second would be taken for the next minute.
    exact = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\z")
    return F.when(exact, F.try_make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2),
                                              part(15, 2), part(18, 2), F.lit("UTC")))


def any_event_instant(text) -> F.Column:
    """As ``event_instant``, also for ``dd/MM/yyyy HH:mm`` and for a bare date, its midnight."""
    full = F.regexp_replace(text, r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2})\z", "$3-$2-$1 $4:00")
    return event_instant(F.regexp_replace(full, r"^(\d{4}-\d{2}-\d{2})\z", "$1 00:00:00"))


def late_events(orders: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per event date and hour: orders, orders with a readable event time,
    orders that reached the broker more than ``late_after_seconds`` after
    their event time, and the largest such delay in hours."""
    delay = (F.unix_micros("timestamp") - F.unix_micros(event_instant(F.col("order_datetime")))) / 1e6
    late = delay > late_after_seconds
    return (orders.withColumn("_delay", delay)
            .groupBy("partition_date", "partition_hour")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count("_delay").alias("timed_orders"),
                 F.count_if(F.col("_delay") > late_after_seconds).alias("late_orders"),
                 (F.max(F.when(late, F.col("_delay"))) / 3600.0).alias("max_delay_hours")))


def order_late_events(spark: SparkSession, base_dir: str) -> DataFrame:
    wanted = ["timestamp", "order_datetime", "partition_date", "partition_hour"]
    return late_events(decoded_orders(spark, base_dir, wanted))


def resent_orders(orders: DataFrame) -> DataFrame:
    """Orders delivered under more than one offset: how many records carry
    the order id and the first and last broker time among them."""
    return (orders.where(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("timestamp").alias("first_sent"), F.max("timestamp").alias("last_sent"))
            .where(F.col("deliveries") > 1))


def order_resent_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return resent_orders(decoded_orders(spark, base_dir, ["order_id", "timestamp"]))


CURATED = ["order_product_name", "order_card_type", "order_amount", "order_datetime",
           "order_country_name", "order_city_name", "order_ecommerce_website_name"]


def judged_orders(orders: DataFrame) -> DataFrame:
    """The latest row of each order with its deliveries, event time and why it is rejected.

    Rows without an order id cannot be told apart as orders, so each is rejected.
    """
    order = F.struct("timestamp", "partition", "offset")
    latest = orders.where("order_id is not null").groupBy("order_id").agg(
        F.max_by(F.struct(*RECORD_KEY, *CURATED), order).alias("row"), F.count(F.lit(1)).alias("deliveries"))
    unnamed = orders.where("order_id is null").select(
        "order_id", F.struct(*RECORD_KEY, *CURATED).alias("row"), F.lit(1).cast("long").alias("deliveries"))
    rows = latest.unionByName(unnamed).select("order_id", "row.*", "deliveries")
    timed = rows.withColumn("event_time", any_event_instant(F.col("order_datetime")))
    return timed.withColumn("reason", F.when(F.col("order_id").isNull(), "no order id")
                            .when(F.col("order_amount").isNull(), "no amount")
                            .when(F.col("event_time").isNull(), "no event time"))


def usual_countries(orders: DataFrame) -> DataFrame:
    """The country that a city's orders name most often: city, country; ties to the smallest."""
    named = orders.where("order_city_name is not null and order_country_name is not null")
    return (named.groupBy(F.col("order_city_name").alias("city"), F.col("order_country_name").alias("country")).count()
            .groupBy("city").agg(F.min_by("country", F.struct(-F.col("count"), "country")).alias("country")))


def curate_orders(orders: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Writes each order to the clean or to the rejects table under ``folder``; returns both.

    The topic is decoded once: one job judges all orders and routes them by the outcome.
    """
    spark = orders.sparkSession
    (judged_orders(orders).withColumn("outcome", F.when(F.col("reason").isNull(), "clean").otherwise("rejected"))
     .write.partitionBy("outcome").parquet(f"{folder}/judged"))
    judged = spark.read.parquet(f"{folder}/judged")
    good = judged.where("outcome = 'clean'")
    clean = good.join(usual_countries(good), F.col("order_city_name") == F.col("city"), "left").select(
        "order_id", "order_product_name", "order_card_type", "order_amount", "event_time", "country",
        "order_city_name", "order_ecommerce_website_name", "deliveries")
    clean.write.parquet(f"{folder}/orders")
    judged.where("outcome = 'rejected'").drop("outcome").write.parquet(f"{folder}/rejects")
    return spark.read.parquet(f"{folder}/orders"), spark.read.parquet(f"{folder}/rejects")


def orders_curated(spark: SparkSession, base_dir: str) -> DataFrame:
    """One clean row per order; orders that can't be used are set aside with the reason."""
    return curate_orders(decoded_orders(spark, base_dir), run_folder(spark, "orders-curated"))[0]


def sales_report(orders: DataFrame) -> DataFrame:
    """Sales of curated orders per day: in total, per country and per city.

    Orders are summed once per day, city and product; all levels are made of those sums.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int"))
    sums = orders.groupBy(day.alias("day"), "country", F.col("order_city_name").alias("city"),
                          F.col("order_product_name").alias("product")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_amount").alias("sales"))
    none = F.lit(None).cast("string")
    levels = F.array(*[F.struct(F.lit(name).alias("level"), country.alias("country"), city.alias("city")) for name, country, city in (
        ("all", none, none), ("country", F.col("country"), none), ("city", F.col("country"), F.col("city")))])
    group = ["day", "level", "country", "city"]
    products = sums.select("day", "product", "orders", "sales", F.explode(levels).alias("of")).groupBy(
        "day", "of.level", "of.country", "of.city", "product").agg(F.sum("orders").alias("orders"), F.sum("sales").alias("sales"))
    best = F.when(F.col("product").isNotNull(), F.struct(-F.col("sales"), "product"))
    report = products.groupBy(*group).agg(
        F.sum("orders").alias("orders"), F.sum("sales").cast("double").alias("total_sales"),
        F.min_by("product", best).alias("top_product"))
    before = report.select(F.date_add("day", 1).alias("next_day"), *[F.col(c).alias(f"of_{c}") for c in group[1:]],
                           F.col("total_sales").alias("previous"))
    same = F.col("day") == F.col("next_day")
    for name in group[1:]:
        same = same & F.col(name).eqNullSafe(F.col(f"of_{name}"))
    return report.join(before, same, "left").select(
        *group, "orders", "total_sales", F.coalesce("previous", F.lit(0.0)).alias("previous_sales"), "top_product")


def daily_sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's sales beside those of the day before, every order counted once."""
    return sales_report(orders_curated(spark, base_dir))


def order_events_from_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return format_order_events(read_table(spark, base_dir, "orders"),
                               read_table(spark, base_dir, "customer"),
                               read_table(spark, base_dir, "nation"))


# Plain-SQL statements of the same results over views named like the tables.
DECODED_ORDERS_SQL = f"""
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
    decode(value) AS v
  FROM order_messages),
j AS (SELECT *, CASE WHEN json_valid(v) THEN v::JSON END AS j FROM m),
f AS (
  SELECT topic, "partition", "offset", "timestamp",
    CASE WHEN json_type(j, '$.order_id') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(j, '$.order_id') AS BIGINT) END AS order_id,
    json_extract_string(j, '$.order_product_name') AS order_product_name,
    json_extract_string(j, '$.order_card_type') AS order_card_type,
    TRY_CAST(trim(json_extract_string(j, '$.order_amount')) AS {MONEY}) AS order_amount,
    json_extract_string(j, '$.order_datetime') AS order_datetime,
    json_extract_string(j, '$.order_country_name') AS order_country_name,
    json_extract_string(j, '$.order_city_name') AS order_city_name,
    json_extract_string(j, '$.order_ecommerce_website_name') AS order_ecommerce_website_name
  FROM j)
SELECT *,
  CASE WHEN regexp_matches(order_datetime, '^\\d{{4}}-\\d{{2}}-\\d{{2}}')
       THEN TRY_CAST(substr(order_datetime, 1, 10) AS DATE) END AS partition_date,
  CASE WHEN regexp_matches(order_datetime, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$')
        AND TRY_STRPTIME(order_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
       THEN CAST(substr(order_datetime, 12, 2) AS INTEGER) END AS partition_hour
FROM f"""

COUNTRY_SALES_BY_HOUR_SQL = f"""
SELECT partition_date, partition_hour, order_country_name AS country,
  count(*) AS orders, count(order_amount) AS amount_rows,
  CAST(sum(order_amount) AS DOUBLE) AS total_sales
FROM ({DECODED_ORDERS_SQL}) GROUP BY ALL"""

CARD_SALES_TOTALS_SQL = f"""
SELECT order_card_type AS card_type, CAST(sum(order_amount) AS DOUBLE) AS total_sales
FROM ({DECODED_ORDERS_SQL}) GROUP BY ALL"""

COUNTRY_SALES_TOTALS_SQL = f"""
SELECT order_country_name AS country, CAST(sum(order_amount) AS DOUBLE) AS total_sales
FROM ({DECODED_ORDERS_SQL}) GROUP BY ALL"""

ORDER_LATE_EVENTS_SQL = f"""
WITH d AS (
  SELECT partition_date, partition_hour,
    epoch("timestamp") - epoch(CASE WHEN partition_hour IS NOT NULL
      THEN TRY_STRPTIME(order_datetime, '%Y-%m-%d %H:%M:%S') END) AS delay
  FROM ({DECODED_ORDERS_SQL}))
SELECT partition_date, partition_hour, count(*) AS orders, count(delay) AS timed_orders,
  count(*) FILTER (WHERE delay > 3600) AS late_orders,
  max(CASE WHEN delay > 3600 THEN delay END) / 3600.0 AS max_delay_hours
FROM d GROUP BY ALL"""

ORDER_RESENT_ORDERS_SQL = f"""
SELECT order_id, count(*) AS deliveries, min("timestamp") AS first_sent, max("timestamp") AS last_sent
FROM ({DECODED_ORDERS_SQL}) WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1"""

ORDER_EVENTS_FROM_ORDERS_SQL = """
SELECT o_orderkey AS order_id, json_object(
  'order_id', o_orderkey,
  'order_product_name', c_mktsegment,
  'order_card_type', 'card-' || (o_orderkey % 6),
  'order_amount', round(o_totalprice, 2),
  'order_datetime', strftime(TIMESTAMP '2024-01-01 00:00:00'
        + to_seconds((o_orderkey * 997) % 172800), '%Y-%m-%d %H:%M:%S'),
  'order_country_name', n_name,
  'order_city_name', 'city-' || (c_custkey % 3),
  'order_ecommerce_website_name', 'site-' || (o_orderkey % 4))::VARCHAR AS value
FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey"""

ORDERS_CURATED_SQL = f"""
WITH d AS ({DECODED_ORDERS_SQL}),
l AS (SELECT *, count(*) OVER (PARTITION BY order_id) AS deliveries,
    row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS place
  FROM d WHERE order_id IS NOT NULL),
e AS (SELECT *, CASE
    WHEN regexp_full_match(order_datetime, '\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d')
      THEN TRY_CAST(order_datetime || '+00' AS TIMESTAMPTZ)
    WHEN regexp_full_match(order_datetime, '\\d{{4}}-\\d\\d-\\d\\d')
      THEN TRY_CAST(order_datetime || ' 00:00:00+00' AS TIMESTAMPTZ)
    WHEN regexp_full_match(order_datetime, '\\d\\d/\\d\\d/\\d{{4}} \\d\\d:\\d\\d')
      THEN TRY_CAST(substr(order_datetime, 7, 4) || '-' || substr(order_datetime, 4, 2) || '-' ||
        substr(order_datetime, 1, 2) || substr(order_datetime, 11) || ':00+00' AS TIMESTAMPTZ) END AS event_time
  FROM l WHERE place = 1),
g AS (SELECT * FROM e WHERE order_amount IS NOT NULL AND event_time IS NOT NULL),
c AS (SELECT order_city_name AS city, order_country_name AS country, row_number() OVER (
    PARTITION BY order_city_name ORDER BY count(*) DESC, order_country_name) AS place
  FROM g WHERE order_city_name IS NOT NULL AND order_country_name IS NOT NULL
  GROUP BY order_city_name, order_country_name)
SELECT order_id, order_product_name, order_card_type, order_amount, event_time, c.country, order_city_name,
  order_ecommerce_website_name, deliveries
FROM g LEFT JOIN c ON c.city = g.order_city_name AND c.place = 1"""

DAILY_SALES_REPORT_SQL = f"""
WITH o AS (SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS day FROM ({ORDERS_CURATED_SQL})),
l AS (SELECT day, 'all' AS level, NULL AS country, NULL AS city, order_product_name AS product, order_amount FROM o
  UNION ALL SELECT day, 'country', country, NULL, order_product_name, order_amount FROM o
  UNION ALL SELECT day, 'city', country, order_city_name, order_product_name, order_amount FROM o),
p AS (SELECT day, level, country, city, product, count(*) AS orders, sum(order_amount) AS sales FROM l GROUP BY ALL),
r AS (SELECT day, level, country, city, sum(orders) AS orders, sum(sales) AS sales,
    arg_min(product, (-sales, product)) FILTER (product IS NOT NULL) AS top_product FROM p GROUP BY ALL)
SELECT r.day, r.level, r.country, r.city, r.orders, CAST(r.sales AS DOUBLE), CAST(coalesce(b.sales, 0) AS DOUBLE), r.top_product
FROM r LEFT JOIN r b ON b.day + 1 = r.day AND b.level = r.level AND b.country IS NOT DISTINCT FROM r.country
  AND b.city IS NOT DISTINCT FROM r.city"""

SALES_TOTALS_PER_ORDER_SQL = f"""
WITH o AS (SELECT * FROM ({DECODED_ORDERS_SQL}) WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1)
SELECT 'card_type' AS dimension, order_card_type AS label, count(*) AS orders, CAST(sum(order_amount) AS DOUBLE) AS total_sales
FROM o GROUP BY order_card_type
UNION ALL SELECT 'country', order_country_name, count(*), CAST(sum(order_amount) AS DOUBLE) FROM o GROUP BY order_country_name"""
