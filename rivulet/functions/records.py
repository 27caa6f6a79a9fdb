"""Decoding and shaping of messages and landed API responses.

Everything here is a projection over built-in expressions: no Python runs per
row, the functions work unchanged on batch and streaming frames, and Catalyst
prunes JSON and struct fields the caller does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.sources.schemas import ORDER_VALUE, PROFILE_FIELDS, PROFILE_VALUE

ENVELOPE_KEEP = ["topic", "partition", "offset", "timestamp"]

ORDER_TEXT_FIELDS = ["order_product_name", "order_card_type", "order_datetime",
                     "order_country_name", "order_city_name", "order_ecommerce_website_name"]

ORDER_COLUMNS = ["order_id", "order_product_name", "order_card_type", "order_amount",
                 "order_datetime", "order_country_name", "order_city_name",
                 "order_ecommerce_website_name"]

MONEY = "decimal(18,2)"


def json_decode(df: DataFrame, schema, keep=ENVELOPE_KEEP, column: str = "value") -> DataFrame:
    """Parse a UTF-8 JSON column with a declared schema and flatten it.

    A member of the wrong kind becomes null on its own; a value that is not
    valid JSON gives nulls in every field, also one that is valid but for
    what follows the object or for single quotes.
    """
    # As the only element of an array, the object must end where the value ends.
    listed = F.concat(F.lit("["), F.col(column).cast("string"), F.lit("]"))
    data = F.from_json(listed, T.ArrayType(_struct(schema)), {"allowSingleQuotes": "false"})
    return (df.select(*keep, data.alias("_data"))
            .select(*keep, F.when(F.size("_data") == 1, F.get("_data", F.lit(0))).alias("_data"))
            .select(*keep, "_data.*"))


def _struct(schema) -> T.StructType:
    return schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)


def event_date(text: Column) -> Column:
    """Date of a text that starts with ``yyyy-MM-dd`` (a full or bare date),
    else null."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}"),
                  F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def event_hour(text: Column) -> Column:
    """Hour of a text that is exactly ``yyyy-MM-dd HH:mm:ss``, else null.

    The hour is read from the text itself, so it never depends on the session
    time zone; the parse only validates the value.
    """
    exact = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z")
    valid = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return F.when(exact & valid, F.substring(text, 12, 2).cast("int"))


def date_hour_columns(df: DataFrame, column: str = "order_datetime") -> DataFrame:
    """Add ``partition_date`` and ``partition_hour`` from an event-time text."""
    text = F.col(column)
    return df.withColumns({"partition_date": event_date(text),
                           "partition_hour": event_hour(text)})


def decode_orders(messages: DataFrame) -> DataFrame:
    """Order messages in the broker envelope to typed order rows.

    Keeps topic, partition, offset and the broker timestamp; the amount becomes
    an exact 2-decimal number when it is a number or numeric text, null
    otherwise; event date and hour are added for the archive layout.
    """
    rows = json_decode(messages, ORDER_VALUE)
    rows = rows.withColumn("order_amount", F.expr(f"try_cast(trim(order_amount) AS {MONEY})"))
    return date_hour_columns(rows.select(*ENVELOPE_KEEP, *ORDER_COLUMNS))


def decode_profiles(messages: DataFrame, keep=ENVELOPE_KEEP) -> DataFrame:
    """Profile messages to nine typed fields; a quoted postcode is null."""
    return json_decode(messages, PROFILE_VALUE, keep=keep)


def json_encode(df: DataFrame, key: Column | None, cols) -> DataFrame:
    """Rows to ``(key, value)`` records; null fields are left out of the JSON."""
    key = key if key is not None else F.lit(None).cast("binary")
    return df.select(key.alias("key"), F.to_json(F.struct(*cols)).alias("value"))


def md5_bucket(text: Column, buckets: int = 100) -> Column:
    """A reproducible bucket: the first 8 hex digits of MD5 of the text, as an
    integer, modulo ``buckets``.  Independent of row order and partitioning."""
    return (F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def flatten_plays(pulls: DataFrame) -> DataFrame:
    """One row per item of every recently-played pull.

    ``artist_name`` is the first artist of the album (null when the list is
    empty); ``timestamp`` is the day, the first ten characters of played_at.
    """
    item = F.col("_item")
    return (pulls.select("pull_id", "account_id", "pulled_at", "after_ms",
                         F.posexplode("items").alias("position", "_item"))
            .select("pull_id", "account_id", "pulled_at", "after_ms",
                    F.col("position").cast("int").alias("position"),
                    item["track"]["name"].alias("song_name"),
                    F.get(item["track"]["album"]["artists"], 0)["name"].alias("artist_name"),
                    item["played_at"].alias("played_at"),
                    F.substring(item["played_at"], 1, 10).alias("timestamp"),
                    item["track"]["id"].alias("track_id")))


def played_instant(text: Column) -> Column:
    """An ISO-8601 UTC instant with or without milliseconds; null when the text
    cannot be read."""
    return F.coalesce(F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
                      F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))


def digits_to_int(text: Column) -> Column:
    """Integer value of a text made only of digits (leading zeros lost), else null."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int"))


def full_name(name: Column) -> Column:
    """``Title. First Last`` of a profile's name; null if a part is missing."""
    return F.concat(name["title"], F.lit(". "), name["first"], F.lit(" "), name["last"])


def flatten_profiles(fetches: DataFrame) -> DataFrame:
    """The first person of each non-empty profile response as nine typed fields."""
    person = F.get(F.col("results"), 0)
    name, loc = person["name"], person["location"]
    return (fetches.where(F.size("results") > 0)
            .select("fetch_id", "fetched_at",
                    full_name(name).alias("full_name"),
                    person["gender"].alias("gender"),
                    F.concat(loc["street"]["number"].cast("string"), F.lit(", "),
                             loc["street"]["name"]).alias("location"),
                    loc["city"].alias("city"),
                    loc["country"].alias("country"),
                    digits_to_int(loc["postcode"]).alias("postcode"),
                    loc["coordinates"]["latitude"].try_cast("float").alias("latitude"),
                    loc["coordinates"]["longitude"].try_cast("float").alias("longitude"),
                    person["email"].alias("email")))


def encode_profiles(profiles: DataFrame, *carried: str) -> DataFrame:
    """Flattened profiles to ``(fetch_id, key, value)`` messages and ``carried`` columns."""
    return profiles.select("fetch_id", *carried, F.lit(None).cast("binary").alias("key"),
                           F.to_json(F.struct(*PROFILE_FIELDS)).alias("value"))


def format_order_events(orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Shape an order table as order messages in the topic's JSON format.

    Orders join their customer and nation; both joins are on keys the order
    side holds, so Spark may broadcast the small dimension sides when their
    size statistics allow it, else it sort-merge joins.
    """
    o, c, n = orders.alias("o"), customer.alias("c"), nation.alias("n")
    joined = (o.join(c, F.col("o.o_custkey") == F.col("c.c_custkey"))
              .join(n, F.col("c.c_nationkey") == F.col("n.n_nationkey")))
    key = F.col("o.o_orderkey")
    start = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    when = F.timestamp_add("SECOND", (key * 997) % 172800, start)
    body = F.struct(
        key.alias("order_id"),
        F.col("c.c_mktsegment").alias("order_product_name"),
        F.concat(F.lit("card-"), (key % 6).cast("string")).alias("order_card_type"),
        F.round(F.col("o.o_totalprice"), 2).alias("order_amount"),
        F.date_format(when, "yyyy-MM-dd HH:mm:ss").alias("order_datetime"),
        F.col("n.n_name").alias("order_country_name"),
        F.concat(F.lit("city-"), (F.col("c.c_custkey") % 3).cast("string")).alias("order_city_name"),
        F.concat(F.lit("site-"), (key % 4).cast("string")).alias("order_ecommerce_website_name"))
    return joined.select(key.alias("order_id"), F.to_json(body).alias("value"))
