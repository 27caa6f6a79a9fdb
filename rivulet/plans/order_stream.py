"""Order stream jobs run over a landed topic table: the table is replayed as a
file stream, the streaming job writes its sinks under a new folder of the
session's shared root, and the plan reads the committed result back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.records import decode_orders
from rivulet.session import run_folder
from rivulet.sources.messages import landed_topic_stream
from rivulet.streaming import orders as job
from rivulet.streaming.profiles import KeyedUpsertTable, upsert_sink
from rivulet.streaming.watch import watch


def _run(spark: SparkSession, base_dir: str, purpose: str, **which) -> job.OrderJobPaths:
    paths = job.OrderJobPaths(run_folder(spark, purpose))
    job.order_analytics(landed_topic_stream(spark, base_dir, "order_messages"), paths, **which)
    return paths


def order_stream_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topic consumed as a checkpointed stream, decoded, each record once."""
    paths = _run(spark, base_dir, "order-decode", card=False, country=False)
    return job.read_archive(spark, paths.archive)


def order_hourly_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Parquet archive by event date and hour, read back after the run."""
    paths = _run(spark, base_dir, "order-archive", card=False, country=False)
    return job.read_archive(spark, paths.archive)


def card_sales_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = _run(spark, base_dir, "card-totals", country=False)
    return job.final_totals(job.read_changelog(spark, paths.card_log)).select(
        F.col("label").alias("card_type"), "total_sales")


def country_sales_running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    paths = _run(spark, base_dir, "country-totals", card=False)
    return job.final_totals(job.read_changelog(spark, paths.country_log)).select(
        F.col("label").alias("country"), "total_sales")


def order_stream_analytics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final running totals of both dimensions after the whole job ran."""
    paths = _run(spark, base_dir, "order-job")
    card = job.final_totals(job.read_changelog(spark, paths.card_log))
    country = job.final_totals(job.read_changelog(spark, paths.country_log))
    return (card.select(F.lit("card_type").alias("dimension"), "label", "total_sales")
            .unionByName(country.select(F.lit("country").alias("dimension"), "label",
                                        "total_sales")))


def totals_per_order(orders: DataFrame) -> DataFrame:
    """Orders and exact sales per card type and per country, from one row per order."""
    labels = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(key).alias("label"))
                       for name, key in (("card_type", "order_card_type"), ("country", "order_country_name"))])
    return orders.select("order_amount", F.explode(labels).alias("of")).groupBy("of.dimension", "of.label").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_amount").cast("double").alias("total_sales"))


def sales_totals_per_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals over the latest record of every order, however often and late it was sent again.

    The stream keeps a table keyed on the order; a later record replaces the earlier one, so
    what that one added is gone from the totals.
    """
    root = run_folder(spark, "totals-per-order")
    table = KeyedUpsertTable(f"{root}/orders", "order_id", value_cols=["order_amount", "order_card_type", "order_country_name"])
    stream = decode_orders(landed_topic_stream(spark, base_dir, "order_messages"))
    watch([upsert_sink(stream, table, f"{root}/checkpoint")])
    return totals_per_order(table.current(spark))
