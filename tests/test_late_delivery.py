"""Streams give the same result in whatever order and layout their records land."""

from __future__ import annotations

from pyspark.sql import functions as F

from rivulet.plans import order_stream, profiles
from rivulet.session import run_folder
from rivulet.sources.messages import message_source
from rivulet.sources.tables import read_table
from rivulet.streaming import orders as job
from rivulet.streaming import profiles as profile_job
from rivulet.streaming.watch import watch


def weeks_out_of_order(spark, base_dir, table):
    """Lands the weeks 3, 4, 1, 2 of a topic one after the other."""
    landing = run_folder(spark, "late")
    messages = read_table(spark, base_dir, table)
    week = F.least(F.lit(3), F.floor((F.dayofmonth("timestamp") - 1) / 7))
    for part, number in enumerate((2, 3, 0, 1)):
        messages.where(week == number).coalesce(1).write.parquet(f"{landing}/part-{part}")
    return message_source(spark, landing, max_files_per_trigger=1, options={"recursiveFileLookup": "true"})


def as_set(df):
    return {tuple(row) for row in df.collect()}


def test_late_orders_reach_archive_and_totals(spark, small_dir):
    paths = job.OrderJobPaths(run_folder(spark, "late-orders"))
    job.order_analytics(weeks_out_of_order(spark, small_dir, "order_messages"), paths)
    assert as_set(job.read_archive(spark, paths.archive)) == as_set(order_stream.order_hourly_archive(spark, small_dir))
    totals = job.final_totals(job.read_changelog(spark, paths.card_log)).select("label", "total_sales")
    assert as_set(totals) == as_set(order_stream.card_sales_running_totals(spark, small_dir))


def test_late_profiles_reach_the_keyed_table(spark, small_dir):
    root = run_folder(spark, "late-profiles")
    table = profile_job.KeyedUpsertTable(f"{root}/profiles")
    stream = profile_job.stream_profiles(weeks_out_of_order(spark, small_dir, "profile_messages"))
    watch([profile_job.upsert_sink(stream, table, f"{root}/checkpoint")])
    assert as_set(table.current(spark)) == as_set(profiles.profile_latest_upsert(spark, small_dir))


def test_a_topic_of_part_files_streams_like_one_file(spark, small_dir):
    folder = run_folder(spark, "parts")
    read_table(spark, small_dir, "order_messages").repartition(3).write.parquet(f"{folder}/order_messages.parquet")
    assert as_set(order_stream.order_stream_decode(spark, folder)) == \
        as_set(order_stream.order_stream_decode(spark, small_dir))
