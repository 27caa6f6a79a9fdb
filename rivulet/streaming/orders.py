"""The order stream: archive decoded orders by event date and hour, and keep running
sales totals per card type and per country as replay-safe changelogs.

The topic is read and decoded once, into the archive, where each topic, partition and
offset counts once, however late it comes.  The totals follow the archive's log and hold one
row per key.  Late *events* (old order_datetime) add to the totals and go to the folder of
their event time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.records import decode_orders
from rivulet.operators.relational import latest_per_key
from rivulet.streaming.archive import TopicArchive
from rivulet.streaming.watch import watch

ARCHIVE_LAYOUT = ["partition_date", "partition_hour"]
ARCHIVE_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, order_id bigint, "
    "order_product_name string, order_card_type string, order_amount decimal(18,2), "
    "order_datetime string, order_country_name string, order_city_name string, "
    "order_ecommerce_website_name string, partition_date date, partition_hour int")
CHANGELOG_SCHEMA = "batch_no int, label string, total_sales double"
TOTALS_SCHEMA = "label string, total decimal(28,2), touched boolean"


def order_archive(path: str) -> TopicArchive:
    """The archive of the order topic in ``partition_date=.../partition_hour=...`` folders."""
    return TopicArchive(path, ARCHIVE_SCHEMA, decode_orders, ARCHIVE_LAYOUT)


@dataclass
class ChangelogWriter:
    """``foreachBatch`` handler that stamps a micro-batch of running totals
    with its batch number and appends it to a changelog folder.

    Each batch goes to its own ``batch_no=N`` folder written with dynamic
    partition overwrite, so replaying a batch after a failure replaces the
    half- or fully-written copy instead of adding a second one.
    """
    path: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.lit(batch_id).cast("int").alias("batch_no"),
                            F.col("label").cast("string").alias("label"),
                            F.col("total").cast("double").alias("total_sales"))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_no").parquet(self.path))


@dataclass
class JdbcChangelogWriter:
    """``foreachBatch`` handler appending a batch of running totals to a JDBC
    table ``(batch_no, label, total_sales)``.

    A JDBC append commits per task, so a failed batch can be half written;
    on replay only the labels of this batch that are not stored yet are
    appended (null labels compare equal).  Reads use
    ``pushDownPredicate=false`` so the batch filter runs in Spark whatever
    the database's string types are.
    """
    url: str
    table: str
    properties: dict

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(F.lit(batch_id).cast("int").alias("batch_no"),
                            F.col("label").cast("string").alias("label"),
                            F.col("total").cast("double").alias("total_sales"))
        try:
            stored = (spark.read.option("pushDownPredicate", "false")
                      .jdbc(self.url, self.table, properties=self.properties)
                      .where(F.col("batch_no") == batch_id).select("label"))
            rows = rows.join(stored, rows["label"].eqNullSafe(stored["label"]), "left_anti")
        except Exception as err:
            if "not exist" not in str(err).lower() and "not found" not in str(err).lower():
                raise
        rows.write.jdbc(self.url, self.table, mode="append", properties=self.properties)


@dataclass
class RunningTotals:
    """``foreachBatch`` handler that adds the archive's new orders to the sales per key.

    Money is summed as decimal, so totals do not depend on the order of arrival.  Each batch
    writes all totals to a folder of its own, from those of the batch before, and hands the
    keys that it touched to ``changelog``; a replayed batch does both again.
    """
    archive: TopicArchive
    key: str
    path: str
    changelog: Callable[[DataFrame, int], None]

    def __call__(self, log: DataFrame, batch_id: int) -> None:
        spark = log.sparkSession
        before = (spark.read.schema(TOTALS_SCHEMA).parquet(f"{self.path}/{batch_id - 1}") if batch_id
                  else spark.createDataFrame([], TOTALS_SCHEMA))
        new = self.archive.read(spark, log).select(F.col(self.key).alias("label"), F.col("order_amount").alias("total"))
        (before.select("label", "total", F.lit(False).alias("touched"))
         .unionByName(new.withColumn("touched", F.lit(True)))
         .groupBy("label").agg(F.sum("total").cast("decimal(28,2)").alias("total"), F.bool_or("touched").alias("touched"))
         .write.mode("overwrite").parquet(f"{self.path}/{batch_id}"))
        self.changelog(spark.read.schema(TOTALS_SCHEMA).parquet(f"{self.path}/{batch_id}").where("touched"), batch_id)


def totals_sink(totals: RunningTotals, spark: SparkSession, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Emit, per micro-batch, the running totals of only the keys the batch touched.

    With a new checkpoint the totals are rebuilt from the whole archive.
    """
    return (totals.archive.follow(spark).writeStream.foreachBatch(totals)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def console_sink(stream: DataFrame, mode: str = "append") -> StreamingQuery:
    """Print every micro-batch, untruncated, for interactive runs."""
    return (stream.writeStream.format("console").outputMode(mode)
            .option("truncate", "false").trigger(availableNow=True).start())


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    return order_archive(path).read(spark)


def merged_folders(spark: SparkSession, archive: TopicArchive) -> DataFrame:
    """Merges an order archive's small files: each folder's orders, and its files before and after."""
    # The log keeps entries of dropped files, so what was there before can be read afterwards.
    before = archive.files(spark).groupBy("folder").agg(F.count(F.lit(1)).alias("files_before")).checkpoint()
    archive.merge(spark)
    after = archive.files(spark).groupBy("folder").agg(
        F.sum("records").alias("orders"), F.count(F.lit(1)).alias("files_after"))
    date, hour = (F.regexp_extract("folder", f"{name}=([0-9-]*)", 1) for name in ARCHIVE_LAYOUT)
    return after.join(before, "folder").select(
        F.nullif(date, F.lit("")).cast("date").alias("partition_date"),
        F.nullif(hour, F.lit("")).cast("int").alias("partition_hour"), "orders", "files_before", "files_after")


def read_changelog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CHANGELOG_SCHEMA).parquet(path)


def final_totals(changelog: DataFrame) -> DataFrame:
    """Each key's total from its last changelog row (highest batch number)."""
    return latest_per_key(changelog, ["label"], ["batch_no"], ["total_sales"])


@dataclass
class OrderJobPaths:
    root: str

    @property
    def archive(self): return f"{self.root}/archive"
    @property
    def card_log(self): return f"{self.root}/card_totals_log"
    @property
    def country_log(self): return f"{self.root}/country_totals_log"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"


SERIES = {"card": "order_card_type", "country": "order_country_name"}


def totals_of(paths: OrderJobPaths, name: str, archive: TopicArchive | None = None) -> RunningTotals:
    """The writer of one of the two changelogs."""
    return RunningTotals(archive or order_archive(paths.archive), SERIES[name], f"{paths.root}/totals/{name}",
                         ChangelogWriter({"card": paths.card_log, "country": paths.country_log}[name]))


def rebuild_totals(spark: SparkSession, archive: TopicArchive, root: str) -> OrderJobPaths:
    """Brings both changelogs under ``root`` up to the archive, from nothing if they are new.

    Totals that were lost, with or without the progress of their queries, are rebuilt under
    a new root; calling this again, or starting the order job there, carries on from them.
    """
    paths = OrderJobPaths(root)
    watch([totals_sink(totals_of(paths, name, archive), spark, paths.checkpoint(name)) for name in SERIES])
    return paths


def order_analytics(messages: DataFrame, paths: OrderJobPaths, trigger: dict | None = None,
                    card: bool = True, country: bool = True) -> list[StreamingQuery]:
    """The whole order job: the topic feeds the hourly archive, and the archive the
    card-type and country changelogs.

    Each of the three has its own checkpoint, and they are watched together: one failure
    stops all.  Re-running with the same paths resumes every query from its committed
    offsets.  With the default trigger the job ends when all of the topic is in the totals.
    """
    spark, archive = messages.sparkSession, order_archive(paths.archive)
    wanted = [name for name, on in (("card", card), ("country", country)) if on]
    queries = [archive.sink(messages, paths.checkpoint("archive"), trigger)]
    try:
        if trigger is None:
            watch(queries)  # the totals read what is archived when they start
        else:
            archive.create(spark)
        for name in wanted:
            queries.append(totals_sink(totals_of(paths, name), spark, paths.checkpoint(name), trigger))
        watch(queries)
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise
    return queries
