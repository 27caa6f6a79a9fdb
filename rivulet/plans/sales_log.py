"""Readers of the running-sales changelog tables behind the sales dashboard.

The changelogs hold, per micro-batch, the running totals of only the keys the
batch touched, and were restarted without a checkpoint at least once, so
``batch_no`` starts again and replayed batches appear twice.  The dashboard
series therefore takes each key's last written row (largest id), not the
highest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.ordered import folded_before, sorted_partitions
from rivulet.operators.relational import latest_batch, latest_per_key
from rivulet.sources.tables import read_table


def latest_batch_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Card-type changelog rows of the highest batch number, as stored."""
    return latest_batch(read_table(spark, base_dir, "card_totals_log"))


def sales_series(changelog: DataFrame, key: str, dimension: str) -> DataFrame:
    """Latest running total of every key (null is a key) by write order."""
    latest = latest_per_key(changelog, [key], ["id"], ["total_sales"])
    return latest.select(F.lit(dimension).alias("dimension"), F.col(key).alias("label"),
                         "total_sales")


def sales_dashboard_series(spark: SparkSession, base_dir: str) -> DataFrame:
    card = sales_series(read_table(spark, base_dir, "card_totals_log"), "card_type", "card_type")
    country = sales_series(read_table(spark, base_dir, "country_totals_log"), "country", "country")
    return card.unionByName(country)


def totals_over_runs(changelog: DataFrame, key: str, dimension: str) -> DataFrame:
    """Each key's sales over all runs of the job that wrote the changelog.

    A restart without a checkpoint sets the totals and ``batch_no`` back, so a run begins
    where ``batch_no`` falls from one row to the next by id.  A key's total in a run is its
    last row there.  Runs are found in range partitions that each hand on their last row,
    so no task reads the whole log.
    """
    rows = sorted_partitions(changelog.select("id", F.struct("batch_no").alias("batch"), key, "total_sales"),
                             [F.col("id").asc()])
    rows = folded_before(rows, "batch", "last", "previous")
    begins = F.col("previous").isNull() | (F.col("batch.batch_no") < F.col("previous.batch_no"))
    rows = rows.withColumn("begins", F.coalesce(begins, F.lit(False)).cast("long"))
    runs = folded_before(rows, "begins", "sum", "begun").withColumn("run", F.col("begun") + F.col("begins"))
    last = latest_per_key(runs, ["run", key], ["id"], ["total_sales"])
    return last.groupBy(F.col(key).alias("label")).agg(
        F.count(F.lit(1)).alias("runs"), F.sum("total_sales").alias("total_sales")).select(
        F.lit(dimension).alias("dimension"), "label", "runs", "total_sales")


def sales_totals_across_restarts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per card type and per country since the streaming job first ran."""
    card = totals_over_runs(read_table(spark, base_dir, "card_totals_log"), "card_type", "card_type")
    country = totals_over_runs(read_table(spark, base_dir, "country_totals_log"), "country", "country")
    return card.unionByName(country)


LATEST_BATCH_TOTALS_SQL = """SELECT * FROM card_totals_log
WHERE batch_no = (SELECT max(batch_no) FROM card_totals_log)"""

SALES_DASHBOARD_SERIES_SQL = """
SELECT 'card_type' AS dimension, card_type AS label, arg_max(total_sales, id) AS total_sales
FROM card_totals_log GROUP BY card_type
UNION ALL
SELECT 'country', country, arg_max(total_sales, id) FROM country_totals_log GROUP BY country"""


SALES_TOTALS_ACROSS_RESTARTS_SQL = """
WITH l AS (SELECT 'card_type' AS dimension, id, batch_no, card_type AS label, total_sales FROM card_totals_log
  UNION ALL SELECT 'country', id, batch_no, country, total_sales FROM country_totals_log),
b AS (SELECT *, CASE WHEN batch_no < lag(batch_no) OVER (PARTITION BY dimension ORDER BY id) THEN 1 ELSE 0 END AS begins
  FROM l),
r AS (SELECT *, sum(begins) OVER (PARTITION BY dimension ORDER BY id) AS run FROM b),
t AS (SELECT dimension, label, run, arg_max(total_sales, id) AS total_sales FROM r GROUP BY dimension, label, run)
SELECT dimension, label, count(*) AS runs, sum(total_sales) AS total_sales FROM t GROUP BY dimension, label"""
