"""Exact duplicates by sorting contents.

Texts are compared after each run of white space became one space.  Sampled splitters
range-partition the rows by the first characters of the content, its hash and a salt;
an external sort inside each partition places equal contents next to each other, and the
comparison of neighbouring rows, on the full content, finds the smallest identifier.

Ordinary contents have one salt, so all their copies meet as neighbours.  A content that
would fill much of a partition has several, dealt by document id, so one that a third of
all rows share is spread over many partitions.  Only for such contents is a small row for
each salt, without the text, put together by hash afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.text import single_spaced
from rivulet.session import ensure_checkpoint_dir
from rivulet.sources.tables import table_path

#: The part of a partition's rows that one content may fill under one salt, and how many
#: rows it may have there in any case.
SHARE, FEW = 0.25, 10


def frequent_contents(rows: DataFrame) -> DataFrame:
    """hash and salts of the contents that would fill much of a partition.

    A content gets a salt for each SHARE of a partition's rows, so there are fewer than
    1 / SHARE such contents for each partition.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    most = max(FEW, SHARE * total / partitions)
    return counts.where(F.col("n") > most).select("hash", F.ceil(F.col("n") / most).alias("salts"))


def compared_neighbours(docs: DataFrame, lead: int = 32) -> DataFrame:
    """Each row's place among the rows of equal content and salt, their first id and number."""
    rows = docs.select(F.col("doc_id"), single_spaced(F.col("text")).alias("content"))
    rows = rows.withColumn("hash", F.xxhash64("content"))
    salted = rows.join(F.broadcast(frequent_contents(rows)), "hash", "left").select(
        "doc_id", "content", "hash", F.substring("content", 1, lead).alias("lead"),
        F.coalesce("salts", F.lit(1)).alias("salts"))
    salted = salted.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.col("salts")))
    equal = Window.partitionBy("lead", "hash", "content", "salt")
    in_order = equal.orderBy(F.col("doc_id").asc_nulls_last())
    # The range partitioning already keeps each window's rows together, so the window
    # sorts in place and the texts travel once.
    return salted.repartitionByRange("lead", "hash", "salt").select(
        "doc_id", F.sha2("content", 256).alias("text_sha256"), "salts",
        F.row_number().over(in_order).alias("place"),
        F.first("doc_id").over(in_order).alias("first_id"),
        F.count(F.lit(1)).over(equal).alias("size"))


def exact_duplicates(docs: DataFrame, lead: int = 32) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): which row of equal text stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256.  Of equal texts the row
    with the smallest doc_id stays; where that id is repeated, one of its rows.  A null
    text is empty; a null doc_id ranks last and stays only if its text has no other id.
    Other columns of ``docs`` are not read.  An empty table gives an empty result.
    ``lead`` is how many characters of a content the splitters hold.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    compared = compared_neighbours(docs, lead).checkpoint()
    # Only contents with several salts are put together here, at most one row for each.
    salted = compared.where("salts > 1 and place = 1").groupBy("text_sha256").agg(
        F.min("first_id").alias("least_id"), F.sum("size").alias("total"))
    found = compared.join(F.broadcast(salted), "text_sha256", "left")
    keep_id = F.when(F.col("total").isNull(), F.col("first_id")).otherwise(F.col("least_id"))
    return found.select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("total", "size").alias("group_size"),
        (F.col("doc_id").eqNullSafe(keep_id) & (F.col("place") == 1)).alias("kept"), "text_sha256")


def exact_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document: the document that stands for its text, and how many share it."""
    return exact_duplicates(spark.read.parquet(table_path(base_dir, "documents")))


EXACT_DUPLICATE_REPORT_SQL = r"""
WITH t AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
  FROM documents
), r AS (
  SELECT *, min(doc_id) OVER (PARTITION BY content) AS keep_id,
         count(*) OVER (PARTITION BY content) AS group_size,
         row_number() OVER (PARTITION BY content ORDER BY doc_id NULLS LAST) AS place
  FROM t
)
SELECT doc_id, keep_id, group_size, place = 1 AS kept, sha256(content) AS text_sha256 FROM r
"""
