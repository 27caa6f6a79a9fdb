"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes all documents that the one before it kept, and its result is written to
the shared folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.bpe import encode_texts
from rivulet.llm.exact_dedup import exact_duplicates
from rivulet.llm.mixing import mix_sources
from rivulet.llm.near_dedup import near_duplicates
from rivulet.llm.text import single_spaced, words_of
from rivulet.llm.toxicity import fit_toxicity, labelled_sample, score_toxicity
from rivulet.llm.vocabulary import tokenizer_file
from rivulet.session import ensure_checkpoint_dir, run_folder
from rivulet.sources.tables import table_path

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones does not take for toxic."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    scored = score_toxicity(docs.select("text", F.struct("*").alias("row")),
                            fit_toxicity(labelled_sample(docs.select("doc_id", "text"), labels)))
    return scored.where(F.col("score") < TOXIC_FROM).select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text; repeated rows of it count as copies, too."""
    kept = exact_duplicates(docs).where("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_text"))
    own = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"),
                      F.sha2(single_spaced(F.col("text")), 256).alias("own_text"))
    found = own.join(kept, F.col("own_id").eqNullSafe(F.col("kept_id")) & (F.col("own_text") == F.col("kept_text")))
    return found.dropDuplicates(["own_id", "own_text"]).select("row.*")


def with_row_ids(docs: DataFrame) -> DataFrame:
    """Each document as ``row`` with its text and ``row_id``.

    That is the doc_id, or a number above all ids where other texts share it or it is null.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    shared = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select(
        "doc_id", F.lit(True).alias("shared")).checkpoint()
    # Ids are rarely shared, and then the texts need not travel for this.
    marked = rows.withColumn("shared", F.lit(None)) if shared.isEmpty() else rows.join(shared, "doc_id", "left")
    own = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    return marked.select("row", "text", F.when(F.col("doc_id").isNull() | F.col("shared").isNotNull(), own)
                         .otherwise(F.col("doc_id")).alias("row_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, by runs of five words.

    Texts that share a doc_id are judged one by one.
    """
    rows = with_row_ids(docs)
    dropped = near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "text")).where(~F.col("kept")).select(
        F.col("doc_id").alias("row_id")).distinct()
    return rows.join(dropped, "row_id", "left_anti").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, each as often as the mix reads it."""
    sized = docs.select("doc_id", "source", F.size(words_of(F.col("text"))).cast("long").alias("size"),
                        F.struct("*").alias("row"))
    read = mix_sources(sized).select("row", F.explode("moments").alias("moment"))
    return read.orderBy("moment").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, packed in four bytes each."""
    return encode_texts(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir`` and returns the last one's result."""
    folder, docs = run_folder(spark, "corpus"), spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
