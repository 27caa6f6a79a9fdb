"""Mixing sources to target weights along a curriculum.

Every source gets a share of the words that training will read.  Its weight may change
while training runs: a schedule gives its relative weight in phases of equal length.  The
integral of the schedule is the demand for the source's words up to each moment, so
inverting it turns a document's place in the running total of its source into the moment
at which training reads it.  Sorting all documents by that moment gives the training order.

A document's place in its source is drawn by hash, so reruns agree.  Running totals are
taken inside 4,096 hash ranges of each source and joined with the totals of the ranges
before, so a source that holds a third of all documents is spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.text import words_of
from rivulet.session import ensure_checkpoint_dir
from rivulet.sources.tables import table_path

#: Sources in order weigh 5, 2, 1 and so on again.
WEIGHTS = (5.0, 2.0, 1.0)
#: Heavy sources fade towards the end of training, light ones grow.
SCHEDULES = ((1.5, 1.2, 0.8, 0.5), (1.0, 1.0, 1.0, 1.0), (0.5, 0.8, 1.2, 1.5))

RANGES = 4096
RANGE_BITS = 28


def numbered_in_order(table: DataFrame, key: str) -> DataFrame:
    """Adds ``number``, the 0-based place of each row by ``key``, nulls last.

    ``key`` must be distinct.  Rows are range-partitioned and numbered inside their
    partition, after the rows of the partitions before; only one count per partition is
    gathered.
    """
    order = F.col(key).asc_nulls_last()
    parts = table.repartitionByRange(order).withColumn("part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy("part").count().select(
        "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    inside = F.row_number().over(Window.partitionBy("part").orderBy(order))
    return parts.join(offsets, "part").withColumn(
        "number", F.col("offset") + inside - 1).drop("part", "offset")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float,
                   max_repeats: int) -> DataFrame:
    """Adds ``number``, ``weight`` and ``target`` to a table of source and source_size.

    The targets add up to ``share`` times all sizes and follow the weights, but stop at
    ``max_repeats`` times a source's size; what is over goes to the others by weight, again
    and again until no source is above its limit.
    """
    sources = numbered_in_order(sources, "source").withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)),
                               (F.col("number") % len(weights) + 1).cast("int"))).checkpoint()
    limit = F.col("source_size") * F.lit(float(max_repeats))
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    per_weight = 0.0
    while True:
        # One row of sums per pass; each pass but the last puts more sources at their limit.
        full = limit <= F.col("weight") * F.lit(per_weight)
        at_limit, free = sources.agg(
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        reshared = (total - at_limit) / free if free else per_weight
        if reshared <= per_weight * (1 + 1e-12):
            break
        per_weight = reshared
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(per_weight)))


def moment_of(demand: Column, number: Column, schedules: Sequence[Sequence[float]]) -> Column:
    """When, from 0 to 1, a source has been asked for the fraction ``demand`` of its words."""
    def inverse(schedule: Sequence[float]) -> Column:
        whole, before, moment = sum(schedule), 0.0, F.lit(0.0)
        for weight in schedule:
            if weight:
                part = (demand - F.lit(before / whole)) / F.lit(weight / whole)
                moment = moment + F.greatest(F.lit(0.0), F.least(F.lit(1.0), part))
            else:  # nothing is asked for in this phase: later demand lies behind it
                moment = moment + F.when(demand > F.lit(before / whole), 1.0).otherwise(0.0)
            before += weight
        return moment / len(schedule)

    chosen = inverse(schedules[0])
    for k, schedule in enumerate(schedules[1:], 1):
        chosen = F.when(number % len(schedules) == k, inverse(schedule)).otherwise(chosen)
    return chosen


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS,
                schedules: Sequence[Sequence[float]] = SCHEDULES, share: float = 1.5,
                max_repeats: int = 2, seed: int = 0) -> DataFrame:
    """How much of each document a mix takes and when.

    ``docs`` has doc_id, source, size (in words) and optionally ``row``, which is carried
    along; other columns are not read.  Adds source_size, target (both of the source), taken (words, repeats counted)
    and moments: one for each time the document is read, from 0 to 1, in order.  The words
    taken from a source add up to its target, rounded down; the last document may be taken
    in part.

    A null source is a source of its own, after all others.  Documents without words are
    never read.  Repeated rows are mixed one by one.  An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "source", "size", *[name for name in docs.columns if name == "row"])
    drawn = docs.withColumn("draw", F.shiftrightunsigned(
        F.xxhash64("doc_id", F.lit(seed)), 64 - 12 - RANGE_BITS)).withColumn(
        "range", F.shiftright("draw", RANGE_BITS))
    ranges = drawn.groupBy("source", "range").agg(F.sum("size").alias("range_size")).checkpoint()
    sources = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")),
                             weights, share, max_repeats)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.withColumn("offset", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    known = offsets.alias("o").join(
        sources.alias("s"), F.col("o.source").eqNullSafe(F.col("s.source"))).select(
        F.col("o.source").alias("own_source"), F.col("range").alias("own_range"), "offset",
        "number", "source_size", "target")
    placed = drawn.join(known, F.col("source").eqNullSafe(F.col("own_source"))
                        & (F.col("range") == F.col("own_range")))
    inside = Window.partitionBy("source", "range").orderBy("draw", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    begin = F.col("offset") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    placed = placed.withColumn("begin", begin)
    wanted = F.floor("target")
    starts = [F.col("begin") + k * F.col("source_size") for k in range(max_repeats)]
    parts = [F.greatest(F.lit(0), F.least(F.col("size"), wanted - start)) for start in starts]
    moments = F.array_compact(F.array(*[
        F.when(part > 0, moment_of(start / F.col("target"), F.col("number"), schedules))
        for start, part in zip(starts, parts)]))
    return placed.select(*docs.columns, "source_size", "target",
                         sum(parts[1:], parts[0]).alias("taken"), moments.alias("moments"))


def corpus_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in training order, with the words that the mix takes of each.

    Documents are sorted by the moment at which they are first read; those that the mix
    leaves out come first, without a moment.
    """
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    ensure_checkpoint_dir(spark)
    sizes = docs.select("doc_id", "source", F.size(words_of(F.col("text"))).cast("long").alias("size"))
    mixed = mix_sources(sizes.checkpoint())
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "moments").orderBy(
        F.get("moments", F.lit(0)), "doc_id")
