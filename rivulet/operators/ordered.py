"""Numbers and running sums in a global order without funnelling data into one task.

A window with an ORDER BY and no PARTITION BY runs in a single task.  Running
sums therefore cut the ordered values into buckets at approximate quantiles; each
bucket is summed (one small row per bucket), every bucket's offset is the sum of
the buckets before it, and running sums are computed inside buckets in parallel.
Bucket boundaries come from the data, so a recomputed task (after an executor
is lost) lands rows in the same buckets.  Row numbers work alike on sorted range
partitions, which a checkpoint fixes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import ensure_checkpoint_dir

#: How far ``monotonically_increasing_id`` shifts the partition's number.
PARTITION_BITS = 33


def sorted_partitions(df: DataFrame, order: Sequence[Column], at: str = "_at", once: Sequence[str] = ()) -> DataFrame:
    """``df`` range-partitioned and sorted by ``order``, written to the checkpoint folder.

    ``at`` rises with the order; its bits above PARTITION_BITS are the partition's
    number, the others count its rows from 0.  Where ``once`` names the columns of ``order``,
    one of the rows that are equal there is kept; they lie together, so that takes no shuffle.
    """
    ensure_checkpoint_dir(df.sparkSession)
    dealt = df.repartitionByRange(*order)
    if once:
        # Grouped in the order of the sort, so that rows are sorted only once.
        dealt = dealt.groupBy(*once).agg(*[F.first(name).alias(name) for name in df.columns if name not in once])
    return dealt.sortWithinPartitions(*order).withColumn(at, F.monotonically_increasing_id()).checkpoint()


def number_rows(df: DataFrame, order: Sequence[Column], number: str = "number") -> DataFrame:
    """Adds the 0-based place of every row in a global order.

    Rows that tie get neighbouring numbers in any order.  Only one count per partition is
    broadcast.  ``df`` must not have columns named ``_at``, ``_part`` or ``_before``.
    """
    rows = sorted_partitions(df, order)
    part = F.shiftright("_at", PARTITION_BITS)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy(part.alias("_part")).count().select(
        "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    inside = F.col("_at").bitwiseAND(F.lit((1 << PARTITION_BITS) - 1))
    return rows.join(F.broadcast(before), part == F.col("_part")).select(
        *df.columns, (F.col("_before") + inside).alias(number))


#: How to fold values, and how what earlier partitions left joins a partition's own.
FOLDS = {
    "sum": (F.sum, lambda earlier, own: F.coalesce(earlier, F.lit(0)) + F.coalesce(own, F.lit(0))),
    "max": (F.max, F.greatest),
    "last": (lambda value: F.last(value, ignorenulls=True), lambda earlier, own: F.coalesce(own, earlier)),
}


def folded_before(rows: DataFrame, value: str, fold: str, name: str, keys: Sequence[str] = ()) -> DataFrame:
    """Adds ``name``: ``value`` folded over all earlier rows with the same keys.

    ``rows`` come from :func:`sorted_partitions`, ordered by the keys first.  ``fold`` is
    sum (0 without earlier rows), max or last.  Nulls are passed over; wrap a value in a
    struct where its null counts.  The rows of one key, or all rows without keys, may span
    many partitions: each hands on one value for its last key, and those are broadcast.
    """
    aggregate, together = FOLDS[fold]
    columns, rows = rows.columns, rows.withColumn("_part", F.shiftright("_at", PARTITION_BITS))
    whole = F.max_by(value, F.when(F.col(value).isNotNull(), F.col("_at"))) if fold == "last" else aggregate(value)
    same = F.col("_part") == F.col("_of_part")
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"_of_{key}"))
    ending = rows
    if keys:
        # Only a partition's last key can go on in the next one.
        last = rows.groupBy(F.col("_part").alias("_of_part")).agg(F.max_by(F.struct(*keys), "_at").alias("_last"))
        last = last.select("_of_part", *[F.col(f"_last.{key}").alias(f"_of_{key}") for key in keys])
        ending = rows.join(F.broadcast(last), same, "left_semi")
    until = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    handed = (ending.groupBy("_part", *keys).agg(whole.alias("_own"))
              .select(F.lead("_part").over(Window.orderBy("_part")).alias("_of_part"),
                      aggregate("_own").over(until).alias("_earlier"), *[F.col(key).alias(f"_of_{key}") for key in keys])
              .where("_of_part is not null and _earlier is not null"))
    inside = Window.partitionBy("_part", *keys).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("_inside", aggregate(value).over(inside)).join(F.broadcast(handed), same, "left").select(
        *columns, together(F.col("_earlier"), F.col("_inside")).alias(name))


def running_sums_desc(df: DataFrame, order_col: str, value_cols: Sequence[str],
                      buckets: int = 64, accuracy: int = 10000) -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows with ``order_col`` greater
    than or equal to this row's (rows are expected distinct in ``order_col``,
    e.g. after a group-by on it)."""
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(order_col, probs, accuracy).alias("b")).select("b").scalar()
    value = F.col(order_col)
    # Bucket 0 holds the largest values; bucket ids grow as values fall.  The
    # quantile array is projected once per row and searched as a column.
    bucketed = (df.withColumn("_bounds", bounds)
                .withColumn("_bucket", F.size(F.filter("_bounds", lambda b: b > value)))
                .drop("_bounds"))
    per_bucket = bucketed.groupBy("_bucket").agg(*[F.sum(v).alias(f"_b_{v}") for v in value_cols])
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "_bucket", *[F.coalesce(F.sum(f"_b_{v}").over(before), F.lit(0)).alias(f"_off_{v}")
                     for v in value_cols])
    within = (Window.partitionBy("_bucket").orderBy(value.desc())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # offsets has at most `buckets` rows, so broadcasting it is bounded.
    joined = bucketed.join(F.broadcast(offsets), "_bucket")
    return joined.select(
        *df.columns,
        *[(F.col(f"_off_{v}") + F.sum(v).over(within)).alias(f"cum_{v}") for v in value_cols])
