"""Items that the same users rated alike, by the exact cosine of their ratings.

The cosines come from a sparse product of the rating table with itself: every history is
paired with itself, and products are summed for each pair of items, in each task first.  A
task pairs only some of the items with all others, so that its sums are few; it gets a copy of
the histories that have those items.  Someone with a long history is dealt to many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.ordered import number_rows

#: Neighbouring items whose pairs are summed together.
PART = 500


def part_of(item: Column) -> Column:
    return F.floor(item / PART)


def dealt_histories(ratings: DataFrame) -> DataFrame:
    """Each user's history, once for each part of the items in it: part, user and history.

    A copy has the items of its part and those after them.  Copies of one part lie together,
    in as many partitions as they need.  Ratings without a user are left out.
    """
    histories = ratings.where("user is not null").groupBy("user").agg(
        F.collect_list(F.struct("item", "rating")).alias("all"))
    parts = F.array_distinct(F.transform("all", lambda rated: part_of(rated["item"])))
    return histories.select("user", "all", F.explode(parts).alias("part")).select(
        "part", "user", F.filter("all", lambda rated: part_of(rated["item"]) >= F.col("part")).alias("history")
    ).repartitionByRange("part", "user")


def item_pairs(ratings: DataFrame) -> DataFrame:
    """The product and number of common ratings of each pair of items with a common user.

    ``ratings`` has user, item (a number) and rating; pairs are returned once, the smaller
    item first.
    """
    firsts = dealt_histories(ratings).select("part", "history", F.explode("history").alias("one")).where(
        part_of(F.col("one.item")) == F.col("part"))
    pairs = firsts.select("one", F.explode("history").alias("two")).where("one.item < two.item")
    return pairs.groupBy(F.col("one.item").alias("item"), F.col("two.item").alias("other")).agg(
        F.sum(F.col("one.rating") * F.col("two.rating")).alias("product"), F.count(F.lit(1)).alias("common"))


def similar_items(ratings: DataFrame, user: str, item: str, rating: str, n: int = 10) -> DataFrame:
    """The ``n`` most similar items of each: item, rank, other, similarity and common.

    ``ratings`` has one row for each user and item; null ratings are left out.  Similarity
    is the cosine of two items' ratings, where a missing rating counts as 0, rounded to 6
    decimals.  Ties go to the item with more common users, then to the smaller one.  Items
    without a common user are never returned.
    """
    rated = ratings.select(F.col(user).alias("user"), F.col(item).alias("name"),
                           F.col(rating).cast("double").alias("rating")).where("rating is not null and name is not null")
    items = number_rows(rated.groupBy("name").agg(F.sum(F.col("rating") * F.col("rating")).alias("norm")),
                        [F.col("name").asc()], "item")
    pairs = item_pairs(rated.join(items, "name").select("user", "item", "rating"))
    # Joined to the summed pairs, which are far fewer than the products.
    pairs = pairs.join(items.select("item", "norm"), "item").join(
        items.select(F.col("item").alias("other"), F.col("norm").alias("other_norm")), "other")
    cosine = F.coalesce(F.try_divide("product", F.sqrt(F.col("norm") * F.col("other_norm"))), F.lit(0.0))
    sides = [F.struct(F.col(a).alias("item"), F.col(b).alias("other")) for a, b in (("item", "other"), ("other", "item"))]
    both = pairs.select(F.round(cosine, 6).alias("similarity"), "common", F.explode(F.array(*sides)).alias("pair"))
    # Items are numbered in order, so their numbers break ties.
    best = Window.partitionBy("pair.item").orderBy(F.desc("similarity"), F.desc("common"), F.asc("pair.other"))
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    names = items.select(F.col("item").alias("number"), "name")
    for side in ("item", "other"):
        ranked = ranked.join(names.withColumnRenamed("name", f"{side}_name"), F.col(f"pair.{side}") == F.col("number")).drop("number")
    return ranked.select(F.col("item_name").alias("item"), "rank", F.col("other_name").alias("other"), "similarity", "common")
