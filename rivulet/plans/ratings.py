"""Rating-based recommendation: titles indexed by popularity, a
non-negative factor model, its held-out error, and top unrated titles.

Items are titles (different movies sharing a title are one item); users are
``userId``.  Rows split 75/25 by a hash of (userId, movieId, timestamp).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.records import md5_bucket
from rivulet.ml.features import frequency_index
from rivulet.ml.models import SEED
from rivulet.ml.recommend import recommend_unseen
from rivulet.ml.similar import similar_items
from rivulet.operators.ordered import number_rows
from rivulet.operators.relational import latest_per_key, top_k
from rivulet.session import run_folder
from rivulet.sources.schemas import MOVIE_RATINGS
from rivulet.sources.tables import read_table

INT_MAX = 2147483647


def load_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "movie_ratings", MOVIE_RATINGS)


def title_index(ratings: DataFrame) -> DataFrame:
    """Titles numbered from 0 by rating count, ties by title (binary order):
    ``(title, ratings, title_index)``, computed without the driver."""
    return frequency_index(ratings, "title", "title_index", "ratings")


def title_frequency_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return title_index(load_ratings(spark, base_dir))


def with_users(ratings: DataFrame) -> DataFrame:
    """Adds ``user``, the 32-bit number by which the factor model knows a ``userId``.

    Ids that all fit stay as they are; otherwise users are numbered in the order of their ids.
    """
    if ratings.where(~F.col("userId").between(0, INT_MAX)).isEmpty():
        return ratings.withColumn("user", F.col("userId").cast("int"))
    users = number_rows(ratings.select("userId").distinct(), [F.col("userId").asc()], "user")
    return ratings.join(users.withColumn("user", F.col("user").cast("int")), "userId")


def prepared(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Ratings with 32-bit user and item ids and their split bucket."""
    key = F.concat_ws(":", F.col("userId").cast("string"), F.col("movieId").cast("string"),
                      F.col("timestamp").cast("string"))
    return (with_users(ratings).join(titles.select("title", "title_index"), "title")
            .withColumns({"item": F.col("title_index").cast("int"), "bucket": md5_bucket(key)}))


def user_factors(model, rows: DataFrame) -> DataFrame:
    """The factors of the users in ``rows``, under their own ids: user and features."""
    users = rows.select("userId", F.col("user").alias("id")).distinct()
    return model.userFactors.join(users, "id").select(F.col("userId").alias("user"), "features")


def fit_als(train: DataFrame, rank: int = 10, reg_param: float = 0.01):
    """Explicit non-negative factorisation with 10 iterations; test rows of unseen users or titles are dropped when scoring."""
    return ALS(userCol="user", itemCol="item", ratingCol="rating", rank=rank, maxIter=10,
               regParam=reg_param, nonnegative=True, coldStartStrategy="drop",
               seed=SEED).fit(train)


def heldout_error(model, train: DataFrame, test: DataFrame) -> DataFrame:
    """Rows scored, RMSE, and the RMSE of predicting the training mean."""
    scored = model.transform(test).withColumn(
        "_mean", train.agg(F.avg("rating")).scalar())
    return scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("_mean"), 2))).alias("baseline_rmse"))


def _setup(spark: SparkSession, base_dir: str):
    """Title index and prepared ratings, written once to the job's shared
    folder: the model, the split and the recommendations all read them again,
    and a written table survives lost executors without recomputation."""
    ratings = load_ratings(spark, base_dir)
    folder = run_folder(spark, "ratings-prepared")
    title_index(ratings).write.parquet(f"{folder}/titles")
    titles = spark.read.parquet(f"{folder}/titles")
    prepared(ratings, titles).write.parquet(f"{folder}/ratings")
    data = spark.read.parquet(f"{folder}/ratings")
    train, test = data.where("bucket < 75"), data.where("bucket >= 75")
    return ratings, titles, data, train, test


def ratings_als_heldout(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, _, train, test = _setup(spark, base_dir)
    return heldout_error(fit_als(train), train, test)


def recommendations(model, titles: DataFrame, data: DataFrame, train: DataFrame,
                    n: int = 5) -> DataFrame:
    """Top ``n`` unrated titles of every training user, ties by title text."""
    # Numbered by title, so that the smaller number wins a tie.
    places = number_rows(titles.select("title", F.col("title_index").cast("int").alias("id")),
                         [F.col("title").asc()], "place")
    items = model.itemFactors.join(places, "id").select(F.col("place").alias("item"), "features")
    rated = data.join(places, F.col("item") == F.col("id")).select(
        F.col("userId").alias("user"), F.col("place").alias("item"))
    best = recommend_unseen(user_factors(model, train), items, rated, n)
    return best.join(places, F.col("item") == F.col("place")).select(
        F.col("user").alias("userId"), "rank", "title", "score")


def recommend_unseen_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    _, titles, data, train, _ = _setup(spark, base_dir)
    return recommendations(fit_als(train), titles, data, train)


def title_recommendation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Index, fit, report held-out error (written beside the output) and
    recommend five unrated titles to every training user."""
    report = run_folder(spark, "title-recommendation")
    _, titles, data, train, test = _setup(spark, base_dir)
    model = fit_als(train)
    heldout_error(model, train, test).write.parquet(f"{report}/heldout_error")
    return recommendations(model, titles, data, train)


def comparison(best: DataFrame, liked: DataFrame, name: str) -> DataFrame:
    """How many of the ``liked`` (user, item) pairs a recommender's ``best`` hold: one row."""
    hits = best.join(liked.withColumn("hit", F.lit(1)), ["user", "item"], "left")
    per_user = hits.groupBy("user").agg(F.count("hit").alias("hits"))
    return per_user.agg(F.count(F.lit(1)).alias("users"), F.count_if(F.col("hits") > 0).alias("users_hit"),
                        F.coalesce(F.sum("hits"), F.lit(0)).alias("hits")).select(
        F.lit(name).alias("recommender"), "users", "users_hit", "hits",
        best.agg(F.count_distinct("item").alias("n")).select("n").scalar().alias("titles_shown"))


def recommender_comparison(spark: SparkSession, base_dir: str, n: int = 5, liked_from: float = 4.0) -> DataFrame:
    """Whether the factor model finds more titles that users later liked than popularity does.

    Served are users who liked, in the held-out rows, a title that others rated in training
    and they did not.  Popularity is a model of one factor: a title's training rows.
    """
    _, _, _, train, test = _setup(spark, base_dir)
    counts = number_rows(train.groupBy("title", F.col("item").alias("id")).agg(F.count(F.lit(1)).alias("rows")),
                         [F.col("title").asc()], "item").checkpoint()
    titles = counts.select("title", F.col("item").alias("place"))

    def pairs(rows: DataFrame) -> DataFrame:
        return rows.join(titles, "title").select(F.col("userId").alias("user"), F.col("place").alias("item")).distinct()

    rated = pairs(train)
    liked = (pairs(test.where(F.col("rating") >= liked_from)).join(rated, ["user", "item"], "left_anti")
             .join(rated.select("user").distinct(), "user", "left_semi").checkpoint())
    served, model = liked.select("user").distinct(), fit_als(train)
    factors = model.itemFactors.join(counts, "id").select("item", "features")
    users = user_factors(model, train).join(served, "user")
    popular = counts.select("item", F.array(F.col("rows").cast("float")).alias("features"))
    by_factors = recommend_unseen(users, factors, rated, n)
    by_rows = recommend_unseen(served.withColumn("features", F.array(F.lit(1.0).cast("float"))), popular, rated, n)
    return comparison(by_factors, liked, "factors").unionByName(comparison(by_rows, liked, "popular"))


def ratings_model_tuning(spark: SparkSession, base_dir: str, ranks: Sequence[int] = (5, 10, 20),
                         reg_params: Sequence[float] = (0.01, 0.1, 0.3)) -> DataFrame:
    """Each candidate's error on a validation split, and the best one's on the held-out rows."""
    _, _, data, train, test = _setup(spark, base_dir)
    fitted, held = data.where("bucket < 60"), data.where("bucket between 60 and 74")
    found = [(rank, reg, heldout_error(fit_als(fitted, rank, reg), fitted, held).first()["rmse"])
             for rank in ranks for reg in reg_params]
    best = min(found, key=lambda row: float("inf") if row[2] is None else row[2])
    error = heldout_error(fit_als(train, *best[:2]), train, test).first()
    return spark.createDataFrame(
        [(*row, row is best, error["rmse"] if row is best else None, error["baseline_rmse"])
         for row in found],
        "rank int, regParam double, validation_rmse double, chosen boolean, test_rmse double, baseline_rmse double")


def unseen_titles(spark: SparkSession, base_dir: str, users: int = 5) -> DataFrame:
    """Every title not yet rated by each of the most active raters."""
    ratings = load_ratings(spark, base_dir)
    active = top_k(ratings.groupBy("userId").agg(F.count(F.lit(1)).alias("n")),
                   ["n"], users, ties=["userId"])
    ids = active.agg(F.collect_list("userId").alias("ids")).select("ids").scalar()
    titles = ratings.select("title").distinct()
    pairs = titles.select(F.explode(ids).alias("userId"), "title")
    rated = ratings.where(F.array_contains(ids, F.col("userId"))).select("userId", "title")
    return pairs.join(rated, ["userId", "title"], "left_anti")


def similar_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every title, the ten that the same users rated most alike.

    A user's rating of a title is the latest one, whichever of its movies it was for.
    """
    latest = latest_per_key(load_ratings(spark, base_dir), ["userId", "title"], ["timestamp", "movieId"], ["rating"])
    return similar_items(latest, "userId", "title", "rating").select(
        F.col("item").alias("title"), "rank", F.col("other").alias("similar_title"), "similarity",
        F.col("common").alias("common_raters"))


TITLE_FREQUENCY_INDEX_SQL = """
SELECT title, count(*) AS ratings,
  CAST(row_number() OVER (ORDER BY count(*) DESC, title) - 1 AS DOUBLE) AS title_index
FROM movie_ratings GROUP BY title"""

UNSEEN_TITLES_SQL = """
WITH u AS (SELECT userId FROM movie_ratings GROUP BY userId ORDER BY count(*) DESC, userId LIMIT 5),
t AS (SELECT DISTINCT title FROM movie_ratings)
SELECT u.userId, t.title FROM u CROSS JOIN t
WHERE NOT EXISTS (SELECT 1 FROM movie_ratings r WHERE r.userId = u.userId AND r.title = t.title)"""


SIMILAR_TITLES_SQL = """
WITH r AS (SELECT userId, title, arg_max(rating, ("timestamp", movieId)) AS rating FROM movie_ratings GROUP BY ALL),
n AS (SELECT title, sum(rating * rating) AS norm FROM r GROUP BY title),
p AS (SELECT a.title, b.title AS similar_title, sum(a.rating * b.rating) AS product, count(*) AS common_raters
  FROM r a JOIN r b ON a.userId = b.userId AND a.title <> b.title GROUP BY ALL),
s AS (SELECT p.title, similar_title, common_raters, round(product / sqrt(x.norm * y.norm), 6) AS similarity
  FROM p JOIN n x ON x.title = p.title JOIN n y ON y.title = similar_title),
k AS (SELECT *, row_number() OVER (PARTITION BY title
  ORDER BY similarity DESC, common_raters DESC, similar_title) AS rank FROM s)
SELECT title, CAST(rank AS INTEGER) AS rank, similar_title, similarity, common_raters FROM k WHERE rank <= 10"""
