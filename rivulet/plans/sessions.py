"""Intrusion-session clustering: summary, unit-variance scaling without
centring, and two-cluster k-means with sizes and member-mean centres."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.ml import models
from rivulet.ml.features import assemble_features, scale_features
from rivulet.operators import profiling
from rivulet.operators.metrics import cluster_quality
from rivulet.sources.schemas import INTRUSION_SESSIONS
from rivulet.sources.tables import read_table

FEATURES = ["Session_Connection_Time", "Bytes_Transferred", "Kali_Trace_Used",
            "Servers_Corrupted", "Pages_Corrupted", "WPM_Typing_Speed"]
SCALED = ["conn_scaled", "bytes_scaled", "kali_scaled", "servers_scaled", "pages_scaled",
          "wpm_scaled"]
CENTRE = ["conn", "bytes", "kali", "servers", "pages", "wpm"]


def load_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "intrusion_sessions", INTRUSION_SESSIONS)


def scaled_points(df: DataFrame) -> DataFrame:
    """The six features divided by their sample stddev (0 for a constant
    column), as a vector ``scaled`` and as six named columns."""
    vec = scale_features(assemble_features(df, FEATURES), "features", "scaled")
    arr = vector_to_array("scaled")
    return vec.select("scaled", *[arr[i].alias(n) for i, n in enumerate(SCALED)])


def clustered(df: DataFrame, k: int = 2) -> DataFrame:
    points = scaled_points(df)
    with models.persisted(points):
        model = models.kmeans(points, k, features="scaled")
    return model.transform(points).select(*SCALED, F.col("prediction").cast("int").alias("cluster"))


def cluster_summary(assigned: DataFrame) -> DataFrame:
    """Size and member-mean centre of each cluster."""
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        *[F.avg(s).alias(c) for s, c in zip(SCALED, CENTRE)])


def session_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.describe_columns(load_sessions(spark, base_dir), FEATURES)


def session_feature_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    return scaled_points(load_sessions(spark, base_dir)).select(*SCALED)


def session_kmeans(spark: SparkSession, base_dir: str) -> DataFrame:
    return cluster_summary(clustered(load_sessions(spark, base_dir)))


def session_clustering_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every session with its scaled features and cluster."""
    return clustered(load_sessions(spark, base_dir))


def session_cluster_count(spark: SparkSession, base_dir: str, most: int = 6) -> DataFrame:
    """How well the sessions fall into 2 to ``most`` clusters, and the best number of them.

    The number with the greatest silhouette is chosen, so it suggests how many attackers
    there were; ties go to fewer.
    """
    points = scaled_points(load_sessions(spark, base_dir))
    found = []
    with models.persisted(points):
        for k in range(2, most + 1):
            assigned = models.kmeans(points, k, features="scaled", runs=6).transform(points)
            found.append((k, *cluster_quality(assigned, SCALED, "prediction").first()))
    best = max(found, key=lambda row: (row[2], -row[0]))
    return spark.createDataFrame([(*row, row is best) for row in found],
                                 "k int, within_ss double, silhouette double, chosen boolean")


SESSION_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
    f"stddev_samp({c}) AS stddev, min({c}) AS min, max({c}) AS max FROM intrusion_sessions"
    for c in FEATURES)

SESSION_FEATURE_SCALING_SQL = "SELECT " + ", ".join(
    f"CASE WHEN stddev_samp({f}) OVER () > 0 THEN {f} / stddev_samp({f}) OVER () ELSE 0 END AS {s}"
    for f, s in zip(FEATURES, SCALED)) + " FROM intrusion_sessions"
