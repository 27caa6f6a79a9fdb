"""Passenger-list profiling, cleaning and feature engineering.

Profiles are single aggregations; the features are projections plus one
multi-column string indexer whose fit only collects per-value counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.ml.features import (AGE_BY_SALUTATION, SALUTATION_GROUPS, extract_salutation,
                                 fill_by_group, group_mean_fill, holdout_bucket, index_strings,
                                 recode_values)
from rivulet.operators import metrics, profiling
from rivulet.sources.schemas import PASSENGERS
from rivulet.sources.tables import read_table

BASIC_FEATURES = ["Pclass", "Fare", "FamilySize", "SexNum", "EmbNum"]
FULL_FEATURES = ["Pclass", "Age", "SibSp", "Parch", "Fare", "Family_Size", "Alone",
                 "Sex_index", "Embarked_index", "Initial_index"]


def load_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "passengers", PASSENGERS)


def passenger_missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.missing_profile(load_passengers(spark, base_dir))


def passenger_means_by_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    df = load_passengers(spark, base_dir)
    return profiling.group_mean(df, ["Survived"], ["Fare", "Age"], ["avg_fare", "avg_age"]) \
        .withColumnRenamed("rows", "passengers")


def passenger_outcome_by_sex(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.pivot_count(load_passengers(spark, base_dir), "Survived", "Sex",
                                 ["female", "male"])


def passenger_outcome_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.pivot_count(load_passengers(spark, base_dir), "Survived", "Pclass",
                                 [1, 2, 3], ["c1", "c2", "c3"])


def passenger_embarked_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.group_count(load_passengers(spark, base_dir), ["Embarked"])


def passenger_age_histogram(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    return profiling.histogram(load_passengers(spark, base_dir), "Age", bins)


def passenger_age_density(spark: SparkSession, base_dir: str, points: int = 200) -> DataFrame:
    return profiling.density_curve(load_passengers(spark, base_dir), "Age", points)


def basic_features(df: DataFrame) -> DataFrame:
    """Pclass, Fare, FamilySize and numbered Sex and Embarked (null port is S)."""
    prepared = df.fillna({"Embarked": "S"}).withColumn(
        "FamilySize", F.col("Parch") + F.col("SibSp"))
    indexed = index_strings(prepared, ["Sex", "Embarked"], ["SexNum", "EmbNum"])
    return indexed.select("PassengerId", "Survived", "Pclass", "Fare", "FamilySize",
                          "SexNum", "EmbNum")


def full_features(df: DataFrame) -> DataFrame:
    """Salutation, ages filled per salutation, family size, alone flag and
    three category indexes.  Only the salutation column is recoded."""
    initial = recode_values(extract_salutation(F.col("Name")), SALUTATION_GROUPS)
    prepared = (df.withColumn("Initial", initial)
                .withColumn("Age", fill_by_group(F.col("Age"), F.col("Initial"), AGE_BY_SALUTATION))
                .fillna({"Embarked": "S"})
                .withColumn("Family_Size", F.col("SibSp") + F.col("Parch"))
                .withColumn("Alone", F.when(F.col("Family_Size") == 0, 1).otherwise(0)))
    indexed = index_strings(prepared, ["Sex", "Embarked", "Initial"],
                            ["Sex_index", "Embarked_index", "Initial_index"])
    return indexed.select("PassengerId", "Survived", *FULL_FEATURES)


def age_by_salutation(df: DataFrame) -> DataFrame:
    """Per recoded salutation: passengers, passengers with an age, their mean
    age and the rounded mean that can fill missing ages."""
    initial = recode_values(extract_salutation(F.col("Name")), SALUTATION_GROUPS)
    age = profiling.usable(df, "Age")
    return (df.withColumn("Initial", initial).groupBy("Initial")
            .agg(F.count(F.lit(1)).alias("passengers"), F.count(age).alias("with_age"),
                 F.avg(age).alias("mean_age"))
            .withColumn("fill_age", F.round("mean_age", 0)))


def passenger_age_by_salutation(spark: SparkSession, base_dir: str) -> DataFrame:
    return age_by_salutation(load_passengers(spark, base_dir))


def passenger_features_basic(spark: SparkSession, base_dir: str) -> DataFrame:
    return basic_features(load_passengers(spark, base_dir))


def passenger_features_full(spark: SparkSession, base_dir: str) -> DataFrame:
    return full_features(load_passengers(spark, base_dir))


def with_split(df: DataFrame, train_share: int = 70) -> DataFrame:
    b = holdout_bucket(F.col("PassengerId"))
    return df.withColumns({"bucket": b, "split": F.when(b < train_share, "train").otherwise("test")})


def passenger_age_group_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing ages filled with the mean age of passengers of the same salutation."""
    initial = recode_values(extract_salutation(F.col("Name")), SALUTATION_GROUPS)
    named = load_passengers(spark, base_dir).select("PassengerId", initial.alias("Initial"), "Age")
    return group_mean_fill(named, "Age", "Initial", "age_filled")


def passenger_holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_split(load_passengers(spark, base_dir)).select("PassengerId", "bucket", "split")


def gender_rule_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics of predicting survival for exactly the female passengers."""
    df = load_passengers(spark, base_dir).select(
        F.col("Survived").alias("label"),
        F.when(F.col("Sex") == "female", 1).otherwise(0).alias("prediction"))
    return metrics.classification_metrics(df)


def fare_roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.roc_curve(load_passengers(spark, base_dir), "Fare", "Survived", 1)


def fare_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.roc_auc(load_passengers(spark, base_dir), "Fare", "Survived", 1)


PASSENGER_MISSING_PROFILE_SQL = """
SELECT column_name, missing, rows FROM (
  SELECT count(*) AS rows,
    count(*) - count(PassengerId) AS PassengerId, count(*) - count(Survived) AS Survived,
    count(*) - count(Pclass) AS Pclass, count(*) - count(Name) AS Name,
    count(*) - count(Sex) AS Sex, count_if(Age IS NULL OR isnan(Age)) AS Age,
    count(*) - count(SibSp) AS SibSp, count(*) - count(Parch) AS Parch,
    count(*) - count(Ticket) AS Ticket, count_if(Fare IS NULL OR isnan(Fare)) AS Fare,
    count(*) - count(Cabin) AS Cabin, count(*) - count(Embarked) AS Embarked
  FROM passengers)
UNPIVOT (missing FOR column_name IN (PassengerId, Survived, Pclass, Name, Sex, Age, SibSp,
  Parch, Ticket, Fare, Cabin, Embarked))"""

PASSENGER_MEANS_BY_OUTCOME_SQL = """
SELECT Survived, count(*) AS passengers,
  avg(CASE WHEN NOT isnan(Fare) THEN Fare END) AS avg_fare,
  avg(CASE WHEN NOT isnan(Age) THEN Age END) AS avg_age
FROM passengers GROUP BY Survived"""

PASSENGER_OUTCOME_BY_SEX_SQL = """
SELECT Survived, nullif(count_if(Sex = 'female'), 0) AS female,
  nullif(count_if(Sex = 'male'), 0) AS male FROM passengers GROUP BY Survived"""

PASSENGER_OUTCOME_BY_CLASS_SQL = """
SELECT Survived, nullif(count_if(Pclass = 1), 0) AS c1, nullif(count_if(Pclass = 2), 0) AS c2,
  nullif(count_if(Pclass = 3), 0) AS c3 FROM passengers GROUP BY Survived"""

PASSENGER_EMBARKED_COUNTS_SQL = "SELECT Embarked, count(*) AS n FROM passengers GROUP BY Embarked"

_AGES = "(SELECT Age AS v FROM passengers WHERE Age IS NOT NULL AND NOT isnan(Age))"

PASSENGER_AGE_HISTOGRAM_SQL = f"""
WITH s AS (SELECT min(v) AS lo, max(v) AS hi, count(v) AS n, (max(v) - min(v)) / 20 AS w FROM {_AGES}),
b AS (SELECT CASE WHEN s.hi = s.lo THEN 1 ELSE least(CAST(floor((v - s.lo) / s.w) AS INTEGER) + 1, 20) END AS bin
      FROM {_AGES}, s),
c AS (SELECT bin, count(*) AS cnt FROM b GROUP BY bin),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21), s WHERE s.n > 0 AND (range = 1 OR s.hi <> s.lo))
SELECT g.bin,
  CASE WHEN s.hi = s.lo THEN s.lo ELSE s.lo + (g.bin - 1) * s.w END AS bin_lo,
  CASE WHEN s.hi = s.lo THEN s.hi ELSE s.lo + g.bin * s.w END AS bin_hi,
  coalesce(c.cnt, 0) AS count,
  CASE WHEN s.hi = s.lo THEN NULL ELSE coalesce(c.cnt, 0) / (s.n * s.w) END AS density
FROM g CROSS JOIN s LEFT JOIN c ON g.bin = c.bin"""

PASSENGER_AGE_DENSITY_SQL = f"""
WITH s AS (SELECT min(v) AS lo, max(v) AS hi, count(v) AS n,
                  stddev_samp(v) * pow(count(v), -0.2) AS h FROM {_AGES}),
g AS (SELECT CAST(range AS INTEGER) AS k, s.lo + range * (s.hi - s.lo) / 199 AS x FROM range(0, 200), s)
SELECT g.k, g.x, sum(exp(-0.5 * pow((g.x - a.v) / s.h, 2)) / sqrt(2 * pi())) / (s.n * s.h) AS density
FROM g CROSS JOIN {_AGES} a CROSS JOIN s GROUP BY g.k, g.x, s.n, s.h"""

_RANKED = """(SELECT v, dense_rank() OVER (ORDER BY n DESC, v) - 1 AS idx FROM
  (SELECT {col} AS v, count(*) AS n FROM {src} GROUP BY {col}))"""

PASSENGER_FEATURES_BASIC_SQL = f"""
WITH p AS (SELECT *, coalesce(Embarked, 'S') AS emb FROM passengers)
SELECT PassengerId, Survived, Pclass, Fare, Parch + SibSp AS FamilySize,
  CAST(sx.idx AS DOUBLE) AS SexNum, CAST(em.idx AS DOUBLE) AS EmbNum
FROM p JOIN {_RANKED.format(col="Sex", src="p")} sx ON p.Sex = sx.v
       JOIN {_RANKED.format(col="emb", src="p")} em ON p.emb = em.v"""

_INITIAL = ("CASE WHEN s IN ('Mlle', 'Mme', 'Ms') THEN 'Miss' "
            "WHEN s IN ('Dr', 'Major', 'Capt', 'Sir', 'Don') THEN 'Mr' "
            "WHEN s IN ('Lady', 'Countess') THEN 'Mrs' "
            "WHEN s IN ('Jonkheer', 'Col', 'Rev') THEN 'Other' ELSE s END")

PASSENGER_FEATURES_FULL_SQL = f"""
WITH a AS (SELECT *, coalesce(regexp_extract(Name, '([A-Za-z]+)\\.', 1), '') AS s FROM passengers),
p AS (SELECT *, {_INITIAL} AS Initial, coalesce(Embarked, 'S') AS emb FROM a)
SELECT PassengerId, Survived, Pclass,
  coalesce(Age, CASE Initial WHEN 'Miss' THEN 22.0 WHEN 'Mr' THEN 33.0 WHEN 'Mrs' THEN 36.0
                             WHEN 'Other' THEN 46.0 WHEN 'Master' THEN 5.0 END) AS Age,
  SibSp, Parch, Fare, SibSp + Parch AS Family_Size,
  CASE WHEN SibSp + Parch = 0 THEN 1 ELSE 0 END AS Alone,
  CAST(sx.idx AS DOUBLE) AS Sex_index, CAST(em.idx AS DOUBLE) AS Embarked_index,
  CAST(it.idx AS DOUBLE) AS Initial_index
FROM p JOIN {_RANKED.format(col="Sex", src="p")} sx ON p.Sex = sx.v
       JOIN {_RANKED.format(col="emb", src="p")} em ON p.emb = em.v
       JOIN {_RANKED.format(col="Initial", src="p")} it ON p.Initial = it.v"""

PASSENGER_AGE_BY_SALUTATION_SQL = f"""
WITH a AS (SELECT *, coalesce(regexp_extract(Name, '([A-Za-z]+)\\.', 1), '') AS s FROM passengers),
p AS (SELECT *, {_INITIAL} AS Initial, CASE WHEN NOT isnan(Age) THEN Age END AS age FROM a)
SELECT Initial, count(*) AS passengers, count(age) AS with_age, avg(age) AS mean_age,
  round(avg(age), 0) AS fill_age
FROM p GROUP BY Initial"""

PASSENGER_AGE_GROUP_FILL_SQL = f"""
WITH a AS (SELECT *, coalesce(regexp_extract(Name, '([A-Za-z]+)\\.', 1), '') AS s FROM passengers),
p AS (SELECT PassengerId, {_INITIAL} AS Initial, CASE WHEN NOT isnan(Age) THEN Age END AS age FROM a),
m AS (SELECT *, round(avg(age) OVER (PARTITION BY Initial), 0) AS fill FROM p)
SELECT PassengerId, Initial, coalesce(age, fill) AS Age, age IS NULL AND fill IS NOT NULL AS age_filled FROM m"""

PASSENGER_HOLDOUT_SPLIT_SQL = """
SELECT PassengerId, CAST(('0x' || substr(md5(CAST(PassengerId AS VARCHAR)), 1, 8))::BIGINT % 100 AS INTEGER) AS bucket,
  CASE WHEN ('0x' || substr(md5(CAST(PassengerId AS VARCHAR)), 1, 8))::BIGINT % 100 < 70
       THEN 'train' ELSE 'test' END AS split
FROM passengers"""

GENDER_RULE_METRICS_SQL = """
WITH t AS (SELECT Survived AS l, CASE WHEN Sex = 'female' THEN 1 ELSE 0 END AS p FROM passengers),
c AS (SELECT c, (SELECT count(*) FROM t WHERE l = c) AS labelled,
             (SELECT count(*) FROM t WHERE p = c) AS predicted,
             (SELECT count(*) FROM t WHERE l = c AND p = c) AS tp
      FROM (VALUES (0), (1)) v(c)),
m AS (SELECT labelled, tp,
        CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS pr,
        CASE WHEN labelled > 0 THEN tp / labelled ELSE 0 END AS rc FROM c),
f AS (SELECT *, CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END AS f1 FROM m)
SELECT sum(labelled)::BIGINT AS rows, sum(tp) / sum(labelled) AS accuracy,
  sum(pr * labelled) / sum(labelled) AS weighted_precision,
  sum(rc * labelled) / sum(labelled) AS weighted_recall,
  sum(f1 * labelled) / sum(labelled) AS weighted_f1 FROM f"""

_FARE_COUNTS = """(SELECT Fare AS t, count_if(Survived = 1) AS pos, count_if(Survived <> 1) AS neg
  FROM passengers WHERE Fare IS NOT NULL AND Survived IS NOT NULL GROUP BY Fare)"""

FARE_ROC_CURVE_SQL = f"""
SELECT t AS threshold,
  CASE WHEN sum(neg) OVER () > 0 THEN sum(neg) OVER (ORDER BY t DESC) / sum(neg) OVER () END AS fpr,
  CASE WHEN sum(pos) OVER () > 0 THEN sum(pos) OVER (ORDER BY t DESC) / sum(pos) OVER () END AS tpr
FROM {_FARE_COUNTS}"""

FARE_ROC_AUC_SQL = f"""
SELECT sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
  sum(neg * (above + 0.5 * pos)) / (sum(pos) * sum(neg)) AS auc
FROM (SELECT *, coalesce(sum(pos) OVER (ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above
      FROM {_FARE_COUNTS})"""
