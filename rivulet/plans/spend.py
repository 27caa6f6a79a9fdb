"""Customer spend regression: least squares on four behaviour features with a
70/30 hash split on Email, held-out predictions, residuals and errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.ml import models
from rivulet.ml.features import holdout_bucket
from rivulet.operators import metrics, profiling
from rivulet.session import run_folder
from rivulet.sources.schemas import SHOPPER_SPEND
from rivulet.sources.tables import read_table

FEATURES = ["Avg_Session_Length", "Time_on_App", "Time_on_Website", "Length_of_Membership"]
LABEL = "Yearly_Amount_Spent"
NUMERIC = [*FEATURES, LABEL]


def load_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "shopper_spend", SHOPPER_SPEND)


def parts(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    data = models.labelled(df, FEATURES, LABEL).withColumn("bucket", holdout_bucket(F.col("Email")))
    return data.where("bucket < 70"), data.where("bucket >= 70")


def fit(df: DataFrame):
    train, _ = parts(df)
    return models.linear_regression(train)


def coefficients(spark: SparkSession, model) -> DataFrame:
    rows = [("intercept", float(model.intercept))] + [
        (name, float(c)) for name, c in zip(FEATURES, model.coefficients)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def predictions(model, df: DataFrame) -> DataFrame:
    _, test = parts(df)
    scored = model.transform(test)
    return scored.select("Email", LABEL, "prediction",
                         (F.col(LABEL) - F.col("prediction")).alias("residual"))


def spend_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.describe_columns(load_spend(spark, base_dir), NUMERIC)


def spend_linear_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    return coefficients(spark, fit(load_spend(spark, base_dir)))


def spend_holdout_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    df = load_spend(spark, base_dir)
    return predictions(fit(df), df)


def spend_holdout_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    df = load_spend(spark, base_dir)
    return metrics.regression_metrics(predictions(fit(df), df), LABEL)


def spend_regression_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summarise, fit, score held-out rows, report coefficients and errors.
    The summary and the held-out predictions are written beside the report."""
    report = run_folder(spark, "spend-regression")
    df = load_spend(spark, base_dir)
    profiling.describe_columns(df, NUMERIC).write.parquet(f"{report}/summary")
    model = fit(df)
    scored = predictions(model, df)
    scored.write.parquet(f"{report}/predictions")
    scored = spark.read.parquet(f"{report}/predictions")
    errors = metrics.regression_metrics(scored, LABEL)
    coef = coefficients(spark, model).select(F.col("term").alias("metric"),
                                             F.col("coefficient").alias("value"))
    return coef.unionByName(errors.select(F.inline(F.array(
        F.struct(F.lit("rmse").alias("metric"), F.col("rmse").alias("value")),
        F.struct(F.lit("r2").alias("metric"), F.col("r2").alias("value"))))))


SPEND_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"min({c}) AS min, max({c}) AS max FROM shopper_spend" for c in NUMERIC)
