import os

import pytest

from rivulet.plans import passengers as P
from tests.conftest import assert_same_rows, data_root, duck

CASES = [
    (P.passenger_missing_profile, P.PASSENGER_MISSING_PROFILE_SQL),
    (P.passenger_means_by_outcome, P.PASSENGER_MEANS_BY_OUTCOME_SQL),
    (P.passenger_outcome_by_sex, P.PASSENGER_OUTCOME_BY_SEX_SQL),
    (P.passenger_outcome_by_class, P.PASSENGER_OUTCOME_BY_CLASS_SQL),
    (P.passenger_embarked_counts, P.PASSENGER_EMBARKED_COUNTS_SQL),
    (P.passenger_age_histogram, P.PASSENGER_AGE_HISTOGRAM_SQL),
    (P.passenger_age_density, P.PASSENGER_AGE_DENSITY_SQL),
    (P.passenger_features_basic, P.PASSENGER_FEATURES_BASIC_SQL),
    (P.passenger_features_full, P.PASSENGER_FEATURES_FULL_SQL),
    (P.passenger_holdout_split, P.PASSENGER_HOLDOUT_SPLIT_SQL),
    (P.passenger_age_by_salutation, P.PASSENGER_AGE_BY_SALUTATION_SQL),
    (P.gender_rule_metrics, P.GENDER_RULE_METRICS_SQL),
    (P.fare_roc_curve, P.FARE_ROC_CURVE_SQL),
    (P.fare_roc_auc, P.FARE_ROC_AUC_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_passenger_queries_match_sql(spark, query, sql, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, base), duck(base), sql)


def test_recode_touches_one_column_only(spark):
    # A made-up passenger whose cabin text equals a salutation.
    row = [(1, 1, 1, "Smith, Mlle. Anne", "female", None, 0, 0, "T1", 7.0, "Mlle", None)]
    df = spark.createDataFrame(row, P.PASSENGERS)
    out = P.full_features(df).first()
    assert out.Age == 22.0
    assert df.select("Cabin").first().Cabin == "Mlle"


def test_metrics_agree_with_mllib_evaluators(spark, data_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
    from pyspark.sql import functions as F

    df = P.load_passengers(spark, data_dir)
    rule = df.select(F.col("Survived").cast("double").alias("label"),
                     F.when(F.col("Sex") == "female", 1.0).otherwise(0.0).alias("prediction"))
    ours = P.gender_rule_metrics(spark, data_dir).first()
    for name, metric in (("accuracy", "accuracy"), ("weighted_precision", "weightedPrecision"),
                         ("weighted_recall", "weightedRecall"), ("weighted_f1", "f1")):
        theirs = MulticlassClassificationEvaluator(metricName=metric).evaluate(rule)
        assert ours[name] == pytest.approx(theirs, abs=1e-9)
    scored = df.where("Fare IS NOT NULL").select(
        F.col("Survived").cast("double").alias("label"), F.col("Fare").alias("rawPrediction"))
    auc = BinaryClassificationEvaluator(numBins=0).evaluate(scored)
    assert P.fare_roc_auc(spark, data_dir).first().auc == pytest.approx(auc, abs=1e-9)
