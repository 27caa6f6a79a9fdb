"""Model fitting, scoring and tuning on MLlib.

Fitting is distributed by MLlib itself; only fitted parameters and small
metric tables return to the driver.  Training frames are persisted for the
duration of a fit that passes over them many times and released afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import product

from pyspark.ml.classification import (GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.ml.features import assemble_features

SEED = 42

#: Rows of a partition while trees are grown: each partition sums up every node, so few are faster.
TREE_ROWS = 100_000


@contextmanager
def persisted(df: DataFrame):
    """Keep a frame in memory (spilling to disk) while a block uses it."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def labelled(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Rows with every feature and the label present, as (features, label)."""
    complete = df.dropna(subset=[*features, label])
    return assemble_features(complete, features).withColumn("label", F.col(label).cast("double"))


def linear_regression(train: DataFrame):
    """Unregularised least squares with intercept (normal equations)."""
    return LinearRegression(featuresCol="features", labelCol="label", solver="normal",
                            regParam=0.0, fitIntercept=True).fit(train)


def logistic_regression(train: DataFrame, reg: float, l1_ratio: float, max_iter: int = 100):
    """Binary logistic regression; ``l1_ratio`` 0 is ridge, 1 is lasso."""
    return LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                              elasticNetParam=l1_ratio, maxIter=max_iter,
                              fitIntercept=True).fit(train)


def random_forest(train: DataFrame, trees: int = 100, depth: int = 3, seed: int = SEED):
    return RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees,
                                  maxDepth=depth, seed=seed).fit(train)


def boosted_trees(train: DataFrame, rounds: int = 100, depth: int = 4, seed: int = SEED):
    return GBTClassifier(featuresCol="features", labelCol="label", maxIter=rounds,
                         maxDepth=depth, seed=seed).fit(train)


def scored_binary(model, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Predictions as plain columns: ``prediction`` (int) and ``probability``
    of class 1 (no vectors in the output)."""
    out = model.transform(df)
    return out.select(*keep, F.col("prediction").cast("int").alias("prediction"),
                      vector_to_array("probability")[1].alias("probability"))


def kmeans(points: DataFrame, k: int, features: str = "features", runs: int = 3,
           max_iter: int = 200, seed: int = SEED):
    """Lloyd's k-means run to convergence from ``runs`` k-means|| starts; the
    run with the lowest within-cluster sum of squares is kept."""
    # A selection of a persisted frame is not itself persisted, so that each fit keeps its
    # vectors ready in memory instead of unpacking the frame in every iteration.
    points, best = points.select(features), None
    for i in range(runs):
        model = KMeans(featuresCol=features, k=k, maxIter=max_iter, tol=0.0,
                       seed=seed + i).fit(points)
        if best is None or model.summary.trainingCost < best.summary.trainingCost:
            best = model
    return best


def grid(space: Mapping[str, Sequence]) -> list[dict]:
    """All combinations of a parameter space, in a fixed order."""
    names = list(space)
    return [dict(zip(names, combo)) for combo in product(*[space[n] for n in names])]


def tune(estimator, space: Mapping[str, Sequence], train: DataFrame, train_ratio: float = 0.8,
         seed: int = SEED, parallelism: int = 16):
    """Train-validation split over every candidate, choosing by weighted F1.

    Returns the fitted split model and ``(candidate, validation_f1)`` pairs.
    Candidates are fitted ``parallelism`` at a time: each waits on job
    scheduling for much of its time, and each caches a copy of its data.
    """
    builder = ParamGridBuilder()
    for name, values in space.items():
        builder = builder.addGrid(estimator.getParam(name), list(values))
    maps = builder.build()
    evaluator = MulticlassClassificationEvaluator(labelCol="label", metricName="f1")
    tvs = TrainValidationSplit(estimator=estimator, estimatorParamMaps=maps, evaluator=evaluator,
                               trainRatio=train_ratio, seed=seed, parallelism=parallelism)
    fitted = tvs.fit(train)
    candidates = [{p.name: v for p, v in m.items()} for m in maps]
    return fitted, list(zip(candidates, fitted.validationMetrics))


def split_rows(train: DataFrame, train_ratio: float = 0.8, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Rows to fit on and to validate on, drawn as TrainValidationSplit does, so that all grids share one split."""
    drawn = train.withColumn("_draw", F.rand(seed))
    return drawn.where(F.col("_draw") < train_ratio), drawn.where(F.col("_draw") >= train_ratio)


def few_partitions(rows: DataFrame) -> DataFrame:
    return rows.coalesce(rows.count() // TREE_ROWS + 1)


def tune_rounds(estimator: GBTClassifier, space: Mapping[str, Sequence], rounds: Sequence[int],
                train: DataFrame, train_ratio: float = 0.8, seed: int = SEED,
                parallelism: int = 12) -> list[tuple[dict, float]]:
    """``(candidate, validation_f1)`` of boosted trees for every combination of
    ``space`` and ``rounds`` (maxIter), on a train-validation split.

    Boosting adds trees one after another, so a model of few rounds is the
    start of one of more: each combination is fitted once, with the most
    rounds, and its first trees are scored for each smaller number.
    """
    fit_part, held = map(few_partitions, split_rows(train, train_ratio, seed))

    def scores(candidate: dict) -> list[tuple[dict, float]]:
        params = {estimator.getParam(name): value for name, value in candidate.items()}
        model = estimator.fit(fit_part, {**params, estimator.maxIter: max(rounds), estimator.cacheNodeIds: True})
        frame, columns = held.select("features", "label"), []
        for k, tree in enumerate(model.trees):
            columns.append(f"_tree{k}")
            frame = tree.setPredictionCol(columns[-1]).transform(frame)
        predicted = []
        for n in rounds:
            margin = sum(F.col(c) * w for c, w in zip(columns[:n], model.treeWeights[:n]))
            predicted.append(F.when(margin > 0, 1.0).otherwise(0.0).alias(f"p{n}"))
        counts = frame.select("label", *predicted).groupBy("label", *[f"p{n}" for n in rounds]).count().collect()
        return [({**candidate, "maxIter": n}, weighted_f1([(r["label"], r[f"p{n}"], r["count"]) for r in counts]))
                for n in rounds]

    with persisted(fit_part), persisted(held), ThreadPoolExecutor(parallelism) as pool:
        return [pair for part in pool.map(scores, grid(space)) for pair in part]


def weighted_f1(counts: Sequence[tuple[float, float, int]]) -> float:
    """F1 per true class, weighted by its rows, from (label, prediction, rows)."""
    total, score = sum(n for *_, n in counts), 0.0
    for label in {label for label, *_ in counts}:
        true = sum(n for y, _, n in counts if y == label)
        said = sum(n for _, p, n in counts if p == label)
        hits = sum(n for y, p, n in counts if y == p == label)
        score += true / total * 2 * hits / (true + said)
    return score
