"""Forests fitted in parts: sizes, probabilities and the number of nodes held at a time."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from rivulet.ml import models


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows whose label mostly follows the first of three numbers."""
    rng = np.random.default_rng(5)
    x = rng.random((400, 3))
    label = (x[:, 0] + rng.normal(0, 0.1, 400) > 0.5).astype(float)
    table = spark.createDataFrame([(k, v.tolist(), float(y)) for k, (v, y) in enumerate(zip(x, label))],
                                  "id int, x array<double>, label double")
    return table.select("id", array_to_vector(F.col("x")).alias("features"), "label").persist()


def test_boosting_fits_on_few_partitions(spark, rows, monkeypatch):
    """Every partition sums up every node, so 400 rows belong in one."""
    fit, seen = GBTClassifier.fit, []

    def counted(self, data, params=None):
        seen.append(data.rdd.getNumPartitions())
        return fit(self, data, params)

    monkeypatch.setattr(GBTClassifier, "fit", counted)
    found = models.tune_rounds(GBTClassifier(), {"maxDepth": [2]}, [1, 2], rows.repartition(8))
    assert seen == [1] and [c["maxIter"] for c, _ in found] == [1, 2]
