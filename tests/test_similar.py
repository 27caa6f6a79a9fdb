"""Similar titles against SQL and against a plain product, with a very busy rater."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.ml import similar
from rivulet.plans import ratings
from tests.conftest import assert_same_rows, data_root, duck


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_similar_titles_match_sql(spark, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(ratings.similar_titles(spark, base), duck(base), ratings.SIMILAR_TITLES_SQL)


def test_a_busy_rater_is_dealt_to_many_parts(spark, monkeypatch):
    """Made-up ratings: one user rated everything, the others a few items each."""
    monkeypatch.setattr(similar, "PART", 8)
    rng = np.random.default_rng(7)
    table = rng.integers(1, 11, size=(40, 60)) / 2 * (rng.random((40, 60)) < 0.1)
    table[0] = rng.integers(1, 11, size=60) / 2
    rows = [(int(u), f"item {i:02}", float(table[u, i])) for u, i in zip(*np.nonzero(table))] + [(1, "item 99", None)]
    data = spark.createDataFrame(rows, "who long, what string, stars double")
    norms = np.sqrt((table ** 2).sum(axis=0))
    cosine, common = np.round(table.T @ table / np.outer(norms, norms), 6), (table > 0).T.astype(int) @ (table > 0)
    found = similar.similar_items(data, "who", "what", "stars", 5).collect()
    assert len(found) == 300
    for row in found:
        i = int(row.item[5:])
        best = sorted((j for j in range(60) if j != i and common[i, j]), key=lambda j: (-cosine[i, j], -common[i, j], j))
        j = best[row["rank"] - 1]
        assert (row.other, row.common) == (f"item {j:02}", common[i, j]) and row.similarity == pytest.approx(cosine[i, j])
    assert similar.similar_items(data.limit(0), "who", "what", "stars").count() == 0


def test_pairs_carry_only_what_is_summed(spark):
    """Made-up ratings of three items by two users."""
    rows = [(1, 0, 2.0), (1, 1, 3.0), (2, 0, 1.0), (2, 1, 4.0), (2, 2, 5.0)]
    found = similar.item_pairs(spark.createDataFrame(rows, "user long, item long, rating double"))
    assert found.columns == ["item", "other", "product", "common"]
    assert {tuple(row) for row in found.collect()} == {(0, 1, 10.0, 2), (0, 2, 5.0, 1), (1, 2, 20.0, 1)}


def test_a_task_sums_pairs_of_neighbouring_items_only(spark, monkeypatch):
    """Made-up ratings: 40 users rated the same 32 items."""
    monkeypatch.setattr(similar, "PART", 8)
    rows = spark.range(40 * 32).selectExpr("id div 32 as user", "id % 32 as item", "1.0D as rating")
    dealt = similar.dealt_histories(rows)
    found = dealt.select(F.spark_partition_id().alias("task"), "part", F.size("history").alias("n")).collect()
    assert sorted((r.part, r.n) for r in found) == [(part, 32 - 8 * part) for part in range(4) for _ in range(40)]
    held = {(r.task, r.part) for r in found}
    assert len(held) < len({task for task, _ in held}) + 4


def test_ratings_without_a_user_make_no_pairs_and_repeated_ones_count_again(spark):
    """Made-up ratings."""
    rows = [(None, 0, 2.0), (None, 1, 3.0), (1, 0, 2.0), (1, 0, 2.0), (1, 1, 3.0)]
    found = similar.item_pairs(spark.createDataFrame(rows, "user long, item long, rating double"))
    assert [tuple(row) for row in found.collect()] == [(0, 1, 12.0, 2)]
