"""Best unrated items by plain sorting, with ties at the cut, long histories and many blocks."""

from __future__ import annotations

import numpy as np
import pytest

from rivulet.ml.recommend import best_of, recommend_unseen
from rivulet.plans import ratings
from rivulet.sources.schemas import MOVIE_RATINGS

FIRST_ID = 5_000_000_000


def test_ties_at_the_cut_go_to_the_first():
    assert best_of(np.array([1.0, 3.0, 2.0, 2.0, -np.inf, 2.0]), 3).tolist() == [1, 2, 3]
    assert best_of(np.full(4, -np.inf), 2).tolist() == [] and best_of(np.array([5.0]), 3).tolist() == [0]


@pytest.mark.parametrize("block", [7, 1000])
def test_recommendations_match_a_full_sort(spark, block):
    rng = np.random.default_rng(9)
    users, items = rng.integers(0, 3, (12, 4)).astype(float), rng.integers(0, 3, (40, 4)).astype(float)
    seen = rng.random((12, 40)) < 0.3
    seen[0], seen[1] = True, np.arange(40) > 1
    found = recommend_unseen(
        spark.createDataFrame([(k, u.tolist()) for k, u in enumerate(users)], "user long, features array<float>"),
        spark.createDataFrame([(k, i.tolist()) for k, i in enumerate(items)], "item long, features array<float>"),
        spark.createDataFrame([(int(u), int(i)) for u, i in zip(*np.nonzero(seen))] * 2, "user long, item long"), 5, block)
    scores = users @ items.T
    want = {(u, rank + 1, i, scores[u, i]) for u in range(12) for rank, i in enumerate(
        sorted((i for i in range(40) if not seen[u, i]), key=lambda i: (-scores[u, i], i))[:5])}
    assert {tuple(row) for row in found.collect()} == want


@pytest.fixture(scope="module")
def long_ids(spark, tmp_path_factory):
    """Made-up ratings by users whose ids need more than 32 bits."""
    rng = np.random.default_rng(3)
    rows = [(FIRST_ID + 10**9 * int(u), int(m), f"film {m:02}", float(rng.integers(1, 11)) / 2, 1_700_000_000 + int(m))
            for u, m in zip(*np.nonzero(rng.random((30, 25)) < 0.6))]
    base = str(tmp_path_factory.mktemp("long-ids"))
    spark.createDataFrame(rows, MOVIE_RATINGS).write.parquet(f"{base}/movie_ratings.parquet")
    return base, rows


def test_heldout_error_with_ids_beyond_32_bits(spark, long_ids):
    base, rows = long_ids
    found = ratings.ratings_als_heldout(spark, base).first()
    assert 0 < found.n_test < len(rows) and 0 < found.rmse


def test_tuning_with_ids_beyond_32_bits(spark, long_ids):
    base, _ = long_ids
    found = ratings.ratings_model_tuning(spark, base, (2, 3), (0.1,)).collect()
    assert len(found) == 2 and all(row.validation_rmse > 0 for row in found)
    assert [row.test_rmse > 0 for row in found if row.chosen] == [True]


def check_recommendations(found, rows):
    """Every user has five titles, or all unrated ones, under the user's own id."""
    titles, rated = {row[2] for row in rows}, {(row[0], row[2]) for row in rows}
    pairs = {(row.userId, row.title) for row in found}
    assert len(pairs) == len(found) and not pairs & rated
    for user in {row[0] for row in rows}:
        assert sum(u == user for u, _ in pairs) == min(5, len(titles) - sum(u == user for u, _ in rated))


def test_recommendations_keep_ids_beyond_32_bits(spark, long_ids):
    base, rows = long_ids
    check_recommendations(ratings.recommend_unseen_titles(spark, base).collect(), rows)


def test_comparison_serves_ids_beyond_32_bits(spark, long_ids):
    base, _ = long_ids
    found = {row.recommender: row for row in ratings.recommender_comparison(spark, base).collect()}
    assert found["factors"].users == found["popular"].users > 0
    assert found["factors"].hits > 0


def test_whole_job_keeps_ids_beyond_32_bits(spark, long_ids):
    base, rows = long_ids
    check_recommendations(ratings.title_recommendation_job(spark, base).collect(), rows)
