import os

import numpy as np
import pytest

from rivulet.plans import ratings, sessions, spend
from tests.conftest import assert_same_rows, data_root, duck

SQL_CASES = [
    (spend.spend_describe, spend.SPEND_DESCRIBE_SQL),
    (sessions.session_describe, sessions.SESSION_DESCRIBE_SQL),
    (sessions.session_feature_scaling, sessions.SESSION_FEATURE_SCALING_SQL),
    (ratings.title_frequency_index, ratings.TITLE_FREQUENCY_INDEX_SQL),
    (ratings.unseen_titles, ratings.UNSEEN_TITLES_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_model_inputs_match_sql(spark, query, sql, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, base), duck(base), sql)


def _spend_frame(base):
    return duck(base).execute("""
        SELECT Email, Avg_Session_Length, Time_on_App, Time_on_Website, Length_of_Membership,
          Yearly_Amount_Spent, ('0x' || substr(md5(Email), 1, 8))::BIGINT % 100 AS bucket
        FROM shopper_spend""").df()


def test_least_squares_matches_numpy(spark, data_dir):
    pdf = _spend_frame(data_dir)
    train = pdf[pdf.bucket < 70]
    x = np.column_stack([np.ones(len(train))] + [train[c] for c in spend.FEATURES])
    beta, *_ = np.linalg.lstsq(x, train[spend.LABEL], rcond=None)
    got = {r.term: r.coefficient for r in spend.spend_linear_fit(spark, data_dir).collect()}
    assert got["intercept"] == pytest.approx(beta[0], rel=1e-6, abs=1e-6)
    for name, b in zip(spend.FEATURES, beta[1:]):
        assert got[name] == pytest.approx(b, rel=1e-6, abs=1e-6)

    test = pdf[pdf.bucket >= 70]
    xt = np.column_stack([np.ones(len(test))] + [test[c] for c in spend.FEATURES])
    resid = test[spend.LABEL] - xt @ beta
    m = spend.spend_holdout_metrics(spark, data_dir).first()
    assert m.n_test == len(test)
    assert m.rmse == pytest.approx(np.sqrt(np.mean(resid ** 2)), rel=1e-6)
    sst = np.sum((test[spend.LABEL] - test[spend.LABEL].mean()) ** 2)
    assert m.r2 == pytest.approx(1 - np.sum(resid ** 2) / sst, rel=1e-6)
    job = {r.metric: r.value for r in spend.spend_regression_job(spark, data_dir).collect()}
    assert job["rmse"] == pytest.approx(m.rmse) and job["intercept"] == pytest.approx(beta[0])


def test_kmeans_is_a_fixed_point(spark, data_dir):
    points = sessions.session_clustering_job(spark, data_dir).toPandas()
    summary = sessions.session_kmeans(spark, data_dir).toPandas()
    assert summary["size"].sum() == len(points)
    x = points[sessions.SCALED].to_numpy()
    centres = points.groupby("cluster")[sessions.SCALED].mean()
    d = np.stack([((x - centres.loc[c].to_numpy()) ** 2).sum(axis=1) for c in centres.index], 1)
    own = d[np.arange(len(x)), [list(centres.index).index(c) for c in points.cluster]]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    assert sorted(summary["size"]) == sorted(points.cluster.value_counts())


def test_kmeans_keeps_its_vectors_ready(spark, data_dir, monkeypatch):
    """A fit on a persisted frame would unpack it again in every iteration."""
    from pyspark.ml.clustering import KMeans

    from rivulet.ml import models
    fit, levels = KMeans.fit, []
    monkeypatch.setattr(KMeans, "fit", lambda self, data: levels.append(data.storageLevel) or fit(self, data))
    points = sessions.scaled_points(sessions.load_sessions(spark, data_dir))
    with models.persisted(points):
        assert models.kmeans(points, 2, features="scaled", runs=2).summary.trainingCost > 0
    assert len(levels) == 2 and not any(level.useMemory or level.useDisk for level in levels)


def _majority_share(frame):
    shares = frame["Survived"].value_counts(normalize=True)
    return shares.max()


def test_recommendations_are_unrated_and_ranked(spark, data_dir):
    recs = ratings.recommend_unseen_titles(spark, data_dir).toPandas()
    rated = duck(data_dir).execute(
        "SELECT DISTINCT userId, title FROM movie_ratings").df()
    clash = recs.merge(rated, on=["userId", "title"])
    assert clash.empty
    for _, grp in recs.groupby("userId"):
        grp = grp.sort_values("rank")
        assert list(grp["rank"]) == list(range(1, len(grp) + 1))
        assert (np.diff(grp.score.to_numpy()) <= 1e-12).all()
    per_user = recs.groupby("userId").size()
    assert (per_user == 5).all()


def test_als_heldout_reports_scored_rows(spark, data_dir):
    row = ratings.ratings_als_heldout(spark, data_dir).first()
    assert row.n_test > 0 and row.rmse > 0 and row.baseline_rmse > 0


def test_recommendations_equal_brute_force_scoring(spark, data_dir):
    _, titles, data, train, _ = ratings._setup(spark, data_dir)
    model = ratings.fit_als(train)
    got = ratings.recommendations(model, titles, data, train).toPandas()
    users = model.userFactors.toPandas()
    items = model.itemFactors.toPandas()
    u = np.stack(users.features.to_numpy()).astype(np.float64)
    v = np.stack(items.features.to_numpy()).astype(np.float64)
    scores = u @ v.T
    item_pos = {item: j for j, item in enumerate(items.id)}
    rated = data.select("user", "item").distinct().toPandas()
    user_pos = {user: i for i, user in enumerate(users.id)}
    for r in rated.itertuples():
        if r.user in user_pos and r.item in item_pos:
            scores[user_pos[r.user], item_pos[r.item]] = -np.inf
    served = set(train.select("user").distinct().toPandas().user)
    assert set(got.userId) == served
    for user, grp in got.groupby("userId"):
        row = np.sort(scores[user_pos[user]])[::-1]
        best = row[np.isfinite(row)][:5]
        assert np.allclose(np.sort(grp.score.to_numpy())[::-1], best, atol=1e-4)


def test_kmeans_cost_near_best_of_ten_runs(spark, data_dir):
    from pyspark.ml.clustering import KMeans
    points = sessions.scaled_points(sessions.load_sessions(spark, data_dir)).persist()
    ours = sessions.session_clustering_job(spark, data_dir).toPandas()
    x = ours[sessions.SCALED].to_numpy()
    centres = ours.groupby("cluster")[sessions.SCALED].transform("mean").to_numpy()
    our_cost = ((x - centres) ** 2).sum()
    best = min(KMeans(featuresCol="scaled", k=2, seed=100 + i, maxIter=200, tol=0.0)
               .fit(points).summary.trainingCost for i in range(10))
    assert our_cost <= best * 1.01
