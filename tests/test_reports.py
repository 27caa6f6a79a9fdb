"""Sales reports, totals per order, listener recaps, people and model comparisons."""

from __future__ import annotations

import os

import numpy as np
import pytest

from rivulet.plans import order_stream, orders, plays, profiles, ratings
from tests.conftest import assert_same_rows, data_root, duck

CASES = [
    (orders.daily_sales_report, orders.DAILY_SALES_REPORT_SQL),
    (order_stream.sales_totals_per_order, orders.SALES_TOTALS_PER_ORDER_SQL),
    (plays.listener_recap, plays.LISTENER_RECAP_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_sql(spark, query, sql, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, base), duck(base), sql, digits=4)


def test_runs_of_days_cross_months_and_skip_odd_text(spark):
    days = [(1, d) for d in ("2024-01-30", "2024-01-31", "2024-02-01", "2024-02-03", "2024-02-04", "2024-02-05", "x", None)]
    table = spark.createDataFrame([*days, (2, "2024-13-01")], "account_id long, timestamp string")
    assert [(r.account_id, r.longest_run, str(r.run_start)) for r in plays.longest_runs(table).collect()] == [(1, 3, "2024-01-30")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_people_match_a_plain_search(spark, folder):
    base = os.path.join(data_root(), folder)
    parent, first, rows = {}, {}, []

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for fetch in profiles.load_fetches(spark, base).orderBy("fetched_at", "fetch_id").collect():
        for position, p in enumerate(fetch.results):
            if p is None:
                continue
            own = (fetch.fetched_at, fetch.fetch_id, position)
            parent[own] = own
            rows.append((own, p))
            for kind, value in (("phone", p.phone), ("born", p.dob and p.dob.date)):
                if p.email is not None and value is not None:
                    a, b = root(first.setdefault((p.email, kind, value), own)), root(own)
                    parent[max(a, b)] = min(a, b)
    want = {}
    for own, p in rows:
        person = want.setdefault(root(own)[1:], [0, set(), None])
        person[0] += 1
        person[1] |= {p.location and p.location.city} - {None}
        person[2] = (p.email, own[0])
    found = profiles.people_registry(spark, base).collect()
    assert {(r.first_fetch_id, r.first_position): (r.profiles, r.cities, (r.email, r.last_seen)) for r in found} == {
        key: (n, len(cities), last) for key, (n, cities, last) in want.items()}
    assert len(found) == len(want)


def test_popular_titles_are_compared_exactly(spark, small_dir):
    found = {r.recommender: r for r in ratings.recommender_comparison(spark, small_dir).collect()}
    _, _, _, train, test = ratings._setup(spark, small_dir)
    train, test = train.toPandas(), test.toPandas()
    counts = train.groupby("title").size()
    order = sorted(counts.index, key=lambda t: (-counts[t], t.encode()))
    rated = train.groupby("user").title.agg(set)
    users = hits = hit_users = 0
    shown = set()
    for user, own in test[test.rating >= 4].groupby("user"):
        liked = {t for t in own.title if t in counts.index} - rated.get(user, set())
        if user in rated.index and liked:
            best = [t for t in order if t not in rated[user]][:5]
            users, hits, hit_users = users + 1, hits + len(liked & set(best)), hit_users + bool(liked & set(best))
            shown |= set(best)
    popular = found["popular"]
    assert (popular.users, popular.users_hit, popular.hits, popular.titles_shown) == (users, hit_users, hits, len(shown))
    assert found["factors"].users == users and found["factors"].hits >= found["factors"].users_hit


def test_tuning_reports_one_chosen_candidate(spark, small_dir):
    found = ratings.ratings_model_tuning(spark, small_dir, (5, 10), (0.1,)).toPandas()
    assert len(found) == 2 and found.chosen.sum() == 1 and found.baseline_rmse.nunique() == 1
    chosen = found[found.chosen].iloc[0]
    assert chosen.validation_rmse == found.validation_rmse.min() and np.isfinite(chosen.test_rmse)
    assert found[~found.chosen].test_rmse.isna().all()
