import os

import pytest

from rivulet.plans import plays
from rivulet.session import run_folder
from tests.conftest import assert_same_rows, data_root, duck

CASES = [
    (plays.flatten_plays, plays.FLATTEN_PLAYS_SQL),
    (plays.recent_plays, plays.RECENT_PLAYS_SQL),
    (plays.play_quality_gate, plays.PLAY_QUALITY_GATE_SQL),
    (plays.daily_artist_counts, plays.DAILY_ARTIST_COUNTS_SQL),
    (plays.top_artist_per_day, plays.TOP_ARTIST_PER_DAY_SQL),
    (plays.play_history_load, plays.PLAY_HISTORY_LOAD_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_plays_match_sql(spark, query, sql, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, base), duck(base), sql)


def test_distinct_track_estimate_within_five_percent(spark, data_dir):
    got = {r.day: r.estimate for r in plays.distinct_tracks_estimate(spark, data_dir).collect()}
    want = dict(duck(data_dir).execute(plays.DISTINCT_TRACKS_EXACT_SQL).fetchall())
    assert got.keys() == want.keys()
    for day, exact in want.items():
        assert abs(got[day] - exact) <= 0.05 * exact, day


def test_reload_adds_nothing_and_counts_follow_plays(spark, data_dir):
    pulls = plays.load_pulls(spark, data_dir)
    target = run_folder(spark, "play-reload-test")
    first = plays.load_play_history(pulls, target)
    n = first.plays.count()
    second = plays.load_play_history(pulls, target)
    assert second.appended.count() == 0
    assert second.plays.count() == n
    assert second.daily_counts.agg({"count": "sum"}).first()[0] == n
    reasons = {r.failed_check for r in second.rejected.collect()}
    assert reasons <= {"not_empty", "unique_key", "no_nulls"}
    reported = spark.read.parquet(f"{target}/rejected_pulls")
    assert sorted(map(str, reported.collect())) == sorted(map(str, second.rejected.collect()))


def test_overlapping_loads_equal_one_load_of_the_union(spark, data_dir):
    pulls = plays.load_pulls(spark, data_dir)
    early = "pulled_at < timestamp'2024-06-15 00:00:00'"
    a, b = pulls.where(early), pulls.where(f"NOT ({early})")
    split_target = run_folder(spark, "play-split-test")
    plays.load_play_history(a, split_target)
    split = plays.load_play_history(b, split_target).plays
    whole = plays.load_play_history(pulls, run_folder(spark, "play-whole-test")).plays
    assert split.select("account_id", "played_at").exceptAll(
        whole.select("account_id", "played_at")).count() == 0
    assert split.count() == whole.count()


def test_table_quality_report_and_enforcement(spark):
    from rivulet.operators.quality import QualityGateFailed, enforce, quality_report
    schema = "played_at string, song string, score double"
    good = spark.createDataFrame([("a", "x", 1.0), ("b", "y", 2.0)], schema)
    dup = spark.createDataFrame([("a", "x", 1.0), ("a", "y", 2.0)], schema)
    nan = spark.createDataFrame([("a", "x", float("nan")), ("b", None, 2.0)], schema)
    empty = spark.createDataFrame([], schema)
    report = {r.check: (r.passed, r.failing) for r in quality_report(nan, ["played_at"]).collect()}
    assert report == {"not_empty": (True, 0), "unique_key": (True, 0), "no_nulls": (False, 2)}
    assert enforce(quality_report(good, ["played_at"])) is True
    assert enforce(quality_report(empty, ["played_at"])) is False
    with pytest.raises(QualityGateFailed, match="unique_key"):
        enforce(quality_report(dup, ["played_at"]))
    with pytest.raises(QualityGateFailed, match="no_nulls"):
        enforce(quality_report(nan, ["played_at"]))


def test_strict_load_stops_on_a_hard_failure(spark, data_dir):
    from rivulet.operators.quality import QualityGateFailed
    gate = plays.play_quality_gate(spark, data_dir)
    assert gate.where("not_empty AND NOT loadable").count() > 0
    with pytest.raises(QualityGateFailed):
        plays.load_play_history(plays.load_pulls(spark, data_dir),
                                run_folder(spark, "play-strict-test"), strict=True)


def test_load_skips_empty_and_rejects_bad_pulls(spark):
    from rivulet.sources.schemas import LISTEN_PULLS
    import datetime as dt

    def item(at, name="Song", artists=("Band",)):
        # Made-up plays; only the record shape matters here.
        return {"played_at": at, "track": {"id": "t-" + at, "name": name, "duration_ms": 1000,
                                           "album": {"name": "A", "artists": [{"name": a} for a in artists]}}}
    pulled = dt.datetime(2024, 6, 2, 12, 0, 0)
    cursor = int(dt.datetime(2024, 6, 1, 12, 0, 0, tzinfo=dt.timezone.utc).timestamp() * 1000)
    pulls = spark.createDataFrame([
        (1, 10, pulled, cursor, []),
        (2, 10, pulled, cursor, [item("2024-06-02T10:00:00.000Z"), item("2024-06-02T10:00:00.000Z")]),
        (3, 11, pulled, cursor, [item("2024-06-02T09:00:00Z", artists=())]),
        (4, 12, pulled, cursor, [item("2024-06-02T08:00:00.500Z"), item("2024-06-01T08:00:00Z")]),
    ], LISTEN_PULLS)
    result = plays.load_play_history(pulls, run_folder(spark, "play-edge-test"))
    reasons = {r.pull_id: r.failed_check for r in result.rejected.collect()}
    assert reasons == {1: "not_empty", 2: "unique_key", 3: "no_nulls"}
    stored = [(r.account_id, r.played_at, r.timestamp) for r in result.plays.collect()]
    assert stored == [(12, "2024-06-02T08:00:00.500Z", "2024-06-02")]
    assert [(r.ID, r["count"]) for r in result.daily_counts.collect()] == [("2024-06-02-Band", 1)]
