"""Folds, numbers and runs in a global order against plain loops, with keys that span partitions."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from rivulet.operators.ordered import folded_before, number_rows, sorted_partitions
from rivulet.plans import plays, sales_log
from tests.conftest import assert_same_rows, data_root, duck


@pytest.mark.parametrize("fold", ["sum", "max", "last"])
@pytest.mark.parametrize("keys", [["key"], []])
def test_folds_over_all_earlier_rows(spark, fold, keys):
    rng = random.Random(5)
    rows = [(rng.choice([None, 1, 2, 2, 2, 2]), k, rng.choice([None, rng.randrange(100)])) for k in range(500)]
    table = spark.createDataFrame(rows, "key int, k int, value int").repartition(4)
    order = [F.col(c).asc_nulls_first() for c in [*keys, "k"]]
    found = folded_before(sorted_partitions(table, order), "value", fold, "before", keys)
    seen, want = {}, {}
    for key, k, value in rows:
        earlier = seen.setdefault(key if keys else 0, [])
        want[k] = {"sum": sum(earlier), "max": max(earlier, default=None), "last": (earlier or [None])[-1]}[fold]
        earlier += [] if value is None else [value]
    assert {r.k: r.before for r in found.collect()} == want


def test_equal_rows_are_kept_once(spark):
    table = spark.range(600).selectExpr("if(id % 3 = 0, null, id % 3) as key", "id % 50 as k", "id % 50 + 1 as value").repartition(4)
    found = sorted_partitions(table, [F.col("key").asc(), F.col("k").asc()], once=["key", "k"])
    assert sorted((r.key or 0, r.k, r.value) for r in found.collect()) == [(key, k, k + 1) for key in range(3) for k in range(50)]
    assert found.columns == ["key", "k", "value", "_at"]


def test_numbers_follow_the_order(spark):
    table = spark.range(1000).selectExpr("id", "id % 7 as seventh").repartition(5)
    found = number_rows(table, [F.col("seventh").desc(), F.col("id").asc()]).orderBy("number").collect()
    assert [r.number for r in found] == list(range(1000))
    assert [(r.seventh, r.id) for r in found] == sorted(((k % 7, k) for k in range(1000)), key=lambda x: (-x[0], x[1]))
    assert number_rows(table.limit(0), [F.col("id").asc()]).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("query, sql", [
    (sales_log.sales_totals_across_restarts, sales_log.SALES_TOTALS_ACROSS_RESTARTS_SQL),
    (plays.play_history_gaps, plays.PLAY_HISTORY_GAPS_SQL)], ids=["restarts", "gaps"])
def test_jobs_in_global_order_match_sql(spark, folder, query, sql):
    base = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, base), duck(base), sql, digits=4)


def test_a_run_that_spans_partitions_is_one_run(spark):
    """Made-up log: three runs of very different length; one batch is written twice."""
    log = [(batch, "a", float(batch)) for run in (300, 2, 90) for batch in range(run)]
    log.insert(150, log[149])
    rows = [(k, *row) for k, row in enumerate(log)] + [(1000, 89, None, 7.0)]
    table = spark.createDataFrame(rows, "id long, batch_no int, card_type string, total_sales double").repartition(6)
    found = sales_log.totals_over_runs(table, "card_type", "card").collect()
    assert {(r.label, r.runs, r.total_sales) for r in found} == {("a", 3, 299.0 + 1 + 89), (None, 1, 7.0)}


def test_gaps_match_a_minute_by_minute_count(spark):
    """Made-up spans in minutes: overlapping, touching, nested and repeated ones."""
    rng = random.Random(6)
    spans = [(rng.choice([1, 1, 1, 2]), start, start + rng.randrange(1, 9))
             for start in (rng.randrange(600) for _ in range(200))]
    table = spark.createDataFrame(spans + spans[:20], "key int, start int, end int").repartition(5)
    found = {(r.key, r.gap_start, r.gap_end) for r in plays.uncovered_spans(table, "key").collect()}
    want = set()
    for key in (1, 2):
        covered = {m for own, start, end in spans if own == key for m in range(start, end)}
        for minute in range(min(covered), max(covered)):
            if minute in covered and minute + 1 not in covered:
                want.add((key, minute + 1, min(m for m in covered if m > minute)))
    assert found == want
