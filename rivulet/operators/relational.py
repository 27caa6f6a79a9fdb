"""Relational helpers that add something over a single built-in: ranking with
explicit tie-breakers, look-back windows, anti-join differences, and reading
the newest batch of a changelog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(items) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def top_k(df: DataFrame, by: Sequence, k: int, ties: Sequence = ()) -> DataFrame:
    """The k largest rows by ``by`` (nulls last), ties broken by ``ties``
    ascending.  Sort plus limit plans as a per-partition top-k merged once
    (TakeOrderedAndProject), so no full sort or shuffle of the input."""
    order = [c.desc_nulls_last() for c in _cols(by)] + [c.asc_nulls_last() for c in _cols(ties)]
    return df.orderBy(*order).limit(k)


def bottom_k(df: DataFrame, by: Sequence, k: int, ties: Sequence = ()) -> DataFrame:
    """The k smallest rows by ``by`` (nulls last), ties broken by ``ties``."""
    order = [c.asc_nulls_last() for c in _cols(by)] + [c.asc_nulls_last() for c in _cols(ties)]
    return df.orderBy(*order).limit(k)


def filter_lookback(df: DataFrame, ts: Column | str, as_of: str, days: int) -> DataFrame:
    """Rows whose instant lies in (as_of - days, as_of].  ``as_of`` is an ISO
    instant with zone, e.g. ``2024-06-30T00:00:00Z``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    end = F.to_timestamp(F.lit(as_of))
    start = end - F.make_dt_interval(F.lit(days))
    return df.where((ts > start) & (ts <= end))


def latest_batch(changelog: DataFrame, batch_col: str = "batch_no") -> DataFrame:
    """Rows of a changelog whose batch number is the highest present.

    The maximum is a one-row aggregate, broadcast into a semi join, so the
    changelog is scanned twice but never shuffled.  An empty changelog gives
    no rows.
    """
    top = changelog.agg(F.max(batch_col).alias("_top"))
    return changelog.join(F.broadcast(top), F.col(batch_col) == F.col("_top"), "left_semi")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str]) -> DataFrame:
    """One row per key (null is a key) holding the values of its greatest
    ``order`` tuple.  A single ``max_by`` aggregation: partial maxima are
    combined map-side, so a hot key costs one row per partition in the
    shuffle, not all of its rows."""
    packed = F.struct(*[F.col(v) for v in values])
    ranking = F.struct(*[F.col(o) for o in order])
    return (df.groupBy(*keys)
            .agg(F.max_by(packed, ranking).alias("_latest"))
            .select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values]))
