"""Data-quality checks that decide whether a landed response may be loaded.

The checks run on a response's own array of items with higher-order
functions, so a response is judged inside one row: no shuffle, and a heavy
listener's many responses spread over tasks like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def play_fields(item: Column) -> dict[str, Column]:
    """The four stored fields of one recently-played item."""
    return {
        "song_name": item["track"]["name"],
        "artist_name": F.get(item["track"]["album"]["artists"], 0)["name"],
        "played_at": item["played_at"],
        "timestamp": F.substring(item["played_at"], 1, 10),
    }


def not_empty(items: Column) -> Column:
    """Soft check: the response returned at least one item."""
    return F.size(items) > 0


def unique_key(items: Column, key=lambda x: x["played_at"]) -> Column:
    """Hard check: no key text occurs twice among the items."""
    keys = F.filter(F.transform(items, key), lambda k: k.isNotNull())
    return F.size(keys) == F.size(F.array_distinct(keys))


def no_nulls(items: Column) -> Column:
    """Hard check: none of the stored fields is null in any item."""
    def complete(x):
        cond = F.lit(True)
        for value in play_fields(x).values():
            cond = cond & value.isNotNull()
        return cond
    return F.forall(items, complete)


def gate(items: Column) -> dict[str, Column]:
    """All three checks and the verdict; the first failure names the reason
    (an empty response is skipped, a duplicate or null rejects it whole)."""
    ne, uk, nn = not_empty(items), unique_key(items), no_nulls(items)
    return {
        "not_empty": ne, "unique_key": uk, "no_nulls": nn,
        "loadable": ne & uk & nn,
        "failed_check": (F.when(~ne, F.lit("not_empty")).when(~uk, F.lit("unique_key"))
                         .when(~nn, F.lit("no_nulls"))),
    }


class QualityGateFailed(RuntimeError):
    """A hard data-quality check failed (repeated key or missing value)."""


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(f"`{name}`")
    floating = isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType))
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def quality_report(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Three checks of a whole table, in order: ``not_empty`` (soft),
    ``unique_key`` and ``no_nulls`` (hard), as ``(check, passed, failing)``.

    One aggregation over the table counts rows and rows with a missing value
    (null, or NaN in floating columns); one grouped aggregation on the key,
    combined map-side, counts keys seen more than once.  Only the three-row
    report is small; nothing is collected.
    """
    any_missing = F.lit(False)
    for name in df.columns:
        any_missing = any_missing | _missing(df, name)
    totals = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(any_missing).alias("incomplete"))
    repeated = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                .agg(F.count(F.lit(1)).alias("repeated_keys")))
    summary = totals.select(F.struct("rows", "incomplete").alias("t")).select("t.*") \
        .withColumn("repeated_keys", repeated.scalar())
    return summary.select(F.inline(F.array(
        F.struct(F.lit("not_empty").alias("check"), (F.col("rows") > 0).alias("passed"),
                 F.lit(0).cast("bigint").alias("failing")),
        F.struct(F.lit("unique_key").alias("check"), (F.col("repeated_keys") == 0).alias("passed"),
                 F.col("repeated_keys").alias("failing")),
        F.struct(F.lit("no_nulls").alias("check"), (F.col("incomplete") == 0).alias("passed"),
                 F.col("incomplete").alias("failing")))))


def enforce(report: DataFrame) -> bool:
    """Act on a quality report: False when the table is empty (skip the
    load), raise QualityGateFailed on the first failed hard check, else True."""
    verdict = {r["check"]: (r["passed"], r["failing"]) for r in report.collect()}
    if not verdict["not_empty"][0]:
        return False
    for check in ("unique_key", "no_nulls"):
        passed, failing = verdict[check]
        if not passed:
            raise QualityGateFailed(f"{check} failed for {failing} rows or keys")
    return True
