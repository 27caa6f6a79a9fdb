"""The best items that a user has not rated yet, by the factors of a rating model.

Every user's score of every item is needed, but not at once: items are taken in blocks whose
factors are small enough to send to all tasks, users in batches.  A task leaves out what the
user has rated before it looks for the best, so a long history costs no more than a short one,
and it keeps all items that tie with the last before it breaks the tie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Items whose factors are sent to the tasks at once, and scores that a task holds.
ITEMS, SCORES = 100_000, 1 << 23


def best_of(scores: np.ndarray, n: int) -> np.ndarray:
    """The places of the ``n`` greatest finite scores, falling; ties to the first."""
    known = np.flatnonzero(np.isfinite(scores))
    if len(known) > n:
        last = np.partition(scores[known], len(known) - n)[len(known) - n]
        known = known[scores[known] >= last]
    return known[np.argsort(-scores[known], kind="stable")][:n]


def recommend_unseen(users: DataFrame, items: DataFrame, rated: DataFrame, n: int, block: int = ITEMS) -> DataFrame:
    """Each user's ``n`` best unrated items: user, rank, item and score.

    ``users`` and ``items`` hold one row each with its number (user, item) and features;
    ``rated`` the (user, item) pairs to leave out.  Ties go to the smaller item.  A user who
    rated all items has no row.
    """
    def scored(first: int) -> DataFrame:
        own = items.where(F.col("item").between(first, first + block - 1)).orderBy("item").toArrow()
        numbers = own["item"].to_numpy()
        factors = np.array(own["features"].to_pylist(), np.float64).reshape(len(numbers), -1)

        def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            step = max(1, SCORES // max(1, len(numbers)))
            for batch in batches:
                for at in range(0, len(batch), step):
                    part = batch.slice(at, step).to_pydict()
                    # Rounded, so that items with equal factors tie.
                    scores = (np.array(part["features"], np.float64) @ factors.T).astype(np.float32)
                    found = []
                    for user, own_scores, seen in zip(part["user"], scores, part["seen"]):
                        own_scores[np.flatnonzero(np.isin(numbers, seen or []))] = -np.inf
                        found += [(user, numbers[k], own_scores[k]) for k in best_of(own_scores, n)]
                    columns = list(zip(*found)) or [[], [], []]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                        ["user", "item", "score"])

        near = rated.where(F.col("item").between(first, first + block - 1))
        history = near.groupBy("user").agg(F.collect_set("item").alias("seen"))
        return users.join(history, "user", "left").select("user", "features", "seen").mapInArrow(
            best, "user long, item long, score double")

    last = items.agg(F.max("item")).first()[0]
    found = scored(0)
    for first in range(block, (last or 0) + 1, block):
        found = found.unionByName(scored(first))
    order = Window.partitionBy("user").orderBy(F.desc("score"), F.asc("item"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        "user", "rank", "item", "score")
