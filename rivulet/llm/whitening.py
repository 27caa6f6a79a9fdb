"""Whitening: vectors projected on their directions of most variance, each at unit variance.

The covariance matrix is never formed, since squaring loses half of the digits.  Every task
reduces its centred rows to a small triangular matrix by QR, block by block; these matrices
are combined by QR again until one is left, whose singular values and right vectors are those
of all rows (``singular``).  Vectors hold whole numbers (fixed-point entries), so their sums
are exact and do not depend on how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.llm.singular import leading_directions
from rivulet.session import ensure_checkpoint_dir

#: Rows that are centred at once, and summaries that one task combines.
BLOCK, TOGETHER = 1024, 16
SUMMARY = "part long, n long, numbers array<double>"
#: (number of rows, what is known of them)
Summary = tuple[int, np.ndarray]


@dataclass(frozen=True)
class Whitening:
    """What fitting found: ``scale`` turns centred rows into whitened ones, a column for each component."""

    n: int
    sums: np.ndarray
    scale: np.ndarray
    explained: list[float]

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """n times the distance from the mean, exactly."""
        return self.n * rows - self.sums


def usable_vectors(table: DataFrame, column: str) -> DataFrame:
    """The rows whose vector is whole: no null or non-finite entry, and the most frequent length."""
    entry_ok = lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    whole = table.where(F.col(column).isNotNull() & (F.size(column) > 0)
                        & F.coalesce(F.forall(column, entry_ok), F.lit(False)))
    sizes = whole.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return whole.where(F.size(column) == sizes["size"]) if sizes else whole


def blocks_of(column: pa.ListArray) -> Iterator[np.ndarray]:
    """The vectors of a batch as matrices of at most BLOCK rows."""
    for at in range(0, len(column), BLOCK):
        part = column.slice(at, BLOCK)
        yield part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def summarised(table: DataFrame, column: str, summary: Callable[[np.ndarray], Summary],
               merge: Callable[[Summary, Summary], Summary]) -> Summary | None:
    """One summary of all vectors, combined in a tree of tasks; None without rows.

    A task holds two summaries at a time, whatever the number of rows or tasks.
    """
    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            for block in blocks_of(batch.column(0)):
                found = summary(block) if found is None else merge(found, summary(block))
        if found is not None:
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int64()),
                                              "n": [found[0]], "numbers": [found[1].ravel()]})

    def of_group(group: pa.Table) -> pa.Table:
        found = None
        for n, numbers in zip(group["n"].to_pylist(), group["numbers"]):
            one = n, numbers.values.to_numpy()
            found = one if found is None else merge(found, one)
        return pa.table({"part": pa.array([group["part"][0].as_py() // TOGETHER], pa.int64()),
                         "n": [found[0]], "numbers": [found[1].ravel()]})

    ensure_checkpoint_dir(table.sparkSession)
    summaries = table.select(column).mapInArrow(of_partition, SUMMARY).checkpoint()
    while summaries.count() > 1:
        summaries = summaries.groupBy(F.floor(F.col("part") / TOGETHER)).applyInArrow(of_group, SUMMARY).checkpoint()
    last = summaries.first()
    return (last["n"], np.array(last["numbers"])) if last else None


def fit_whitening(table: DataFrame, column: str, components: int = 8) -> Whitening:
    """Fits on all rows of ``table``, whose ``column`` holds whole vectors of long entries.

    Directions without variance are left out, so constant or few vectors give fewer
    components than asked for; an empty table gives none.
    """
    sums = table.select(F.posexplode(column).alias("at", "x")).groupBy("at").agg(
        F.sum("x").alias("sum"), F.count(F.lit(1)).alias("n")).orderBy("at").collect()
    n, size = sums[0]["n"] if sums else 0, len(sums)
    fit = Whitening(n, np.array([row["sum"] for row in sums], np.int64), np.zeros((size, 0)), [])

    def triangle(rows: np.ndarray) -> np.ndarray:
        return np.linalg.qr(np.vstack([rows, np.zeros((size, size))]), mode="r")

    reduced = summarised(table, column, lambda rows: (len(rows), triangle(fit.centred(rows) / n)),
                         lambda a, b: (a[0] + b[0], triangle(np.vstack([a[1].reshape(size, size), b[1].reshape(size, size)]))))
    if reduced is None:
        return fit
    matrix = reduced[1].reshape(size, size)
    values, directions = leading_directions(matrix, components)
    # A direction's sign is open; the largest entry is made positive, so that reruns agree.
    signs = np.sign([column[np.argmax(np.abs(column))] for column in directions.T])
    return Whitening(n, fit.sums, directions * signs * np.sqrt(n) / values,
                     (values ** 2 / np.sum(matrix ** 2)).tolist())


def squared_lengths(rows: np.ndarray) -> pa.Array:
    """Exact squared lengths of rows of whole numbers, as decimals."""
    largest = int(np.abs(rows).max(initial=0))
    if largest ** 2 * rows.shape[1] < 1 << 63:
        return pa.array((rows * rows).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array([sum(x * x for x in row) for row in rows.tolist()], pa.decimal128(38, 0))


def whiten(table: DataFrame, column: str, fit: Whitening) -> DataFrame:
    """Adds ``whitened``, an array with the row's value for each component, and ``deviation``.

    ``deviation`` is the exact squared distance from the mean times the square of the number
    of fitted rows.  Columns of these names are replaced, all others are passed on.
    """
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deviations, values = [], []
            for block in blocks_of(batch.column(1)):
                centred = fit.centred(block)
                deviations.append(squared_lengths(centred))
                values += list(centred / fit.n @ fit.scale)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.concat_arrays([pa.array([], pa.decimal128(38, 0)), *deviations]),
                 pa.array(values, pa.list_(pa.float64()))], ["row", "deviation", "whitened"])

    rows = table.select(F.struct(*[c for c in table.columns if c not in ("deviation", "whitened")]).alias("row"), column)
    schema = T.StructType([rows.schema["row"], T.StructField("deviation", T.DecimalType(38, 0)),
                           T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    return rows.mapInArrow(project, schema).select("row.*", "deviation", "whitened")


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance of ``whitened`` is from the identity: its largest absolute error."""
    def moments(rows: np.ndarray) -> Summary:
        mean = rows.mean(axis=0)
        return len(rows), np.vstack([mean, (rows - mean).T @ (rows - mean)])

    def merge(a: Summary, b: Summary) -> Summary:
        n, (one, two) = a[0] + b[0], [np.reshape(x[1], (-1, width)) for x in (a, b)]
        apart = two[0] - one[0]
        return n, np.vstack([one[0] + apart * b[0] / n, one[1:] + two[1:] + np.outer(apart, apart) * (a[0] * b[0] / n)])

    first = whitened.select(F.size("whitened")).first()
    width = first[0] if first else 0
    if not width:
        return 0.0
    n, found = summarised(whitened, "whitened", moments, merge)
    return float(np.abs(found.reshape(-1, width)[1:] / n - np.eye(width)).max())
