"""Run several streaming queries as one job: wait for all of them, and when
one fails stop the others and raise its error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery


class StreamJobFailed(RuntimeError):
    """A query of a multi-query streaming job failed; all were stopped."""


def _stop_all(queries: Sequence[StreamingQuery]) -> None:
    for query in queries:
        if query.isActive:
            query.stop()


def watch(queries: Sequence[StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Block until every query has finished; fail all when one fails.

    Finite runs (``availableNow`` triggers) return once all queries drained
    their input.  Continuous runs block until a query stops or fails.
    """
    pending = list(queries)
    while pending:
        for query in list(pending):
            try:
                finished = query.awaitTermination(poll_seconds)
                error = query.exception()
            except StreamingQueryException as err:
                finished, error = True, err
            if error is not None:
                _stop_all(queries)
                raise StreamJobFailed(f"query {query.name or query.id} failed: {error}")
            if finished or not query.isActive:
                pending.remove(query)
