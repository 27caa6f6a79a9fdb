"""Groups of rows that are joined by shared keys, directly or through others."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import ensure_checkpoint_dir


def linked_groups(rows: DataFrame, keys: Sequence[Sequence[str]], label: str) -> DataFrame:
    """The smallest ``label`` that each combination of key values can reach: all key columns, then ``label``.

    Two rows are linked when all columns of any one of ``keys`` are equal and not null.  Rows
    are first merged by their key values, so many rows of one group count as one.  Each pass
    hands the smallest label on over every key; the passes end when nothing changes.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    columns = list(dict.fromkeys(name for key in keys for name in key))
    groups = rows.groupBy(*columns).agg(F.min(label).alias(label)).checkpoint()
    while True:
        found = groups
        for k, key in enumerate(keys):
            known = reduce(lambda a, b: a & b, [F.col(name).isNotNull() for name in key])
            least = groups.where(known).groupBy(*key).agg(F.min(label).alias(f"_least{k}"))
            found = found.join(least, list(key), "left")
        reached = F.least(label, *[f"_least{k}" for k in range(len(keys))])
        found = found.select(*columns, reached.alias(label), (reached < F.col(label)).alias("_moved")).checkpoint()
        groups = found.drop("_moved")
        if found.where("_moved").isEmpty():
            return groups
