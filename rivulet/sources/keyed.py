"""Path-based Parquet tables with a key that the writers enforce.

Spark itself does not enforce keys, so appends anti-join the new rows against
what is stored.  These tables assume a single writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rivulet.session import ensure_checkpoint_dir


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table has been created at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return False
        raise


#: Tables that this process has created, the only ones that it drops.
_created: set[str] = set()


def table_create(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty table unless one exists (``CREATE TABLE IF NOT EXISTS``)."""
    if not table_exists(spark, path):
        spark.createDataFrame([], schema).write.parquet(path)
        _created.add(path)


def table_append_new(df: DataFrame, path: str, key: Sequence[str]) -> DataFrame:
    """Append the rows whose key is not stored yet; return the appended rows.

    The anti join shuffles the stored keys and the new rows on the key (or
    broadcasts the new rows when Spark sees they are small), so the table is
    never collected.  Keys compare null-safely.
    """
    spark = df.sparkSession
    stored = spark.read.schema(df.schema).parquet(path).select(*key)
    cond = [df[k].eqNullSafe(stored[k]) for k in key]
    fresh = df.join(stored, cond, "left_anti")
    # Materialise before appending: the plan reads the folder it writes to.
    ensure_checkpoint_dir(spark)
    fresh = fresh.checkpoint(eager=True)
    fresh.write.mode("append").parquet(path)
    return fresh


def table_replace(df: DataFrame, path: str) -> None:
    """Replace a table's contents with ``df``."""
    df.write.mode("overwrite").parquet(path)


def table_drop(spark: SparkSession, path: str) -> None:
    """Drop a table with all its rows; a missing table is an error.

    Only tables that ``table_create`` made in this process are dropped.  Any other folder is
    refused, so a wrong path can't destroy data.
    """
    if not table_exists(spark, path):
        raise FileNotFoundError(f"no table at {path}")
    if path not in _created:
        raise PermissionError(f"the table at {path} was not created by this process")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _created.remove(path)
