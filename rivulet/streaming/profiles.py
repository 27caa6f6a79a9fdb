"""The profile stream: decode profile messages and keep one current row per
full name, a later record replacing an earlier one.

Plain Parquet has no MERGE, so the keyed table is kept as append-only
versions: every micro-batch writes the latest record of each key it saw into
its own ``batch_id=N`` folder (replaced, not duplicated, when the batch is
replayed), and the current table is the latest version of every key.  Writes
never rewrite the table, and the result does not depend on how records were
split into batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.functions.records import decode_profiles
from rivulet.operators.relational import latest_per_key
from rivulet.sources.keyed import table_exists
from rivulet.sources.schemas import PROFILE_FIELDS

ORDER = ["timestamp", "partition", "offset"]
MERGE_SCHEMA = "upto long, folder string"


def stream_profiles(messages: DataFrame) -> DataFrame:
    """Nine typed fields per broker record, keeping the broker timestamp,
    partition and offset that decide which record is later.

    A record that is delivered twice appears twice: the keyed table takes the
    same winner either way, in whatever order records arrive.
    """
    return decode_profiles(messages)


@dataclass
class KeyedUpsertTable:
    """A table keyed on ``key`` where the record with the greatest ``order``
    tuple wins.  ``value_cols`` are the stored columns besides the key."""
    path: str
    key: str = "full_name"
    order: Sequence[str] = field(default_factory=lambda: list(ORDER))
    value_cols: Sequence[str] = field(default_factory=lambda: [c for c in PROFILE_FIELDS
                                                               if c != "full_name"])

    @property
    def versions(self) -> str:
        return f"{self.path}/versions"

    def winners(self, batch: DataFrame) -> DataFrame:
        keyed = batch.where(F.col(self.key).isNotNull())
        return latest_per_key(keyed, [self.key], list(self.order),
                              [*self.value_cols, *self.order])

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler: store this batch's winner per key."""
        (self.winners(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.versions))

    def _merges(self, spark: SparkSession) -> DataFrame:
        """The log of merges, (upto, folder): a snapshot counts once its entry is there."""
        path = f"{self.path}/merges"
        return (spark.read.schema(MERGE_SCHEMA).parquet(path) if table_exists(spark, path)
                else spark.createDataFrame([], MERGE_SCHEMA))

    def _latest_rows(self, spark: SparkSession) -> DataFrame:
        """Latest stored row per key with its order columns: the newest
        snapshot (if any) plus the versions written after it."""
        stored = spark.read.parquet(self.versions)
        cols = [self.key, *self.value_cols, *self.order]
        merge = self._merges(spark).orderBy(F.desc("upto")).first()
        if merge:
            stored = (spark.read.parquet(f"{self.path}/{merge.folder}").select(*cols)
                      .unionByName(stored.where(F.col("batch_id") > merge.upto).select(*cols)))
        return latest_per_key(stored, [self.key], list(self.order),
                              [*self.value_cols, *self.order])

    def current(self, spark: SparkSession) -> DataFrame:
        """One row per key: the fields of its greatest-ordered record."""
        return self._latest_rows(spark).select(self.key, *self.value_cols)

    def snapshot(self, spark: SparkSession) -> DataFrame:
        """The newest snapshot alone, with the columns that order records."""
        merge = self._merges(spark).orderBy(F.desc("upto")).first()
        return spark.read.parquet(f"{self.path}/{merge.folder}")

    def compact(self, spark: SparkSession) -> int | None:
        """Fold all versions into a snapshot so later reads start from it.

        Returns the last batch folded in (None when nothing is stored).  The snapshot gets a
        folder of its own and becomes the read base with its entry in the log of merges, so a
        merge that was stopped midway changes nothing.  Without new versions nothing is done.
        """
        upto = spark.read.parquet(self.versions).agg(F.max("batch_id")).first()[0]
        if upto is None or not self._merges(spark).where(F.col("upto") == upto).isEmpty():
            return upto
        folder = f"snapshot-{uuid.uuid4().hex}"
        self._latest_rows(spark).write.parquet(f"{self.path}/{folder}")
        (spark.createDataFrame([(upto, folder)], MERGE_SCHEMA).coalesce(1)
         .write.mode("append").parquet(f"{self.path}/merges"))
        return upto


def upsert_sink(stream: DataFrame, table: KeyedUpsertTable, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Keep ``table`` current from a stream; resumes from ``checkpoint``."""
    return (stream.writeStream.foreachBatch(table.upsert)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
