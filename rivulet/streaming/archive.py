"""A topic kept as Parquet files, each broker record once, without streaming state.

A micro-batch is compared with the stored records of its own offsets, however long ago they
came, so nothing has to be remembered for every record.  A log says which files belong to the
archive: one small log file for each batch or merge, and it appears as a whole.  Readers
follow the log, so files of a run that was stopped midway are never seen, and merging small
files changes no row.  Files are only ever added; those that the log has dropped may be
deleted by the store's own retention rules.

There is one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rivulet.sources.keyed import table_exists

RECORD_KEY = ["topic", "partition", "offset"]
#: Neighbouring offsets of a topic partition by which files are looked up.
OFFSETS = 1 << 16
#: Files below this size are merged.
FULL_FILE = 128 << 20
LOG_SCHEMA = "file string, bytes long, records long, blocks array<long>, folder string, in_use boolean, fresh boolean"


def offset_block() -> Column:
    return F.xxhash64("topic", "partition", F.floor(F.col("offset") / OFFSETS))


@dataclass(frozen=True)
class TopicArchive:
    """Decoded records of a topic in folders by the columns of ``layout``.

    ``schema`` has topic, partition, offset and the columns that ``decode`` makes of
    messages in the broker's envelope.
    """

    path: str
    schema: str
    decode: Callable[[DataFrame], DataFrame]
    layout: Sequence[str] = ()

    @property
    def log_path(self) -> str:
        return f"{self.path}/log"

    def create(self, spark: SparkSession) -> None:
        """Starts the log, unless there is one."""
        if not table_exists(spark, self.log_path):
            spark.createDataFrame([], LOG_SCHEMA).write.mode("ignore").parquet(self.log_path)

    def log(self, spark: SparkSession) -> DataFrame:
        self.create(spark)
        return spark.read.schema(LOG_SCHEMA).parquet(self.log_path)

    def files(self, spark: SparkSession) -> DataFrame:
        """The log's entries of the files that make up the archive now."""
        log = self.log(spark)
        return log.where("in_use").join(log.where("not in_use").select("file"), "file", "left_anti")

    def read(self, spark: SparkSession, files: DataFrame | None = None) -> DataFrame:
        """All records, or those of some files of the log; only file names reach the driver."""
        names = [row.file for row in (self.files(spark) if files is None else files).select("file").distinct().collect()]
        if not names:
            return spark.createDataFrame([], self.schema)
        data = f"{self.path}/data"
        return (spark.read.schema(self.schema).option("basePath", data)
                .parquet(*[f"{data}/{name}" for name in names]).drop("write"))

    def _write(self, records: DataFrame, fresh: bool, replaced: DataFrame | None = None) -> None:
        """Writes files and then the log file that makes them part of the archive."""
        spark, name = records.sparkSession, f"write={uuid.uuid4().hex}"
        records.write.partitionBy(*self.layout).parquet(f"{self.path}/data/{name}")
        file = F.concat(F.lit(f"{name}/"), F.substring_index("_metadata.file_path", f"/{name}/", -1))
        written = (spark.read.schema(self.schema).parquet(f"{self.path}/data/{name}")
                   .groupBy(file.alias("file"), F.col("_metadata.file_size").alias("bytes"))
                   .agg(F.count(F.lit(1)).alias("records"), F.collect_set(offset_block()).alias("blocks"))
                   .withColumns({"folder": F.regexp_extract("file", "/(.*)/", 1), "in_use": F.lit(True),
                                 "fresh": F.lit(fresh)}))
        if replaced is not None:
            written = written.unionByName(replaced.withColumns({"in_use": F.lit(False), "fresh": F.lit(False)}))
        written.coalesce(1).write.mode("append").parquet(self.log_path)

    def append(self, messages: DataFrame, batch_id: int | None = None) -> None:
        """Stores the messages that are not stored yet; also a ``foreachBatch`` handler.

        Appending a batch again adds nothing, so a batch may be replayed after a failure.
        """
        spark = messages.sparkSession
        # Streams plan without it, but a batch is a table like any other.
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        blocks = messages.select(offset_block().alias("block")).distinct()
        near = self.files(spark).select("file", F.explode("blocks").alias("block")).join(blocks, "block", "left_semi")
        stored = self.read(spark, near).select(*RECORD_KEY)
        fresh = messages.dropDuplicates(RECORD_KEY).join(stored, RECORD_KEY, "left_anti")
        # A folder gets as many writers as its size needs.
        self._write(self.decode(fresh).hint("rebalance", *self.layout), fresh=True)

    def merge(self, spark: SparkSession, full_file: int = FULL_FILE) -> None:
        """Merges the small files of each folder, unless that would leave as many.

        A folder of less than ``full_file`` bytes ends as one file.  Records that arrive
        later are merged by the next run.
        """
        small = self.files(spark).where(F.col("bytes") < full_file)
        folders = small.groupBy("folder").agg(
            F.count(F.lit(1)).alias("files"), F.ceil(F.sum("bytes") / full_file).alias("parts")).where("parts < files")
        replaced = small.join(folders.select("folder"), "folder", "left_semi").select(*small.columns)
        if replaced.isEmpty():
            return
        parts = replaced.join(folders, "folder").select("file", "parts")
        name = F.regexp_extract("_metadata.file_path", "/data/(write=.*)$", 1)
        records = self.read(spark, replaced).withColumn("_file", name).join(parts, F.col("_file") == F.col("file"))
        part = F.pmod(F.xxhash64(*RECORD_KEY), F.col("parts"))
        columns = [field.name for field in spark.createDataFrame([], self.schema).schema]
        self._write(records.repartition(*self.layout, part).select(*columns), fresh=False, replaced=replaced)

    def sink(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Keeps the archive current from a stream; resumes from ``checkpoint``."""
        return (messages.writeStream.foreachBatch(self.append).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())

    def follow(self, spark: SparkSession) -> DataFrame:
        """The log as a stream, from its beginning; ``read`` gives the records of its files."""
        return spark.readStream.schema(LOG_SCHEMA).parquet(self.log_path).where("fresh")
