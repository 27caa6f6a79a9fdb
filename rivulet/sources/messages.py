"""Broker topics as streaming sources and sinks.

With ``fmt="kafka"`` these use Spark's Kafka connector.  With ``fmt="files"``
a folder of landed topic files in the broker's envelope (key, value, topic,
partition, offset, timestamp, timestampType) stands in for the topic: a file
stream replays it, and publishing appends envelope rows to it.  The decoding
and aggregation code downstream is identical for both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources.schemas import MESSAGE_ENVELOPE


def message_source(spark: SparkSession, location: str, topic: str | None = None,
                   fmt: str = "files", starting_offsets: str = "earliest",
                   glob: str | None = None, max_files_per_trigger: int | None = None,
                   options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a topic as a streaming DataFrame in the broker envelope.

    ``location`` is the bootstrap servers for Kafka, or the folder of landed
    topic files.  ``glob`` narrows the files of that folder (for one landed
    table among others); ``max_files_per_trigger`` bounds a micro-batch.
    """
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", location)
                  .option("subscribe", topic)
                  .option("startingOffsets", starting_offsets))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    reader = spark.readStream.schema(MESSAGE_ENVELOPE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    frame = reader.parquet(location)
    return frame.where(F.col("topic") == topic) if topic else frame


def in_publishing_order(messages: DataFrame, partitions: int) -> DataFrame:
    """``(key, value, partition)`` rows as Kafka takes them, ordered in each partition.

    One task writes a topic partition, by ``timestamp`` and then ``offset``, so the
    messages of one ``partition_key`` are published in order.
    """
    placed = messages.withColumn("partition", topic_partition(partitions))
    return (placed.repartition("partition").sortWithinPartitions("partition", "timestamp", "offset")
            .select("key", "value", "partition"))


def topic_partition(partitions: int) -> Column:
    return F.pmod(F.hash(F.col("partition_key")), F.lit(partitions)).cast("int")


def message_sink(messages: DataFrame, location: str, topic: str, fmt: str = "files",
                 partitions: int = 3) -> None:
    """Publish ``(key, value, partition_key, timestamp, offset)`` rows to a topic.

    ``partition_key`` gives the partition, one of ``partitions`` that the topic must have,
    so one key always lands in one partition and keeps its order.  Kafka stamps offsets
    itself; the file stand-in takes the given ``timestamp`` and ``offset`` instead.
    """
    if fmt == "kafka":
        (in_publishing_order(messages, partitions).write.format("kafka")
         .option("kafka.bootstrap.servers", location).option("topic", topic).save())
        return
    envelope = messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"), topic_partition(partitions).alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"))
    envelope.write.mode("append").parquet(location)


def landed_topic_stream(spark: SparkSession, base_dir: str, table: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay one landed topic table from a folder of tables as a stream.

    The table may be one file or a folder of part files: a file stream lists a
    path with a pattern either way, and a plain file's path not.
    """
    return message_source(spark, f"{base_dir.rstrip('/')}/{table}.parque[t]",
                          max_files_per_trigger=max_files_per_trigger)
