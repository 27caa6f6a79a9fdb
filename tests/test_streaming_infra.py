import pytest
from pyspark.sql import functions as F

from rivulet.session import run_folder
from rivulet.streaming.orders import ChangelogWriter, JdbcChangelogWriter, console_sink, read_changelog
from rivulet.streaming.watch import StreamJobFailed, watch


def _failing(batch, batch_id):
    raise ValueError("sink unavailable")


def test_one_failing_query_stops_the_others(spark):
    root = run_folder(spark, "watch-test")
    spark.range(10).write.parquet(f"{root}/in")
    src = spark.readStream.schema("id long").parquet(f"{root}/in")
    healthy = (src.writeStream.format("parquet").option("checkpointLocation", f"{root}/ck1")
               .trigger(processingTime="1 second").start(f"{root}/out"))
    broken = (src.writeStream.foreachBatch(_failing).option("checkpointLocation", f"{root}/ck2")
              .trigger(processingTime="1 second").start())
    with pytest.raises(StreamJobFailed):
        watch([healthy, broken], poll_seconds=0.5)
    assert not healthy.isActive and not broken.isActive


def test_changelog_writer_replay_replaces_the_batch(spark):
    path = run_folder(spark, "changelog-test")
    writer = ChangelogWriter(path)
    batch = spark.createDataFrame([("a", 1.5), (None, 2.0)], "label string, total double") \
        .withColumn("total", F.col("total").cast("decimal(28,2)"))
    writer(batch, 0)
    writer(batch, 0)
    writer(batch.where("label = 'a'"), 1)
    rows = sorted(read_changelog(spark, path).collect(), key=lambda r: (r.batch_no, r.label or ""))
    assert [(r.batch_no, r.label, r.total_sales) for r in rows] == [
        (0, None, 2.0), (0, "a", 1.5), (1, "a", 1.5)]


def test_jdbc_changelog_completes_a_half_written_batch(spark, monkeypatch):
    """A Parquet folder stands in for the database table, whose driver is not needed here."""
    path = run_folder(spark, "jdbc-test")
    writer_type, reader_type = type(spark.range(1).write), type(spark.read)
    monkeypatch.setattr(writer_type, "jdbc", lambda self, url, table, mode, properties: self.mode(mode).parquet(f"{url}/{table}"))

    def read(self, url, table, properties):
        try:
            return spark.read.parquet(f"{url}/{table}")
        except Exception:
            raise RuntimeError(f"table {table} does not exist")

    monkeypatch.setattr(reader_type, "jdbc", read)
    writer = JdbcChangelogWriter(path, "totals", {})
    batch = spark.createDataFrame([("a", 1.5), (None, 2.0)], "label string, total double")
    writer(batch.where("label = 'a'"), 0)  # the part of batch 0 that was stored before a crash
    writer(batch, 0)
    writer(batch, 0)
    writer(batch.where("label is null"), 1)
    rows = sorted(map(tuple, spark.read.parquet(f"{path}/totals").collect()), key=str)
    assert rows == [(0, "a", 1.5), (0, None, 2.0), (1, None, 2.0)]


def test_console_sink_takes_the_whole_stream(spark):
    path = run_folder(spark, "console-test")
    spark.range(3).write.parquet(path)
    query = console_sink(spark.readStream.schema("id long").parquet(path))
    watch([query])
    assert sum(progress["numInputRows"] for progress in query.recentProgress) == 3
