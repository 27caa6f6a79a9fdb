"""The topic archive: repeated and late records, runs that stop midway, and merging."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rivulet.session import run_folder
from rivulet.streaming import archive as module
from rivulet.streaming.archive import TopicArchive


@pytest.fixture
def archive(spark):
    return TopicArchive(run_folder(spark, "archive-test"), "topic string, partition int, offset long, day int",
                        lambda m: m.select("topic", "partition", "offset", (F.col("offset") % 3).cast("int").alias("day")), ["day"])


def records(spark, *offsets):
    return spark.createDataFrame([("t", 0, k) for k in offsets], "topic string, partition int, offset long")


def stored(spark, archive):
    rows = archive.read(spark).collect()
    assert all(r.day == r.offset % 3 for r in rows)
    return sorted(r.offset for r in rows)


def test_each_record_is_stored_once_however_late(spark, archive, monkeypatch):
    monkeypatch.setattr(module, "OFFSETS", 10)
    assert stored(spark, archive) == []
    archive.append(records(spark, *range(20, 60), 25))
    archive.append(records(spark, *range(100, 110)))
    archive.append(records(spark, 3, 25, 59, 60, 109, 110))
    archive.append(records(spark, 3, 25))
    archive.append(records(spark))
    assert stored(spark, archive) == [3, *range(20, 61), *range(100, 111)]


def test_merging_changes_no_row_and_happens_once(spark, archive):
    for first in range(0, 40, 10):
        archive.append(records(spark, *range(first, first + 10)))
    before, files = stored(spark, archive), archive.files(spark).count()
    archive.merge(spark)
    assert stored(spark, archive) == before and files == 12 and archive.files(spark).count() == 3
    log = archive.log(spark).count()
    archive.merge(spark)
    assert archive.log(spark).count() == log
    archive.append(records(spark, 39, 40))
    archive.merge(spark)
    assert stored(spark, archive) == [*range(41)] and archive.files(spark).count() == 3
    assert archive.follow(spark).isStreaming and archive.log(spark).where("fresh").count() == 13


def test_large_folders_never_gain_files(spark, archive):
    for first in range(0, 4000, 1000):
        archive.append(records(spark, *range(first, first + 1000)))
    size = archive.files(spark).agg(F.max("bytes")).first()[0]
    for full_file in (size // 2, size + 1, 3 * size):
        before = {r.folder: r["count"] for r in archive.files(spark).groupBy("folder").count().collect()}
        archive.merge(spark, full_file)
        after = {r.folder: r["count"] for r in archive.files(spark).groupBy("folder").count().collect()}
        assert after.keys() == before.keys() and all(1 <= after[k] <= before[k] for k in after)
        assert stored(spark, archive) == [*range(4000)]


@pytest.mark.parametrize("step", ["append", "merge"])
def test_a_run_that_stops_before_its_log_entry_leaves_no_trace(spark, archive, monkeypatch, step):
    archive.append(records(spark, *range(10)))
    archive.append(records(spark, *range(10, 20)))

    def stop(*_):
        raise KeyboardInterrupt("stopped midway")

    def run():
        return archive.merge(spark) if step == "merge" else archive.append(records(spark, *range(15, 30)))

    with monkeypatch.context() as patched:
        patched.setattr(type(spark.range(1)), "coalesce", stop)  # the data files are written by then
        with pytest.raises(KeyboardInterrupt):
            run()
    assert stored(spark, archive) == [*range(20)]
    run()
    assert stored(spark, archive) == [*range(20 if step == "merge" else 30)]
    assert step == "append" or archive.files(spark).count() == 3
