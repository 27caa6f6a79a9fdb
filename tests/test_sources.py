import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.session import run_folder
from rivulet.sources import keyed, messages, tables
from rivulet.sources.schemas import LISTEN_PULLS


def test_csv_scans_typed_and_inferred(spark):
    folder = run_folder(spark, "csv-test").removeprefix("file:")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, "gdp.csv")
    # Made-up rows: a quoted name with a comma and doubled quotes, and an empty GDP.
    with open(path, "w") as fh:
        fh.write('Country,Code,Year,GDP\n"Korea, ""Rep.""",KOR,2000,1.5\nChile,CHL,2001,\n')
    schema = T.StructType([T.StructField("Country", T.StringType()),
                           T.StructField("Code", T.StringType()),
                           T.StructField("Year", T.IntegerType()),
                           T.StructField("GDP", T.FloatType())])
    typed = tables.csv_scan_typed(spark, path, schema).collect()
    assert typed[0].Country == 'Korea, "Rep."' and typed[1].GDP is None
    inferred = tables.csv_scan_inferred(spark, path)
    assert dict(inferred.dtypes)["Year"] == "int" and inferred.count() == 2


def test_nested_json_scan_and_sql_over_views(spark, data_dir):
    folder = run_folder(spark, "json-test")
    pulls = tables.read_table(spark, data_dir, "listen_pulls")
    pulls.write.json(folder)
    again = tables.json_scan_nested(spark, folder, LISTEN_PULLS)
    assert again.count() == pulls.count()
    out = tables.sql_over_views(
        spark, "SELECT count(*) AS n FROM a JOIN b ON a.pull_id = b.pull_id", a=again, b=pulls)
    assert out.first().n == pulls.count()


def test_keyed_table_appends_only_new_keys(spark):
    path = run_folder(spark, "keyed-test")
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    keyed.table_create(spark, path, schema)
    keyed.table_create(spark, path, schema)
    assert keyed.table_exists(spark, path)
    rows = spark.createDataFrame([("a", 1), (None, 2)], schema)
    assert keyed.table_append_new(rows, path, ["k"]).count() == 2
    more = spark.createDataFrame([("a", 9), (None, 9), ("b", 3)], schema)
    assert keyed.table_append_new(more, path, ["k"]).count() == 1
    assert sorted((r.k or "", r.v) for r in spark.read.parquet(path).collect()) == [
        ("", 2), ("a", 1), ("b", 3)]


def test_messages_of_one_key_are_published_in_order(spark):
    # Made-up messages, sent in a mixed order.
    sent = [(None, f"{name}{at}", name, at, at) for at in (3, 1, 4, 0, 2) for name in "abcde"]
    frame = spark.createDataFrame(sent, "key string, value string, partition_key string, timestamp long, offset long")
    tasks = messages.in_publishing_order(frame, 3).withColumn("task", F.spark_partition_id()).collect()
    assert len({(r.partition, r.task) for r in tasks}) == len({r.partition for r in tasks}) <= 3
    for name in "abcde":
        assert [r.value for r in tasks if r.value[0] == name] == [f"{name}{at}" for at in range(5)]
