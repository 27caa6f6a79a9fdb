"""Profile jobs: landed API responses to flat profiles, to topic messages,
and from the topic to a keyed table of each person's latest profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.records import decode_profiles, encode_profiles, flatten_profiles as flatten_fetches, full_name
from rivulet.operators.linking import linked_groups
from rivulet.operators.ordered import folded_before, number_rows, sorted_partitions
from rivulet.session import run_folder
from rivulet.sources.keyed import table_exists
from rivulet.sources.messages import landed_topic_stream, message_sink, message_source
from rivulet.sources.schemas import PROFILE_FETCHES, PROFILE_FIELDS
from rivulet.sources.tables import read_table
from rivulet.streaming import profiles as job
from rivulet.streaming.archive import TopicArchive
from rivulet.streaming.watch import watch

PROFILE_TOPIC = "user-profiles"
DECODED_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp, "
                  "full_name string, gender string, location string, city string, "
                  "country string, postcode int, latitude float, longitude float, email string")


def load_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "profile_fetches", PROFILE_FETCHES)


def flatten_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first person of every non-empty response as nine typed fields."""
    return flatten_fetches(load_fetches(spark, base_dir))


def profile_message_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publishes the landed profiles to the profile topic and returns their messages."""
    publish_profiles(load_fetches(spark, base_dir), f"{run_folder(spark, 'profile-messages')}/topic")
    return encode_profiles(flatten_profiles(spark, base_dir))


def profile_stream_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile topic consumed as a checkpointed stream, each record once."""
    root = run_folder(spark, "profile-decode")
    records = TopicArchive(f"{root}/records", DECODED_SCHEMA, job.stream_profiles)
    watch([records.sink(landed_topic_stream(spark, base_dir, "profile_messages"), f"{root}/checkpoint")])
    return records.read(spark)


def profile_latest_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed profile table after the whole topic was consumed."""
    root = run_folder(spark, "profile-upsert")
    table = job.KeyedUpsertTable(f"{root}/profiles")
    stream = job.stream_profiles(landed_topic_stream(spark, base_dir, "profile_messages"))
    watch([job.upsert_sink(stream, table, f"{root}/checkpoints/upsert")])
    return table.current(spark)


def publish_profiles(fetches: DataFrame, topic_location: str, fmt: str = "files") -> None:
    """Publish each non-empty response as a profile message, keyed by its fetch id.

    Messages of one name go to one topic partition, in the order they were fetched (ties by
    fetch id); those without a name are dealt to all partitions.  Responses that were
    published before are skipped, so publishing a grown set adds only the new ones, after
    the others.
    """
    spark = fetches.sparkSession
    messages = encode_profiles(flatten_fetches(fetches), "fetched_at", "full_name")
    first = 0
    if fmt == "files" and table_exists(spark, topic_location):
        sent = spark.read.parquet(topic_location)
        first = (sent.agg(F.max("offset")).first()[0] or 0) + 1
        messages = messages.join(sent.select(fetch_of_key().alias("fetch_id")), "fetch_id", "left_anti")
    numbered = number_rows(messages, [F.col("fetched_at").asc(), F.col("fetch_id").asc()])
    message_sink(numbered.select(F.col("fetch_id").cast("string").cast("binary").alias("key"), "value",
                                 F.coalesce("full_name", F.col("fetch_id").cast("string")).alias("partition_key"),
                                 F.col("fetched_at").alias("timestamp"), (F.col("number") + first).alias("offset")),
                 topic_location, PROFILE_TOPIC, fmt=fmt)


def fetch_of_key() -> Column:
    return F.col("key").cast("string").cast("long")


def profile_topic_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publishes all landed profiles and reads the topic back, decoded."""
    topic = f"{run_folder(spark, 'profile-topic')}/topic"
    publish_profiles(load_fetches(spark, base_dir), topic)
    return decode_profiles(spark.read.parquet(topic), keep=["key", "partition", "offset"]).select(
        fetch_of_key().alias("fetch_id"), "partition", "offset", *PROFILE_FIELDS)


def ingest_profiles(fetches: DataFrame, root: str) -> job.KeyedUpsertTable:
    """Responses to messages on the topic, then the topic to the keyed table."""
    spark = fetches.sparkSession
    topic = f"{root}/topic"
    publish_profiles(fetches, topic)
    table = job.KeyedUpsertTable(f"{root}/profiles")
    stream = job.stream_profiles(message_source(spark, topic, topic=PROFILE_TOPIC))
    watch([job.upsert_sink(stream, table, f"{root}/checkpoints/upsert")])
    return table


def profile_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    table = ingest_profiles(load_fetches(spark, base_dir), run_folder(spark, "profile-ingest"))
    return table.current(spark)


def moves(records: DataFrame) -> DataFrame:
    """Per full name: records, distinct cities, first and last record time and
    the latest city (by timestamp, partition, offset).  Grouped aggregation
    only, so a name with very many records still combines partially."""
    named = records.where(F.col("full_name").isNotNull())
    order = F.struct("timestamp", "partition", "offset")
    return (named.groupBy("full_name")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("city").alias("cities"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
                 F.max_by("city", order).alias("latest_city"))
            .where(F.col("cities") > 1))


def profile_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """People whose profile was resent with a different city."""
    records = job.stream_profiles(read_table(spark, base_dir, "profile_messages"))
    return moves(records.distinct())


def profile_versions(records: DataFrame) -> DataFrame:
    """Every version of each person's profile and when it was current.

    A version begins where any field differs from the record just before it (two nulls are
    equal), so going back to an earlier profile begins one and a repeat does not.
    ``valid_to`` is when the next one began.  Copies of a record count once.  A name with
    very many records is spread over many tasks.
    """
    fields = [name for name in PROFILE_FIELDS if name != "full_name"]
    place = ["full_name", "timestamp", *[name for name in ("partition", "offset", "topic") if name in records.columns]]
    sent = sorted_partitions(records.select(*place, *fields), [F.col(name).asc() for name in place], once=place)
    # Time and fields stay in one column, so that both folds read the same shuffle.
    rows = sent.where("full_name is not null").select(
        "full_name", "_at", F.struct("timestamp", F.struct(*fields).alias("fields")).alias("record"))
    rows = folded_before(rows, "record", "last", "previous", ["full_name"])
    begins = F.col("previous").isNull() | ~F.col("record.fields").eqNullSafe(F.col("previous.fields"))
    # Only the first record of a version takes its fields along; the others are small to shuffle.
    marked = rows.withColumns({"begins": begins.cast("int"), "at": F.col("record.timestamp"),
                               "fields": F.when(begins, F.col("record.fields"))}).drop("record", "previous")
    version = (F.col("begun") + F.col("begins")).cast("int")
    # The first record also ends the version before.
    counted = folded_before(marked, "begins", "sum", "begun", ["full_name"]).withColumn("own", version).withColumn(
        "version", F.explode(F.when(F.col("begins") == 1, F.array("own", F.col("own") - 1)).otherwise(F.array("own"))))
    own = F.col("own") == F.col("version")
    return counted.where("version > 0").groupBy("full_name", "version").agg(
        F.any_value(F.when(own, F.col("fields")), F.lit(True)).alias("fields"), F.min(F.when(own, F.col("at"))).alias("valid_from"),
        F.min(F.when(~own, F.col("at"))).alias("valid_to"), F.count_if(own).alias("records")).select(
        "full_name", "version", "fields.*", "valid_from", "valid_to", "records")


def profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history table of all profiles that the topic holds."""
    path = f"{run_folder(spark, 'profile-history')}/versions"
    profile_versions(job.stream_profiles(read_table(spark, base_dir, "profile_messages"))).write.parquet(path)
    return spark.read.parquet(path)


def people(fetches: DataFrame) -> DataFrame:
    """The distinct people behind all profiles of all responses.

    Profiles with the same email and the same phone or date of birth are one person, also
    through others.  A person is named by their first profile and described by the last.
    """
    profile = F.col("profile")
    rows = fetches.select("fetched_at", "fetch_id", F.posexplode("results").alias("position", "profile")).where(
        "profile is not null").select(
        F.struct("fetched_at", "fetch_id", "position").alias("place"), profile["email"].alias("email"),
        profile["phone"].alias("phone"), profile["dob"]["date"].alias("born"), full_name(profile["name"]).alias("full_name"),
        profile["location"]["city"].alias("city"), profile["location"]["country"].alias("country"))
    linked = F.col("email").isNotNull() & (F.col("phone").isNotNull() | F.col("born").isNotNull())
    found = linked_groups(rows.where(linked), [["email", "phone"], ["email", "born"]], "place")
    found = found.select(F.col("place").alias("person"), *[F.col(c).alias(f"own_{c}") for c in ("email", "phone", "born")])
    same = [F.col(c).eqNullSafe(F.col(f"own_{c}")) for c in ("email", "phone", "born")]
    owned = rows.join(found, same[0] & same[1] & same[2], "left").withColumn("person", F.coalesce("person", "place"))
    return owned.groupBy("person").agg(
        F.max_by(F.struct("full_name", "email", "city", "country"), "place").alias("last"), F.max("place").alias("at"),
        F.count(F.lit(1)).alias("profiles"), F.count_distinct("city").alias("cities")).select(
        F.col("person.fetch_id").alias("first_fetch_id"), F.col("person.position").alias("first_position"), "last.*",
        F.col("at.fetched_at").alias("last_seen"), "profiles", "cities")


def people_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everyone whose profile was fetched, told apart also where names are equal."""
    return people(load_fetches(spark, base_dir))


FLATTEN_PROFILES_SQL = """
SELECT fetch_id, timezone('UTC', fetched_at) AS fetched_at,
  p.name.title || '. ' || p.name.first || ' ' || p.name.last AS full_name,
  p.gender AS gender,
  CAST(p.location.street.number AS VARCHAR) || ', ' || p.location.street.name AS location,
  p.location.city AS city, p.location.country AS country,
  CASE WHEN regexp_full_match(p.location.postcode, '[0-9]+')
       THEN TRY_CAST(p.location.postcode AS INTEGER) END AS postcode,
  TRY_CAST(p.location.coordinates.latitude AS FLOAT) AS latitude,
  TRY_CAST(p.location.coordinates.longitude AS FLOAT) AS longitude,
  p.email AS email
FROM (SELECT fetch_id, fetched_at, results[1] AS p FROM profile_fetches WHERE len(results) > 0)"""

PROFILE_STREAM_DECODE_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
                  decode(value) AS v
           FROM profile_messages),
j AS (SELECT *, CASE WHEN json_valid(v) THEN v::JSON END AS j FROM m)
SELECT topic, "partition", "offset", "timestamp",
  json_extract_string(j, '$.full_name') AS full_name,
  json_extract_string(j, '$.gender') AS gender,
  json_extract_string(j, '$.location') AS location,
  json_extract_string(j, '$.city') AS city,
  json_extract_string(j, '$.country') AS country,
  CASE WHEN json_type(j, '$.postcode') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(j, '$.postcode') AS INTEGER) END AS postcode,
  CASE WHEN json_type(j, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(j, '$.latitude') AS FLOAT) END AS latitude,
  CASE WHEN json_type(j, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(json_extract(j, '$.longitude') AS FLOAT) END AS longitude,
  json_extract_string(j, '$.email') AS email
FROM j"""

PROFILE_LATEST_UPSERT_SQL = f"""
SELECT full_name,
  {", ".join(f'arg_max({c}, ("timestamp", "partition", "offset")) AS {c}'
             for c in PROFILE_FIELDS if c != "full_name")}
FROM ({PROFILE_STREAM_DECODE_SQL}) WHERE full_name IS NOT NULL GROUP BY full_name"""

PROFILE_INGEST_SQL = f"""
SELECT full_name,
  {", ".join(f'arg_max({c}, (fetched_at, fetch_id)) AS {c}'
             for c in PROFILE_FIELDS if c != "full_name")}
FROM ({FLATTEN_PROFILES_SQL}) WHERE full_name IS NOT NULL GROUP BY full_name"""

PROFILE_MOVES_SQL = f"""
SELECT full_name, count(*) AS records, count(DISTINCT city) AS cities,
  min("timestamp") AS first_seen, max("timestamp") AS last_seen,
  arg_max(city, ("timestamp", "partition", "offset")) AS latest_city
FROM ({PROFILE_STREAM_DECODE_SQL}) WHERE full_name IS NOT NULL
GROUP BY full_name HAVING count(DISTINCT city) > 1"""

PROFILE_HISTORY_SQL = f"""
WITH r AS (SELECT *, struct_pack({", ".join(f"{c} := {c}" for c in PROFILE_FIELDS if c != "full_name")}) AS fields
  FROM ({PROFILE_STREAM_DECODE_SQL}) WHERE full_name IS NOT NULL),
b AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR fields IS DISTINCT FROM lag(fields) OVER w THEN 1 ELSE 0 END AS begins
  FROM r WINDOW w AS (PARTITION BY full_name ORDER BY "timestamp", "partition", "offset")),
v AS (SELECT *, CAST(sum(begins) OVER (PARTITION BY full_name ORDER BY "timestamp", "partition", "offset") AS INTEGER) AS version
  FROM b),
g AS (SELECT full_name, version, any_value(fields) AS fields, min("timestamp") AS valid_from, count(*) AS records
  FROM v GROUP BY full_name, version)
SELECT full_name, version, {", ".join(f"fields.{c} AS {c}" for c in PROFILE_FIELDS if c != "full_name")}, valid_from,
  lead(valid_from) OVER (PARTITION BY full_name ORDER BY version) AS valid_to, records FROM g"""

PROFILE_UPSERT_COMPACTION_SQL = f"""
SELECT full_name, {", ".join(c for c in PROFILE_FIELDS if c != "full_name")}, "timestamp", "partition", "offset"
FROM ({PROFILE_STREAM_DECODE_SQL}) WHERE full_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1"""

PROFILE_TOPIC_SQL = f"""SELECT fetch_id, {", ".join(PROFILE_FIELDS)} FROM ({FLATTEN_PROFILES_SQL})"""
