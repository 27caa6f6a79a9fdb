"""Play-history ETL over landed recently-played responses.

A listener's consecutive pulls overlap, so one play appears in several pulls;
every count first keeps one row per (account_id, played_at).  The keys are
fine-grained, so a listener that makes a tenth of all pulls still spreads over
all shuffle partitions, and grouped counts combine partially before the
shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.functions.records import flatten_plays as flatten_items
from rivulet.functions.records import played_instant
from rivulet.operators import quality
from rivulet.operators.ordered import folded_before, sorted_partitions
from rivulet.operators.relational import filter_lookback, latest_per_key
from rivulet.session import run_folder
from rivulet.sources.keyed import table_append_new, table_create, table_drop, table_exists, table_replace
from rivulet.sources.schemas import LISTEN_PULLS
from rivulet.sources.tables import read_table

PLAY_KEY = ["account_id", "played_at"]
PLAYS_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("played_at", T.StringType()),
    T.StructField("song_name", T.StringType()), T.StructField("artist_name", T.StringType()),
    T.StructField("timestamp", T.StringType())])
DAILY_SCHEMA = T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("ID", T.StringType()),
    T.StructField("timestamp", T.StringType()), T.StructField("artist_name", T.StringType()),
    T.StructField("count", T.LongType())])


def load_pulls(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "listen_pulls", LISTEN_PULLS)


def flatten_plays(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per returned item, repeats kept, position 0-based."""
    return flatten_items(load_pulls(spark, base_dir)).select(
        "pull_id", "account_id", "position", "song_name", "artist_name", "played_at", "timestamp")


def distinct_plays(items: DataFrame, cols=("song_name", "artist_name", "timestamp")) -> DataFrame:
    """One row per (account_id, played_at) with the given play columns.

    Every copy of a play carries the same track, so a distinct over the key
    and those columns is a hash aggregate that merges copies map-side.
    """
    return items.select(*PLAY_KEY, *cols).distinct()


def recent(items: DataFrame, as_of: str, days: int) -> DataFrame:
    window = filter_lookback(items, played_instant(F.col("played_at")), as_of, days)
    return distinct_plays(window, ("song_name", "artist_name"))


def recent_plays(spark: SparkSession, base_dir: str, as_of: str = "2024-06-30T00:00:00Z",
                 days: int = 1) -> DataFrame:
    """Distinct plays of the day before ``as_of``."""
    return recent(flatten_items(load_pulls(spark, base_dir)), as_of, days)


def play_quality_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three load checks of every pull."""
    checks = quality.gate(F.col("items"))
    return load_pulls(spark, base_dir).select(
        "pull_id", *[checks[c].alias(c) for c in ("not_empty", "unique_key", "no_nulls",
                                                  "loadable")])


def artist_counts(plays: DataFrame) -> DataFrame:
    """Plays per listener, day and artist from distinct plays."""
    return (plays.where(F.col("artist_name").isNotNull())
            .groupBy("account_id", "timestamp", "artist_name")
            .agg(F.count(F.lit(1)).alias("count"))
            .select("account_id", F.concat("timestamp", F.lit("-"), "artist_name").alias("ID"),
                    "timestamp", "artist_name", "count"))


def daily_artist_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    plays = distinct_plays(flatten_items(load_pulls(spark, base_dir)), ("artist_name", "timestamp"))
    return artist_counts(plays)


def top_artist(counts: DataFrame) -> DataFrame:
    """Each listener's most played artist per day; ties to the smallest name."""
    rank = F.struct(-F.col("count"), F.col("artist_name"))
    return (counts.groupBy("account_id", "timestamp")
            .agg(F.min_by("artist_name", rank).alias("artist_name"),
                 F.max("count").alias("plays"), F.sum("count").alias("day_plays")))


def top_artist_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_artist(daily_artist_counts(spark, base_dir))


def distinct_tracks_estimate(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct tracks per day.  Each task keeps one
    fixed-size sketch per day and only sketches are shuffled, so the cost does
    not grow with the number of distinct tracks."""
    items = flatten_items(load_pulls(spark, base_dir))
    return (items.groupBy(F.col("timestamp").alias("day"))
            .agg(F.approx_count_distinct("track_id", rsd).cast("double").alias("estimate")))


@dataclass
class LoadResult:
    plays: DataFrame
    daily_counts: DataFrame
    rejected: DataFrame
    appended: DataFrame


def load_play_history(pulls: DataFrame, target: str, strict: bool = False) -> LoadResult:
    """Validate landed pulls and load them into keyed plays and daily counts.

    Items at or before a pull's cursor (``after_ms``) are dropped; each pull
    is then gated on its remaining items.  Empty pulls are skipped, pulls with
    a repeated played_at or a null field are rejected whole.  Pulls that are not
    loaded are listed with the failed check in ``rejected_pulls`` beside the plays.
    Loadable plays keep one row per key, from the earliest pull, and only keys
    not stored yet are appended, so re-running a load adds nothing.  Daily
    counts are then rebuilt from all stored plays.  With ``strict`` a pull
    that fails a hard check stops the load with QualityGateFailed before
    anything is written.
    """
    spark = pulls.sparkSession
    plays_path, daily_path = f"{target}/plays", f"{target}/daily_counts"
    table_create(spark, plays_path, PLAYS_SCHEMA)
    table_create(spark, daily_path, DAILY_SCHEMA)

    cursor = F.timestamp_millis(F.col("after_ms"))
    kept = F.filter("items", lambda x: F.coalesce(played_instant(x["played_at"]) > cursor,
                                                  F.lit(False)))
    checks = quality.gate(F.col("kept"))
    judged = pulls.select("pull_id", "account_id", "pulled_at", kept.alias("kept")).select(
        "*", *[v.alias(k) for k, v in checks.items()])
    rejected = judged.where(~F.col("loadable")).select("pull_id", "account_id", "failed_check")
    if strict:
        hard = rejected.where(F.col("failed_check") != "not_empty").limit(1).collect()
        if hard:
            raise quality.QualityGateFailed(
                f"pull {hard[0]['pull_id']} failed {hard[0]['failed_check']}")

    rejected_path = f"{target}/rejected_pulls"
    table_create(spark, rejected_path, rejected.schema)
    table_append_new(rejected, rejected_path, ["pull_id", "failed_check"])

    fields = quality.play_fields(F.col("_item"))
    candidates = (judged.where("loadable")
                  .select("account_id", "pulled_at", "pull_id", F.explode("kept").alias("_item"))
                  .select("account_id", "pulled_at", "pull_id",
                          *[v.alias(k) for k, v in fields.items()]))
    earliest = latest_per_key(
        candidates.withColumns({"_neg_at": -F.unix_micros("pulled_at"), "_neg_id": -F.col("pull_id")}),
        PLAY_KEY, ["_neg_at", "_neg_id"], ["song_name", "artist_name", "timestamp"])
    appended = table_append_new(earliest.select(*PLAYS_SCHEMA.fieldNames()), plays_path, PLAY_KEY)

    stored = spark.read.schema(PLAYS_SCHEMA).parquet(plays_path)
    table_replace(artist_counts(stored), daily_path)
    return LoadResult(stored, spark.read.schema(DAILY_SCHEMA).parquet(daily_path),
                      rejected, appended)


def play_history_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every landed pull into a new plays table; return the table."""
    result = load_play_history(load_pulls(spark, base_dir), run_folder(spark, "play-history"))
    return result.plays


def rebuild_play_tables(pulls: DataFrame, target: str) -> LoadResult:
    """Drops the plays and daily-count tables under ``target`` and loads both anew.

    A table that is missing is an error, and then neither is dropped.
    """
    spark, tables = pulls.sparkSession, [f"{target}/{name}" for name in ("plays", "daily_counts")]
    for path in tables:
        if not table_exists(spark, path):
            raise FileNotFoundError(f"no table at {path}")
    for path in tables:
        table_drop(spark, path)
    return load_play_history(pulls, target)


def play_tables_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily counts after both play tables were loaded, dropped and loaded again."""
    pulls, target = load_pulls(spark, base_dir), run_folder(spark, "play-rebuild")
    load_play_history(pulls, target)
    return rebuild_play_tables(pulls, target).daily_counts


def longest_runs(days: DataFrame) -> DataFrame:
    """The longest run of calendar days of each listener: account_id, longest_run, run_start.

    ``days`` has one row per account_id and timestamp, a text; those that are no dates are in
    no run.  A listener has one row per day here, however much they played.
    """
    date = F.when(F.col("timestamp").rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date("timestamp", "yyyy-MM-dd"))
    dated = days.select("account_id", date.alias("day")).where("day is not null")
    # Neighbouring days have the same distance from their row numbers.
    number = F.row_number().over(Window.partitionBy("account_id").orderBy("day"))
    runs = dated.withColumn("run", F.date_sub("day", number)).groupBy("account_id", "run").agg(
        F.count(F.lit(1)).cast("int").alias("length"), F.min("day").alias("start"))
    return runs.groupBy("account_id").agg(
        F.max("length").alias("longest_run"), F.min_by("start", F.struct(-F.col("length"), "start")).alias("run_start"))


def recap(plays: DataFrame) -> DataFrame:
    """One row per listener: how much, how often and what they played most."""
    songs = plays.groupBy("account_id", "song_name", "artist_name").count()
    artists = songs.groupBy("account_id", "artist_name").agg(F.sum("count").alias("count"))
    song = F.struct("song_name", "artist_name")
    by_song = songs.groupBy("account_id").agg(
        F.sum("count").alias("plays"), F.count(F.lit(1)).alias("songs"),
        F.min_by(song, F.struct(-F.col("count"), "song_name", "artist_name")).alias("top"))
    by_artist = artists.groupBy("account_id").agg(
        F.min_by("artist_name", F.struct(-F.col("count"), "artist_name")).alias("top_artist"))
    days = plays.select("account_id", "timestamp").distinct()
    return (by_song.join(by_artist, "account_id").join(days.groupBy("account_id").agg(F.count(F.lit(1)).alias("days")), "account_id")
            .join(longest_runs(days), "account_id", "left").select(
                "account_id", "plays", "days", "songs", "top_artist", F.col("top.song_name").alias("top_song"),
                F.col("top.artist_name").alias("top_song_artist"), F.coalesce("longest_run", F.lit(0)).alias("longest_run"),
                "run_start"))


def listener_recap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listener's history summed up, from the loaded plays table."""
    return recap(play_history_load(spark, base_dir))


def covered_spans(pulls: DataFrame, page: int = 50) -> DataFrame:
    """The span of time of which each pull returned every play: account_id, start, end.

    A pull holds at most the ``page`` newest plays since its cursor.  A full one may have
    been cut off, so it covers no more than what it returned.  Empty pulls count as failed.
    """
    played = F.transform("items", lambda item: played_instant(item["played_at"]))
    start = F.when(F.size("items") < page, F.timestamp_millis("after_ms")).otherwise(F.array_min(played))
    return pulls.where(F.size("items") > 0).select(
        "account_id", start.alias("start"), F.col("pulled_at").alias("end")).where("start < end")


def uncovered_spans(spans: DataFrame, key: str) -> DataFrame:
    """The gaps between a key's spans: key, gap_start, gap_end.

    Spans that overlap or touch leave none.  They are read by their start, and a gap
    opens before each that starts after every earlier one has ended; a key with very many
    spans is spread over many tasks.
    """
    rows = sorted_partitions(spans.select(key, "start", "end"), [F.col(key).asc(), F.col("start").asc()])
    return folded_before(rows, "end", "max", "covered_to", [key]).where("start > covered_to").select(
        key, F.col("covered_to").alias("gap_start"), F.col("start").alias("gap_end"))


def play_history_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each listener's plays may be missing, because no pull covered the time."""
    return uncovered_spans(covered_spans(load_pulls(spark, base_dir)), "account_id")


PLAY_HISTORY_GAPS_SQL = """
WITH p AS (SELECT account_id, pulled_at AS "end", CASE WHEN len(items) < 50 THEN make_timestamptz(after_ms * 1000)
    ELSE list_min(list_transform(items, lambda i: TRY_CAST(i.played_at AS TIMESTAMPTZ))) END AS start
  FROM listen_pulls WHERE len(items) > 0),
s AS (SELECT *, max("end") OVER (PARTITION BY account_id ORDER BY start, "end"
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_to FROM p WHERE start < "end")
SELECT account_id, covered_to AS gap_start, start AS gap_end FROM s WHERE start > covered_to"""

FLATTEN_PLAYS_SQL = """
SELECT pull_id, account_id, CAST(pos - 1 AS INTEGER) AS position, it.track.name AS song_name,
  it.track.album.artists[1].name AS artist_name, it.played_at AS played_at,
  substr(it.played_at, 1, 10) AS timestamp
FROM (SELECT pull_id, account_id, unnest(items) AS it, generate_subscripts(items, 1) AS pos
      FROM listen_pulls)"""

_FLAT = f"""(SELECT f.*, TRY_CAST(played_at AS TIMESTAMPTZ) AS instant, p.pulled_at, p.after_ms
  FROM ({FLATTEN_PLAYS_SQL}) f JOIN listen_pulls p USING (pull_id))"""

RECENT_PLAYS_SQL = f"""
SELECT account_id, played_at, any_value(song_name) AS song_name,
  any_value(artist_name) AS artist_name
FROM {_FLAT}
WHERE instant > TIMESTAMPTZ '2024-06-29 00:00:00+00' AND instant <= TIMESTAMPTZ '2024-06-30 00:00:00+00'
GROUP BY account_id, played_at"""

PLAY_QUALITY_GATE_SQL = f"""
SELECT p.pull_id, coalesce(n, 0) > 0 AS not_empty,
  coalesce(c_pa = d_pa, true) AS unique_key, coalesce(nn, true) AS no_nulls,
  coalesce(n, 0) > 0 AND coalesce(c_pa = d_pa, true) AND coalesce(nn, true) AS loadable
FROM listen_pulls p LEFT JOIN (
  SELECT pull_id, count(*) AS n, count(played_at) AS c_pa, count(DISTINCT played_at) AS d_pa,
    bool_and(song_name IS NOT NULL AND artist_name IS NOT NULL AND played_at IS NOT NULL) AS nn
  FROM ({FLATTEN_PLAYS_SQL}) GROUP BY pull_id) g USING (pull_id)"""

_DISTINCT_PLAYS = f"""(SELECT account_id, played_at, any_value(artist_name) AS artist_name,
  any_value(timestamp) AS timestamp FROM ({FLATTEN_PLAYS_SQL}) GROUP BY account_id, played_at)"""

DAILY_ARTIST_COUNTS_SQL = f"""
SELECT account_id, timestamp || '-' || artist_name AS ID, timestamp, artist_name, count(*) AS count
FROM {_DISTINCT_PLAYS} WHERE artist_name IS NOT NULL GROUP BY account_id, timestamp, artist_name"""

TOP_ARTIST_PER_DAY_SQL = f"""
SELECT account_id, timestamp, arg_min(artist_name, (-count, artist_name)) AS artist_name,
  max(count) AS plays, sum(count)::BIGINT AS day_plays
FROM ({DAILY_ARTIST_COUNTS_SQL}) GROUP BY account_id, timestamp"""

DISTINCT_TRACKS_EXACT_SQL = """
SELECT substr(it.played_at, 1, 10) AS day, CAST(count(DISTINCT it.track.id) AS DOUBLE) AS estimate
FROM (SELECT unnest(items) AS it FROM listen_pulls) GROUP BY ALL"""

PLAY_HISTORY_LOAD_SQL = f"""
WITH k AS (SELECT * FROM {_FLAT} WHERE instant > make_timestamptz(after_ms * 1000)),
g AS (SELECT pull_id, count(*) AS n, count(DISTINCT played_at) AS d_pa,
        bool_and(song_name IS NOT NULL AND artist_name IS NOT NULL AND played_at IS NOT NULL) AS nn
      FROM k GROUP BY pull_id),
ok AS (SELECT k.* FROM k JOIN g USING (pull_id) WHERE n > 0 AND n = d_pa AND nn)
SELECT account_id, played_at, arg_min(song_name, (pulled_at, pull_id)) AS song_name,
  arg_min(artist_name, (pulled_at, pull_id)) AS artist_name,
  arg_min(timestamp, (pulled_at, pull_id)) AS timestamp
FROM ok GROUP BY account_id, played_at"""

PLAY_TABLES_REBUILD_SQL = f"""
SELECT account_id, timestamp || '-' || artist_name AS ID, timestamp, artist_name, count(*) AS count
FROM ({PLAY_HISTORY_LOAD_SQL}) GROUP BY account_id, timestamp, artist_name"""

LISTENER_RECAP_SQL = f"""
WITH p AS ({PLAY_HISTORY_LOAD_SQL}),
s AS (SELECT account_id, song_name, artist_name, count(*) AS n FROM p GROUP BY ALL),
ts AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY n DESC, song_name, artist_name) = 1),
ta AS (SELECT account_id, artist_name, sum(n) AS n FROM s GROUP BY account_id, artist_name),
tb AS (SELECT * FROM ta QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY n DESC, artist_name) = 1),
d AS (SELECT DISTINCT account_id, TRY_CAST(timestamp AS DATE) AS day FROM p),
i AS (SELECT account_id, day, day - CAST(row_number() OVER (PARTITION BY account_id ORDER BY day) AS INTEGER) AS run FROM d),
r AS (SELECT account_id, run, count(*) AS length, min(day) AS start FROM i GROUP BY account_id, run),
l AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY length DESC, start) = 1)
SELECT p.account_id, count(*) AS plays, count(DISTINCT timestamp) AS days,
  count(DISTINCT (p.song_name, p.artist_name)) AS songs, any_value(tb.artist_name), any_value(ts.song_name),
  any_value(ts.artist_name), any_value(l.length), any_value(l.start)
FROM p JOIN ts USING (account_id) JOIN tb USING (account_id) JOIN l USING (account_id) GROUP BY p.account_id"""
