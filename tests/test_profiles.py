import json
import os

import numpy as np
import pytest

from rivulet.plans import profiles
from tests.conftest import assert_same_rows, data_root, duck

CASES = [
    (profiles.flatten_profiles, profiles.FLATTEN_PROFILES_SQL),
    (profiles.profile_stream_decode, profiles.PROFILE_STREAM_DECODE_SQL),
    (profiles.profile_latest_upsert, profiles.PROFILE_LATEST_UPSERT_SQL),
    (profiles.profile_ingest, profiles.PROFILE_INGEST_SQL),
    (profiles.profile_moves, profiles.PROFILE_MOVES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profiles_match_sql(spark, query, sql, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(query(spark, base), duck(base), sql, digits=4)


def _f32(v):
    return float(np.float32(v)) if isinstance(v, float) else v


def test_encoded_messages_parse_to_the_flat_fields(spark, data_dir):
    flat = {r.fetch_id: r.asDict() for r in profiles.flatten_profiles(spark, data_dir).collect()}
    msgs = profiles.profile_message_encode(spark, data_dir).collect()
    assert len(msgs) == len(flat)
    for m in msgs:
        assert m.key is None
        body = {k: _f32(v) for k, v in json.loads(m.value).items()}
        want = {k: _f32(v) for k, v in flat[m.fetch_id].items()
                if k not in ("fetch_id", "fetched_at") and v is not None}
        assert body == want


def test_compaction_keeps_the_current_table(spark, data_dir):
    from pyspark.sql import functions as F

    from rivulet.session import run_folder
    from rivulet.sources.tables import read_table
    from rivulet.streaming.profiles import KeyedUpsertTable, stream_profiles

    messages = read_table(spark, data_dir, "profile_messages")
    decoded = stream_profiles(messages).dropDuplicates(["topic", "partition", "offset"])
    cut = F.col("timestamp") < F.to_timestamp(F.lit("2024-06-15 00:00:00"))
    plain = KeyedUpsertTable(run_folder(spark, "upsert-plain"))
    compacted = KeyedUpsertTable(run_folder(spark, "upsert-compacted"))
    for table in (plain, compacted):
        table.upsert(decoded.where(cut), 0)
    assert compacted.compact(spark) == 0
    for table in (plain, compacted):
        table.upsert(decoded.where(~cut), 1)
    assert compacted.compact(spark) == 1
    a, b = plain.current(spark), compacted.current(spark)
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_flatten_profile_edge_values(spark):
    from rivulet.functions.records import flatten_profiles
    from rivulet.sources.schemas import PROFILE_FETCHES

    def person(title, first, last, postcode, lat):
        # Made-up people; only the shape of the record matters here.
        return {"gender": "female", "name": {"title": title, "first": first, "last": last},
                "location": {"street": {"number": 7, "name": "Øster Allé"}, "city": "Åby",
                             "state": None, "country": "Danmark", "postcode": postcode,
                             "coordinates": {"latitude": lat, "longitude": "10.5"},
                             "timezone": None},
                "email": "x@example.org", "login": None, "dob": None, "phone": None, "nat": None}
    rows = [
        (1, None, [person("Ms", "Åse", "Øby", "01234", "55.1")], None),
        (2, None, [person("Mr", None, "Lund", "SW1A 1AA", "north")], None),
        (3, None, [], None),
        (4, None, [person("Dr", "Ib", "Kro", "99999999999", "-0.5"),
                   person("Mx", "Second", "Person", "1", "1")], None),
    ]
    df = spark.createDataFrame(rows, PROFILE_FETCHES)
    out = {r.fetch_id: r for r in flatten_profiles(df).collect()}
    assert set(out) == {1, 2, 4}
    assert out[1].full_name == "Ms. Åse Øby" and out[1].postcode == 1234
    assert out[1].location == "7, Øster Allé" and abs(out[1].latitude - 55.1) < 1e-5
    assert out[2].full_name is None and out[2].postcode is None and out[2].latitude is None
    assert out[4].full_name == "Dr. Ib Kro" and out[4].postcode is None


def test_ingest_resumes_without_loss_or_repeats(spark, data_dir):
    from pyspark.sql import functions as F

    from rivulet.session import run_folder
    from tests.conftest import rows_of

    fetches = profiles.load_fetches(spark, data_dir)
    root = run_folder(spark, "ingest-resume")
    early = fetches.where(F.col("fetched_at") < F.to_timestamp(F.lit("2024-06-15 00:00:00")))
    profiles.ingest_profiles(early, root)
    table = profiles.ingest_profiles(fetches, root)
    topic = spark.read.parquet(f"{root}/topic")
    assert topic.count() == topic.select("offset").distinct().count()
    want = duck(data_dir).execute(profiles.PROFILE_INGEST_SQL).fetchall()
    assert rows_of([tuple(r) for r in table.current(spark).collect()], 4) == rows_of(want, 4)
