"""Declared schemas for every table and message the jobs read.

Declaring schemas (instead of inferring them) keeps scans cheap, fixes column
types across files, and makes the JSON decoders read only the members used.
"""

from pyspark.sql import types as T

S, I, L, D, F = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.FloatType()
TS, B = T.TimestampType(), T.BinaryType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# A landed broker topic: one row per record in the broker's envelope.
MESSAGE_ENVELOPE = _struct(
    ("key", B), ("value", B), ("topic", S), ("partition", I), ("offset", L),
    ("timestamp", TS), ("timestampType", I))

# The order message value.  Every member is read as text, so a quoted amount,
# a bare number or an odd date all survive decoding; typing happens after.
ORDER_VALUE = _struct(
    ("order_id", L), ("order_product_name", S), ("order_card_type", S),
    ("order_amount", S), ("order_datetime", S), ("order_country_name", S),
    ("order_city_name", S), ("order_ecommerce_website_name", S))

# The profile message value, with the table's types.
PROFILE_VALUE = _struct(
    ("full_name", S), ("gender", S), ("location", S), ("city", S), ("country", S),
    ("postcode", I), ("latitude", F), ("longitude", F), ("email", S))

PROFILE_FIELDS = [f.name for f in PROFILE_VALUE.fields]

# One landed response of the random-profile API.
_PERSON = _struct(
    ("gender", S),
    ("name", _struct(("title", S), ("first", S), ("last", S))),
    ("location", _struct(
        ("street", _struct(("number", I), ("name", S))),
        ("city", S), ("state", S), ("country", S), ("postcode", S),
        ("coordinates", _struct(("latitude", S), ("longitude", S))),
        ("timezone", _struct(("offset", S), ("description", S))))),
    ("email", S),
    ("login", _struct(("uuid", S), ("username", S))),
    ("dob", _struct(("date", S), ("age", I))),
    ("phone", S), ("nat", S))

PROFILE_FETCHES = _struct(
    ("fetch_id", L), ("fetched_at", TS), ("results", T.ArrayType(_PERSON)),
    ("info", _struct(("request_key", S), ("results", I), ("page", I), ("version", S))))

# One landed response of the recently-played API.
_PLAY_ITEM = _struct(
    ("played_at", S),
    ("track", _struct(
        ("id", S), ("name", S), ("duration_ms", I),
        ("album", _struct(("name", S), ("artists", T.ArrayType(_struct(("name", S))))))))
    )

LISTEN_PULLS = _struct(
    ("pull_id", L), ("account_id", L), ("pulled_at", TS), ("after_ms", L),
    ("items", T.ArrayType(_PLAY_ITEM)))

CARD_TOTALS_LOG = _struct(("id", L), ("batch_no", I), ("card_type", S), ("total_sales", D))
COUNTRY_TOTALS_LOG = _struct(("id", L), ("batch_no", I), ("country", S), ("total_sales", D))

PASSENGERS = _struct(
    ("PassengerId", L), ("Survived", I), ("Pclass", I), ("Name", S), ("Sex", S),
    ("Age", D), ("SibSp", I), ("Parch", I), ("Ticket", S), ("Fare", D),
    ("Cabin", S), ("Embarked", S))

SHOPPER_SPEND = _struct(
    ("Email", S), ("Address", S), ("Avatar", S), ("Avg_Session_Length", D),
    ("Time_on_App", D), ("Time_on_Website", D), ("Length_of_Membership", D),
    ("Yearly_Amount_Spent", D))

INTRUSION_SESSIONS = _struct(
    ("Session_Connection_Time", D), ("Bytes_Transferred", D), ("Kali_Trace_Used", I),
    ("Servers_Corrupted", D), ("Pages_Corrupted", D), ("Location", S),
    ("WPM_Typing_Speed", D))

MOVIE_RATINGS = _struct(
    ("userId", L), ("movieId", L), ("title", S), ("rating", D), ("timestamp", L))

COUNTRY_GDP = _struct(("Country", S), ("Code", S), ("Year", I), ("GDP", F))

ORDERS = _struct(
    ("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", D),
    ("o_orderdate", T.TimestampNTZType()), ("o_orderpriority", S))
CUSTOMER = _struct(
    ("c_custkey", L), ("c_name", S), ("c_nationkey", I), ("c_acctbal", D), ("c_mktsegment", S))
NATION = _struct(("n_nationkey", I), ("n_name", S), ("n_regionkey", I))

TABLES = {
    "order_messages": MESSAGE_ENVELOPE,
    "profile_messages": MESSAGE_ENVELOPE,
    "profile_fetches": PROFILE_FETCHES,
    "listen_pulls": LISTEN_PULLS,
    "card_totals_log": CARD_TOTALS_LOG,
    "country_totals_log": COUNTRY_TOTALS_LOG,
    "passengers": PASSENGERS,
    "shopper_spend": SHOPPER_SPEND,
    "intrusion_sessions": INTRUSION_SESSIONS,
    "movie_ratings": MOVIE_RATINGS,
    "country_gdp": COUNTRY_GDP,
    "orders": ORDERS,
    "customer": CUSTOMER,
    "nation": NATION,
}
