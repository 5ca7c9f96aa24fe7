"""Schemas of every dataset in the chain, as Spark StructTypes.

Every field is nullable: the feeds deliver whatever they deliver and the layers
never declare NOT NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 fields of a raw trip record, in the order the feeds deliver them.
# CSV history and Avro values bind by this position.
RAW_TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.IntegerType()),
    ("tpep_pickup_datetime", T.StringType()),
    ("tpep_dropoff_datetime", T.StringType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.IntegerType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
]
RAW_TRIP_COLUMNS = [name for name, _ in RAW_TRIP_FIELDS]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_TRIP = _struct(RAW_TRIP_FIELDS)

# A green trip: other names for the two times, and two more fields.
GREEN_TRIP = _struct([(name.replace("tpep_", "lpep_"), kind) for name, kind in RAW_TRIP_FIELDS]
                     + [("ehail_fee", T.DoubleType()), ("trip_type", T.IntegerType())])

# The key record of a trip message: the pickup time string alone.
MESSAGE_KEY = _struct([("tpep_pickup_datetime", T.StringType())])

# A record of the trip topic as a topic reader returns it.
TOPIC_RECORD = _struct(
    [
        ("key", T.BinaryType()),
        ("value", T.BinaryType()),
        ("topic", T.StringType()),
        ("partition", T.IntegerType()),
        ("offset", T.LongType()),
        ("timestamp", T.TimestampType()),
        ("timestampType", T.IntegerType()),
    ]
)

# Typed zone lookup.
ZONES = _struct(
    [
        ("LocationID", T.IntegerType()),
        ("Borough", T.StringType()),
        ("Zone", T.StringType()),
        ("service_zone", T.StringType()),
    ]
)
ZONES_RAW = _struct([(f.name, T.StringType()) for f in ZONES.fields])

# Bronze: one ingested record, either feed.
BRONZE = _struct(
    [
        ("id", T.StringType()),
        ("color", T.StringType()),
        ("VendorID", T.IntegerType()),
        ("pep_pickup_datetime", T.StringType()),
        ("pep_dropoff_datetime", T.StringType()),
        ("store_and_fwd_flag", T.StringType()),
        ("RatecodeID", T.IntegerType()),
        ("PULocationID", T.IntegerType()),
        ("DOLocationID", T.IntegerType()),
        ("passenger_count", T.IntegerType()),
        ("trip_distance", T.DoubleType()),
        ("fare_amount", T.DoubleType()),
        ("extra", T.DoubleType()),
        ("mta_tax", T.DoubleType()),
        ("tip_amount", T.DoubleType()),
        ("tolls_amount", T.DoubleType()),
        ("ehail_fee", T.DoubleType()),
        ("improvement_surcharge", T.DoubleType()),
        ("total_amount", T.DoubleType()),
        ("payment_type", T.IntegerType()),
        ("trip_type", T.IntegerType()),
        ("congestion_surcharge", T.DoubleType()),
    ]
)
BRONZE_COLUMNS = BRONZE.fieldNames()

# Silver: one in-range trip whose pickup and dropoff zones are known.
SILVER = _struct(
    [
        ("id", T.StringType()),
        ("color", T.StringType()),
        ("pickup_date", T.DateType()),
        ("pickup_time", T.TimestampType()),
        ("dropoff_time", T.TimestampType()),
        ("pickup_zone_id", T.IntegerType()),
        ("pickup_borough", T.StringType()),
        ("pickup_zone", T.StringType()),
        ("dropoff_zone_id", T.IntegerType()),
        ("dropoff_borough", T.StringType()),
        ("dropoff_zone", T.StringType()),
        ("passenger_count", T.IntegerType()),
        ("trip_distance", T.DoubleType()),
        ("trip_minutes", T.DoubleType()),
        ("tip_amount", T.DoubleType()),
        ("total_amount", T.DoubleType()),
    ]
)
SILVER_COLUMNS = SILVER.fieldNames()

# The dropped file a row came in, for layers that keep it beside their own columns.
DROP = _struct([("drop_time", T.TimestampType()), ("drop_name", T.StringType())])

# Gold: hourly totals per feed color, pickup borough and pickup zone name.
GOLD = _struct(
    [
        ("color", T.StringType()),
        ("pickup_start_time", T.TimestampType()),
        ("pickup_end_time", T.TimestampType()),
        ("pickup_borough", T.StringType()),
        ("pickup_zone", T.StringType()),
        ("total_passengers", T.LongType()),
        ("total_distance", T.DoubleType()),
        ("total_minutes", T.DoubleType()),
        ("total_amount", T.DoubleType()),
    ]
)
GOLD_COLUMNS = GOLD.fieldNames()
GOLD_KEYS = ["color", "pickup_start_time", "pickup_end_time", "pickup_borough", "pickup_zone"]
GOLD_MEASURES = ["total_passengers", "total_distance", "total_minutes", "total_amount"]

# Change rows of gold: a gold row image plus what changed and when.
CHANGE_COLUMNS_EXTRA = [
    ("_change_type", T.StringType()),
    ("_commit_version", T.LongType()),
    ("_commit_timestamp", T.TimestampType()),
]
GOLD_CHANGES = T.StructType(
    GOLD.fields + [T.StructField(n, t, True) for n, t in CHANGE_COLUMNS_EXTRA]
)
GOLD_CHANGE_COLUMNS = GOLD_CHANGES.fieldNames()

# Change types a keyed upsert can produce; it never deletes.
INSERT = "insert"
UPDATE_PREIMAGE = "update_preimage"
UPDATE_POSTIMAGE = "update_postimage"


def ddl(schema: T.StructType) -> str:
    """The schema as a DDL string, for readers that take one."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
