"""Shared schemas and defaults of the lake and the message table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Time zero of every time key: key "069.7" names the tenth starting 69.7 s after it.
ORIGIN = _dt.datetime(2024, 5, 6, 9, 0, 0)

# Rows per key-second and tenths per second used when cutting routes into keys.
ROWS_PER_SECOND = 600
SLOTS = 10

# Text markers the route data uses for a missing airline alias.
ALIAS_SENTINELS = ("\\N", "nan")

TOPIC_PREFIX = "rides"

ACCELERATIONS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("ride_id", T.StringType()),
        T.StructField("t", T.StringType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
    ]
)

LOCATIONS_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("ride_id", T.StringType()),
        T.StructField("t", T.StringType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("altitude", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("course", T.DoubleType()),
        T.StructField("accuracy", T.DoubleType()),
    ]
)

FEED_SCHEMAS = {"accelerations": ACCELERATIONS_SCHEMA, "locations": LOCATIONS_SCHEMA}

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# One attempt to send a reading; ``error`` is null if it was acknowledged.
SEND_SCHEMA = T.StructType(
    [
        T.StructField("send_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("reading", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)

# The eight descriptive route names the route lake stores, in lake order.
ROUTE_NAMES = (
    "airline_alias",
    "airline_callsign",
    "airline_country",
    "airline_iata",
    "airline_icao",
    "airline_name",
    "dst_airport_name",
    "src_airport_name",
)

# The declared schema of a refreshed route partition.
STAMPED_ROUTE_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in ROUTE_NAMES]
    + [T.StructField("t", T.StringType()), T.StructField("DateTimeOffset", T.TimestampNTZType())]
)
