"""Declared schemas of the lake's tables.

Reading with a declared schema keeps column types stable whatever the files
carry, and avoids schema inference passes over large inputs.
"""

from pyspark.sql import types as T

EVENT_COLUMNS = (
    "event_id",
    "user_id",
    "event_type",
    "time_utc",
    "latitude",
    "longitude",
    "timezone",
    "recipient_id",
    "channel_id",
    "reaction_id",
    "subscription_id",
    "registration_id",
    "ingested_at",
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("time_utc", T.TimestampNTZType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("recipient_id", T.LongType()),
        T.StructField("channel_id", T.LongType()),
        T.StructField("reaction_id", T.LongType()),
        T.StructField("subscription_id", T.LongType()),
        T.StructField("registration_id", T.LongType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

DELTA_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("op", T.StringType())])

CITY_COLUMNS = ("city_id", "city", "latitude", "longitude", "timezone")

CITY_SCHEMA = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
    ]
)

CITY_CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("op", T.StringType()),
        T.StructField("city_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timezone", T.StringType()),
    ]
)

CLIENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("platform", T.StringType()),
        T.StructField("app_version", T.StringType()),
    ]
)

# The four kinds of event the feed carries.
EVENT_TYPES = ("message", "reaction", "subscription", "registration")
