"""Schemas and constants of the post record.

The ingest contract has 11 required fields. The stream schema adds the
optional ``poster_name`` that some clients send. Cleaned rows have the 11
serving columns, ``index`` renamed to ``ind``.
"""

from pyspark.sql import types as T

# The 11 fields of the ingest contract, in contract order.
CONTRACT_FIELDS = (
    "category",
    "index",
    "unique_id",
    "title",
    "description",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "downloaded",
    "save_location",
)

# Contract fields that hold integers; every other contract field is text.
INTEGER_FIELDS = ("index", "downloaded")

TEXT_FIELDS = tuple(f for f in CONTRACT_FIELDS if f not in INTEGER_FIELDS)

# Raw record with the declared contract types (integers as 64-bit).
RAW_SCHEMA = T.StructType(
    [
        T.StructField(f, T.LongType() if f in INTEGER_FIELDS else T.StringType())
        for f in CONTRACT_FIELDS
    ]
)

# The 12 fields a topic payload is parsed into, in stream-schema order.
STREAM_FIELDS = (
    "index",
    "unique_id",
    "title",
    "description",
    "follower_count",
    "tag_list",
    "poster_name",
    "is_image_or_video",
    "image_src",
    "downloaded",
    "save_location",
    "category",
)

STREAM_SCHEMA = T.StructType(
    [
        T.StructField(f, T.LongType() if f in INTEGER_FIELDS else T.StringType())
        for f in STREAM_FIELDS
    ]
)

# Serving columns in serving-table order.
SERVING_COLUMNS = (
    "ind",
    "unique_id",
    "title",
    "description",
    "follower_count",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "downloaded",
    "save_location",
    "category",
)

SERVING_INT_COLUMNS = ("ind", "follower_count", "downloaded")

SERVING_SCHEMA = T.StructType(
    [
        T.StructField(c, T.IntegerType() if c in SERVING_INT_COLUMNS else T.StringType())
        for c in SERVING_COLUMNS
    ]
)

# Placeholder text that clients send instead of a value, per column.
# Only an exact, whole-value match in its own column means "no value".
SENTINELS = {
    "follower_count": "User Info Error",
    "title": "No Title Data Available",
    "description": "No description available Story format",
    "image_src": "Image src error.",
}

# Boilerplate that clients put in front of save paths.
SAVE_PREFIX = "Local save in "

# Columns of a message as the topic source delivers it.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
