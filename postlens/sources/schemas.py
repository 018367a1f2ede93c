"""Declared schemas for feed records and stored tables.

Feeds are parsed with these schemas instead of being inferred batch by batch,
so every batch and every stream agrees on types.
"""

from pyspark.sql import types as T

ACTOR_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("displayName", T.StringType()),
    T.StructField("preferredUsername", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("image", T.StringType()),
    T.StructField("followersCount", T.LongType()),
    T.StructField("languages", T.ArrayType(T.StringType())),
])

# One activity as it appears on a line of an archive file, or inside an
# envelope's ``tweets[].message``.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("verb", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("postedTime", T.StringType()),
    T.StructField("actor", ACTOR_SCHEMA),
])

# Archive activities with where each line was read.
ACTIVITY_SCHEMA = T.StructType(MESSAGE_SCHEMA.fields + [
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

PROFESSIONS_TYPE = T.ArrayType(T.StructType([
    T.StructField("profession", T.StringType()),
    T.StructField("keyword", T.StringType()),
]))

# The enriched posts table (sampled feed).
POSTS_SCHEMA = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("languages", T.ArrayType(T.StringType())),
    T.StructField("text", T.StringType()),
    T.StructField("followers", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("user_handle", T.StringType()),
    T.StructField("user_image_url", T.StringType()),
    T.StructField("sentiment", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("professions", PROFESSIONS_TYPE),
    T.StructField("hour", T.TimestampType()),
    T.StructField("tokens", T.ArrayType(T.StringType())),
    T.StructField("terms", T.ArrayType(T.StringType())),
    T.StructField("day", T.DateType()),
])

# The live posts table: no sentiment, country, professions or hour.
LIVE_POSTS_SCHEMA = T.StructType([
    f for f in POSTS_SCHEMA.fields
    if f.name not in ("sentiment", "country", "professions", "hour")
])

POST_COLUMNS = [f.name for f in POSTS_SCHEMA.fields]
LIVE_POST_COLUMNS = [f.name for f in LIVE_POSTS_SCHEMA.fields]

# Columns kept beside stored rows: a later arrival of a post id replaces an
# earlier one.
ARRIVAL_SCHEMA = T.StructType([
    T.StructField("_received_at", T.TimestampType()),
    T.StructField("_source", T.StringType()),
    T.StructField("_line_no", T.LongType()),
    T.StructField("_position", T.IntegerType()),
])
