"""Where each post is stored: a table from post id to day, beside the posts.

A post that arrives again may belong to another day than before.  Looking its old
copy up in the posts table would mean reading the ids of all posts.  This table
holds only ids and days, in hash buckets, so that an upsert reads just the
buckets that its posts fall in.

Ids are added before the posts are written and are never taken back.  An entry
whose post has moved or gone costs reading one more day, never a wrong result;
``rebuild`` drops such entries and merges small files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64
SCHEMA = "post_id string, day date, bucket int"


def ids_path(posts_path: str) -> str:
    return posts_path.rstrip("/") + "-ids"


def _located(posts: DataFrame) -> DataFrame:
    """(post_id, day, bucket); posts without an id share a bucket."""
    bucket = F.pmod(F.xxhash64("post_id"), F.lit(BUCKETS)).cast("int")
    return posts.select("post_id", "day", bucket.alias("bucket"))


def _save(located: DataFrame, posts_path: str, mode: str) -> None:
    (
        located.distinct().hint("rebalance", F.col("bucket")).sortWithinPartitions("bucket", "post_id")
        .write.mode(mode).partitionBy("bucket").parquet(ids_path(posts_path))
    )


def rebuild(posts: DataFrame, posts_path: str) -> None:
    """Writes the id table anew from the stored ``posts``."""
    _save(_located(posts), posts_path, "overwrite")


def stored_ids(spark: SparkSession, posts_path: str, incoming: DataFrame) -> DataFrame:
    """(post_id, day) of stored copies of the ``incoming`` posts.  Only the
    buckets of those posts are read."""
    wanted = _located(incoming).select("post_id", "bucket").distinct()
    buckets = [r.bucket for r in wanted.select("bucket").distinct().collect()]
    known = spark.read.schema(SCHEMA).parquet(ids_path(posts_path)).where(F.col("bucket").isin(buckets))
    same = (known["bucket"] == wanted["bucket"]) & known["post_id"].eqNullSafe(wanted["post_id"])
    return known.join(wanted, same, "left_semi").select("post_id", "day")


def add(incoming: DataFrame, posts_path: str) -> None:
    """Adds the ``incoming`` posts' ids and days."""
    _save(_located(incoming), posts_path, "append")
