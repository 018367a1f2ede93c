"""The day-partitioned posts tables: append, upsert and read.

Tables are plain Parquet folders partitioned by ``day``.  Each stored row
keeps its arrival order (``_received_at``, ``_source``, ``_line_no``,
``_position``) beside the public columns, so an upsert can always let the
latest delivery of a post id win, whatever order batches are applied in.

An upsert rewrites the day partitions that incoming rows fall in and those
that hold an older copy of one of their posts, which a small table of post ids
tells (see ``post_ids``), with dynamic partition overwrite from a staged copy: a replay of the same batch produces the same partitions,
and a failed write leaves the old partitions in place.  So a post that is
delivered again for another day moves there.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from postlens.sources import post_ids
from postlens.sources.schemas import ARRIVAL_SCHEMA, LIVE_POSTS_SCHEMA, POSTS_SCHEMA
from postlens.workspace import scratch_path

ARRIVAL = ARRIVAL_SCHEMA.names
# Rows per Parquet file written, so a large day splits into many files.
MAX_RECORDS_PER_FILE = 2_000_000


def latest_by(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the row greatest in ``order``.  Identical repeats
    collapse.  Runs as a partial, then a final aggregate on ``key``."""
    others = [c for c in df.columns if c != key]
    best = F.max_by(F.struct(*others), F.struct(*order))
    return df.groupBy(key).agg(best.alias("_b")).select(key, *[F.col("_b." + c).alias(c) for c in others])


def latest_posts(posts: DataFrame) -> DataFrame:
    """The latest arrival of each post id, spread over as many tasks as Spark
    shuffles with, for work that costs much more than moving the rows.

    Posts are moved before they are compared.  Comparing them where they were read
    would sort whole posts twice, first in the few tasks that read the files.
    Posts without an id count as one.  They may be many, so only the last one of
    each of those tasks is moved."""
    tasks = int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = posts.where(F.col("post_id").isNotNull()).repartition(tasks, "post_id")
    nameless = posts.where(F.col("post_id").isNull())
    return latest_by(named, "post_id", ARRIVAL).unionByName(latest_by(nameless, "post_id", ARRIVAL))


def with_arrival(df: DataFrame, received_at: str, source: str, line_no: str, position: str | None) -> DataFrame:
    """Renames arrival-order columns to their stored names."""
    return df.select(
        *[c for c in df.columns if c not in (received_at, source, line_no, position)],
        F.col(received_at).alias("_received_at"),
        F.col(source).alias("_source"),
        F.col(line_no).cast("bigint").alias("_line_no"),
        (F.col(position) if position else F.lit(0)).cast("int").alias("_position"),
    )


def _schema_for(live: bool):
    return LIVE_POSTS_SCHEMA if live else POSTS_SCHEMA


def conform(df: DataFrame, live: bool = False) -> DataFrame:
    """Columns and types of the declared table schema, in order, plus the
    arrival columns.  Other types are cast; a missing column fails here,
    before any write."""
    schema = _schema_for(live)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols, *[F.col(c) for c in ARRIVAL])


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a folder at ``path``; none of its files are read."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def write_posts(df: DataFrame, path: str, live: bool = False) -> None:
    """Appends rows to the day-partitioned table at ``path``; never
    replaces existing rows."""
    rows = conform(df, live)
    # A table without ids gets them with its first upsert.
    if folder_exists(df.sparkSession, post_ids.ids_path(path)):
        post_ids.add(rows, path)
    _write(rows, path, "day", "append")


def _write(df: DataFrame, path: str, partition: str, mode: str) -> None:
    """Writes rows by partition.  Spark brings a partition's rows together and
    splits large ones, so that neither many small files nor one long task
    results."""
    (
        df.hint("rebalance", F.col(partition))
        .sortWithinPartitions(partition)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(partition)
        .parquet(path)
    )


def _latest_by_all(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """``latest_by`` for a key of several columns."""
    if len(key) == 1:
        return latest_by(df, key[0], order)
    others = [c for c in df.columns if c not in key]
    best = F.max_by(F.struct(*others), F.struct(*order))
    return df.groupBy(*key).agg(best.alias("_b")).select(*key, *[F.col("_b." + c).alias(c) for c in others])


def remove_own(spark: SparkSession, path: str) -> None:
    """Deletes a folder that the caller wrote in the same run."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def read_posts(spark: SparkSession, path: str, live: bool = False, with_arrival_cols: bool = False) -> DataFrame:
    """The table at ``path`` with its declared columns."""
    schema = _schema_for(live)
    df = spark.read.schema(T.StructType(schema.fields + ARRIVAL_SCHEMA.fields)).parquet(path)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    if with_arrival_cols:
        cols += [F.col(c) for c in ARRIVAL]
    return df.select(*cols)


def _replace(rows: DataFrame, path: str, partition: str, values: list) -> None:
    """Replaces the partitions ``values`` of the table at ``path`` by the staged
    ``rows``."""
    _write(rows, path, partition, "overwrite")
    left = {r[0] for r in rows.select(partition).distinct().collect()}
    for value in set(values) - left:
        # None of its rows is left; an overwrite by partition skips it.
        rows.limit(0).drop(partition).write.mode("overwrite").parquet(f"{path}/{partition}={value}")


def rows_with_keys_of(rows: DataFrame, others: DataFrame, key: list[str]) -> DataFrame:
    """The rows whose key occurs in ``others``; null equals null."""
    keys = others.select(*(F.col(c).alias(f"_key_{c}") for c in key)).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in key]
    return rows.join(keys, same, "left_semi")


def upsert_partitions(
    spark: SparkSession,
    path: str,
    incoming: DataFrame,
    key: list[str],
    order: list[str],
    partition: str,
    unique: bool = False,
    locate: Callable[[DataFrame], DataFrame] | None = None,
    on_change: Callable[[DataFrame, DataFrame], None] | None = None,
) -> list:
    """Merges ``incoming`` into the Parquet table at ``path`` (partitioned
    by ``partition``): per ``key`` the row greatest in ``order`` wins.

    Read and rewritten are the partitions that incoming rows fall in.  If a key
    may be stored in another partition, ``locate`` names those (in a column
    ``partition``) for the incoming rows.  ``unique`` says that no key occurs
    twice in ``incoming``, so that a new table needs no merge.

    ``on_change`` is called before the table changes, with the stored rows of the
    incoming keys and the rows that will replace them.  Returns the partitions
    that were written."""
    exists = folder_exists(spark, path)
    if not exists and on_change is None:
        _write(incoming if unique else _latest_by_all(incoming, key, order), path, partition, "append")
        written = spark.read.schema(incoming.schema).parquet(path)
        return [r[0] for r in written.select(partition).distinct().collect()]
    name = uuid.uuid4().hex
    fresh_path, merged_path = scratch_path(spark, f"upsert-{name}-new"), scratch_path(spark, f"upsert-{name}-merged")
    try:
        incoming.write.parquet(fresh_path)
        fresh = spark.read.schema(incoming.schema).parquet(fresh_path)
        places = fresh.select(partition)
        if locate and exists:
            places = places.union(locate(fresh).select(partition))
        # Partitions are days or hash buckets, so this list is short.
        touched = [r[0] for r in places.distinct().collect()]
        if not touched:
            return []
        current = fresh.limit(0)
        if exists:
            current = spark.read.schema(incoming.schema).parquet(path).where(F.col(partition).isin(touched))
        _latest_by_all(current.unionByName(fresh), key, order).write.parquet(merged_path)
        merged = spark.read.schema(incoming.schema).parquet(merged_path)
        if on_change:
            on_change(rows_with_keys_of(current, fresh, key), rows_with_keys_of(merged, fresh, key))
        _replace(merged, path, partition, touched)
        return touched
    finally:
        remove_own(spark, fresh_path)
        remove_own(spark, merged_path)


def upsert_posts(
    spark: SparkSession,
    path: str,
    incoming: DataFrame,
    live: bool = False,
    unique: bool = False,
    on_change: Callable[[DataFrame, DataFrame], None] | None = None,
) -> list:
    """Merges ``incoming`` rows (with arrival columns) into the table at
    ``path`` so that each post id keeps only its latest arrival, also if it
    moves to another day; posts without an id count as one.  ``unique`` says
    that ``incoming`` holds each post id once.  Replaying the same rows leaves
    the table unchanged.  ``on_change`` gets the old and the new versions of the
    incoming posts before they are stored.  Returns the days that were written."""

    def locate(fresh: DataFrame) -> DataFrame:
        stored = post_ids.stored_ids(spark, path, fresh)
        # Read before the table grows.
        days = [tuple(r) for r in stored.select("day").distinct().collect()]
        post_ids.add(fresh, path)
        return spark.createDataFrame(days, "day date")

    rows = conform(incoming, live)
    if folder_exists(spark, path) and not folder_exists(spark, post_ids.ids_path(path)):
        post_ids.rebuild(read_posts(spark, path, live), path)
    return upsert_partitions(spark, path, rows, ["post_id"], ARRIVAL, "day", unique, locate, on_change)


def replace_posts(spark: SparkSession, path: str, posts: DataFrame) -> None:
    """Stores ``posts``, derived from all rows of the posts table at ``path``, in
    their place.  They keep their days."""
    staged = scratch_path(spark, f"replace-{uuid.uuid4().hex}")
    try:
        posts.write.parquet(staged)
        _write(spark.read.schema(posts.schema).parquet(staged), path, "day", "overwrite")
    finally:
        remove_own(spark, staged)


def purge_posts(spark: SparkSession, path: str, removed: DataFrame) -> list:
    """Takes the posts whose id is in ``removed`` (post_id) out of the posts
    table at ``path``.  Only the days that hold such posts are rewritten; a post
    without an id stays.  Returns those days: none on a second run."""
    staged = scratch_path(spark, f"purge-{uuid.uuid4().hex}")
    current = read_posts(spark, path, with_arrival_cols=True)
    ids = removed.select("post_id").where(F.col("post_id").isNotNull()).distinct()
    days = [r.day for r in current.join(ids, "post_id", "left_semi").select("day").distinct().collect()]
    if not days:
        return days
    try:
        current.where(F.col("day").isin(days)).join(ids, "post_id", "left_anti").write.parquet(staged)
        _replace(spark.read.schema(current.schema).parquet(staged), path, "day", days)
        return days
    finally:
        remove_own(spark, staged)
