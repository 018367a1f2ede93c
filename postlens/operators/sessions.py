"""Request-log analytics: access-list checks and user sessions.

Sessions are cut per user: a new session starts at a user's first request,
after a sign-out, or after more than ``gap`` idle seconds.  A single user
may send a large share of all requests, so the scan is not one window per
user.  Requests are cut into (user, time chunk) pieces; each piece is
ordered on its own, a small per-chunk summary (last request, number of
session starts) carries state across chunk borders, and a running sum over
the summaries numbers the sessions.  No task ever holds more than one chunk
of one user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.terms import term_set

SIGNOUT = "signout"

# DuckDB statements of the access-list jobs, over the raw tables as views.
FLAG_ALLOWED_SQL = """
SELECT r."user", r.ip, r.ts, r.action, r.terms,
       EXISTS (SELECT 1 FROM access_list a WHERE lower(a."user") = lower(r."user")) AS allowed
FROM request_log r
"""

RECONCILE_ALLOW_LIST_SQL = """
WITH state AS (SELECT lower("user") AS "user", max(ts) AS last_seen FROM request_log GROUP BY 1),
     listed AS (SELECT DISTINCT lower("user") AS "user" FROM access_list)
SELECT coalesce(s."user", l."user") AS "user",
       s.last_seen,
       CASE WHEN s."user" IS NOT NULL AND l."user" IS NOT NULL THEN 'kept'
            WHEN l."user" IS NOT NULL THEN 'added' ELSE 'removed' END AS change
FROM state s FULL OUTER JOIN listed l ON s."user" = l."user"
"""

USER_SESSIONS_SQL = """
WITH r AS (
  SELECT lower("user") AS "user", ts, action = 'signout' AS is_out FROM request_log
), o AS (
  SELECT *, lag(ts) OVER w AS prev_ts, lag(is_out) OVER w AS prev_out
  FROM r WINDOW w AS (PARTITION BY "user" ORDER BY ts, is_out)
), f AS (
  SELECT *, CASE WHEN prev_ts IS NULL OR prev_out OR epoch_us(ts) - epoch_us(prev_ts) > 120000000
                 THEN 1 ELSE 0 END AS starts
  FROM o
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY "user" ORDER BY ts, is_out ROWS UNBOUNDED PRECEDING) AS session
  FROM f
)
SELECT "user", min(ts) AS start, max(ts) AS "end", CAST(count(*) AS BIGINT) AS requests
FROM s GROUP BY "user", session
"""


def flag_allowed(requests: DataFrame, access_list: DataFrame) -> DataFrame:
    """Adds ``allowed``: the lower-cased user equals some lower-cased line
    of the access list (nothing trimmed)."""
    allowed = access_list.select(F.lower("user").alias("_u")).distinct().withColumn("_hit", F.lit(True))
    joined = requests.join(allowed, F.lower(requests["user"]) == allowed["_u"], "left")
    return joined.select(*requests.columns, F.coalesce("_hit", F.lit(False)).alias("allowed"))


def reconcile_allow_list(requests: DataFrame, access_list: DataFrame) -> DataFrame:
    """(user, last_seen, change) after the access list changes: users on
    the list and in the session state are ``kept``, users only on the list
    are ``added`` offline (null last_seen), users only in the state are
    ``removed``."""
    state = requests.groupBy(F.lower("user").alias("user")).agg(F.max("ts").alias("last_seen"))
    listed = access_list.select(F.lower("user").alias("user")).distinct().withColumn("_listed", F.lit(True))
    both = state.withColumn("_state", F.lit(True)).join(listed, "user", "full_outer")
    change = (
        F.when(F.col("_state") & F.col("_listed"), "kept")
        .when(F.col("_listed"), "added")
        .otherwise("removed")
    )
    return both.select(
        "user",
        F.when(F.col("_state").isNotNull(), F.col("last_seen")).alias("last_seen"),
        change.alias("change"),
    )


def with_sessions(
    requests: DataFrame, gap_seconds: int = 120, signout_ends: bool = True, chunk_seconds: int = 3600
) -> DataFrame:
    """(user, ts, action, terms, _session): requests with their lower-cased user
    and the number of their session, counted per user.  With ``signout_ends`` a
    sign-out closes its session (at equal times it sorts last); a gap of exactly
    ``gap_seconds`` continues a session."""
    is_out = (F.col("action") == SIGNOUT) if signout_ends else F.lit(False)
    rows = requests.select(
        F.lower("user").alias("user"),
        F.col("ts"),
        *[c for c in ("action", "terms") if c in requests.columns],
        F.coalesce(is_out, F.lit(False)).alias("is_out"),
        F.floor(F.unix_micros("ts") / F.lit(chunk_seconds * 1_000_000)).alias("chunk"),
    )
    order = [F.col("ts"), F.col("is_out")]
    in_chunk = Window.partitionBy("user", "chunk").orderBy(*order)
    # Requests at the same time keep the place that they get here.
    rows = rows.withColumns({
        "_prev_ts": F.lag("ts").over(in_chunk), "_prev_out": F.lag("is_out").over(in_chunk),
        "_place": F.row_number().over(in_chunk),
    })

    # Per chunk: its last request; then each chunk learns the last request
    # of the user's previous non-empty chunk.
    last = F.max_by(F.struct("ts", "is_out"), F.struct("ts", "is_out"))
    chunks = rows.groupBy("user", "chunk").agg(last.alias("_last"))
    by_user = Window.partitionBy("user").orderBy("chunk")
    chunks = chunks.withColumn("_before", F.lag("_last").over(by_user)).select("user", "chunk", "_before")

    rows = rows.join(chunks, ["user", "chunk"])
    prev_ts = F.coalesce(F.col("_prev_ts"), F.col("_before.ts"))
    prev_out = F.coalesce(F.col("_prev_out"), F.col("_before.is_out"))
    starts = (
        prev_ts.isNull()
        | prev_out
        | ((F.unix_micros("ts") - F.unix_micros(prev_ts)) > gap_seconds * 1_000_000)
    )
    rows = rows.withColumn("_start", starts.cast("int"))

    # Session number = running count of starts: within the chunk, plus all
    # starts of the user's earlier chunks.
    so_far = Window.partitionBy("user", "chunk").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_local", F.sum("_start").over(so_far))
    per_chunk = rows.groupBy("user", "chunk").agg(F.sum("_start").alias("_n"))
    per_chunk = per_chunk.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(by_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("user", "chunk", "_offset")
    return rows.join(per_chunk, ["user", "chunk"]).withColumn("_session", F.col("_offset") + F.col("_local"))


def user_sessions(
    requests: DataFrame, gap_seconds: int = 120, signout_ends: bool = True, chunk_seconds: int = 3600
) -> DataFrame:
    """(user, start, end, requests): the sessions that ``with_sessions`` finds."""
    rows = with_sessions(requests, gap_seconds, signout_ends, chunk_seconds)
    return rows.groupBy("user", "_session").agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"), F.count(F.lit(1)).alias("requests")
    ).select("user", "start", "end", "requests")


def suggest_searches(requests: DataFrame) -> DataFrame:
    """(terms, next_terms, sessions, users): for each search, the other searches
    made later in the same session, with the number of such sessions and of their
    users.  Searches are named by their distinct terms in order."""
    named = with_sessions(requests.where(F.col("user").isNotNull())).where(F.col("action") == "search").select(
        "user", "_session", "ts", F.array_join(term_set(F.col("terms")), ",").alias("terms")
    )
    # One row for each search of a session: the second follows if it was made
    # last after the first was made first.
    made = named.where(F.col("terms") != "").groupBy("user", "_session", "terms").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    later = made.select("user", "_session", F.col("terms").alias("next_terms"), F.col("last").alias("next_last"))
    pairs = made.join(later, ["user", "_session"]).where("terms <> next_terms AND first < next_last")
    return pairs.groupBy("terms", "next_terms").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("user").alias("users")
    )
