"""Streaming address search analytics: visitor sessionization and search outcomes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.functions.text import is_searchable
from millage.functions.times import to_microseconds, time_bucket
from millage.operators.joins import union_all
from millage.plans.search.replies import with_parsed_features
from millage.sources.tables import stream_table
from millage.sources.warehouse import Warehouse
from millage.streaming.sinks import materialize_aggregate, landed, read_live_table

SESSIONS_TABLE = "search_sessions"
SLOTS_TABLE = "live_search_slots"
OUTCOMES_TABLE = "live_search_outcomes"
EVENTS_FOLDER = "paired_searches"

SESSION_GAP = timedelta(minutes=30)
RESPONSE_TIMEOUT = timedelta(seconds=10)


def to_single_event_sessions(queries: DataFrame) -> DataFrame:
    """Convert each query with a non-null visitor ID into a single-event session for later merging."""
    return queries.filter("visitor_id IS NOT NULL").select(
        "visitor_id",
        F.expr("typed_at AS started_at"),
        F.expr("typed_at AS ended_at"),
        F.expr("1L AS queries"),
        is_searchable("text").eqNullSafe(True).cast("bigint").alias("sent_queries"),
        F.expr("text AS last_text"),
        F.expr("query_id AS last_query_id"),
    )


def aggregate_by_slot(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Pre-aggregate each visitor's sessions by start time into buckets of width ``gap``, identified by ``group``.

    Events in one bucket always share a session. At the default gap, even a nonstop crawler yields only 48 rows a day.
    """
    return _aggregate_sessions(sessions, time_bucket("started_at", gap))


def merge_sessions(bucket_totals: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each visitor's time bucket totals into sessions, splitting where inactivity exceeds ``gap``."""
    visitor_window = "OVER (PARTITION BY visitor_id ORDER BY started_at)"
    idle_micros = (
        f"unix_micros(started_at) - lag(unix_micros(ended_at)) {visitor_window}"
    )
    with_boundaries = bucket_totals.selectExpr(
        "*", f"{idle_micros} > {to_microseconds(gap)} AS after_break"
    )
    with_session_no = with_boundaries.selectExpr(
        "*", f"count_if(after_break) {visitor_window} AS session_no"
    )
    sessions = _aggregate_sessions(with_session_no, F.col("session_no"))
    return sessions.select(
        "visitor_id", "started_at", "ended_at", "queries", "sent_queries", "last_text"
    )


def join_responses_within_timeout(
    searches: DataFrame, responses: DataFrame, timeout: timedelta = RESPONSE_TIMEOUT
) -> DataFrame:
    """Return responses received within ``timeout`` after their search, with the latency in microseconds as ``wait``.

    With time buckets of width ``timeout``, these fall in the search's bucket or the next. Adding the bucket to the
    join key reduces skew from query IDs with many responses.
    """
    search_bucket = time_bucket("typed_at", timeout)
    bucketed_searches = searches.withColumn(
        "slot", F.explode(F.array(search_bucket, search_bucket + 1))
    )
    return (
        responses.withColumn("slot", time_bucket("received_at", timeout))
        .join(bucketed_searches, ["query_id", "slot"])
        .selectExpr(
            "query_id",
            "shown",
            "unix_micros(received_at) - unix_micros(typed_at) AS wait",
        )
        .filter(f"wait BETWEEN 0 AND {to_microseconds(timeout)}")
    )


def aggregate_search_outcomes(events: DataFrame) -> DataFrame:
    """Aggregate search and on-time response events into a response count, minimum latency and outcome per query."""
    return events.groupBy("query_id").agg(
        F.expr("count(wait) AS replies"),
        F.expr("min(wait) DIV 1000 AS wait_ms"),
        F.expr(
            "if(count(wait) = 0, 'unanswered', if(bool_or(shown), 'shown', 'nothing_shown')) AS outcome"
        ),
    )


def read_live_sessions(warehouse: Warehouse) -> DataFrame:
    """Return the sessions as of the last micro-batch. Safe to call while ``stream_search_sessions`` is running."""
    return merge_sessions(read_live_table(warehouse, SLOTS_TABLE))


def stream_search_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain each visitor's search sessions with their last query text. A late event may merge two sessions.

    Each micro-batch updates only the affected 30-minute buckets. These are merged into the sessions table when the
    job has caught up or is stopped.
    """
    warehouse = warehouse or Warehouse(spark)
    totals = aggregate_by_slot(
        to_single_event_sessions(stream_table(spark, data_dir, "address_queries"))
    )
    bucket_totals = materialize_aggregate(
        totals, ["visitor_id", "group"], warehouse, SLOTS_TABLE, poll_seconds
    )
    return warehouse.replace(SESSIONS_TABLE, merge_sessions(bucket_totals))


def stream_search_responses(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Track whether the geocoder responded to each submitted search within the timeout.

    A stream-stream outer join requires a watermark and would drop late rows, so this uses an inner join and
    unions the searches with its result.
    """
    searches = (
        stream_table(spark, data_dir, "address_queries")
        .filter(is_searchable("text"))
        .select("query_id", "typed_at")
    )
    parsed = with_parsed_features(
        stream_table(spark, data_dir, "geocoder_responses").filter(
            "query_id IS NOT NULL"
        )
    )
    responses = parsed.selectExpr(
        "query_id", "received_at", "(array_size(features) > 0) IS TRUE AS shown"
    )
    events = union_all(
        [
            searches.select("query_id"),
            join_responses_within_timeout(searches, responses),
        ]
    )
    warehouse = warehouse or Warehouse(spark)
    with landed(events, warehouse, EVENTS_FOLDER, poll_seconds) as (
        staged_events,
        upstream_query,
    ):
        return materialize_aggregate(
            aggregate_search_outcomes(staged_events),
            ["query_id"],
            warehouse,
            OUTCOMES_TABLE,
            poll_seconds,
            upstream_query,
        )


def _aggregate_sessions(sessions: DataFrame, group_key: Column) -> DataFrame:
    return (
        sessions.groupBy("visitor_id", group_key.alias("group"))
        .agg(
            F.expr("min(started_at) AS started_at"),
            F.expr("sum(queries) AS queries"),
            F.expr("sum(sent_queries) AS sent_queries"),
            F.expr("max(struct(ended_at, last_query_id, last_text)) AS last"),
        )
        .select(
            "visitor_id", "group", "started_at", "queries", "sent_queries", "last.*"
        )
    )
