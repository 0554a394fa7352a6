"""Streaming steps over message and line streams. The batch operators apply unchanged to
streaming DataFrames; the functions here add what only a stream needs: dedup state,
watermarks and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.timefn import MINUTE_MS, window_start_millis
from tallyflow.operators import events as ev, messages as msg, windows, words
from tallyflow.streaming.state import running_totals

def distinct_messages(messages: DataFrame, retention: str | None = None) -> DataFrame:
    """Drop redelivered copies by message id; ids stay remembered in the checkpointed
    state across batches and restarts.

    Without ``retention`` every id is kept, and no message is ever lost; use the RocksDB
    state store when ids outgrow memory. ``retention`` (such as ``"3 days"``) bounds the
    state instead, at a price: a message first delivered later than that after the newest
    publish time seen is dropped as if it were a copy.
    """
    if retention is None:
        return messages.dropDuplicates(["message_id"])
    return messages.withWatermark("publish_time", retention) \
        .dropDuplicatesWithinWatermark(["message_id"])


def message_events(messages: DataFrame, attributes: bool = False,
                   retention: str | None = None) -> DataFrame:
    """Distinct messages parsed into events ``message_id, publish_time, [attr_ts_ms,]
    user, team, score, ts_ms``; messages whose payload does not parse are left out."""
    keep = ("message_id", "publish_time") + (("attr_ts_ms",) if attributes else ())
    base = distinct_messages(messages, retention)
    if attributes:
        base = msg.attribute_millis(base)
    return msg.parse_messages(base, keep=keep)


def timed_message_events(messages: DataFrame, retention: str | None = None) -> DataFrame:
    """Distinct, parsed, in-range message events with ``event_time``.

    The range filter comes before the event time, so far-future values can neither fail
    the conversion nor push a watermark past every window. Pass ``retention`` only for
    streams without an event-time watermark.
    """
    return ev.with_event_time(ev.in_time_range(message_events(messages, retention=retention)))


def team_window_revisions(events: DataFrame, minutes: int = 60,
                          lateness_minutes: int | None = None) -> DataFrame:
    """Revisions of team totals per window: ``window_start, window_end, team, total_score,
    events, revision, batch_id``.

    With ``lateness_minutes`` the watermark is the largest event time seen minus that
    bound, and rows of windows that ended at or before it are dropped.
    """
    width = minutes * MINUTE_MS
    keyed = events.select(window_start_millis(F.col("ts_ms"), width).alias("window_start_ms"),
                          "team", F.col("score").cast("bigint").alias("total_score"), "event_time")
    lateness = None if lateness_minutes is None else f"{int(lateness_minutes)} minutes"
    revs = running_totals(keyed, ["window_start_ms", "team"], ["total_score"],
                          window_start_ms="window_start_ms", window_ms=width, lateness=lateness)
    return revs.select(F.timestamp_millis("window_start_ms").alias("window_start"),
                       F.timestamp_millis(F.col("window_start_ms") + F.lit(width)).alias("window_end"),
                       "team", "total_score", "events", "revision", "batch_id")


def user_revisions(events: DataFrame) -> DataFrame:
    """Revisions of all-time user totals: ``user, total_score, events, revision, batch_id``."""
    keyed = events.select("user", F.col("score").cast("bigint").alias("total_score"))
    return running_totals(keyed, ["user"], ["total_score"])


def on_time_events(events: DataFrame, minutes: int = 60, lateness_minutes: int = 120) -> DataFrame:
    """Events whose ``window`` was still open when they arrived, each message once (append).

    The watermark is the largest event time seen minus the allowed lateness; rows of windows that ended
    at or before it are dropped. An id is kept with its window and forgotten when the watermark
    closes it, so the state levels off. A copy that arrives later is dropped as late.
    """
    return (events.withWatermark("event_time", f"{int(lateness_minutes)} minutes")
            .withColumn("window", windows.window_of("event_time", minutes))
            .dropDuplicates(["message_id", "window"]))


def closed_team_windows(events: DataFrame, minutes: int = 60,
                        lateness_minutes: int = 120) -> DataFrame:
    """Final team totals of windows closed by the watermark, each emitted once (append)."""
    agg = (on_time_events(events, minutes, lateness_minutes).groupBy("window", "team")
           .agg(F.sum(F.col("score").cast("bigint")).alias("total_score")))
    return windows.flatten_window(agg)


def word_window_revisions(timed_lines: DataFrame, minutes: int = 10) -> DataFrame:
    """Revisions of word counts per window from lines carrying ``event_time``:
    ``window_start, window_end, word, count, revision, batch_id``."""
    width = minutes * MINUTE_MS
    start = window_start_millis(F.unix_millis("event_time"), width)
    occ = words.extract_words(timed_lines.select(start.alias("window_start_ms"), "line"),
                              keep=["window_start_ms"])
    revs = running_totals(occ.withColumn("_one", F.lit(1).cast("bigint")),
                          ["window_start_ms", "word"], ["_one"], count_as="count")
    return revs.select(F.timestamp_millis("window_start_ms").alias("window_start"),
                       F.timestamp_millis(F.col("window_start_ms") + F.lit(width)).alias("window_end"),
                       "word", "count", "revision", "batch_id")
