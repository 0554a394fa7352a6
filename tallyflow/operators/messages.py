"""Broker messages carrying score log lines: dedup, parsing, delivery delay and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.scorelog import INTEGER_TEXT
from tallyflow.functions.timefn import HOUR_MS, window_start_millis
from tallyflow.operators.events import EVENT_FIELDS, with_parse
from tallyflow.operators.ordered import exclusive_running_max


def distinct_messages(messages: DataFrame, key: str = "message_id") -> DataFrame:
    """One row per message id; redelivered copies are identical, so any copy will do."""
    return messages.dropDuplicates([key])


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Message ids delivered more than once, with delivery count and publish time."""
    return (messages.groupBy("message_id")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.min("publish_time").alias("publish_time"))
            .where(F.col("deliveries") > 1))


def attribute_millis(messages: DataFrame) -> DataFrame:
    """Add ``attr_ts_ms``: the ``attributes.timestamp_ms`` text as BIGINT when it is an integer."""
    text = F.col("attributes.timestamp_ms")
    return messages.withColumn(
        "attr_ts_ms", F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint")))


def parse_messages(messages: DataFrame, keep: tuple[str, ...] = ("message_id", "publish_time")
                   ) -> DataFrame:
    """Messages whose payload parses: ``*keep, user, team, score, ts_ms``."""
    parsed = with_parse(messages.select(*keep, "data"), "data")
    return parsed.where(F.col("reason").isNull()).select(*keep, *EVENT_FIELDS)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload does not parse, untouched, with the first failing check."""
    parsed = with_parse(messages.select("message_id", "publish_time", "data"), "data")
    return parsed.where(F.col("reason").isNotNull()) \
        .select("message_id", "publish_time", "data", "reason")


def delay_by_publish_hour(events: DataFrame, late_after_ms: int = 2 * HOUR_MS) -> DataFrame:
    """Per epoch-aligned publish hour: messages, those later than ``late_after_ms``, max delay.

    ``events`` holds one row per message with ``publish_time`` and ``ts_ms``.
    """
    pub_ms = F.unix_millis("publish_time")
    delay = pub_ms - F.col("ts_ms")
    hour = F.timestamp_millis(window_start_millis(pub_ms, HOUR_MS))
    return (events.select(hour.alias("publish_hour"), delay.alias("delay_ms"))
            .groupBy("publish_hour")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("delay_ms") > F.lit(late_after_ms)).alias("late_messages"),
                 F.max("delay_ms").alias("max_delay_ms")))


def late_by_publish_order(events: DataFrame, lateness_ms: int = 2 * HOUR_MS,
                          window_ms: int = HOUR_MS) -> DataFrame:
    """Messages a watermark of ``lateness_ms`` would drop, with messages in publish order.

    A message's watermark is the largest ``ts_ms`` among messages strictly earlier by
    ``(publish_time, message_id)``, minus ``lateness_ms``; it is late when its window ends
    at or before that watermark.
    """
    base = events.select("message_id", "publish_time", "team", "ts_ms")
    ranked = exclusive_running_max(base, ["publish_time", "message_id"], "ts_ms", F.unix_seconds("publish_time"), "_prev")
    start = window_start_millis(F.col("ts_ms"), window_ms)
    wm = F.col("_prev") - F.lit(lateness_ms)
    return (ranked.where((start + F.lit(window_ms)) <= wm)
            .select("message_id", "team", "ts_ms",
                    F.timestamp_millis(start).alias("window_start"), wm.alias("watermark_ms")))
