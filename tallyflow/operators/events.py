"""Game events: parsing score log lines, keying, time filtering and per-key sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions import scorelog
from tallyflow.functions.timefn import DEFAULT_START_MS, DEFAULT_STOP_MS, event_time

EVENT_FIELDS = ("user", "team", "score", "ts_ms")
KEY_FIELDS = ("user", "team")


def with_parse(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``user, team, score, ts_ms, reason`` parsed from the text column ``line``.

    ``reason`` is null for a valid line and names the first failing check otherwise.
    The other columns of ``df`` are kept, so callers can carry ids such as file and line
    number through the parse.
    """
    parts = "__pieces"
    # The pieces come out of a one-element explode: a generator is a barrier to filter
    # pushdown, so a later filter on ``reason`` cannot inline the split into itself and
    # the line is split once instead of once per use (about twice as fast).
    staged = df.select("*", F.explode(F.array(scorelog.pieces(F.col(line)))).alias(parts))
    cols = scorelog.parsed_columns(F.col(parts))
    return staged.select(*df.columns, *[c.alias(n) for n, c in cols.items()])


def parse_events(df: DataFrame, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Valid lines as typed events ``*keep, user, team, score, ts_ms``; malformed lines dropped."""
    parsed = with_parse(df.select(*keep, line), line)
    return parsed.where(F.col("reason").isNull()).select(*keep, *EVENT_FIELDS)


def rejected_lines(df: DataFrame, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Malformed lines, untouched, with the first reason each fails: ``*keep, line, reason``."""
    parsed = with_parse(df.select(*keep, line), line)
    return parsed.where(F.col("reason").isNotNull()).select(*keep, line, "reason")


def key_by_field(events: DataFrame, field: str, keep: Sequence[str] = ()) -> DataFrame:
    """Project events to ``*keep, key, score`` where ``key`` is the ``user`` or ``team`` field.

    Any other field name is an error rather than a silent fallback.
    """
    check_key(events, field)
    return events.select(*keep, F.col(field).alias("key"), "score")


def check_key(events: DataFrame, field: str) -> None:
    if field not in KEY_FIELDS:
        raise ValueError(f"key field must be one of {KEY_FIELDS}, not {field!r}")
    # ``user`` would otherwise silently resolve to the current login.
    if field not in events.columns:
        raise ValueError(f"input has no column {field!r}")


def sum_scores(events: DataFrame, field: str, by: Sequence[str | Column] = ()) -> DataFrame:
    """64-bit score total and event count per ``by`` columns and key field.

    Aggregation is partial then final, so a hot key is summed map-side before the shuffle.
    """
    check_key(events, field)
    return events.groupBy(*by, field).agg(
        F.sum(F.col("score").cast("bigint")).alias("total_score"),
        F.count(F.lit(1)).alias("events"),
    )


def in_time_range(events: DataFrame, start_ms: int = DEFAULT_START_MS,
                  stop_ms: int = DEFAULT_STOP_MS, ts: str = "ts_ms") -> DataFrame:
    """Events with ``start < ts < stop``; both bounds exclusive and given in epoch ms."""
    return events.where((F.col(ts) > F.lit(start_ms)) & (F.col(ts) < F.lit(stop_ms)))


def with_event_time(events: DataFrame, ts: str = "ts_ms", out: str = "event_time") -> DataFrame:
    """Add an event-time timestamp taken from epoch milliseconds.

    Filter the range first: values beyond the timestamp range would not convert.
    """
    return events.withColumn(out, event_time(ts))


def upload_fingerprints(lines: DataFrame) -> DataFrame:
    """``source_file, lines, copy_group`` per log file; files of equal numbered lines share a group.

    The group comes from the line count and the sums of two independent hashes of line number
    and text, so the order of the rows does not matter and they are combined before the shuffle.
    """
    h1 = F.xxhash64("line_no", "line")
    h2 = F.hash("line", "line_no").cast("bigint")
    per_file = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(h1.cast("decimal(38,0)")).alias("_h1"), F.sum(h2).alias("_h2"))
    return per_file.select("source_file", "lines", F.sha2(F.concat_ws(":", "lines", "_h1", "_h2"), 256).alias("copy_group"))
