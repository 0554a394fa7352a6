"""Epoch-aligned tumbling windows over event time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.timefn import LABEL_PATTERN, format_instant, spread_millis, key_hash


def window_of(time_col: str, minutes: int) -> Column:
    """The ``[start, end)`` window struct of ``minutes`` width, aligned to the epoch."""
    if minutes <= 0:
        raise ValueError("window width must be positive")
    return F.window(F.col(time_col), f"{int(minutes)} minutes").alias("window")


def flatten_window(df: DataFrame, window: str = "window") -> DataFrame:
    """Replace the window struct by ``window_start`` and ``window_end`` columns, first."""
    rest = [c for c in df.columns if c != window]
    return df.select(
        F.col(f"{window}.start").alias("window_start"),
        F.col(f"{window}.end").alias("window_end"),
        *rest,
    )


def window_start(time_col: str, minutes: int) -> Column:
    """Start of the epoch-aligned window of ``minutes`` holding the timestamp ``time_col``."""
    if minutes <= 0:
        raise ValueError("window width must be positive")
    width_us = int(minutes) * 60_000_000
    us = F.unix_micros(F.col(time_col))
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_us)))


def windowed_sum(events: DataFrame, key: str, minutes: int = 60,
                 time_col: str = "event_time", extra: Sequence[Column] = ()) -> DataFrame:
    """Score total per window and key: ``window_start, window_end, key, total_score, ...``.

    Batch form: the window start is a plain grouping column, so results are partitioned
    on ``(window_start, key)`` and a later join or rank on those columns reuses it.
    Streaming queries that need watermark-closed windows use ``window_of`` instead.
    """
    agg = events.groupBy(window_start(time_col, minutes).alias("window_start"), key).agg(
        F.sum(F.col("score").cast("bigint")).alias("total_score"), *extra)
    end = (F.col("window_start") + F.expr(f"INTERVAL {int(minutes)} MINUTES")).alias("window_end")
    return agg.select("window_start", end, *[c for c in agg.columns if c != "window_start"])


def label_windows(df: DataFrame, tz: str = "UTC", pattern: str = LABEL_PATTERN,
                  cols: Sequence[str] = ("window_start", "window_end")) -> DataFrame:
    """Render window bound columns as text in zone ``tz``."""
    session_tz = df.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")
    out = df
    for c in cols:
        out = out.withColumn(c, format_instant(F.col(c), pattern, tz, session_tz))
    return out


def spread_times(lines: DataFrame, min_ms: int, max_ms: int,
                 key: Sequence[str] = ("source_file", "line_no"),
                 out: str = "event_time") -> DataFrame:
    """Give each row a reproducible time in ``[min, max)`` from a hash of its key columns.

    Equal keys always get equal times, whatever the order, partitioning or retries.
    """
    millis = spread_millis(key_hash(*key), min_ms, max_ms)
    return lines.withColumn(out, F.timestamp_millis(millis))
