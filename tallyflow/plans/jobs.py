"""End-to-end batch jobs: read lines, compute, write text output and report metrics.

Each job takes DataFrames and output paths, writes its output in one pass over the input
(metrics ride along through ``DataFrame.observe``), and returns the output as read back
from storage together with the metrics, so callers never recompute the pipeline.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.formatting import labelled_line
from tallyflow.functions.timefn import (DEFAULT_START, DEFAULT_STOP, LABEL_PATTERN, MINUTE_MS,
                                        minute_param_to_millis, to_millis, window_start_millis)
from tallyflow.operators import events as ev, quality, windows, words
from tallyflow.sources import text



@dataclass
class JobResult:
    """What a job wrote, read back, and the metrics it observed while writing."""
    rows: DataFrame
    metrics: dict = field(default_factory=dict)
    output: str | None = None


def _label_time(c: str):
    """A window bound read back from a UTC folder label.

    The label gets a ``Z`` suffix before parsing, so the result does not depend on the
    session time zone (``date_format`` would print the session's offset, not UTC's).
    """
    return F.to_timestamp(F.concat(F.col(c), F.lit("Z")), LABEL_PATTERN + "X").alias(c)


def _split_count_line(lines: DataFrame) -> DataFrame:
    """``word, count, line`` from ``word:count`` lines (words never contain a colon)."""
    return lines.select(F.regexp_extract("line", r"^(.*):[0-9]+$", 1).alias("word"),
                        F.regexp_extract("line", r":([0-9]+)$", 1).cast("bigint").alias("count"),
                        "line")


def word_count_job(lines: DataFrame, output: str, metrics: bool = True,
                   overwrite: bool = False) -> JobResult:
    """Count every word and write ``word:count`` lines to ``output``.

    With ``metrics``, the empty-line count and line-length statistics are observed during
    the same pass and returned.
    """
    obs = None
    if metrics:
        lines, obs = quality.observe_line_metrics(lines)
    counts = words.format_counts(words.count_words(lines))
    text.write_text(counts, output, overwrite=overwrite)
    got = dict(obs.get) if obs is not None else {}
    back = _split_count_line(text.read_text_lines(lines.sparkSession, output))
    return JobResult(back, got, output)


def minimal_word_count_job(lines: DataFrame, base: str) -> JobResult:
    """Count every word and write ``word:count`` lines into ``<base>/counts1``, no metrics.

    Only that folder is written; nothing else under ``base`` is touched.
    """
    return word_count_job(lines, f"{base.rstrip('/')}/counts1", metrics=False)


class ExpectationMismatch(AssertionError):
    """The filtered counts differ from the listed expectations."""

    def __init__(self, message: str, result: JobResult, differences: list):
        super().__init__(message)
        self.result = result
        self.differences = differences


def filtered_word_count_job(lines: DataFrame, output: str, pattern: str = "can|will",
                            expected: DataFrame | None = None, strict: bool = True,
                            show: int = 20) -> JobResult:
    """Count words, keep those the pattern matches as a whole, and check them.

    Reports matched and unmatched distinct words and line metrics, observed during the
    single write of the kept counts (Parquet, under ``output``). Then compares the kept
    ``(word, count)`` rows with ``expected`` as multisets; on a difference raises
    ``ExpectationMismatch`` (``strict``) or warns. An empty or missing expectation set
    skips the check. Every difference is written to ``<output>_differences``; the message
    gives their number and the first ``show`` in order.
    """
    spark = lines.sparkSession
    lines, line_obs = quality.observe_line_metrics(lines)
    counts, match_obs = quality.observe_pattern_matches(words.count_words(lines), pattern)
    kept = words.filter_by_pattern(counts, pattern)
    kept.write.mode("errorifexists").parquet(output)
    metrics = {**dict(line_obs.get), **dict(match_obs.get)}
    back = spark.read.parquet(output)
    result = JobResult(back, metrics, output)
    if expected is not None and not expected.isEmpty():
        path = output.rstrip("/") + "_differences"
        quality.multiset_difference(back, expected).write.mode("errorifexists").parquet(path)
        found = spark.read.parquet(path)
        count = found.count()
        if count:
            diff = found.orderBy("word", "side", "count").limit(show).collect()
            msg = f"filtered counts differ from expectations in {count} rows (all in {path}): " + ", ".join(
                f"{r['side']} ({r['word']}, {r['count']}) x{r['copies']}" for r in diff)
            result.metrics["differences"] = count
            if strict:
                raise ExpectationMismatch(msg, result, diff)
            warnings.warn(msg, stacklevel=2)
    return result


def windowed_word_count_job(lines: DataFrame, output: str,
                            min_time="2026-03-01T00:00:00+00:00", max_time=None,
                            minutes: int = 10, files_per_window: int | None = 5,
                            key: tuple[str, ...] = ("source_file", "line_no")) -> JobResult:
    """Spread line times over ``[min, max)``, count words per window, write one folder each.

    A line's time comes from a hash of its ``key`` columns, so reruns agree. Window
    folders hold ``word:count`` lines, at most ``files_per_window`` files each.
    """
    lo = to_millis(min_time)
    hi = lo + 3_600_000 if max_time is None else to_millis(max_time)
    if not lo < hi:
        raise ValueError(f"time range is empty: min {min_time} is not before max {max_time}")
    spark = lines.sparkSession
    lines, obs = quality.observe_line_metrics(lines)
    timed = windows.spread_times(lines, lo, hi, key=key)
    occ = words.extract_words(timed.select(windows.window_of("event_time", minutes), "line"),
                              keep=["window"])
    counts = windows.flatten_window(occ.groupBy("window", "word").agg(F.count(F.lit(1)).alias("count")))
    labelled = windows.label_windows(words.format_counts(counts), "UTC", LABEL_PATTERN)
    text.write_window_folders(labelled, output, files_per_window)
    back = text.read_window_folders(spark, output)
    rows = back.select(_label_time("window_start"), _label_time("window_end"), "line")
    rows = rows.select("window_start", "window_end",
                       F.regexp_extract("line", r"^(.*):[0-9]+$", 1).alias("word"),
                       F.regexp_extract("line", r":([0-9]+)$", 1).cast("bigint").alias("count"))
    return JobResult(rows, dict(obs.get), output)


def totals_and_rejects(parsed: DataFrame, by: dict[str, Column], counted: Column, output: str,
                       keep: tuple[str, ...] = ("source_file", "line_no")) -> tuple[DataFrame, DataFrame]:
    """Score totals of the ``counted`` valid lines per ``by``, and the rejected lines, in one pass over the log.

    A rejected line is a group of its own, so one aggregation serves both and only its result is
    written: to ``<output>_totals``, in folders ``kind=total`` and ``kind=rejected``. Returns ``(*by,
    total_score)`` and ``(*keep, line, reason, copies)``; rejected lines equal in all of these share a row.
    """
    spark = parsed.sparkSession
    keep = (*(c for c in keep if c in parsed.columns), "line")
    bad = F.col("reason").isNotNull()
    groups = [F.when(~bad, value).alias(name) for name, value in by.items()]
    lines = [F.when(bad, F.col(c)).alias(c) for c in keep]
    kind = F.when(bad, "rejected").otherwise("total").alias("kind")
    path = output.rstrip("/") + "_totals"
    (parsed.where(bad | counted).groupBy(kind, *groups, *lines, "reason")
     .agg(F.sum(F.col("score").cast("bigint")).alias("total_score"), F.count(F.lit(1)).alias("copies"))
     .write.mode("errorifexists").partitionBy("kind").parquet(path))
    stored = spark.read.parquet(path)
    return (stored.where("kind = 'total'").select(*by, "total_score"),
            stored.where("kind = 'rejected'").select(*keep, "reason", "copies"))


def _number_of(rejected: DataFrame) -> int:
    return rejected.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]


def user_score_job(log_lines: DataFrame, output: str, keep: tuple[str, ...] = ("source_file", "line_no")) -> JobResult:
    """Parse a score log, total each user's score and write ``user: U, total_score: N`` lines.

    The log is read once. Totals and rejected lines, with their reason, are kept in ``<output>_totals``;
    the latter are counted.
    """
    parsed = ev.with_parse(log_lines)
    totals, rejected = totals_and_rejects(parsed, {"user": F.col("user")}, F.lit(True), output, keep)
    totals = totals.withColumn("line", labelled_line([("user", F.col("user")), ("total_score", F.col("total_score"))]))
    text.write_text(totals.select("line"), output)
    return JobResult(totals.select("user", "total_score", "line"), {"rejected_lines": _number_of(rejected)}, output)


def hourly_team_score_job(log_lines: DataFrame, output: str, start: str = DEFAULT_START,
                          stop: str = DEFAULT_STOP, minutes: int = 60, tz: str = "UTC",
                          files_per_window: int = 3,
                          keep: tuple[str, ...] = ("source_file", "line_no")) -> JobResult:
    """Parse a score log, keep events strictly inside ``(start, stop)``, total each team's
    score per window and write ``team: T, total_score: N, window_start: W`` lines into one
    folder per window, at most ``files_per_window`` files each.

    Bounds are ``yyyy-MM-dd-HH-mm`` in zone ``tz`` and are checked before any work starts.
    The log is read once. Totals and rejected lines, with their reason, are kept in ``<output>_totals``.
    """
    lo, hi = minute_param_to_millis(start, tz), minute_param_to_millis(stop, tz)
    width = minutes * MINUTE_MS
    parsed = ev.with_parse(log_lines)
    in_range = (F.col("ts_ms") > lo) & (F.col("ts_ms") < hi)
    by = {"window_ms": window_start_millis(F.col("ts_ms"), width), "team": F.col("team")}
    totals, rejected = totals_and_rejects(parsed, by, in_range, output, keep)
    bounds = {"window_start": F.timestamp_millis("window_ms"), "window_end": F.timestamp_millis(F.col("window_ms") + width)}
    lines = windows.label_windows(totals.withColumns(bounds), tz).withColumn("line", labelled_line([
        ("team", F.col("team")), ("total_score", F.col("total_score")),
        ("window_start", F.col("window_start"))]))
    text.write_window_folders(lines, output, files_per_window)
    return JobResult(lines.select("team", "window_start", "total_score", "line"),
                     {"rejected_lines": _number_of(rejected)}, output)
