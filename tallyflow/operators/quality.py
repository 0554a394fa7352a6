"""Data-quality metrics and checks.

Metrics are offered both as one-row DataFrames and as expressions for ``DataFrame.observe``,
which collects them during the job's own write with no second scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tallyflow.functions.text import is_blank, matches_whole, utf16_length


def line_metric_columns(line: str = "line") -> list[Column]:
    """Aggregates describing text lines: blank lines and UTF-16 length distribution."""
    length = utf16_length(F.col(line))
    return [
        F.count_if(is_blank(F.col(line))).alias("empty_lines"),
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum(length), F.lit(0)).cast("bigint").alias("total_length"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
        F.avg(length).alias("mean_length"),
    ]


def empty_line_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row: ``empty_lines`` (blank after trimming U+0000..U+0020) and ``total_lines``."""
    return lines.agg(F.count_if(is_blank(F.col(line))).alias("empty_lines"),
                     F.count(F.lit(1)).alias("total_lines"))


def line_length_stats(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row: count, sum, min, max and mean of line lengths in UTF-16 code units."""
    return lines.agg(*line_metric_columns(line)[1:])


def observe_line_metrics(lines: DataFrame, line: str = "line",
                         name: str = "line_metrics") -> tuple[DataFrame, Observation]:
    """Attach line metrics to ``lines``; read them from the Observation after an action."""
    obs = Observation(name)
    return lines.observe(obs, *line_metric_columns(line)), obs


def pattern_match_counts(counts: DataFrame, pattern: str, col: str = "word") -> DataFrame:
    """One row: how many distinct ``col`` values the pattern matches as a whole, and not."""
    m = matches_whole(F.col(col), pattern)
    return counts.agg(F.lit(pattern).alias("pattern"),
                      F.count_if(m).alias("matched"),
                      F.count_if(~m).alias("unmatched"))


def observe_pattern_matches(counts: DataFrame, pattern: str, col: str = "word",
                            name: str = "pattern_matches") -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    m = matches_whole(F.col(col), pattern)
    return counts.observe(obs, F.count_if(m).alias("matched"),
                          F.count_if(~m).alias("unmatched")), obs


def multiset_difference(actual: DataFrame, expected: DataFrame,
                        cols: tuple[str, ...] = ("word", "count")) -> DataFrame:
    """Rows held more often on one side than the other: ``side, *cols, copies``.

    Both sides are reduced to copy counts per distinct row before the join, so the join
    is on distinct rows and its partitioning is reused from the two aggregates.
    """
    a = actual.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_a"))
    e = expected.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_e"))
    joined = a.join(e, on=list(cols), how="full_outer")
    diff = F.coalesce(F.col("_a"), F.lit(0)) - F.coalesce(F.col("_e"), F.lit(0))
    return (joined.withColumn("_d", diff).where(F.col("_d") != 0)
            .select(F.when(F.col("_d") > 0, F.lit("actual")).otherwise(F.lit("expected")).alias("side"),
                    *cols, F.abs(F.col("_d")).alias("copies")))


class MultisetMismatch(AssertionError):
    """Raised when two DataFrames do not hold the same rows."""


def assert_same_multiset(actual: DataFrame, expected: DataFrame,
                         cols: tuple[str, ...] = ("word", "count"), show: int = 20) -> None:
    """Fail unless both sides hold the same rows in any order; report up to ``show`` rows."""
    diff = multiset_difference(actual, expected, cols)
    sample = diff.limit(show).collect()
    if sample:
        lines = ", ".join(f"{r['side']}:{tuple(r[c] for c in cols)}x{r['copies']}" for r in sample)
        raise MultisetMismatch(f"results differ from expectations: {lines}")
