"""Word extraction and counting over text lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.formatting import count_line
from tallyflow.functions.text import matches_whole, words


def extract_words(lines: DataFrame, line: str = "line", keep: Sequence[str] = (),
                  position: bool = False) -> DataFrame:
    """One row per word occurrence: ``*keep, [position,] word``.

    ``position`` is the 0-based index of the word within its line. Lines with no letters
    give no rows.
    """
    arr = words(F.col(line))
    if position:
        return lines.select(*keep, F.posexplode(arr).alias("position", "word")) \
            .withColumn("position", F.col("position").cast("int"))
    return lines.select(*keep, F.explode(arr).alias("word"))


def count_words(lines: DataFrame, line: str = "line", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each distinct word, per ``by`` columns: ``*by, word, count``.

    Counts are combined map-side before the shuffle, so frequent words do not skew it.
    """
    return (extract_words(lines, line, keep=by)
            .groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count")))


def filter_by_pattern(counts: DataFrame, pattern: str, col: str = "word") -> DataFrame:
    """Rows whose ``col`` the regular expression matches as a whole, case-sensitively."""
    return counts.where(matches_whole(F.col(col), pattern))


def format_counts(counts: DataFrame, word: str = "word", count: str = "count") -> DataFrame:
    """Add ``line`` = ``word:count``."""
    return counts.withColumn("line", count_line(word, count))


def count_line_values(lines: DataFrame, line: str = "line",
                      source: str = "source_file") -> DataFrame:
    """Occurrences of each exact line value and the number of files holding it."""
    return lines.groupBy(line).agg(
        F.count(F.lit(1)).alias("count"),
        F.countDistinct(source).alias("n_files"),
    )
