"""Queries over text lines (table ``corpus_lines``): words, counts, metrics and windows.

A word is a maximal run of Unicode letters; case, accents and normal form are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.timefn import to_millis
from tallyflow.operators import approx, quality, ranking, windows, words
from tallyflow.sources.tables import read_table

LINE_ID = ("source_file", "line_no")
# Default time range for spreading line times: the first hour of 2026-03-01, UTC.
DEFAULT_SPREAD_MIN = "2026-03-01T00:00:00+00:00"
SPREAD_SPAN_MS = 3_600_000
DEFAULT_PATTERN = "can|will"


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.count_words(corpus(spark, tables_dir))


def extract_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence with its line id and 0-based position in the line."""
    return words.extract_words(corpus(spark, tables_dir), keep=LINE_ID, position=True)


def count_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each distinct word over all lines."""
    return word_counts(spark, tables_dir)


def count_per_line_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each exact line text occurs and in how many files: repeated boilerplate."""
    return words.count_line_values(corpus(spark, tables_dir))


def filter_words_by_pattern(spark: SparkSession, tables_dir: str,
                            pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Word counts whose word the pattern matches as a whole."""
    return words.filter_by_pattern(word_counts(spark, tables_dir), pattern)


def pattern_match_counts(spark: SparkSession, tables_dir: str,
                         pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Distinct words the pattern matches as a whole, and those it does not."""
    return quality.pattern_match_counts(word_counts(spark, tables_dir), pattern)


def format_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word:count`` lines."""
    return words.format_counts(word_counts(spark, tables_dir)).select("line")


def empty_line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that are empty after trimming U+0000..U+0020, and all lines."""
    return quality.empty_line_count(corpus(spark, tables_dir))


def line_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, sum, min, max and mean of line lengths in UTF-16 code units."""
    return quality.line_length_stats(corpus(spark, tables_dir))


def expectations(spark: SparkSession, tables_dir: str, check: str) -> DataFrame:
    """Claimed ``(word, count)`` rows of one check, duplicates kept."""
    exp = read_table(spark, tables_dir, "count_expectations")
    return exp.where(F.col("check_name") == F.lit(check)) \
        .select("word", F.col("expected_count").alias("count"))


def multiset_difference(spark: SparkSession, tables_dir: str, check: str = "default_filter",
                        pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Rows of filtered word counts and claimed counts present more often on one side."""
    actual = words.filter_by_pattern(word_counts(spark, tables_dir), pattern)
    return quality.multiset_difference(actual, expectations(spark, tables_dir, check))


def word_counts_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word per source file."""
    return words.count_words(corpus(spark, tables_dir), by=["source_file"])


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties broken by word in code point order."""
    return ranking.top_k(word_counts(spark, tables_dir), k,
                         [F.col("count").desc(), F.col("word").asc()])


def approx_vocabulary_size(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct words, with the exact number of occurrences."""
    occ = words.extract_words(corpus(spark, tables_dir))
    return occ.agg(F.approx_count_distinct("word", rsd).alias("approx_distinct_words"),
                   F.count(F.lit(1)).alias("occurrences"))


def approx_frequent_words(spark: SparkSession, tables_dir: str,
                          support: float = 0.001) -> DataFrame:
    """Words making up at least ``support`` of all word occurrences, with counts from a sketch."""
    occ = words.extract_words(corpus(spark, tables_dir))
    return approx.frequent_items(occ, "word", support)


def spread_line_times(spark: SparkSession, tables_dir: str, min_time=DEFAULT_SPREAD_MIN,
                      max_time=None) -> DataFrame:
    """Every line with a reproducible time in ``[min, max)`` from a hash of its id."""
    lo = to_millis(min_time)
    hi = lo + SPREAD_SPAN_MS if max_time is None else to_millis(max_time)
    return windows.spread_times(corpus(spark, tables_dir), lo, hi).select(*LINE_ID, "event_time")


def windowed_word_counts(spark: SparkSession, tables_dir: str, min_time=DEFAULT_SPREAD_MIN,
                         max_time=None, minutes: int = 10) -> DataFrame:
    """Word counts per 10-minute window after spreading line times over an hour."""
    lo = to_millis(min_time)
    hi = lo + SPREAD_SPAN_MS if max_time is None else to_millis(max_time)
    timed = windows.spread_times(corpus(spark, tables_dir), lo, hi)
    return count_windowed_words(timed, minutes)


def count_windowed_words(timed_lines: DataFrame, minutes: int = 10) -> DataFrame:
    """``window_start, window_end, word, count`` from lines carrying ``event_time``."""
    occ = words.extract_words(timed_lines.select(windows.window_of("event_time", minutes), "line"),
                              keep=["window"])
    agg = occ.groupBy("window", "word").agg(F.count(F.lit(1)).alias("count"))
    return windows.flatten_window(agg)


# --- independent statements of the results, in DuckDB SQL -------------------------------

WORDS_SQL = r"""
WITH lines AS (SELECT source_file, line_no, line, regexp_extract_all(line, '\p{L}+') AS w
               FROM corpus_lines),
occ AS (SELECT source_file, line_no, unnest(w) AS word FROM lines),
counts AS (SELECT word, count(*) AS count FROM occ GROUP BY word)
"""

WORD_POSITIONS_SQL = WORDS_SQL + """
SELECT source_file, line_no, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS position,
       unnest(w) AS word
FROM lines"""

WORD_COUNTS_SQL = WORDS_SQL + "SELECT word, count FROM counts"

LINE_VALUE_COUNTS_SQL = """
SELECT line, count(*) AS count, count(DISTINCT source_file) AS n_files
FROM corpus_lines GROUP BY line"""

DEFAULT_PATTERN_COUNTS_SQL = WORDS_SQL + """
SELECT word, count FROM counts WHERE regexp_full_match(word, 'can|will')"""

DEFAULT_PATTERN_MATCHES_SQL = WORDS_SQL + """
SELECT 'can|will' AS pattern, count(*) FILTER (WHERE regexp_full_match(word, 'can|will')) AS matched,
       count(*) FILTER (WHERE NOT regexp_full_match(word, 'can|will')) AS unmatched
FROM counts"""

COUNT_LINES_SQL = WORDS_SQL + "SELECT word || ':' || count AS line FROM counts"

EMPTY_LINES_SQL = r"""
SELECT count(*) FILTER (WHERE regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '')
         AS empty_lines,
       count(*) AS total_lines
FROM corpus_lines"""

# UTF-16 length: code points plus one more for each character beyond U+FFFF.
LINE_LENGTHS_SQL = r"""
WITH l AS (SELECT length(line) + length(regexp_replace(line, '[^\x{10000}-\x{10FFFF}]', '', 'g'))
                  AS n FROM corpus_lines)
SELECT count(*) AS n_lines, CAST(sum(n) AS BIGINT) AS total_length, CAST(min(n) AS BIGINT) AS min_length,
       CAST(max(n) AS BIGINT) AS max_length, avg(n) AS mean_length
FROM l"""

DEFAULT_CHECK_DIFFERENCES_SQL = WORDS_SQL + """,
actual AS (SELECT word, count, count(*) AS c FROM counts
           WHERE regexp_full_match(word, 'can|will') GROUP BY word, count),
expected AS (SELECT word, expected_count AS count, count(*) AS c FROM count_expectations
             WHERE check_name = 'default_filter' GROUP BY word, expected_count)
SELECT CASE WHEN coalesce(a.c, 0) > coalesce(e.c, 0) THEN 'actual' ELSE 'expected' END AS side,
       coalesce(a.word, e.word) AS word, coalesce(a.count, e.count) AS count,
       abs(coalesce(a.c, 0) - coalesce(e.c, 0)) AS copies
FROM actual a FULL JOIN expected e ON a.word = e.word AND a.count = e.count
WHERE coalesce(a.c, 0) <> coalesce(e.c, 0)"""

WORD_COUNTS_PER_SOURCE_SQL = WORDS_SQL + """
SELECT source_file, word, count(*) AS count FROM occ GROUP BY source_file, word"""

TOP_100_WORDS_SQL = WORDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, word ASC) AS INTEGER) AS rank, word, count
FROM counts ORDER BY count DESC, word ASC LIMIT 100"""

# Line times: 2026-03-01 00:00 UTC plus the first 15 hex digits of an MD5 of the line id,
# modulo one hour.
SPREAD_TIMES_SQL = """
SELECT source_file, line_no,
       make_timestamp((1772323200000
         + ('0x' || substr(md5(source_file || ':' || line_no), 1, 15))::BIGINT % 3600000) * 1000)
         AS event_time
FROM corpus_lines"""

TEN_MINUTE_WORD_COUNTS_SQL = r"""
WITH timed AS (
  SELECT 1772323200000 + ('0x' || substr(md5(source_file || ':' || line_no), 1, 15))::BIGINT % 3600000
           AS ts_ms, regexp_extract_all(line, '\p{L}+') AS w
  FROM corpus_lines),
occ AS (SELECT ts_ms - ts_ms % 600000 AS ws, unnest(w) AS word FROM timed)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 600000) * 1000) AS window_end,
       word, count(*) AS count
FROM occ GROUP BY ws, word"""
