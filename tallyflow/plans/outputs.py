"""Queries that run the batch jobs and sinks over a table folder and return what they wrote.

Outputs go to fresh folders under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.formatting import labelled_line
from tallyflow.operators import events as ev, windows, words
from tallyflow.plans import corpus, jobs, scores
from tallyflow.plans.scores import PARSED_LOG_SQL
from tallyflow.plans.corpus import WORDS_SQL
from tallyflow.sources import catalog, text
from tallyflow.sources.tables import new_work_dir


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of the corpus written as ``word:count`` text, with line metrics."""
    out = new_work_dir(spark, "word-count")
    return jobs.word_count_job(corpus.corpus(spark, tables_dir), out).rows


def minimal_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts written into the fixed folder ``counts1`` under a fresh base folder."""
    base = new_work_dir(spark, "minimal-word-count")
    return jobs.minimal_word_count_job(corpus.corpus(spark, tables_dir), base).rows


def filtered_word_count_job(spark: SparkSession, tables_dir: str, pattern: str = "can|will",
                            check: str = "default_filter", strict: bool = False) -> DataFrame:
    """Counts of words matching the pattern, checked against the named expectations.

    The kept rows are returned either way; a mismatch raises only when ``strict``.
    """
    out = new_work_dir(spark, "filtered-word-count")
    expected = corpus.expectations(spark, tables_dir, check)
    return jobs.filtered_word_count_job(corpus.corpus(spark, tables_dir), out, pattern,
                                        expected, strict=strict).rows


def windowed_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per 10-minute window over spread line times, one folder per window."""
    out = new_work_dir(spark, "windowed-word-count")
    return jobs.windowed_word_count_job(corpus.corpus(spark, tables_dir), out).rows


def user_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User totals of the score log written as labelled text lines."""
    out = new_work_dir(spark, "user-score")
    return jobs.user_score_job(scores.score_lines(spark, tables_dir), out).rows


def hourly_team_score_job(spark: SparkSession, tables_dir: str, start: str = "1970-01-01-00-00",
                          stop: str = "2100-01-01-00-00") -> DataFrame:
    """Hourly team totals written as labelled lines into one folder per window."""
    out = new_work_dir(spark, "hourly-team-score")
    return jobs.hourly_team_score_job(scores.score_lines(spark, tables_dir), out, start, stop).rows


def team_score_table_job(spark: SparkSession, tables_dir: str, table: str | None = None,
                         location: str | None = None, runs: int = 2) -> DataFrame:
    """Append hourly team totals to a catalog table, ``runs`` times, each in a new session.

    The table is created when missing; earlier rows are never replaced. Without ``table`` it is
    named after the job, in a database of its own.
    """
    location = location or new_work_dir(spark, "team-score-table")
    if table is None:
        database = "scores_" + location[-12:]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}-database'")
        table = f"{database}.{catalog.default_table_name('team-score-table-job')}"
    for i in range(runs):
        session = spark if i == 0 else spark.newSession()
        totals = windows.label_windows(scores.hourly_team_totals(scores.timed_events(session, tables_dir)))
        catalog.append_to_table(catalog.typed_rows(totals, scores.team_total_spec()), table, location)
    return spark.table(table)


def append_to_table(spark: SparkSession, tables_dir: str, table: str | None = None,
                    location: str | None = None, runs: int = 2) -> DataFrame:
    """Append parsed game events to a catalog table, ``runs`` times, each in a new session."""
    location = location or new_work_dir(spark, "events-table")
    table = table or "game_events_" + location[-12:]
    for i in range(runs):
        session = spark if i == 0 else spark.newSession()
        events = ev.parse_events(scores.score_lines(session, tables_dir))
        catalog.append_to_table(events.select(*ev.EVENT_FIELDS), table, location)
    return spark.table(table)


def write_text_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word:count`` lines written as text files and read back."""
    out = new_work_dir(spark, "text-shards")
    lines = words.format_counts(corpus.word_counts(spark, tables_dir))
    text.write_text(lines, out)
    return text.read_text_lines(spark, out)


def write_window_folders(spark: SparkSession, tables_dir: str, files_per_window: int = 3) -> DataFrame:
    """Labelled hourly team totals written one folder per window and read back."""
    out = new_work_dir(spark, "window-folders")
    totals = windows.label_windows(scores.hourly_team_totals(scores.timed_events(spark, tables_dir)))
    lines = totals.withColumn("line", labelled_line([
        ("team", F.col("team")), ("total_score", F.col("total_score")),
        ("window_start", F.col("window_start"))]))
    text.write_window_folders(lines, out, files_per_window)
    return text.read_window_folders(spark, out)


# --- independent statements of the results, in DuckDB SQL -------------------------------

WORD_COUNT_LINES_SQL = WORDS_SQL + "SELECT word, count, word || ':' || count AS line FROM counts"

USER_TOTAL_LINES_SQL = PARSED_LOG_SQL + """
SELECT "user", CAST(sum(score) AS BIGINT) AS total_score,
       'user: ' || "user" || ', total_score: ' || CAST(sum(score) AS BIGINT) AS line
FROM events GROUP BY "user\""""

_HOURLY = PARSED_LOG_SQL + """,
hourly AS (SELECT team, CAST(sum(score) AS BIGINT) AS total_score,
                  strftime(make_timestamp(ws_ms * 1000), '%Y-%m-%d %H:%M:%S.%g') AS window_start,
                  strftime(make_timestamp((ws_ms + 3600000) * 1000), '%Y-%m-%d %H:%M:%S.%g') AS window_end
           FROM timed GROUP BY ws_ms, team)
"""

HOURLY_TEAM_LINES_SQL = _HOURLY + """
SELECT team, window_start, total_score,
       'team: ' || team || ', total_score: ' || total_score || ', window_start: ' || window_start AS line
FROM hourly"""

HOURLY_TEAM_TABLE_TWICE_SQL = _HOURLY + """
SELECT team, total_score, window_start FROM hourly
UNION ALL SELECT team, total_score, window_start FROM hourly"""

EVENTS_TWICE_SQL = PARSED_LOG_SQL + """
SELECT "user", team, score, ts_ms FROM events UNION ALL SELECT "user", team, score, ts_ms FROM events"""

WINDOW_FOLDER_LINES_SQL = _HOURLY + """
SELECT window_start, window_end,
       'team: ' || team || ', total_score: ' || total_score || ', window_start: ' || window_start AS line
FROM hourly"""
