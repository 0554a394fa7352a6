"""Queries over the raw game score log (table ``score_log_lines``).

Every query parses the log lines with the same rules (see ``tallyflow.functions.scorelog``)
and keeps each line's ``source_file`` and ``line_no`` where rows are per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.timefn import (DEFAULT_START, DEFAULT_START_MS, DEFAULT_STOP,
                                        DEFAULT_STOP_MS, LABEL_PATTERN, minute_param_to_millis)
from tallyflow.operators import approx, events as ev, ranking, windows
from tallyflow.sources.catalog import typed_rows
from tallyflow.sources.tables import read_table

LINE_ID = ("source_file", "line_no")


def score_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_log_lines")


def log_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid log lines as events ``source_file, line_no, user, team, score, ts_ms``."""
    return ev.parse_events(score_lines(spark, tables_dir), keep=LINE_ID)


def timed_events(spark: SparkSession, tables_dir: str, start_ms: int = DEFAULT_START_MS,
                 stop_ms: int = DEFAULT_STOP_MS) -> DataFrame:
    """Events with ``start < ts_ms < stop`` and their ``event_time``."""
    return ev.with_event_time(ev.in_time_range(log_events(spark, tables_dir), start_ms, stop_ms))


def hourly_team_totals(events: DataFrame, minutes: int = 60) -> DataFrame:
    """``window_start, window_end, team, total_score`` from timed events."""
    return windows.windowed_sum(events, "team", minutes)


# --- parsing -----------------------------------------------------------------------------

def parse_score_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events of every valid log line, repeated lines included."""
    return log_events(spark, tables_dir)


def parse_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected log line, untouched, with the first reason it fails."""
    return ev.rejected_lines(score_lines(spark, tables_dir), keep=LINE_ID)


def parse_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per rejection reason."""
    rejected = ev.rejected_lines(score_lines(spark, tables_dir))
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


def parse_error_rate_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, parsed and rejected lines per log file."""
    parsed = ev.with_parse(score_lines(spark, tables_dir).select("source_file", "line"))
    ok = F.col("reason").isNull()
    return parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(ok).alias("parsed_lines"),
        F.count_if(~ok).alias("rejected_lines"))


def parse_errors_by_file_and_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per log file and rejection reason, to find the upload that broke."""
    rejected = ev.rejected_lines(score_lines(spark, tables_dir), keep=("source_file",))
    return rejected.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("lines"))


# --- keys and sums -----------------------------------------------------------------------

def key_score_by_field(spark: SparkSession, tables_dir: str, field: str = "team") -> DataFrame:
    """Each valid event projected to ``key`` (its user or team) and score."""
    return ev.key_by_field(log_events(spark, tables_dir), field, keep=LINE_ID)


def sum_scores_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time 64-bit score total and event count per user."""
    return ev.sum_scores(log_events(spark, tables_dir), "user")


def sum_scores_by_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time 64-bit score total and event count per team."""
    return ev.sum_scores(log_events(spark, tables_dir), "team")


def count_events_per_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct users per team."""
    return log_events(spark, tables_dir).groupBy("team").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user").alias("users"))


# --- time --------------------------------------------------------------------------------

def filter_event_time_range(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                            stop: str = DEFAULT_STOP, tz: str = "UTC") -> DataFrame:
    """Events strictly between two ``yyyy-MM-dd-HH-mm`` bounds."""
    lo, hi = minute_param_to_millis(start, tz), minute_param_to_millis(stop, tz)
    return ev.in_time_range(log_events(spark, tables_dir), lo, hi)


def assign_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-range events with ``event_time`` from their epoch milliseconds."""
    return timed_events(spark, tables_dir).select(*LINE_ID, "ts_ms", "event_time")


def team_window_totals(spark: SparkSession, tables_dir: str, minutes: int = 60) -> DataFrame:
    """Score total per team and epoch-aligned window of ``minutes``."""
    return hourly_team_totals(timed_events(spark, tables_dir), minutes)


def user_window_totals(spark: SparkSession, tables_dir: str, minutes: int = 60) -> DataFrame:
    """Score total and event count per user and hourly window."""
    return windows.windowed_sum(timed_events(spark, tables_dir), "user", minutes,
                                extra=[F.count(F.lit(1)).alias("events")])


def window_labels(spark: SparkSession, tables_dir: str, tz: str = "UTC",
                  pattern: str = LABEL_PATTERN) -> DataFrame:
    """Hourly team totals with window bounds rendered as text in zone ``tz``."""
    totals = hourly_team_totals(timed_events(spark, tables_dir))
    labelled = windows.label_windows(totals, tz, pattern)
    return labelled.select("window_start", "window_end", "team", "total_score")


def team_total_spec() -> list:
    """Field spec of team totals for a table sink: (name, type DDL, value) in column order."""
    return [("team", "STRING", F.col("team")),
            ("total_score", "BIGINT", F.col("total_score")),
            ("window_start", "STRING", F.col("window_start"))]


def build_typed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly team totals shaped by a (name, type, value) field spec for a table sink."""
    totals = windows.label_windows(hourly_team_totals(timed_events(spark, tables_dir)))
    return typed_rows(totals, team_total_spec())


# --- ranking and distinct users ----------------------------------------------------------

def user_leaderboard_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` users by all-time total, ties broken by user name in code point order."""
    totals = ev.sum_scores(log_events(spark, tables_dir), "user").select("user", "total_score")
    return ranking.top_k(totals, k, [F.col("total_score").desc(), F.col("user").asc()])


def team_rank_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Competition rank of each team by total within its hourly window."""
    totals = hourly_team_totals(timed_events(spark, tables_dir))
    ranked = ranking.rank_within(totals, ["window_start"], F.col("total_score").desc())
    return ranked.select("window_start", "team", "total_score", "rank")


def hourly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users and events per team and hourly window."""
    agg = timed_events(spark, tables_dir).groupBy(windows.window_of("event_time", 60), "team").agg(
        F.countDistinct("user").alias("users"), F.count(F.lit(1)).alias("events"))
    return windows.flatten_window(agg).select("window_start", "team", "users", "events")


def approx_active_users_per_team_window(spark: SparkSession, tables_dir: str,
                                        rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct users per team and hourly window."""
    timed = timed_events(spark, tables_dir).withColumn("window", windows.window_of("event_time", 60))
    est = approx.approx_distinct(timed, "user", by=["window", "team"], rsd=rsd, out="approx_users")
    return windows.flatten_window(est).select("window_start", "team", "approx_users")


def approx_team_score_quantiles(spark: SparkSession, tables_dir: str,
                                accuracy: int = 10_000) -> DataFrame:
    """Event count and approximate median and 90th percentile score per team."""
    return approx.approx_quantiles(log_events(spark, tables_dir), "score", [0.5, 0.9],
                                   by=["team"], accuracy=accuracy, names=["p50", "p90"])


# --- log hygiene -------------------------------------------------------------------------

def team_switch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users seen on more than one team: per (user, team) their events and first and last
    event time. Rows are combined per (user, team) before the shuffle; a user's teams are then
    counted over those few rows."""
    per_team = timed_events(spark, tables_dir).groupBy("user", "team").agg(
        F.count(F.lit(1)).alias("events"), F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"))
    return (per_team.withColumn("teams", F.count(F.lit(1)).over(Window.partitionBy("user")))
            .where(F.col("teams") > 1)
            .select("user", "teams", "team", "events", "first_seen", "last_seen"))


def retry_copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log files whose lines exactly repeat another file's (re-uploaded copies).

    One row per file of a group with more than one file: ``source_file, lines, copy_group,
    files_in_group``. No pairs are formed, so a large group costs one row per file.
    """
    per_file = ev.upload_fingerprints(score_lines(spark, tables_dir))
    groups = per_file.groupBy("copy_group").agg(F.count(F.lit(1)).alias("files_in_group")) \
        .where(F.col("files_in_group") > 1)
    return per_file.join(groups, "copy_group").select("source_file", "lines", "copy_group",
                                                      "files_in_group")


# --- independent statements of the results, in DuckDB SQL -------------------------------

# Parsed score log lines: pieces split on commas after dropping trailing commas, trimmed
# of U+0000..U+0020, numbers guarded by an ASCII integer pattern and a range-checked cast.
PARSED_LOG_SQL = r"""
WITH pieces AS (
  SELECT source_file, line_no, line, string_split(rtrim(line, ','), ',') AS p
  FROM score_log_lines),
fields AS (
  SELECT source_file, line_no, line, len(p) AS n,
         regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
         regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
         regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3,
         regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f4
  FROM pieces),
typed AS (
  SELECT source_file, line_no, line, n, f1 AS "user", f2 AS team,
         CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS INTEGER) END AS score,
         CASE WHEN regexp_full_match(f4, '[+-]?[0-9]+') THEN TRY_CAST(f4 AS BIGINT) END AS ts_ms
  FROM fields),
parsed AS (
  SELECT *, CASE WHEN n < 3 THEN 'missing_field'
                 WHEN score IS NULL THEN 'bad_score'
                 WHEN n < 4 THEN 'missing_field'
                 WHEN ts_ms IS NULL THEN 'bad_timestamp' END AS reason
  FROM typed),
events AS (
  SELECT source_file, line_no, "user", team, score, ts_ms FROM parsed WHERE reason IS NULL),
timed AS (
  SELECT *, ts_ms - ts_ms % 3600000 AS ws_ms FROM events
  WHERE ts_ms > 0 AND ts_ms < 4102444800000)
"""

PARSED_EVENTS_SQL = PARSED_LOG_SQL + "SELECT * FROM events"

REJECTED_LINES_SQL = PARSED_LOG_SQL + """
SELECT source_file, line_no, line, reason FROM parsed WHERE reason IS NOT NULL"""

REJECTIONS_PER_REASON_SQL = PARSED_LOG_SQL + """
SELECT reason, count(*) AS lines FROM parsed WHERE reason IS NOT NULL GROUP BY reason"""

PARSE_COUNTS_PER_FILE_SQL = PARSED_LOG_SQL + """
SELECT source_file, count(*) AS total_lines, count(*) FILTER (WHERE reason IS NULL) AS parsed_lines,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_lines
FROM parsed GROUP BY source_file"""

REJECTIONS_PER_FILE_AND_REASON_SQL = PARSED_LOG_SQL + """
SELECT source_file, reason, count(*) AS lines FROM parsed WHERE reason IS NOT NULL
GROUP BY source_file, reason"""

TEAM_KEYED_SCORES_SQL = PARSED_LOG_SQL + """
SELECT source_file, line_no, team AS key, score FROM events"""

USER_TOTALS_SQL = PARSED_LOG_SQL + """
SELECT "user", CAST(sum(score) AS BIGINT) AS total_score, count(*) AS events
FROM events GROUP BY "user\""""

TEAM_TOTALS_SQL = PARSED_LOG_SQL + """
SELECT team, CAST(sum(score) AS BIGINT) AS total_score, count(*) AS events
FROM events GROUP BY team"""

TEAM_EVENTS_AND_USERS_SQL = PARSED_LOG_SQL + """
SELECT team, count(*) AS events, count(DISTINCT "user") AS users FROM events GROUP BY team"""

EVENTS_IN_DEFAULT_RANGE_SQL = PARSED_LOG_SQL + """
SELECT source_file, line_no, "user", team, score, ts_ms FROM timed"""

EVENT_TIMES_SQL = PARSED_LOG_SQL + """
SELECT source_file, line_no, ts_ms, make_timestamp(ts_ms * 1000) AS event_time FROM timed"""

HOURLY_TEAM_TOTALS_SQL = PARSED_LOG_SQL + """
SELECT make_timestamp(ws_ms * 1000) AS window_start, make_timestamp((ws_ms + 3600000) * 1000) AS window_end,
       team, CAST(sum(score) AS BIGINT) AS total_score
FROM timed GROUP BY ws_ms, team"""

HOURLY_USER_TOTALS_SQL = PARSED_LOG_SQL + """
SELECT make_timestamp(ws_ms * 1000) AS window_start, make_timestamp((ws_ms + 3600000) * 1000) AS window_end,
       "user", CAST(sum(score) AS BIGINT) AS total_score, count(*) AS events
FROM timed GROUP BY ws_ms, "user\""""

HOURLY_TEAM_LABELS_SQL = PARSED_LOG_SQL + """
SELECT strftime(make_timestamp(ws_ms * 1000), '%Y-%m-%d %H:%M:%S.%g') AS window_start,
       strftime(make_timestamp((ws_ms + 3600000) * 1000), '%Y-%m-%d %H:%M:%S.%g') AS window_end,
       team, CAST(sum(score) AS BIGINT) AS total_score
FROM timed GROUP BY ws_ms, team"""

HOURLY_TEAM_TYPED_ROWS_SQL = PARSED_LOG_SQL + """
SELECT team, CAST(sum(score) AS BIGINT) AS total_score,
       strftime(make_timestamp(ws_ms * 1000), '%Y-%m-%d %H:%M:%S.%g') AS window_start
FROM timed GROUP BY ws_ms, team"""

TOP_USERS_SQL = PARSED_LOG_SQL + """,
totals AS (SELECT "user", CAST(sum(score) AS BIGINT) AS total_score FROM events GROUP BY "user")
SELECT CAST(row_number() OVER (ORDER BY total_score DESC, "user" ASC) AS INTEGER) AS rank,
       "user", total_score
FROM totals ORDER BY total_score DESC, "user" ASC LIMIT 10"""

TEAM_RANKS_PER_HOUR_SQL = PARSED_LOG_SQL + """,
totals AS (SELECT ws_ms, team, CAST(sum(score) AS BIGINT) AS total_score FROM timed GROUP BY ws_ms, team)
SELECT make_timestamp(ws_ms * 1000) AS window_start, team, total_score,
       CAST(rank() OVER (PARTITION BY ws_ms ORDER BY total_score DESC) AS INTEGER) AS rank
FROM totals"""

HOURLY_ACTIVE_USERS_SQL = PARSED_LOG_SQL + """
SELECT make_timestamp(ws_ms * 1000) AS window_start, team, count(DISTINCT "user") AS users,
       count(*) AS events
FROM timed GROUP BY ws_ms, team"""

TEAM_SWITCHERS_SQL = PARSED_LOG_SQL + """,
per_team AS (SELECT "user", team, count(*) AS events, make_timestamp(min(ts_ms) * 1000) AS first_seen,
                    make_timestamp(max(ts_ms) * 1000) AS last_seen
             FROM timed GROUP BY "user", team),
sw AS (SELECT "user", count(*) AS teams FROM per_team GROUP BY "user" HAVING count(*) > 1)
SELECT p."user", teams, team, events, first_seen, last_seen FROM per_team p JOIN sw ON p."user" = sw."user\""""
