"""Streaming queries over a table folder: the message table (and the corpus) are read as
streams that process what is there and stop; results come from the sinks they wrote.

State, checkpoints and outputs go to fresh folders under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.timefn import to_millis
from tallyflow.operators import events as ev, messages as msg, windows
from tallyflow.plans.corpus import DEFAULT_SPREAD_MIN, SPREAD_SPAN_MS
from tallyflow.sources.tables import CORPUS_LINES, new_work_dir
from tallyflow.streaming import leaderboard as lb, milestones, operators as sops, sinks
from tallyflow.streaming.sources import message_stream, table_stream


def _run(df: DataFrame, label: str, trigger: str | None = None) -> tuple[str, str]:
    """Run ``df`` into a fresh Parquet sink until the available input is processed."""
    spark = df.sparkSession
    root = new_work_dir(spark, label)
    sinks.run_to_end(sinks.start_to_folder(df, f"{root}/out", f"{root}/state", trigger))
    return root, f"{root}/out"


def read_score_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed events of distinct, valid messages with publish time and timestamp attribute."""
    events = sops.message_events(message_stream(spark, tables_dir), attributes=True)
    _, out = _run(events, "score-stream")
    return sinks.read_folder(spark, out).select(
        "message_id", "publish_time", "user", "team", "score", "ts_ms", "attr_ts_ms")


def stream_message_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message once, redelivered copies dropped, payload untouched."""
    distinct = sops.distinct_messages(message_stream(spark, tables_dir))
    _, out = _run(distinct.select("message_id", "publish_time", "data"), "message-dedup")
    return sinks.read_folder(spark, out)


def stream_team_window_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest hourly team totals over the stream, no lateness bound."""
    events = sops.timed_message_events(message_stream(spark, tables_dir))
    _, out = _run(sops.team_window_revisions(events), "team-window-totals")
    return sinks.latest_of(sinks.read_folder(spark, out), ["window_start", "window_end", "team"],
                           ["total_score"])


def store_on_time_scores(messages: DataFrame, root: str, minutes: int = 60, lateness_minutes: int = 120) -> None:
    """Store the scores of a message stream that do not arrive too late for their window below ``root``.

    The stream remembers its watermark there across restarts, and stops at the end of its input.
    """
    events = ev.with_event_time(ev.in_time_range(msg.parse_messages(messages, keep=("message_id",))))
    kept = sops.on_time_events(events, minutes, lateness_minutes)
    sinks.run_to_end(sinks.start_to_folder(kept.select(F.col("window.start").alias("window_start"), "team", "score"),
                                           root + "/on-time", root + "/state"))


def stored_team_totals(spark: SparkSession, root: str) -> DataFrame:
    """Team totals per window of the scores that ``store_on_time_scores`` stored below ``root``."""
    return (sinks.read_folder(spark, root + "/on-time").groupBy("window_start", "team")
            .agg(F.sum(F.col("score").cast("bigint")).alias("total_score")))


def on_time_team_totals(messages: DataFrame, root: str, minutes: int = 60, lateness_minutes: int = 120) -> DataFrame:
    """Team totals per window over a message stream without rows that arrive too late."""
    store_on_time_scores(messages, root, minutes, lateness_minutes)
    return stored_team_totals(messages.sparkSession, root)


def stream_user_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest all-time user totals over the stream."""
    events = sops.timed_message_events(message_stream(spark, tables_dir))
    _, out = _run(sops.user_revisions(events), "user-totals")
    return sinks.latest_of(sinks.read_folder(spark, out), ["user"], ["total_score", "events"])


def periodic_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Every revision that ``leaderboard.start_periodic_revisions`` wrote to ``folder``:
    ``board, key, window_start, total_score, revision, batch_id``."""
    t = sinks.read_folder(spark, f"{folder}/team").select(
        F.lit("team").alias("board"), F.col("team").alias("key"), "window_start",
        "total_score", "revision", "batch_id")
    u = sinks.read_folder(spark, f"{folder}/user").select(
        F.lit("user").alias("board"), F.col("user").alias("key"),
        F.lit(None).cast("timestamp").alias("window_start"), "total_score", "revision", "batch_id")
    return t.unionByName(u)


def stream_totals_to_table(spark: SparkSession, tables_dir: str, prefix: str = "leaderboard"
                           ) -> DataFrame:
    """Team window revisions written to a table named from ``prefix``; latest per key."""
    root = new_work_dir(spark, "totals-table")
    table = f"{prefix}_team_revisions_{root.rsplit('-', 1)[-1]}"
    events = sops.timed_message_events(message_stream(spark, tables_dir))
    revs = sops.team_window_revisions(events)
    sinks.run_to_end(sinks.start_to_table(revs, table, f"{root}/table", f"{root}/state"))
    return sinks.latest_of(spark.table(table), ["window_start", "team"], ["total_score"])


def stream_parse_quarantine(spark: SparkSession, tables_dir: str,
                            table: str | None = None) -> DataFrame:
    """Distinct messages whose payload fails parsing, written to a quarantine table with
    the first failing check; returns the table's rows."""
    root = new_work_dir(spark, "quarantine")
    table = table or "message_quarantine_" + root.rsplit("-", 1)[-1]
    rejected = msg.rejected_messages(sops.distinct_messages(message_stream(spark, tables_dir)))
    sinks.run_to_end(sinks.start_to_table(rejected, table, f"{root}/table", f"{root}/state"))
    return spark.table(table)


def stream_windowed_word_count(spark: SparkSession, tables_dir: str,
                               min_time=DEFAULT_SPREAD_MIN, minutes: int = 10) -> DataFrame:
    """Latest word counts per 10-minute window over corpus lines read as a stream."""
    lo = to_millis(min_time)
    lines = table_stream(spark, tables_dir, CORPUS_LINES, glob="corpus_lines.parquet")
    timed = windows.spread_times(lines, lo, lo + SPREAD_SPAN_MS)
    _, out = _run(sops.word_window_revisions(timed, minutes), "word-windows")
    return sinks.latest_of(sinks.read_folder(spark, out), ["window_start", "window_end", "word"],
                           ["count"])


def _leaderboard_options(spark: SparkSession, tables_dir: str, root: str, **bounds: str) -> lb.LeaderboardOptions:
    dataset = "leaderboard_" + root.rsplit("-", 1)[-1]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {dataset} LOCATION '{root}/warehouse'")
    return lb.LeaderboardOptions(topic=tables_dir, dataset=dataset,
                                 topic_glob="score_messages.parquet", **bounds)


def leaderboard_team_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed hourly team windows with 120 minutes of lateness, from the team table."""
    root = new_work_dir(spark, "leaderboard")
    opts = _leaderboard_options(spark, tables_dir, root)
    sinks.run_to_end(lb.start_team_leaderboard(spark, opts, f"{root}/state", f"{root}/tables",
                                               available_now=True))
    return spark.table(opts.team_table()).select("window_start", "window_end", "team", "total_score")


def leaderboard_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest user totals published by the user leaderboard."""
    root = new_work_dir(spark, "leaderboard")
    opts = _leaderboard_options(spark, tables_dir, root)
    sinks.run_to_end(lb.start_user_leaderboard(spark, opts, f"{root}/state", f"{root}/tables",
                                               available_now=True))
    return lb.current_user_totals(spark, opts).select("user", "total_score")


def tournament_leaderboard_job(spark: SparkSession, tables_dir: str, start: str = "2026-03-04-00-00",
                               stop: str = "2026-03-11-00-00") -> DataFrame:
    """Team and user standings of a tournament between two minutes (UTC), both boards run together."""
    root = new_work_dir(spark, "tournament")
    opts = _leaderboard_options(spark, tables_dir, root, start=start, stop=stop)
    for query in lb.start_tournament(spark, opts, f"{root}/state", f"{root}/tables", available_now=True):
        sinks.run_to_end(query)
    return lb.tournament_standings(spark, opts)


def team_milestone_job(spark: SparkSession, tables_dir: str, step: int = 5000) -> DataFrame:
    """When each team's all-time score first passed each multiple of ``step``, announced once from the message stream."""
    root = new_work_dir(spark, "milestones")
    sinks.run_to_end(milestones.start_score_intake(message_stream(spark, tables_dir), f"{root}/scores", f"{root}/state"))
    return milestones.announce_milestones(spark, f"{root}/scores", f"{root}/tables", step)


# --- independent statements of the results, in DuckDB SQL -------------------------------

# Distinct messages with their payload parsed by the score log rules.
PARSED_MESSAGES_SQL = r"""
WITH m AS (SELECT DISTINCT message_id, publish_time, data, attributes.timestamp_ms AS attr
           FROM score_messages),
pieces AS (SELECT *, string_split(rtrim(data, ','), ',') AS p FROM m),
fields AS (
  SELECT message_id, publish_time, data, attr, len(p) AS n,
         regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
         regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
         regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3,
         regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f4
  FROM pieces),
typed AS (
  SELECT message_id, publish_time, data, n, f1 AS "user", f2 AS team,
         CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS INTEGER) END AS score,
         CASE WHEN regexp_full_match(f4, '[+-]?[0-9]+') THEN TRY_CAST(f4 AS BIGINT) END AS ts_ms,
         CASE WHEN regexp_full_match(attr, '[+-]?[0-9]+') THEN TRY_CAST(attr AS BIGINT) END AS attr_ts_ms
  FROM fields),
parsed AS (
  SELECT *, CASE WHEN n < 3 THEN 'missing_field'
                 WHEN score IS NULL THEN 'bad_score'
                 WHEN n < 4 THEN 'missing_field'
                 WHEN ts_ms IS NULL THEN 'bad_timestamp' END AS reason
  FROM typed),
valid AS (SELECT * FROM parsed WHERE reason IS NULL),
timed AS (SELECT *, ts_ms - ts_ms % 3600000 AS ws_ms FROM valid
          WHERE ts_ms > 0 AND ts_ms < 4102444800000)
"""

STREAMED_EVENTS_SQL = PARSED_MESSAGES_SQL + """
SELECT message_id, publish_time, "user", team, score, ts_ms, attr_ts_ms FROM valid"""

DISTINCT_MESSAGES_SQL = "SELECT DISTINCT message_id, publish_time, data FROM score_messages"

STREAMED_TEAM_WINDOW_TOTALS_SQL = PARSED_MESSAGES_SQL + """
SELECT make_timestamp(ws_ms * 1000) AS window_start, make_timestamp((ws_ms + 3600000) * 1000) AS window_end,
       team, CAST(sum(score) AS BIGINT) AS total_score
FROM timed GROUP BY ws_ms, team"""

STREAMED_USER_TOTALS_SQL = PARSED_MESSAGES_SQL + """
SELECT "user", CAST(sum(score) AS BIGINT) AS total_score, count(*) AS events
FROM timed GROUP BY "user\""""

STREAMED_TEAM_TABLE_SQL = PARSED_MESSAGES_SQL + """
SELECT make_timestamp(ws_ms * 1000) AS window_start, team, CAST(sum(score) AS BIGINT) AS total_score
FROM timed GROUP BY ws_ms, team"""

QUARANTINED_MESSAGES_SQL = PARSED_MESSAGES_SQL + """
SELECT message_id, publish_time, data, reason FROM parsed WHERE reason IS NOT NULL"""

# Read as one batch nothing is late; the windows written are those the final watermark
# (largest event time minus 120 minutes) has closed.
CLOSED_TEAM_WINDOWS_SQL = PARSED_MESSAGES_SQL + """
SELECT make_timestamp(ws_ms * 1000) AS window_start, make_timestamp((ws_ms + 3600000) * 1000) AS window_end,
       team, CAST(sum(score) AS BIGINT) AS total_score
FROM timed
WHERE ws_ms + 3600000 <= (SELECT max(ts_ms) FROM timed) - 7200000
GROUP BY ws_ms, team"""

LEADERBOARD_USER_TOTALS_SQL = PARSED_MESSAGES_SQL + """
SELECT "user", CAST(sum(score) AS BIGINT) AS total_score FROM timed GROUP BY "user\""""

# The default tournament runs from 2026-03-04 to 2026-03-11.
TOURNAMENT_STANDINGS_SQL = PARSED_MESSAGES_SQL + """,
played AS (SELECT * FROM timed WHERE ts_ms > 1772582400000 AND ts_ms < 1773187200000)
SELECT 'team' AS board, make_timestamp(ws_ms * 1000) AS window_start, team AS name, CAST(sum(score) AS BIGINT) AS total_score
FROM played WHERE epoch_us(publish_time) < (ws_ms + 3600000 + 7200000) * 1000 GROUP BY ws_ms, team
UNION ALL
SELECT 'user', TIMESTAMP '2026-03-04 00:00:00', "user", CAST(sum(score) AS BIGINT) FROM played GROUP BY "user\""""

TEAM_MILESTONES_SQL = PARSED_MESSAGES_SQL + """,
totals AS (SELECT team, publish_time, message_id, CAST(sum(score) OVER (PARTITION BY team ORDER BY publish_time, message_id
                  ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total_score FROM timed),
marks AS (SELECT *, total_score - (total_score % 5000 + 5000) % 5000 AS milestone FROM totals),
ranked AS (SELECT *, max(milestone) OVER (PARTITION BY team ORDER BY publish_time, message_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best FROM marks)
SELECT team, milestone, total_score, publish_time AS reached_at FROM ranked WHERE milestone > greatest(coalesce(best, 0), 0)"""
