"""Queries over the game message stream table (``score_messages``) read as a batch, and over
the leaderboard results table (``team_score_revisions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.formatting import labelled_line
from tallyflow.functions.timefn import HOUR_MS
from tallyflow.operators import events as ev, messages as msg, revisions, windows
from tallyflow.sources import versions
from tallyflow.sources.tables import new_work_dir, read_table

LATENESS_MS = 2 * HOUR_MS
TEAM_TOTALS = "day DATE, window_start TIMESTAMP, team STRING, total_score BIGINT"


def score_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_messages")


def message_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One in-range event per distinct message: ``message_id, publish_time, user, team, score, ts_ms``.

    Copies are identical, so parsing and filtering before the dedup shuffle is safe and
    shrinks it, and dropping identical rows is the same as keeping one row per id.
    """
    parsed = ev.in_time_range(msg.parse_messages(score_messages(spark, tables_dir)))
    return parsed.distinct()


def duplicate_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message ids delivered more than once."""
    return msg.duplicate_deliveries(score_messages(spark, tables_dir))


def arrival_delay_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publish hour: messages, those more than 120 minutes late, and the largest delay."""
    return msg.delay_by_publish_hour(message_events(spark, tables_dir), LATENESS_MS)


def late_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages a 120-minute lateness bound drops, with an ideal watermark in publish order."""
    return msg.late_by_publish_order(message_events(spark, tables_dir), LATENESS_MS, HOUR_MS)


def format_labelled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message as ``message_id: ..., origin: ..., timestamp_ms: ...``; nulls print as null."""
    m = score_messages(spark, tables_dir)
    return m.select(labelled_line([("message_id", F.col("message_id")),
                                   ("origin", F.col("attributes.origin")),
                                   ("timestamp_ms", F.col("attributes.timestamp_ms"))]).alias("line"))


def latest_team_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest revision per team and window of the leaderboard results table."""
    revs = read_table(spark, tables_dir, "team_score_revisions")
    # Keys in the order the window totals are grouped by, so a merge with fresh totals
    # joins co-partitioned inputs without another shuffle.
    out = revisions.latest_revisions(revs, ["window_start", "team"])
    return out.select("team", "window_start", "total_score", "batch_id", "written_at", "revisions")


def message_team_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly team totals over distinct, in-range messages: ``window_start, team, total_score``."""
    timed = ev.with_event_time(message_events(spark, tables_dir))
    return windows.windowed_sum(timed, "team", 60).select("team", "window_start", "total_score")


def team_totals_upsert(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Merge fresh hourly team totals into a results table, replacing matching team windows.

    The table lies in ``location`` in folders by UTC day, of which a merge rewrites those with a
    difference. A new one starts with the latest revisions. Returns the table's rows.
    """
    root = location or new_work_dir(spark, "team-totals")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("window_start") / 86_400).cast("int"))

    def table() -> DataFrame:
        return versions.read_latest(spark, root, "totals", TEAM_TOTALS, "day")

    fresh = [message_team_totals(spark, tables_dir)]
    for totals in ([latest_team_revisions(spark, tables_dir)] if table().isEmpty() else []) + fresh:
        versions.merge_rows(totals.withColumn("day", day), root, "totals", ["window_start", "team"], ["total_score"], "day")
    return table().select("team", "window_start", "total_score")


# --- independent statements of the results, in DuckDB SQL -------------------------------

DUPLICATE_DELIVERIES_SQL = """
SELECT message_id, count(*) AS deliveries, min(publish_time) AS publish_time
FROM score_messages GROUP BY message_id HAVING count(*) > 1"""

LABELLED_MESSAGES_SQL = """
SELECT 'message_id: ' || coalesce(message_id, 'null') || ', origin: ' || coalesce(attributes.origin, 'null')
       || ', timestamp_ms: ' || coalesce(attributes.timestamp_ms, 'null') AS line
FROM score_messages"""

LATEST_REVISIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM team_score_revisions),
r AS (SELECT *, row_number() OVER (PARTITION BY team, window_start ORDER BY batch_id DESC) AS rn,
             count(*) OVER (PARTITION BY team, window_start) AS revisions
      FROM d)
SELECT team, window_start, total_score, batch_id, written_at, revisions FROM r WHERE rn = 1"""

# Parsed, distinct, in-range messages (same parsing rules as the score log).
MESSAGE_EVENTS_SQL = r"""
WITH m AS (SELECT DISTINCT message_id, publish_time, data FROM score_messages),
pieces AS (SELECT message_id, publish_time, string_split(rtrim(data, ','), ',') AS p FROM m),
fields AS (
  SELECT message_id, publish_time, len(p) AS n,
         regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS team,
         regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3,
         regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f4
  FROM pieces),
typed AS (
  SELECT message_id, publish_time, n, team,
         CASE WHEN regexp_full_match(f3, '[+-]?[0-9]+') THEN TRY_CAST(f3 AS INTEGER) END AS score,
         CASE WHEN regexp_full_match(f4, '[+-]?[0-9]+') THEN TRY_CAST(f4 AS BIGINT) END AS ts_ms
  FROM fields),
ev AS (SELECT * FROM typed WHERE n >= 4 AND score IS NOT NULL AND ts_ms IS NOT NULL
       AND ts_ms > 0 AND ts_ms < 4102444800000)
"""

DELAY_BY_PUBLISH_HOUR_SQL = MESSAGE_EVENTS_SQL + """,
d AS (SELECT epoch_us(publish_time) // 1000 AS pub_ms, epoch_us(publish_time) // 1000 - ts_ms AS delay_ms FROM ev)
SELECT make_timestamp((pub_ms - pub_ms % 3600000) * 1000) AS publish_hour, count(*) AS messages,
       count(*) FILTER (WHERE delay_ms > 7200000) AS late_messages, max(delay_ms) AS max_delay_ms
FROM d GROUP BY pub_ms - pub_ms % 3600000"""

LATE_MESSAGES_SQL = MESSAGE_EVENTS_SQL + """,
w AS (SELECT *, max(ts_ms) OVER (ORDER BY publish_time, message_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 7200000 AS wm
      FROM ev)
SELECT message_id, team, ts_ms, make_timestamp((ts_ms - ts_ms % 3600000) * 1000) AS window_start,
       wm AS watermark_ms
FROM w WHERE ts_ms - ts_ms % 3600000 + 3600000 <= wm"""

MERGED_TEAM_TOTALS_SQL = MESSAGE_EVENTS_SQL + """,
fresh AS (SELECT team, make_timestamp((ts_ms - ts_ms % 3600000) * 1000) AS window_start,
                 CAST(sum(score) AS BIGINT) AS total_score
          FROM ev GROUP BY team, ts_ms - ts_ms % 3600000),
d AS (SELECT DISTINCT * FROM team_score_revisions),
old AS (SELECT team, CAST(window_start AS TIMESTAMP) AS window_start, total_score FROM (
          SELECT *, row_number() OVER (PARTITION BY team, window_start ORDER BY batch_id DESC) AS rn FROM d)
        WHERE rn = 1)
SELECT coalesce(f.team, o.team) AS team, coalesce(f.window_start, o.window_start) AS window_start,
       CASE WHEN f.team IS NOT NULL THEN f.total_score ELSE o.total_score END AS total_score
FROM fresh f FULL JOIN old o ON f.team = o.team AND f.window_start = o.window_start"""
