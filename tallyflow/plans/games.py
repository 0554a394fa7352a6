"""Jobs over game scores: fair team totals, play sessions, and logs checked against messages.

Each job writes what it found below ``output`` (default: a new shared folder) and returns its
main table.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.timefn import HOUR_MS, MINUTE_MS, window_start_millis
from tallyflow.operators.events import upload_fingerprints
from tallyflow.plans.messages import message_events
from tallyflow.plans.scores import PARSED_LOG_SQL, score_lines, timed_events
from tallyflow.plans.streams import PARSED_MESSAGES_SQL
from tallyflow.sources.tables import new_work_dir


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _hour() -> Column:
    return F.timestamp_millis(window_start_millis(F.col("ts_ms"), HOUR_MS)).alias("window_start")


def fair_team_score_job(spark: SparkSession, tables_dir: str, times: str = "2.5", output: str | None = None) -> DataFrame:
    """Hourly team totals without users who score suspiciously much, and what was left out.

    A user is suspicious in an hour when their positive total over all teams exceeds ``times`` the mean
    of that hour's positive totals. Suspicious users go to ``<output>/suspicious``.
    """
    output = output or new_work_dir(spark, "fair-scores")
    by_team = (timed_events(spark, tables_dir).groupBy(_hour(), "user", "team")
               .agg(F.sum(F.col("score").cast("bigint")).alias("score"))
               .withColumn("user_total", F.sum("score").over(Window.partitionBy("window_start", "user"))))
    by_team = _stored(by_team, f"{output}/user-totals")
    # A user with several teams counts once. Decimals keep the comparison exact.
    users = by_team.groupBy("window_start", "user").agg(F.first("user_total").alias("user_total"))
    mean = (users.where("user_total > 0").groupBy("window_start")
            .agg(F.sum(F.col("user_total").cast("decimal(20,0)")).alias("all"), F.count(F.lit(1)).cast("decimal(12,0)").alias("n")))
    above = F.col("user_total").cast("decimal(20,0)") * F.col("n") > F.lit(Decimal(times)) * F.col("all").cast("decimal(24,0)")
    suspicious = _stored(users.join(mean, "window_start").where((F.col("user_total") > 0) & above)
                         .select("window_start", "user", "user_total"), f"{output}/suspicious")
    out = F.col("suspicious").isNotNull()
    marked = by_team.join(suspicious.select("window_start", "user", F.lit(True).alias("suspicious")), ["window_start", "user"], "left")
    return marked.groupBy("window_start", "team").agg(
        F.sum(F.when(out, 0).otherwise(F.col("score"))).alias("total_score"),
        F.sum(F.when(out, F.col("score")).otherwise(0)).alias("excluded_score"), F.count_if(out).alias("excluded_users"))


def user_session_job(spark: SparkSession, tables_dir: str, gap_minutes: int = 30, output: str | None = None) -> DataFrame:
    """Play sessions of every user: a new one begins after at least ``gap_minutes`` without an event.

    Sessions and mean length per UTC day go to ``<output>/days``. Events of one gap-wide time slot
    always share a session, so they are combined before the shuffle; what is left of even the most
    active user is one row per slot.
    """
    output, gap = output or new_work_dir(spark, "sessions"), gap_minutes * MINUTE_MS
    slots = (message_events(spark, tables_dir).groupBy("user", F.floor(F.col("ts_ms") / gap).alias("slot"))
             .agg(F.min("ts_ms").alias("first"), F.max("ts_ms").alias("last"), F.count(F.lit(1)).alias("events"),
                  F.sum(F.col("score").cast("bigint")).alias("score")))
    in_order = Window.partitionBy("user").orderBy("slot")
    begins = F.when(F.col("first") - F.lag("last").over(in_order) < gap, 0).otherwise(1)
    sessions = (slots.withColumn("begins", begins).withColumn("session", F.sum("begins").over(in_order)).groupBy("user", "session")
                .agg(F.timestamp_millis(F.min("first")).alias("session_start"), F.timestamp_millis(F.max("last")).alias("session_end"),
                     F.sum("events").alias("events"), F.sum("score").alias("total_score")).drop("session"))
    sessions = _stored(sessions, f"{output}/sessions")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("session_start") / 86_400).cast("int"))
    length = (F.unix_millis("session_end") - F.unix_millis("session_start")) / 1000
    (sessions.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("sessions"), F.avg(length).alias("mean_seconds"))
     .write.parquet(f"{output}/days"))
    return sessions


def score_reconciliation_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Hourly team totals on which log files and message stream disagree, with both sides' values.

    A log file uploaded under several names counts once, a redelivered message too. How many team
    hours agree and differ goes to ``<output>/summary``.
    """
    output = output or new_work_dir(spark, "reconciliation")
    uploads = upload_fingerprints(score_lines(spark, tables_dir)).groupBy("copy_group").agg(F.min("source_file").alias("source_file"))
    totals = [F.count(F.lit(1)).alias("events"), F.sum(F.col("score").cast("bigint")).alias("score")]
    # Totals per file first: the join with the chosen files then moves totals, not lines.
    log = (timed_events(spark, tables_dir).groupBy("source_file", _hour(), "team").agg(*totals).join(uploads, "source_file", "left_semi")
           .groupBy("window_start", "team").agg(F.sum("events").alias("log_events"), F.sum("score").alias("log_score")))
    stream = message_events(spark, tables_dir).groupBy(_hour(), "team").agg(*totals).withColumnsRenamed(
        {"events": "stream_events", "score": "stream_score"})
    values = ["log_events", "stream_events", "log_score", "stream_score"]
    both = _stored(log.join(stream, ["window_start", "team"], "full").select(
        "window_start", "team", *[F.coalesce(v, F.lit(0)).cast("bigint").alias(v) for v in values]), f"{output}/compared")
    differs = (F.col("log_events") != F.col("stream_events")) | (F.col("log_score") != F.col("stream_score"))
    both.agg(F.count_if(~differs).alias("agreeing"), F.count_if(differs).alias("differing")).write.parquet(f"{output}/summary")
    return both.where(differs)


# --- independent statements of the results, in DuckDB SQL -------------------------------

FAIR_TEAM_SCORES_SQL = PARSED_LOG_SQL + """,
users AS (SELECT ws_ms, "user", sum(score) AS total FROM timed GROUP BY ALL),
means AS (SELECT ws_ms, sum(total) AS s, count(*) AS n FROM users WHERE total > 0 GROUP BY ws_ms),
bad AS (SELECT ws_ms, "user" FROM users JOIN means USING (ws_ms) WHERE total > 0 AND 2 * total * n > 5 * s)
SELECT make_timestamp(t.ws_ms * 1000) AS window_start, team,
       CAST(coalesce(sum(score) FILTER (WHERE b."user" IS NULL), 0) AS BIGINT) AS total_score,
       CAST(coalesce(sum(score) FILTER (WHERE b."user" IS NOT NULL), 0) AS BIGINT) AS excluded_score,
       count(DISTINCT b."user") AS excluded_users
FROM timed t LEFT JOIN bad b ON b.ws_ms = t.ws_ms AND b."user" = t."user" GROUP BY t.ws_ms, team"""

USER_SESSIONS_SQL = PARSED_MESSAGES_SQL + """,
marked AS (SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY "user" ORDER BY ts_ms) < 1800000 THEN 0 ELSE 1 END AS b FROM timed),
numbered AS (SELECT *, sum(b) OVER (PARTITION BY "user" ORDER BY ts_ms, b DESC ROWS UNBOUNDED PRECEDING) AS s FROM marked)
SELECT "user", make_timestamp(min(ts_ms) * 1000) AS session_start, make_timestamp(max(ts_ms) * 1000) AS session_end,
       count(*) AS events, CAST(sum(score) AS BIGINT) AS total_score
FROM numbered GROUP BY "user", s"""

DISAGREEING_TEAM_HOURS_SQL = PARSED_LOG_SQL + """,
uploads AS (SELECT source_file, list_sort(list((line_no, line))) AS content FROM score_log_lines GROUP BY source_file),
chosen AS (SELECT min(source_file) AS source_file FROM uploads GROUP BY content),
a AS (SELECT ws_ms, team, count(*) AS e, sum(score) AS s FROM timed SEMI JOIN chosen USING (source_file) GROUP BY ALL),
b AS (SELECT ws_ms, team, count(*) AS e, sum(score) AS s FROM (""" + PARSED_MESSAGES_SQL + """ SELECT * FROM timed) GROUP BY ALL)
SELECT make_timestamp(ws_ms * 1000) AS window_start, team, coalesce(a.e, 0) AS log_events, coalesce(b.e, 0) AS stream_events,
       CAST(coalesce(a.s, 0) AS BIGINT) AS log_score, CAST(coalesce(b.s, 0) AS BIGINT) AS stream_score
FROM a FULL JOIN b USING (ws_ms, team)
WHERE coalesce(a.e, 0) <> coalesce(b.e, 0) OR coalesce(a.s, 0) <> coalesce(b.s, 0)"""
