"""Announcing, once each, when a team's all-time score passes another multiple of a step.

A stream stores every scored message once. Each announcing run then looks at what was stored since the
last one, and adds the milestones passed, the points gained and the files read in one commit. A run that
is stopped leaves nothing behind that counts, so no milestone is lost or announced twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.sources import versions
from tallyflow.streaming import operators as sops, sinks
from tallyflow.streaming.logfiles import CLOCK_SKEW_MS

SCORES = "message_id STRING, publish_time TIMESTAMP, team STRING, score BIGINT"
FILES = "file STRING, stored_ms BIGINT"
GAINS = "team STRING, gained BIGINT"
MILESTONES = "team STRING, milestone BIGINT, total_score BIGINT, reached_at TIMESTAMP"


def start_score_intake(messages: DataFrame, folder: str, state_dir: str, trigger: str | None = None) -> StreamingQuery:
    """Store the team scores of a message stream in ``folder``, each message once."""
    scores = sops.timed_message_events(messages).select("message_id", "publish_time", "team", F.col("score").cast("bigint").alias("score"))
    return sinks.start_to_folder(scores, folder, state_dir, trigger)


def _new_scores(spark: SparkSession, folder: str, known: DataFrame) -> DataFrame:
    stored = spark.read.schema(SCORES).parquet(folder).select(
        "*", F.col("_metadata.file_name").alias("file"), F.unix_millis("_metadata.file_modification_time").alias("stored_ms"))
    newest = known.agg(F.max("stored_ms")).first()[0]
    if newest is None:
        return stored
    recent = F.col("stored_ms") >= newest - CLOCK_SKEW_MS
    return stored.where(recent).join(known.where(recent).select("file"), "file", "left_anti")


def passed_milestones(scores: DataFrame, before: DataFrame, step: int) -> DataFrame:
    """``team, milestone, total_score, reached_at`` of the messages that lift a team above all its earlier milestones.

    ``before`` holds ``team, held, announced``: total and highest milestone ahead of ``scores``. Messages
    count in the order of publish time and id. Sums per second, combined before the shuffle, show in which
    seconds a team can have passed a milestone; only the messages of those are put in order.
    """
    def milestone(total: Column) -> Column:
        return total - F.pmod(total, F.lit(step).cast("bigint"))

    timed = scores.withColumn("second", F.unix_seconds("publish_time"))
    seconds = Window.partitionBy("team").orderBy("second")
    earlier = Window.unboundedPreceding, -1
    start = F.coalesce("held", F.lit(0)) + F.coalesce(F.sum("gained").over(seconds.rowsBetween(*earlier)), F.lit(0))
    open_seconds = (timed.groupBy("team", "second").agg(F.sum("score").alias("gained"), F.sum(F.greatest("score", F.lit(0))).alias("most"))
                    .join(before, "team", "left").withColumn("start", start)
                    .withColumn("reached", F.greatest(F.coalesce("announced", F.lit(0)), milestone(F.max("start").over(seconds))))
                    .where(milestone(F.col("start") + F.col("most")) > F.col("reached")).select("team", "second", "start", "reached"))
    inside = Window.partitionBy("team", "second").orderBy("publish_time", "message_id")
    running = F.col("start") + F.sum("score").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    higher = (timed.join(open_seconds, ["team", "second"]).withColumn("total_score", running)
              .withColumn("milestone", milestone(F.col("total_score")))
              .withColumn("reached", F.greatest("reached", F.max("milestone").over(inside.rowsBetween(*earlier))))
              .where("milestone > reached"))
    # A team may pass a milestone in one second, fall below it and pass it in another one.
    overall = Window.partitionBy("team").orderBy("publish_time", "message_id").rowsBetween(*earlier)
    return (higher.withColumn("reached", F.coalesce(F.max("milestone").over(overall), F.lit(0))).where("milestone > reached")
            .select("team", "milestone", "total_score", F.col("publish_time").alias("reached_at")))


def announce_milestones(spark: SparkSession, folder: str, root: str, step: int = 5000) -> DataFrame:
    """Add the milestones passed since the last run to the table below ``root``; returns the whole table.

    ``folder`` is where ``start_score_intake`` stores scores. Messages that arrive after later ones were
    counted are added at the end of what is there.
    """
    new = _new_scores(spark, folder, versions.read_rows(spark, root, "files", FILES))
    if not new.isEmpty():
        held = versions.read_rows(spark, root, "gains", GAINS).groupBy("team").agg(F.sum("gained").alias("held"))
        announced = versions.read_rows(spark, root, "milestones", MILESTONES).groupBy("team").agg(F.max("milestone").alias("announced"))
        change = versions.next_change(spark, root)
        versions.add_rows(passed_milestones(new.select("message_id", "publish_time", "team", "score"), held.join(announced, "team", "left"), step),
                          root, "milestones", change)
        versions.add_rows(new.groupBy("team").agg(F.sum("score").alias("gained")), root, "gains", change)
        versions.add_rows(new.select("file", "stored_ms").distinct(), root, "files", change)
        versions.commit(spark, root, change)
    return versions.read_rows(spark, root, "milestones", MILESTONES)
