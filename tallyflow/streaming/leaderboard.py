"""The streaming leaderboard: team totals per event-time window with bounded lateness, and
all-time user totals, published to result tables.

Each job is a long-running query; ``available_now=True`` processes what has arrived and
stops, and a later start on the same checkpoint resumes where it stopped without losing
or repeating rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.functions.timefn import (DEFAULT_START, DEFAULT_STOP, MINUTE_MS, minute_param_to_millis,
                                        window_start_millis)
from tallyflow.operators import events as ev, messages as msg
from tallyflow.streaming import operators as sops, sinks
from tallyflow.streaming.sources import message_stream


@dataclass
class LeaderboardOptions:
    """Options of the leaderboard jobs.

    ``topic`` is where messages arrive (a folder of Parquet message files here; with a
    broker connector, its topic); ``dataset`` is the catalog database holding the result
    tables and must already exist. Table names start with ``table_prefix``. Events count
    strictly between ``start`` and ``stop`` (``yyyy-MM-dd-HH-mm``, UTC).
    """
    topic: str | None = None
    dataset: str | None = None
    table_prefix: str = "leaderboard"
    team_window_minutes: int = 60
    allowed_lateness_minutes: int = 120
    team_update_minutes: int = 5
    user_update_minutes: int = 10
    topic_glob: str | None = None
    start: str = DEFAULT_START
    stop: str = DEFAULT_STOP

    def validate(self, spark: SparkSession) -> None:
        if not self.topic:
            raise ValueError("the topic option is required")
        if not self.dataset:
            raise ValueError("the dataset option is required")
        if not spark.catalog.databaseExists(self.dataset):
            raise ValueError(f"dataset {self.dataset!r} does not exist")
        if not minute_param_to_millis(self.start) < minute_param_to_millis(self.stop):
            raise ValueError(f"start {self.start!r} is not before stop {self.stop!r}")

    def team_table(self) -> str:
        return f"{self.dataset}.{self.table_prefix}_team"

    def user_table(self) -> str:
        return f"{self.dataset}.{self.table_prefix}_user"


def _messages(spark: SparkSession, opts: LeaderboardOptions, messages: DataFrame | None) -> DataFrame:
    return messages if messages is not None else message_stream(spark, opts.topic, opts.topic_glob)


def _in_bounds(events: DataFrame, opts: LeaderboardOptions) -> DataFrame:
    """Events between the start and the stop option, with ``event_time``. Others go before a
    watermark is set, so they cannot close windows."""
    return ev.with_event_time(ev.in_time_range(events, minute_param_to_millis(opts.start),
                                               minute_param_to_millis(opts.stop)))


def start_team_leaderboard(spark: SparkSession, opts: LeaderboardOptions, state_dir: str,
                           table_dir: str, available_now: bool = False,
                           messages: DataFrame | None = None) -> StreamingQuery:
    """Write each closed (team, window) total once to the team table.

    Rows later than the allowed lateness behind the largest event time seen are dropped;
    a window is written when the watermark passes its end.
    """
    opts.validate(spark)
    keep = ("message_id", "publish_time")
    events = _in_bounds(msg.parse_messages(_messages(spark, opts, messages), keep=keep), opts)
    closed = sops.closed_team_windows(events, opts.team_window_minutes, opts.allowed_lateness_minutes)
    trigger = None if available_now else f"{opts.team_update_minutes} minutes"
    return sinks.start_to_table(closed, opts.team_table(), f"{table_dir}/team", f"{state_dir}/team",
                                trigger, name=f"{opts.table_prefix}_team")


def start_user_leaderboard(spark: SparkSession, opts: LeaderboardOptions, state_dir: str,
                           table_dir: str, available_now: bool = False,
                           messages: DataFrame | None = None) -> StreamingQuery:
    """Publish revised all-time user totals to the user table on every trigger."""
    opts.validate(spark)
    events = _in_bounds(sops.message_events(_messages(spark, opts, messages)), opts)
    revs = sops.user_revisions(events)
    trigger = None if available_now else f"{opts.user_update_minutes} minutes"
    return sinks.start_to_table(revs, opts.user_table(), f"{table_dir}/user", f"{state_dir}/user",
                                trigger, name=f"{opts.table_prefix}_user")


def start_tournament(spark: SparkSession, opts: LeaderboardOptions, state_dir: str, table_dir: str,
                     available_now: bool = False, messages: DataFrame | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the team and the user board of a tournament and return their running queries.

    Both publish provisional totals, each on its own cadence and to its own table, and correct them
    with later revisions. Team totals leave out messages published once the allowed lateness has
    passed since their window's end. That depends on the message alone, so batches don't matter.
    """
    opts.validate(spark)
    events = _in_bounds(sops.message_events(_messages(spark, opts, messages)), opts)
    width = opts.team_window_minutes * MINUTE_MS
    closes = window_start_millis(F.col("ts_ms"), width) + width + opts.allowed_lateness_minutes * MINUTE_MS
    in_time = events.where(F.unix_micros("publish_time") < closes * 1000)
    boards = (("team", sops.team_window_revisions(in_time, opts.team_window_minutes), opts.team_table(), opts.team_update_minutes),
              ("user", sops.user_revisions(events), opts.user_table(), opts.user_update_minutes))
    team, user = [sinks.start_to_table(revisions, table, f"{table_dir}/{board}", f"{state_dir}/{board}",
                                       None if available_now else f"{minutes} minutes", name=f"{opts.table_prefix}_{board}")
                  for board, revisions, table, minutes in boards]
    return team, user


def tournament_standings(spark: SparkSession, opts: LeaderboardOptions) -> DataFrame:
    """Current totals of both boards: ``board, window_start, name, total_score``.

    A user's window is the whole tournament.
    """
    team = sinks.latest_of(spark.table(opts.team_table()), ["window_start", "team"], ["total_score"])
    start = F.timestamp_millis(F.lit(minute_param_to_millis(opts.start)))
    return team.select(F.lit("team").alias("board"), "window_start", F.col("team").alias("name"), "total_score").unionByName(
        current_user_totals(spark, opts).select(F.lit("user").alias("board"), start.alias("window_start"),
                                                F.col("user").alias("name"), "total_score"))


def start_periodic_revisions(messages: DataFrame, folder: str, state_dir: str, team_every: str = "5 minutes",
                             user_every: str = "10 minutes") -> tuple[StreamingQuery, StreamingQuery]:
    """Start both boards on their own cadence and return their running queries.

    On every trigger the changed totals are appended below ``folder`` as revisions: hourly team
    totals to ``team``, all-time user totals to ``user``. A total is provisional until the next
    revision of its key; readers take the latest one.
    """
    events = sops.timed_message_events(messages)
    team = sinks.start_to_folder(sops.team_window_revisions(events), f"{folder}/team", f"{state_dir}/team", team_every)
    user = sinks.start_to_folder(sops.user_revisions(events), f"{folder}/user", f"{state_dir}/user", user_every)
    return team, user


def current_user_totals(spark: SparkSession, opts: LeaderboardOptions) -> DataFrame:
    """The user table as readers must see it: the latest revision per user."""
    return sinks.latest_of(spark.table(opts.user_table()), ["user"], ["total_score", "events"])
