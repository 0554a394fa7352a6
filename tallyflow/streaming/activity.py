"""A daily report of active users that is kept current while log files arrive."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.sources import versions
from tallyflow.sources.tables import new_work_dir
from tallyflow.streaming import logfiles

SPANS = (1, 7, 28)
SEEN = "day DATE, user STRING"
REPORT = "month DATE, day DATE, users_1_day BIGINT, users_7_days BIGINT, users_28_days BIGINT"


def _active_users(seen: DataFrame) -> DataFrame:
    """For each day in ``day, user``, each pair once: distinct users in every span of days that ends with it.

    A user is active for a span from each day of play on, or until the next one takes over. So one
    row tells when they begin and cease to count, and sums over the days give the figures.
    """
    names = [f"users_{span}_day{'s' * (span > 1)}" for span in SPANS]
    following = F.lead("day").over(Window.partitionBy("user").orderBy("day"))
    ends = [F.least(F.date_add("day", span), "next").alias(name) for span, name in zip(SPANS, names)]
    stays = seen.withColumn("next", following).groupBy("day", *ends).agg(F.count(F.lit(1)).alias("n"))
    begun = stays.select("day", *[F.col("n").alias(name) for name in names], F.lit(True).alias("played"))
    ceased = [stays.select(F.col(name).alias("day"), *[(-F.col("n") if other == name else F.lit(0)).alias(other) for other in names],
                           F.lit(False).alias("played")) for name in names]
    changes = reduce(DataFrame.unionByName, ceased, begun).groupBy("day").agg(*[F.sum(name).alias(name) for name in names], F.max("played").alias("played"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # over one row a day
    return changes.select("day", "played", *[F.sum(name).over(so_far).alias(name) for name in names]).where("played").drop("played")


def update_active_users(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Bring the report below ``root`` up to date with the log lines stored in ``folder``; returns it.

    One row for each UTC day with events: distinct users of that day and of the 7 and 28 days that end
    with it. Only newly stored files and newly loaded events are read. The users of each day are kept in a
    table, so late events cost a new count of the days they bear on and nothing else.
    """
    logfiles.load_uploads(spark, folder, f"{root}/log")
    # The loads that the report holds are noted last, so those that an interrupted run left out are found here, too.
    loaded, reported = (versions.last_change(spark, f"{root}/{name}") for name in ("log", "reported"))
    if loaded != reported:
        _add_loads(spark, root, versions.read_rows(spark, f"{root}/log", "events", logfiles.EVENTS, after=reported))
        versions.commit(spark, f"{root}/reported", loaded)
    return versions.read_latest(spark, f"{root}/report", "days", REPORT, "month").drop("month")


def _add_loads(spark: SparkSession, root: str, events: DataFrame) -> None:
    """Count newly loaded events in the report and in the table of each day's users."""
    seen = versions.read_latest(spark, f"{root}/users", "seen", SEEN, "day")
    path = new_work_dir(spark, "new-users")
    (events.select(F.col("event_day").alias("day"), "user").distinct()
     .join(seen.select("day", "user"), ["day", "user"], "left_anti").write.parquet(path))
    new = spark.read.schema(SEEN).parquet(path)
    days = [r[0] for r in new.select("day").distinct().collect()]
    if days:
        # With the days named in the filters, Spark opens only their folders.
        touched = {day + timedelta(n) for day in days for n in range(SPANS[-1])}
        near = touched | {day - timedelta(n) for day in days for n in range(SPANS[-1])}
        held = seen.unionByName(new)
        report = _active_users(held.where(F.col("day").isin(near))).where(F.col("day").isin(touched))
        versions.merge_rows(report.withColumn("month", F.trunc("day", "month")), f"{root}/report", "days", ["day"],
                            [f"users_{span}_day{'s' * (span > 1)}" for span in SPANS], "month")
        # The users come last: until they are stored, a run that was stopped is repeated.
        change = versions.next_change(spark, f"{root}/users")
        versions.add_rows(held.where(F.col("day").isin(days)), f"{root}/users", "seen", change, "day")
        versions.commit(spark, f"{root}/users", change, [str(d) for d in days])
