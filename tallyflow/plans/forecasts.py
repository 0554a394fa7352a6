"""Forecasts about users, learned from the score log and measured against what happened."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.timefn import minute_param_to_millis
from tallyflow.plans.scores import timed_events
from tallyflow.sources.tables import new_work_dir

DAY_MS = 86_400_000
#: Activity is summed over the last so many days.
SPANS = (1, 3, 7)
#: Successive days, all a horizon or more before the cut-off, whose known outcomes the forecast is learned from.
LESSONS = 4


def user_moments(events: DataFrame, cut_off_ms: int, horizon_days: int) -> DataFrame:
    """What was known of each user at the cut-off (``back`` = 0) and at moments some days ``back``, and whether they returned.

    A user is in a moment's rows if they had an event before it. Rows with ``back`` above 0 rest on events
    before the cut-off alone, their outcomes included. Events are combined by user and day first.
    """
    ago = F.floor((F.lit(cut_off_ms - 1) - F.col("ts_ms")) / DAY_MS)
    days = events.groupBy("user", ago.alias("ago")).agg(F.count(F.lit(1)).alias("events")).where(F.col("ago") >= -horizon_days)
    moments = F.array(F.lit(0), *[F.lit(horizon_days + i) for i in range(LESSONS)])
    age = F.col("age")
    known = age >= 0
    sums = [F.log1p(F.sum(F.when(known & (age < span), F.col("events")).otherwise(0))).alias(f"events_{span}") for span in SPANS]
    return (days.withColumn("back", F.explode(moments)).withColumn("age", F.col("ago") - F.col("back"))
            .where(age >= -horizon_days).groupBy("user", "back")
            .agg(F.bool_or(age < 0).alias("returned"), F.log1p(F.min(F.when(known, age))).alias("since_last"),
                 F.log1p(F.max(F.when(known, age))).alias("since_first"),
                 F.count_if(known & (age < SPANS[-1])).cast("double").alias("active_days"), *sums)
            .where(F.col("since_last").isNotNull()))


def return_forecast_job(spark: SparkSession, tables_dir: str, cut_off: str = "2026-03-11-00-00", horizon_days: int = 3,
                        output: str | None = None) -> DataFrame:
    """How likely each user seen before ``cut_off`` (a UTC minute) is to play again within ``horizon_days``, and whether they did.

    A logistic regression on recent activity learns from earlier moments whose outcome was known by the cut-off;
    without any, every probability is one half. Its mean squared error and that of the best constant
    go to ``<output>/quality``.
    """
    output = output or new_work_dir(spark, "return-forecast")
    moments = user_moments(timed_events(spark, tables_dir), minute_param_to_millis(cut_off), horizon_days)
    moments.write.parquet(f"{output}/moments")
    moments = spark.read.schema(moments.schema).parquet(f"{output}/moments")
    now, past = moments.where("back = 0"), moments.where("back > 0")
    if past.isEmpty():
        forecast = now.withColumn("return_probability", F.lit(0.5))
    else:
        features = VectorAssembler(inputCols=[c for c in moments.columns if c not in ("user", "back", "returned")], outputCol="features")
        lessons = features.transform(past).select("features", F.col("returned").cast("double").alias("label"))
        model = LogisticRegression(regParam=1e-3).fit(lessons)
        forecast = model.transform(features.transform(now)).withColumn("return_probability", vector_to_array("probability")[1])
    forecast.select("user", "return_probability", "returned").write.parquet(f"{output}/forecast")
    forecast = spark.read.schema("user STRING, return_probability DOUBLE, returned BOOLEAN").parquet(f"{output}/forecast")
    outcome = F.col("returned").cast("double")
    forecast.agg(F.count(F.lit(1)).alias("users"), F.avg((F.col("return_probability") - outcome) ** 2).alias("mean_squared_error"),
                 F.var_pop(outcome).alias("best_constant_error")).write.parquet(f"{output}/quality")
    return forecast
