"""Reports over the score log and the corpus: standings, retention, feed gaps, phrases, keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.functions.text import words
from tallyflow.functions.timefn import HOUR_MS
from tallyflow.plans.corpus import WORDS_SQL, corpus, count_words, word_counts_per_source
from tallyflow.plans.scores import PARSED_LOG_SQL, timed_events
from tallyflow.sources.tables import new_work_dir


def _day(ts_ms: str = "ts_ms"):
    """UTC date of epoch milliseconds."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col(ts_ms) / (24 * HOUR_MS)).cast("int"))


def team_standings_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each team's total, rank and previous rank after every day that has events.

    A team is listed from its first day on, also on days it does not play.
    """
    daily = (timed_events(spark, tables_dir).groupBy(_day().alias("day"), "team")
             .agg(F.sum(F.col("score").cast("bigint")).alias("gained")))
    first = daily.groupBy("team").agg(F.min("day").alias("first_day"))
    # At most one row for each day of the accepted time range: small, whatever the log's size.
    days = F.broadcast(daily.select("day").distinct())
    listed = first.join(days, F.col("day") >= F.col("first_day")).select("day", "team")
    so_far = Window.partitionBy("team").orderBy("day")
    return (listed.join(daily, ["day", "team"], "left")
            .withColumn("total_score", F.sum(F.coalesce("gained", F.lit(0))).over(so_far))
            .withColumn("rank", F.rank().over(Window.partitionBy("day").orderBy(F.desc("total_score"))))
            .select("day", "team", "total_score", "rank", F.lag("rank").over(so_far).alias("previous_rank")))


def daily_user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users seen again a number of days after their first day, with the size of that day's cohort."""
    seen = timed_events(spark, tables_dir).select("user", _day().alias("day")).distinct()
    later = seen.withColumn("first_day", F.min("day").over(Window.partitionBy("user")))
    counts = (later.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later"))
              .agg(F.count(F.lit(1)).alias("users")))
    cohort = F.first("users").over(Window.partitionBy("first_day").orderBy("days_later"))
    return counts.withColumn("cohort_users", cohort)


def feed_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of whole hours without an event of a team, between two hours that have one."""
    hour = F.floor(F.col("ts_ms") / HOUR_MS)
    hours = timed_events(spark, tables_dir).select("team", hour.alias("hour")).distinct()
    return (hours.withColumn("next", F.lead("hour").over(Window.partitionBy("team").orderBy("hour")))
            .where("next > hour + 1")
            .select("team", F.timestamp_millis((F.col("hour") + 1) * HOUR_MS).alias("gap_start"),
                    F.timestamp_millis(F.col("next") * HOUR_MS).alias("gap_end"),
                    (F.col("next") - F.col("hour") - 1).alias("hours")))


def word_pair_association(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successive words of a line with their count and lift: how much more often than by chance."""
    row = corpus(spark, tables_dir).select(words("line").alias("w")).where(F.size("w") > 1)
    pair = F.explode(F.arrays_zip(F.slice("w", 1, F.size("w") - 1).alias("a"), F.slice("w", 2, F.size("w") - 1).alias("b")))
    pairs = (row.select(pair.alias("p")).groupBy(F.col("p.a").alias("first_word"), F.col("p.b").alias("second_word"))
             .agg(F.count(F.lit(1)).alias("count")))
    firsts = pairs.groupBy("first_word").agg(F.sum("count").alias("_first"))
    seconds = pairs.groupBy("second_word").agg(F.sum("count").alias("_second"))
    total = F.broadcast(pairs.agg(F.sum("count").cast("double").alias("_total")))  # one row
    return (pairs.join(firsts, "first_word").join(seconds, "second_word").join(total)
            .select("first_word", "second_word", "count",
                    (F.col("count") * F.col("_total") / (F.col("_first").cast("double") * F.col("_second"))).alias("lift")))


def keyword_index_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Weight of every word in every document, high where it is frequent there and rare elsewhere.

    The index is written sorted by word, so that a lookup by word reads few files.
    """
    output = output or new_work_dir(spark, "keyword-index")
    counts = word_counts_per_source(spark, tables_dir)
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("documents"))
    sizes = counts.groupBy("source_file").agg(F.sum("count").alias("_words"))
    total = F.broadcast(sizes.agg(F.count(F.lit(1)).alias("_documents")))  # one row
    weight = F.col("count") / F.col("_words") * F.log(F.col("_documents") / F.col("documents"))
    (counts.join(spread, "word").join(sizes, "source_file").join(total)
     .select("source_file", "word", "count", "documents", weight.alias("weight"))
     .repartitionByRange("word", "source_file").sortWithinPartitions("word", "source_file").write.parquet(output))
    return spark.read.parquet(output)


def autocomplete_job(spark: SparkSession, tables_dir: str, k: int = 10, output: str | None = None) -> DataFrame:
    """The ``k`` most frequent words for every beginning a reader may have typed, the whole word included.

    Ties go to the lower word in code-point order. The table is written sorted by prefix, so that a
    lookup reads few files. Every task keeps only its own ``k`` best words of a prefix for the shuffle.
    """
    output = output or new_work_dir(spark, "completions")
    typed = count_words(spark, tables_dir).select("word", "count", F.explode(F.sequence(F.lit(1), F.char_length("word"))).alias("n"))
    best = Window.partitionBy("prefix").orderBy(F.desc("count"), "word")
    (typed.select(F.col("word").substr(F.lit(1), F.col("n")).alias("prefix"), "word", "count")
     .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("prefix", "rank", "word", "count")
     .repartitionByRange("prefix", "rank").sortWithinPartitions("prefix", "rank").write.parquet(output))
    return spark.read.parquet(output)


# --- independent statements of the results, in DuckDB SQL -------------------------------

STANDINGS_SQL = PARSED_LOG_SQL + """,
daily AS (SELECT CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, team, sum(score) AS gained FROM timed GROUP BY ALL),
listed AS (SELECT d.day, f.team FROM (SELECT DISTINCT day FROM daily) d
           JOIN (SELECT team, min(day) AS first_day FROM daily GROUP BY team) f ON d.day >= f.first_day),
totals AS (SELECT day, team, (SELECT CAST(sum(gained) AS BIGINT) FROM daily x WHERE x.team = l.team AND x.day <= l.day) AS total_score
           FROM listed l),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY day ORDER BY total_score DESC) AS INTEGER) AS rank FROM totals)
SELECT *, lag(rank) OVER (PARTITION BY team ORDER BY day) AS previous_rank FROM ranked"""

RETENTION_SQL = PARSED_LOG_SQL + """,
seen AS (SELECT DISTINCT "user", ts_ms // 86400000 AS d FROM timed),
firsts AS (SELECT "user", min(d) AS f FROM seen GROUP BY 1),
cohorts AS (SELECT f, count(*) AS cohort_users FROM firsts GROUP BY 1)
SELECT DATE '1970-01-01' + CAST(f AS INTEGER) AS first_day, CAST(d - f AS INTEGER) AS days_later, count(*) AS users, cohort_users
FROM seen JOIN firsts USING ("user") JOIN cohorts USING (f) GROUP BY f, d, cohort_users"""

FEED_GAPS_SQL = PARSED_LOG_SQL + """,
hours AS (SELECT team, ws_ms, lead(ws_ms) OVER (PARTITION BY team ORDER BY ws_ms) AS n FROM (SELECT DISTINCT team, ws_ms FROM timed))
SELECT team, make_timestamp((ws_ms + 3600000) * 1000) AS gap_start, make_timestamp(n * 1000) AS gap_end,
       (n - ws_ms) // 3600000 - 1 AS hours
FROM hours WHERE n > ws_ms + 3600000"""

WORD_PAIRS_SQL = WORDS_SQL + """,
pairs AS (SELECT unnest(w[:-2]) AS first_word, unnest(w[2:]) AS second_word FROM lines WHERE len(w) > 1),
counted AS (SELECT first_word, second_word, count(*) AS count FROM pairs GROUP BY ALL)
SELECT *, CAST(count AS DOUBLE) * (SELECT count(*) FROM pairs)
          / (CAST(sum(count) OVER (PARTITION BY first_word) AS DOUBLE) * sum(count) OVER (PARTITION BY second_word)) AS lift
FROM counted"""

KEYWORDS_SQL = WORDS_SQL + """,
per_file AS (SELECT source_file, word, count(*) AS count FROM occ GROUP BY ALL)
SELECT source_file, word, count, count(*) OVER (PARTITION BY word) AS documents,
       count / sum(count) OVER (PARTITION BY source_file)
       * ln((SELECT count(DISTINCT source_file) FROM per_file) / count(*) OVER (PARTITION BY word)) AS weight
FROM per_file"""

COMPLETIONS_SQL = WORDS_SQL + """,
typed AS (SELECT substring(word, 1, n) AS prefix, word, count
          FROM (SELECT *, unnest(range(1, len(word) + 1)) AS n FROM counts)),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY prefix ORDER BY count DESC, word) AS INTEGER) AS rank FROM typed)
SELECT prefix, rank, word, count FROM ranked WHERE rank <= 10"""
