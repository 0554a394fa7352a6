"""Job behaviour beyond their rows: metrics, checks and parameter validation."""

import pytest
from pyspark.sql import functions as F

from tallyflow.plans import jobs
from tallyflow.sources.tables import new_work_dir


@pytest.fixture()
def lines(spark):
    text = ["We can, we will.", "", "cannot William Can"]
    return spark.createDataFrame([("doc", i + 1, t) for i, t in enumerate(text)],
                                 "source_file string, line_no long, line string")


def test_word_count_job_reports_metrics(spark, lines):
    res = jobs.word_count_job(lines, new_work_dir(spark, "t-wc"))
    assert res.metrics["empty_lines"] == 1 and res.metrics["n_lines"] == 3
    assert sorted(r["line"] for r in res.rows.collect())[0] == "Can:1"


def test_filtered_job_checks_expectations(spark, lines):
    good = spark.createDataFrame([("can", 1), ("will", 1)], "word string, count long")
    res = jobs.filtered_word_count_job(lines, new_work_dir(spark, "t-f1"), "can|will", good)
    assert (res.metrics["matched"], res.metrics["unmatched"]) == (2, 5)
    bad = spark.createDataFrame([("can", 2)], "word string, count long")
    with pytest.raises(jobs.ExpectationMismatch):
        jobs.filtered_word_count_job(lines, new_work_dir(spark, "t-f2"), "can|will", bad)
    none = spark.createDataFrame([], "word string, count long")
    jobs.filtered_word_count_job(lines, new_work_dir(spark, "t-f3"), "can|will", none)


def test_windowed_job_rejects_empty_range(spark, lines):
    with pytest.raises(ValueError):
        jobs.windowed_word_count_job(lines, new_work_dir(spark, "t-w"), "2026-03-01T01:00:00+00:00",
                                     "2026-03-01T01:00:00+00:00")


def test_hourly_job_rejects_bad_bounds(spark):
    log = spark.createDataFrame([("a,t,1,5",)], "line string")
    with pytest.raises(ValueError):
        jobs.hourly_team_score_job(log, new_work_dir(spark, "t-h"), start="yesterday")


def test_window_labels_in_other_zone_and_session(spark):
    from tallyflow.operators.windows import label_windows
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    df = session.createDataFrame([(1772370000000,)], "ms long").select(
        F.timestamp_millis("ms").alias("window_start"), F.timestamp_millis("ms").alias("window_end"))
    utc = label_windows(df, "UTC").first()["window_start"]
    tokyo = label_windows(df, "Asia/Tokyo").first()["window_start"]
    assert (utc, tokyo) == ("2026-03-01 13:00:00.000", "2026-03-01 22:00:00.000")


def test_score_jobs_keep_rejected_lines(spark):
    # Made-up log: two valid lines, a header and a blank line.
    log = spark.createDataFrame([("f", 1, "user,team,score,ts"), ("f", 2, "a,t,5,3600001"),
                                 ("f", 3, ""), ("f", 4, "a,t,2,3600002")],
                                "source_file string, line_no long, line string")
    out = new_work_dir(spark, "t-user")
    res = jobs.user_score_job(log, out)
    assert res.metrics["rejected_lines"] == 2
    assert [tuple(r) for r in res.rows.collect()] == [("a", 7, "user: a, total_score: 7")]
    kept = spark.read.parquet(out + "_totals").where("kind = 'rejected'").select("line_no", "reason").collect()
    assert sorted(tuple(r) for r in kept) == [(1, "bad_score"), (3, "missing_field")]
    hourly = jobs.hourly_team_score_job(log, new_work_dir(spark, "t-hourly"))
    assert [tuple(r) for r in hourly.rows.collect()] == [
        ("t", "1970-01-01 01:00:00.000", 7, "team: t, total_score: 7, window_start: 1970-01-01 01:00:00.000")]


def test_windowed_job_times_do_not_depend_on_session_zone(spark, lines):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    moved = session.createDataFrame(lines.collect(), lines.schema)
    res = jobs.windowed_word_count_job(moved, new_work_dir(spark, "t-wz"))
    lo = 1772323200  # 2026-03-01 00:00 UTC
    for r in res.rows.select(F.unix_timestamp("window_start").alias("s")).collect():
        assert lo <= r["s"] < lo + 3600


def test_labels_are_utc_where_the_session_skips_an_hour(spark):
    from tallyflow.operators.windows import label_windows
    df = spark.sql("SELECT timestamp_millis(1772935200000 + id * 3600000) AS window_start, "
                   "timestamp_millis(1772938800000 + id * 3600000) AS window_end FROM range(24)")
    want = [r["window_start"] for r in label_windows(df).orderBy("window_start").collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r["window_start"] for r in label_windows(df).orderBy("window_start").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == want and len(set(got)) == 24 and got[0] == "2026-03-08 02:00:00.000"


def test_score_jobs_keep_unusual_names(spark):
    from tallyflow.plans import jobs
    from tallyflow.sources.tables import new_work_dir
    # Made-up names holding line separators.
    names = ["a\u0085b", "c\u2028d", "e\rf"]
    log = spark.createDataFrame([(f"{n},{n},5,3600001",) for n in names], "line string")
    users = jobs.user_score_job(log, new_work_dir(spark, "t-users")).rows
    assert sorted((r["user"], r["total_score"]) for r in users.collect()) == sorted((n, 5) for n in names)
    teams = jobs.hourly_team_score_job(log, new_work_dir(spark, "t-teams")).rows
    assert sorted((r["team"], r["total_score"]) for r in teams.collect()) == sorted((n, 5) for n in names)


def test_every_difference_is_reported(spark):
    import pytest
    from tallyflow.plans import jobs
    from tallyflow.sources.tables import new_work_dir
    log = spark.createDataFrame([("can will",)], "line string")
    expected = spark.createDataFrame([(f"w{i}", 1) for i in range(30)], "word string, count bigint")
    out = new_work_dir(spark, "t-differences")
    with pytest.raises(jobs.ExpectationMismatch, match="in 32 rows"):
        jobs.filtered_word_count_job(log, out, expected=expected)
    assert spark.read.parquet(out + "_differences").count() == 32
