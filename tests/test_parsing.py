"""Score log parsing: field rules, rejection reasons and 64-bit totals."""

from pyspark.sql import functions as F

from tallyflow.functions.timefn import minute_param_to_millis
from tallyflow.operators import events as ev

# Made-up log lines covering each parsing rule; "\t" is a tab.
EDGE_LINES = [
    ("ann,red,5,1000", ("ann", "red", 5, 1000)),
    (" ann\t, red , +7 , 2000 ,x,y", ("ann", "red", 7, 2000)),
    (",,3,3000", ("", "", 3, 3000)),
    ("bob,blue,-2,4000", ("bob", "blue", -2, 4000)),
    ("", "missing_field"),
    ("bob,blue,4", "missing_field"),
    ("bob,blue,4,", "missing_field"),
    ("a,b,x", "bad_score"),
    ("user,team,score,ts", "bad_score"),
    ("bob,blue,1.5,5000", "bad_score"),
    ("bob,blue,2147483648,6000", "bad_score"),
    ('"b,ob",blue,1,7000', "bad_score"),
    ("bob,blue,1,noon", "bad_timestamp"),
    ("bob,blue,1,9223372036854775808", "bad_timestamp"),
    ("bob,blue,١٢,1", "bad_score"),
    ("bob,blue,007,0012\r", ("bob", "blue", 7, 12)),
    ("bob,blue,4, 12", "bad_timestamp"),
    (",,,", "missing_field"),
]


def _lines(spark, rows):
    return spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], "line_no long, line string")


def test_parse_rules_and_reasons(spark):
    out = {r["line_no"]: r for r in ev.with_parse(_lines(spark, EDGE_LINES)).collect()}
    for i, (_, expect) in enumerate(EDGE_LINES):
        row = out[i]
        if isinstance(expect, str):
            assert row["reason"] == expect, (i, row)
        else:
            assert row["reason"] is None, (i, row)
            assert (row["user"], row["team"], row["score"], row["ts_ms"]) == expect, (i, row)


def test_parsed_plus_rejected_equals_input(spark):
    df = _lines(spark, EDGE_LINES)
    assert ev.parse_events(df).count() + ev.rejected_lines(df).count() == len(EDGE_LINES)


def test_log_totals_by_user_and_team(spark):
    # Made-up log lines; extra fields after the time are ignored.
    sample = ["ada,north,7,1000,x", "bo,south,-2,2000", "ada,north,5,3000,x,y", "cy,north,1,4000", "bo,south,2,1"]
    events = ev.parse_events(spark.createDataFrame([(s,) for s in sample], "line string"))
    users = {r["user"]: r["total_score"] for r in ev.sum_scores(events, "user").collect()}
    assert users == {"ada": 12, "bo": 0, "cy": 1}
    teams = {r["team"]: r["total_score"] for r in ev.sum_scores(events, "team").collect()}
    assert teams == {"north": 13, "south": 0}


def test_totals_do_not_wrap(spark):
    lines = spark.createDataFrame([("a,t,2147483647,1",), ("a,t,1,2",)], "line string")
    row = ev.sum_scores(ev.parse_events(lines), "user").collect()[0]
    assert row["total_score"] == 2147483648


def test_unknown_key_field_is_an_error(spark):
    events = ev.parse_events(spark.createDataFrame([("a,t,1,2",)], "line string"))
    for bad in ("score", "User", "ts_ms"):
        try:
            ev.key_by_field(events, bad)
        except ValueError:
            continue
        raise AssertionError(f"{bad} accepted")
    assert ev.key_by_field(events, "team").columns == ["key", "score"]


def test_time_bounds_are_exclusive_and_overflow_safe(spark):
    lo, hi = minute_param_to_millis("1970-01-01-00-00"), minute_param_to_millis("2100-01-01-00-00")
    assert (lo, hi) == (0, 4102444800000)
    rows = [(1, 0), (2, 1), (4, 3599999), (8, 3600000), (16, 4102444799999), (32, 4102444800000),
            (64, -1), (128, 9223372036854775807)]
    lines = spark.createDataFrame([(f"u,t,{s},{ts}",) for s, ts in rows], "line string")
    kept = ev.with_event_time(ev.in_time_range(ev.parse_events(lines), lo, hi))
    from tallyflow.operators.windows import windowed_sum
    totals = sorted(r["total_score"] for r in windowed_sum(kept, "team", 60).collect())
    assert totals == [6, 8, 16]
    starts = sorted(r["window_start"].timestamp() * 1000 for r in windowed_sum(kept, "team", 60).collect())
    assert starts == [0, 3600000, 4102441200000]


def test_bad_time_bound_is_rejected():
    try:
        minute_param_to_millis("2026-03-01 13:00")
    except ValueError:
        return
    raise AssertionError("malformed bound accepted")


def test_parse_runs_split_once(spark):
    plan = ev.parse_events(spark.createDataFrame([("a,t,1,2",)], "line string")) \
        .where(F.col("score") > 0)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_retry_copies_are_grouped(spark, tmp_path):
    from tallyflow.plans import scores as S
    # Made-up log files: b is a copy of a with its rows in another order, c differs by one line.
    rows = [("a.csv", 1, "x,t,1,5"), ("a.csv", 2, "y,t,2,6"),
            ("b-retry.csv", 2, "y,t,2,6"), ("b-retry.csv", 1, "x,t,1,5"),
            ("c.csv", 1, "x,t,1,5"), ("c.csv", 2, "y,t,2,7")]
    spark.createDataFrame(rows, "source_file string, line_no long, line string") \
        .write.parquet(str(tmp_path / "score_log_lines.parquet"))
    got = S.retry_copy_report(spark, str(tmp_path)).collect()
    assert sorted(r["source_file"] for r in got) == ["a.csv", "b-retry.csv"]
    assert {r["files_in_group"] for r in got} == {2} and len({r["copy_group"] for r in got}) == 1
