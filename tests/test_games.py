"""Game jobs on small logs worked by hand."""

import os

from tallyflow.plans import games, messages, scores
from tallyflow.sources.tables import new_work_dir

MINUTE, HOUR = 60_000, 3_600_000


def _tables(spark, log=(), sent=()):
    """A folder with a made-up log of (file, line_no, line) and messages of (id, publish minute, payload)."""
    root = new_work_dir(spark, "t-games")
    spark.createDataFrame(list(log), "source_file string, line_no long, line string").write.parquet(
        os.path.join(root, "score_log_lines.parquet"))
    rows = spark.createDataFrame(list(sent), "message_id string, minute long, data string")
    rows.selectExpr("message_id", "timestamp_seconds(60 * minute) AS publish_time", "data",
                    "named_struct('timestamp_ms', string(null), 'origin', string(null)) AS attributes").write.parquet(
        os.path.join(root, "score_messages.parquet"))
    return root


def test_suspicious_users_are_left_out(spark):
    # Positive totals 10, 10, 10, 90 have mean 30: cy, who plays for two teams, is above 75.
    # In the next hour cy has exactly 2.5 times the mean.
    rows = [("ann", "red", 10), ("bo", "red", 10), ("di", "blue", 10), ("ed", "blue", -50), ("cy", "red", 60), ("cy", "blue", 30)]
    tied = [("ann", "red", 1), ("bo", "red", 1), ("di", "red", 1), ("cy", "red", 5)]
    log = [("f", i, f"{u},{t},{s},{1 + h * HOUR}") for i, (u, t, s, h) in enumerate([(*r, 0) for r in rows] + [(*r, 1) for r in tied])]
    root = _tables(spark, log)
    got = {(r["window_start"].timestamp() // 3600, r["team"]): tuple(r)[2:]
           for r in games.fair_team_score_job(spark, root, output=root + "/out").collect()}
    assert got == {(0, "red"): (20, 60, 1), (0, "blue"): (-40, 30, 1), (1, "red"): (8, 0, 0)}
    assert {(r["user"], r["user_total"]) for r in spark.read.parquet(root + "/out/suspicious").collect()} == {("cy", 90)}
    assert {r["excluded_users"] for r in games.fair_team_score_job(spark, root, times="3").collect()} == {0}


def test_a_session_ends_after_the_gap(spark):
    # 29 minutes apart is one session, 30 minutes is the next; a redelivered message counts once.
    sent = [(str(i), 0, f"ann,red,1,{m * MINUTE}") for i, m in enumerate((1, 30, 59, 89, 1500))] + [("0", 0, f"ann,red,1,{MINUTE}")]
    root = _tables(spark, sent=sent)
    got = [(r["session_start"].timestamp() / 60, r["session_end"].timestamp() / 60, r["events"], r["total_score"])
           for r in games.user_session_job(spark, root, output=root + "/out").orderBy("session_start").collect()]
    assert got == [(1, 59, 3, 3), (89, 89, 1, 1), (1500, 1500, 1, 1)]
    days = {r["day"].day: (r["sessions"], r["mean_seconds"]) for r in spark.read.parquet(root + "/out/days").collect()}
    assert days == {1: (2, 29 * 60), 2: (1, 0)}


def test_reconciliation_counts_an_upload_once(spark):
    log = [(f, i, line) for f in ("a", "a-retry") for i, line in enumerate(("ann,red,1,5", f"bo,blue,2,{HOUR}"))]
    root = _tables(spark, log, [("1", 0, "ann,red,1,5"), ("2", 0, f"bo,blue,3,{HOUR}"), ("2", 0, f"bo,blue,3,{HOUR}"), ("3", 0, "cy,red,0,-5")])
    got = [tuple(r)[1:] for r in games.score_reconciliation_job(spark, root, root + "/out").collect()]
    assert got == [("blue", 1, 1, 2, 3)]
    assert tuple(spark.read.parquet(root + "/out/summary").first()) == (1, 1)


def test_ties_in_the_user_leaderboard(spark):
    root = _tables(spark, [("f", i, f"{u},red,{s},5") for i, (u, s) in enumerate((("b", 2), ("a", 2), ("c", 3), ("d", 1)))])
    assert [(r["rank"], r["user"]) for r in scores.user_leaderboard_top_k(spark, root, k=3).collect()] == [(1, "c"), (2, "a"), (3, "b")]


def test_ties_in_team_ranks(spark):
    root = _tables(spark, [("f", i, f"u,{t},{s},5") for i, (t, s) in enumerate((("b", 2), ("a", 2), ("c", 3), ("d", 1)))])
    assert {r["team"]: r["rank"] for r in scores.team_rank_per_window(spark, root).collect()} == {"c": 1, "a": 2, "b": 2, "d": 4}


def test_late_messages_by_hand(spark):
    # In publish order; minute 181 moves the watermark to minute 61, which closes hour 0 but not hour 1.
    sent = [("1", 1, f"a,red,1,{10 * MINUTE}"), ("2", 2, f"a,red,1,{181 * MINUTE}"), ("3", 3, f"a,red,1,{59 * MINUTE}"),
            ("3", 3, f"a,red,1,{59 * MINUTE}"), ("4", 4, f"a,red,1,{60 * MINUTE}")]
    root = _tables(spark, sent=sent)
    assert [(r["message_id"], r["watermark_ms"]) for r in messages.late_message_report(spark, root).collect()] == [("3", 61 * MINUTE)]


def test_arrival_delays_by_hand(spark):
    root = _tables(spark, sent=[("1", 121, f"a,red,1,{MINUTE}"), ("2", 122, f"a,red,1,{MINUTE}"), ("3", 59, f"a,red,1,{60 * MINUTE}")])
    got = {r["publish_hour"].timestamp() // 3600: tuple(r)[1:] for r in messages.arrival_delay_by_hour(spark, root).collect()}
    assert got == {2: (2, 1, 121 * MINUTE), 0: (1, 0, -MINUTE)}
