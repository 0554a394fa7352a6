"""Streaming: lateness, closed windows, revisions, dedup across restarts and file streams."""

import os

import pandas as pd
from pyspark.sql import functions as F

from tallyflow.plans import streams
from tallyflow.sources.tables import CORPUS_LINES, new_work_dir
from tallyflow.streaming import operators as sops, sinks
from tallyflow.streaming.sources import message_stream

MIN = 60_000


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _messages(folder, batches):
    """Write one Parquet file per batch of (id, user, team, score, event minute) messages."""
    os.makedirs(_local(folder), exist_ok=True)
    for i, rows in enumerate(batches):
        pdf = pd.DataFrame({
            "message_id": [r[0] for r in rows],
            "publish_time": pd.to_datetime([1_700_000_000_000 + i * 1000] * len(rows), unit="ms", utc=True),
            "data": [f"{u},{t},{s},{m * MIN}" for _, u, t, s, m in rows],
            "attributes": [{"timestamp_ms": str(m * MIN), "origin": "client/web"} for *_, m in rows],
        })
        path = os.path.join(_local(folder), f"b{i:03d}.parquet")
        pdf.to_parquet(path, coerce_timestamps="us")
        os.utime(path, (1000 + i, 1000 + i))


# Made-up late-data scenario: window 60 minutes, lateness 120 minutes, one file per batch.
LATE_BATCHES = [[("1", "ann", "red", 1, 10)], [("2", "bob", "blue", 2, 150)],
                [("3", "ann", "red", 4, 20)], [("4", "bob", "blue", 8, 200)],
                [("5", "ann", "red", 16, 30)], [("6", "ann", "red", 32, 40)]]


def test_closed_windows_follow_the_watermark(spark):
    root = new_work_dir(spark, "t-closed")
    _messages(root + "/in", LATE_BATCHES)
    from tallyflow.operators import events as ev, messages as msg
    stream = message_stream(spark, root + "/in", None, 1)
    events = ev.with_event_time(ev.in_time_range(msg.parse_messages(stream, keep=("message_id", "publish_time"))))
    q = sinks.start_to_folder(sops.closed_team_windows(events, 60, 120), root + "/out", root + "/ck")
    sinks.run_to_end(q)
    got = [(r["window_start"].timestamp() / 60, r["team"], r["total_score"])
           for r in sinks.read_folder(spark, root + "/out").collect()]
    assert got == [(0, "red", 21)]


def test_lateness_drops_rows_of_closed_windows(spark):
    root = new_work_dir(spark, "t-late")
    _messages(root + "/in", LATE_BATCHES)
    events = sops.timed_message_events(message_stream(spark, root + "/in", None, 1))
    revs = sops.team_window_revisions(events, 60, lateness_minutes=120)
    sinks.run_to_end(sinks.start_to_folder(revs, root + "/out", root + "/ck"))
    latest = {(r["window_start"].timestamp() / 60, r["team"]): r["total_score"] for r in
              sinks.latest_of(sinks.read_folder(spark, root + "/out"), ["window_start", "team"],
                              ["total_score"]).collect()}
    # batch 2 (minute 20) is counted; batch 4 may go either way; batch 5 is dropped
    assert latest[(120, "blue")] == 2 and latest[(180, "blue")] == 8
    assert latest[(0, "red")] in (5, 21)


def test_on_time_totals_keep_their_watermark_across_a_stop(spark):
    from tallyflow.plans import streams
    root = new_work_dir(spark, "t-on-time")
    totals = lambda: {(r["window_start"].timestamp() / 60, r["team"]): r["total_score"] for r in
                      streams.on_time_team_totals(message_stream(spark, root + "/in", None, 1), root).collect()}
    _messages(root + "/in", LATE_BATCHES[:4])
    assert totals() == {(0, "red"): 5, (120, "blue"): 2, (180, "blue"): 8}
    # After the stop: two rows of a closed window, and a copy of a message that counted.
    _messages(root + "/in", [*LATE_BATCHES, [("4", "bob", "blue", 8, 200)]])
    assert totals() == {(0, "red"): 5, (120, "blue"): 2, (180, "blue"): 8}


def test_closed_windows_leave_the_state(spark):
    root = new_work_dir(spark, "t-levels")
    # Made-up messages: one an hour for half a day, each in a batch of its own.
    _messages(root + "/in", [[(str(i), "ann", "red", 1, 60 * i + 1)] for i in range(12)])
    from tallyflow.operators import events as ev, messages as msg
    stream = message_stream(spark, root + "/in", None, 1)
    events = ev.with_event_time(ev.in_time_range(msg.parse_messages(stream)))
    query = sinks.start_to_folder(sops.team_window_revisions(events, 60, lateness_minutes=120), root + "/out", root + "/ck")
    sinks.run_to_end(query)
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 4
    assert sinks.read_folder(spark, root + "/out").count() == 12


def test_dedup_and_running_totals_survive_a_restart(spark):
    root = new_work_dir(spark, "t-restart")
    first = [[("1", "ann", "red", 1, 10), ("1", "ann", "red", 1, 10), ("2", "bob", "red", 2, 11)]]
    _messages(root + "/in", first)
    def run():
        events = sops.timed_message_events(message_stream(spark, root + "/in", None))
        sinks.run_to_end(sinks.start_to_folder(sops.user_revisions(events), root + "/out", root + "/ck"))
    run()
    second = [("1", "ann", "red", 1, 10), ("3", "ann", "red", 4, 12)]
    pdf = pd.DataFrame({"message_id": [r[0] for r in second],
                        "publish_time": pd.to_datetime([1_700_000_100_000] * 2, unit="ms", utc=True),
                        "data": [f"{u},{t},{s},{m * MIN}" for _, u, t, s, m in second],
                        "attributes": [{"timestamp_ms": None, "origin": "x"}] * 2})
    pdf.to_parquet(os.path.join(_local(root + "/in"), "late.parquet"), coerce_timestamps="us")
    run()
    revs = sinks.read_folder(spark, root + "/out")
    latest = {r["user"]: (r["total_score"], r["events"])
              for r in sinks.latest_of(revs, ["user"], ["total_score", "events"]).collect()}
    assert latest == {"ann": (5, 2), "bob": (2, 1)}
    assert revs.where(F.col("batch_id").isNull()).count() == 0


def test_many_users_share_state_rows(spark):
    from tallyflow.operators import messages as msg
    from tallyflow.streaming.state import STATE_BUCKETS
    root = new_work_dir(spark, "t-many")
    # Made-up messages: users 0 to 599, then 300 to 899, each with two messages a batch.
    _messages(root + "/in", [[(f"{b}-{i}", f"u{i // 2}", "red", i % 2 + 1, 10) for i in range(600 * b, 600 * b + 1200)] for b in (0, 1)])
    events = msg.parse_messages(message_stream(spark, root + "/in", None, 1))
    query = sinks.start_to_folder(sops.user_revisions(events), root + "/out", root + "/ck")
    sinks.run_to_end(query)
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= STATE_BUCKETS
    got = sorted((r["batch_id"], r["user"], r["total_score"], r["events"], r["revision"])
                 for r in sinks.read_folder(spark, root + "/out").collect())
    assert got == sorted([(0, f"u{i}", 3, 2, 1) for i in range(600)] + [(1, f"u{i}", 6, 4, 2) for i in range(300, 600)]
                         + [(1, f"u{i}", 3, 2, 1) for i in range(600, 900)])


def test_tournament_resumes_and_leaves_out_messages_after_the_close(spark):
    from tallyflow.streaming import leaderboard as lb
    root = new_work_dir(spark, "t-tournament")
    # Made-up messages, published one second after each other late in hour 0 of the event times' day.
    _messages(root + "/in", [[("1", "ann", "red", 1, 10), ("1", "ann", "red", 1, 10)], [("2", "bo", "red", 2, 20)]])
    spark.sql(f"CREATE DATABASE cup_{root[-12:]} LOCATION '{root}/db'")
    opts = lb.LeaderboardOptions(topic=root + "/in", dataset=f"cup_{root[-12:]}", start="1970-01-01-00-00", stop="1970-01-01-05-00")
    def run():
        for query in lb.start_tournament(spark, opts, root + "/state", root + "/tables", available_now=True):
            sinks.run_to_end(query)
        return {(r["board"], r["name"]): r["total_score"] for r in lb.tournament_standings(spark, opts).collect()}
    assert run() == {("user", "ann"): 1, ("user", "bo"): 2}  # published in 2023, long after the window closed
    pdf = pd.read_parquet(_local(root + "/in/b000.parquet")).iloc[:2].reset_index(drop=True)
    pdf["message_id"] = ["3", "4"]
    # The window ends at minute 60 and closes at minute 180: one message just makes it.
    pdf["publish_time"] = pd.to_datetime([180 * MIN - 1, 180 * MIN], unit="ms", utc=True)
    pdf.to_parquet(_local(root + "/in/b003.parquet"), coerce_timestamps="us")
    assert run() == {("user", "ann"): 3, ("user", "bo"): 2, ("team", "red"): 1}


def _log_file(folder, name, text):
    os.makedirs(_local(folder), exist_ok=True)
    with open(os.path.join(_local(folder), name), "w", newline="") as fh:
        fh.write(text)


def test_log_files_are_numbered_across_splits(spark):
    from tallyflow.streaming import logfiles
    root = new_work_dir(spark, "t-splits")
    _log_file(root + "/in", "a.csv", "".join(f"u{i},t,{i},5\r\n" for i in range(1, 2001)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        sinks.run_to_end(logfiles.start_log_intake(spark, root + "/in", root + "/lines", root + "/state"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sinks.read_folder(spark, root + "/lines").select("block").distinct().count() > 4
    lines = logfiles.stored_lines(spark, root + "/lines")
    assert lines.count() == 2000 and lines.where("line_no = score AND user = concat('u', line_no)").count() == 2000


def test_uploads_load_once_and_rejects_are_quarantined(spark):
    from tallyflow.streaming import logfiles
    root = new_work_dir(spark, "t-uploads")
    text = "user,team,score\nann,red,1,5\r\n\nbo,red,x,6\nann,red,1,5\ncy,red,2,-1\n"  # made-up log
    def run():
        sinks.run_to_end(logfiles.start_log_intake(spark, root + "/in", root + "/lines", root + "/state"))
        events, rejected = logfiles.load_uploads(spark, root + "/lines", root + "/tables")
        return (sorted((str(r["event_day"]), r["user"], r["score"]) for r in events.collect()),
                sorted((r["line_no"], r["reason"]) for r in rejected.collect()))
    _log_file(root + "/in", "b.csv", text)
    once = ([("1970-01-01", "ann", 1)] * 2,
            [(1, "bad_score"), (3, "missing_field"), (4, "bad_score"), (6, "time_out_of_range")])
    assert run() == once
    _log_file(root + "/in", "a-copy.csv", text)  # a copy whose name comes first, in a later run
    assert run() == once
    _log_file(root + "/in", "c.csv", "ann,red,1,5\n")
    assert run() == ([*once[0], ("1970-01-01", "ann", 1)], once[1])


def _running(spark, folder, out, state):
    from tallyflow.streaming import leaderboard as lb
    return lb.start_periodic_revisions(message_stream(spark, folder, None), out, state, "1 second", "1 second")


def test_periodic_revisions_correct_provisional_totals(spark):
    from tallyflow.plans.streams import periodic_revisions
    root = new_work_dir(spark, "t-periodic")
    _messages(root + "/in", [[("1", "ann", "red", 1, 10)]])
    started = _running(spark, root + "/in", root + "/out", root + "/state")
    try:
        for query in started:
            query.processAllAvailable()
        _messages(root + "/more", [[("2", "ann", "red", 4, 11)]])
        os.link(_local(root + "/more/b000.parquet"), _local(root + "/in/b900.parquet"))
        for query in started:
            query.processAllAvailable()
    finally:
        for query in started:
            query.stop()
    got = sorted((r["board"], r["key"], r["revision"], r["total_score"])
                 for r in periodic_revisions(spark, root + "/out").collect())
    assert got == [("team", "red", 1, 1), ("team", "red", 2, 5), ("user", "ann", 1, 1), ("user", "ann", 2, 5)]


def test_messages_first_delivered_days_late_count(spark):
    from tallyflow.streaming import leaderboard as lb
    root = new_work_dir(spark, "t-days")
    # Made-up messages: the last one was published five days before the others.
    _messages(root + "/in", [[("1", "ann", "red", 1, 10)], [("2", "ann", "red", 2, 11)]])
    spark.sql(f"CREATE DATABASE late_{root[-12:]} LOCATION '{root}/db'")
    opts = lb.LeaderboardOptions(topic=root + "/in", dataset=f"late_{root[-12:]}")
    run = lambda: sinks.run_to_end(lb.start_user_leaderboard(spark, opts, root + "/state", root + "/tables", True))
    run()
    pdf = pd.read_parquet(_local(root + "/in/b000.parquet"))
    pdf["message_id"], pdf["data"] = "3", f"ann,red,100,{12 * MIN}"
    pdf["publish_time"] -= pd.Timedelta(days=5)
    pdf.to_parquet(_local(root + "/in/b003.parquet"), coerce_timestamps="us")
    run()
    assert [(r["user"], r["total_score"]) for r in lb.current_user_totals(spark, opts).collect()] == [("ann", 103)]


def test_leaderboard_counts_between_start_and_stop(spark):
    from tallyflow.streaming import leaderboard as lb
    root = new_work_dir(spark, "t-bounds")
    _messages(root + "/in", [[("1", "ann", "red", 1, 1), ("2", "ann", "red", 2, 2), ("3", "ann", "red", 4, 3)]])
    spark.sql(f"CREATE DATABASE bounds_{root[-12:]} LOCATION '{root}/db'")
    opts = lb.LeaderboardOptions(topic=root + "/in", dataset=f"bounds_{root[-12:]}",
                                 start="1970-01-01-00-01", stop="1970-01-01-00-03")
    sinks.run_to_end(lb.start_user_leaderboard(spark, opts, root + "/state", root + "/tables", True))
    assert lb.current_user_totals(spark, opts).first()["total_score"] == 2


def test_leaderboard_needs_topic_and_dataset(spark):
    import pytest
    from tallyflow.streaming.leaderboard import LeaderboardOptions
    for opts in (LeaderboardOptions(dataset="default"), LeaderboardOptions(topic="/x"),
                 LeaderboardOptions(topic="/x", dataset="no_such_dataset_here")):
        with pytest.raises(ValueError):
            opts.validate(spark)
    LeaderboardOptions(topic="/x", dataset="default").validate(spark)


def test_bounded_dedup_still_drops_late_copies(spark):
    root = new_work_dir(spark, "t-bounded")
    # Made-up messages: message 1 is redelivered in the second and third batches.
    _messages(root + "/in", [[("1", "ann", "red", 1, 10), ("2", "bob", "red", 2, 11)],
                             [("1", "ann", "red", 1, 10), ("3", "cy", "red", 4, 12)]])
    def run():
        stream = message_stream(spark, root + "/in", None, 1)
        distinct = sops.distinct_messages(stream, retention="1 second")
        sinks.run_to_end(sinks.start_to_folder(distinct.select("message_id", "data"),
                                               root + "/out", root + "/ck"))
    run()
    # the copy (same row, same publish time) arrives after a restart, long after its retention
    _messages(root + "/copy", [[("1", "ann", "red", 1, 10)]])
    os.link(os.path.join(_local(root + "/copy"), "b000.parquet"),
            os.path.join(_local(root + "/in"), "b999.parquet"))
    os.utime(os.path.join(_local(root + "/in"), "b999.parquet"), (2000, 2000))
    run()
    ids = sorted(r["message_id"] for r in sinks.read_folder(spark, root + "/out").collect())
    assert ids == ["1", "2", "3"]


def _stored_in_parts(spark):
    """A table folder in which made-up messages and lines fill several files each, beside another table."""
    tables = new_work_dir(spark, "t-parts")
    _messages(tables + "/score_messages.parquet", [[("1", "ann", "red", 1, 10), ("2", "bob", "red", 2, 20)],
                                                   [("1", "ann", "red", 1, 10), ("3", "ann", "red", 4, 70)]])
    _messages(tables + "/other_messages.parquet", [[("9", "eve", "red", 99, 10)]])
    lines = spark.createDataFrame([("a.txt", i, "one two") for i in range(20)], CORPUS_LINES)
    lines.repartition(3).write.parquet(tables + "/corpus_lines.parquet")
    return tables


def test_events_of_a_message_table_in_several_files(spark):
    rows = streams.read_score_stream(spark, _stored_in_parts(spark)).collect()
    assert sorted((r["message_id"], r["user"], r["score"]) for r in rows) == [("1", "ann", 1), ("2", "bob", 2), ("3", "ann", 4)]


def test_distinct_messages_of_a_table_in_several_files(spark):
    rows = streams.stream_message_dedup(spark, _stored_in_parts(spark)).collect()
    assert sorted(r["message_id"] for r in rows) == ["1", "2", "3"]


def test_team_totals_of_a_table_in_several_files(spark):
    rows = streams.stream_team_window_totals(spark, _stored_in_parts(spark)).collect()
    assert sorted((r["window_start"].timestamp() / 60, r["team"], r["total_score"]) for r in rows) == [(0, "red", 3), (60, "red", 4)]


def test_user_totals_of_a_table_in_several_files(spark):
    rows = streams.stream_user_running_totals(spark, _stored_in_parts(spark)).collect()
    assert sorted((r["user"], r["total_score"], r["events"]) for r in rows) == [("ann", 5, 2), ("bob", 2, 1)]


def test_word_counts_of_a_table_in_several_files(spark):
    counts = {}
    for r in streams.stream_windowed_word_count(spark, _stored_in_parts(spark)).collect():
        counts[r["word"]] = counts.get(r["word"], 0) + r["count"]
    assert counts == {"one": 20, "two": 20}
