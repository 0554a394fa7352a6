"""Tables that change by commits: log loading and merges, also after a stop."""

import os
import re

import pytest
from pyspark.sql import functions as F

from tallyflow.sources import versions
from tallyflow.sources.tables import new_work_dir
from tallyflow.streaming import logfiles, sinks

TOTALS = "day DATE, window_start TIMESTAMP, team STRING, total_score BIGINT"


def local(path):
    return "/" + path.removeprefix("file:").lstrip("/")


def files_below(path):
    return {os.path.join(d, f) for d, _, names in os.walk(local(path)) for f in names if f.endswith(".parquet")}


def totals(spark, rows):
    """Made-up team totals of (day of January 1970, team, total)."""
    df = spark.createDataFrame(rows, "d int, team string, total_score long")
    return df.select(F.date_from_unix_date(F.col("d") - 1).alias("day"), F.timestamp_seconds((F.col("d") - 1) * 86_400).alias("window_start"),
                     "team", "total_score")


def test_merge_rewrites_only_days_that_differ(spark):
    root = new_work_dir(spark, "t-merge")
    merge = lambda rows: versions.merge_rows(totals(spark, rows), root, "totals", ["window_start", "team"], ["total_score"], "day")
    read = lambda: sorted((r["day"].day, r["team"], r["total_score"]) for r in versions.read_latest(spark, root, "totals", TOTALS, "day").collect())
    assert read() == []
    assert merge([(1, "red", 5), (1, "blue", 6), (2, "red", 7), (3, "red", 8)]) == 3
    first = files_below(root + "/totals")
    # A changed row, an unchanged one, and a new day.
    assert merge([(1, "red", 50), (2, "red", 7), (4, "red", 9)]) == 2
    assert read() == [(1, "blue", 6), (1, "red", 50), (2, "red", 7), (3, "red", 8), (4, "red", 9)]
    second = files_below(root + "/totals")
    assert first < second and {os.path.basename(os.path.dirname(f)) for f in second - first} == {"day=1970-01-01", "day=1970-01-04"}
    assert merge([(1, "red", 50), (2, "red", 7), (4, "red", 9)]) == 0 and files_below(root + "/totals") == second


def test_a_merge_without_commit_changes_nothing(spark, monkeypatch):
    root = new_work_dir(spark, "t-stopped-merge")
    merge = lambda rows: versions.merge_rows(totals(spark, rows), root, "totals", ["window_start", "team"], ["total_score"], "day")
    read = lambda: sorted((r["day"].day, r["total_score"]) for r in versions.read_latest(spark, root, "totals", TOTALS, "day").collect())
    merge([(1, "red", 5), (2, "red", 6)])
    with monkeypatch.context() as stopped:
        stopped.setattr(versions, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merge([(1, "red", 7)])
    assert read() == [(1, 5), (2, 6)]
    merge([(1, "red", 7)])
    assert read() == [(1, 7), (2, 6)]


@pytest.fixture()
def intake(spark):
    """Writes made-up log files and loads what has arrived."""
    root = new_work_dir(spark, "t-intake")
    os.makedirs(local(root) + "/in")

    def arrive(**files):
        for name, text in files.items():
            with open(f"{local(root)}/in/{name}.csv", "w") as f:
                f.write(text)
        sinks.run_to_end(logfiles.start_log_intake(spark, root + "/in", root + "/lines", root + "/state"))

    def load():
        events, rejected = logfiles.load_uploads(spark, root + "/lines", root + "/tables")
        return sorted((r["user"], r["score"]) for r in events.collect()), sorted((r["line_no"], r["reason"]) for r in rejected.collect())

    arrive.root, arrive.load = root, load
    return arrive


def test_a_stopped_load_is_completed_by_the_next_run(spark, intake, monkeypatch):
    intake(a="ann,red,1,5\nbad\n", b="bo,red,2,86400005\n")
    write = versions.add_rows
    with monkeypatch.context() as stopped:
        # The first upload's events reach the table, then the run ends.
        def half(df, root, table, change, part=None):
            write(df.limit(1) if table == "events" else df, root, table, change, part)
            if table == "events":
                raise InterruptedError
        stopped.setattr(versions, "add_rows", half)
        with pytest.raises(InterruptedError):
            intake.load()
    assert files_below(intake.root + "/tables/events")
    both = ([("ann", 1), ("bo", 2)], [(2, "missing_field")])
    assert intake.load() == both
    assert intake.load() == both
    intake(c="cy,red,3,5\n", copy="ann,red,1,5\nbad\n")
    assert intake.load() == ([*both[0], ("cy", 3)], both[1])


def test_a_load_opens_only_newly_stored_files(spark, intake, monkeypatch):
    monkeypatch.setattr(logfiles, "CLOCK_SKEW_MS", -1)
    intake(a="ann,red,1,5\n")
    intake.load()
    before = files_below(intake.root + "/lines")
    intake(b="bo,red,2,5\n", copy="ann,red,1,5\n")
    for path in before:  # what was loaded can no longer be read
        os.chmod(path, 0o600)
        with open(path, "r+b") as f:
            f.write(b"spoilt")
            f.truncate(6)
        os.utime(path, (1, 1))
    assert intake.load()[0] == [("ann", 1), ("bo", 2)]


def test_a_load_reads_stored_lines_once_for_each_table(spark, intake, monkeypatch):
    scans, write = [], versions.add_rows

    def counted(df, root, table, change, part=None):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        scans.append((table, len(re.findall(r"Relation \[source_file#\d+,block#\d+L?,line#", plan))))
        write(df, root, table, change, part)
    monkeypatch.setattr(versions, "add_rows", counted)
    # Made-up logs; the second arrival holds a copy of a loaded file and an empty file.
    intake(a="ann,red,1,5\nbad\n")
    assert intake.load() == ([("ann", 1)], [(2, "missing_field")])
    intake(b="bo,red,2,5\n\n", copy="ann,red,1,5\nbad\n", empty="")
    both = [("ann", 1), ("bo", 2)], [(2, "missing_field"), (2, "missing_field")]
    assert intake.load() == both
    assert scans == [("files", 1), ("events", 1), ("quarantine", 1)] * 2
    assert intake.load() == both and len(scans) == 6  # nothing new, nothing written


def test_lines_are_numbered_when_a_split_fills_several_files(spark, intake):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "3")
    try:
        intake(a="".join(f"u{i},t,{i},5\n" for i in range(1, 21)))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert len(files_below(intake.root + "/lines")) > 3
    lines = logfiles.stored_lines(spark, intake.root + "/lines").collect()
    assert sorted((r["line_no"], r["score"]) for r in lines) == [(i, i) for i in range(1, 21)]
