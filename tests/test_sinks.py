"""Text files, window folders, line-numbered scans and catalog tables."""

import uuid

import pytest
from pyspark.sql import functions as F

from tallyflow.sources import catalog, text
from tallyflow.sources.tables import new_work_dir


def test_text_round_trip_and_overwrite_guard(spark):
    out = new_work_dir(spark, "t-text")
    df = spark.createDataFrame([(f"w{i}:{i}",) for i in range(50)] + [("",)], "line string")
    text.write_text(df, out)
    assert sorted(text.read_text_lines(spark, out).collect()) == sorted(df.collect())
    with pytest.raises(Exception):
        text.write_text(df, out)
    text.write_text(df.limit(3), out, overwrite=True)
    assert text.read_text_lines(spark, out).count() == 3


def test_window_folders_bound_files_and_need_a_window(spark):
    out = new_work_dir(spark, "t-windows")
    rows = [(f"2026-03-01 0{h}:00:00.000", f"2026-03-01 0{h + 1}:00:00.000", f"line {h} {i}")
            for h in range(3) for i in range(200)]
    df = spark.createDataFrame(rows, "window_start string, window_end string, line string").repartition(16)
    text.write_window_folders(df, out, files_per_window=3)
    back = text.read_window_folders(spark, out)
    assert sorted(back.collect()) == sorted(df.collect())
    per_folder = [r["files"] for r in text.files_per_folder(spark, out).collect()]
    assert len(per_folder) == 3 and max(per_folder) <= 3
    with pytest.raises(ValueError):
        text.write_window_folders(df.select("line"), new_work_dir(spark, "t-nowin"))


def test_scan_numbers_lines_across_splits(spark):
    folder = new_work_dir(spark, "t-scan")
    # Made-up lines; files are split into many small pieces by the reader below.
    lines = [("a.txt", i + 1, f"line {i} " + "x" * (i % 37)) for i in range(900)] + \
            [("b.txt", i + 1, "" if i % 5 == 0 else f"b {i}") for i in range(300)]
    df = spark.createDataFrame(lines, "doc string, line_no long, value string")
    (df.repartition("doc").sortWithinPartitions("doc", "line_no").drop("line_no")
     .write.partitionBy("doc").text(folder))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    got = text.scan_text(session, folder).select("doc", "line_no", F.col("line").alias("value"))
    assert sorted(got.collect()) == sorted(df.collect())


def test_scan_drops_line_breaks_only(spark):
    folder = new_work_dir(spark, "t-scan-cr")
    # Made-up lines: a value ending in CR is written as CRLF and reads back without the CR.
    rows = [("c.txt", 1, "first\r"), ("c.txt", 2, ""), ("c.txt", 3, " \t"), ("c.txt", 4, "last")]
    df = spark.createDataFrame(rows, "doc string, line_no long, value string")
    df.coalesce(1).sortWithinPartitions("line_no").drop("line_no").write.partitionBy("doc").text(folder)
    got = sorted((r["line_no"], r["line"]) for r in text.scan_text(spark, folder).collect())
    assert got == [(1, "first"), (2, ""), (3, " \t"), (4, "last")]


def test_catalog_append_keeps_rows_across_sessions(spark):
    loc = new_work_dir(spark, "t-table")
    name = "t_events_" + uuid.uuid4().hex[:8]
    df = spark.createDataFrame([("a", "t", 1, 2)], "user string, team string, score int, ts_ms long")
    catalog.append_to_table(df, name, loc)
    catalog.append_to_table(df, name, loc)
    other = spark.newSession()
    catalog.append_to_table(other.createDataFrame(df.collect(), df.schema), name, loc)
    assert spark.table(name).count() == 3
    spark.sql(f"DROP TABLE {name}")
    catalog.append_to_table(df, name, loc)
    assert spark.table(name).count() == 4


def test_typed_rows_follow_the_spec(spark):
    df = spark.createDataFrame([("x", 5, "2026")], "team string, total int, ws string")
    out = catalog.typed_rows(df, [("team", "STRING", F.col("team")),
                                  ("total_score", "BIGINT", F.col("total")),
                                  ("window_start", "STRING", F.col("ws"))])
    assert [(f.name, f.dataType.simpleString()) for f in out.schema.fields] == \
        [("team", "string"), ("total_score", "bigint"), ("window_start", "string")]
    with pytest.raises(ValueError):
        catalog.typed_rows(df, [("team", "NOT_A_TYPE", F.col("team"))])
