"""Score log files that arrive in a folder: read once, parsed, and loaded into tables by day.

A stream stores every line of a new file with what the parser made of it. Loading then moves
what arrived since the last run into the tables, in one commit. Both steps resume where they stopped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyflow.functions.timefn import DEFAULT_START_MS, DEFAULT_STOP_MS
from tallyflow.operators import events as ev
from tallyflow.sources import versions
from tallyflow.sources.tables import new_work_dir
from tallyflow.sources.text import number_lines, split_sizes
from tallyflow.streaming import sinks

EVENTS = "upload STRING, user STRING, team STRING, score INT, ts_ms BIGINT, event_day DATE"
QUARANTINE = "upload STRING, source_file STRING, line_no BIGINT, line STRING, reason STRING"
FILES = "source_file STRING, upload STRING, stored_ms BIGINT"
STORED = "source_file STRING, block BIGINT, line STRING, user STRING, team STRING, score INT, ts_ms BIGINT, reason STRING"
#: Files stored this long before the newest one known are looked at again, in case clocks differ.
CLOCK_SKEW_MS = 10 * 60_000


def start_log_intake(spark: SparkSession, path: str, folder: str, state_dir: str, trigger: str | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Store the lines of text files arriving under ``path`` in ``folder``, each file once.

    One pass serves valid and rejected lines. Large files are read in splits by many tasks.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.text(path).select(F.col("_metadata.file_path").alias("source_file"),
                                     F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))
    return sinks.start_to_folder(ev.with_parse(lines), folder, state_dir, trigger)


def _stored_rows(spark: SparkSession, folder: str, since_ms: int | None, without: DataFrame | None) -> DataFrame:
    """Stored lines before they are numbered: ``block`` and ``row`` tell where each was stored."""
    stored = spark.read.schema(STORED).parquet(folder)
    stored_ms = F.unix_millis("_metadata.file_modification_time")
    if since_ms is not None:
        stored = stored.where(stored_ms >= since_ms)
    piece = F.regexp_extract("_metadata.file_name", r"-c(\d+)\.", 1).cast("int")
    rows = stored.select("source_file", F.struct("block", piece.alias("piece")).alias("block"), F.col("_metadata.row_index").alias("row"),
                         "line", *ev.EVENT_FIELDS, "reason", stored_ms.alias("stored_ms"))
    return rows.join(without, "source_file", "left_anti") if without is not None else rows


def stored_lines(spark: SparkSession, folder: str, since_ms: int | None = None,
                 without: DataFrame | None = None, splits: DataFrame | None = None) -> DataFrame:
    """Stored lines: ``source_file, line_no, line, user, team, score, ts_ms, reason`` (null if valid), ``stored_ms``.

    The stream writes the lines of a split in order, so their row numbers in the stored files, taken
    in turn if a split filled several, give their line numbers. With ``since_ms`` only files
    stored from then on are opened; source files in ``without`` are left out. With ``splits``, the
    result of ``new_splits``, the lines are those of its files.
    """
    return number_lines(_stored_rows(spark, folder, since_ms, without), splits)


def new_splits(spark: SparkSession, folder: str, since_ms: int | None, without: DataFrame | None) -> DataFrame:
    """One stored row for each split of the source files that ``stored_lines`` would return, with when it was stored.

    No text is read for this. It tells whether there is anything to load, and from when on.
    """
    splits = split_sizes(_stored_rows(spark, folder, since_ms, without),
                         F.min("stored_ms").alias("since_ms"), F.max("stored_ms").alias("stored_ms"))
    path = new_work_dir(spark, "splits")
    splits.write.parquet(path)
    return spark.read.schema(splits.schema).parquet(path)


def load_uploads(spark: SparkSession, folder: str, table_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load newly stored lines into the tables ``events``, by UTC day, and ``quarantine`` below ``table_dir``.

    Files with equal numbered lines are one upload: it is loaded once, whatever its names and
    whenever they arrive. Lines that do not parse or lie outside the accepted time range go to
    quarantine with file, line number and reason. Returns both tables.

    The table ``files`` keeps one row for each file with the fingerprint of its lines, so a run opens
    only what was stored since the last one. All three tables change in one commit: a run that is
    stopped leaves nothing behind that counts, and the next one loads its files.
    """
    known = versions.read_rows(spark, table_dir, "files", FILES)
    newest = known.agg(F.max("stored_ms")).first()[0]
    since = None if newest is None else newest - CLOCK_SKEW_MS
    recent = known.where(F.col("stored_ms") >= since).select("source_file") if newest is not None else None
    splits = new_splits(spark, folder, since, recent)
    since = splits.agg(F.min("since_ms")).first()[0]
    if since is not None:
        lines = stored_lines(spark, folder, since, splits=splits)
        change = versions.next_change(spark, table_dir)
        files = ev.upload_fingerprints(lines).withColumnRenamed("copy_group", "upload")
        stored = splits.groupBy("source_file").agg(F.max("stored_ms").alias("stored_ms"))
        versions.add_rows(files.join(stored, "source_file").select("source_file", "upload", "stored_ms"), table_dir, "files", change)
        files = spark.read.schema(FILES).parquet(versions.change_path(table_dir, "files", change))
        chosen = (files.join(known.select("upload"), "upload", "left_anti")
                  .groupBy("upload").agg(F.min("source_file").alias("source_file")))
        in_range: Column = (F.col("ts_ms") > DEFAULT_START_MS) & (F.col("ts_ms") < DEFAULT_STOP_MS)
        reason = F.coalesce("reason", F.when(~in_range, "time_out_of_range"))
        rows = lines.withColumn("reason", reason).join(chosen, "source_file")
        day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("ts_ms") / 86_400_000).cast("int"))
        events = rows.where(F.col("reason").isNull()).select("upload", *ev.EVENT_FIELDS, day.alias("event_day"))
        rejected = rows.where(F.col("reason").isNotNull()).select("upload", "source_file", "line_no", "line", "reason")
        versions.add_rows(events, table_dir, "events", change, "event_day")
        versions.add_rows(rejected, table_dir, "quarantine", change)
        versions.commit(spark, table_dir, change)
    return (versions.read_rows(spark, table_dir, "events", EVENTS),
            versions.read_rows(spark, table_dir, "quarantine", QUARANTINE))
