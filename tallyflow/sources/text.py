"""Text files: scanning lines with exact line numbers, sharded sinks and per-window folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from tallyflow.functions.timefn import LABEL_PATTERN, format_instant


def scan_text(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """One row per line of the text files under ``path``: ``source_file, line_no, line, ...``.

    Lines break at LF, CR or CRLF, the break is not part of the line, blank lines are kept
    and nothing is treated as a header. Partition columns of a partitioned folder follow.
    """
    raw = spark.read.options(**options).text(path)
    return number_lines(raw.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"), *[c for c in raw.columns if c != "value"]))


def split_sizes(rows: DataFrame, *more: Column) -> DataFrame:
    """One row for each split of a file with its smallest ``row`` and its number of rows, and the aggregates ``more``."""
    return rows.groupBy("source_file", "block").agg(F.min("row").alias("_first"), F.count(F.lit(1)).alias("_n"), *more)


def number_lines(rows: DataFrame, splits: DataFrame | None = None) -> DataFrame:
    """Replace ``block`` and ``row`` by ``line_no``, exact and 1-based per ``source_file``.

    No file is sent to one task for this: every split of a file (``block``: its first byte) is
    read by one task in order, so a line's position inside its split is its ``row`` minus the
    split's smallest one, and a summary with one row per split gives the lines before it.
    Callers that number the same rows several times pass the stored result of ``split_sizes``;
    only lines of files in it are returned.
    """
    blocks = (split_sizes(rows) if splits is None else splits).select("source_file", "block", "_first", "_n")
    earlier = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    line_no = (F.col("row") - F.col("_first") + F.col("_before") + 1).cast("bigint")
    return rows.join(blocks, ["source_file", "block"]).select(
        "source_file", line_no.alias("line_no"), *[c for c in rows.columns if c not in ("source_file", "block", "row")])


def write_text(df: DataFrame, path: str, line: str = "line", overwrite: bool = False) -> None:
    """Write one UTF-8 line per row into ``path``; the number of files is left to Spark.

    Writing into a folder that already holds output fails unless ``overwrite`` is set.
    """
    mode = "overwrite" if overwrite else "errorifexists"
    df.select(F.col(line).cast("string").alias("value")).write.mode(mode).text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` as a ``line`` column (any order)."""
    return spark.read.text(path).select(F.col("value").alias("line"))


WINDOW_COLUMNS = ("window_start", "window_end")


def write_window_folders(df: DataFrame, path: str, files_per_window: int | None = 3,
                         line: str = "line", overwrite: bool = False) -> None:
    """Write lines into one folder per window, ``window_start=.../window_end=...``.

    ``df`` must carry ``window_start`` and ``window_end`` or a ``window`` struct; input with
    no window is rejected. Timestamp bounds are written as UTC labels
    (``yyyy-MM-dd HH:mm:ss.SSS``) whatever the session time zone; other types as text. Each window gets at most
    ``files_per_window`` files: a line's shard is a hash of its text, and rows are
    repartitioned on (window, shard), so every (window, shard) pair lands in one task and
    a hot window is spread over that many tasks. ``None`` leaves the count to Spark.
    """
    cols = set(df.columns)
    if "window" in cols and not set(WINDOW_COLUMNS) <= cols:
        df = df.withColumn("window_start", F.col("window.start")) \
               .withColumn("window_end", F.col("window.end"))
    elif not set(WINDOW_COLUMNS) <= set(df.columns):
        raise ValueError("input carries no window: window_start and window_end are needed")
    if files_per_window is not None and files_per_window < 1:
        raise ValueError("files_per_window must be at least 1")
    out = df.select(*[_bound_text(df, c).alias(c) for c in WINDOW_COLUMNS],
                    F.col(line).cast("string").alias("value"))
    if files_per_window is not None:
        # An explicit partition count: adaptive execution would otherwise merge a small
        # shuffle into one task that writes every window's files one after another.
        shard = F.pmod(F.xxhash64("value"), F.lit(files_per_window))
        spark = df.sparkSession
        n = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                spark.sparkContext.defaultParallelism)
        out = out.repartition(n, *WINDOW_COLUMNS, shard)
    mode = "overwrite" if overwrite else "errorifexists"
    out.write.mode(mode).partitionBy(*WINDOW_COLUMNS).text(path)


def _bound_text(df: DataFrame, c: str) -> Column:
    if isinstance(df.schema[c].dataType, (TimestampType, TimestampNTZType)):
        session_tz = df.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")
        return format_instant(F.col(c), LABEL_PATTERN, "UTC", session_tz)
    return F.col(c).cast("string")


def read_window_folders(spark: SparkSession, path: str) -> DataFrame:
    """Read per-window folders back: ``window_start, window_end, line`` with bounds as text."""
    df = spark.read.schema("value STRING, window_start STRING, window_end STRING").text(path)
    return df.select("window_start", "window_end", F.col("value").alias("line"))


def files_per_folder(spark: SparkSession, path: str) -> DataFrame:
    """Number of data files per leaf folder under ``path`` (for checking shard limits)."""
    files = spark.read.text(path).select(F.col("_metadata.file_path").alias("f")).distinct()
    folder = F.regexp_replace(F.col("f"), "/[^/]*$", "")
    return files.groupBy(folder.alias("folder")).agg(F.count(F.lit(1)).alias("files"))
