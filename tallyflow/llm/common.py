"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.sources.tables import new_work_dir

#: A word is a longest run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Buckets for two-level numbering. They only bound the work of one task, so a fixed number
#: serves every size: at 10 billion rows a bucket holds about 2.5 million.
NUMBER_BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    Later steps then read columns of a finished table instead of repeating the work, also
    when an executor is lost.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_place(table: DataFrame) -> Column:
    """Where each row of a table read from written files stood when it was written: numbers that rise in that order.

    Files are read back in any order, but their names and the row numbers in them keep the one of a sorted table.
    """
    name = F.col("_metadata.file_name")
    part = F.regexp_extract(name, r"^part-(\d+)", 1).cast("long")
    piece = F.regexp_extract(name, r"-c(\d+)\.", 1).cast("long")
    return F.shiftleft(part, 43) + F.shiftleft(piece, 33) + F.col("_metadata.row_index")


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    held = {c.lower() for c in df.columns}
    while name.lower() in held:
        name += "_"
    return name


def number_rows(df: DataFrame, identity: list[str], name: str = "row_number") -> DataFrame:
    """Add gapless numbers from 0 over all rows, the same ones however the files are laid out.

    ``identity`` names columns that tell rows apart; rows equal in all of them are numbered in
    no fixed order. Rows are hashed into a fixed number of buckets and numbered inside their
    bucket, after the rows of the buckets before it, so no task sorts more than a bucket.
    """
    bucket, start, place = (unused(df, c) for c in ("_bucket", "_start", "_inside"))
    bucketed = df.withColumn(bucket, F.pmod(F.xxhash64(*identity), F.lit(NUMBER_BUCKETS)).cast("int"))
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = (bucketed.groupBy(bucket).agg(F.count(F.lit(1)).alias("rows"))
              .select(bucket, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias(start)))
    inside = F.row_number().over(Window.partitionBy(bucket).orderBy(*identity)) - 1
    # At most NUMBER_BUCKETS rows are broadcast.
    return (bucketed.withColumn(place, inside).join(F.broadcast(starts), bucket)
            .withColumn(name, F.col(start) + F.col(place)).drop(bucket, place, start))


def hashed_sample(df: DataFrame, identity: str, rows: int) -> DataFrame:
    """At most ``rows`` rows, those with the lowest hash of ``identity``; all rows of a smaller table."""
    share = 1.5 * rows / max(1, df.count())
    if share < 1:
        df = df.filter(F.pmod(F.xxhash64(identity), F.lit(1 << 30)) < int(share * (1 << 30)))
    return df.orderBy(F.xxhash64(identity), identity).limit(rows)
