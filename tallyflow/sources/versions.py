"""Parquet tables that change by commits: readers see all rows of a change or none of them.

A change first writes new files, under ``<root>/<table>/change=<id>/``. One row in one small file of
``<root>/ledger`` then makes all of them valid at once, over any number of tables. What a stopped
run left behind has no such row: it is never read, and the next run does the work again. Files are
never altered or deleted. One writer at a time may change the tables of a folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.operators.revisions import merge_by_key
from tallyflow.sources.tables import new_work_dir

LEDGER = "change STRING, part STRING"


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/ledger"
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(path)
    return spark.read.schema(LEDGER).parquet(path)


def last_change(spark: SparkSession, root: str) -> str | None:
    """The id of the newest valid change, or None before the first."""
    return _ledger(spark, root).agg(F.max("change")).first()[0]


def next_change(spark: SparkSession, root: str) -> str:
    """The id of a new change; ids sort in the order of the commits."""
    last = last_change(spark, root)
    return f"{int(last[:12]) + 1 if last else 1:012d}-{uuid.uuid4().hex[:8]}"


def change_path(root: str, table: str, change: str) -> str:
    return f"{root}/{table}/change={change}"


def add_rows(df: DataFrame, root: str, table: str, change: str, part: str | None = None) -> None:
    """Write the rows of a change to ``table``, in folders by the date column ``part`` if one is named."""
    writer = df.write.mode("errorifexists")
    (writer.partitionBy(part) if part else writer).parquet(change_path(root, table, change))


def commit(spark: SparkSession, root: str, change: str, parts: Sequence[str | None] = (None,)) -> None:
    """Make a change valid. ``parts`` names the partitions that it replaces; without them it adds rows."""
    rows = spark.createDataFrame([(change, part) for part in parts], LEDGER)
    rows.coalesce(1).write.mode("append").parquet(f"{root}/ledger")


def _read(spark: SparkSession, root: str, table: str, schema: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    base = f"{root}/{table}"
    columns = spark.createDataFrame([], schema).columns
    return spark.read.option("basePath", base).schema(schema).parquet(*[f"{base}/{f}" for f in folders]).select(*columns)


def read_rows(spark: SparkSession, root: str, table: str, schema: str, after: str | None = None) -> DataFrame:
    """The rows that all valid changes, or those later than ``after``, added to ``table``.

    Only folder names come to the driver, one a change.
    """
    changes = _ledger(spark, root).where(F.col("change") > (after or "")).select("change").distinct()
    return _read(spark, root, table, schema, [f"change={r[0]}" for r in changes.collect()])


def read_latest(spark: SparkSession, root: str, table: str, schema: str, part: str) -> DataFrame:
    """The rows of ``table`` whose partitions are replaced as a whole: the last valid version of each."""
    latest = _ledger(spark, root).groupBy("part").agg(F.max("change").alias("change"))
    return _read(spark, root, table, schema, [f"change={r['change']}/{part}={r['part']}" for r in latest.collect()])


def merge_rows(updates: DataFrame, root: str, table: str, keys: Sequence[str], values: Sequence[str], part: str) -> int:
    """Update the rows of ``table`` with equal ``keys`` and insert the others; returns the partitions rewritten.

    ``updates`` holds one row for each key, with the date ``part`` that follows from it. Only partitions with
    updates are read, and only those where a row is new or differs are written again; so the same merge
    once more writes nothing.
    """
    spark = updates.sparkSession
    columns = [part, *keys, *values]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in updates.select(*columns).schema)
    staged = new_work_dir(spark, "updates")
    updates.select(*columns).write.parquet(staged)
    fresh = spark.read.schema(schema).parquet(staged)

    def parts_of(rows: DataFrame) -> list:
        return [r[0] for r in rows.select(part).distinct().collect()]

    current = read_latest(spark, root, table, schema, part).where(F.col(part).isin(parts_of(fresh)))
    held = current.select(*[F.col(c).alias(f"held_{c}") for c in columns])
    parts = parts_of(fresh.join(held, [F.col(c).eqNullSafe(F.col(f"held_{c}")) for c in columns], "left_anti"))
    if parts:
        change, touched = next_change(spark, root), F.col(part).isin(parts)
        merged = merge_by_key(current.where(touched), fresh.where(touched), [part, *keys], values)
        add_rows(merged, root, table, change, part)
        commit(spark, root, change, [str(p) for p in parts])
    return len(parts)
