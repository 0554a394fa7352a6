"""Starting streaming writes to Parquet folders or catalog tables, and reading revisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyflow.operators.revisions import latest_revisions


def _trigger(writer, trigger: str | None):
    if trigger is None or trigger == "available_now":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_to_folder(df: DataFrame, path: str, checkpoint: str, trigger: str | None = None,
                    name: str | None = None) -> StreamingQuery:
    """Append the stream to Parquet files under ``path``; exactly once per micro-batch.

    ``trigger`` is a processing-time interval such as ``"5 minutes"``, or None to process
    what is available and stop.
    """
    w = df.writeStream.format("parquet").option("checkpointLocation", checkpoint) \
        .option("path", path).outputMode("append")
    if name:
        w = w.queryName(name)
    return _trigger(w, trigger).start()


def start_to_table(df: DataFrame, table: str, path: str, checkpoint: str,
                   trigger: str | None = None, name: str | None = None) -> StreamingQuery:
    """Append the stream to catalog table ``table`` stored at ``path`` (created if missing)."""
    w = df.writeStream.format("parquet").option("checkpointLocation", checkpoint) \
        .option("path", path).outputMode("append")
    if name:
        w = w.queryName(name)
    return _trigger(w, trigger).toTable(table)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def latest_of(revisions: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The latest revision per key of a revisions table (by batch id, then revision)."""
    return latest_revisions(revisions, keys, order="revision", values=values, count_as=None) \
        .select(*keys, *values)


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Committed rows of a streaming Parquet sink (uncommitted files are ignored)."""
    return spark.read.parquet(path)
