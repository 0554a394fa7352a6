"""Streaming sources: message tables and other Parquet files arriving in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyflow.sources.tables import SCORE_MESSAGES


def table_stream(spark: SparkSession, folder: str, schema: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder``.

    With ``glob`` only its entries of that name are read: files, and folders with all files in them.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A stream reads a single file only by a pattern, so a plain name is put as one.
    return reader.parquet(f"{folder.rstrip('/')}/{{{glob}}}" if glob else folder)


def message_stream(spark: SparkSession, folder: str, glob: str | None = "score_messages.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Broker messages ``message_id, publish_time, data, attributes`` landing as Parquet files.

    Any streaming DataFrame with these columns (for example from a broker connector) can
    be used in its place by the operators downstream.
    """
    return table_stream(spark, folder, SCORE_MESSAGES, glob, max_files_per_trigger)
