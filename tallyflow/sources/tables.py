"""Reading the input tables and choosing shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Schemas of the input tables this package reads.
SCORE_LOG_LINES = "source_file STRING, line_no BIGINT, line STRING"
CORPUS_LINES = "source_file STRING, line_no BIGINT, line STRING"
SCORE_MESSAGES = ("message_id STRING, publish_time TIMESTAMP, data STRING, "
                  "attributes STRUCT<timestamp_ms: STRING, origin: STRING>")
COUNT_EXPECTATIONS = "check_name STRING, word STRING, expected_count BIGINT"
TEAM_SCORE_REVISIONS = ("team STRING, window_start TIMESTAMP, total_score BIGINT, "
                        "batch_id BIGINT, written_at TIMESTAMP")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder: the session's checkpoint directory.

    Raises when the session names none; a machine-local temporary folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
                           "to a folder shared by all executors")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared folder (not created yet)."""
    return f"{shared_root(spark)}/tallyflow-{label}-{uuid.uuid4().hex[:12]}"
