"""Catalog tables: typed rows from a field spec and create-if-missing appends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType, _parse_datatype_string


def parse_type(ddl: str) -> DataType:
    """A Spark type from its DDL name (``STRING``, ``BIGINT`` ...); unknown names raise."""
    try:
        return _parse_datatype_string(ddl)
    except Exception as exc:
        raise ValueError(f"unknown column type {ddl!r}") from exc


def typed_rows(df: DataFrame, spec: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Rows with exactly the spec's columns, names, order and types.

    ``spec`` is a list of ``(name, type DDL, value expression)``; values are cast to the type.
    """
    if not spec:
        raise ValueError("a field spec needs at least one field")
    cols = []
    for name, ddl, value in spec:
        cols.append(value.cast(parse_type(ddl)).alias(name))
    return df.select(*cols)


def _quote(name: str) -> str:
    return ".".join(f"`{p.replace('`', '``')}`" for p in name.split("."))


def ensure_table(spark: SparkSession, table: str, schema: StructType, location: str) -> None:
    """Register ``table`` as a Parquet table at ``location`` unless it already exists.

    Registering over an existing location keeps the files already there, so a new
    application that finds the catalog empty still appends rather than replaces.
    """
    cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    loc = location.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({cols}) USING parquet LOCATION '{loc}'")


def append_to_table(df: DataFrame, table: str, location: str) -> None:
    """Create ``table`` when missing, then append ``df``'s rows by column name."""
    spark = df.sparkSession
    ensure_table(spark, table, df.schema, location)
    target = spark.table(table)
    if [f.name for f in target.schema.fields] != df.columns:
        df = df.select(*[f.name for f in target.schema.fields])
    df.write.insertInto(table, overwrite=False)


def default_table_name(job_name: str) -> str:
    """The default table name of a job: its name with ``-`` replaced by ``_``."""
    return job_name.replace("-", "_")

