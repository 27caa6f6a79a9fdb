"""Batch scans: Parquet tables in a folder, CSV with declared or inferred
types, landed JSON responses, and SQL over named views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rivulet.sources.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table with its declared schema.

    With a declared schema Spark skips footer-based schema merging and the
    scan reads only the columns a plan asks for.
    """
    schema = schema or TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def csv_scan_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a header row and declared column types, bound by position."""
    return spark.read.csv(path, header=True, schema=schema, escape='"')


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with inferred types; an empty field is null and doubled quotes
    inside quoted fields are unescaped."""
    return spark.read.csv(path, header=True, inferSchema=True, escape='"')


def json_scan_nested(spark: SparkSession, path: str, schema: T.StructType,
                     multi_line: bool = False) -> DataFrame:
    """Landed API responses, one row per response, read with a declared
    nested schema (pretty-printed files need ``multi_line``)."""
    return spark.read.schema(schema).option("multiLine", multi_line).json(path)


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames bound to view names for this call.

    The same frame may be bound under two names to join a table with itself.
    Views are session-scoped temporary views, replaced on every call.
    """
    for view_name, frame in tables.items():
        frame.createOrReplaceTempView(view_name)
    return spark.sql(sql)
