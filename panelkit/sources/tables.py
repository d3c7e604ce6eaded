"""Parquet tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared schema of the observation log: one line per place report.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("sno", T.LongType()),
        T.StructField("observation_date", T.StringType()),
        T.StructField("province_state", T.StringType()),
        T.StructField("country_region", T.StringType()),
        T.StructField("last_update", T.StringType()),
        T.StructField("confirmed", T.DoubleType()),
        T.StructField("deaths", T.DoubleType()),
        T.StructField("recovered", T.DoubleType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table stored as ``<tables_dir>/<name>.parquet`` (a file or a folder of parts)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_log(spark: SparkSession, tables_dir: str, name: str = "daily_reports") -> DataFrame:
    """The observation log read with its declared eight-column schema."""
    return spark.read.schema(LOG_SCHEMA).parquet(table_path(tables_dir, name))
