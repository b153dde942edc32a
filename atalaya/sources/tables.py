"""Readers for input tables, each stored as a ``<name>.parquet`` file or folder in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from atalaya.schemas import TABLE_SCHEMAS
from atalaya.sources import filesystem


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding schema inference from Parquet footers."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream that processes each file once."""
    source_path = filesystem.to_stream_path(spark, table_path(data_dir, name))
    return spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(source_path)
