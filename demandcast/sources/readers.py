"""Readers for the input tables of a data folder.

Every input is read with its declared schema, so a changed file never silently
changes a type, and Parquet column pruning and filter pushdown apply as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads `<data_dir>/<name>.parquet` with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_raw_sales(spark: SparkSession, *paths: str) -> DataFrame:
    """Raw daily store-SKU sales from files or (year-partitioned) folders of Parquet files."""
    return spark.read.schema(TABLE_SCHEMAS["store_sku_daily"]).parquet(*paths)


class Inputs:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_input(self.spark, self.data_dir, name)
        raise AttributeError(name)
