"""Shared stages of the jobs: the clean raw table R and the curated fact F."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.curate import FACT_COLUMNS, curate
from ..session import checkpoint_root
from ..sources import tables
from ..sources.ingest import clean_sales, latest_by_month, split_rejected
from ..sources.readers import read_input, table_path

FACT_TABLE = "fact_sales_daily"


class Stages:
    """Lazily built inputs and shared stages of one data folder.

    The curated fact is read from the table that curate_fact_sales_daily published (pruned by date)
    if that table was built from the same input files; otherwise it is built from the raw feed.
    `published_root` names another folder of tables, whose fact is taken as it is.
    """

    def __init__(self, spark: SparkSession, data_dir: str, published_root: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.published_root = published_root

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    @cached_property
    def raw(self) -> DataFrame:
        return self.table("store_sku_daily")

    @cached_property
    def store_dim(self) -> DataFrame:
        return self.table("store_dim")

    @cached_property
    def sku_dim(self) -> DataFrame:
        return self.table("sku_dim")

    @cached_property
    def holidays(self) -> DataFrame:
        return self.table("holiday_calendar")

    @cached_property
    def interval_forecast(self) -> DataFrame:
        return self.table("interval_forecast")

    @cached_property
    def quantile_forecast(self) -> DataFrame:
        return self.table("quantile_forecast")

    @cached_property
    def clean(self) -> DataFrame:
        """R: normalised keys, NULL units quarantined, one current row per key."""
        return clean_sales(self.raw)

    @cached_property
    def fact(self) -> DataFrame:
        """F: the curated 32-column daily fact."""
        root = self.published_root or tables_root(self.spark)
        current = tables.latest_commit(self.spark, root, FACT_TABLE)
        if current is not None and (self.published_root or current.description == self.fact_description):
            return tables.read_commit(self.spark, root, FACT_TABLE, current).select(*FACT_COLUMNS)
        return self.built_fact

    @cached_property
    def built_fact(self) -> DataFrame:
        """F, built from the raw feed."""
        return curate(self.clean, self.store_dim, self.sku_dim)

    @cached_property
    def fact_by_month(self) -> DataFrame:
        """F, built from the raw feed in the order in which it is stored."""
        return curate(latest_by_month(split_rejected(self.raw)[0]), self.store_dim, self.sku_dim)

    @cached_property
    def fact_description(self) -> str:
        """Names the input files of F by a digest of their paths, sizes and times; no file is opened."""
        files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", True)
                 .load([table_path(self.data_dir, name) for name in ("store_sku_daily", "store_dim", "sku_dim")])
                 .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h")))
        n, digest = files.agg(F.count("h"), F.sum("h")).first()
        return f"Curated daily store-SKU sales with store and SKU attributes, from {n} files with digest {digest}"


def tables_root(spark: SparkSession) -> str:
    """Where jobs publish their tables: the folder named by the setting spark.demandcast.tables.dir, which
    should outlive the session, or else one under the session's checkpoint root."""
    root = spark.conf.get("spark.demandcast.tables.dir", None)
    return root.rstrip("/") if root else f"{checkpoint_root(spark).rstrip('/')}/tables"


def publish(df: DataFrame, name: str, partition_by: list | None = None, sort_by: list | None = None,
            description: str | None = None, dealt: bool = False) -> DataFrame:
    """Writes `df` as a new version of table `name` and returns the committed table."""
    spark = df.sparkSession
    root = tables_root(spark)
    tables.write_table(df, root, name, partition_by, sort_by, description, dealt=dealt)
    return tables.read_table(spark, root, name)
