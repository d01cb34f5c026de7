"""The published curated fact, brought up to date month by month.

The fact is built from the clean sales table, whose versions share the folders of months that
didn't change.  The months to build again are therefore those whose folders differ between the version
that the fact was built from, which its commit record names, and the current one.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.curate import FACT_COLUMNS, curate, sku_dimension, store_dimension
from . import ingest, tables

PARTITIONS = ["sale_year", "sale_month"]


def _month(path: str) -> str:
    return "/".join(path.rstrip("/").split("/")[-2:])


def _content(dimension: DataFrame) -> str:
    """A number for the rows of a dimension, whatever their order."""
    return str(dimension.agg(F.sum(F.xxhash64(*dimension.columns).cast("decimal(38,0)"))).first()[0])


def refresh_fact(spark: SparkSession, raw_path: str, store_dim: DataFrame, sku_dim: DataFrame, root: str,
                 name: str = "fact_sales_daily") -> tuple[tables.Commit | None, tables.Commit]:
    """Loads new raw files, builds the fact's changed months again and publishes them with the untouched ones.

    Returns the fact's version before and after, which are the same if there was nothing new.  One commit record
    switches versions, so readers see the old fact or the new one.  A stop before it leaves the months to the
    next run.  Changed dimensions concern every month, so all are built again then, from the clean sales.
    """
    ingest.ingest_incremental(spark, raw_path, root)
    clean = tables.latest_commit(spark, root, ingest.CLEAN_TABLE)
    before = tables.latest_commit(spark, root, name)
    dimensions = f"{_content(store_dimension(store_dim))} {_content(sku_dimension(sku_dim))}"
    source = f"dimensions {dimensions}|clean sales {clean.version}"
    if before is not None and before.description == source:
        return before, before
    built_from, kept = set(), []
    if before is not None and before.description.startswith(f"dimensions {dimensions}|"):
        version = before.description.rsplit(" ", 1)[1]
        built_from = set(tables.latest_commit(spark, root, ingest.CLEAN_TABLE, version).paths)
        changed = {_month(p) for p in built_from ^ set(clean.paths)}
        kept = [p for p in before.paths if _month(p) not in changed]
    new = [p for p in clean.paths if p not in built_from]
    sales = tables.read_commit(spark, root, ingest.CLEAN_TABLE, replace(clean, paths=new))
    # The clean files hold slices of months already.  Sorting before the attributes are joined moves narrow rows.
    sales = sales.withColumns({c: F.col(c).cast("long") for c in PARTITIONS}).sortWithinPartitions(*PARTITIONS, *ingest.KEY)
    fact = curate(sales, store_dim, sku_dim)
    version = tables.new_version()
    folder = tables.write_data(fact, root, name, version, PARTITIONS, ingest.KEY, dealt=True)
    # A month may have no row of a known store and SKU, and then it has no folder.
    months = spark.read.schema(fact.schema).parquet(folder).select(*PARTITIONS).distinct().collect()
    paths = kept + [f"{folder}/sale_year={m.sale_year}/sale_month={m.sale_month}" for m in months]
    tables.commit(spark, root, name, version, paths, description=source, schema=fact.schema, partition_by=PARTITIONS)
    return before, tables.latest_commit(spark, root, name, version)


def monthly_changes(spark: SparkSession, root: str, before: tables.Commit | None, after: tables.Commit,
                    name: str = "fact_sales_daily") -> DataFrame:
    """What changed between two versions of the fact, for each month with new or restated keys.

    Only folders that one version has and the other hasn't are read.
    """
    old_paths = before.paths if before else []

    def rows(paths: list, side: str) -> DataFrame:
        part = tables.read_commit(spark, root, name, replace(after, paths=paths))
        return part.select("store_id", "sku_id", "sale_date", F.struct("units_sold", "net_revenue").alias(side))

    joined = rows([p for p in old_paths if p not in after.paths], "old").join(
        rows([p for p in after.paths if p not in old_paths], "new"), ["store_id", "sku_id", "sale_date"], "full")
    old, new = F.col("old"), F.col("new")
    months = joined.groupBy(F.trunc("sale_date", "month").alias("month_start")).agg(
        F.count("old").alias("rows_before"), F.count("new").alias("rows_after"),
        F.count_if(old.isNull()).alias("n_inserted"),
        F.count_if(old.isNotNull() & new.isNotNull() & ~old.eqNullSafe(new)).alias("n_restated"),
        F.coalesce(F.sum("old.units_sold"), F.lit(0)).alias("units_before"),
        F.coalesce(F.sum("new.units_sold"), F.lit(0)).alias("units_after"))
    return months.where("n_inserted > 0 or n_restated > 0")


def read_fact(spark: SparkSession, root: str, name: str = "fact_sales_daily") -> DataFrame:
    return tables.read_table(spark, root, name).select(*FACT_COLUMNS)
