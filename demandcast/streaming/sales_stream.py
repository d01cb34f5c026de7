"""Streaming ingest of raw sales files into the clean table, and running category totals.

Restated and late rows must replace earlier figures, which a watermark-based
aggregation would drop.  Each micro-batch is therefore merged into the
versioned clean table with `foreachBatch` (an upsert by key), and daily
category totals are recomputed only for the sale dates a batch touched.  The
stream's checkpoint plus the batch tag written in each table commit make a
restart resume exactly once: a replayed batch finds its tag already committed
and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.curate import sku_dimension
from ..sources import ingest, tables
from ..sources.schemas import RAW_SALES
from ..session import run_folder

TOTALS_TABLE = "daily_category_totals"
UPDATES_TABLE = "daily_category_total_updates"


def raw_stream(spark: SparkSession, source_dir: str, pattern: str = "store_sku_daily*.parquet",
               max_files_per_trigger: int = 1000) -> DataFrame:
    """Raw sales arriving in `source_dir`, read with the declared schema.

    What matches the pattern may be a file or a folder of part files.  A batch takes many files, because
    each one writes the months it touches again.
    """
    return (spark.readStream.schema(RAW_SALES)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(f"{source_dir.rstrip('/')}/{pattern}"))


def daily_category_totals(clean: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """Units, revenue and rows per sale date and category from clean rows (unknown SKUs dropped)."""
    skus = sku_dimension(sku_dim).select("sku_id", "category")
    return (clean.join(skus, "sku_id", "inner")
                 .groupBy("sale_date", "category")
                 .agg(F.sum("units_sold").alias("units"), F.sum("net_revenue").alias("revenue"),
                      F.count(F.lit(1)).alias("n_rows")))


def ingest_batch_writer(root: str, sku_dim: DataFrame | None = None):
    """foreachBatch function: upsert into the clean table, then refresh touched daily totals."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tag = f"batch-{batch_id}"
        ingest.merge_batch(spark, batch, root, ingest.CLEAN_TABLE, batch_tag=tag)
        if sku_dim is None:
            return
        # Each table names the last batch it holds, so a stop between two writes is made good here.
        logged = tables.latest_commit(spark, root, UPDATES_TABLE)
        if logged is not None and logged.description == tag:
            return
        touched = ingest.normalize_keys(batch).select("sale_date").distinct()
        clean = ingest.read_clean(spark, root)
        fresh = daily_category_totals(clean.join(touched, "sale_date", "left_semi"), sku_dim)
        prev = tables.latest_commit(spark, root, TOTALS_TABLE)
        if prev is None:
            merged = fresh
        else:
            old = tables.read_commit(spark, root, TOTALS_TABLE, prev)
            merged = old.join(touched, "sale_date", "left_anti").unionByName(fresh.select(*old.columns))
        # Totals are small (days x categories); the new version is written whole.
        tables.write_table(merged, root, TOTALS_TABLE, description=tag)
        # The refreshed rows are also emitted as an update log, one folder per batch.
        tables.append_version(fresh.withColumn("batch_id", F.lit(batch_id).cast("long")), root, UPDATES_TABLE,
                              description=tag)
    return write


def run_ingest_stream(spark: SparkSession, source_dir: str, root: str, sku_dim: DataFrame | None = None,
                      checkpoint: str | None = None) -> None:
    """Processes every file available now, then stops; rerunning resumes from the checkpoint."""
    q = (raw_stream(spark, source_dir).writeStream
         .foreachBatch(ingest_batch_writer(root, sku_dim))
         .option("checkpointLocation", checkpoint or f"{root}/_stream_checkpoint")
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()


def streaming_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the raw sales files of `data_dir` into a fresh clean table and returns it."""
    root = run_folder(spark, "stream-ingest")
    run_ingest_stream(spark, data_dir, root)
    return ingest.read_clean(spark, root)


def streaming_daily_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the raw sales files and returns the maintained daily category totals."""
    from ..sources.readers import read_input
    root = run_folder(spark, "stream-totals")
    run_ingest_stream(spark, data_dir, root, sku_dim=read_input(spark, data_dir, "sku_dim"))
    return tables.read_table(spark, root, TOTALS_TABLE).select("sale_date", "category", "units", "revenue", "n_rows")
