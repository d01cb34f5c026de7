"""Jobs that select series and build the model input tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import curate as curate_ops
from ..operators import selection
from ..operators.covariate import history_features as history_ops
from ..session import checkpoint_root
from ..sources import ingest
from .base import FACT_TABLE, Stages, publish, tables_root

FACT_PARTITIONS = ["sale_year", "sale_month"]


def ingest_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental, restartable load of the raw feed into the clean raw table R.

    Rows ingested after the persisted high-water mark are merged into the clean
    table; rejected rows are quarantined with a reason.  Rerunning is a no-op.  Each raw path
    has its own clean table, which a later session finds again in a lasting table folder.
    """
    raw_path = f"{data_dir.rstrip('/')}/store_sku_daily.parquet"
    root = f"{tables_root(spark)}/ingest-{hashlib.sha256(raw_path.encode()).hexdigest()[:16]}"
    ingest.ingest_incremental(spark, raw_path, root)
    return ingest.read_clean(spark, root)


def curate_fact_sales_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds and publishes the curated fact F, partitioned by date and sorted by store and SKU."""
    s = Stages(spark, data_dir)
    f = publish(s.fact_by_month, FACT_TABLE, FACT_PARTITIONS, ingest.KEY, s.fact_description, dealt=True)
    return f.select(*curate_ops.FACT_COLUMNS)


def select_top_skus(spark: SparkSession, data_dir: str, n: int = 200) -> DataFrame:
    """SKUs ranked by 2024 revenue, rank <= n kept with ties, published as the top-SKU table."""
    top = selection.top_by_rank(Stages(spark, data_dir).fact, "sku_id", 2024, n)
    return publish(top, "top_skus")


def top_skus_per_category(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """SKUs ranked by 2024 revenue within each category, top n kept with ties."""
    return selection.top_by_rank_within(Stages(spark, data_dir).fact, "category", "sku_id", 2024, n) \
        .select("category", "sku_id", "rev_2024", "category_rank")


def top_stores_by_revenue(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """The n stores with the most 2024 revenue, ties broken by store id."""
    return selection.top_by_limit(Stages(spark, data_dir).fact, "store_id", 2024, n) \
        .select("store_id", "rev_2024", "rank_pos")


def univariate_training_frame(s: Stages, n: int = 200, extra: tuple = ()) -> DataFrame:
    """Daily units of the top-n SKUs in every store for 2020-2024 (not written)."""
    checkpoint_root(s.spark)
    top = selection.top_by_rank(s.fact, "sku_id", 2024, n).checkpoint()  # a short list, ranked once for all that follows
    return selection.univariate_training_set(s.fact, top, extra=extra)


def build_univariate_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the per-series training table, partitioned by sale year and sorted by series."""
    train = univariate_training_frame(Stages(spark, data_dir)).withColumn("sale_year", F.year("sale_date"))
    out = publish(train, "univariate_training_data", ["sale_year"], ["store_id", "sku_id", "sale_date"])
    return out.select("sale_date", "store_id", "sku_id", "units_sold")


def covariate_training_frame(s: Stages) -> DataFrame:
    """Top 30 stores x top 100 SKUs over 2020-2024 in the 18-column covariate layout (not written)."""
    checkpoint_root(s.spark)
    # Both rankings add up the same revenue; a row per series is all they need of it.
    sold = (s.fact.where("sale_year = 2024").groupBy("sale_year", "store_id", "sku_id")
            .agg(F.sum("net_revenue").alias("net_revenue")).checkpoint())
    top_stores = selection.top_by_limit(sold, "store_id", 2024, 30)
    top_skus = selection.top_by_limit(sold, "sku_id", 2024, 100)
    return selection.covariate_training_set(s.fact, top_stores, top_skus)


def build_covariate_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the covariate training table, partitioned by sale year and sorted by series."""
    t = covariate_training_frame(Stages(spark, data_dir)).withColumn("sale_year", F.year("sale_date"))
    out = publish(t, "covariate_training_data", ["sale_year"], ["store_id", "sku_id", "sale_date"])
    return out.select(*selection.COVARIATE_COLUMNS)


def prediction_request_frame(s: Stages) -> DataFrame:
    """180 calendar days of context plus the 28 future days with known covariates and a NULL target."""
    return selection.prediction_request(covariate_training_frame(s), s.fact)


def build_prediction_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the prediction request, partitioned by sale year and sorted by series_id."""
    r = prediction_request_frame(Stages(spark, data_dir)).withColumn("sale_year", F.year("sale_date"))
    out = publish(r, "prediction_request", ["sale_year"], ["series_id", "sale_date"])
    return out.select(*selection.COVARIATE_COLUMNS)


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each covariate training row, count, mean and sd of the series' units over the 180 days before."""
    return history_ops(covariate_training_frame(Stages(spark, data_dir)))
