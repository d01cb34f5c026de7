"""Data-quality reports on the raw feed, the dimensions and stored scoring runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import MICROS_PER_DAY, days_since_midnight_utc, month_start
from ..functions.joins import checked_broadcast
from ..functions.keys import normalize_key
from ..sources.ingest import _preference
from .evaluate import parse_day, quantile_at

RAW_COLUMNS = ["sale_date", "store_id", "sku_id", "units_sold", "net_revenue", "price",
               "weather_temp_f", "promo_flag", "ingested_at"]
RULES = ["null_units", "negative_units", "null_price", "null_weather", "null_promo", "malformed_key",
         "unknown_store", "unknown_sku", "exact_duplicate", "restated", "late"]


def _late_micros():
    return (F.unix_micros("ingested_at") - F.unix_date("sale_date").cast("long") * F.lit(MICROS_PER_DAY))


def raw_quality(raw: DataFrame, store_dim: DataFrame, sku_dim: DataFrame) -> DataFrame:
    """One row per rule (always present): rows breaking it and their share of all rows.

    Every rule is a function of a row's own values, so the raw rows are first
    collapsed to distinct rows with their multiplicity (one scan and one shuffle);
    all counts are then weighted sums over those rows.
    """
    weighted = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_w"))
    ns, nk = normalize_key(F.col("store_id")), normalize_key(F.col("sku_id"))
    stores = checked_broadcast(store_dim.select(F.col("store_id").alias("_ds")).distinct())
    skus = checked_broadcast(sku_dim.select(F.col("sku_id").alias("_dk")).distinct())
    flagged = (weighted.withColumn("_ns", ns).withColumn("_nk", nk)
                       .join(stores, F.col("_ns") == F.col("_ds"), "left")
                       .join(skus, F.col("_nk") == F.col("_dk"), "left"))

    def n(pred):
        return F.coalesce(F.sum(F.when(pred, F.col("_w"))), F.lit(0)).cast("long")

    row_rules = flagged.agg(
        F.coalesce(F.sum("_w"), F.lit(0)).alias("_all"),
        n(F.col("units_sold").isNull()).alias("null_units"),
        n(F.col("units_sold") < 0).alias("negative_units"),
        n(F.col("price").isNull()).alias("null_price"),
        n(F.col("weather_temp_f").isNull()).alias("null_weather"),
        n(F.col("promo_flag").isNull()).alias("null_promo"),
        n(~(F.col("store_id").eqNullSafe(F.col("_ns")) & F.col("sku_id").eqNullSafe(F.col("_nk"))))
        .alias("malformed_key"),
        n(F.col("_ds").isNull()).alias("unknown_store"),
        n(F.col("_dk").isNull()).alias("unknown_sku"),
        F.coalesce(F.sum(F.col("_w") - 1), F.lit(0)).cast("long").alias("exact_duplicate"),
        n(_late_micros() > 2 * MICROS_PER_DAY).alias("late"))
    versions = (weighted.withColumn("store_id", ns).withColumn("sku_id", nk)
                        .groupBy(*RAW_COLUMNS).agg(F.sum("_w").alias("c"))
                        .groupBy("store_id", "sku_id", "sale_date")
                        .agg(F.count(F.lit(1)).alias("n_distinct"), F.sum("c").alias("n")))
    restated = versions.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("_all"),
                            F.coalesce(F.sum(F.when(F.col("n_distinct") > 1, F.col("n"))), F.lit(0))
                            .alias("restated"))

    def rule_rows(one_row: DataFrame, rules: list) -> DataFrame:
        stack = ", ".join(f"'{r}', CAST({r} AS BIGINT)" for r in rules)
        return one_row.selectExpr("_all", f"stack({len(rules)}, {stack}) AS (rule, n_rows)")

    parts = (rule_rows(row_rules, [r for r in RULES if r != "restated"])
             .unionByName(rule_rows(restated, ["restated"])))
    return parts.select("rule", "n_rows",
                        F.try_divide(F.col("n_rows").cast("double"), F.col("_all")).alias("share"))


def dimension_duplicates(dim: DataFrame, key: str, table_name: str) -> DataFrame:
    """Keys with more than one row, with the number of distinct full rows among them."""
    g = (dim.groupBy(*dim.columns).agg(F.count(F.lit(1)).alias("c"))
            .groupBy(key).agg(F.sum("c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
            .where(F.col("n_rows") > 1))
    return g.select(F.lit(table_name).alias("table_name"), F.col(key).cast("string").alias("key_value"),
                    F.col("n_rows").cast("long").alias("n_rows"),
                    F.col("n_distinct_rows").cast("long").alias("n_distinct_rows"),
                    (F.col("n_distinct_rows") > 1).alias("conflicting"))


def late_arrivals(raw: DataFrame) -> DataFrame:
    lag = days_since_midnight_utc(F.col("ingested_at"), F.col("sale_date"))
    return (raw.select(month_start(F.col("sale_date")).alias("month_start"), lag.alias("lag"))
               .groupBy("month_start")
               .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("lag") > 2).alias("n_late"),
                    F.max("lag").alias("max_lag_days"), F.count_if(F.col("lag") > 30).alias("n_over_30")))


def restated_keys(raw: DataFrame) -> DataFrame:
    """Keys with more than one distinct (normalised) row: first and final figures."""
    # Hash-partitioning on the key once serves both the exact-duplicate removal (equal rows
    # share a key) and the per-key aggregate, so the raw rows are shuffled a single time.
    norm = (raw.withColumn("store_id", normalize_key(F.col("store_id")))
               .withColumn("sku_id", normalize_key(F.col("sku_id")))
               .select(*RAW_COLUMNS)
               .repartition("store_id", "sku_id", "sale_date").distinct())
    earliest = F.min(F.struct(F.col("ingested_at"), F.col("units_sold").isNull(), F.col("units_sold")))
    final = F.max(F.when(F.col("units_sold").isNotNull(), _preference()))
    g = norm.groupBy("store_id", "sku_id", "sale_date").agg(
        F.count(F.lit(1)).alias("n_versions"), F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"), earliest.alias("_e"), final.alias("_f"))
    return g.where(F.col("n_versions") > 1).select(
        "store_id", "sku_id", "sale_date", "n_versions", "first_ingested_at", "last_ingested_at",
        F.col("_e.units_sold").alias("first_units"), F.col("_f.units_sold").alias("final_units"))


LEVELS = [0.1, 0.5, 0.9]


def quantile_run_checks(qf: DataFrame) -> DataFrame:
    """Per run: missing or unparsable values, crossing quantiles, value != P50, bad levels, bad dates."""
    pu = "predicted_units_sold"
    value = F.col(f"{pu}.value")
    parsed = value.try_cast("double")
    zipped = F.array_sort(F.arrays_zip(F.col(f"{pu}.quantile_values").alias("q"),
                                       F.col(f"{pu}.quantile_predictions").alias("p")))
    n = F.size(zipped)
    crossing = F.exists(F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
                        lambda i: (i <= n) & (F.element_at(zipped, i)["p"] < F.element_at(zipped, i - 1)["p"]))
    good_levels = F.col(f"{pu}.quantile_values") == F.array(*[F.lit(x) for x in LEVELS])
    good_date = F.col("sale_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & parse_day(F.col("sale_date")).isNotNull()
    return qf.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(value.isNull()).alias("n_null_value"),
        F.count_if(value.isNotNull() & parsed.isNull()).alias("n_unparsable"),
        F.count_if(F.coalesce(crossing, F.lit(False))).alias("n_crossing"),
        F.count_if(F.abs(parsed - quantile_at(0.5)) > 1e-6).alias("n_value_not_median"),
        F.count_if(~F.coalesce(good_levels, F.lit(False))).alias("n_bad_levels"),
        F.count_if(~F.coalesce(good_date, F.lit(False))).alias("n_bad_date"))
