"""Raw-sales ingest: normalised keys, quarantined rows, one current row per key.

The raw feed repeats loads, restates keys with later loads and pads or
lower-cases some keys.  The clean table keeps, per (store_id, sku_id,
sale_date), the row with the greatest ingested_at; ties go to the greater
units_sold, then the greater net_revenue, then the row with more of price,
weather_temp_f and promo_flag filled in.  The choice is a max over a struct, so
Spark computes it with a partial (map-side) aggregate and a single shuffle on
the key, and the result does not depend on file or row order.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import normalize_key
from . import tables
from .readers import read_raw_sales

KEY = ["store_id", "sku_id", "sale_date"]
CLEAN_COLUMNS = ["sale_date", "store_id", "sku_id", "units_sold", "net_revenue", "price",
                 "weather_temp_f", "promo_flag", "ingested_at"]


def normalize_keys(raw: DataFrame) -> DataFrame:
    """Trims and upper-cases store_id and sku_id before anything else."""
    return (raw.withColumn("store_id", normalize_key(F.col("store_id")))
               .withColumn("sku_id", normalize_key(F.col("sku_id"))))


def reject_reason():
    """Why a raw row is quarantined, or NULL when it is accepted."""
    return (F.when(F.col("store_id").isNull() | F.col("sku_id").isNull() | F.col("sale_date").isNull(),
                   F.lit("null_key"))
             .when(F.col("units_sold").isNull(), F.lit("null_units"))
             .when(F.col("ingested_at").isNull(), F.lit("null_ingested_at")))


def split_rejected(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantined rows with a `reason` column), keys already normalised."""
    tagged = normalize_keys(raw).withColumn("reason", reject_reason())
    accepted = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return accepted, rejected


def _preference():
    """Ordering struct: greater is preferred; NULL fields sort lowest."""
    filled = (F.col("price").isNotNull().cast("int") + F.col("weather_temp_f").isNotNull().cast("int")
              + F.col("promo_flag").isNotNull().cast("int"))
    return F.struct(
        F.col("ingested_at").alias("ingested_at"),
        F.col("units_sold").alias("units_sold"),
        F.col("net_revenue").alias("net_revenue"),
        filled.alias("n_filled"),
        F.col("price").alias("price"),
        F.col("weather_temp_f").alias("weather_temp_f"),
        F.col("promo_flag").alias("promo_flag"),
    )


def latest_per_key(accepted: DataFrame, months: tuple = ()) -> DataFrame:
    """One current row per (store_id, sku_id, sale_date); `months` names columns made from the date to carry along."""
    best = accepted.groupBy(*months, *KEY).agg(F.max(_preference()).alias("b"))
    return best.select(
        *months,
        "sale_date", "store_id", "sku_id",
        F.col("b.units_sold").alias("units_sold"),
        F.col("b.net_revenue").alias("net_revenue"),
        F.col("b.price").alias("price"),
        F.col("b.weather_temp_f").alias("weather_temp_f"),
        F.col("b.promo_flag").alias("promo_flag"),
        F.col("b.ingested_at").alias("ingested_at"),
    )


#: A table of sales is stored by month, and by store, SKU and day within a month.
MONTH = ("sale_year", "sale_month")


def latest_by_month(accepted: DataFrame) -> DataFrame:
    """One current row per key, with its month, dealt to tasks and sorted as a table of sales is stored.

    The rows are shuffled once, for the choice of the current row and for the layout of the table.
    """
    dated = accepted.withColumns({"sale_year": F.year("sale_date").cast("long"), "sale_month": F.month("sale_date").cast("long")})
    return latest_per_key(dated.repartitionByRange(*MONTH, *KEY), MONTH)


def clean_sales(raw: DataFrame) -> DataFrame:
    """The clean raw table R: normalised keys, NULL units dropped, one current row per key."""
    accepted, _ = split_rejected(raw)
    return latest_per_key(accepted)


def quarantine(raw: DataFrame) -> DataFrame:
    """Rows rejected by the ingest with the reason, keys normalised."""
    _, rejected = split_rejected(raw)
    return rejected


# --- incremental, restartable load -------------------------------------------------

CLEAN_TABLE = "sales_clean"


FILES = "path string, length bigint, modificationTime timestamp"


def unseen_files(spark: SparkSession, raw_path: str, root: str, clean_table: str = CLEAN_TABLE) -> DataFrame:
    """Files under `raw_path` that no committed load has read, or that have changed since; no file is opened."""
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(raw_path)
              .select("path", "length", "modificationTime"))
    versions = _committed_with(spark, root, clean_table, FILES_MARK)
    if not versions:
        return listed
    seen = spark.read.schema(FILES).parquet(*[_side_path(root, clean_table, "files", v) for v in versions])
    return listed.join(seen, ["path", "length", "modificationTime"], "left_anti")


def ingest_incremental(spark: SparkSession, raw_path: str, root: str, clean_table: str = CLEAN_TABLE) -> dict:
    """Loads the raw files that no earlier load has read into the clean table.

    What counts is the record of loaded files, so that late files are found whatever the stamps of
    their rows, and a run without new files reads no sales.  Only months with new rows are written again; the others
    are reused by reference.  One commit record publishes the new version, its rejected rows and
    the files it has read, so a run that stops half-way leaves no trace and the next run repeats it.
    """
    files = unseen_files(spark, raw_path, root, clean_table).collect()  # names only
    prev = tables.latest_commit(spark, root, clean_table)
    if not files and prev is not None:
        return {"version": prev.version, "high_water_mark": prev.high_water_mark, "touched_months": []}
    if prev is None:
        new_raw = read_raw_sales(spark, raw_path)
    else:
        new_raw = read_raw_sales(spark, *[f["path"] for f in files])
    return merge_batch(spark, new_raw, root, clean_table, files=spark.createDataFrame(files, FILES))


def merge_batch(spark: SparkSession, new_raw: DataFrame, root: str, clean_table: str = CLEAN_TABLE,
                batch_tag: str | None = None, files: DataFrame | None = None) -> dict:
    """Upserts raw rows into the clean table by key, keeping the preferred row per key.

    `batch_tag` names the input batch; when the latest commit already carries
    it (a replay after a stop between commit and acknowledgement) nothing is
    written, so each batch lands exactly once.  `files` names the files of the batch for the record.
    """
    prev = tables.latest_commit(spark, root, clean_table)
    unchanged = {"version": prev.version if prev else None,
                 "high_water_mark": prev.high_water_mark if prev else None, "touched_months": []}
    if batch_tag is not None and prev is not None and prev.description and \
            prev.description.split("|")[-1] == batch_tag:
        return unchanged
    # One pass over the new rows gives the high-water mark, the touched months
    # (a few dozen values) and whether anything is rejected.
    tagged = normalize_keys(new_raw).withColumn("reason", reject_reason())
    month = F.year("sale_date") * 100 + F.month("sale_date")
    stats = tagged.agg(
        F.max("ingested_at").alias("m"), F.count(F.lit(1)).alias("n"),
        F.collect_set(F.when(F.col("reason").isNull(), month)).alias("months"),
        F.count_if(F.col("reason").isNotNull()).alias("n_rejected")).first()
    if not stats["n"] and files is None:
        return unchanged
    marks = [m for m in (stats["m"], prev.high_water_mark if prev else None) if m is not None]
    high_water_mark = max(marks, default=None)

    accepted = tagged.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)
    touched = sorted(stats["months"])
    folders = [f"sale_year={m // 100}/sale_month={m % 100}" for m in touched]
    old_paths = prev.paths if prev else []
    replaced = [p for p in old_paths if p.endswith(tuple(folders))] if folders else []
    if replaced:
        old = tables.read_commit(spark, root, clean_table, replace(prev, paths=replaced))
        accepted = accepted.unionByName(old.select(*CLEAN_COLUMNS))
    merged = latest_by_month(accepted)
    version, new_paths = tables.new_version(), []
    if touched:
        data_root = tables.write_data(merged, root, clean_table, version, partition_by=list(MONTH), sort_by=KEY, dealt=True)
        new_paths = [f"{data_root}/{folder}" for folder in folders]
    # Rejected rows and names of files go next to the version they belong to and become visible with
    # the same commit record, so a stop between the writes cannot duplicate them.
    marks = []
    if stats["n_rejected"]:
        tagged.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(
            _side_path(root, clean_table, "quarantine", version))
        marks.append(QUARANTINE_MARK)
    if files is not None:
        files.write.mode("errorifexists").parquet(_side_path(root, clean_table, "files", version))
        marks.append(FILES_MARK)
    kept = [p for p in old_paths if p not in replaced]
    tables.commit(spark, root, clean_table, version, kept + new_paths, high_water_mark,
                  description=f"{' '.join(marks)}|{batch_tag or ''}", schema=merged.schema)
    return {"version": version, "high_water_mark": high_water_mark, "touched_months": touched}


QUARANTINE_MARK = "with_quarantine"
FILES_MARK = "with_files"


def _side_path(root: str, clean_table: str, kind: str, version: str) -> str:
    return f"{root.rstrip('/')}/{clean_table}/{kind}/version={version}"


def _committed_with(spark: SparkSession, root: str, clean_table: str, mark: str) -> list:
    """Committed versions whose description carries a mark."""
    if tables.latest_commit(spark, root, clean_table) is None:
        return []
    commits = spark.read.schema(tables.COMMIT_READ_SCHEMA).json(f"{root.rstrip('/')}/{clean_table}/_commits")
    return [r[0] for r in commits.where(F.col("description").contains(mark)).select("version").collect()]


def read_clean(spark: SparkSession, root: str, clean_table: str = CLEAN_TABLE) -> DataFrame:
    return tables.read_table(spark, root, clean_table).select(*CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, root: str, clean_table: str = CLEAN_TABLE) -> DataFrame | None:
    """Every quarantined row of every committed load, with its reason."""
    versions = _committed_with(spark, root, clean_table, QUARANTINE_MARK)
    if not versions:
        return None
    return spark.read.parquet(*[_side_path(root, clean_table, "quarantine", v) for v in versions])
