"""Writes small input folders for jobs that read a data folder."""

import datetime as dt

from demandcast.sources.schemas import TABLE_SCHEMAS


def day(text):
    return dt.date.fromisoformat(text)


def stamp(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def sale(date, store, sku, units, **more):
    """A made-up raw row; it arrives two days after the sale."""
    known = {"net_revenue": 2.0 * (units or 0), "price": 2.0, "weather_temp_f": 60.0, "promo_flag": 0}
    return {"sale_date": day(date), "store_id": store, "sku_id": sku, "units_sold": units, **known,
            "ingested_at": stamp(date) + dt.timedelta(days=2), **more}


def frame(spark, table, rows):
    """Rows given as dicts, with the table's schema; what a row leaves out is null."""
    schema = TABLE_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def write_inputs(spark, folder, **tables):
    for name, rows in tables.items():
        frame(spark, name, rows).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def store(store_id, region="West", **more):
    return {"store_id": store_id, "store_name": store_id, "region": region, "store_format": "satellite", **more}


def sku(sku_id, category="Snacks", **more):
    return {"sku_id": sku_id, "sku_name": sku_id, "category": category, "lifecycle": "full_history", **more}
