"""demandcast: demand forecasting and forecast evaluation as Spark DataFrame jobs.

The package curates raw daily store x SKU sales into a wide fact table, selects
the series worth modelling, fits per-series statistical forecasts and a global
covariate-aware quantile forecast, and scores them on a shared holdout.

Layout:
    sources/    declared-schema readers, versioned atomic tables, incremental ingest
    functions/  column-expression helpers (calendar, keys, metrics, joins)
    operators/  DataFrame -> DataFrame transformations
    plans/      named jobs of (spark, data_dir) that read tables and compose operators
    streaming/  Structured Streaming ingest and running totals
"""

__version__ = "0.1.0"
