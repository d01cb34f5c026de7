"""Key normalisation and composite series keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_key(c: Column) -> Column:
    """Trims surrounding blanks and upper-cases, so key case and padding don't matter."""
    return F.upper(F.trim(c))


def normalize_label(c: Column) -> Column:
    """Trims and lower-cases a free-text label such as a region name."""
    return F.lower(F.trim(c))


def series_id(store: Column, sku: Column, sep: str = "_") -> Column:
    """store || sep || sku; NULL when either part is NULL (concat, not concat_ws)."""
    return F.concat(store, F.lit(sep), sku)
