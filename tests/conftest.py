import datetime as dt
import os
import sys
import tempfile
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark():
    from demandcast.session import get_session
    s = get_session("local[8]", "demandcast-tests", shuffle_partitions=8,
                    extra={"spark.driver.memory": "8g"})
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dc-tests-", dir="/tmp"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return str(data_root.parent / "odd") if (data_root.parent / "odd").exists() else str(data_root / "odd")


@pytest.fixture(scope="session")
def panel(spark):
    """Forty made-up series over 300 days, each from a region of its own; every second one varies ten times as much."""
    rng, last = np.random.default_rng(4), dt.date(2024, 12, 31)
    rows = [(f"S{i}_K", f"S{i}", "K", last - dt.timedelta(n), float(50 + rng.normal() * (10 if i % 2 else 1)), f"region {i}")
            for i in range(40) for n in range(300)]
    days = spark.createDataFrame(rows, "series_id string, store_id string, sku_id string, sale_date date, units_sold double, region string")
    flat = {"promo_flag": 0, "price": 2.0, "weather_temp_f": 60.0, "is_holiday": 0, "is_weekend": 0, "regular_price": 2.0,
            "category": "a", "store_format": "b", "lifecycle": "c", "brand": "d"}
    return days.withColumns({k: F.lit(v) for k, v in flat.items()}).withColumns(
        {"day_of_week": F.dayofweek("sale_date"), "sale_month": F.month("sale_date")}).checkpoint()
