"""Approximate aggregates stay inside their bounds; relational plans stay in the JVM and prune."""

from demandcast.plans import analytics_jobs, evaluation_jobs
from demandcast.plans.reference_sql import with_shared

import oracle


def exact(data_dir, sql):
    return oracle.duck(data_dir, with_shared(sql))


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {r.category: r for r in analytics_jobs.approx_distinct_series_by_category(spark, sf001).collect()}
    ex = exact(sf001, "SELECT category, COUNT(DISTINCT store_id || '|' || sku_id) AS s, COUNT(DISTINCT store_id) AS t "
                      "FROM fact GROUP BY category")
    for rec in ex.itertuples():
        g = got[rec.category]
        assert abs(g.approx_series - rec.s) <= 0.05 * rec.s and abs(g.approx_stores - rec.t) <= 0.05 * rec.t


def test_approx_quantiles_rank_error(spark, sf001):
    got = {r.category: r for r in analytics_jobs.approx_units_quantiles_by_category(spark, sf001).collect()}
    vals = exact(sf001, "SELECT category, units_sold FROM fact WHERE units_sold IS NOT NULL")
    for cat, grp in vals.groupby("category", dropna=False):
        s = sorted(grp["units_sold"].tolist())
        n = len(s)
        g = got[cat]
        assert g.n == n
        for q, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            lo = sum(1 for x in s if x < v)
            hi = sum(1 for x in s if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def explain(df) -> str:
    """The formatted physical plan, captured from DataFrame.explain."""
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_fact_scan_prunes_columns_and_broadcasts_dimensions(spark, sf001):
    df = analytics_jobs.promo_lift_by_category(spark, sf001)
    text = explain(df)
    assert "BroadcastHashJoin" in text
    assert "ReadSchema: struct<sale_date:date,store_id:string,sku_id:string,units_sold:bigint" in text
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_holdout_filter_reaches_the_scan(spark, sf001):
    df = evaluation_jobs.evaluate_per_series_forecast(spark, sf001)
    text = explain(df)
    # The date range reaches the raw scan through the key dedupe; the units filter must not,
    # since it applies to the row the dedupe chooses.
    assert "GreaterThanOrEqual(sale_date,2025-01-01), LessThanOrEqual(sale_date,2025-01-28)" in text
