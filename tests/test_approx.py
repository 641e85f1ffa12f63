"""Estimates stay within 5% of the exact counts."""

import os

from tunestar.plans import quality, reports


def test_daily_listener_estimates(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    exact = {r["day"]: r["listeners"] for r in reports.daily_active_listeners(spark, root).collect()}
    approx = {r["day"]: r["listeners_estimate"] for r in reports.approx_daily_listeners(spark, root).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_column_estimates(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    exact = {r["column_name"]: r["distinct_values"] for r in quality.column_cardinality(spark, root).collect()}
    approx = {r["column_name"]: r["distinct_estimate"] for r in quality.approx_column_cardinality(spark, root).collect()}
    assert set(exact) == set(approx) and len(exact) == 19
    for col, n in exact.items():
        assert abs(approx[col] - n) <= 0.05 * n, col
