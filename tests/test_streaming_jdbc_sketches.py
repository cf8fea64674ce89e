"""Streaming, JDBC and approximate queries against their exact batch forms."""

import math
import uuid
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import bag, duck, folder
from tidewater.plans import loads, reports
from tidewater.plans.warehouse import add_silver_columns
from tidewater.streaming import entry as streaming

SMALL = "sf0.001"


def _source(spark, data=SMALL):
    return spark.read.parquet(folder(data) + "/car_sales_source.parquet")


def test_stream_silver_equals_batch(spark):
    got = streaming.stream_build_silver(spark, folder(SMALL))
    assert bag(got.collect()) == bag(add_silver_columns(_source(spark)).collect())


def test_stream_dedup_keeps_each_distinct_row_once(spark):
    got = streaming.stream_dedup_source_rows(spark, folder("odd"))
    assert bag(got.collect()) == bag(_source(spark, "odd").distinct().collect())


def test_stream_report_equals_batch(spark):
    got = streaming.stream_units_by_year_branch(spark, folder("odd"))
    assert bag(got.collect()) == bag(reports.units_by_year_branch(spark, folder("odd")).collect())


def test_stream_star_schema_keeps_every_row(spark):
    got = streaming.stream_load_fact_sales(spark, folder(SMALL))
    expected = add_silver_columns(_source(spark)).select(
        "Revenue", "RevenuePerUnit", "Units_sold", "Date_ID", "Model_ID", "Branch_ID", "Dealer_ID")
    assert bag(got.collect()) == bag(expected.collect())


def test_approx_distinct_dealers(spark):
    got = dict(reports.approx_distinct_dealers_per_branch(spark, folder("odd")).collect())
    exact = dict(duck(folder("odd")).sql(
        "SELECT Branch_ID, COUNT(DISTINCT Dealer_ID) FROM car_sales_source "
        "WHERE Branch_ID IS NOT NULL GROUP BY 1").fetchall())
    assert got.keys() == exact.keys()
    errors = [abs(got[k] - v) / v if v else got[k] for k, v in exact.items()]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_quantiles_rank_error(spark):
    con = duck(folder("odd"))
    for cat, p50, p90, p99 in reports.approx_revenue_quantiles_by_category(spark, folder("odd")).collect():
        values = sorted(r[0] for r in con.sql(
            "SELECT Revenue FROM car_sales_source WHERE Model_ID IS NOT NULL AND Revenue IS NOT NULL "
            "AND split_part(Model_ID, '-', 1) = $1", params=[cat]).fetchall())
        n = len(values)
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            first = values.index(v) + 1
            last = n - values[::-1].index(v)
            assert first <= q * n + 0.01 * n + 1 and last >= q * n - 0.01 * n - 1


def test_approx_top_models(spark):
    got = dict(reports.approx_top_models(spark, folder("odd")).collect())
    exact = dict(duck(folder("odd")).sql(
        "SELECT Model_ID, COUNT(*) FROM car_sales_source WHERE Model_ID IS NOT NULL GROUP BY 1").fetchall())
    n = sum(exact.values())
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= got.keys()
    assert all(exact[k] >= 0.005 * n for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.005 * n for k in got)


def test_sampled_units_within_bound(spark):
    exact = {y: (u, q) for y, u, q in duck(folder("odd")).sql(
        "SELECT YEAR, SUM(Units_sold), SUM(Units_sold * Units_sold) FROM car_sales_source "
        "WHERE YEAR IS NOT NULL GROUP BY 1").fetchall()}
    for seed in (1, 2):
        for year, est in reports.sampled_units_by_year(spark, folder("odd"), seed=seed).collect():
            units, squares = exact[year]
            assert abs(est - units) <= 4 * math.sqrt(99 * squares)


def test_forecast_shape(spark):
    rows = reports.forecast_branch_monthly_units(spark, folder(SMALL)).collect()
    branches = {r["Branch_ID"] for r in _source(spark).where(
        F.col("Branch_ID").isNotNull() & F.col("YEAR").isNotNull() & F.col("Month").between(1, 12)).collect()}
    assert {r["Branch_ID"] for r in rows} == branches
    assert Counter(r["Branch_ID"] for r in rows) == Counter({b: 3 for b in branches})
    assert all(r["forecast_units"] >= 0 for r in rows)
