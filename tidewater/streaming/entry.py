"""Streaming jobs as ``(spark, folder)`` entry points.

Each reads the folder's sales source as an append-only stream, runs until
everything available is processed (``availableNow``), and returns the result
read back from its sink. Work folders and checkpoints live under the shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater import sales
from tidewater.plans.warehouse import Warehouse
from tidewater.session import new_work_dir
from tidewater.streaming.jobs import (exact_file_pattern, read_stream_fact, source_stream,
                                      start_dedup_stream, start_silver_stream,
                                      read_units_report, start_star_schema_stream, start_units_report_stream)
from tidewater.operators.facts import business_key_view

SOURCE = "car_sales_source"


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    return source_stream(spark, exact_file_pattern(folder, SOURCE))


STREAM_BUILD_SILVER_SQL = """
SELECT *, split_part(Model_ID, '-', 1) AS model_category,
       CAST(Revenue AS DOUBLE) / NULLIF(Units_sold, 0) AS RevenuePerUnit
FROM car_sales_source
"""
STREAM_DEDUP_SOURCE_ROWS_SQL = "SELECT DISTINCT * FROM car_sales_source"
STREAM_UNITS_BY_YEAR_BRANCH_SQL = """
SELECT YEAR, BranchName, CAST(SUM(Units_sold) AS BIGINT) AS Total_Units
FROM car_sales_source GROUP BY YEAR, BranchName
"""
STREAM_LOAD_FACT_SALES_SQL = """
SELECT Revenue, CAST(Revenue AS DOUBLE) / NULLIF(Units_sold, 0) AS RevenuePerUnit, Units_sold,
       Date_ID, Model_ID, Branch_ID, Dealer_ID
FROM car_sales_source
"""


def stream_build_silver(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "stream_build_silver")
    query = start_silver_stream(_stream(spark, folder), f"{root}/silver", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(sales.SILVER_SCHEMA).parquet(f"{root}/silver")


def stream_dedup_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "stream_dedup_source_rows")
    query = start_dedup_stream(_stream(spark, folder), f"{root}/distinct", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(sales.SOURCE_SCHEMA).parquet(f"{root}/distinct")


def stream_units_by_year_branch(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "stream_units_by_year_branch")
    query = start_units_report_stream(_stream(spark, folder), f"{root}/report", f"{root}/checkpoint")
    query.awaitTermination()
    return read_units_report(spark, f"{root}/report").select("YEAR", "BranchName", "Total_Units")


def stream_load_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the source into empty gold tables; the fact in business-key view."""
    root = new_work_dir(spark, "stream_load_fact_sales")
    wh = Warehouse(spark, f"{root}/warehouse")
    query = start_star_schema_stream(_stream(spark, folder), wh, f"{root}/checkpoint")
    query.awaitTermination()
    dims = [(wh.read_dimension(d), d.business_key, d.surrogate_key) for d in sales.DIMENSIONS]
    return business_key_view(read_stream_fact(wh), dims, sales.FACT_MEASURES)
