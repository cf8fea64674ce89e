"""Inputs and interruptions that jobs must survive."""

import uuid

import pytest
from pyspark.sql import functions as F

from tests.conftest import folder
from tidewater import sales
from tidewater.plans import loads, reports
from tidewater.plans.warehouse import Warehouse
from tidewater.session import checkpoint_root
from tidewater.streaming.jobs import read_units_report, start_units_report_stream


@pytest.fixture
def place(spark):
    return f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex[:12]}"


def test_next_keys_of_absent_dimensions(spark, place):
    spark.range(0).write.parquet(f"{place}/other.parquet")
    assert {r["next_key"] for r in reports.next_surrogate_keys(spark, place).collect()} == {1}
    spark.createDataFrame([(6, "b", "n")], "dim_branch_id long, Branch_ID string, BranchName string") \
        .write.parquet(f"{place}/gold_dim_branch.parquet")
    got = {r["dimension"]: r["next_key"] for r in reports.next_surrogate_keys(spark, place).collect()}
    assert got == {"model": 1, "branch": 7, "dealer": 1, "date": 1}


def test_forecast_uses_whole_history_with_empty_months_as_zero(spark):
    # Branch a sells 10, 20, ..., 400 in 40 months; b sells 90 once, two months before the last.
    months = [("a", 2018 + i // 12, i % 12 + 1, 10 * (i + 1)) for i in range(40)] + [("b", 2021, 2, 90)]
    source = spark.createDataFrame(months, "Branch_ID string, YEAR int, Month int, Units_sold long")
    got = {(r["Branch_ID"], r["YEAR"], r["Month"]): r["forecast_units"]
           for r in reports.forecast_monthly_units_of(source).collect()}
    assert [round(got["a", 2021, m], 6) for m in (5, 6, 7)] == [410, 420, 430]
    # b is 90, 0, 0: level 30 in the middle month, falling by 45 a month.
    assert [got["b", 2021, m] for m in (5, 6, 7)] == [0, 0, 0]


def test_mark_survives_a_run_that_dies_while_it_is_replaced(spark, place, monkeypatch):
    wh = Warehouse(spark, place)
    wh.ensure()
    wh.write_mark("DT00010")
    copy = Warehouse._copy

    def dies(self, sources, schema, target, partition_by, dynamic):
        # What an overwrite leaves when it is killed: no rows and no commit marker.
        spark.range(0).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(target)
        raise RuntimeError("killed")

    monkeypatch.setattr(Warehouse, "_copy", dies)
    with pytest.raises(RuntimeError):
        wh.write_mark("DT00020")
    monkeypatch.setattr(Warehouse, "_copy", copy)
    again = Warehouse(spark, place)
    again.ensure()
    assert [r["last_load"] for r in again.read_state().collect()] == ["DT00020"]


def test_streamed_report_over_several_batches_and_a_repeated_one(spark, place):
    source = spark.read.parquet(f"{folder('sf0.001')}/car_sales_source.parquet").select(*sales.SOURCE_COLUMNS)

    def run():
        stream = spark.readStream.schema(sales.SOURCE_SCHEMA).parquet(f"{place}/in")
        start_units_report_stream(stream, f"{place}/report", f"{place}/checkpoint").awaitTermination()

    for part in range(3):
        source.where(F.pmod(F.hash("Branch_ID", "Date_ID", "Revenue"), F.lit(3)) == part).write.mode("append").parquet(f"{place}/in")
        run()
        # A later micro-batch that was killed while writing has no commit marker.
        spark.read.parquet(f"{place}/report/batch={part}").limit(1).write.mode("overwrite") \
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{place}/report/batch={part + 1}")
    got = read_units_report(spark, f"{place}/report").select("YEAR", "BranchName", "Total_Units")
    want = source.groupBy("YEAR", "BranchName").agg(F.sum("Units_sold").alias("Total_Units"))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
