"""Jobs that repair and enrich a warehouse between its loads."""

import os
import uuid

import pytest

from tests.conftest import bag
from tidewater import sales
from tidewater.plans import dimension_detail
from tidewater.plans.dimension_detail import branch_versions, with_calendar
from tidewater.plans.loads import ingest_csv_lines, open_quarantine, reload_repaired_lines
from tidewater.plans.units_report import read_report, store_share
from tidewater.plans.warehouse import Warehouse
from tidewater.sources.catalog import create_table, null_counts, restore_tables

SALE = "Branch_ID string, Date_ID string, BranchName string, Units_sold long, YEAR int, Month int, Day int"


def sale(branch, day, name, units=1, date=(2024, 1, 1)):
    return branch, day, name, units, *date


def test_branch_names_become_dated_versions(spark):
    rows = [sale("B1", "D0", None), sale("B1", "D1", "Oak"), sale("B1", "D2", " OAK"), sale("B1", "D3", None, None),
            sale("B1", "D4", "Elm", None), sale("B1", "D4", "Ash", 5), sale("B1", "D5", "oak"), sale("B1", None, "Fir"),
            sale(None, "D1", "Fir"), sale("B2", "D1", None), sale("b1", "D9", "", 2)]
    got = branch_versions(spark.createDataFrame(rows, SALE)).orderBy("Branch_ID", "valid_from").collect()
    assert [tuple(r) for r in got] == [("B1", "D1", "D4", "Oak", 3, 2), ("B1", "D4", "D5", "Elm", 2, 5),
                                       ("B1", "D5", None, "oak", 1, 1), ("b1", "D9", None, "", 1, 2)]


def test_calendar_takes_the_day_of_most_sales(spark):
    rows = [sale("B", "D1", "x", 1, d) for d in [(2024, 2, 1), (2024, 1, 9), (2024, 2, 1), (2024, 1, 9), (2023, 1, None)]]
    rows += [sale("B", "D2", "x", 1, d) for d in [(2024, 2, 31), (2024, 2, 31), (2024, 1, 1)]]
    dates = spark.createDataFrame([(7, "D1"), (3, "D1"), (4, "D2"), (5, "D3"), (6, None)], "dim_date_id long, Date_ID string")
    source = spark.createDataFrame(rows, SALE)
    once = with_calendar(dates, source)
    want = {(7, "D1", 2024, 1, 9), (3, "D1", 2024, 1, 9), (4, "D2", 2024, 2, 31), (5, "D3", None, None, None), (6, None, None, None, None)}
    assert bag(once.collect()) == bag(want) == bag(with_calendar(once, source).collect())


def test_a_batch_loaded_again_replaces_its_share(spark, tmp_path):
    path = f"{tmp_path}/report"
    assert read_report(spark, path).count() == 0
    first, second = (spark.createDataFrame([sale("B", "D", name, units) for name, units in rows], SALE)
                     for rows in ([("a", 1), ("b", None)], [("a", 2), ("a", 2), (None, 4)]))
    store_share(first, path, "first")
    for _ in range(2):
        store_share(second, path, "after D/1=%")
    assert bag(read_report(spark, path).collect()) == bag([(2024, "a", 5), (2024, "b", None), (2024, None, 4)])
    store_share(second.limit(0), path, "after D/1=%")
    assert bag(read_report(spark, path).collect()) == bag([(2024, "a", 1), (2024, "b", None)])


def test_restored_tables_have_statistics(spark, tmp_path):
    schema, path = f"restored_{uuid.uuid4().hex[:8]}", f"{tmp_path}/dim_date"
    spark.createDataFrame([(1, "D1"), (2, None), (3, None)], sales.DIM_DATE.schema).write.parquet(path)
    files = sorted(os.listdir(path))
    restore_tables(spark, schema, {"dim_date": path})
    create_table(spark, f"{schema}.stale", sales.DIM_DATE.schema, f"{tmp_path}/gone")
    for _ in range(2):
        restore_tables(spark, schema, {"dim_date": path, "stale": path})
        assert bag(null_counts(spark, schema, ["dim_date", "stale"]).collect()) == bag(
            [(t, c, 3, n) for t in ("dim_date", "stale") for c, n in (("dim_date_id", 0), ("Date_ID", 2))])
    assert sorted(os.listdir(path)) == files
    spark.conf.set("spark.sql.cbo.enabled", True)
    try:
        plan = spark.sql(f"EXPLAIN COST SELECT * FROM {schema}.dim_date").first()[0]
    finally:
        spark.conf.unset("spark.sql.cbo.enabled")
    assert "rowCount=3" in plan
    create_table(spark, f"{schema}.owned", sales.DIM_DATE.schema)
    with pytest.raises(ValueError):
        restore_tables(spark, schema, {"owned": path})


def test_repaired_lines_are_loaded_once(spark, tmp_path):
    source, quarantine = f"{tmp_path}/source", f"{tmp_path}/quarantine"
    schema, header = "file_name string, line_no long, line string", "Branch_ID,Revenue,Date_ID"
    lines = spark.createDataFrame([("f", 1, header), ("f", 2, "B1,5,D1"), ("f", 3, "B2,x,D1"), ("f", 4, "B3"), ("f", 5, "B4,y,D2"),
                                   ("g", 1, "Date_ID,Branch_ID,Revenue"), ("g", 2, "D3,B5,1.5")], schema)
    ingest_csv_lines(lines, source, quarantine)
    repaired = spark.createDataFrame([("f", 2, "B1,5,D1"), ("f", 3, "B2,7,D1"), ("f", 3, "B2,7,D1"), ("f", 4, "B3,z,D1"), ("g", 2, "D3,B5,2")], schema)
    for _ in range(2):  # a line never in the quarantine is not loaded, nor is one already repaired
        reload_repaired_lines(repaired, lines, source, quarantine)
        rows = spark.read.schema(sales.SOURCE_SCHEMA).parquet(source).select("Branch_ID", "Revenue", "Date_ID")
        assert bag(rows.collect()) == bag([("B1", 5, "D1"), ("B2", 7, "D1"), ("B5", 2, "D3")])
        left = open_quarantine(spark, source, quarantine)
        assert bag(left.select("file_name", "line_no", "reason").collect()) == bag([("f", 4, "field_count"), ("f", 5, "bad_number")])


def test_withdrawn_rows_leave_source_and_fact(spark, tmp_path):
    wh, path = Warehouse(spark, f"{tmp_path}/wh"), f"{tmp_path}/source"
    def rows(*cells):
        return spark.createDataFrame([(b, "DLR1", "Kia-M1", r, 2, d, 1, 1, 2024, None, "Kia", "x") for b, r, d in cells], sales.SOURCE_SCHEMA)
    rows(("B1", 8, "D1"), ("B1", 8, "D1"), ("B2", 4, "D1"), ("B3", 6, "D2"), ("B3", 6, None), ("B4", 9, "D3")).write.parquet(path)
    wh.full_reload(spark.read.schema(sales.SOURCE_SCHEMA).parquet(path))
    keys = bag(wh.read_dimension(sales.DIM_BRANCH).collect())
    wh.withdraw_rows(path, rows(("B1", 8, "D1"), ("B3", 6, "D2"), ("B3", 6, None)))
    assert bag(wh.read_dimension(sales.DIM_BRANCH).collect()) == keys
    left = spark.read.schema(sales.SOURCE_SCHEMA).parquet(path).select("Branch_ID", "Revenue", "Date_ID")
    assert bag(left.collect()) == bag([("B1", 8, "D1"), ("B2", 4, "D1"), ("B4", 9, "D3")])
    assert bag(wh.fact_business_view().select("Branch_ID", "Revenue", "Date_ID").collect()) == bag(left.collect())


def test_more_sales_are_spread_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(dimension_detail, "TASK_ROWS", 20)
    source = spark.createDataFrame([(f"B{i % 25}", f"DT{i:05d}", "North", 1) for i in range(200)],
                                   "Branch_ID string, Date_ID string, BranchName string, Units_sold bigint")
    versions = branch_versions(source)
    assert versions.rdd.getNumPartitions() == 10
    assert {r["sales"] for r in versions.collect()} == {8}
