"""Sources, sinks, catalog tables and the small operators on their own."""

import uuid

import pytest
from pyspark.errors import PySparkException

from tests.conftest import bag, folder
from tidewater import sales
from tidewater.operators.columns import convert_types, map_columns
from tidewater.operators.dimensions import (key_lookup, known_members, latest_members, new_members,
                                            next_key)
from tidewater.operators.upsert import dimension_upsert, upsert_by_key
from tidewater.plans.loads import ingest_csv_files
from tidewater.session import checkpoint_root
from tidewater.sources import catalog
from tidewater.sources.files import (csv_scan, parquet_append, parquet_exists, parquet_scan,
                                     parquet_sink, sql_path_scan)


def scratch(spark):
    return f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex[:12]}"


def test_parquet_round_trip_and_sql_on_path(spark):
    path = scratch(spark) + "/t"
    df = spark.read.parquet(folder("sf0.001") + "/car_sales_source.parquet")
    assert not parquet_exists(spark, path)
    parquet_sink(df, path)
    parquet_append(df.limit(5), path)
    assert parquet_scan(spark, path, sales.SOURCE_SCHEMA).count() == df.count() + 5
    assert sql_path_scan(spark, path, "COUNT(*) AS n").first()["n"] == df.count() + 5


def test_csv_files_map_by_header(spark, tmp_path):
    # Made up for the test: two files with their columns in different orders.
    (tmp_path / "a.csv").write_text(
        "Branch_ID,Dealer_ID,Model_ID,Revenue,Units_Sold,Date_ID,Day,Month,Year,BranchName,DealerName,Product_Name\r\n"
        'B1,D1,Alp-M1,900,3,DT00001,1,1,2021,North,"Hill, Vale & Co",Alpha\r\n')
    (tmp_path / "b.csv").write_text(
        "Product_Name,Year,Month,Day,Date_ID,Units_Sold,Revenue,Model_ID,Dealer_ID,Branch_ID,BranchName,DealerName\n"
        "Beta,2022,1,4,DT00003,4,800,Bet-M1,D2,B2,East,Lake Cars\n"
        "Beta,2022,1,4,DT00003,x,800,Bet-M1,D2,B2,East,Lake Cars\n")
    root = scratch(spark)
    ingest_csv_files(spark, str(tmp_path), f"{root}/source", f"{root}/quarantine")
    rows = bag(spark.read.parquet(f"{root}/source").collect())
    assert rows == bag([("B1", "D1", "Alp-M1", 900, 3, "DT00001", 1, 1, 2021, "North", "Alpha", "Hill, Vale & Co"),
                        ("B2", "D2", "Bet-M1", 800, 4, "DT00003", 4, 1, 2022, "East", "Beta", "Lake Cars")])
    assert [r["reason"] for r in spark.read.parquet(f"{root}/quarantine").collect()] == ["bad_number"]

    same_order = csv_scan(spark, str(tmp_path / "a.csv"))
    mapped = convert_types(map_columns(same_order, sales.CSV_COLUMN_MAP), sales.NUMERIC_TYPES)
    mapped = mapped.select(*sales.SOURCE_COLUMNS)
    assert mapped.columns == sales.SOURCE_COLUMNS
    assert mapped.first()["DealerName"] == "Hill, Vale & Co"


def test_convert_types_strict_and_lenient(spark):
    df = spark.createDataFrame([(" 12 ",), ("-3",), (None,), ("12.5",)], "v string")
    assert [r[0] for r in convert_types(df, {"v": "bigint"}, lenient=True).collect()] == [12, -3, None, None]
    with pytest.raises(PySparkException):
        convert_types(df, {"v": "bigint"}).collect()


def test_catalog_tables(spark):
    db = f"c{uuid.uuid4().hex[:8]}"
    root = scratch(spark)
    catalog.create_schema(spark, db)
    catalog.create_table(spark, f"{db}.dim_model", sales.DIM_MODEL.schema, path=f"{root}/dim_model")
    assert spark.table(f"{db}.dim_model").count() == 0
    rows = spark.createDataFrame([(1, "Alp-M1", "Alp")], sales.DIM_MODEL.schema)
    catalog.table_initial_load(rows, f"{db}.first", f"{root}/first")
    catalog.table_overwrite(rows.union(rows), f"{db}.first", f"{root}/first")
    assert catalog.table_scan(spark, f"{db}.first", ["Model_ID"]).count() == 2
    assert catalog.table_or_empty(spark, f"{db}.absent", sales.DIM_MODEL.schema).count() == 0
    assert catalog.table_or_empty(spark, None, sales.DIM_MODEL.schema, path=f"{root}/first").count() == 2
    catalog.drop_table(spark, f"{db}.first")
    assert not spark.catalog.tableExists(f"{db}.first")


def test_member_operators(spark):
    # Made up for the test: a prior dimension with a gap, a repeat and a NULL key.
    prior = spark.createDataFrame([(5, "B1", "old"), (9, "B2", "two"), (12, "B1", "dup"), (20, None, "x")],
                                  sales.DIM_BRANCH.schema)
    rows = spark.createDataFrame([("B1", "DT2", "new"), ("B1", "DT2", None), ("B3", "DT1", "three"),
                                  (None, "DT9", "nobody")], "Branch_ID string, Date_ID string, BranchName string")
    members = latest_members(rows, "Branch_ID", ["BranchName"], "Date_ID")
    assert bag(members.collect()) == bag([("B1", "new"), ("B3", "three")])
    lookup = key_lookup(members, prior, "Branch_ID", "dim_branch_id")
    assert bag(known_members(lookup, "dim_branch_id").collect()) == bag([("B1", "new", 5), ("B1", "new", 12)])
    assert [r[0] for r in new_members(members, prior, "Branch_ID").collect()] == ["B3"]
    assert next_key(prior, "dim_branch_id").first()[0] == 21
    assert next_key(prior.limit(0), "dim_branch_id").first()[0] == 1


def test_upserts(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    changes = spark.createDataFrame([(2, "B"), (3, "c")], "k bigint, v string")
    assert bag(dimension_upsert(target, changes, "k").collect()) == bag([(1, "a"), (2, "B"), (3, "c")])
    fact = spark.createDataFrame([(None, 1, 10), (1, 1, 20), (2, 2, 30)], "a bigint, b bigint, m bigint")
    new = spark.createDataFrame([(None, 1, 11), (None, 1, 12)], "a bigint, b bigint, m bigint")
    merged = upsert_by_key(fact, new, ["a", "b"])
    assert bag(merged.collect()) == bag([(1, 1, 20), (2, 2, 30), (None, 1, 11), (None, 1, 12)])
