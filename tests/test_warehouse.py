"""The two-batch load scenario, replays, resumes, catch-up and full reload."""

import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tests.conftest import bag, folder
from tidewater import sales
from tidewater.operators.numbering import dense_number
from tidewater.plans.loads import classify_lines, ingest_csv_lines, replay_file_history
from tidewater.plans.reports import units_by_year_branch_of
from tidewater.plans.warehouse import Warehouse
from tidewater.sources.files import parquet_exists, parquet_sink, read_table
from tidewater.session import checkpoint_root

LINES_SCHEMA = StructType([StructField("file_name", StringType()), StructField("line_no", LongType()),
                           StructField("line", StringType())])
HEADER = "Branch_ID,Dealer_ID,Model_ID,Revenue,Units_Sold,Date_ID,Day,Month,Year,BranchName,DealerName,Product_Name"
# Made up for the test: two small sales files.
BATCH_1 = [
    'B20,D1,Alp-M1,900,3,DT00001,1,1,2021,North,"Hill, Vale & Co",Alpha',
    'B30,D1,Alp-M2-X,700,2,DT00001,2,1,2021,South,"Hill, Vale & Co",Alpha',
    "B30,D2,SOLO,500,0,DT00002,3,1,2021,South,Lake Cars,Solo",
    "B30,D2,SOLO,400,1,DT00002,3,1,2021,South,Lake Cars,Solo",
]
BATCH_2 = [
    'B20,D1,Alp-M1,100,1,DT00002,3,1,2021,North,"Hill, Vale & Co",Alpha',
    "B20,D2,Bet-M1,800,4,DT00003,4,1,2022,North Star,Lake Cars,Beta",
    "B10,,Bet-M1,600,2,DT00004,5,1,2022,East,,Beta",
]


def scratch(spark) -> str:
    return f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex[:12]}"


def append_file(spark, source_path, name, rows):
    lines = [(name, i + 1, text) for i, text in enumerate([HEADER, *rows])]
    classified = classify_lines(spark.createDataFrame(lines, LINES_SCHEMA))
    assert classified.where("reason IS NOT NULL").count() == 0
    parquet_sink(classified.select(*sales.SOURCE_COLUMNS), source_path, mode="append")
    return spark.read.schema(sales.SOURCE_SCHEMA).parquet(source_path)


def dim_rows(wh, dim):
    return sorted(tuple(r) for r in wh.read_dimension(dim).collect())


def test_two_batches(spark):
    root = scratch(spark)
    wh = Warehouse(spark, f"{root}/warehouse", catalog=f"t{uuid.uuid4().hex[:8]}")
    source = append_file(spark, f"{root}/source", "one.csv", BATCH_1)
    wh.incremental_load(source)
    assert wh.read_state().first()["last_load"] == "DT00002"
    assert dim_rows(wh, sales.DIM_BRANCH) == [(1, "B20", "North"), (2, "B30", "South")]
    assert dim_rows(wh, sales.DIM_DEALER) == [(1, "D1", "Hill, Vale & Co"), (2, "D2", "Lake Cars")]
    assert dim_rows(wh, sales.DIM_MODEL) == [(1, "Alp-M1", "Alp"), (2, "Alp-M2-X", "Alp"), (3, "SOLO", "SOLO")]
    assert dim_rows(wh, sales.DIM_DATE) == [(1, "DT00001"), (2, "DT00002")]
    assert wh.read_fact().count() == 4
    assert not parquet_exists(spark, f"{wh.root}/staging/fact_new")  # a first load writes the fact once

    source = append_file(spark, f"{root}/source", "two.csv", BATCH_2)
    wh.incremental_load(source)
    assert wh.read_state().first()["last_load"] == "DT00004"
    assert dim_rows(wh, sales.DIM_BRANCH) == [(1, "B20", "North Star"), (2, "B30", "South"), (3, "B10", "East")]
    assert dim_rows(wh, sales.DIM_DEALER) == [(1, "D1", "Hill, Vale & Co"), (2, "D2", "Lake Cars")]
    assert dim_rows(wh, sales.DIM_MODEL)[-1] == (4, "Bet-M1", "Bet")
    assert dim_rows(wh, sales.DIM_DATE) == [(1, "DT00001"), (2, "DT00002"), (3, "DT00003"), (4, "DT00004")]
    expected_fact = [
        (900, 300.0, 3, 1, 1, 1, 1), (700, 350.0, 2, 1, 2, 2, 1), (500, None, 0, 2, 3, 2, 2),
        (400, 400.0, 1, 2, 3, 2, 2), (800, 200.0, 4, 3, 4, 1, 2), (600, 300.0, 2, 4, 4, 3, None)]
    assert bag(wh.read_fact().collect()) == bag(expected_fact)

    silver = spark.read.schema(wh.silver_schema).parquet(wh.silver_path)
    report = [tuple(r) for r in units_by_year_branch_of(silver).collect()]
    assert report == [(2021, "North", 3), (2021, "South", 3), (2022, "North Star", 4), (2022, "East", 2)]

    # A run with no new rows changes nothing.
    before = (bag(wh.read_fact().collect()), [dim_rows(wh, d) for d in sales.DIMENSIONS])
    wh.incremental_load(source)
    assert (bag(wh.read_fact().collect()), [dim_rows(wh, d) for d in sales.DIMENSIONS]) == before
    assert spark.table(f"{wh.catalog}_gold.dim_branch").count() == 3

    # A full reload also loads the late row and keeps every surrogate key.
    wh.full_reload(source)
    assert wh.read_fact().count() == 7
    assert dim_rows(wh, sales.DIM_BRANCH) == [(1, "B20", "North Star"), (2, "B30", "South"), (3, "B10", "East")]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_dense_numbering_ignores_partitioning(spark, partitions):
    keys = [(f"K{(i * 7919) % 1000:04d}",) for i in range(1000)]
    df = spark.createDataFrame(keys, "k string").repartition(5)
    got = dense_number(df, "k", 11, "n", partitions=partitions).collect()
    assert sorted((r["k"], r["n"]) for r in got) == [(k, 11 + i) for i, (k,) in enumerate(sorted(keys))]


def _fresh_copy(spark, data):
    root = scratch(spark)
    wh = Warehouse(spark, f"{root}/warehouse")
    wh.adopt(folder(data))
    source_path = f"{root}/source"
    parquet_sink(read_table(spark, folder(data), "car_sales_source").select(*sales.SOURCE_COLUMNS), source_path)
    return wh, source_path


def _later_rows(spark, source_path, hi):
    # Made up for the test: copies of real rows moved past the batch's upper bound.
    src = spark.read.schema(sales.SOURCE_SCHEMA).parquet(source_path)
    extra = src.where(F.col("Date_ID").isNotNull()).limit(50).withColumn("Date_ID", F.lit(hi + "9"))
    parquet_sink(extra, source_path, mode="append")


@pytest.mark.parametrize("stop_after", ["extract", "dim_model", "fact"])
def test_resume_after_stop(spark, stop_after):
    wh, source_path = _fresh_copy(spark, "sf0.001")
    source = spark.read.schema(sales.SOURCE_SCHEMA).parquet(source_path)
    bounds = wh.bounds(source)
    wh.extract(source, bounds)
    if stop_after != "extract":
        wh.build_silver(bounds)
        silver = wh.read_silver(bounds)
        for dim in sales.DIMENSIONS:
            wh.load_dimension(dim, silver)
            if stop_after == f"dim_{dim.name}":
                break
        else:
            wh.load_fact(silver)
    _later_rows(spark, source_path, bounds.hi)
    source = spark.read.schema(sales.SOURCE_SCHEMA).parquet(source_path)
    wh.incremental_load(source)

    clean, clean_source = _fresh_copy(spark, "sf0.001")
    _later_rows(spark, clean_source, bounds.hi)
    clean.incremental_load(spark.read.schema(sales.SOURCE_SCHEMA).parquet(clean_source))
    assert bag(wh.fact_business_view().collect()) == bag(clean.fact_business_view().collect())
    assert wh.read_state().first()[0] == clean.read_state().first()[0]


def fact_over_an_earlier_one(spark):
    """A warehouse whose two batches share a date block with the fact that an earlier one left."""
    root = scratch(spark)
    first = Warehouse(spark, f"{root}/first")
    source = append_file(spark, f"{root}/source", "one.csv", BATCH_1)
    first.incremental_load(source, hi="DT00001")
    earlier = first.read_fact()
    second = Warehouse(spark, f"{root}/second")
    for dim in sales.DIMENSIONS:
        second.write_dimension(dim, first.read_dimension(dim))
    parquet_sink(first.read_state(), second.state_path)
    return second, earlier, f"{root}/source"


def test_batches_in_one_block_over_an_earlier_fact(spark):
    second, earlier, source_path = fact_over_an_earlier_one(spark)
    second.incremental_load(spark.read.schema(sales.SOURCE_SCHEMA).parquet(source_path), earlier=earlier)
    source = append_file(spark, source_path, "two.csv", BATCH_2)
    second.incremental_load(source, earlier=earlier)
    root = scratch(spark)
    whole = Warehouse(spark, f"{root}/whole")
    for hi in ("DT00001", "DT00002", None):
        whole.incremental_load(source.where("not (Date_ID = 'DT00002' and Revenue = 100)"), hi=hi)
    got = bag(second.fact_over(earlier).collect())
    assert sum(got.values()) == 6 and got == bag(whole.read_fact().collect())


def test_late_days_are_reloaded(spark):
    wh, earlier, source_path = fact_over_an_earlier_one(spark)
    wh.incremental_load(spark.read.schema(sales.SOURCE_SCHEMA).parquet(source_path), earlier=earlier)
    source = append_file(spark, source_path, "two.csv", BATCH_2)
    wh.incremental_load(source, earlier=earlier)
    # Made up for the test: a late sale under an old name, of a dealer not seen before.
    source = append_file(spark, source_path, "late.csv", ["B20,D9,Alp-M1,50,1,DT00001,1,1,2021,Old North,New Cars,Alpha"])
    days = spark.createDataFrame([("DT00001",), ("DT00002",)], "Date_ID string")
    for _ in range(2):
        wh.reload_days(source, days, earlier)
        assert bag(wh.fact_business_view(earlier).select("Revenue", "Date_ID", "Branch_ID", "Dealer_ID").collect()) == bag(
            source.select("Revenue", "Date_ID", "Branch_ID", "Dealer_ID").collect())
        assert (1, "B20", "North Star") in dim_rows(wh, sales.DIM_BRANCH)
        assert dim_rows(wh, sales.DIM_DEALER)[-1] == (3, "D9", "New Cars")
        assert wh.read_state().first()["last_load"] == "DT00004"


def test_a_day_under_two_keys_leaves_its_other_block_empty(spark):
    wh, earlier, source_path = fact_over_an_earlier_one(spark)
    parquet_sink(spark.createDataFrame([(1, "DT00001", 0), (999, "DT00001", 1)], wh.stored_dimension_schema(sales.DIM_DATE)),
                 wh.dimension_path(sales.DIM_DATE), partition_by=["bucket"])
    twice = earlier.unionByName(earlier.withColumn("dim_date_id", F.lit(999).cast("long")))
    source = spark.read.schema(sales.SOURCE_SCHEMA).parquet(source_path)
    wh.reload_days(source, spark.createDataFrame([("DT00001",)], "Date_ID string"), twice)
    assert bag(wh.fact_over(twice).collect()) == bag(earlier.collect())


def files_of(spark, path):
    return set(spark.read.parquet(path).inputFiles())


def test_untouched_buckets_keep_their_files(spark):
    root = scratch(spark)
    wh = Warehouse(spark, f"{root}/warehouse", dimension_buckets=16)
    rows = [f"B{i},D1,Alp-M1,100,1,DT00001,1,1,2021,Branch {i},Dealer,Alpha" for i in range(60)]
    wh.incremental_load(append_file(spark, f"{root}/source", "one.csv", rows))
    path, dealers = wh.dimension_path(sales.DIM_BRANCH), wh.dimension_path(sales.DIM_DEALER)
    before, dealers_before = files_of(spark, path), files_of(spark, dealers)
    assert len(before) >= 12
    # All branches sell again; one has a new name and one is new.
    rows = [r.replace("DT00001", "DT00002") for r in rows[1:]] + [
        "B0,D1,Alp-M1,100,1,DT00002,1,1,2021,Renamed,Dealer,Alpha", "B99,D1,Alp-M1,100,1,DT00002,1,1,2021,New,Dealer,Alpha"]
    reopened = Warehouse(spark, f"{root}/warehouse", date_block=5)
    assert reopened.layout == (32, 16)
    reopened.incremental_load(append_file(spark, f"{root}/source", "two.csv", rows))
    after = files_of(spark, path)
    assert 1 <= len({os.path.dirname(f) for f in before - after}) <= 2 and files_of(spark, dealers) == dealers_before
    got = {r[1]: (r[0], r[2]) for r in dim_rows(reopened, sales.DIM_BRANCH)}
    assert len(got) == 61 and got["B0"] == (1, "Renamed") and got["B99"] == (61, "New")


def test_catch_up_equals_single_load(spark):
    stepwise, source_path = _fresh_copy(spark, "sf0.001")
    source = spark.read.schema(sales.SOURCE_SCHEMA).parquet(source_path)
    batches = stepwise.catch_up(source, dates_per_batch=60)
    assert len(batches) > 1
    single, _ = _fresh_copy(spark, "sf0.001")
    single.incremental_load(source)
    assert stepwise.read_state().first()[0] == single.read_state().first()[0]
    assert bag(stepwise.fact_business_view().collect()) == bag(single.fact_business_view().collect())


def test_interrupted_replacement_is_replayed(spark):
    root = scratch(spark)
    wh = Warehouse(spark, f"{root}/warehouse")
    source = append_file(spark, f"{root}/source", "one.csv", BATCH_1)
    wh.incremental_load(source)
    good = dim_rows(wh, sales.DIM_BRANCH)
    # Simulate an application that died halfway through replacing the branch
    # dimension: the replacement is logged as started and the table is wrong.
    staged = f"{root}/warehouse/staging/manual"
    parquet_sink(wh.read_dimension(sales.DIM_BRANCH), staged)
    wh._log_publish("interrupted", wh.dimension_path(sales.DIM_BRANCH), [staged],
                    sales.DIM_BRANCH.schema, None, False, "started")
    broken = spark.createDataFrame([(99, "X", "half written")], sales.DIM_BRANCH.schema)
    parquet_sink(broken, wh.dimension_path(sales.DIM_BRANCH))
    assert wh.recover() == 1
    assert dim_rows(wh, sales.DIM_BRANCH) == good
    assert wh.recover() == 0


def test_replay_equals_files_loaded_by_hand(spark):
    wh, source_path = _fresh_copy(spark, "sf0.001")
    lines = read_table(spark, folder("sf0.001"), "raw_sales_lines")
    for name in sorted(r[0] for r in lines.select("file_name").distinct().collect()):
        ingest_csv_lines(lines.where(F.col("file_name") == name), source_path, f"{wh.root}/quarantine")
        wh.incremental_load(spark.read.schema(sales.SOURCE_SCHEMA).parquet(source_path))
    assert bag(replay_file_history(spark, folder("sf0.001")).collect()) == bag(wh.fact_business_view().collect())
