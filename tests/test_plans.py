"""Physical plans: pushed range filters, pruned columns, no Python in the hot path."""

from tests.conftest import folder
from tidewater.operators.incremental import watermark_filter
from tidewater.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filter_reaches_the_scan(spark):
    src = spark.read.parquet(folder("sf0.001") + "/car_sales_source.parquet")
    plan = _plan(watermark_filter(src, "Date_ID", "DT02000", "DT02200"))
    assert "GreaterThan(Date_ID,DT02000)" in plan and "LessThanOrEqual(Date_ID,DT02200)" in plan


def test_report_reads_only_its_columns(spark):
    plan = _plan(reports.units_by_year_branch(spark, folder("sf0.001")))
    assert "ReadSchema: struct<Units_sold:bigint,YEAR:int,BranchName:string>" in plan


def test_reports_stay_in_the_jvm(spark):
    for name in ("units_by_year_branch", "branch_cumulative_revenue", "model_category_share",
                 "dealer_branch_coverage", "approx_distinct_dealers_per_branch"):
        plan = _plan(getattr(reports, name)(spark, folder("sf0.001")))
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_aggregations_combine_before_the_shuffle(spark):
    plan = _plan(reports.units_by_year_branch(spark, folder("sf0.001")))
    assert "partial_sum" in plan


def test_batch_maximum_scans_only_rows_above_the_mark(spark):
    from tidewater.operators.incremental import high_water_mark
    src = spark.read.parquet(folder("sf0.001") + "/car_sales_source.parquet")
    plan = _plan(high_water_mark(watermark_filter(src, "Date_ID", "DT02100", None), "Date_ID"))
    assert "GreaterThan(Date_ID,DT02100)" in plan


def test_fact_merge_reads_only_touched_blocks(spark):
    import uuid

    from pyspark.sql import functions as F

    from tidewater.plans.warehouse import BLOCK_COLUMN, Warehouse
    from tidewater.session import checkpoint_root
    wh = Warehouse(spark, f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex[:12]}")
    wh.adopt(folder("sf0.001"), parts=("fact",))
    prior = spark.read.schema(wh.fact_schema).parquet(wh.fact_path).where(F.col(BLOCK_COLUMN).isin([3, 4]))
    plan = _plan(prior)
    pruning = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "date_block" in pruning
