"""Find and repair what loads left wrong in the gold tables.

Each job is a function of ``(spark, folder)`` like those of
:mod:`tidewater.plans.loads`; the given tables are only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import sales
from tidewater.operators.incremental import stored_mark
from tidewater.plans import loads
from tidewater.plans.loads import ALL_BUT_FACT, adopted_warehouse, earlier_fact, fresh_warehouse, ingest_csv_lines
from tidewater.plans.warehouse import BLOCK_COLUMN
from tidewater.sources.files import parquet_sink, read_table

MEASURES = ("rows", "units", "revenue")


def _totals(rows: DataFrame, key: str, side: str) -> DataFrame:
    return rows.groupBy(key).agg(F.count("*").alias(f"{side}_rows"), F.sum("Units_sold").alias(f"{side}_units"),
                                 F.sum("Revenue").alias(f"{side}_revenue"))


def reconcile_fact_with_source(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, units and revenue of every day in the source and in the fact, side by side.

    ``due`` says whether loads up to the stored mark should have taken the day. Rows
    without a day, from either side, are one row. The fact is summed by surrogate key
    before the join, so only one row per day and task is shuffled.
    """
    lo = stored_mark(read_table(spark, folder, "load_watermark")).first()["lo"]
    source = _totals(read_table(spark, folder, "car_sales_source"), "Date_ID", "source")
    fact = _totals(earlier_fact(spark, folder), "dim_date_id", "fact").join(
        read_table(spark, folder, "gold_dim_date").select("dim_date_id", "Date_ID"), "dim_date_id", "left").drop("dim_date_id")
    sums = {f"{side}_{m}": F.sum(f"{side}_{m}") for m in MEASURES for side in ("source", "fact")}
    days = source.unionByName(fact, allowMissingColumns=True).groupBy("Date_ID").agg(
        *[(F.coalesce(total, F.lit(0)) if name.endswith("_rows") else total).cast("long").alias(name)
          for name, total in sums.items()])
    due = F.coalesce(F.col("Date_ID") <= F.lit(lo).cast("string"), F.lit(False)).alias("due")
    return days.select("Date_ID", due, *sums)


RECONCILE_FACT_WITH_SOURCE_SQL = """
WITH sides AS (
  SELECT Date_ID, 1 AS s, 0 AS f, Units_sold AS su, NULL::BIGINT AS fu, Revenue AS sr, NULL::BIGINT AS fr
  FROM car_sales_source
  UNION ALL
  SELECT d.Date_ID, 0, 1, NULL, f.Units_sold, NULL, f.Revenue
  FROM gold_fact_sales f LEFT JOIN gold_dim_date d ON f.dim_date_id = d.dim_date_id)
SELECT Date_ID, COALESCE(Date_ID <= (SELECT MAX(last_load) FROM load_watermark), false) AS due,
       CAST(SUM(s) AS BIGINT) AS source_rows, CAST(SUM(f) AS BIGINT) AS fact_rows,
       CAST(SUM(su) AS BIGINT) AS source_units, CAST(SUM(fu) AS BIGINT) AS fact_units,
       CAST(SUM(sr) AS BIGINT) AS source_revenue, CAST(SUM(fr) AS BIGINT) AS fact_revenue
FROM sides GROUP BY Date_ID
"""


def surviving_keys(members: DataFrame, business_key: str, surrogate_key: str) -> DataFrame:
    """``members`` with a column ``stays``: the smallest surrogate key of the row's business key.

    A row without a business key stays itself.
    """
    least = members.where(F.col(business_key).isNotNull()).groupBy(business_key).agg(F.min(surrogate_key).alias("stays"))
    return members.join(least, business_key, "left").withColumn("stays", F.coalesce("stays", surrogate_key))


def merge_duplicate_members(spark: SparkSession, folder: str) -> DataFrame:
    """Keep one row per business key in every dimension and point the fact to it.

    Writes the four dimensions and the fact to a new warehouse; returns its fact, which
    has one row for each earlier one. A second run changes nothing.
    """
    wh = fresh_warehouse(spark, "merge_duplicate_members")
    fact = earlier_fact(spark, folder)
    for dim in sales.DIMENSIONS:
        members = surviving_keys(read_table(spark, folder, f"gold_{dim.table}").select(*dim.columns),
                                 dim.business_key, dim.surrogate_key)
        is_kept = F.col("stays") == F.col(dim.surrogate_key)
        wh.write_dimension(dim, members.where(is_kept))
        fact = fact.join(members.where(~is_kept).select(dim.surrogate_key, "stays"), dim.surrogate_key, "left")
        fact = fact.withColumn(dim.surrogate_key, F.coalesce("stays", dim.surrogate_key)).drop("stays")
    fact = fact.select(*sales.FACT_COLUMNS, wh.block_of(F.col("dim_date_id")).alias(BLOCK_COLUMN))
    parquet_sink(fact.hint("rebalance", BLOCK_COLUMN), wh.fact_path, partition_by=[BLOCK_COLUMN])
    return wh.read_fact()


MERGE_DUPLICATE_MEMBERS_SQL = "SELECT Revenue, RevenuePerUnit, Units_sold, " + ", ".join(
    f"COALESCE({d.name}_keys.stays, f.{d.surrogate_key}) AS {d.surrogate_key}" for d in sales.DIMENSIONS
) + " FROM gold_fact_sales f" + "".join(f"""
LEFT JOIN (SELECT {d.surrogate_key} AS k, MIN({d.surrogate_key}) OVER (PARTITION BY {d.business_key}) AS stays
           FROM gold_{d.table} WHERE {d.business_key} IS NOT NULL) {d.name}_keys ON f.{d.surrogate_key} = {d.name}_keys.k"""
                                            for d in sales.DIMENSIONS)


def backfill_late_days(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed CSV lines and reload the loaded days that they add late sales to.

    Increments never go back below the stored mark, so sales that arrive late are in the
    source but not in the fact. Every day at or below the mark that the new lines add to is
    taken from the source again, as a whole. Later days are left to the next increment.
    Returns the fact in business-key view.
    """
    wh = adopted_warehouse(spark, folder, "backfill_late_days", parts=ALL_BUT_FACT)
    earlier, added_path = earlier_fact(spark, folder), f"{wh.root}/source_added"
    ingest_csv_lines(read_table(spark, folder, "raw_sales_lines"), added_path, f"{wh.root}/quarantine")
    added = spark.read.schema(sales.SOURCE_SCHEMA).parquet(added_path)
    lo = stored_mark(wh.read_state()).first()["lo"]
    days = added.where(F.col(sales.WATERMARK_COLUMN) <= F.lit(lo).cast("string")).select(sales.WATERMARK_COLUMN).distinct()
    days_path = f"{wh.root}/late_days"
    parquet_sink(days, days_path)
    source = read_table(spark, folder, "car_sales_source").select(*sales.SOURCE_COLUMNS).unionByName(added)
    wh.reload_days(source, spark.read.schema(days.schema).parquet(days_path), earlier)
    return wh.fact_business_view(earlier)


BACKFILL_LATE_DAYS_SQL = f"""
WITH added AS ({loads.INGEST_SALES_CSV_SQL}),
days AS (SELECT DISTINCT Date_ID FROM added WHERE Date_ID <= (SELECT MAX(last_load) FROM load_watermark)),
prior AS (
  SELECT f.Revenue, f.RevenuePerUnit, f.Units_sold, d.Date_ID, m.Model_ID, b.Branch_ID, r.Dealer_ID
  FROM gold_fact_sales f
  LEFT JOIN gold_dim_date d ON f.dim_date_id = d.dim_date_id
  LEFT JOIN gold_dim_model m ON f.dim_model_id = m.dim_model_id
  LEFT JOIN gold_dim_branch b ON f.dim_branch_id = b.dim_branch_id
  LEFT JOIN gold_dim_dealer r ON f.dim_dealer_id = r.dim_dealer_id)
SELECT * FROM prior WHERE Date_ID IS NULL OR Date_ID NOT IN (SELECT Date_ID FROM days)
UNION ALL
SELECT Revenue, CAST(Revenue AS DOUBLE) / NULLIF(Units_sold, 0), Units_sold, Date_ID, Model_ID, Branch_ID, Dealer_ID
FROM (SELECT {", ".join(sales.SOURCE_COLUMNS)} FROM car_sales_source
      UNION ALL SELECT {", ".join(sales.SOURCE_COLUMNS)} FROM added) s
WHERE Date_ID IN (SELECT Date_ID FROM days)
"""
