"""Reports and data-quality checks over the sales source and the gold tables.

Each report is a DataFrame function of its input tables plus a
``(spark, folder)`` entry point reading ``<folder>/<table>.parquet``. Where a
report's result can be stated in plain SQL, the SQL sits beside it as
``<NAME>_SQL``, written for DuckDB over the same tables registered as views;
the tests compare both.

All aggregations partially aggregate before their shuffle, so the hot branch
(about a tenth of all rows) never lands whole in one task. Windows are only
applied to already-aggregated rows (one per branch and day, branch and year,
and so on), partitioned by their group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater import sales
from tidewater.functions.sales import category_before_hyphen, ratio_or_null, units_as_text
from tidewater.operators.dimensions import distinct_members, latest_members
from tidewater.operators.facts import business_key_view
from tidewater.operators.numbering import dense_number
from tidewater.operators.sketches import (approx_distinct_per_group, approx_quantiles_per_group,
                                          frequent_items, sampled_sum_per_group)
from tidewater.sources.files import parquet_exists, read_table, table_path
from tidewater.sources.literals import empty_frame

SOURCE = "car_sales_source"

# ASCII letters, for upper-casing only those (Spark's upper() also maps
# non-ASCII letters).
_LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"
_UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# ASCII white space trimmed from both ends of an id.
_EDGE_SPACE = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"
# The usual model id: upper-case letter, two lower-case letters, '-M', digits.
STANDARD_MODEL_ID = r"^[A-Z][a-z]{2}-M[0-9]+\z"


def _source(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SOURCE)


def _sum_or_zero(column: str) -> F.Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("bigint")


# --------------------------------------------------------------- silver report
def sort_report(df: DataFrame, columns: list[str], descending: list[bool]) -> DataFrame:
    """Order rows by ``columns``: ascending with NULLs first, descending with NULLs last."""
    return df.orderBy(*[F.col(c).desc_nulls_last() if d else F.col(c).asc_nulls_first()
                        for c, d in zip(columns, descending)])


def units_by_year_branch_of(silver: DataFrame) -> DataFrame:
    """Total units per year and branch name, largest first within each year.

    Ties on units are broken by branch name so the order is fully defined.
    """
    totals = silver.groupBy("YEAR", "BranchName").agg(
        F.sum("Units_sold").cast("bigint").alias("Total_Units"))
    return sort_report(totals, ["YEAR", "Total_Units", "BranchName"], [False, True, False])


def units_by_year_branch(spark: SparkSession, folder: str) -> DataFrame:
    return units_by_year_branch_of(_source(spark, folder))


UNITS_BY_YEAR_BRANCH_SQL = """
SELECT YEAR, BranchName, CAST(SUM(Units_sold) AS BIGINT) AS Total_Units
FROM car_sales_source
GROUP BY YEAR, BranchName
ORDER BY YEAR ASC NULLS FIRST, Total_Units DESC NULLS LAST, BranchName ASC NULLS FIRST
"""


# ------------------------------------------------------------ column functions
def model_category(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct model id with its category."""
    return (_source(spark, folder).select("Model_ID").distinct()
            .select("Model_ID", category_before_hyphen("Model_ID").alias("model_category")))


MODEL_CATEGORY_SQL = """
SELECT DISTINCT Model_ID, split_part(Model_ID, '-', 1) AS model_category
FROM car_sales_source
"""


def revenue_per_unit(spark: SparkSession, folder: str) -> DataFrame:
    return _source(spark, folder).select(
        "Revenue", "Units_sold", ratio_or_null("Revenue", "Units_sold").alias("RevenuePerUnit"))


REVENUE_PER_UNIT_SQL = """
SELECT Revenue, Units_sold,
       CAST(Revenue AS DOUBLE) / NULLIF(Units_sold, 0) AS RevenuePerUnit
FROM car_sales_source
"""


def units_sold_as_text(spark: SparkSession, folder: str) -> DataFrame:
    return _source(spark, folder).select("Units_sold", units_as_text("Units_sold").alias("units_text"))


UNITS_SOLD_AS_TEXT_SQL = """
SELECT Units_sold, CAST(Units_sold AS VARCHAR) AS units_text FROM car_sales_source
"""


# --------------------------------------------------------------------- members
def latest_branch_members(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per branch id: the latest sale's name and day id."""
    members = latest_members(_source(spark, folder), "Branch_ID", ["BranchName"], "Date_ID",
                             keep_order=True)
    return members.select("Branch_ID", "BranchName", F.col("Date_ID").alias("last_date_id"))


LATEST_BRANCH_MEMBERS_SQL = """
SELECT Branch_ID, BranchName, last_date_id FROM (
  SELECT Branch_ID, BranchName, MAX(Date_ID) OVER (PARTITION BY Branch_ID) AS last_date_id,
         ROW_NUMBER() OVER (PARTITION BY Branch_ID
                            ORDER BY Date_ID DESC NULLS LAST, BranchName DESC NULLS LAST) AS rn
  FROM car_sales_source WHERE Branch_ID IS NOT NULL) t
WHERE rn = 1
"""


def distinct_branch_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_members(_source(spark, folder), ["Branch_ID", "BranchName"])


DISTINCT_BRANCH_PAIRS_SQL = """
SELECT DISTINCT Branch_ID, BranchName FROM car_sales_source
"""


def new_branch_members(spark: SparkSession, folder: str) -> DataFrame:
    """Source branches the branch dimension does not hold yet, numbered by id."""
    members = latest_members(_source(spark, folder), "Branch_ID", ["BranchName"], "Date_ID")
    held = read_table(spark, folder, "gold_dim_branch").select("Branch_ID").where(
        F.col("Branch_ID").isNotNull())
    fresh = members.join(held, "Branch_ID", "left_anti")
    return dense_number(fresh, "Branch_ID", 1, "rank").select("Branch_ID", "BranchName", "rank")


NEW_BRANCH_MEMBERS_SQL = """
WITH m AS (
  SELECT Branch_ID, BranchName FROM (
    SELECT Branch_ID, BranchName,
           ROW_NUMBER() OVER (PARTITION BY Branch_ID
                              ORDER BY Date_ID DESC NULLS LAST, BranchName DESC NULLS LAST) AS rn
    FROM car_sales_source WHERE Branch_ID IS NOT NULL) t WHERE rn = 1)
SELECT Branch_ID, BranchName, CAST(ROW_NUMBER() OVER (ORDER BY Branch_ID) AS BIGINT) AS rank
FROM m WHERE Branch_ID NOT IN (SELECT Branch_ID FROM gold_dim_branch WHERE Branch_ID IS NOT NULL)
"""


def next_surrogate_keys_of(spark: SparkSession, dims: dict[str, DataFrame]) -> DataFrame:
    """First free surrogate key per dimension (greatest + 1, or 1)."""
    parts = []
    for dim in sales.AUDIT_ORDER:
        df = dims.get(dim.name)
        if df is None:  # an absent table is like an empty one
            df = empty_frame(spark, dim.schema)
        parts.append(df.agg((F.coalesce(F.max(dim.surrogate_key), F.lit(0)) + 1).cast("bigint")
                            .alias("next_key")).select(F.lit(dim.name).alias("dimension"), "next_key"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _gold_dimensions(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {d.name: read_table(spark, folder, f"gold_{d.table}") for d in sales.DIMENSIONS}


def next_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    present = {d.name: read_table(spark, folder, f"gold_{d.table}") for d in sales.DIMENSIONS
               if parquet_exists(spark, table_path(folder, f"gold_{d.table}"))}
    return next_surrogate_keys_of(spark, present)


NEXT_SURROGATE_KEYS_SQL = """
SELECT 'model' AS dimension, CAST(COALESCE(MAX(dim_model_id), 0) + 1 AS BIGINT) AS next_key FROM gold_dim_model
UNION ALL SELECT 'branch', CAST(COALESCE(MAX(dim_branch_id), 0) + 1 AS BIGINT) FROM gold_dim_branch
UNION ALL SELECT 'dealer', CAST(COALESCE(MAX(dim_dealer_id), 0) + 1 AS BIGINT) FROM gold_dim_dealer
UNION ALL SELECT 'date', CAST(COALESCE(MAX(dim_date_id), 0) + 1 AS BIGINT) FROM gold_dim_date
"""


# ---------------------------------------------------------------- data quality
def duplicate_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Full rows occurring more than once, with their number of copies."""
    return (_source(spark, folder).groupBy(*sales.SOURCE_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))


DUPLICATE_SOURCE_ROWS_SQL = """
SELECT Branch_ID, Dealer_ID, Model_ID, Revenue, Units_sold, Date_ID, Day, Month, YEAR,
       BranchName, ModelName, DealerName, COUNT(*) AS copies
FROM car_sales_source
GROUP BY ALL
HAVING COUNT(*) > 1
"""


def column_null_profile_of(df: DataFrame) -> DataFrame:
    """Missing values per column in one pass, unpivoted to one row per column."""
    counts = df.agg(F.count(F.lit(1)).alias("_total"),
                    *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"_n{i}")
                      for i, c in enumerate(df.columns)])
    stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(df.columns))
    return counts.selectExpr(f"stack({len(df.columns)}, {stack}) AS (column_name, null_rows)",
                             "_total AS total_rows").select(
        "column_name", F.col("null_rows").cast("bigint"), F.col("total_rows").cast("bigint"))


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return column_null_profile_of(_source(spark, folder))


COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows, "
    f"CAST(COUNT(*) AS BIGINT) AS total_rows FROM car_sales_source"
    for c in sales.SOURCE_COLUMNS)


def orphan_fact_keys_of(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """NULL and dangling surrogate keys per fact key column, in one pass."""
    flagged = fact
    aggs = []
    for dim in sales.DIMENSIONS:
        sk = dim.surrogate_key
        keys = (dims[dim.name].select(F.col(sk).alias(f"_k_{sk}")).where(F.col(f"_k_{sk}").isNotNull())
                .distinct().withColumn(f"_hit_{sk}", F.lit(True)))
        flagged = flagged.join(keys, flagged[sk] == keys[f"_k_{sk}"], "left")
        aggs += [F.count(F.when(F.col(sk).isNull(), 1)).alias(f"_null_{sk}"),
                 F.count(F.when(F.col(sk).isNotNull() & F.col(f"_hit_{sk}").isNull(), 1))
                 .alias(f"_dangling_{sk}")]
    counts = flagged.agg(*aggs)
    stack = ", ".join(f"'{d.surrogate_key}', _null_{d.surrogate_key}, _dangling_{d.surrogate_key}"
                      for d in sales.DIMENSIONS)
    return counts.selectExpr(f"stack(4, {stack}) AS (key_column, null_rows, dangling_rows)").select(
        "key_column", F.col("null_rows").cast("bigint"), F.col("dangling_rows").cast("bigint"))


def orphan_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_fact_keys_of(read_table(spark, folder, "gold_fact_sales"),
                               _gold_dimensions(spark, folder))


ORPHAN_FACT_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d.surrogate_key}' AS key_column, "
    f"CAST(COUNT(*) FILTER (WHERE f.{d.surrogate_key} IS NULL) AS BIGINT) AS null_rows, "
    f"CAST(COUNT(*) FILTER (WHERE f.{d.surrogate_key} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM gold_{d.table} g WHERE g.{d.surrogate_key} = f.{d.surrogate_key})) AS BIGINT) "
    f"AS dangling_rows FROM gold_fact_sales f"
    for d in sales.DIMENSIONS)


def dimension_key_audit_of(dims: dict[str, DataFrame]) -> DataFrame:
    """Surrogate and business key health of each dimension."""
    parts = []
    for dim in sales.AUDIT_ORDER:
        df = dims[dim.name]
        sk, bk = dim.surrogate_key, dim.business_key
        keys = df.agg(F.count(F.lit(1)).alias("rows"),
                      F.count_distinct(sk).alias("distinct_keys"),
                      F.min(sk).alias("min_key"), F.max(sk).alias("max_key"),
                      F.count(F.when(F.col(bk).isNull(), 1)).alias("null_business_keys"))
        repeated = (df.where(F.col(bk).isNotNull()).groupBy(bk).count()
                    .agg(F.count(F.when(F.col("count") > 1, 1)).alias("repeated_business_keys")))
        gaps = F.coalesce(F.col("max_key") - F.col("min_key") + 1 - F.col("distinct_keys"), F.lit(0))
        parts.append(keys.join(repeated, how="inner").select(
            F.lit(dim.name).alias("dimension"), F.col("rows").cast("bigint"),
            F.col("distinct_keys").cast("bigint"), F.col("min_key").cast("bigint"),
            F.col("max_key").cast("bigint"), gaps.cast("bigint").alias("gaps"),
            F.col("repeated_business_keys").cast("bigint"),
            F.col("null_business_keys").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dimension_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    return dimension_key_audit_of(_gold_dimensions(spark, folder))


DIMENSION_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d.name}' AS dimension, CAST(COUNT(*) AS BIGINT) AS rows, "
    f"CAST(COUNT(DISTINCT {d.surrogate_key}) AS BIGINT) AS distinct_keys, "
    f"CAST(MIN({d.surrogate_key}) AS BIGINT) AS min_key, CAST(MAX({d.surrogate_key}) AS BIGINT) AS max_key, "
    f"CAST(COALESCE(MAX({d.surrogate_key}) - MIN({d.surrogate_key}) + 1 - COUNT(DISTINCT {d.surrogate_key}), 0) AS BIGINT) AS gaps, "
    f"CAST((SELECT COUNT(*) FROM (SELECT {d.business_key} FROM gold_{d.table} WHERE {d.business_key} IS NOT NULL "
    f"GROUP BY {d.business_key} HAVING COUNT(*) > 1)) AS BIGINT) AS repeated_business_keys, "
    f"CAST(COUNT(*) FILTER (WHERE {d.business_key} IS NULL) AS BIGINT) AS null_business_keys "
    f"FROM gold_{d.table}"
    for d in sales.AUDIT_ORDER)


def repeated_grain_report(spark: SparkSession, folder: str) -> DataFrame:
    """Four-key fact grains held by more than one row."""
    fact = read_table(spark, folder, "gold_fact_sales")
    keys = [d.surrogate_key for d in sales.DIMENSIONS]
    return (fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                    F.sum("Revenue").cast("bigint").alias("revenue"))
            .where(F.col("rows") > 1))


REPEATED_GRAIN_REPORT_SQL = """
SELECT dim_date_id, dim_model_id, dim_branch_id, dim_dealer_id,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(SUM(Revenue) AS BIGINT) AS revenue
FROM gold_fact_sales
GROUP BY dim_date_id, dim_model_id, dim_branch_id, dim_dealer_id
HAVING COUNT(*) > 1
"""


def date_id_day_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Day ids used with more than one calendar day."""
    src = _source(spark, folder).where(
        F.col("Date_ID").isNotNull() & F.col("YEAR").isNotNull() & F.col("Month").isNotNull()
        & F.col("Day").isNotNull())
    per_day = src.groupBy("Date_ID", "YEAR", "Month", "Day").agg(F.count(F.lit(1)).alias("n"))
    return (per_day.groupBy("Date_ID").agg(F.count(F.lit(1)).alias("calendar_days"),
                                           F.sum("n").cast("bigint").alias("sales"))
            .where(F.col("calendar_days") > 1))


DATE_ID_DAY_CONFLICTS_SQL = """
SELECT Date_ID, CAST(COUNT(DISTINCT [YEAR, Month, Day]) AS BIGINT) AS calendar_days,
       CAST(COUNT(*) AS BIGINT) AS sales
FROM car_sales_source
WHERE Date_ID IS NOT NULL AND YEAR IS NOT NULL AND Month IS NOT NULL AND Day IS NOT NULL
GROUP BY Date_ID
HAVING COUNT(DISTINCT [YEAR, Month, Day]) > 1
"""


def dealer_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Dealers recorded under more than one name."""
    src = _source(spark, folder).where(F.col("Dealer_ID").isNotNull() & F.col("DealerName").isNotNull())
    per_name = src.groupBy("Dealer_ID", "DealerName").agg(F.count(F.lit(1)).alias("n"))
    return (per_name.groupBy("Dealer_ID").agg(F.count(F.lit(1)).alias("names"),
                                              F.sum("n").cast("bigint").alias("sales"))
            .where(F.col("names") > 1))


DEALER_NAME_CONFLICTS_SQL = """
SELECT Dealer_ID, CAST(COUNT(DISTINCT DealerName) AS BIGINT) AS names, CAST(COUNT(*) AS BIGINT) AS sales
FROM car_sales_source
WHERE Dealer_ID IS NOT NULL AND DealerName IS NOT NULL
GROUP BY Dealer_ID
HAVING COUNT(DISTINCT DealerName) > 1
"""


def normal_form(column: str) -> F.Column:
    """Text without white space at its edges and with a-z in upper case."""
    return F.translate(F.regexp_replace(column, _EDGE_SPACE, ""), _LOWER_ASCII, _UPPER_ASCII)


def branch_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Branch ids that differ only in ASCII case or edge white space."""
    src = _source(spark, folder).where(F.col("Branch_ID").isNotNull())
    per_id = src.groupBy("Branch_ID").agg(F.count(F.lit(1)).alias("sales"))
    per_id = per_id.withColumn("normal_id", normal_form("Branch_ID"))
    shared = (per_id.groupBy("normal_id").agg(F.count(F.lit(1)).alias("_ids"))
              .where(F.col("_ids") > 1).select("normal_id"))
    return per_id.join(shared, "normal_id").select("Branch_ID", "normal_id",
                                                   F.col("sales").cast("bigint"))


BRANCH_ID_VARIANTS_SQL = r"""
WITH ids AS (
  SELECT Branch_ID,
         translate(regexp_replace(Branch_ID, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'),
                   'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS normal_id,
         CAST(COUNT(*) AS BIGINT) AS sales
  FROM car_sales_source WHERE Branch_ID IS NOT NULL GROUP BY Branch_ID)
SELECT Branch_ID, normal_id, sales FROM ids
WHERE normal_id IN (SELECT normal_id FROM ids GROUP BY normal_id HAVING COUNT(*) > 1)
"""


def nonstandard_model_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Model ids breaking the usual pattern, with their category and sales."""
    src = _source(spark, folder).where(F.col("Model_ID").isNotNull() & ~F.col("Model_ID").rlike(STANDARD_MODEL_ID))
    return (src.groupBy("Model_ID").agg(F.count(F.lit(1)).alias("sales"))
            .select("Model_ID", category_before_hyphen("Model_ID").alias("model_category"), "sales"))


NONSTANDARD_MODEL_IDS_SQL = """
SELECT Model_ID, split_part(Model_ID, '-', 1) AS model_category, CAST(COUNT(*) AS BIGINT) AS sales
FROM car_sales_source
WHERE Model_ID IS NOT NULL AND NOT regexp_full_match(Model_ID, '[A-Z][a-z]{2}-M[0-9]+')
GROUP BY Model_ID
"""


def refund_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Refunds and zero-unit sales per branch."""
    src = _source(spark, folder).where(F.col("Branch_ID").isNotNull())
    refund = F.col("Revenue") < 0
    zero = F.col("Units_sold") == 0
    agg = src.groupBy("Branch_ID").agg(
        F.count(F.when(refund, 1)).alias("refunds"),
        F.coalesce(F.sum(F.when(refund, F.col("Revenue"))), F.lit(0)).cast("bigint").alias("refund_revenue"),
        F.count(F.when(zero, 1)).alias("zero_unit_sales"))
    return agg.where((F.col("refunds") > 0) | (F.col("zero_unit_sales") > 0)).select(
        "Branch_ID", F.col("refunds").cast("bigint"), "refund_revenue",
        F.col("zero_unit_sales").cast("bigint"))


REFUND_SUMMARY_SQL = """
SELECT Branch_ID,
       CAST(COUNT(*) FILTER (WHERE Revenue < 0) AS BIGINT) AS refunds,
       CAST(COALESCE(SUM(Revenue) FILTER (WHERE Revenue < 0), 0) AS BIGINT) AS refund_revenue,
       CAST(COUNT(*) FILTER (WHERE Units_sold = 0) AS BIGINT) AS zero_unit_sales
FROM car_sales_source WHERE Branch_ID IS NOT NULL
GROUP BY Branch_ID
HAVING COUNT(*) FILTER (WHERE Revenue < 0) > 0 OR COUNT(*) FILTER (WHERE Units_sold = 0) > 0
"""


# ---------------------------------------------------------------- aggregations
def dealer_branch_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct dealers and sales per branch (two-level aggregation)."""
    src = _source(spark, folder).where(F.col("Branch_ID").isNotNull())
    pairs = src.groupBy("Branch_ID", "Dealer_ID").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("Branch_ID").agg(
        F.count("Dealer_ID").cast("bigint").alias("dealers"),
        F.sum("n").cast("bigint").alias("sales"))


DEALER_BRANCH_COVERAGE_SQL = """
SELECT Branch_ID, CAST(COUNT(DISTINCT Dealer_ID) AS BIGINT) AS dealers, CAST(COUNT(*) AS BIGINT) AS sales
FROM car_sales_source WHERE Branch_ID IS NOT NULL GROUP BY Branch_ID
"""


def daily_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, units, revenue and active branches per day id."""
    src = _source(spark, folder)
    per_branch = src.groupBy("Date_ID", "Branch_ID").agg(
        F.count(F.lit(1)).alias("n"), F.sum("Units_sold").alias("u"), F.sum("Revenue").alias("r"))
    return per_branch.groupBy("Date_ID").agg(
        F.sum("n").cast("bigint").alias("sales"), F.sum("u").cast("bigint").alias("units"),
        F.sum("r").cast("bigint").alias("revenue"),
        F.count("Branch_ID").cast("bigint").alias("branches"))


DAILY_SALES_SUMMARY_SQL = """
SELECT Date_ID, CAST(COUNT(*) AS BIGINT) AS sales, CAST(SUM(Units_sold) AS BIGINT) AS units,
       CAST(SUM(Revenue) AS BIGINT) AS revenue, CAST(COUNT(DISTINCT Branch_ID) AS BIGINT) AS branches
FROM car_sales_source GROUP BY Date_ID
"""


def monthly_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    src = _source(spark, folder).where(
        F.col("YEAR").isNotNull() & F.col("Month").isNotNull() & F.col("Model_ID").isNotNull())
    return (src.groupBy("YEAR", "Month", category_before_hyphen("Model_ID").alias("model_category"))
            .agg(F.sum("Revenue").cast("bigint").alias("revenue"),
                 F.sum("Units_sold").cast("bigint").alias("units"),
                 F.count(F.lit(1)).cast("bigint").alias("sales")))


MONTHLY_REVENUE_BY_CATEGORY_SQL = """
SELECT YEAR, Month, split_part(Model_ID, '-', 1) AS model_category,
       CAST(SUM(Revenue) AS BIGINT) AS revenue, CAST(SUM(Units_sold) AS BIGINT) AS units,
       CAST(COUNT(*) AS BIGINT) AS sales
FROM car_sales_source
WHERE YEAR IS NOT NULL AND Month IS NOT NULL AND Model_ID IS NOT NULL
GROUP BY ALL
"""


def revenue_per_unit_stats_by_model(spark: SparkSession, folder: str) -> DataFrame:
    src = _source(spark, folder).where(F.col("Model_ID").isNotNull())
    rpu = ratio_or_null("Revenue", "Units_sold")
    return src.groupBy("Model_ID").agg(
        F.count(rpu).cast("bigint").alias("n"), F.min(rpu).alias("min_rpu"),
        F.max(rpu).alias("max_rpu"), F.avg(rpu).alias("avg_rpu"))


REVENUE_PER_UNIT_STATS_BY_MODEL_SQL = """
SELECT Model_ID, CAST(COUNT(rpu) AS BIGINT) AS n, MIN(rpu) AS min_rpu, MAX(rpu) AS max_rpu,
       AVG(rpu) AS avg_rpu
FROM (SELECT Model_ID, CAST(Revenue AS DOUBLE) / NULLIF(Units_sold, 0) AS rpu
      FROM car_sales_source WHERE Model_ID IS NOT NULL) t
GROUP BY Model_ID
"""


def model_first_last_sale(spark: SparkSession, folder: str) -> DataFrame:
    src = _source(spark, folder).where(F.col("Model_ID").isNotNull())
    return src.groupBy("Model_ID").agg(
        F.min("Date_ID").alias("first_date_id"), F.max("Date_ID").alias("last_date_id"),
        F.count(F.lit(1)).cast("bigint").alias("sales"))


MODEL_FIRST_LAST_SALE_SQL = """
SELECT Model_ID, MIN(Date_ID) AS first_date_id, MAX(Date_ID) AS last_date_id,
       CAST(COUNT(*) AS BIGINT) AS sales
FROM car_sales_source WHERE Model_ID IS NOT NULL GROUP BY Model_ID
"""


def branch_rename_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every name of every branch, with first and last day id and sales."""
    src = _source(spark, folder).where(F.col("Branch_ID").isNotNull() & F.col("BranchName").isNotNull())
    per_name = src.groupBy("Branch_ID", "BranchName").agg(
        F.min("Date_ID").alias("first_date_id"), F.max("Date_ID").alias("last_date_id"),
        F.count(F.lit(1)).cast("bigint").alias("sales"))
    names = F.count(F.lit(1)).over(Window.partitionBy("Branch_ID")).cast("bigint")
    return per_name.select("Branch_ID", "BranchName", "first_date_id", "last_date_id", "sales",
                           names.alias("names"))


BRANCH_RENAME_HISTORY_SQL = """
SELECT Branch_ID, BranchName, first_date_id, last_date_id, sales,
       CAST(COUNT(*) OVER (PARTITION BY Branch_ID) AS BIGINT) AS names
FROM (SELECT Branch_ID, BranchName, MIN(Date_ID) AS first_date_id, MAX(Date_ID) AS last_date_id,
             CAST(COUNT(*) AS BIGINT) AS sales
      FROM car_sales_source WHERE Branch_ID IS NOT NULL AND BranchName IS NOT NULL
      GROUP BY Branch_ID, BranchName) t
"""


def branch_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per branch and its share of all branches' revenue."""
    per_branch = (_source(spark, folder).where(F.col("Branch_ID").isNotNull())
                  .groupBy("Branch_ID").agg(_sum_or_zero("Revenue").alias("revenue")))
    # The total is one number: read it once and use it as a literal.
    total = per_branch.agg(F.sum("revenue").alias("t")).first()["t"]
    share = F.lit(None).cast("double") if not total else F.col("revenue") / F.lit(float(total))
    return per_branch.select("Branch_ID", "revenue", share.alias("share"))


BRANCH_REVENUE_SHARE_SQL = """
WITH b AS (SELECT Branch_ID, CAST(COALESCE(SUM(Revenue), 0) AS BIGINT) AS revenue
           FROM car_sales_source WHERE Branch_ID IS NOT NULL GROUP BY Branch_ID)
SELECT Branch_ID, revenue, CAST(revenue AS DOUBLE) / NULLIF((SELECT SUM(revenue) FROM b), 0) AS share
FROM b
"""


def model_category_share(spark: SparkSession, folder: str) -> DataFrame:
    src = _source(spark, folder).where(F.col("Branch_ID").isNotNull() & F.col("Model_ID").isNotNull())
    per = src.groupBy("Branch_ID", category_before_hyphen("Model_ID").alias("model_category")).agg(
        _sum_or_zero("Units_sold").alias("units"))
    total = F.sum("units").over(Window.partitionBy("Branch_ID"))
    return per.select("Branch_ID", "model_category", "units",
                      ratio_or_null(F.col("units"), total).alias("share"))


MODEL_CATEGORY_SHARE_SQL = """
WITH c AS (SELECT Branch_ID, split_part(Model_ID, '-', 1) AS model_category,
                  CAST(COALESCE(SUM(Units_sold), 0) AS BIGINT) AS units
           FROM car_sales_source WHERE Branch_ID IS NOT NULL AND Model_ID IS NOT NULL
           GROUP BY ALL)
SELECT Branch_ID, model_category, units,
       CAST(units AS DOUBLE) / NULLIF(SUM(units) OVER (PARTITION BY Branch_ID), 0) AS share
FROM c
"""


def units_rollup_year_category(spark: SparkSession, folder: str) -> DataFrame:
    """Units by year and category, with per-year subtotals and a grand total."""
    src = _source(spark, folder).where(F.col("YEAR").isNotNull() & F.col("Model_ID").isNotNull())
    src = src.select("YEAR", category_before_hyphen("Model_ID").alias("model_category"), "Units_sold")
    rolled = src.rollup("YEAR", "model_category").agg(
        F.sum("Units_sold").cast("bigint").alias("units"),
        F.count(F.lit(1)).cast("bigint").alias("sales"),
        F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "year_category").when(F.col("_g") == 1, "year")
             .otherwise("all"))
    return rolled.select(level.alias("level"), "YEAR", "model_category", "units", "sales")


UNITS_ROLLUP_YEAR_CATEGORY_SQL = """
SELECT CASE GROUPING(YEAR, model_category) WHEN 0 THEN 'year_category' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       YEAR, model_category, CAST(SUM(Units_sold) AS BIGINT) AS units, CAST(COUNT(*) AS BIGINT) AS sales
FROM (SELECT YEAR, split_part(Model_ID, '-', 1) AS model_category, Units_sold
      FROM car_sales_source WHERE YEAR IS NOT NULL AND Model_ID IS NOT NULL) t
GROUP BY ROLLUP (YEAR, model_category)
"""


def units_by_year_branch_current_name(spark: SparkSession, folder: str) -> DataFrame:
    """Units per year and branch id, labelled with the branch's latest name."""
    src = _source(spark, folder).where(F.col("Branch_ID").isNotNull())
    per = src.groupBy("YEAR", "Branch_ID").agg(F.sum("Units_sold").cast("bigint").alias("Total_Units"))
    names = latest_members(src, "Branch_ID", ["BranchName"], "Date_ID")
    return per.join(names, "Branch_ID", "left").select("YEAR", "Branch_ID", "BranchName", "Total_Units")


UNITS_BY_YEAR_BRANCH_CURRENT_NAME_SQL = """
WITH n AS (SELECT Branch_ID, BranchName FROM (
             SELECT Branch_ID, BranchName,
                    ROW_NUMBER() OVER (PARTITION BY Branch_ID
                                       ORDER BY Date_ID DESC NULLS LAST, BranchName DESC NULLS LAST) AS rn
             FROM car_sales_source WHERE Branch_ID IS NOT NULL) t WHERE rn = 1),
     u AS (SELECT YEAR, Branch_ID, CAST(SUM(Units_sold) AS BIGINT) AS Total_Units
           FROM car_sales_source WHERE Branch_ID IS NOT NULL GROUP BY YEAR, Branch_ID)
SELECT u.YEAR, u.Branch_ID, n.BranchName, u.Total_Units FROM u JOIN n USING (Branch_ID)
"""


# -------------------------------------------------------------------- rankings
def top_branches_by_units_per_year(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    """The ``top`` branches by units in each year, ties kept."""
    src = _source(spark, folder).where(F.col("YEAR").isNotNull() & F.col("Branch_ID").isNotNull())
    per = src.groupBy("YEAR", "Branch_ID").agg(_sum_or_zero("Units_sold").alias("units"))
    rank = F.rank().over(Window.partitionBy("YEAR").orderBy(F.col("units").desc()))
    return per.select("YEAR", "Branch_ID", "units", rank.cast("int").alias("rank")).where(
        F.col("rank") <= top)


TOP_BRANCHES_BY_UNITS_PER_YEAR_SQL = """
SELECT * FROM (
  SELECT YEAR, Branch_ID, units, CAST(RANK() OVER (PARTITION BY YEAR ORDER BY units DESC) AS INTEGER) AS rank
  FROM (SELECT YEAR, Branch_ID, CAST(COALESCE(SUM(Units_sold), 0) AS BIGINT) AS units
        FROM car_sales_source WHERE YEAR IS NOT NULL AND Branch_ID IS NOT NULL
        GROUP BY YEAR, Branch_ID) t) r
WHERE rank <= 5
"""


def top_models_per_dealer(spark: SparkSession, folder: str, top: int = 3) -> DataFrame:
    """The ``top`` models of every dealer by units, ties kept."""
    src = _source(spark, folder).where(F.col("Dealer_ID").isNotNull() & F.col("Model_ID").isNotNull())
    per = src.groupBy("Dealer_ID", "Model_ID").agg(_sum_or_zero("Units_sold").alias("units"))
    rank = F.rank().over(Window.partitionBy("Dealer_ID").orderBy(F.col("units").desc()))
    return per.select("Dealer_ID", "Model_ID", "units", rank.cast("int").alias("rank")).where(
        F.col("rank") <= top)


TOP_MODELS_PER_DEALER_SQL = """
SELECT * FROM (
  SELECT Dealer_ID, Model_ID, units,
         CAST(RANK() OVER (PARTITION BY Dealer_ID ORDER BY units DESC) AS INTEGER) AS rank
  FROM (SELECT Dealer_ID, Model_ID, CAST(COALESCE(SUM(Units_sold), 0) AS BIGINT) AS units
        FROM car_sales_source WHERE Dealer_ID IS NOT NULL AND Model_ID IS NOT NULL
        GROUP BY Dealer_ID, Model_ID) t) r
WHERE rank <= 3
"""


def dealer_revenue_rank_per_year(spark: SparkSession, folder: str) -> DataFrame:
    src = _source(spark, folder).where(F.col("YEAR").isNotNull() & F.col("Dealer_ID").isNotNull())
    per = src.groupBy("YEAR", "Dealer_ID").agg(_sum_or_zero("Revenue").alias("revenue"))
    rank = F.dense_rank().over(Window.partitionBy("YEAR").orderBy(F.col("revenue").desc()))
    return per.select("YEAR", "Dealer_ID", "revenue", rank.cast("int").alias("dense_rank"))


DEALER_REVENUE_RANK_PER_YEAR_SQL = """
SELECT YEAR, Dealer_ID, revenue,
       CAST(DENSE_RANK() OVER (PARTITION BY YEAR ORDER BY revenue DESC) AS INTEGER) AS dense_rank
FROM (SELECT YEAR, Dealer_ID, CAST(COALESCE(SUM(Revenue), 0) AS BIGINT) AS revenue
      FROM car_sales_source WHERE YEAR IS NOT NULL AND Dealer_ID IS NOT NULL
      GROUP BY YEAR, Dealer_ID) t
"""


def branch_cumulative_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue per branch and its running total in day-id order."""
    src = _source(spark, folder).where(F.col("Branch_ID").isNotNull() & F.col("Date_ID").isNotNull())
    per = src.groupBy("Branch_ID", "Date_ID").agg(_sum_or_zero("Revenue").alias("day_revenue"))
    running = F.sum("day_revenue").over(
        Window.partitionBy("Branch_ID").orderBy("Date_ID")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per.select("Branch_ID", "Date_ID", "day_revenue", running.cast("bigint").alias("running_revenue"))


BRANCH_CUMULATIVE_REVENUE_SQL = """
SELECT Branch_ID, Date_ID, day_revenue,
       CAST(SUM(day_revenue) OVER (PARTITION BY Branch_ID ORDER BY Date_ID
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_revenue
FROM (SELECT Branch_ID, Date_ID, CAST(COALESCE(SUM(Revenue), 0) AS BIGINT) AS day_revenue
      FROM car_sales_source WHERE Branch_ID IS NOT NULL AND Date_ID IS NOT NULL
      GROUP BY Branch_ID, Date_ID) t
"""


def branch_year_over_year_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units per branch and year with the change against the previous year."""
    src = _source(spark, folder).where(F.col("Branch_ID").isNotNull() & F.col("YEAR").isNotNull())
    per = src.groupBy("Branch_ID", "YEAR").agg(_sum_or_zero("Units_sold").alias("units"))
    w = Window.partitionBy("Branch_ID").orderBy("YEAR")
    prev_year = F.lag("YEAR").over(w)
    prev_units = F.lag("units").over(w)
    out = per.select("Branch_ID", "YEAR", "units",
                     F.when(prev_year == F.col("YEAR") - 1, prev_units).alias("prev_units"))
    growth = F.when(F.col("prev_units") != 0,
                    F.col("units").cast("double") / F.col("prev_units").cast("double") - 1)
    return out.select("Branch_ID", "YEAR", "units", F.col("prev_units").cast("bigint"),
                      growth.alias("growth"))


BRANCH_YEAR_OVER_YEAR_UNITS_SQL = """
WITH u AS (SELECT Branch_ID, YEAR, CAST(COALESCE(SUM(Units_sold), 0) AS BIGINT) AS units
           FROM car_sales_source WHERE Branch_ID IS NOT NULL AND YEAR IS NOT NULL
           GROUP BY Branch_ID, YEAR)
SELECT a.Branch_ID, a.YEAR, a.units, b.units AS prev_units,
       CASE WHEN b.units <> 0 THEN CAST(a.units AS DOUBLE) / b.units - 1 END AS growth
FROM u a LEFT JOIN u b ON a.Branch_ID = b.Branch_ID AND b.YEAR = a.YEAR - 1
"""


# ------------------------------------------------------------------ gold views
def fact_with_business_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The gold fact with business keys in place of surrogate keys."""
    dims = _gold_dimensions(spark, folder)
    lookups = [(dims[d.name], d.business_key, d.surrogate_key) for d in sales.DIMENSIONS]
    return business_key_view(read_table(spark, folder, "gold_fact_sales"), lookups, sales.FACT_MEASURES)


FACT_WITH_BUSINESS_KEYS_SQL = """
SELECT f.Revenue, f.RevenuePerUnit, f.Units_sold, d.Date_ID, m.Model_ID, b.Branch_ID, r.Dealer_ID
FROM gold_fact_sales f
LEFT JOIN gold_dim_date d ON f.dim_date_id = d.dim_date_id
LEFT JOIN gold_dim_model m ON f.dim_model_id = m.dim_model_id
LEFT JOIN gold_dim_branch b ON f.dim_branch_id = b.dim_branch_id
LEFT JOIN gold_dim_dealer r ON f.dim_dealer_id = r.dim_dealer_id
"""


# ------------------------------------------------------------- approximations
def approx_distinct_dealers_per_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct dealers per branch (HyperLogLog++, about 1% error)."""
    return approx_distinct_per_group(_source(spark, folder), "Branch_ID", "Dealer_ID",
                                     "approx_dealers")


def approx_revenue_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of revenue per category."""
    src = _source(spark, folder).where(F.col("Model_ID").isNotNull() & F.col("Revenue").isNotNull())
    src = src.select(category_before_hyphen("Model_ID").alias("model_category"), "Revenue")
    return approx_quantiles_per_group(src, "model_category", "Revenue", [0.5, 0.9, 0.99],
                                      ["p50", "p90", "p99"])


def approx_top_models(spark: SparkSession, folder: str) -> DataFrame:
    """Models with at least 1% of sales rows, counted with bounded memory."""
    return frequent_items(_source(spark, folder), "Model_ID").select("Model_ID", "est_sales")


def sampled_units_by_year(spark: SparkSession, folder: str, seed: int = 7,
                          fraction: float = 0.01) -> DataFrame:
    """Units per year estimated from a 1% Bernoulli row sample, scaled up."""
    return sampled_sum_per_group(_source(spark, folder), "YEAR", "Units_sold", fraction, seed,
                                 "est_units")


# ------------------------------------------------------------------- forecast
def forecast_branch_monthly_units(spark: SparkSession, folder: str, horizon: int = 3) -> DataFrame:
    """Linear-trend forecast of each branch's monthly units for the next months."""
    return forecast_monthly_units_of(_source(spark, folder), horizon)


def forecast_monthly_units_of(source: DataFrame, horizon: int = 3) -> DataFrame:
    """Least-squares trend of each branch's monthly units, carried on for ``horizon`` months.

    The fit covers every month from the branch's first sale to the latest month in
    the data; months without sales count as zero units. A branch with a single month
    keeps its level. Forecasts are floored at zero. Rows without a branch, a year or a
    valid month are left out. The sums of the fit need no row for an empty month, so
    each branch is one aggregated row.
    """
    src = source.where(F.col("Branch_ID").isNotNull() & F.col("YEAR").isNotNull() & F.col("Month").between(1, 12))
    month = (F.col("YEAR") * 12 + F.col("Month") - 1).cast("bigint").alias("month_index")
    monthly = src.groupBy("Branch_ID", month).agg(_sum_or_zero("Units_sold").alias("units"))
    last = F.broadcast(monthly.agg(F.max("month_index").alias("last")))  # one row
    age = F.col("last") - F.col("month_index")
    sums = monthly.join(last).groupBy("Branch_ID", "last").agg(
        (F.max(age) + 1).alias("n"), F.sum("units").alias("y"), F.sum(F.col("units") * age).alias("xy"))
    n = F.col("n").cast("double")
    x, xx = n * (n - 1) / 2, (n - 1) * n * (2 * n - 1) / 6
    slope = F.when(F.col("n") > 1, (n * F.col("xy") - x * F.col("y")) / (n * xx - x * x)).otherwise(0.0)
    ahead = sums.select("Branch_ID", F.col("n").alias("history_months"), slope.alias("slope"),
                        ((F.col("y") - slope * x) / n).alias("level"), "last",
                        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    target = F.col("last") + F.col("step")
    return ahead.select(
        "Branch_ID", F.floor(target / 12).cast("int").alias("YEAR"), (target % 12 + 1).cast("int").alias("Month"),
        F.greatest(F.col("level") - F.col("slope") * F.col("step"), F.lit(0.0)).alias("forecast_units"), "history_months")


# --------------------------------------------------------------- gold reports
def gold_sales_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, units and revenue per branch member of the gold star schema.

    The fact is aggregated by surrogate key first (one row per key leaves the
    map side), then labelled from the dimension; fact rows whose key is NULL
    or matches no member form the row with NULL labels of their key.
    """
    fact = read_table(spark, folder, "gold_fact_sales")
    per_key = fact.groupBy("dim_branch_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("sales"),
        F.sum("Units_sold").cast("bigint").alias("units"),
        F.sum("Revenue").cast("bigint").alias("revenue"))
    members = read_table(spark, folder, "gold_dim_branch").select("dim_branch_id", "Branch_ID", "BranchName")
    return per_key.join(members, "dim_branch_id", "left").select(
        "dim_branch_id", "Branch_ID", "BranchName", "sales", "units", "revenue")


GOLD_SALES_BY_BRANCH_SQL = """
SELECT f.dim_branch_id, b.Branch_ID, b.BranchName, f.sales, f.units, f.revenue
FROM (SELECT dim_branch_id, CAST(COUNT(*) AS BIGINT) AS sales, CAST(SUM(Units_sold) AS BIGINT) AS units,
             CAST(SUM(Revenue) AS BIGINT) AS revenue
      FROM gold_fact_sales GROUP BY dim_branch_id) f
LEFT JOIN gold_dim_branch b ON f.dim_branch_id = b.dim_branch_id
"""


def gold_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, units and revenue per model category of the gold model dimension."""
    fact = read_table(spark, folder, "gold_fact_sales")
    per_model = fact.groupBy("dim_model_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("Units_sold").alias("u"), F.sum("Revenue").alias("r"))
    models = read_table(spark, folder, "gold_dim_model").select("dim_model_id", "model_category")
    labelled = per_model.join(models, "dim_model_id", "left")
    return labelled.groupBy("model_category").agg(
        F.sum("n").cast("bigint").alias("sales"), F.sum("u").cast("bigint").alias("units"),
        F.sum("r").cast("bigint").alias("revenue"))


GOLD_REVENUE_BY_CATEGORY_SQL = """
SELECT m.model_category, CAST(COUNT(*) AS BIGINT) AS sales, CAST(SUM(f.Units_sold) AS BIGINT) AS units,
       CAST(SUM(f.Revenue) AS BIGINT) AS revenue
FROM gold_fact_sales f LEFT JOIN gold_dim_model m ON f.dim_model_id = m.dim_model_id
GROUP BY m.model_category
"""
