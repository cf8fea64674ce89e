"""Dimensions with more than a type-1 load keeps: dated branch names and calendar days.

Each job is a function of ``(spark, folder)`` that writes its dimension to a new
work folder and returns it from there; the given tables are only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater import sales
from tidewater.plans.reports import normal_form
from tidewater.session import new_work_dir
from tidewater.sources.files import parquet_sink, read_table

CALENDAR = ["YEAR", "Month", "Day"]
TASK_ROWS = 250_000  # sales that one task puts in order


def _written(rows: DataFrame, purpose: str) -> DataFrame:
    path = f"{new_work_dir(rows.sparkSession, purpose)}/gold"
    parquet_sink(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def branch_versions(source: DataFrame) -> DataFrame:
    """One row for each stretch of days on which a branch kept its name.

    Names that differ only in ASCII case or edge white space are one name; the greatest
    of a day counts, and days without a name continue the stretch before them. ``valid_to`` is the
    first day of the next stretch, NULL for the last. Sales are summed by day before anything
    is ordered, so a branch with a third of all rows is a few thousand rows here. More
    sales are spread over more tasks, so a task needs no more memory for them.
    """
    tasks = -(-source.count() // TASK_ROWS) or 1
    rows = source.where(F.col("Branch_ID").isNotNull() & F.col("Date_ID").isNotNull()) \
        .select("Branch_ID", "Date_ID", "BranchName", "Units_sold").repartition(tasks, "Branch_ID", "Date_ID")
    spelled = rows.groupBy("Branch_ID", "Date_ID", "BranchName").agg(F.count("*").alias("sales"), F.sum("Units_sold").alias("units"))
    label = F.when(F.col("BranchName").isNotNull(), F.struct(normal_form("BranchName").alias("name"), F.col("BranchName").alias("spelling")))
    days = spelled.groupBy("Branch_ID", "Date_ID").agg(F.max(label).alias("label"), F.sum("sales").alias("sales"), F.sum("units").alias("units")) \
        .repartition(tasks, "Branch_ID")

    by_day = Window.partitionBy("Branch_ID").orderBy("Date_ID")
    before = F.last("label.name", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("opens", F.col("label").isNotNull() & ~F.col("label.name").eqNullSafe(before))
    days = days.withColumn("version", F.sum(F.col("opens").cast("int")).over(by_day)).where("version > 0")
    versions = days.groupBy("Branch_ID", "version").agg(
        F.min("Date_ID").alias("valid_from"), F.max("label.spelling").alias("BranchName"),
        F.sum("sales").alias("sales"), F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"))
    next_from = F.lead("valid_from").over(Window.partitionBy("Branch_ID").orderBy("version"))
    return versions.select("Branch_ID", "valid_from", next_from.alias("valid_to"), "BranchName", "sales", "units")


def load_branch_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write every name that a branch had as a dated version, with the sales made under it.

    The type-1 branch dimension holds only the latest name, so past sales can't be
    reported under the name of their day from it.
    """
    return _written(branch_versions(read_table(spark, folder, "car_sales_source")), "load_branch_history")


LOAD_BRANCH_HISTORY_SQL = r"""
WITH sale AS (
  SELECT *, translate(regexp_replace(BranchName, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'),
                      'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS name
  FROM car_sales_source WHERE Branch_ID IS NOT NULL AND Date_ID IS NOT NULL),
named AS (SELECT Branch_ID, Date_ID, MAX(name) AS name FROM sale WHERE name IS NOT NULL GROUP BY ALL),
marked AS (SELECT *, LAG(name) OVER (PARTITION BY Branch_ID ORDER BY Date_ID) AS before FROM named),
version AS (
  SELECT Branch_ID, name, Date_ID AS valid_from, LEAD(Date_ID) OVER (PARTITION BY Branch_ID ORDER BY Date_ID) AS valid_to
  FROM marked WHERE before IS DISTINCT FROM name)
SELECT v.Branch_ID, v.valid_from, v.valid_to, MAX(s.BranchName) FILTER (s.name = v.name) AS BranchName,
       CAST(COUNT(*) AS BIGINT) AS sales, CAST(COALESCE(SUM(s.Units_sold), 0) AS BIGINT) AS units
FROM version v JOIN sale s ON s.Branch_ID = v.Branch_ID AND s.Date_ID >= v.valid_from
                          AND (v.valid_to IS NULL OR s.Date_ID < v.valid_to)
GROUP BY v.Branch_ID, v.valid_from, v.valid_to
"""


def with_calendar(dates: DataFrame, source: DataFrame) -> DataFrame:
    """The date dimension with the calendar day on which most sales of each ``Date_ID`` were made.

    Of equally frequent days the earliest counts. A ``Date_ID`` without complete calendar parts in
    the source gets NULLs. Calendar columns that ``dates`` already has are worked out anew.
    """
    counted = source.select("Date_ID", *CALENDAR).dropna().groupBy("Date_ID", *CALENDAR).count()
    order = F.struct("count", *[-F.col(c).cast("long") for c in CALENDAR])
    days = counted.groupBy("Date_ID").agg(F.max_by(F.struct(*CALENDAR), order).alias("day"))
    return dates.select(*sales.DIM_DATE.columns).join(days, "Date_ID", "left").select(
        *sales.DIM_DATE.columns, *[F.col(f"day.{c}").alias(c) for c in CALENDAR])


def add_calendar_to_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Write the date dimension with year, month and day, by which the fact can then be reported."""
    dates = read_table(spark, folder, "gold_dim_date")
    return _written(with_calendar(dates, read_table(spark, folder, "car_sales_source")), "add_calendar_to_dim_date")


ADD_CALENDAR_TO_DIM_DATE_SQL = """
WITH counted AS (
  SELECT Date_ID, YEAR, Month, Day, COUNT(*) AS n FROM car_sales_source
  WHERE Date_ID IS NOT NULL AND YEAR IS NOT NULL AND Month IS NOT NULL AND Day IS NOT NULL GROUP BY ALL),
best AS (SELECT * FROM counted QUALIFY ROW_NUMBER() OVER (PARTITION BY Date_ID ORDER BY n DESC, YEAR, Month, Day) = 1)
SELECT d.dim_date_id, d.Date_ID, b.YEAR, b.Month, b.Day FROM gold_dim_date d LEFT JOIN best b ON d.Date_ID = b.Date_ID
"""
