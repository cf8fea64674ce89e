"""Warehouse jobs as ``(spark, folder)`` entry points.

``folder`` holds the sales source, the stored mark and the gold tables of
earlier loads as ``<name>.parquet``. Each job that writes works in a fresh
warehouse under the shared checkpoint folder: it first adopts the gold tables
and the mark, then runs, and returns what it wrote, read back from storage.
The given tables are only read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidewater import sales
from tidewater.operators.incremental import (Bounds, bounds_frame, high_water_mark, read_bounds,
                                             stored_mark, watermark_filter)
from tidewater.operators.facts import row_counts
from tidewater.plans.warehouse import SEED_TABLES, Warehouse
from tidewater.session import local_path, new_work_dir
from tidewater.sources.csv_lines import ingest_lines, parsed_fields, read_file_lines, rejected_lines
from tidewater.sources.csv_records import read_file_records
from tidewater.sources.files import parquet_exists, parquet_sink, read_table, table_path
from tidewater.sources.jdbc import DERBY_STRING, jdbc_append, jdbc_max, jdbc_scan
from tidewater.sources.jdbc import jdbc_extract_range as jdbc_range
from tidewater.sources.literals import empty_frame, one_row

LOAD_SUMMARY_SCHEMA = StructType([StructField("measure", StringType()), StructField("rows", LongType())])
SOURCE = "car_sales_source"
LINES = "raw_sales_lines"
ALL_BUT_FACT = ("model", "branch", "dealer", "date", "state")


def _source(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SOURCE).select(*sales.SOURCE_COLUMNS)


def earlier_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The fact that earlier loads left in ``folder``, read where it lies; empty if there is none."""
    path = table_path(folder, SEED_TABLES["fact"])
    if not parquet_exists(spark, path):
        return empty_frame(spark, sales.FACT_SCHEMA)
    return spark.read.parquet(path).select(*[F.col(f.name).cast(f.dataType) for f in sales.FACT_SCHEMA.fields])


def fresh_warehouse(spark: SparkSession, purpose: str, catalog: bool = False) -> Warehouse:
    """An empty warehouse in a new work folder.

    With ``catalog`` its layers are also registered in the session catalog
    under namespaces named after the folder (``<name>_silver``, ``<name>_gold``).
    """
    root = new_work_dir(spark, purpose)
    prefix = "tw_" + root.rsplit("-", 1)[-1] if catalog else None
    return Warehouse(spark, root, catalog=prefix)


def adopted_warehouse(spark: SparkSession, folder: str, purpose: str,
                      parts: tuple[str, ...] | None = None, catalog: bool = False) -> Warehouse:
    """A fresh warehouse holding the gold tables and mark found in ``folder``."""
    wh = fresh_warehouse(spark, purpose, catalog)
    if parts is None:
        wh.adopt(folder)
    else:
        wh.adopt(folder, parts=parts)
    return wh


# ----------------------------------------------------------- bounds and marks
def source_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """The greatest Date_ID of the source (string order)."""
    return high_water_mark(_source(spark, folder), "Date_ID")


HIGH_WATER_MARK_SQL = "SELECT MAX(Date_ID) AS max_date FROM car_sales_source"


def batch_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """The stored mark and the source maximum that bound the next batch."""
    state = read_table(spark, folder, "load_watermark")
    return bounds_frame(spark, read_bounds(_source(spark, folder), state, "Date_ID"))


BATCH_BOUNDS_SQL = """
SELECT (SELECT MAX(last_load) FROM load_watermark) AS lo,
       (SELECT MAX(Date_ID) FROM car_sales_source) AS hi
"""


def select_batch_rows(spark: SparkSession, folder: str, lo: str | None = "DT02000",
                      hi: str | None = "DT02200") -> DataFrame:
    """Source rows with ``lo < Date_ID <= hi`` (explicit bounds)."""
    return watermark_filter(_source(spark, folder), "Date_ID", lo, hi)


SELECT_BATCH_ROWS_SQL = """
SELECT * FROM car_sales_source WHERE Date_ID > 'DT02000' AND Date_ID <= 'DT02200'
"""


def advance_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Store the greater of the stored mark and the source maximum."""
    wh = Warehouse(spark, new_work_dir(spark, "advance_watermark"))
    state = read_table(spark, folder, "load_watermark")
    parquet_sink(state.select(F.col("last_load").cast("string")).coalesce(1), wh.state_path)
    bounds = read_bounds(_source(spark, folder), wh.read_state(), "Date_ID")
    wh.write_mark(bounds.advanced)
    return wh.read_state()


ADVANCE_WATERMARK_SQL = """
SELECT CASE WHEN lo IS NULL THEN hi WHEN hi IS NULL THEN lo ELSE greatest(lo, hi) END AS last_load
FROM (SELECT (SELECT MAX(last_load) FROM load_watermark) AS lo,
             (SELECT MAX(Date_ID) FROM car_sales_source) AS hi) b
"""

_BATCH_CTE = """
WITH b AS (SELECT (SELECT MAX(last_load) FROM load_watermark) AS lo,
                  (SELECT MAX(Date_ID) FROM car_sales_source) AS hi),
batch AS (SELECT s.* FROM car_sales_source s, b
          WHERE s.Date_ID IS NOT NULL AND (b.lo IS NULL OR s.Date_ID > b.lo) AND s.Date_ID <= b.hi)
"""


# --------------------------------------------------------------- batch layers
def incremental_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the next batch to bronze, advance the mark, return the bronze batch."""
    wh = adopted_warehouse(spark, folder, "incremental_extract", parts=("state",))
    source = _source(spark, folder)
    bounds = wh.bounds(source)
    if not bounds.is_empty:
        wh.extract(source, bounds)
        wh.write_mark(bounds.advanced)
        return wh.read_bronze(bounds)
    return empty_frame(spark, sales.SOURCE_SCHEMA)


INCREMENTAL_EXTRACT_SQL = _BATCH_CTE + "SELECT * FROM batch"


def build_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the next batch and store it as the silver batch."""
    wh = adopted_warehouse(spark, folder, "build_silver", parts=("state",))
    source = _source(spark, folder)
    bounds = wh.bounds(source)
    if bounds.is_empty:
        return empty_frame(spark, sales.SILVER_SCHEMA)
    wh.extract(source, bounds)
    wh.build_silver(bounds)
    return wh.read_silver(bounds)


BUILD_SILVER_SQL = _BATCH_CTE + """
SELECT *, split_part(Model_ID, '-', 1) AS model_category,
       CAST(Revenue AS DOUBLE) / NULLIF(Units_sold, 0) AS RevenuePerUnit
FROM batch
"""


def _load_dimension(spark: SparkSession, folder: str, dim: sales.Dimension) -> DataFrame:
    wh = adopted_warehouse(spark, folder, f"load_{dim.table}", parts=(dim.name, "state"))
    source = _source(spark, folder)
    bounds = wh.bounds(source)
    if not bounds.is_empty:
        wh.extract(source, bounds)
        wh.build_silver(bounds)
        wh.load_dimension(dim, wh.read_silver(bounds))
    return wh.read_dimension(dim)


def load_dim_model(spark: SparkSession, folder: str) -> DataFrame:
    return _load_dimension(spark, folder, sales.DIM_MODEL)


def load_dim_branch(spark: SparkSession, folder: str) -> DataFrame:
    return _load_dimension(spark, folder, sales.DIM_BRANCH)


def load_dim_dealer(spark: SparkSession, folder: str) -> DataFrame:
    return _load_dimension(spark, folder, sales.DIM_DEALER)


def load_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return _load_dimension(spark, folder, sales.DIM_DATE)


def _dimension_ctes(dim: sales.Dimension, prior: str | None = None) -> str:
    """CTEs ``members_<name>`` and ``dim_<name>_loaded`` over the CTE ``batch``."""
    bk, sk = dim.business_key, dim.surrogate_key
    attr = dim.attributes[0] if dim.attributes else None
    source_attr = "split_part(Model_ID, '-', 1)" if attr == "model_category" else attr
    prior = prior or f"gold_{dim.table}"
    m = f"members_{dim.name}"
    if attr:
        members = f"""{m} AS (SELECT {bk}, a FROM (
  SELECT {bk}, {source_attr} AS a,
         ROW_NUMBER() OVER (PARTITION BY {bk} ORDER BY Date_ID DESC, {source_attr} DESC NULLS LAST) AS rn
  FROM batch WHERE {bk} IS NOT NULL) t WHERE rn = 1)"""
        updated = f"""SELECT p.{sk}, p.{bk}, CASE WHEN m.{bk} IS NOT NULL THEN m.a ELSE p.{attr} END AS {attr}
  FROM {prior} p LEFT JOIN {m} m ON p.{bk} = m.{bk}"""
        new_cols = f"m.{bk}, m.a"
    else:
        members = f"{m} AS (SELECT DISTINCT {bk} FROM batch WHERE {bk} IS NOT NULL)"
        updated = f"SELECT p.{sk}, p.{bk} FROM {prior} p"
        new_cols = f"m.{bk}"
    return f""",
{members},
{dim.table}_loaded AS (
  {updated}
  UNION ALL
  SELECT CAST((SELECT COALESCE(MAX({sk}), 0) FROM {prior}) + ROW_NUMBER() OVER (ORDER BY m.{bk}) AS BIGINT),
         {new_cols}
  FROM {m} m WHERE m.{bk} NOT IN (SELECT {bk} FROM {prior} WHERE {bk} IS NOT NULL))
"""


def _dimension_sql(dim: sales.Dimension) -> str:
    return _BATCH_CTE + _dimension_ctes(dim) + f"SELECT * FROM {dim.table}_loaded"


LOAD_DIM_MODEL_SQL = _dimension_sql(sales.DIM_MODEL)
LOAD_DIM_BRANCH_SQL = _dimension_sql(sales.DIM_BRANCH)
LOAD_DIM_DEALER_SQL = _dimension_sql(sales.DIM_DEALER)
LOAD_DIM_DATE_SQL = _dimension_sql(sales.DIM_DATE)

def _new_fact_rows(priors: dict[str, str] | None = None) -> str:
    """Dimension CTEs and ``new_rows``: one fact row per batch row."""
    priors = priors or {}
    return "".join(_dimension_ctes(d, priors.get(d.name)) for d in sales.DIMENSIONS) + """,
new_rows AS (
  SELECT s.Revenue, CAST(s.Revenue AS DOUBLE) / NULLIF(s.Units_sold, 0) AS RevenuePerUnit, s.Units_sold,
""" + ",\n".join(
        f"    (SELECT MIN(d.{d.surrogate_key}) FROM {d.table}_loaded d "
        f"WHERE d.{d.business_key} = s.{d.business_key}) AS {d.surrogate_key}"
        for d in sales.DIMENSIONS) + """
  FROM batch s)
"""


_NEW_FACT_ROWS = _new_fact_rows()

# The fact after one batch: prior rows whose four keys (NULL equal to NULL)
# occur among the new rows are replaced by all new rows.
LOAD_FACT_SALES_SQL = _BATCH_CTE + _NEW_FACT_ROWS + """
SELECT * FROM gold_fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE """ + " AND ".join(
    f"n.{d.surrogate_key} IS NOT DISTINCT FROM f.{d.surrogate_key}" for d in sales.DIMENSIONS) + """)
UNION ALL
SELECT * FROM new_rows
"""
INCREMENTAL_LOAD_SQL = LOAD_FACT_SALES_SQL


def _business_view(fact_cte: str) -> str:
    """Map a fact CTE's surrogate keys to business keys through the loaded dimensions."""
    return f"""
SELECT f.Revenue, f.RevenuePerUnit, f.Units_sold, d.Date_ID, m.Model_ID, b.Branch_ID, r.Dealer_ID
FROM {fact_cte} f
LEFT JOIN dim_date_loaded d ON f.dim_date_id = d.dim_date_id
LEFT JOIN dim_model_loaded m ON f.dim_model_id = m.dim_model_id
LEFT JOIN dim_branch_loaded b ON f.dim_branch_id = b.dim_branch_id
LEFT JOIN dim_dealer_loaded r ON f.dim_dealer_id = r.dim_dealer_id
"""


# What one incremental load does, measure by measure.
LOAD_SUMMARY_SQL = _BATCH_CTE + _NEW_FACT_ROWS + """,
replaced AS (
  SELECT COUNT(*) AS n FROM gold_fact_sales f
  WHERE EXISTS (SELECT 1 FROM new_rows n WHERE """ + " AND ".join(
    f"n.{d.surrogate_key} IS NOT DISTINCT FROM f.{d.surrogate_key}" for d in sales.DIMENSIONS) + """))
SELECT 'bronze_rows' AS measure, CAST(COUNT(*) AS BIGINT) AS rows FROM batch
UNION ALL SELECT 'silver_rows', CAST(COUNT(*) AS BIGINT) FROM batch
""" + "".join(
    f"UNION ALL SELECT 'new_{d.name}_members', CAST((SELECT COUNT(*) FROM {d.table}_loaded) - "
    f"(SELECT COUNT(*) FROM gold_{d.table}) AS BIGINT)\n" for d in sales.DIMENSIONS) + """
UNION ALL SELECT 'fact_rows_inserted', CAST(COUNT(*) AS BIGINT) FROM new_rows
UNION ALL SELECT 'fact_rows_replaced', CAST(n AS BIGINT) FROM replaced
UNION ALL SELECT 'fact_rows_after', CAST((SELECT COUNT(*) FROM gold_fact_sales) - (SELECT n FROM replaced)
                                        + (SELECT COUNT(*) FROM new_rows) AS BIGINT)
"""


# Bounded batches end, in business-key view, where one batch would.
CATCH_UP_IN_BATCHES_SQL = _BATCH_CTE + _NEW_FACT_ROWS + """,
fact_after AS (
  SELECT * FROM gold_fact_sales f
  WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE """ + " AND ".join(
    f"n.{d.surrogate_key} IS NOT DISTINCT FROM f.{d.surrogate_key}" for d in sales.DIMENSIONS) + """)
  UNION ALL
  SELECT * FROM new_rows)
""" + _business_view("fact_after")

_WHOLE_SOURCE_BATCH = """
WITH batch AS (SELECT * FROM car_sales_source WHERE Date_ID IS NOT NULL)
"""
_EMPTY_PRIORS = "".join(
    f",\nempty_{d.table} AS (SELECT * FROM gold_{d.table} WHERE false)" for d in sales.DIMENSIONS)

# First load: every dimension numbered 1, 2, ... from an empty start.
INITIAL_LOAD_WAREHOUSE_SQL = (_WHOLE_SOURCE_BATCH + _EMPTY_PRIORS
                              + _new_fact_rows({d.name: f"empty_{d.table}" for d in sales.DIMENSIONS})
                              + "SELECT * FROM new_rows")

# Full reload: dimensions upserted from the whole source, the fact replaced.
FULL_RELOAD_WAREHOUSE_SQL = _WHOLE_SOURCE_BATCH + _new_fact_rows() + "SELECT * FROM new_rows"


# ---------------------------------------------------------------- whole loads
def load_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Extract, silver, the four dimensions and the fact upsert of one batch."""
    wh = adopted_warehouse(spark, folder, "load_fact_sales", parts=ALL_BUT_FACT)
    source, earlier = _source(spark, folder), earlier_fact(spark, folder)
    bounds = wh.bounds(source)
    if not bounds.is_empty:
        wh.extract(source, bounds)
        wh.build_silver(bounds)
        wh.load_dimensions(wh.read_silver(bounds))
        wh.load_fact(wh.read_silver(bounds), earlier=earlier)
    return wh.fact_over(earlier)


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """One full incremental run; returns the fact table after it."""
    wh = adopted_warehouse(spark, folder, "incremental_load", parts=ALL_BUT_FACT)
    earlier = earlier_fact(spark, folder)
    wh.incremental_load(_source(spark, folder), earlier=earlier)
    return wh.fact_over(earlier)


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run one incremental load and report what each stage did.

    One row per measure: the batch bounds' rows in bronze and silver, new
    members per dimension, fact rows inserted and prior fact rows replaced
    (a fact row is replaced when a new row has its four keys). Counts come
    from the tables before and after the run, so they grow with the data.
    """
    wh = adopted_warehouse(spark, folder, "load_summary", parts=ALL_BUT_FACT)
    earlier = earlier_fact(spark, folder)
    before = _table_counts(wh, earlier)
    bounds = wh.incremental_load(_source(spark, folder), earlier=earlier)
    after = _table_counts(wh, wh.fact_over(earlier))
    batch = 0 if bounds.is_empty else wh.read_silver(bounds).count()
    bronze = 0 if bounds.is_empty else wh.read_bronze(bounds).count()
    measures = [("bronze_rows", bronze), ("silver_rows", batch)]
    measures += [(f"new_{d.name}_members", after[d.name] - before[d.name]) for d in sales.DIMENSIONS]
    measures += [("fact_rows_inserted", batch),
                 ("fact_rows_replaced", before["fact"] + batch - after["fact"]),
                 ("fact_rows_after", after["fact"])]
    frames = [one_row(spark, (name, int(value)), LOAD_SUMMARY_SCHEMA) for name, value in measures]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _table_counts(wh: Warehouse, fact: DataFrame) -> dict[str, int]:
    """Row counts of the four dimensions and the fact, in one job."""
    frames = [wh.read_dimension(d) for d in sales.DIMENSIONS] + [fact]
    counts = row_counts(frames)
    names = [d.name for d in sales.DIMENSIONS] + ["fact"]
    return dict(zip(names, counts))


def initial_load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """First load into an empty warehouse (no gold tables, no stored mark)."""
    wh = fresh_warehouse(spark, "initial_load", catalog=True)
    wh.incremental_load(_source(spark, folder))
    return wh.read_fact()


def full_reload_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver and the fact from the whole source, keeping surrogate keys."""
    wh = adopted_warehouse(spark, folder, "full_reload", parts=ALL_BUT_FACT)
    wh.full_reload(_source(spark, folder))
    return wh.read_fact()


def catch_up_in_batches(spark: SparkSession, folder: str, dates_per_batch: int = 30) -> DataFrame:
    """Bounded incremental loads until the mark reaches the source maximum."""
    wh = adopted_warehouse(spark, folder, "catch_up", parts=ALL_BUT_FACT)
    earlier = earlier_fact(spark, folder)
    wh.catch_up(_source(spark, folder), dates_per_batch=dates_per_batch, earlier=earlier)
    return wh.fact_business_view(earlier)


# -------------------------------------------------------------------- ingest
def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LINES)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse, map by header name and type the sales CSV lines; rejects carry a reason."""
    return ingest_lines(lines, sales.CSV_COLUMN_MAP, sales.NUMERIC_TYPES, sales.SOURCE_COLUMNS)


def ingest_csv_lines(lines: DataFrame, source_path: str, quarantine_path: str) -> None:
    """Append accepted rows to the source table and rejected lines to quarantine.

    One parse feeds both outputs: the classified lines are written once to a
    staging folder beside the source, then split. Only rejected lines keep their text.
    """
    staged = f"{quarantine_path.rstrip('/')}_staging/{uuid.uuid4().hex[:12]}"
    parquet_sink(classify_lines(lines).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))), staged)
    _append_classified(lines.sparkSession.read.parquet(staged), source_path, quarantine_path)


def _append_classified(classified: DataFrame, source_path: str, quarantine_path: str) -> None:
    parquet_sink(classified.where(F.col("reason").isNull()).select(*sales.SOURCE_COLUMNS),
                 source_path, mode="append")
    parquet_sink(rejected_lines(classified), quarantine_path, mode="append")


def read_repaired(spark: SparkSession, source_path: str) -> DataFrame:
    """File and line number of the repaired lines that the source table holds."""
    lines = spark.read.schema(sales.REPAIRED_LINE_SCHEMA).parquet(source_path)
    return lines.where(F.col("repaired_file").isNotNull()).select(F.col("repaired_file").alias("file_name"),
                                                                  F.col("repaired_line").alias("line_no"))


def open_quarantine(spark: SparkSession, source_path: str, quarantine_path: str) -> DataFrame:
    """Rejected lines that have not been loaded since."""
    rejected = spark.read.schema(sales.QUARANTINE_SCHEMA).parquet(quarantine_path)
    return rejected.join(read_repaired(spark, source_path), ["file_name", "line_no"], "left_anti")


def reload_repaired_lines(repaired: DataFrame, headers: DataFrame, source_path: str, quarantine_path: str) -> None:
    """Load lines of the quarantine that were repaired, each exactly once.

    ``repaired`` and ``headers`` (the first line of each file) have ``file_name, line_no, line``. Lines that
    pass the rules of the ingest now are appended to the source table, and with them, in two columns that readers
    of the source don't ask for, where they came from. That one commit also takes them out of
    :func:`open_quarantine`, so a reload that stops or is repeated neither loses nor doubles a
    line. Lines that still fail stay in the quarantine, as do lines that were never there.
    """
    spark = repaired.sparkSession
    names = ["file_name", "line_no", "line"]
    waiting = open_quarantine(spark, source_path, quarantine_path).select("file_name", "line_no").distinct()
    due = repaired.where("line_no <> 1").select(*names).dropDuplicates(["file_name", "line_no"]).join(waiting, ["file_name", "line_no"])
    staged = f"{quarantine_path.rstrip('/')}_staging/{uuid.uuid4().hex[:12]}"
    parquet_sink(headers.where("line_no = 1").select(*names).unionByName(due.select(*names)), staged)
    classified = classify_lines(spark.read.parquet(staged))
    loaded = classified.where(F.col("reason").isNull()).select(
        *sales.SOURCE_COLUMNS, F.col("file_name").alias("repaired_file"), F.col("line_no").alias("repaired_line"))
    parquet_sink(loaded, source_path, mode="append")


def ingest_csv_files(spark: SparkSession, path: str, source_path: str, quarantine_path: str,
                     multiline: bool = False) -> None:
    """Ingest sales CSV files under ``path``: each file's own header maps its columns.

    With ``multiline``, quoted fields may contain line breaks; a rejected record is then
    quarantined whole. Without it every line is a record, so a stray quote spoils one line only.
    """
    lines = read_file_records(spark, path) if multiline else read_file_lines(spark, path)
    ingest_csv_lines(lines, source_path, quarantine_path)


# The CSV dialect in SQL: the same field pattern, quote removal and strict
# integer test, over the stored lines.
_CSV_FIELD = r'''(?s),((?:"(?:[^"\\]|\\.|\\\z)*(?:"|\z)|[^,"])*)'''
_CSV_PARSE = """
WITH lines AS (
  SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS text FROM raw_sales_lines),
headers AS (
  SELECT file_name, text AS header, regexp_extract_all(',' || text, '""" + _CSV_FIELD + """', 1) AS hf
  FROM lines WHERE line_no = 1),
data AS (
  SELECT l.file_name, l.line_no, l.line, h.hf,
         regexp_extract_all(',' || l.text, '""" + _CSV_FIELD + """', 1) AS f
  FROM lines l JOIN headers h USING (file_name)
  WHERE l.line_no <> 1 AND l.text <> '' AND l.text <> h.header),
raw AS (
  SELECT file_name, line_no, line, len(f) = len(hf) AS ok,
""" + ",\n".join(
    f"         CASE WHEN len(f) = len(hf) AND list_position(hf, '{c}') > 0 "
    f"THEN f[list_position(hf, '{c}')] END AS r_{c}" for c in sales.CSV_COLUMNS) + """
  FROM data),
parsed AS (
  SELECT file_name, line_no, line, ok,
""" + ",\n".join(
    f"         NULLIF(CASE WHEN length(r_{c}) >= 2 AND starts_with(r_{c}, '\"') AND ends_with(r_{c}, '\"') "
    f"THEN regexp_replace(substr(r_{c}, 2, length(r_{c}) - 2), '(?s)\\\\(.)', '\\1', 'g') "
    f"ELSE r_{c} END, '') AS {c}" for c in sales.CSV_COLUMNS) + """
  FROM raw),
typed AS (
  SELECT *,
""" + ",\n".join(
    f"         TRY_CAST(NULLIF(regexp_extract({csv}, '^[ \\t\\n\\x0B\\f\\r]*(-?[0-9]+)[ \\t\\n\\x0B\\f\\r]*$', 1), '') "
    f"AS {'BIGINT' if sales.NUMERIC_TYPES[out] == 'bigint' else 'INTEGER'}) AS t_{out}"
    for csv, out in sales.CSV_COLUMN_MAP if out in sales.NUMERIC_TYPES) + """
  FROM parsed),
classified AS (
  SELECT *, CASE WHEN NOT ok THEN 'field_count' WHEN """ + " OR ".join(
    f"({csv} IS NOT NULL AND t_{out} IS NULL)" for csv, out in sales.CSV_COLUMN_MAP
    if out in sales.NUMERIC_TYPES) + """ THEN 'bad_number' END AS reason
  FROM typed)
"""
_CSV_ACCEPTED = ", ".join(
    (f"t_{out} AS {out}" if out in sales.NUMERIC_TYPES else f"{csv} AS {out}")
    for out in sales.SOURCE_COLUMNS for csv, o in sales.CSV_COLUMN_MAP if o == out)

PARSE_SALES_CSV_LINES_SQL = _CSV_PARSE + "SELECT file_name, line_no, " + ", ".join(
    sales.CSV_COLUMNS) + " FROM classified WHERE ok"
INGEST_SALES_CSV_SQL = _CSV_PARSE + f"SELECT {_CSV_ACCEPTED} FROM classified WHERE reason IS NULL"
QUARANTINE_BAD_CSV_LINES_SQL = (_CSV_PARSE + "SELECT file_name, line_no, line, reason FROM classified "
                                "WHERE reason IS NOT NULL")
LATE_ROWS_REPORT_SQL = _CSV_PARSE + """
SELECT file_name, line_no, Date_ID, Branch_ID FROM classified
WHERE reason IS NULL AND Date_ID IS NOT NULL
  AND Date_ID <= (SELECT MAX(last_load) FROM load_watermark)
"""


def parse_sales_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """CSV lines split into string fields by header name (field count checked)."""
    return parsed_fields(_lines(spark, folder), sales.CSV_COLUMNS)


def ingest_sales_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every landed CSV line into a source table; returns the rows appended."""
    root = new_work_dir(spark, "ingest_sales_csv")
    source_path, quarantine_path = f"{root}/source", f"{root}/quarantine"
    ingest_csv_lines(_lines(spark, folder), source_path, quarantine_path)
    return spark.read.schema(sales.SOURCE_SCHEMA).parquet(source_path)


def staged_classification(spark: SparkSession, lines: DataFrame, purpose: str) -> DataFrame:
    """Parse and classify lines once into a work folder and read them back.

    Reports that filter on the outcome then scan a small table instead of
    re-running the parse inside their filter.
    """
    path = f"{new_work_dir(spark, purpose)}/classified"
    parquet_sink(classify_lines(lines), path)
    return spark.read.parquet(path)


def quarantine_bad_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines the ingest rejects, with the reason."""
    return rejected_lines(staged_classification(spark, _lines(spark, folder), "quarantine"))


def late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted CSV rows dated at or below the stored mark."""
    lo = stored_mark(read_table(spark, folder, "load_watermark")).first()["lo"]
    classified = staged_classification(spark, _lines(spark, folder), "late_rows_report")
    accepted = classified.where(F.col("reason").isNull() & F.col("Date_ID").isNotNull())
    if lo is None:
        accepted = accepted.where(F.lit(False))
    else:
        accepted = accepted.where(F.col("Date_ID") <= F.lit(lo))
    return accepted.select("file_name", "line_no", "Date_ID", "Branch_ID")


def replay_file_history(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every landed file in name order, with an incremental load after each.

    The source table starts as a copy of the given source, and each file's accepted rows are
    appended to it before the load. All lines are parsed once and stored by file. After the
    first load only the file just appended can hold rows above the mark, so later loads
    read its rows alone, and files without such a row, whose load would change nothing, are
    appended together. Returns the fact in business-key view after the last load.
    """
    wh = adopted_warehouse(spark, folder, "replay_file_history", parts=ALL_BUT_FACT)
    earlier = earlier_fact(spark, folder)
    source_path, quarantine_path, landed_path = (f"{wh.root}/{x}" for x in ("source", "quarantine", "landed"))
    parquet_sink(_source(spark, folder), source_path)
    classified = classify_lines(_lines(spark, folder))
    parquet_sink(classified.hint("rebalance", "file_name"), landed_path, partition_by=["file_name"])
    landed = spark.read.schema(classified.schema).parquet(landed_path)
    # One row per landed file: bounded by the number of files.
    last_day = F.max(F.when(F.col("reason").isNull(), F.col(sales.WATERMARK_COLUMN)))
    files = sorted(landed.groupBy("file_name").agg(last_day.alias("last")).collect(), key=lambda row: row["file_name"])
    waiting, mark, loaded = [], None, False
    for name, last in files:
        waiting.append(name)
        if loaded and (last is None or (mark is not None and last <= mark)):
            continue
        _append_classified(landed.where(F.col("file_name").isin(waiting)), source_path, quarantine_path)
        rows = landed.where((F.col("file_name") == name) & F.col("reason").isNull()).select(*sales.SOURCE_COLUMNS)
        if not loaded:
            rows = spark.read.schema(sales.SOURCE_SCHEMA).parquet(source_path)
        mark, waiting, loaded = wh.incremental_load(rows, earlier=earlier).advanced, [], True
    if waiting:
        _append_classified(landed.where(F.col("file_name").isin(waiting)), source_path, quarantine_path)
    return wh.fact_business_view(earlier)


# ---------------------------------------------------------------------- JDBC
def embedded_database_url(root: str) -> str:
    """An embedded Derby database in ``root`` (seen only by this process)."""
    return f"jdbc:derby:{local_path(root)}/sales_db;create=true"


JDBC_APPEND_SOURCE_SQL = "SELECT * FROM car_sales_source"
JDBC_EXTRACT_RANGE_SQL = INCREMENTAL_EXTRACT_SQL
JDBC_INGEST_SALES_CSV_SQL = INGEST_SALES_CSV_SQL
JDBC_INCREMENTAL_LOAD_SQL = LOAD_FACT_SALES_SQL


def jdbc_append_source(spark: SparkSession, folder: str) -> DataFrame:
    """Append the sales source to a relational table over JDBC and read it back."""
    url = embedded_database_url(new_work_dir(spark, "jdbc_append_source"))
    jdbc_append(_source(spark, folder), url, "CAR_SALES_SOURCE")
    return _as_source(jdbc_scan(spark, url, table="CAR_SALES_SOURCE"))


def _as_source(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in sales.SOURCE_SCHEMA.fields])


def jdbc_ingest_sales_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Insert the accepted CSV lines into a relational source table and read it back.

    Rows are only ever added. Rejected lines go to the quarantine folder of the run.
    """
    root = new_work_dir(spark, "jdbc_ingest_sales_csv")
    url = embedded_database_url(root)
    classified = staged_classification(spark, _lines(spark, folder), "jdbc_ingest_sales_csv")
    jdbc_append(classified.where(F.col("reason").isNull()).select(*sales.SOURCE_COLUMNS), url, "CAR_SALES_SOURCE")
    parquet_sink(rejected_lines(classified), f"{root}/quarantine", mode="append")
    return _as_source(jdbc_scan(spark, url, table="CAR_SALES_SOURCE"))


def jdbc_incremental_load(spark: SparkSession, folder: str, splits: int = 8) -> DataFrame:
    """One incremental run whose source and stored mark lie in a relational database.

    The database finds both bounds and returns only the batch, in parallel range
    reads. Its mark is a table of marks of which the greatest counts, so the new one
    is added after the fact is written and no older one is ever lost. Returns the fact.
    """
    wh = adopted_warehouse(spark, folder, "jdbc_incremental_load", parts=ALL_BUT_FACT)
    url, earlier = embedded_database_url(wh.root), earlier_fact(spark, folder)
    jdbc_append(_source(spark, folder), url, "CAR_SALES_SOURCE")
    jdbc_append(wh.read_state(), url, "LOAD_WATERMARK")
    bounds = Bounds(jdbc_max(spark, url, "LOAD_WATERMARK", "last_load", DERBY_STRING),
                    jdbc_max(spark, url, "CAR_SALES_SOURCE", "Date_ID", DERBY_STRING))
    if not bounds.is_empty:
        batch = jdbc_range(spark, url, "CAR_SALES_SOURCE", "Date_ID", bounds.lo, bounds.hi, splits, DERBY_STRING,
                           within="Branch_ID")
        wh.load_batch(_as_source(batch), bounds, earlier)
        jdbc_append(one_row(spark, (bounds.advanced,), sales.WATERMARK_SCHEMA), url, "LOAD_WATERMARK")
    return wh.fact_over(earlier)


def jdbc_extract_range(spark: SparkSession, folder: str, splits: int = 8) -> DataFrame:
    """Extract the next batch from the relational source in parallel range reads.

    The relational table is first filled from the given source (as
    ``jdbc_append_source`` does); ``hi`` and the split points are computed
    by the database. The batch is written to bronze and returned from there.
    """
    wh = adopted_warehouse(spark, folder, "jdbc_extract_range", parts=("state",))
    url = embedded_database_url(wh.root)
    jdbc_append(_source(spark, folder), url, "CAR_SALES_SOURCE")
    lo = wh.read_state().agg(F.max("last_load")).first()[0]
    hi = jdbc_max(spark, url, "CAR_SALES_SOURCE", "Date_ID", DERBY_STRING)
    bounds = Bounds(lo, hi)
    if bounds.is_empty:
        return empty_frame(spark, sales.SOURCE_SCHEMA)
    batch = jdbc_range(spark, url, "CAR_SALES_SOURCE", "Date_ID", lo, hi, splits, DERBY_STRING, within="Branch_ID")
    wh.write_bronze(_as_source(batch), bounds)
    return wh.read_bronze(bounds)
