"""The car-sales model: column names, types and dimension definitions.

The operators in this package are schema-independent and take column names
as arguments; this module is the one configuration that binds them to the
sales source, the silver layer, the four dimensions and the fact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

# The typed source table, in stored column order.
SOURCE_SCHEMA = StructType([
    StructField("Branch_ID", StringType()),
    StructField("Dealer_ID", StringType()),
    StructField("Model_ID", StringType()),
    StructField("Revenue", LongType()),
    StructField("Units_sold", LongType()),
    StructField("Date_ID", StringType()),
    StructField("Day", IntegerType()),
    StructField("Month", IntegerType()),
    StructField("YEAR", IntegerType()),
    StructField("BranchName", StringType()),
    StructField("ModelName", StringType()),
    StructField("DealerName", StringType()),
])
SOURCE_COLUMNS = [f.name for f in SOURCE_SCHEMA.fields]

# Where a repaired CSV line in the source table came from; NULL in all other rows.
REPAIRED_LINE_SCHEMA = StructType([StructField("repaired_file", StringType()), StructField("repaired_line", LongType())])

# CSV lines that the ingest rejected.
QUARANTINE_SCHEMA = StructType([StructField("file_name", StringType()), StructField("line_no", LongType()),
                                StructField("line", StringType()), StructField("reason", StringType())])

# CSV header name -> source column name. Three columns are renamed on ingest.
CSV_COLUMN_MAP = [
    ("Branch_ID", "Branch_ID"),
    ("Dealer_ID", "Dealer_ID"),
    ("Model_ID", "Model_ID"),
    ("Revenue", "Revenue"),
    ("Units_Sold", "Units_sold"),
    ("Date_ID", "Date_ID"),
    ("Day", "Day"),
    ("Month", "Month"),
    ("Year", "YEAR"),
    ("BranchName", "BranchName"),
    ("DealerName", "DealerName"),
    ("Product_Name", "ModelName"),
]
CSV_COLUMNS = [csv for csv, _ in CSV_COLUMN_MAP]

# Source columns converted from text to numbers on ingest.
NUMERIC_TYPES = {
    "Revenue": "bigint",
    "Units_sold": "bigint",
    "Day": "int",
    "Month": "int",
    "YEAR": "int",
}

WATERMARK_COLUMN = "Date_ID"

SILVER_SCHEMA = StructType(SOURCE_SCHEMA.fields + [
    StructField("model_category", StringType()),
    StructField("RevenuePerUnit", DoubleType()),
])
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

WATERMARK_SCHEMA = StructType([StructField("last_load", StringType())])

FACT_SCHEMA = StructType([
    StructField("Revenue", LongType()),
    StructField("RevenuePerUnit", DoubleType()),
    StructField("Units_sold", LongType()),
    StructField("dim_date_id", LongType()),
    StructField("dim_model_id", LongType()),
    StructField("dim_branch_id", LongType()),
    StructField("dim_dealer_id", LongType()),
])
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
FACT_MEASURES = ["Revenue", "RevenuePerUnit", "Units_sold"]

# The fact in business-key view: surrogate keys replaced by business keys.
FACT_BUSINESS_SCHEMA = StructType([
    StructField("Revenue", LongType()),
    StructField("RevenuePerUnit", DoubleType()),
    StructField("Units_sold", LongType()),
    StructField("Date_ID", StringType()),
    StructField("Model_ID", StringType()),
    StructField("Branch_ID", StringType()),
    StructField("Dealer_ID", StringType()),
])


@dataclass(frozen=True)
class Dimension:
    """A type-1 dimension: one surrogate key, one business key, attributes."""

    name: str
    table: str
    business_key: str
    attributes: tuple[str, ...]
    surrogate_key: str

    @property
    def columns(self) -> list[str]:
        return [self.surrogate_key, self.business_key, *self.attributes]

    @property
    def schema(self) -> StructType:
        fields = [StructField(self.surrogate_key, LongType()),
                  StructField(self.business_key, StringType())]
        fields += [StructField(a, StringType()) for a in self.attributes]
        return StructType(fields)


DIM_MODEL = Dimension("model", "dim_model", "Model_ID", ("model_category",), "dim_model_id")
DIM_BRANCH = Dimension("branch", "dim_branch", "Branch_ID", ("BranchName",), "dim_branch_id")
DIM_DEALER = Dimension("dealer", "dim_dealer", "Dealer_ID", ("DealerName",), "dim_dealer_id")
DIM_DATE = Dimension("date", "dim_date", "Date_ID", (), "dim_date_id")

# Star-join order of the fact: date, model, branch, dealer.
DIMENSIONS = (DIM_DATE, DIM_MODEL, DIM_BRANCH, DIM_DEALER)
DIMENSIONS_BY_NAME = {d.name: d for d in DIMENSIONS}
# Report order used by the key audits.
AUDIT_ORDER = (DIM_MODEL, DIM_BRANCH, DIM_DEALER, DIM_DATE)
