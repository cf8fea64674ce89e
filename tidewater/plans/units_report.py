"""The units report over silver, kept as one stored share per batch.

A share holds a batch's units per year and branch name. A new batch adds its own share and
a batch loaded again replaces its earlier one, so neither reads what other batches sold.
Reading the report adds up the shares.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tidewater.sources.files import parquet_exists, parquet_sink
from tidewater.sources.literals import empty_frame

REPORT_SCHEMA = StructType([StructField("YEAR", IntegerType()), StructField("BranchName", StringType()),
                            StructField("Total_Units", LongType())])
GROUPS = ["YEAR", "BranchName"]


def store_share(silver: DataFrame, path: str, batch: str) -> None:
    """Store the share of the batch named ``batch`` in the report at ``path``.

    A share is replaced as a whole, also by one without rows, so a load that stopped is repeated safely.
    """
    totals = silver.groupBy(*GROUPS).agg(F.sum("Units_sold").alias("Total_Units"))
    parquet_sink(totals, f"{path}/batch={quote(batch, safe='')}")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Total units per year and branch name over all batches; NULL where no sale has units."""
    if not parquet_exists(spark, path):
        return empty_frame(spark, REPORT_SCHEMA)
    shares = spark.read.schema(REPORT_SCHEMA).parquet(path)
    return shares.groupBy(*GROUPS).agg(F.sum("Total_Units").alias("Total_Units"))
