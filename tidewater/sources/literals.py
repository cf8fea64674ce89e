"""Small frames built inside the JVM.

``createDataFrame`` from Python rows ships pickled rows that need a Python
worker to decode; these frames come from ``spark.range`` and literals instead,
so writing a one-row state table costs no Python process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """A zero-row frame with ``schema``."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def one_row(spark: SparkSession, values: tuple, schema: StructType) -> DataFrame:
    """A one-row frame of literal ``values`` typed by ``schema``."""
    return spark.range(1).select(*[F.lit(v).cast(f.dataType).alias(f.name)
                                   for v, f in zip(values, schema.fields)])
