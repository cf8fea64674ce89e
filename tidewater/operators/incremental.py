"""High-water marks and batch range selection.

A batch is the half-open string range ``(lo, hi]`` of the watermark column:
``lo`` is the stored mark, ``hi`` the source's current maximum. Both bounds
are read once per run and passed as literals, so the range filter reaches the
Parquet scan (or the database) as pushed predicates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewater.sources.literals import one_row


@dataclass(frozen=True)
class Bounds:
    """The bounds of one batch; ``lo`` None means no lower bound."""

    lo: str | None
    hi: str | None

    @property
    def is_empty(self) -> bool:
        return self.hi is None or (self.lo is not None and self.hi <= self.lo)

    @property
    def advanced(self) -> str | None:
        """The mark after this batch: the greater of ``lo`` and ``hi``."""
        if self.lo is None:
            return self.hi
        if self.hi is None:
            return self.lo
        return max(self.lo, self.hi)


BOUNDS_SCHEMA = StructType([StructField("lo", StringType()), StructField("hi", StringType())])


def high_water_mark(df: DataFrame, column: str, alias: str = "max_date") -> DataFrame:
    """One row: the greatest non-NULL value of ``column`` by string order."""
    return df.agg(F.max(F.col(column)).alias(alias))


def stored_mark(state: DataFrame, column: str = "last_load") -> DataFrame:
    """One row: the greatest non-NULL stored mark (NULL if there is none)."""
    return state.agg(F.max(F.col(column)).alias("lo"))


def read_bounds(source: DataFrame, state: DataFrame | None, column: str,
                state_column: str = "last_load") -> Bounds:
    """Read ``lo`` from the state and ``hi`` from the source, once.

    Both are single values; only they come back to the driver.
    """
    lo = None
    if state is not None:
        lo = stored_mark(state, state_column).first()["lo"]
    hi = high_water_mark(source, column).first()["max_date"]
    return Bounds(lo, hi)


def bounds_frame(spark: SparkSession, bounds: Bounds) -> DataFrame:
    return one_row(spark, (bounds.lo, bounds.hi), BOUNDS_SCHEMA)


def range_condition(column: str, lo: str | None, hi: str | None) -> Column:
    """``lo < column <= hi``; a missing ``lo`` drops the first test.

    NULL values of ``column`` never satisfy it.
    """
    c = F.col(column)
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & (c > F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond


def watermark_filter(df: DataFrame, column: str, lo: str | None, hi: str | None) -> DataFrame:
    """Rows of the batch ``(lo, hi]`` by string comparison."""
    return df.where(range_condition(column, lo, hi))
