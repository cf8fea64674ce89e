"""Approximate aggregates with bounded memory per task.

* Distinct counts: HyperLogLog++ (``approx_count_distinct``).
* Quantiles: Greenwald–Khanna style summaries (``percentile_approx``).
* Heavy hitters: a frequent-items sketch (``approx_top_k``).
* Row sampling: Bernoulli sampling with a seed, scaled back up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_group(df: DataFrame, group: str, column: str, alias: str,
                              rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values of ``column`` per non-NULL ``group``."""
    return (df.where(F.col(group).isNotNull()).groupBy(group)
            .agg(F.approx_count_distinct(column, rsd).cast("double").alias(alias)))


def approx_quantiles_per_group(df: DataFrame, group: str, column: str,
                               fractions: list[float], aliases: list[str],
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``column`` per group; rank error about 1/accuracy."""
    q = F.percentile_approx(column, fractions, accuracy)
    agg = df.groupBy(group).agg(q.alias("_q"))
    return agg.select(group, *[F.col("_q")[i].alias(a) for i, a in enumerate(aliases)])


def frequent_items(df: DataFrame, column: str, report_fraction: float = 0.01,
                   exclude_fraction: float = 0.005, counters: int = 10_000) -> DataFrame:
    """Values with at least ``report_fraction`` of non-NULL rows, with estimated counts.

    One ``approx_top_k`` sketch with ``counters`` counters, merged from the tasks'
    sketches; its error is a few rows in every ``counters``. Every value at or above
    ``report_fraction`` is reported and none below ``exclude_fraction``.
    """
    cut = (report_fraction + exclude_fraction) / 2
    name = f"`{column}`"
    found = df.where(F.col(name).isNotNull()).agg(
        F.count(F.lit(1)).alias("_rows"), F.expr(f"approx_top_k({name}, {int(1 / cut) + 1}, {counters})").alias("_top"))
    return (found.select("_rows", F.explode("_top").alias("_top"))
            .select(F.col("_top.item").alias(column), F.col("_top.count").cast("double").alias("est_sales"), "_rows")
            .where(F.col("est_sales") >= cut * F.col("_rows")).drop("_rows"))


def sampled_sum_per_group(df: DataFrame, group: str, column: str, fraction: float,
                          seed: int, alias: str) -> DataFrame:
    """Horvitz–Thompson estimate of ``sum(column)`` per group from a row sample."""
    sample = df.where(F.col(group).isNotNull()).sample(withReplacement=False,
                                                       fraction=fraction, seed=seed)
    return sample.groupBy(group).agg(
        (F.coalesce(F.sum(column), F.lit(0)).cast("double") / F.lit(fraction)).alias(alias))
