"""Upserts without a table format: anti join plus union.

``MERGE INTO`` needs a transactional table format; on plain Parquet the merge
is expressed as "target rows whose key is not in the source, plus all source
rows". With unique keys that equals update-all/insert-all; with repeated keys
every source row is kept and every matching target row replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prior_rows_kept(target: DataFrame, source: DataFrame, keys: list[str],
                    null_safe: bool = True) -> DataFrame:
    """Target rows whose ``keys`` do not occur in ``source`` (the merge's survivors)."""
    source_keys = source.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    if null_safe:
        cond = [target[k].eqNullSafe(source_keys[f"_k_{k}"]) for k in keys]
    else:
        cond = [target[k] == source_keys[f"_k_{k}"] for k in keys]
    return target.join(source_keys, on=cond, how="left_anti")


def upsert_by_key(target: DataFrame, source: DataFrame, keys: list[str],
                  null_safe: bool = True) -> DataFrame:
    """Replace target rows whose ``keys`` occur in ``source``; add all source rows.

    With ``null_safe`` a NULL key equals a NULL key, so rows with missing
    surrogate keys are replaced rather than duplicated.
    """
    kept = prior_rows_kept(target, source, keys, null_safe)
    return kept.unionByName(source.select(*target.columns))


def dimension_upsert(target: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Type-1 merge on one surrogate key: matched rows replaced, others inserted."""
    return upsert_by_key(target, changes, [key], null_safe=False)
