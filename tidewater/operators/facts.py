"""Star join: resolve surrogate keys of fact rows through their dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_map(dim: DataFrame, key: str, surrogate_key: str) -> DataFrame:
    """Business key -> smallest surrogate key, one row per non-NULL business key."""
    return (dim.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.min(surrogate_key).alias(surrogate_key)))


def star_join(rows: DataFrame, dims: list[tuple[DataFrame, str, str]], measures: list[str]) -> DataFrame:
    """Left-join ``rows`` to each dimension on its business key.

    ``dims`` holds ``(dimension, business_key, surrogate_key)``. An unmatched
    or NULL business key gives a NULL surrogate key; no row is dropped or
    multiplied, because each dimension is first reduced to one key per
    business key. Adaptive execution broadcasts dimensions that it measures as
    small and splits hot keys of the others.
    """
    out = rows
    for dim, key, sk in dims:
        out = out.join(key_map(dim, key, sk), on=key, how="left")
    return out.select(*measures, *[sk for _, _, sk in dims])


def row_counts(frames: list[DataFrame]) -> list[int]:
    """Row counts of several frames in one job."""
    counted = [f.agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n")
               for i, f in enumerate(frames)]
    union = counted[0]
    for c in counted[1:]:
        union = union.unionByName(c)
    found = {r["i"]: r["n"] for r in union.collect()}
    return [found[i] for i in range(len(frames))]


def business_key_view(fact: DataFrame, dims: list[tuple[DataFrame, str, str]], measures: list[str]) -> DataFrame:
    """Replace each surrogate key by its dimension row's business key.

    Surrogate keys are unique per dimension, so no row is multiplied; a key
    that is NULL or matches no row gives NULL.
    """
    out = fact
    for dim, key, sk in dims:
        lookup = dim.where(F.col(sk).isNotNull()).select(sk, key)
        out = out.join(lookup, on=sk, how="left")
    return out.select(*measures, *[key for _, key, _ in dims])
