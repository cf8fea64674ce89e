"""Type-1 dimension maintenance.

Members come from a batch: one row per non-NULL business key, the latest row
(greatest watermark value, then greatest attribute values, NULLs lowest)
deciding the attributes. An existing member keeps its surrogate key and takes
the batch's attributes; a new member gets the next free keys, consecutive in
business-key order. Nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.numbering import dense_number


def distinct_members(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct combinations of ``columns`` (NULLs equal), as a plain ``DISTINCT``."""
    return df.select(*columns).distinct()


def latest_members(df: DataFrame, key: str, attributes: list[str] | tuple[str, ...],
                   order_col: str, keep_order: bool = False) -> DataFrame:
    """One row per non-NULL ``key``: attributes of its latest row.

    The latest row has the greatest ``order_col`` (NULL lowest), ties going to
    the greatest attribute values (NULL lowest). Computed as ``max`` of a
    struct, which aggregates partially before the shuffle, so a hot key costs
    one row per map task, not a third of the data in one task.
    """
    attributes = list(attributes)
    rows = df.where(F.col(key).isNotNull())
    if not attributes and not keep_order:
        return rows.select(key).distinct()
    latest = F.max(F.struct(F.col(order_col).alias("o"),
                            *[F.col(a).alias(f"a{i}") for i, a in enumerate(attributes)]))
    agg = rows.groupBy(key).agg(latest.alias("_latest"))
    out = [F.col(key)] + [F.col(f"_latest.a{i}").alias(a) for i, a in enumerate(attributes)]
    if keep_order:
        out.append(F.col("_latest.o").alias(order_col))
    return agg.select(*out)


def key_lookup(members: DataFrame, dim: DataFrame, key: str, surrogate_key: str) -> DataFrame:
    """Members with the surrogate key of their dimension row, or NULL."""
    return members.join(dim.select(key, surrogate_key), on=key, how="left")


def known_members(lookup: DataFrame, surrogate_key: str) -> DataFrame:
    """Lookup rows that found a surrogate key."""
    return lookup.where(F.col(surrogate_key).isNotNull())


def new_members(members: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Members whose business key the dimension does not hold (exact match)."""
    held = dim.select(key).where(F.col(key).isNotNull())
    return members.join(held, on=key, how="left_anti")


def next_key(dim: DataFrame, surrogate_key: str) -> DataFrame:
    """One row: the first free surrogate key (greatest + 1, or 1 when empty)."""
    return dim.agg((F.coalesce(F.max(surrogate_key), F.lit(0)) + 1).cast("bigint").alias("next_key"))


def assign_surrogate_keys(new: DataFrame, key: str, surrogate_key: str, start: int) -> DataFrame:
    """Number new members ``start, start + 1, ...`` in ascending business key."""
    return dense_number(new, key, start, surrogate_key)


def union_members(known: DataFrame, new: DataFrame) -> DataFrame:
    """Known and newly keyed members together, by column name, repeats kept."""
    return known.unionByName(new)


def upsert_dimension(prior: DataFrame, members: DataFrame, key: str,
                     attributes: list[str] | tuple[str, ...], surrogate_key: str,
                     start: int | None = None) -> DataFrame:
    """The dimension after a type-1 load of ``members`` into ``prior``.

    Prior rows whose business key is a member take the member's attributes
    (even NULL ones; every such row when a key is listed twice); other prior
    rows are unchanged; members without a prior row are appended with fresh
    keys. If ``prior`` is only a part of the dimension, ``start`` is the whole's
    first free key. Columns: surrogate key, business key, attributes.
    """
    attributes = list(attributes)
    columns = [surrogate_key, key, *attributes]
    if attributes:
        incoming = members.select(key, *[F.col(a).alias(f"_new_{a}") for a in attributes],
                                  F.lit(True).alias("_member"))
        updated = prior.join(incoming, on=key, how="left").select(
            surrogate_key, key,
            *[F.when(F.col("_member"), F.col(f"_new_{a}")).otherwise(F.col(a)).alias(a)
              for a in attributes])
    else:
        updated = prior.select(*columns)
    if start is None:
        start = next_key(prior, surrogate_key).first()["next_key"]
    fresh = assign_surrogate_keys(new_members(members, prior, key), key, surrogate_key, start)
    return union_members(updated.select(*columns), fresh.select(*columns))
