"""Groups of sets that are alike, among those that share a band.

A band may hold any number of sets, so its pairs are never written out. First each set
is compared with one other only: the most central of all that share a band with it,
which is the one whose bands hold the most. That alone joins most of a group of near
copies, however large. Then bands that still hold several groups are gathered to zones
around their central set's group, and each set outside that group is compared with the
whole zone. Zones are cut into blocks, so a task holds two bounded blocks at a time; it
counts common members of all pairs with array operations and returns only as many links
as join groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.llm.components import connected_components
from tidewater.llm.shingles import MinHash, mix
from tidewater.llm.stored import stored

BLOCK = 1 << 22  # most members of all sets in a block, or one set
SPREAD, SMALL_BLOCK = 16, 1 << 15  # smaller zones are spread over some tasks too
SLACK = 0.17  # four standard deviations of the estimate at similarity 0.8
EVEN_BITS = np.uint64(0x5555555555555555)


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures, corrected for lanes that agree by chance (one in four)."""
    differ = one ^ others
    lanes = np.bitwise_count((differ | (differ >> np.uint64(1))) & EVEN_BITS).sum(axis=1, dtype=np.int64)
    return (1 - lanes / (others.shape[1] * MinHash.LANES) - 0.25) / 0.75


def parities(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each set, whether the number of its members is odd in each of 64 bins, or about as many as a set has members."""
    sets = len(starts) - 1
    bins = 64 << (len(codes) // (64 * sets)).bit_length()
    places = np.repeat(np.arange(sets) * bins, np.diff(starts)) + (mix(codes.astype(np.uint64)) % np.uint64(bins)).astype(np.int64)
    odd = np.bincount(places, minlength=sets * bins) & 1
    return np.packbits(odd.astype(np.bool_)).view(np.uint64).reshape(sets, -1)


def joining_links(members: np.ndarray, starts: np.ndarray, group: np.ndarray, asks: np.ndarray,
                  signatures: np.ndarray | None, percent: int) -> list[tuple[int, int]]:
    """Links between sets of different groups, as few as join all groups that have one.

    Every set that ``asks`` is compared with every one that doesn't, those first whose
    ``signatures`` promise the threshold. Pairs are left out only if they can't reach it: each
    bin in which the parities of two sets differ holds a member that only one of them has.
    """
    names, codes = np.unique(members, return_inverse=True)
    size, group = np.diff(starts), group.copy()
    own, links, odd = np.zeros(len(names), np.bool_), [], parities(codes, starts)

    def link(one: int, near: np.ndarray) -> None:
        differ = np.bitwise_count(odd[one] ^ odd[near]).sum(axis=1, dtype=np.int64)
        near = near[(100 + percent) * differ <= (100 - percent) * (size[one] + size[near])]
        if not len(near):
            return
        own[codes[starts[one]:starts[one + 1]]] = True
        ends = np.cumsum(size[near])
        both = np.add.reduceat(own[codes[np.arange(ends[-1]) + np.repeat(starts[near] - ends + size[near], size[near])]],
                               ends - size[near], dtype=np.int64)
        own[codes[starts[one]:starts[one + 1]]] = False
        linked = near[100 * both >= percent * (size[one] + size[near] - both)]
        joined, first = np.unique(group[linked], return_index=True)
        links.extend((one, other) for other in linked[first])
        group[np.isin(group, joined)] = group[one]

    for one in np.flatnonzero(asks):
        near = ~asks & (group != group[one]) & (100 * np.minimum(size, size[one]) >= percent * np.maximum(size, size[one]))
        near = np.flatnonzero(near)
        if signatures is not None and len(near):
            link(one, near[estimated_similarity(signatures[one], signatures[near]) >= percent / 100 - SLACK])
            near = near[group[near] != group[one]]
        link(one, near)
    return links


def _links(zones: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that join groups of ``zones(zone, id, group, asks)``, between those that ask and all of a zone."""
    weights = sets.select("id", F.greatest(F.size("shingles"), F.lit(1)).cast("long").alias("weight"))
    zones = stored(zones.join(weights, "id"), "similar_sets")
    total = F.sum("weight")
    rows = F.greatest(F.ceil(total / BLOCK), F.least(F.lit(SPREAD), F.ceil(total / SMALL_BLOCK)))
    asking = F.sum(F.when(F.col("asks"), F.col("weight")))
    blocks = zones.groupBy("zone").agg(rows.alias("rows"), F.ceil(asking / BLOCK).alias("columns")).where("columns > 0")
    zones = zones.join(stored(blocks, "similar_sets"), "zone")
    place, every = (lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")), (lambda n: F.explode(F.sequence(F.lit(0), F.col(n).cast("int") - 1)))
    asked = zones.select("zone", "id", "group", F.lit(False).alias("asks"), place("rows").alias("row"), every("columns").alias("column"))
    askers = zones.where("asks").select("zone", "id", "group", "asks", every("rows").alias("row"), place("columns").alias("column"))
    cells = asked.unionByName(askers).withColumn("group", F.xxhash64("group")).join(sets, "id")
    kind = zones.schema["id"].dataType

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        lists = cell["shingles"].combine_chunks()
        starts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        signatures = None
        if "signature" in cell.column_names:
            signatures = cell["signature"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(cell), -1)
        links = joining_links(lists.flatten().to_numpy(), starts, cell["group"].to_numpy(), cell["asks"].to_numpy(), signatures, percent)
        one, other = (pa.array([link[side] for link in links], pa.int64()) for side in (0, 1))
        return pa.table({"a": cell["id"].take(one), "b": cell["id"].take(other)})

    return cells.groupBy("zone", "row", "column").applyInArrow(compare, StructType().add("a", kind).add("b", kind))


def link_groups(items: DataFrame, sets: DataFrame, percent: int) -> DataFrame | None:
    """Groups of ``items(id, bands)`` that share a band and have at least ``percent`` / 100 of their shingles in common.

    ``sets(id, shingles)`` holds distinct shingles, and packed MinHash lanes in ``signature`` if there are
    any. Returns ``(node, component)`` of the linked items, or None if there are none. No link between
    items that share a band is lost: those that are not returned would join what is joined already.
    """
    spots = items.select("id", F.explode("bands").alias("band"))
    shared = stored(spots.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "similar_sets")
    members = stored(spots.join(shared, "band"), "similar_sets")
    if members.isEmpty():
        return None
    order = F.struct((-F.sum("n")).alias("n"), F.xxhash64(F.lit(1), "id").alias("hash"), F.col("id").alias("id"))
    members = stored(members.join(members.groupBy("id").agg(order.alias("order")), "id").select("id", "band", "order"), "similar_sets")
    centres = stored(members.groupBy("band").agg(F.min("order.n").alias("n"), F.min("order").alias("centre"))
                     .select("band", "centre"), "similar_sets")
    nearest = stored(members.join(centres, "band").groupBy("id").agg(F.min("centre").alias("centre"))
                     .select(F.col("centre.id").alias("zone"), "id").where("zone <> id"), "similar_sets")
    centre = nearest.select("zone", F.col("zone").alias("id")).distinct()
    zones = nearest.withColumn("asks", F.lit(False)).unionByName(centre.withColumn("asks", F.lit(True)))
    found = stored(_links(zones.withColumn("group", F.col("id")), sets, percent), "similar_sets")
    groups = stored(connected_components(found).withColumnRenamed("node", "id"), "similar_sets")

    members = members.select("id", "band").join(groups, "id", "left").select("id", "band", F.coalesce("component", "id").alias("group"))
    centres = centres.select("band", F.col("centre.id").alias("id")).join(groups, "id", "left") \
        .select("band", F.coalesce("component", "id").alias("zone"))
    zones = members.join(stored(centres, "similar_sets"), "band").select("zone", "id", "group").distinct()
    more = stored(_links(zones.withColumn("asks", F.col("group") != F.col("zone")), sets, percent), "similar_sets")
    if not more.isEmpty():
        groups = stored(connected_components(more.unionByName(groups.toDF("a", "b"))).withColumnRenamed("node", "id"), "similar_sets")
    return None if groups.isEmpty() else groups.withColumnRenamed("id", "node")
