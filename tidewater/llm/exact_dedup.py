"""Exact deduplication with a two-pass Bloom filter.

The first pass hashes every text and fills a filter whose cells know "hit once"
and "hit again". A text all of whose cells were hit again may have a copy; any
other text is certainly unique. In the second pass only the possible copies are
shuffled and compared by SHA-256; all other rows pass straight through.

The filter has a fixed largest size, whatever the number of rows. Beyond the
rows it is made for, more unique texts are shuffled; results stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tidewater.llm.stored import stored

HASHES = 4
BITS_PER_ROW = 32
LEAST_BITS = 1 << 18
MOST_BITS = 1 << 30  # 128 MB on the driver and in each Python worker
BLOCK_BITS = 1 << 16


def _cells(keys: np.ndarray, bits: int) -> np.ndarray:
    """The cells of each key: one in each of ``HASHES`` equal parts of the filter."""
    part = bits // HASHES
    keys = keys.view(np.uint64)
    step = (keys >> np.uint64(32)) | np.uint64(1)
    return np.concatenate([((keys + np.uint64(i) * step * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20))
                           % np.uint64(part) + np.uint64(i * part) for i in range(HASHES)]).astype(np.int64)


def _packed(cells: np.ndarray) -> bytes:
    block = np.zeros(BLOCK_BITS, np.bool_)
    block[cells % BLOCK_BITS] = True
    return np.packbits(block).tobytes()


def repeated_filter(keys: DataFrame, bits: int) -> np.ndarray:
    """Packed bits of the cells that the ``long`` column of ``keys`` hits more than once."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            cells, hits = np.unique(_cells(batch.column(0).to_numpy(zero_copy_only=False), bits), return_counts=True)
            bit = np.left_shift(1, 7 - cells % 8).astype(np.uint8)
            repeated = (hits > 1) | ((once[cells // 8] & bit) != 0)
            np.bitwise_or.at(once, cells // 8, bit)
            np.bitwise_or.at(again, cells[repeated] // 8, bit[repeated])
        width = BLOCK_BITS // 8
        for at in range(0, len(once), width):
            if once[at:at + width].any():
                yield pa.RecordBatch.from_pydict({"block": [at // width], "once": [once[at:at + width].tobytes()],
                                                  "again": [again[at:at + width].tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        again: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                one, more = (np.frombuffer(row[k], np.uint8) for k in ("once", "again"))
                seen = once.get(row["block"], np.zeros_like(one))
                again[row["block"]] = again.get(row["block"], np.zeros_like(one)) | more | (seen & one)
                once[row["block"]] = seen | one
        for block, found in again.items():
            if found.any():
                yield pa.RecordBatch.from_pydict({"block": [block], "again": [found.tobytes()]})

    parts = keys.mapInArrow(fill, "block long, once binary, again binary")
    merged = parts.repartition("block").mapInArrow(merge, "block long, again binary")
    out = np.zeros(bits // 8, np.uint8)
    for row in merged.toLocalIterator():
        at = row["block"] * BLOCK_BITS // 8
        out[at:at + BLOCK_BITS // 8] = np.frombuffer(bytes(row["again"]), np.uint8)
    return out


def filter_bits(rows: int) -> int:
    """Filter size for ``rows`` rows: a power of two between the two bounds."""
    return min(MOST_BITS, max(LEAST_BITS, 1 << (max(1, rows) * BITS_PER_ROW - 1).bit_length()))


def may_repeat(docs: DataFrame, key: Column, bits: int | None = None) -> Column:
    """A column that is false only for rows whose ``key`` (a long) is certainly unique in ``docs``."""
    bits = bits or filter_bits(docs.count())
    shared = docs.sparkSession.sparkContext.broadcast(repeated_filter(docs.select(key.alias("key")), bits))

    @F.arrow_udf(BooleanType())
    def repeats(keys: pa.Array) -> pa.Array:
        cells = _cells(keys.to_numpy(zero_copy_only=False), bits)
        hit = (shared.value[cells // 8] >> (7 - cells % 8).astype(np.uint8)) & 1
        return pa.array(hit.reshape(HASHES, -1).all(axis=0))

    return repeats(key)


def label_exact_copies(docs: DataFrame, bits: int | None = None) -> DataFrame:
    """Say for every row of ``docs(doc_id, text)`` which copy of its text stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Of equal texts the
    one with the largest ``doc_id`` stays; a null text counts as empty. A row whose
    ``doc_id`` is null never stays while another copy has an id; if none has, the
    whole group is kept. Rows that share both text and largest id all stay.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("sha"), F.xxhash64(text).alias("key"))
    rows = stored(rows, "exact_dedup")
    rows = stored(rows.select("doc_id", "sha", may_repeat(rows, F.col("key"), bits).alias("again")), "exact_dedup")
    suspects = rows.where("again")
    groups = stored(suspects.groupBy("sha").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")),
                    "exact_dedup")
    found = suspects.join(groups, "sha").select("doc_id", "keep_id", "group_size", "sha")
    alone = rows.where(~F.col("again")).select("doc_id", F.col("doc_id").alias("keep_id"),
                                               F.lit(1).cast("long").alias("group_size"), "sha")
    return alone.unionByName(found).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, bits: int | None = None) -> DataFrame:
    """Rows of ``docs`` with one row for each distinct text, all columns as they were.

    The row with the largest ``doc_id`` stays (null ids last; of rows with the same
    id any one). A null text counts as empty. Map tasks reduce each group of copies to one
    row before the shuffle, so a very frequent text costs one row for each task.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    again = may_repeat(docs, F.xxhash64(text), bits)
    names = docs.columns
    row = F.struct(*[docs[f"`{c}`"].alias(f"c{i}") for i, c in enumerate(names)])
    order = F.struct(docs["doc_id"].isNotNull(), docs["doc_id"])
    marked = docs.select(row.alias("row"), order.alias("order"), F.sha2(text, 256).alias("sha"), again.alias("again"))
    alone = marked.where(~F.col("again")).select("row")
    kept = marked.where("again").groupBy("sha").agg(F.max_by("row", "order").alias("row")).select("row")
    return alone.unionByName(kept).select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(names)])
