"""Near-duplicate documents by b-bit MinHash.

Every document's set of word shingles is reduced to minima of random hash
functions. Bands of minima bring likely duplicates together; two low bits of a hash of
every minimum, packed into four longs, estimate a pair's similarity by counting equal
bits, corrected for bits that agree by chance. Pairs that may reach the threshold are
confirmed on the full shingle sets, and links are closed to groups
(:mod:`tidewater.llm.similar_sets`).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shingles import MinHash, full_sets, mix, shingle_sets
from tidewater.llm.similar_sets import link_groups
from tidewater.llm.stored import stored

BANDS, ROWS = 24, 5  # finds a pair of similarity 0.8 with probability 0.9999


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, signature, bands`` of every row; the last two are null for empty sets."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minhash = MinHash(BANDS, ROWS)
        for batch in batches:
            for first, sets, starts in shingle_sets(batch.column(1), width):
                n = np.diff(starts)
                minima = minhash.minima(sets, starts)
                row = np.where(n > 0, np.cumsum(n > 0) - 1, -1)
                index = pa.array(row, mask=row < 0)
                lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).take(index)
                         .cast(pa.list_(pa.int64())) for x in (minhash.packed(minima), minhash.band_keys(minima))]
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(x)]) for x in (mix(sets), mix(~sets))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(n)), pa.array(n.astype(np.int64)),
                     *[pa.array((s[starts[1:]] - s[starts[:-1]]).view(np.int64)) for s in sums], *lists],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "signature", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {kind}, n_shingles long, set_a long, set_b long, signature array<long>, bands array<long>")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100 of their word shingles.

    ``docs`` has ``doc_id`` (unique) and ``text``; a shingle is ``width`` words, or the
    whole text if it has fewer. Returns ``doc_id, n_shingles, component_id, kept``, one
    row for each row of ``docs``: ``component_id`` is the smallest id of the group, whose
    document is the one kept. Texts without words (null, empty, blank) have no shingles
    and are linked with nothing. Rows without an id are returned with a null component
    and kept.
    """
    prints = stored(_signatures(docs, width), "near_dedup")
    same = ["set_a", "set_b", "n_shingles"]
    classes = stored(prints.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                     .agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"),
                          F.first("bands").alias("bands")), "near_dedup")
    # Linked sets differ in size by less than 100 / percent, so they share one of two size classes.
    level = F.floor(F.log("n_shingles") / math.log(100 / percent * 1.0001))
    sized = F.array(F.xxhash64("band", level), F.xxhash64("band", level + 1))
    spots = classes.select("id", "n_shingles", F.explode("bands").alias("band"))
    shared = spots.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    bands = stored(spots.join(stored(shared, "near_dedup"), "band").groupBy("id")
                   .agg(F.flatten(F.collect_set(sized)).alias("bands")), "near_dedup")
    sets = full_sets(docs.join(bands.select(F.col("id").alias("doc_id")), "doc_id", "left_semi"), width)
    groups = link_groups(bands, stored(sets.join(classes.select("id", "signature"), "id"), "near_dedup"), percent)
    if groups is not None:
        classes = classes.join(groups.withColumnRenamed("node", "id"), "id", "left")
        classes = classes.withColumn("id", F.coalesce("component", "id"))
    classes = stored(classes.select(*same, F.col("id").alias("component_id")), "near_dedup")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (prints.select("doc_id", *same).join(classes, same, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Rows of ``docs`` without those that :func:`near_duplicates` does not keep; all columns as they were."""
    dropped = stored(near_duplicates(docs, width, percent).where("not kept").select("doc_id"), "near_dedup")
    return docs.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
