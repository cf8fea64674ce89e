"""Find the documents that may have a passage in common with another place.

A function reduces every text to keys of chosen places, such that equal passages
have an equal key. Keys are counted over all documents; texts with a key that
occurs again are gathered with those keys, so that costlier work sees only them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shingles import text_blocks
from tidewater.llm.stored import stored, stored_meanwhile

Keys = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def shared_keys(docs: DataFrame, keys_of: Keys, purpose: str, note_bits: int = 0) -> DataFrame:
    """``doc_id, shared`` of the rows of ``docs`` that have a key which occurs more than once.

    ``keys_of`` gets the bytes of a run of texts and where each starts, and returns the
    keys in text order and where each text's begin. Rows without an id are left out.
    The lowest ``note_bits`` of a key are a note, not compared: a shared key has the least one of all places.
    """

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, starts in text_blocks(batch.column(1)):
                keys, at = keys_of(data, starts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(starts) - 1),
                     pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(keys.view(np.int64)))],
                    names=["doc_id", "keys"])

    docs = docs.where("doc_id is not null").select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    compared = F.shiftright("key", note_bits).alias("compared")
    with stored_meanwhile(docs.sparkSession, purpose) as meanwhile:
        keys = meanwhile(docs.mapInArrow(reduce, f"doc_id {kind}, keys array<long>"))
        keys = keys.select("doc_id", F.explode("keys").alias("key")).select("doc_id", "key", compared)
        least = F.min("key") if note_bits else F.col("compared")
        again = meanwhile(keys.groupBy("compared").agg(F.count("*").alias("n"), least.alias("key")).where("n > 1").select("key"))
        shared = keys.select("doc_id", "compared").join(again.select("key", compared), "compared")
        return stored(shared.groupBy("doc_id").agg(F.collect_set("key").alias("shared")), purpose)


def texts_with_shared_keys(docs: DataFrame, keys_of: Keys, purpose: str) -> DataFrame:
    """``doc_id, text, shared`` of the rows of ``docs`` that :func:`shared_keys` finds."""
    return stored(docs.select("doc_id", "text").join(shared_keys(docs, keys_of, purpose), "doc_id"), purpose)
