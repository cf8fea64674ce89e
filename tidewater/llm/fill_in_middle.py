"""Rearrange documents so that a model learns to fill in a missing middle.

A text is cut twice between words. Its prefix, suffix and middle are then written with
a mark before each, suffix first (``spm``) or prefix first (``psm``), so that the middle
comes last. Whole Arrow batches are rearranged at once: every cut adds a step to a
difference array, whose running sum is how far each byte moves, and one scatter puts
all bytes in place. The inverse finds the marks and gathers the bytes back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tidewater.llm.shingles import text_blocks, word_spans

MARK = {name: np.frombuffer(f"<{name}>".encode(), np.uint8) for name in "PSM"}
WIDTH = 3  # bytes of a mark
PLAIN, PSM, SPM = "plain", "psm", "spm"


def _string_array(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Strings out of their joined UTF-8 bytes and where each starts (with the end)."""
    return pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data))


def _starts(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def _shifts(size: int, places: list[np.ndarray], shifts: list[np.ndarray]) -> np.ndarray:
    """How far each of ``size`` bytes moves, if from each place on, in text order, its shift holds."""
    place, shift = np.column_stack(places).ravel(), np.column_stack(shifts).ravel()
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, place, np.diff(shift, prepend=0))
    return np.cumsum(steps[:-1])


def marks_in(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each mark in a run of texts, and the text that it is in."""
    at = np.flatnonzero((data[:-2] == ord("<")) & np.isin(data[1:-1], [ord(c) for c in MARK]) & (data[2:] == ord(">")))
    text = np.searchsorted(starts, at, "right") - 1
    whole = at + WIDTH <= starts[text + 1]
    return at[whole], text[whole]


def cut_texts(data: np.ndarray, starts: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Number of units of each text, and its lower and upper cut in bytes.

    A unit is a word with the white space before it, or white space at the end. The draws
    ``first`` and ``second``, modulo the units plus one, say after how many units to cut.
    """
    begin, end = word_spans(data, starts)
    word, start, stop = np.searchsorted(begin, starts), starts[:-1], starts[1:]
    words, end = np.diff(word), np.append(end, 0)
    units = words + (stop > np.where(words > 0, end[word[1:] - 1], start))
    cuts = []
    for after in np.sort([first % (units + 1), second % (units + 1)], axis=0):
        cuts.append(np.where(after == 0, start, np.where(after > words, stop, end[np.minimum(word[:-1] + after, len(end)) - 1])))
    return units, *cuts


def rearrange(data: np.ndarray, starts: np.ndarray, low: np.ndarray, high: np.ndarray,
              form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all rearranged texts, and where each starts (with the end)."""
    moved, suffix_first = form != PLAIN, form == SPM
    start, prefix, suffix = starts[:-1], low - starts[:-1], starts[1:] - high
    new = _starts(np.diff(starts) + 3 * WIDTH * moved)
    at = new[:-1]
    to_prefix = at + moved * WIDTH + suffix_first * (suffix + WIDTH)
    to_suffix = np.where(moved, at + WIDTH + ~suffix_first * (prefix + WIDTH), at + high - start)
    to_middle = np.where(moved, new[1:] - (high - low), at + prefix)
    out = np.empty(new[-1], np.uint8)
    out[np.arange(len(data)) + _shifts(len(data), [start, low, high], [to_prefix - start, to_middle - low, to_suffix - high])] = data
    for mark, before in zip("PSM", (to_prefix, to_suffix, to_middle)):
        out[(before[moved] - WIDTH)[:, None] + np.arange(WIDTH)] = MARK[mark]
    return out, new


def put_back(data: np.ndarray, starts: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inverse of :func:`rearrange` from its bytes and the forms alone."""
    moved, suffix_first = form != PLAIN, form == SPM
    old = _starts(np.diff(starts) - 3 * WIDTH * moved)
    at, text = marks_in(data, starts)
    marks = np.repeat(starts[:-1, None], 3, axis=1)
    marks[moved] = at[moved[text]].reshape(-1, 3)
    one, two, three = (marks + WIDTH * moved[:, None]).T
    prefix, suffix = np.where(suffix_first, two, one), np.where(suffix_first, one, two)
    ends = np.where(suffix_first, marks[:, 2], marks[:, 1])
    low = old[:-1] + np.where(moved, ends - prefix, np.diff(old))
    high = low + np.where(moved, starts[1:] - three, 0)
    shift = _shifts(old[-1], [old[:-1], low, high], [prefix - old[:-1], three - low, suffix - high])
    return data[np.arange(old[-1]) + shift], old


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Rearrange ``percent`` of ``docs(doc_id, text)`` for training on missing middles.

    Returns ``doc_id, n, form, prefix_chars, middle_chars, text``, one row for each row:
    ``n`` counts the units that :func:`cut_texts` describes, ``form`` is ``plain``, ``psm`` or
    ``spm``, and the lengths are code points, null if plain. Draws depend on ``seed`` and
    ``doc_id`` only (a null id counts as an empty one), so reruns and repeated rows agree. A null
    text counts as empty. Empty texts, and those that hold a mark already, stay plain, so
    :func:`restored_text` always gives back the exact text.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("digest", 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    rows = docs.select("doc_id", "text", digest.alias("digest")).select("doc_id", "text", *draws)
    result = StructType([docs.schema["doc_id"]]).add("n", "long").add("form", "string") \
        .add("prefix_chars", "long").add("middle_chars", "long").add("text", "string")

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, starts in text_blocks(batch.column(1)):
                part = batch.slice(first, len(starts) - 1)
                one, two, three, four = (part.column(i).to_numpy() for i in range(2, 6))
                units, low, high = cut_texts(data, starts, one, two)
                form = np.where(four % 100 < suffix_first_percent, SPM, PSM).astype("<U5")
                form[(np.diff(starts) == 0) | (three % 100 >= percent)] = PLAIN
                form[marks_in(data, starts)[1]] = PLAIN
                chars = _starts((data & 0xC0) != 0x80)
                plain = form == PLAIN
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(units, pa.int64()), pa.array(form, pa.string()),
                     pa.array(chars[low] - chars[starts[:-1]], pa.int64(), mask=plain),
                     pa.array(chars[high] - chars[low], pa.int64(), mask=plain),
                     _string_array(*rearrange(data, starts, low, high, form))], names=result.names)

    return rows.mapInArrow(transform, result)


def restored_text(text: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` rearranged to ``text`` in the given ``form``; a null one is empty."""

    @F.arrow_udf(StringType())
    def restore(texts: pa.Array, forms: pa.Array) -> pa.Array:
        forms = forms.to_numpy(zero_copy_only=False).astype(str)
        parts = [_string_array(*put_back(data, starts, forms[first:first + len(starts) - 1]))
                 for first, data, starts in text_blocks(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return restore(text, form)
