"""Find all paragraphs that repeat, exactly or nearly.

Every line is a paragraph, whatever its length. So that a passage copied into the
middle of another text shares whole paragraphs with its source too, windows of
``WINDOW_WORDS`` words are added where the text itself says: at starts of sentences,
and wherever ``SPACING`` words in a row would open none. Every passage of over 50 words
thus holds a window, the same one in each copy.

A paragraph's keys are its least shingles, as many as make sure that sets which reach
the threshold have one in common. Against sets of its own size or more, half of them are
enough, so a key carries the size of the smallest set that has it, and the later keys
count only where that is small. Few passages share a key with another place, and most
of those that do can't be similar: every set carries the parities of 64 bins of its
members, and each bin that differs between two sets stands for a member which only one
has. The others are confirmed by exact Jaccard similarity, and connected components of
the links decide what is removed: all but the first paragraph of each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.shared_keys import shared_keys
from tidewater.llm.shingles import full_sets, mix, shingle_hashes, sliding_minimum, span_hashes, text_blocks, word_spans
from tidewater.llm.similar_sets import link_groups
from tidewater.llm.stored import stored, stored_meanwhile

WINDOW_WORDS = 30
APART = 8  # of sentences that start within so many words, one opens a window
SPACING = 20  # words in a row, one of which opens a window
PAIRED = 64  # most sets with a key in common whose pairs are all listed
SIZE_BITS = 6  # of a key, which hold the size of its smallest set, or the greatest number that fits
TOGETHER = 1 << 20  # most shingles sorted at a time, or one paragraph's
_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])
_MOST = np.iinfo(np.uint64).max


def _windows(grams: np.ndarray, opens: np.ndarray, fits: np.ndarray) -> np.ndarray:
    """The words that open a window: by least hash, starts of sentences before others.

    ``opens`` marks the words that start a sentence, ``fits`` those with enough words after them.
    """
    order = np.full(len(fits), _MOST)
    order[fits] = (grams[np.flatnonzero(fits)] >> np.uint64(1)) | np.where(opens[fits], np.uint64(0), np.uint64(1 << 63))
    edge = np.full(APART, _MOST)
    chosen = opens & (sliding_minimum(np.concatenate([edge, order, edge]), 2 * APART + 1) == order)
    if len(order) >= SPACING:
        least = sliding_minimum(order, SPACING)
        least[~(fits[:len(least)] & fits[SPACING - 1:])] = 0  # only rows of words within one text
        edge = np.zeros(SPACING - 1, np.uint64)
        chosen |= ~sliding_minimum(~np.concatenate([edge, least, edge]), SPACING) == order
    return np.flatnonzero(chosen & fits)


def paragraphs(data: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines and windows of a run of texts: text, first byte and byte after the last of each.

    Also returns hashes of shingles, and from where to where each paragraph's own are among them.
    """
    begin, end = word_spans(data, starts)
    words, at = span_hashes(data, begin, end), np.searchsorted(begin, starts)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    if not len(words):
        return text, begin, end, words, np.zeros((0, 2), np.int64)
    other = text[1:] != text[:-1]
    ends, breaks = np.cumsum(_ENDS[data], dtype=np.int32), np.cumsum(data == ord("\n"), dtype=np.int32)
    opens, starts_line = np.ones((2, len(words)), np.bool_)
    opens[1:] = (ends[begin[1:]] > ends[end[:-1] - 1]) | _ENDS[data[end[:-1] - 1]] | other
    starts_line[1:] = (breaks[begin[1:]] > breaks[begin[:-1]]) | other
    grams, _ = shingle_hashes(words, np.array([0, len(words)]), width)

    line = np.flatnonzero(starts_line)
    stop = np.append(line[1:], len(words))
    short = stop - line < width  # one shingle, which no longer text has
    whole, _ = shingle_hashes(words[np.repeat(short, stop - line)], np.concatenate([[0], np.cumsum((stop - line)[short])]), width)
    own = np.where(short, len(grams) + np.cumsum(short) - 1, line)
    window = _windows(grams, opens, np.arange(len(words)) + WINDOW_WORDS <= at[1:][text])
    window = window[~(starts_line[window] & (stop[np.cumsum(starts_line)[window] - 1] == window + WINDOW_WORDS))]

    first, last = np.concatenate([line, window]), np.concatenate([stop, window + WINDOW_WORDS]) - 1
    spans = np.column_stack([np.concatenate([own, window]),
                             np.concatenate([np.where(short, own + 1, stop - width + 1), window + WINDOW_WORDS - width + 1])])
    order = np.argsort(first, kind="stable")
    first, last = first[order], last[order]
    return text[first], begin[first], end[last], np.concatenate([grams, whole]), spans[order]


def _sorted_sets(grams: np.ndarray, spans: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Paragraphs of equal length, their sorted shingles, and which of these are not repeated."""
    lengths = np.diff(spans).ravel()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        step = max(1, TOGETHER // int(length))
        for some in (rows[at:at + step] for at in range(0, len(rows), step)):
            members = np.sort(grams[spans[some, :1] + np.arange(length)], axis=1)
            new = np.ones(members.shape, np.bool_)
            new[:, 1:] = members[:, 1:] != members[:, :-1]
            yield some, members, new


def _least(members: np.ndarray, new: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each set's size, and row, value and rank of its keys: its least members, one more than it can have outside a similar set."""
    size = new.sum(axis=1)
    most = size - -(-percent * size // 100) + 1
    plain, odd = np.flatnonzero(size == members.shape[1]), np.flatnonzero(size < members.shape[1])
    width = int(most[plain[0]]) if len(plain) else 0
    whole = np.repeat(plain, width), members[plain, :width].ravel(), np.tile(np.arange(1, width + 1), len(plain))
    if not len(odd):
        return size, *whole
    ranks = np.cumsum(new[odd], axis=1)
    row, column = np.nonzero(new[odd] & (ranks <= most[odd, None]))
    return size, *map(np.concatenate, zip(whole, (odd[row], members[odd[row], column], ranks[row, column])))


def _sketches(grams: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Two sums of hashes that tell sets apart, and parities of 64 bins, for each span of shingles."""
    totals = np.zeros((3, len(grams) + 1), np.uint64)
    np.cumsum(mix(grams), out=totals[0, 1:])
    np.cumsum(mix(~grams), out=totals[1, 1:])
    np.bitwise_xor.accumulate(np.uint64(1) << (grams & np.uint64(63)), out=totals[2, 1:])
    first, last = totals[:, spans[:, 0]], totals[:, spans[:, 1]]
    return np.concatenate([last[:2] - first[:2], last[2:] ^ first[2:]])


def _with_size(keys: np.ndarray, size: np.ndarray) -> np.ndarray:
    bits = np.uint64((1 << SIZE_BITS) - 1)
    return (keys & ~bits) | np.minimum(size.astype(np.uint64), bits)


def _of_use(keys: np.ndarray, rank: np.ndarray, size: np.ndarray, wanted: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Which keys are ``wanted``, and which of these a similar set can have as its first common one.

    Two similar sets have a certain number of members in common, so the first of these has only so many before it.
    """
    wanted = np.unique(wanted)
    if not len(wanted):
        return np.zeros((2, len(keys)), np.bool_)
    bits = np.uint64(SIZE_BITS)
    at = np.minimum(np.searchsorted(wanted >> bits, keys >> bits), len(wanted) - 1)
    found = wanted[at] >> bits == keys >> bits
    smallest = np.maximum((wanted[at] & np.uint64((1 << SIZE_BITS) - 1)).astype(np.int64), -(-percent * size // 100))
    return found, found & (rank <= size - -(-percent * (size + smallest) // (100 + percent)) + 1)


def _keys(width: int, percent: int = 80):
    def keys_of(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's keys with sizes once, or twice if paragraphs that do not overlap have them."""
        text, begin, end, grams, spans = paragraphs(data, starts, width)
        owner, keys = [np.zeros(0, np.int64)], [grams[:0]]
        for some, members, new in _sorted_sets(grams, spans):
            size, row, least, _ = _least(members, new, percent)
            owner.append(some[row])
            keys.append(_with_size(least, size[row]))
        owner, keys = np.concatenate(owner), np.concatenate(keys)
        order = np.argsort(keys)
        order = order[np.argsort(text[owner[order]].astype(np.min_scalar_type(len(starts))), kind="stable")]
        owner, keys = owner[order], keys[order]
        text, compared = text[owner], keys >> np.uint64(SIZE_BITS)
        new = np.flatnonzero(np.append(True, (compared[1:] != compared[:-1]) | (text[1:] != text[:-1]))[:len(keys)])
        if len(new):
            apart = np.maximum.reduceat(begin[owner], new) >= np.minimum.reduceat(end[owner], new)
            new = np.repeat(new, 1 + apart)
        return keys[new], np.searchsorted(text[new], np.arange(len(starts)))

    return keys_of


def _with_neighbours(owner: np.ndarray, keys: np.ndarray, shared: np.ndarray, size: np.ndarray,
                     parity: np.ndarray, percent: int) -> np.ndarray:
    """``shared`` with those keys too that may link overlapping paragraphs to one with a shared key.

    Paragraphs that have any other key in common all overlap, so they are few.
    """
    used = np.zeros(len(size), np.bool_)
    used[owner[shared]] = True
    order = np.flatnonzero(~shared)
    order = order[np.argsort(keys[order], kind="stable")]
    ranked, same, pairs, apart = keys[order], np.arange(len(order)), [np.zeros((2, 0), np.int64)], 1
    while len(same):
        same = same[same + apart < len(order)]
        same = same[ranked[same] == ranked[same + apart]]
        pair = np.stack([order[same], order[same + apart]])
        one, other = owner[pair]
        differ = np.bitwise_count(parity[one] ^ parity[other]).astype(np.int64)
        pairs.append(pair[:, (100 + percent) * differ <= (100 - percent) * (size[one] + size[other])])
        apart += 1
    pairs = np.concatenate(pairs, axis=1)
    one, other = owner[pairs]
    while (more := used[one] != used[other]).any():
        used[one[more]] = used[other[more]] = True
    shared = shared.copy()
    shared[pairs[:, used[one]]] = True
    return shared


def _similar_classes(docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """``node, component`` of those ``classes(id, size, parity, bands)`` that are linked to another."""
    with stored_meanwhile(docs.sparkSession, "paragraph_dedup") as meanwhile:
        return connected_components(_links(docs, classes, width, percent, meanwhile))


def _links(docs: DataFrame, classes: DataFrame, width: int, percent: int, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links ``(a, b)`` between similar ``classes``, as many as join their groups."""
    spots = classes.select("id", "size", "parity", F.explode("bands").alias("band"))
    counts = stored(spots.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"))
    few = spots.join(counts.where(F.col("n") <= PAIRED).select("band"), "band")
    one, other = (few.select("band", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "size", "parity")]) for side in "ab")
    unlike = F.bit_count(F.col("parity_a").bitwiseXOR(F.col("parity_b")))
    alike = (F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent) \
        & (unlike * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent))
    pairs = stored(one.join(other, "band").where((F.col("id_a") < F.col("id_b")) & alike)
                   .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct())
    many = stored(spots.join(counts.where(F.col("n") > PAIRED).select("band"), "band")
                  .groupBy("id").agg(F.collect_list("band").alias("bands")))

    own = F.substring(F.col("text").cast("binary"), F.col("id.start") + 1, F.col("id.end") - F.col("id.start")).cast("string")

    def sets_of(ids: DataFrame) -> DataFrame:
        texts = docs.join(ids.withColumn("doc_id", F.col("id.doc_id")), "doc_id").select(F.col("id").alias("doc_id"), own.alias("text"))
        return stored(full_sets(texts, width))

    sets = sets_of(pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct())
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    links = pairs.join(sets.toDF("a", "shingles_a"), "a").join(sets.toDF("b", "shingles_b"), "b") \
        .where(both * (100 + percent) >= (F.size("shingles_a") + F.size("shingles_b")) * percent).select("a", "b")
    groups = None if many.isEmpty() else link_groups(many, sets_of(many.select("id")), percent)
    return links if groups is None else links.unionByName(groups.toDF("a", "b"))


def repeated_paragraphs(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Paragraphs of ``docs(doc_id, text)`` that are alike, in any documents.

    Paragraphs are linked if the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``percent`` / 100; one of fewer words is a single shingle. Returns
    one row for each paragraph linked to another place: ``doc_id, start, end`` (bytes of
    the text in UTF-8), ``group_doc_id, group_start, group_end`` (the first paragraph of its
    group, by id and place) and ``removed``, which is false for that first one only. Paragraphs that
    overlap the first of their group are the same place and have no row, nor have null
    texts and rows without an id. ``doc_id`` must be unique.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    texts = docs.join(shared_keys(docs, _keys(width, percent), "paragraph_dedup", SIZE_BITS), "doc_id")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, starts in text_blocks(batch.column(1)):
                text, begin, end, grams, spans = paragraphs(data, starts, width)
                size, sketches = np.zeros(len(spans), np.int64), _sketches(grams, spans)
                owner, keys, rank = [np.zeros(0, np.int64)], [grams[:0]], [np.zeros(0, np.int64)]
                for some, members, new in _sorted_sets(grams, spans):
                    size[some], row, least, ranks = _least(members, new, percent)
                    odd = np.flatnonzero(size[some] < members.shape[1])  # repeated shingles count once
                    if len(odd):
                        once = np.concatenate([[0], np.cumsum(size[some[odd]])])
                        sketches[:, some[odd]] = _sketches(members[odd][new[odd]], np.column_stack([once[:-1], once[1:]]))
                    owner.append(some[row])
                    keys.append(least)
                    rank.append(ranks)
                owner, keys, rank = np.concatenate(owner), np.concatenate(keys), np.concatenate(rank)
                wanted = batch.column(2).slice(first, len(starts) - 1).flatten().to_numpy().view(np.uint64)
                found, of_use = _of_use(keys, rank, size[owner], wanted, percent)
                shared = np.flatnonzero(_with_neighbours(owner, keys, found, size, sketches[2], percent) & (of_use | ~found))
                shared = shared[np.argsort(owner[shared], kind="stable")]
                use, counts = np.unique(owner[shared], return_counts=True)
                bands = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()),
                                                 pa.array(keys[shared].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(starts) - 1).take(pa.array(text[use])),
                     *[pa.array((x[use] - starts[text[use]]).astype(np.int32)) for x in (begin, end)],
                     *[pa.array(x[use].view(np.int64)) for x in (*sketches[:2], size, sketches[2])], bands],
                    names=["doc_id", "start", "end", "set_a", "set_b", "size", "parity", "bands"])

    found = stored(texts.mapInArrow(
        cut, f"doc_id {kind}, start int, end int, set_a long, set_b long, size long, parity long, bands array<long>"), "paragraph_dedup")
    same = ["set_a", "set_b", "size"]
    apart = (F.col("last.doc_id") != F.col("first.doc_id")) | (F.col("last.start") >= F.col("first.end"))
    with stored_meanwhile(docs.sparkSession, "paragraph_dedup") as meanwhile:
        classes = meanwhile(found.groupBy(*same).agg(F.min(F.struct("doc_id", "start", "end")).alias("id"),
                                                     F.max(F.struct("doc_id", "start")).alias("last"),
                                                     F.first("parity").alias("parity"), F.first("bands").alias("bands")))
        groups = _similar_classes(docs, classes, width, percent).withColumnRenamed("node", "first")
        members = classes.select(*same, "last", F.col("id").alias("first")).join(groups, "first", "left") \
            .where(F.col("component").isNotNull() | apart).select(*same, "last", F.coalesce("component", "first").alias("first"))
        members = meanwhile(members)
        repeated = meanwhile(members.groupBy("first").agg(F.max("last").alias("last")).where(apart).select("first"))
        members = stored(members.join(repeated, "first").select(*same, "first"), "paragraph_dedup")
    removed = F.struct("doc_id", "start", "end") != F.col("first")
    elsewhere = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") >= F.col("first.end"))
    return found.select("doc_id", "start", "end", *same).join(members, same).where(~removed | elsewhere).select(
        "doc_id", "start", "end", F.col("first.doc_id").alias("group_doc_id"), F.col("first.start").alias("group_start"),
        F.col("first.end").alias("group_end"), removed.alias("removed"))
