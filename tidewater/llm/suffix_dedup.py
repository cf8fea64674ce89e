"""Remove byte strings that occur more than once in a corpus, by merging sorted suffixes.

Any two equal strings of ``length`` bytes have the same anchor: the place in them
whose next ``GRAM`` bytes have the least hash. So only suffixes that start at
anchors, and whose first bytes occur again elsewhere, need to be sorted. Each task
sorts its own suffixes into runs and sends them front-coded, as the length of the
prefix shared with the suffix before and the rest. Runs are merged by a loser tree
that keeps the known common prefixes and compares only the bytes after them.

In the merged order suffixes of one anchor string stand together; the strings
around it that occur again are marked. Equal suffixes are sent once by each task,
however many places have them, and marks return to the places by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tidewater.llm.shared_keys import texts_with_shared_keys
from tidewater.llm.shingles import BASE, mix, powers_of, sliding_minimum, text_blocks
from tidewater.llm.stored import stored

GRAM = 32
BUCKET_BYTES = 8 << 20  # of text whose suffixes one bucket merges
RUN_BYTES = 64 << 20  # of suffixes that a task holds before it sends its runs
_RANDOM_BYTE = np.random.Generator(np.random.PCG64(11)).integers(1, 1 << 63, 256, dtype=np.uint64)


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of each string of ``length`` bytes in ``data``, by where it starts."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_RANDOM_BYTE[data] * powers_of(BASE, len(data)), out=sums[1:])
    inverse = powers_of(pow(BASE, -1, 1 << 64), len(data) + 1)
    return mix((sums[length:] - sums[:len(sums) - length]) * inverse[:len(sums) - length])


def anchors(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all strings of ``length`` bytes within the texts of a run.

    Returns, for each anchor in order, its key, its place, and the first and last start
    of the strings that have it.
    """
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none.view(np.uint64), none, none, none
    keys = string_hashes(data, GRAM)
    least = (keys & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(keys), dtype=np.uint64)
    least = sliding_minimum(least, length - GRAM + 1)
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = np.zeros(len(data) + 1, np.int64)  # strings that start in one text and end in it
    sizes = np.diff(starts)
    np.add.at(whole, starts[:-1][sizes >= length], 1)
    np.add.at(whole, starts[1:][sizes >= length] - length + 1, -1)
    at = np.flatnonzero(np.cumsum(whole)[:len(place)])
    new = np.ones(len(at), np.bool_)
    new[1:] = (place[at[1:]] != place[at[:-1]]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1 if len(at) else first
    return keys[place[at[first]]], place[at[first]], at[first], at[last]


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes are known to be equal."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (differ.bit_length() + 7) // 8


def front_code(strings: list[bytes]) -> tuple[list[int], bytes]:
    """Sorted strings as prefix lengths shared with the string before, and all the rest."""
    shared = [0] + [common_prefix(a, b, 0) for a, b in zip(strings[:-1], strings[1:])]
    return shared, b"".join(s[n:] for s, n in zip(strings, shared))


def decode_run(shared: list[int], sizes: list[int], rest: bytes) -> Iterator[tuple[bytes, int]]:
    """The strings of a front-coded run, each with its prefix length shared with the one before."""
    before, at = b"", 0
    for n, size in zip(shared, sizes):
        before = before[:n] + rest[at:at + size - n]
        at += size - n
        yield before, n


def merge_runs(runs: list[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[bytes, int, int]]:
    """Merge sorted runs with a loser tree; yields string, prefix shared with the one before, and run.

    Every waiting string keeps the length of its prefix shared with the last winner that
    passed it. Of two strings, the one that shares more with the last output is the
    smaller; only if both share as much are the bytes after that compared.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    end = (None, -1, -1)  # after all strings

    def pull(run: int) -> tuple[bytes | None, int, int]:
        if run < len(runs) and (item := next(runs[run], None)):
            return item[0], item[1], run
        return end

    def play(a: tuple, b: tuple) -> tuple[tuple, tuple]:
        if a[1] != b[1]:
            return (a, b) if a[1] > b[1] else (b, a)
        if a[0] is None:
            return a, b
        n = common_prefix(a[0], b[0], a[1])
        if a[0][n:n + 1] <= b[0][n:n + 1]:
            return a, (b[0], n, b[2])
        return b, (a[0], n, a[2])

    losers = [end] * size
    level = [pull(i) for i in range(size)]
    while len(level) > 1:
        half = len(level) // 2
        games = [play(level[2 * i], level[2 * i + 1]) for i in range(half)]
        losers[half:2 * half] = [loser for _, loser in games]
        level = [winner for winner, _ in games]
    winner = level[0]
    while winner[0] is not None:
        yield winner
        node = (winner[2] + size) // 2
        winner = pull(winner[2])
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def _context(suffix_and_left: bytes, left: int) -> bytes:
    return blake2b(suffix_and_left, digest_size=16, salt=left.to_bytes(2, "little")).digest()


def _runs(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """Sorted runs of suffixes by bucket, and the places of each suffix by document, in one table.

    An item is the text from an anchor to the end of the last string that has it, followed
    by the text from the start of the first such string to the anchor (``left`` bytes).
    """
    kind = texts.schema["doc_id"].dataType.simpleString()
    schema = (f"bucket long, shared array<int>, sizes array<int>, lefts array<int>, again array<boolean>, rest binary, "
              f"doc_id {kind}, starts array<int>, contexts array<binary>")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, dict[tuple[bytes, int], bool]] = {}
        held = 0
        none = lambda n, t: pa.nulls(n, t)
        ints, many = pa.list_(pa.int32()), pa.list_(pa.binary())

        def runs() -> Iterator[pa.RecordBatch]:
            for bucket, items in found.items():
                order = sorted(items)
                shared, rest = front_code([s for s, _ in order])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([bucket]), pa.array([shared], ints), pa.array([[len(s) for s, _ in order]], ints),
                     pa.array([[n for _, n in order]], ints), pa.array([[items[i] for i in order]]),
                     pa.array([rest]), none(1, owner), none(1, ints), none(1, many)], names=names)
            found.clear()

        for batch in batches:
            owner = batch.column(0).type
            for first, data, starts in text_blocks(batch.column(1)):
                keys, places, lows, highs = anchors(data, starts, length)
                text = np.searchsorted(starts, lows, "right") - 1
                raw, rows, contexts = data.tobytes(), [[] for _ in starts[1:]], [[] for _ in starts[1:]]
                wanted = batch.column(2).slice(first, len(starts) - 1)
                sizes = wanted.value_lengths().to_numpy()
                pairs = np.sort(mix(wanted.flatten().to_numpy().view(np.uint64)) + np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64))
                mine = mix(keys) + text.astype(np.uint64)
                spot = np.minimum(np.searchsorted(pairs, mine), max(0, len(pairs) - 1))
                use = np.flatnonzero(pairs[spot] == mine) if len(pairs) else np.zeros(0, np.int64)
                into = mix(keys[use] + np.uint64(1)) % np.uint64(buckets)
                for t, bucket, a, low, high in zip(text[use].tolist(), into.tolist(), places[use].tolist(),
                                                   lows[use].tolist(), highs[use].tolist()):
                    item = raw[a:high + length] + raw[low:a], a - low
                    items = found.setdefault(bucket, {})
                    held += 0 if item in items else len(item[0])
                    items[item] = item in items
                    rows[t].append(low - int(starts[t]))
                    contexts[t].append(_context(*item))
                n = len(rows)
                yield pa.RecordBatch.from_arrays(
                    [none(n, pa.int64()), *[none(n, ints)] * 3, none(n, pa.list_(pa.bool_())), none(n, pa.binary()),
                     batch.column(0).slice(first, n), pa.array(rows, ints), pa.array(contexts, many)], names=names)
                if held > RUN_BYTES:
                    yield from runs()
                    held = 0
        if found:
            yield from runs()

    names = [part.split()[0] for part in schema.split(", ")]
    return texts.select("doc_id", "text", "shared").mapInArrow(cut, schema)


def _marks(group: list[tuple[bytes, int, bool]], length: int) -> Iterator[tuple[bytes, list[int]]]:
    """For items of whole anchor groups: starts of the first and last of each row of strings that occur again."""
    texts = [s[len(s) - left:] + s[:len(s) - left] for s, left, _ in group]
    counts = np.array([len(t) - length + 1 for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    begin = np.cumsum([0] + [len(t) for t in texts[:-1]])
    owner = np.repeat(np.arange(len(texts)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = string_hashes(data, length)[begin[owner] + offset]
    _, back, n = np.unique(hashes, return_inverse=True, return_counts=True)
    again = (n[back] > 1) | np.array([g[2] for g in group])[owner]
    edge = np.diff(np.concatenate([[False], again, [False]]).astype(np.int8))
    cuts = np.zeros(len(owner) + 1, np.bool_)
    cuts[np.cumsum(counts)[:-1]] = True
    inner = np.flatnonzero(cuts[1:-1] & again[1:] & again[:-1]) + 1  # rows of strings end with their item
    first = np.sort(np.concatenate([np.flatnonzero(edge == 1), inner]))
    last = np.sort(np.concatenate([np.flatnonzero(edge == -1), inner])) - 1
    spans: dict[int, list[int]] = {}
    for a, b in zip(first.tolist(), last.tolist()):
        spans.setdefault(int(owner[a]), []).extend((int(offset[a]), int(offset[b])))
    for i, found in spans.items():
        yield _context(group[i][0], group[i][1]), found


def _merge_bucket(length: int):
    def merge(table: pa.Table) -> pa.Table:
        runs = [[column[i].as_py() for column in table.select(["shared", "sizes", "lefts", "again", "rest"]).columns]
                for i in range(table.num_rows)]
        extra = [zip(lefts, again) for _, _, lefts, again, _ in runs]
        contexts, marks, group, held = [], [], [], 0
        merged = merge_runs([decode_run(shared, sizes, rest) for shared, sizes, _, _, rest in runs])
        anchor = 0  # where the items of the current anchor start in group

        def flush(upto: int) -> None:
            for context, spans in _marks(group[:upto], length) if upto else ():
                contexts.append(context)
                marks.append(spans)
            del group[:upto]

        for string, shared, run in merged:
            left, again = next(extra[run])
            if shared < GRAM:
                if len(group) - anchor == 1 and not group[anchor][2]:
                    held -= len(group.pop()[0])  # nothing else has this anchor
                if held > 1 << 20:
                    flush(len(group))
                    held = 0
                anchor = len(group)
            same = len(group) - 1
            while same >= anchor and group[same][0] == string and group[same][1] != left:
                same -= 1
            if same >= anchor and group[same][0] == string:
                group[same] = (string, left, True)
            else:
                group.append((string, left, again))
                held += len(string)
        if len(group) - anchor == 1 and not group[anchor][2]:
            group.pop()
        flush(len(group))
        return pa.table({"context": pa.array(contexts, pa.binary()), "marks": pa.array(marks, pa.list_(pa.int32()))})

    return merge


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """Bytes covered by a string of ``length`` bytes that also starts elsewhere in ``docs(doc_id, text)``.

    Returns ``doc_id, text, spans`` for each document that has any; ``spans`` holds the
    first byte and the byte after the last of each maximal run, in order, within the
    text's UTF-8 bytes. Matches never cross documents, and may overlap. Texts that are
    null or shorter than ``length`` have none; rows without an id are left out.
    ``doc_id`` must be unique.
    """
    texts = texts_with_shared_keys(docs, lambda data, starts: (
        (found := anchors(data, starts, length))[0], np.searchsorted(found[2], starts)), "suffix_dedup")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    runs = stored(_runs(texts, length, -(-size // BUCKET_BYTES) or 1), "suffix_dedup")
    items = runs.where("bucket is not null").select("bucket", "shared", "sizes", "lefts", "again", "rest")
    marks = stored(items.groupBy("bucket").applyInArrow(_merge_bucket(length), "context binary, marks array<int>"), "suffix_dedup")
    places = runs.where("bucket is null").select("doc_id", F.explode(F.arrays_zip("starts", "contexts")).alias("place")) \
        .select("doc_id", F.col("place.starts").alias("start"), F.col("place.contexts").alias("context"))
    found = places.join(marks, "context").select("doc_id", F.transform("marks", lambda m: m + F.col("start")).alias("at"))
    found = found.groupBy("doc_id").agg(F.flatten(F.collect_list("at")).alias("at"))

    @F.arrow_udf("array<int>")
    def joined(rows: pa.Array) -> pa.Array:
        out = []
        for row in rows:
            at = np.array(row.as_py(), np.int64).reshape(-1, 2)
            at = at[np.argsort(at[:, 0], kind="stable")]
            end = np.maximum.accumulate(at[:, 1] + length)
            new = np.append(True, at[1:, 0] > end[:-1])
            out.append(np.column_stack([at[new, 0], end[np.append(new[1:], True)]]).ravel())
        return pa.array(out, pa.list_(pa.int32()))

    return texts.drop("shared").join(stored(found.select("doc_id", joined("at").alias("spans")), "suffix_dedup"), "doc_id")


def without_spans(text: Column, spans: Column) -> Column:
    """The UTF-8 bytes of ``text`` outside ``spans``, joined; not always valid UTF-8."""

    @F.arrow_udf(BinaryType())
    def cut(texts: pa.Array, rows: pa.Array) -> pa.Array:
        out = []
        for text, row in zip(texts, rows):
            raw, at = text.as_py().encode(), [0, *row.as_py()]
            out.append(b"".join(raw[a:b] for a, b in zip(at[::2], [*at[1::2], len(raw)])))
        return pa.array(out, pa.binary())

    return cut(text, spans)
