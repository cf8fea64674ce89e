"""Tokenize documents and pack them into training sequences of fixed length.

Documents are cut into pieces of at most one sequence. Pieces are dealt at
random into groups of about ``GROUP_BYTES`` of text; each group is packed on its
own by first-fit decreasing: from the longest piece down, each goes to the first
sequence with room for it, found in a tournament tree of free capacities.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tidewater.llm.arrow_rows import in_order

SEQUENCE_TOKENS = 4096
GROUP_BYTES = 8 << 20
CACHED_WORDS = 250_000  # some 35 MB in every Python worker
TOGETHER = 512  # words in one call of the tokenizer
BETWEEN = "|"
CLOSING = b".,;:!?*$%&#|"
LETTERS = "abcdefghijklmnopqrstuvwxyz"


class WordIds(dict):
    """Ids of words: kept ones, and those of the texts at hand in ``passing``."""

    passing: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        return self.passing[word]


class WordEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit bytes.

    For tokenizers that lower-case, drop white space and never join letters with
    white space or punctuation, a text's ids are those of its words in turn, and a
    word's are those of its letters and of the punctuation after them. Words repeat,
    so the ids of the first ``CACHED_WORDS`` different ones are kept.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        self.tokenizer = Tokenizer.from_file(path)
        self.known = WordIds()
        self.between = self._encode_alone([BETWEEN])[0]
        self.model = self.tokenizer.model
        self.letters_stay = self._letters_stay()

    def _letters_stay(self) -> bool:
        """Whether the tokenizer gives words of a to z to its model whole and as they are."""
        normalizer, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        letters = normalizer.normalize_str(LETTERS) if normalizer else LETTERS
        added = self.tokenizer.get_added_tokens_decoder().values()
        return (cut is not None and [piece for piece, _ in cut.pre_tokenize_str(letters)] == [LETTERS]
                and not any(token.content.strip().isalpha() for token in added))

    def _parts(self, word: bytes) -> tuple[bytes, bytes]:
        """``word`` as letters and the punctuation that ends it, if it can be cut there."""
        head = word.rstrip(CLOSING)
        letter = head.decode().lower()[-1:]  # as the tokenizer sees it: the lower case of some letters ends in a mark
        return (head, word[len(head):]) if letter.isalpha() else (word, b"")

    def _encode_alone(self, words: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)  # without offsets
        return [array("I", e.ids).tobytes() for e in encoded]

    def _encode_together(self, words: list[str]) -> list[bytes]:
        """Ids of each word, from one text that holds them all with ``BETWEEN`` after each.

        A call costs more than most words do. Where a word has the id of ``BETWEEN`` too, each gets its own.
        """
        ids = np.frombuffer(self._encode_alone([f" {BETWEEN} ".join([*words, ""])])[0], np.uint32)
        ends = np.flatnonzero(ids == int.from_bytes(self.between, "little")) if len(self.between) == 4 else ids[:0]
        if len(ends) != len(words):
            return self._encode_alone(words)
        raw, ends = ids.tobytes(), (4 * ends).tolist()
        return [raw[a:b] for a, b in zip([0, *[e + 4 for e in ends]], ends)]

    def _encode_letters(self, word: bytes) -> bytes:
        """Ids of a word of ASCII letters, from the tokenizer's model: preparing a text costs more than such a word does."""
        return array("I", [token.id for token in self.model.tokenize(word.lower().decode())]).tobytes()

    def _encode_new(self, words: set[bytes]) -> dict[bytes, bytes]:
        heads = {w: w.rstrip(CLOSING) for w in words}
        plain = {w: head for w, head in heads.items() if head.isalpha()} if self.letters_stay else {}
        parts = {w: self._parts(w) for w in words if w not in plain}
        found = {head: self._encode_letters(head) for head in set(plain.values()) if head not in self.known}
        others = {w[len(head):] for w, head in plain.items()}.union(*parts.values())
        new = [p for p in others if p not in self.known and p not in found]
        for some, encode in (([p for p in new if BETWEEN.encode() not in p], self._encode_together),
                             ([p for p in new if BETWEEN.encode() in p], self._encode_alone)):
            for at in range(0, len(some), TOGETHER):
                part = some[at:at + TOGETHER]
                found.update(zip(part, encode([p.decode() for p in part])))
        ids = lambda p: found[p] if p in found else self.known[p]
        found.update({w: ids(head) + ids(w[len(head):]) for w, head in plain.items() if len(head) < len(w)})
        return found | {w: ids(head) + ids(tail) for w, (head, tail) in parts.items()}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        raw = [(t or "").encode() for t in texts]
        split = [(t if b"<|" in t else t.lower()).split() for t in raw]
        known = self.known
        new = {w for w in set().union(*split) if w not in known}
        if new:
            found = self._encode_new(new)
            if len(known) + len(found) <= CACHED_WORDS:
                known.update(found)
            else:
                known.passing = found
        return [b"".join(map(known.__getitem__, words)) for words in split]


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker, with the words of earlier tasks."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut every row of ``docs(doc_id, text)`` into pieces of at most ``longest`` token ids.

    Returns ``doc_id, start, length, doc_tokens, ids``; ``ids`` holds little-endian
    unsigned 32-bit ids. Each document ends with ``end_id``, so a null or empty text
    is one piece of one id. ``tokenizer`` is the path of a tokenizer file, readable on
    every executor, whose tokenizer drops white space.
    """
    end = int(end_id).to_bytes(4, "little")
    result = StructType([docs.schema["doc_id"]]).add("start", "long").add("length", "long") \
        .add("doc_tokens", "long").add("ids", "binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                owner, start, total, ids = [], [], [], []
                for i, encoded in enumerate(encoder.encode(part.column(1).to_pylist())):
                    encoded += end
                    for a in range(0, len(encoded), 4 * longest):
                        owner.append(i)
                        start.append(a // 4)
                        total.append(len(encoded) // 4)
                        ids.append(encoded[a:a + 4 * longest])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(owner, pa.int64())), pa.array(start, pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(total, pa.int64()),
                     pa.array(ids, pa.binary())], names=result.names)

    return docs.select("doc_id", "text").mapInArrow(cut, result)


def first_fit(lengths: list[int], capacity: int) -> list[int]:
    """The bin of each length in turn: the first with room, found in a tournament tree.

    Leaves are the bins' free capacities; each inner node holds the larger of its two.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    free = [capacity] * (2 * leaves)
    bins = []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if free[node] < length:
                node += 1
        bins.append(node - leaves)
        free[node] -= length
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack ``docs(doc_id, text)`` into sequences of at most ``longest`` token ids.

    Returns one row for each piece: the columns of :func:`token_pieces` and
    ``sequence_id, offset``. The pieces of a sequence follow each other without gaps
    from offset 0. Every id of every document is in exactly one piece. An empty table
    gives no pieces. Rows that share a ``doc_id`` are packed as documents of their own.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = -(-size // GROUP_BYTES) or 1
    pieces = token_pieces(docs, tokenizer, end_id, longest)
    pieces = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(groups)))
    result = StructType(pieces.drop("group").schema.fields).add("sequence_id", "long").add("offset", "long")

    def pack(group: pa.Table) -> pa.Table:
        group = in_order(group, [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        lengths = group["length"].to_pylist()
        filled, offsets, bins = {}, [], first_fit(lengths, longest)
        for bin_, length in zip(bins, lengths):
            offsets.append(filled.get(bin_, 0))
            filled[bin_] = offsets[-1] + length
        first = group["group"][0].as_py() << 32
        return (group.drop_columns(["group"]).append_column("sequence_id", pa.array([first + b for b in bins], pa.int64()))
                .append_column("offset", pa.array(offsets, pa.int64())))

    return pieces.groupBy("group").applyInArrow(pack, result)
