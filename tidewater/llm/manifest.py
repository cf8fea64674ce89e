"""A Merkle tree over a corpus: one digest that vouches for every row, and a proof for each.

Every source has a tree over its documents in id order, and one tree over the sources'
roots gives the root of the corpus. Whoever holds that root can check a single document
with its proof: the digests beside its way to the top.

Digests travel by time-forward processing. Nodes are labelled so that children come
before their parents; a priority queue ordered by label hands each node the digests that
its children sent. A second sweep in reverse order hands every node the part of the
proof above it, down to the leaves. The queue is external: trees are cut into blocks of
a few levels, whose messages one task holds in a heap, while messages between
blocks are stored tables that a shuffle sorts. So a source of any size is spread over
many tasks, and each pass over the stored messages climbs all levels of a block.
"""

from __future__ import annotations

import hashlib
import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tidewater.llm.arrow_rows import in_order
from tidewater.llm.stored import stored

FAN = 3  # children of a node; the last of a level may have fewer
BLOCK_LEVELS = 7  # of a tree, climbed within one task
DIGEST = 64  # characters of a digest
PROOF = ["root", "places", "siblings"]


def digest_of(*values: Column) -> Column:
    """SHA-256 of values joined so that no two different rows give the same bytes: ``-`` for null, else length and text."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _node(children: list[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def _levels(total: int, most: int) -> int:
    """Levels above the leaves of a block of at most ``most``, in a tree that has ``total`` nodes at their height."""
    levels = 0
    while levels < most and FAN ** levels < total:
        levels += 1
    return levels


def sweep_up(digests: list[str], levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """Root of a block, and the digests that each of its inner nodes got, by label ``(level, place)``."""
    queue = [((1, i // FAN), i, digest) for i, digest in enumerate(digests)]
    received: dict[tuple[int, int], list[str]] = {}
    root = digests[0]
    while levels and queue:
        label = queue[0][0]
        received[label] = run = []
        while queue and queue[0][0] == label:
            run.append(heapq.heappop(queue)[2])
        root = _node(run)
        level, place = label
        if level < levels:
            heapq.heappush(queue, ((level + 1, place // FAN), place, root))
    return root, received


def sweep_down(received: dict[tuple[int, int], list[str]], levels: int, above: tuple[str, str]) -> list[tuple[str, str]]:
    """The proof of each leaf of a block, given the proof ``above`` of its root.

    A proof is two strings: for each level the place in its run and the run's length, one
    digit each, and the digests of the others in these runs.
    """
    queue, leaves = [((-levels, 0), above)], []
    while queue:
        (level, place), (places, siblings) = heapq.heappop(queue)
        if not level:
            leaves.append((-place, (places, siblings)))
            continue
        run = received[-level, -place]
        for i in range(len(run)):
            others = "".join(run[:i] + run[i + 1:])
            heapq.heappush(queue, ((level + 1, place * FAN - i), (f"{i}{len(run)}{places}", others + siblings)))
    return [proof for _, proof in sorted(leaves)]


def _numbered(nodes: DataFrame) -> DataFrame:
    """``nodes(tree, rank, digest, ...)`` with ``at``, its place in the tree by ``rank``, and ``total``, the tree's nodes."""
    place = F.monotonically_increasing_id()  # task in the upper bits, row within it in the lower 33
    ordered = nodes.repartitionByRange("tree", "rank", "digest").sortWithinPartitions("tree", "rank", "digest")
    ordered = stored(ordered.withColumn("place", place).withColumn("task", F.shiftright("place", 33)), "manifest")
    runs = ordered.groupBy("tree", "task").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("offset"), F.sum("n").over(tree).alias("total"))
    return ordered.join(runs, ["tree", "task"]).withColumn("at", F.col("place") + F.col("offset")) \
        .drop("place", "task", "offset", "rank")


def _climbed(nodes: DataFrame, most: int) -> list[DataFrame]:
    """Stored nodes ``tree, block, at, total, digest`` at every ``most``-th level, until each tree has one."""
    size = FAN ** most
    block = F.floor(F.col("at") / size).alias("block")

    def up(group: pa.Table) -> pa.Table:
        group = in_order(group, [("at", "ascending")])
        total = group["total"][0].as_py()
        root, _ = sweep_up(group["digest"].to_pylist(), _levels(total, most))
        return pa.table({"tree": group["tree"][:1], "at": group["block"][:1], "digest": [root],
                         "total": pa.array([-(-total // size)], pa.int64())})

    heights = [stored(nodes.select("*", block), "manifest")]
    while not heights[-1].where("total > 1").isEmpty():
        roots = heights[-1].select("tree", "block", "at", "total", "digest").groupBy("tree", "block") \
            .applyInArrow(up, "tree string, at long, digest string, total long")
        heights.append(stored(roots.select("*", block), "manifest"))
    return heights


def _proved(nodes: DataFrame, above: DataFrame, most: int) -> DataFrame:
    """``nodes`` with ``top, root, places, siblings``, which ``above(tree, at, ...)`` holds for the roots of their blocks."""
    result = StructType(list(nodes.schema.fields))
    for name in ("top", *PROOF):
        result = result.add(name, "string")

    def down(group: pa.Table, roots: pa.Table) -> pa.Table:
        group = in_order(group, [("at", "ascending")])
        levels = _levels(group["total"][0].as_py(), most)
        top, root, places, siblings = (roots[name][0].as_py() for name in ("top", *PROOF))
        _, received = sweep_up(group["digest"].to_pylist(), levels)
        proofs = sweep_down(received, levels, (places, siblings))
        columns = [pa.array([x] * len(group)) for x in (top, root)] + [pa.array(x, pa.large_string()).cast(pa.string()) for x in zip(*proofs)]
        return pa.Table.from_arrays([*group.columns, *columns], names=result.names)

    return nodes.groupBy("tree", "block").cogroup(above.groupBy("tree", "at")).applyInArrow(down, result)


def _descended(heights: list[DataFrame], above: DataFrame, most: int) -> DataFrame:
    """The leaves of ``heights`` with their proofs, from ``above(tree, at, top, root, places, siblings)`` of each tree's root."""
    for nodes in heights[-2:0:-1]:
        above = stored(_proved(nodes, above, most).select("tree", "at", "top", *PROOF), "manifest")
    return _proved(heights[0], above, most)


def build_manifest(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Merkle root and proofs of ``leaves(doc_id, source, leaf)``.

    ``leaf`` is the digest of the row, such as :func:`digest_of` its columns. Returns all
    columns of ``leaves`` with ``subroot`` (of the source's tree), ``root`` (of the corpus),
    ``places`` and ``siblings``, the proof that :func:`folded_root` follows. Leaves are in order
    of ``doc_id``, null ids first, equal ids by digest; a null source is a source of its own and
    comes first. An empty table gives an empty one. A task holds ``3 ** block_levels`` leaves at a time.
    """
    rows = leaves.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), F.col("doc_id").alias("rank"),
                         F.col("leaf").alias("digest"), F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(leaves.columns)]).alias("row"))
    sources = _climbed(_numbered(rows), block_levels)
    subroots = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("rank"), "digest", F.col("tree").alias("name"))
    corpus = _climbed(_numbered(subroots), block_levels)
    root = corpus[-1].select("tree", "at", F.col("digest").alias("top"), F.col("digest").alias("root"),
                             F.lit("").alias("places"), F.lit("").alias("siblings"))
    above = _descended(corpus, root, block_levels).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("at"), F.col("digest").alias("top"), *PROOF)
    return _descended(sources, stored(above, "manifest"), block_levels).select(
        *[F.col(f"row.c{i}").alias(c) for i, c in enumerate(leaves.columns)], F.col("top").alias("subroot"), *PROOF)


def folded_root(leaf: Column, places: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and a proof; it equals the corpus's only if the leaf is unchanged."""

    @F.arrow_udf(StringType())
    def fold(leaves: pa.Array, places: pa.Array, siblings: pa.Array) -> pa.Array:
        roots = []
        for digest, steps, others in zip(leaves.to_pylist(), places.to_pylist(), siblings.to_pylist()):
            at = 0
            for i in range(0, len(steps), 2):
                mine, end = at + DIGEST * int(steps[i]), at + DIGEST * (int(steps[i + 1]) - 1)
                digest = _node([others[at:mine], digest, others[mine:end]])
                at = end
            roots.append(digest)
        return pa.array(roots, pa.string())

    return fold(leaf, places, siblings)


def verify_copy(docs: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Check the texts that arrived elsewhere against the manifest of ``docs``.

    ``docs`` has ``doc_id, source, lang, n_chars, text`` and ``received_text``, the text of the same row
    in the copy. Returns ``doc_id, leaf, subroot, root, proof_sha256`` of the original rows, and
    ``folded_root, verified``: the root that the received row leads to with the original's proof, and
    whether that is the corpus's. One row for each row, in the defined order of :func:`build_manifest`.
    """
    leaf, received = (digest_of(*map(F.col, ("doc_id", "source", "lang", "n_chars", text))) for text in ("text", "received_text"))
    manifest = build_manifest(docs.select("doc_id", "source", leaf.alias("leaf"), received.alias("received")), block_levels)
    folded = manifest.withColumn("folded_root", folded_root(F.col("received"), F.col("places"), F.col("siblings")))
    return folded.select("doc_id", "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
