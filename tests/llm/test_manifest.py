"""The corpus manifest against a plain recursive tree, on rows made up here."""

import hashlib
from collections import defaultdict

from tidewater.llm.manifest import verify_copy

SCHEMA = ("doc_id long, source string, lang string, n_chars long, text string, received_text string, "
          "root string, tree int, leaf string, top string, places int")


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def proved_tree(nodes):
    """Root, and for each node the (place, others) of its run on every level."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for at in range(0, len(nodes), 3):
            run = nodes[at:at + 3]
            for i in range(len(run)):
                for node in members[at + i]:
                    proofs[node].append((i, run[:i] + run[i + 1:]))
        members = [sum(members[at:at + 3], []) for at in range(0, len(nodes), 3)]
        nodes = [digest(*nodes[at:at + 3]) for at in range(0, len(nodes), 3)]
    return nodes[0], proofs


def expected(rows):
    sources = defaultdict(list)
    for row in rows:
        own, received = (digest(*map(field, (*row[:1], *row[1:4], text))) for text in row[4:6])
        sources[row[1]].append((row[0] is not None, row[0], own, received))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    for name in names:
        sources[name].sort(key=lambda r: (r[0], r[1] or 0, r[2]))
    trees = {name: proved_tree([leaf for _, _, leaf, _ in sources[name]]) for name in names}
    root, above = proved_tree([trees[name][0] for name in names])
    out = []
    for name, top in zip(names, above):
        for (_, doc_id, leaf, folded), proof in zip(sources[name], trees[name][1]):
            for place, others in proof + top:
                folded = digest(*others[:place], folded, *others[place:])
            siblings = digest(*(x for _, others in proof + top for x in others))
            out.append((doc_id, leaf, trees[name][0], root, siblings, folded, folded == root))
    return sorted(out, key=str)


def test_manifest_equals_a_plain_tree(spark):
    extra = ("x", 1, None, "y", 2)
    sizes = {None: 4, "": 1, "é": 30, "b": 7, "hot": 100}
    rows = [(100 * i + j, source, None if j % 3 else "en", j, f"line\n{j} é", f"line\n{j} é" if j % 4 else f"line{j} é", *extra)
            for i, (source, n) in enumerate(sizes.items()) for j in range(n)]
    rows += [(7, "b", None, None, None, None, *extra), (None, "b", "en", 1, "no id", "no id", *extra),
             (8, "b", "en", 1, "again", "again", *extra), (8, "b", "en", 1, "again", "again", *extra)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want = expected(rows)
    assert {r[-1] for r in want} == {True, False}
    for levels in (1, 2, 7):  # with small blocks, trees need several passes
        assert sorted(map(tuple, verify_copy(docs, levels).collect()), key=str) == want


def test_manifest_of_one_row_and_of_none(spark):
    docs = spark.createDataFrame([(1, "s", "en", 1, "a", "a", *[None] * 5)], SCHEMA)
    [row] = verify_copy(docs).collect()
    assert row["leaf"] == row["subroot"] == row["root"] and row["verified"] and row["proof_sha256"] == digest()
    assert verify_copy(docs.limit(0)).count() == 0
