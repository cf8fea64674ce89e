"""Groups in one large band, and the estimate of signatures of short texts, on sets made up here."""

import numpy as np

from tidewater.llm.shingles import MinHash
from tidewater.llm.similar_sets import SLACK, estimated_similarity, joining_links, link_groups


def components(sets, percent):
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def connected(n, links):
    group = list(range(n))
    for pair in links:
        low, high = sorted(group[x] for x in pair)
        group = [low if g == high else g for g in group]
    return group


def near_copies(seed, count, size, most):
    """Copies of one set, each with up to ``most`` of its members replaced by others."""
    r, out = np.random.default_rng(seed), []
    for _ in range(count):
        kept = r.permutation(size)[:size - r.integers(0, most + 1)]
        out.append(set(kept.tolist()) | set((1000 + r.integers(0, 40, size - len(kept))).tolist()))
    return out


def test_one_large_band(spark):
    sets = near_copies(3, 150, 40, 8)
    want = components(sets, 80)
    assert 10 < len(set(want)) < 100  # most are in one group, and many are not
    rows = [(i, [7, 8] if i % 2 else [7], sorted(s)) for i, s in enumerate(sets)]
    items = spark.createDataFrame(rows, "id long, bands array<long>, shingles array<long>")
    got = {r["node"]: r["component"] for r in link_groups(items.select("id", "bands"), items.select("id", "shingles"), 80).collect()}
    assert [got.get(i, i) for i in range(len(sets))] == want
    alone = items.selectExpr("id", "array(id) as bands")
    assert link_groups(alone, items.select("id", "shingles"), 80) is None


def test_links_are_few_and_join_all():
    sets = near_copies(5, 120, 30, 9)
    members, starts = np.concatenate([sorted(s) for s in sets] * 2), np.concatenate([[0], np.cumsum([len(s) for s in sets] * 2)])
    ids, asks = np.tile(np.arange(len(sets)), 2), np.repeat([False, True], len(sets))
    links = joining_links(members, starts, ids.copy(), asks, None, 80)
    group = list(range(len(sets)))
    for one, other in links:
        low, high = sorted((group[ids[one]], group[ids[other]]))
        assert low != high
        group = [low if g == high else g for g in group]
    assert group == components(sets, 80)


def test_estimate_keeps_short_texts_at_the_threshold():
    r, minhash = np.random.default_rng(9), MinHash(24, 5)
    sets = r.integers(0, 1 << 63, (10_000, 5)).astype(np.uint64)
    whole = minhash.packed(minhash.minima(sets.ravel(), np.arange(0, 50_001, 5))).view(np.uint64)
    part = minhash.packed(minhash.minima(sets[:, :4].ravel(), np.arange(0, 40_001, 4))).view(np.uint64)
    estimates = np.array([estimated_similarity(a, b[None])[0] for a, b in zip(whole, part)])
    assert abs(estimates.mean() - 0.8) < 0.01 and (estimates < 0.8 - SLACK).sum() <= 3


def test_links_that_signatures_do_not_promise():
    sets = near_copies(8, 60, 300, 60)
    members, starts = np.concatenate([sorted(s) for s in sets] * 2), np.concatenate([[0], np.cumsum([len(s) for s in sets] * 2)])
    ids, asks = np.tile(np.arange(len(sets)), 2), np.repeat([False, True], len(sets))
    unlike = np.random.default_rng(2).integers(0, 1 << 63, (len(asks), 4)).astype(np.uint64)
    links = joining_links(members, starts, ids.copy(), asks, unlike, 80)
    found = connected(len(sets), [(ids[a], ids[b]) for a, b in links])
    assert found == components(sets, 80) and 1 < len(set(found)) < len(sets)
