"""Corpus operators against brute-force versions, on small rows made up here."""

import hashlib
import os
import random
import re
import sys
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from tidewater.llm.ann import nearest_neighbours
from tidewater.llm.components import connected_components
from tidewater.llm.exact_dedup import drop_exact_copies, label_exact_copies
from tidewater.llm.html_text import extract_text, main_text
from tidewater.llm.mixing import mix_documents, mix_sources, mixture_targets
from tidewater.llm.near_dedup import drop_near_duplicates, near_duplicates
from tidewater.llm.packing import WordEncoder, first_fit, pack_documents, word_encoder
from tidewater.llm.paragraph_dedup import PAIRED, _keys, _least, _of_use, _with_size, paragraphs, repeated_paragraphs
from tidewater.llm.quality import drop_low_quality, score_quality
from tidewater.llm.stored import stored, stored_meanwhile
from tidewater.llm.suffix_dedup import repeated_spans, without_spans
from tidewater.llm.url_filter import Rule, judge_urls

SCHEMA = "doc_id long, text string, lang string, source string, row string, score int, c0 string"
WORDS = [f"{a}{b}{c}" for a in ("ba", "né", "Ko", "tu") for b in ("li", "ra", "mo") for c in ("s", "nd", "", "x.", "!")]


def passage(random_, n):
    return " ".join(random_.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, near copies, shared passages, and odd rows."""
    r = random.Random(3)
    shared, base = passage(r, 60), passage(r, 150).split()
    out = [passage(r, r.randrange(1, 200)) for _ in range(40)]
    out += [out[0]] * 5 + [" ".join(base)] + [" ".join(base[:i] + ["new"] + base[i + 1:]) for i in range(5, 145, 10)]
    out += [f"{passage(r, 20)}. {shared} {passage(r, 10)}" for _ in range(6)]
    out += [None, "", "  \n\t", "one", "One", "a b c", "\x1c", "ab" * 400, "no " * 300, passage(r, 20_000), None]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", "r", i, "c") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 20)] + [(30, i) for i in range(31, 60)] + [(70, 70), (None, 71), (31, 30)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 21)} | {i: 30 for i in range(30, 60)}


def test_exact_copies(docs, empty, texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    got = {r["doc_id"]: tuple(r)[1:] for r in label_exact_copies(docs, bits=1 << 18).collect()}
    assert got == {i: (g[-1], len(g), i == g[-1], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert sorted(r["doc_id"] for r in drop_exact_copies(docs).collect()) == sorted(g[-1] for g in groups.values())
    assert drop_exact_copies(docs).columns == docs.columns
    assert label_exact_copies(empty).count() == drop_exact_copies(empty).count() == 0


def jaccard_groups(texts, width):
    sets = []
    for t in texts:
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if x]
        sets.append({tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates(docs, empty, texts, width):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs, width).collect()}
    assert got == jaccard_groups(texts, width)
    assert near_duplicates(empty).count() == 0
    kept = drop_near_duplicates(docs, width)
    assert kept.columns == docs.columns and kept.count() == len({g for _, g in got.values()})


def test_repeated_strings(docs, empty, texts):
    length, raw = 200, [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + length] for b in raw for i in range(len(b) - length + 1))
    want = {}
    for i, b in enumerate(raw):
        cut = np.zeros(len(b), bool)
        for p in range(len(b) - length + 1):
            if seen[b[p:p + length]] > 1:
                cut[p:p + length] = True
        if cut.any():
            want[i] = bytes(np.frombuffer(b, np.uint8)[~cut])
    found = repeated_spans(docs, length)
    got = {r["doc_id"]: bytes(r["kept"]) for r in found.select("doc_id", without_spans(F.col("text"), F.col("spans")).alias("kept")).collect()}
    assert len(want) > 20 and got == want
    assert repeated_spans(empty).count() == 0


def test_repeated_paragraphs(docs, empty, texts):
    got = repeated_paragraphs(docs).toPandas()
    common = Counter(" ".join(t.split()[20:80]) for t in texts if t and len(t.split()) == 90).most_common(1)[0][0]
    holders = [i for i, t in enumerate(texts) if t and common in t]
    assert len(holders) == 6 and set(holders) <= set(got.doc_id)
    assert (~got.removed == ((got.doc_id == got.group_doc_id) & (got.start == got.group_start))).all()
    assert repeated_paragraphs(empty).count() == 0


def test_paragraphs_of_any_length_and_punctuation(spark):
    r = random.Random(11)
    words = lambda n: [f"w{r.randrange(10 ** 6)}" for _ in range(n)]  # noise made up here, without sentence ends
    line, short, shared = words(50), words(12), [words(51) for _ in range(30)]
    texts = ["\n".join(" ".join(x) for x in (words(40), line, short, words(9))),
             "\n".join(" ".join(x) for x in (short, words(35), [*line[:25], "new", *line[26:]]))]
    texts += [" ".join(words(r.randrange(60)) + s + words(r.randrange(60))) for s in shared for _ in range(2)]
    got = repeated_paragraphs(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).toPandas()
    cut = {(d, texts[d][a:b]) for d, a, b in zip(got.doc_id, got.start, got.end)}
    assert {(0, " ".join(short)), (1, " ".join(short)), (0, " ".join(line)), (1, texts[1].split("\n")[2])} <= cut
    assert set(got.doc_id) == set(range(len(texts)))


def test_paragraphs_repeated_back_to_back(spark):
    r = random.Random(12)
    line = " ".join(f"w{r.randrange(10 ** 6)}" for _ in range(7))  # noise made up here
    texts = ["\n".join([line] * 4), "no " * 40, line.replace("w", "v")]
    got = repeated_paragraphs(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).toPandas()
    whole = got[got.end - got.start == len(line)].sort_values("start")
    assert set(got.doc_id) == {0}  # windows of one run of equal words overlap, so they are one place
    assert whole.start.tolist() == [i * (len(line) + 1) for i in range(4)] and whole.removed.tolist() == [False, True, True, True]


def test_paragraphs_equal_all_pairs_compared(spark):
    r = random.Random(21)
    words = lambda n: [f"w{r.randrange(10 ** 6)}" for _ in range(n)]  # noise made up here
    passages, texts = [words(r.choice([8, 25, 28, 33, 60])) for _ in range(12)], []
    for i in range(60):
        lines = [words(r.randrange(1, 40)) for _ in range(2)]
        for passage in r.sample(passages, 3):
            changed = passage[r.randrange(3):len(passage) - r.randrange(3)]
            if i % 3 == 0:
                changed[r.randrange(len(changed))] = "new."
            lines.append(changed + (words(3) if i % 5 == 0 else []))
        texts.append("\n".join(map(" ".join, r.sample(lines, 5))))
    places, sets = [], []
    for i, t in enumerate(texts):
        for a, b in {(int(a), int(b)) for a, b in zip(*paragraphs(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t)]), 5)[1:3])}:
            own = t[a:b].split()
            places.append((i, a, b))
            sets.append({tuple(own[j:j + 5]) for j in range(max(1, len(own) - 4))})
    holders = defaultdict(set)
    for i, members in enumerate(sets):
        for member in members:
            holders[member].add(i)
    group = list(range(len(sets)))
    root = lambda x: x if group[x] == x else root(group[x])
    for i, members in enumerate(sets):
        for j in set().union(*(holders[m] for m in members)):
            if 5 * len(members & sets[j]) >= 4 * len(members | sets[j]):
                group[max(root(i), root(j), key=places.__getitem__)] = min(root(i), root(j), key=places.__getitem__)
    groups, want = defaultdict(list), set()
    for i, place in enumerate(places):
        groups[places[root(i)]].append(place)
    for first, members in groups.items():
        elsewhere = {m for m in members if m[0] != first[0] or m[1] >= first[2]}
        want |= {(*m, *first) for m in elsewhere | {first} if elsewhere}
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    for most in (PAIRED, 4):
        with mock.patch("tidewater.llm.paragraph_dedup.PAIRED", most):
            got = [tuple(row)[:6] for row in repeated_paragraphs(docs).collect()]
        assert len(got) == len(set(got)) > 200 and set(got) == want


def test_paragraphs_at_the_threshold_share_a_key():
    r, missed = np.random.default_rng(13), 0
    for _ in range(2000):  # lines of 22 words made up here; 16 of 20 shingles are in both
        words = [f"w{i}" for i in r.integers(0, 10 ** 6, 22)]
        pair = [" ".join(words), " ".join(["x", "y", *words[2:]])]
        data = np.frombuffer("".join(pair).encode(), np.uint8)
        keys, at = _keys(5)(data, np.array([0, len(pair[0]), len(data)]))
        missed += not set(keys[:at[1]]) & set(keys[at[1]:])
    assert missed <= 1


def test_keys_of_use_join_sets_of_any_size():
    r = np.random.default_rng(14)
    for _ in range(500):
        members = np.unique(r.integers(0, 1 << 63, 60, dtype=np.uint64))
        one = np.sort(r.permutation(members)[:r.integers(21, 33)])
        other = np.sort(np.append(one[r.permutation(len(one))[:len(one) - 2]], r.integers(0, 1 << 63, dtype=np.uint64)))
        keys, useful = [_least(s[None], np.ones((1, len(s)), np.bool_), 80) for s in (one, other)], []
        wanted = _with_size(np.intersect1d(keys[0][2], keys[1][2]), np.array(min(len(one), len(other))))
        for size, row, key, rank in keys:
            useful.append(key[_of_use(key, rank, size[row], wanted, 80)[1]])
        assert len(np.intersect1d(*useful)) and all(len(u) <= 5 for u in useful)


def test_tables_stored_meanwhile_are_removed(spark, tmp_path):
    with mock.patch("tidewater.llm.stored.new_work_dir", lambda spark, purpose: f"{tmp_path}/{purpose}"):
        kept = stored(spark.range(5), "kept")
        with stored_meanwhile(spark, "passing") as meanwhile:
            assert meanwhile(spark.range(3)).count() == 3 and meanwhile(spark.range(4)).count() == 4
            assert sorted(p.name for p in (tmp_path / "passing").iterdir()) == ["rows-0", "rows-1"]
    assert [p.name for p in tmp_path.iterdir()] == ["kept"] and kept.count() == 5


def test_word_cache_stays_small():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, encoder = Tokenizer.from_file(path), WordEncoder(path)
    odd = ["a|b | c|", "full\uff5cwidth", "<|endoftext|>", "x\u00a0y", "\u0301a", ""]  # made up here, with the mark put between words
    texts = odd + [" ".join(f"w{i:x}." for i in range(at, at + 1000)) for at in range(0, 400_000, 1000)]
    for at in range(0, len(texts), 100):
        part = texts[at:at + 100]
        for text, ids in list(zip(part, encoder.encode(part)))[:10]:
            assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text[:20]
    assert sum(map(sys.getsizeof, [encoder.known, *encoder.known, *encoder.known.values()])) < 60 << 20


def test_plain_words_skip_text_preparation(tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    r = np.random.default_rng(4)  # words made up here
    words = ["".join(r.choice(list("aeinorstTHE"), r.integers(1, 15))) + end for end in ["", ".", ",", "?!"] for _ in range(300)]
    changed = Tokenizer.from_file(path)
    changed.normalizer = normalizers.Sequence([changed.normalizer, normalizers.Replace("t", "d")])
    changed.save(str(tmp_path / "changed.json"))
    for file, skips in ((path, True), (str(tmp_path / "changed.json"), False)):
        tokenizer, encoder = Tokenizer.from_file(file), WordEncoder(file)
        assert encoder.letters_stay == skips
        got = encoder.encode([" ".join(words), "<|endoftext|> The END."])
        assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [
            tokenizer.encode(t, add_special_tokens=False).ids for t in (" ".join(words), "<|endoftext|> The END.")]


def test_packing_is_a_round_trip(docs, empty, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, ids = Tokenizer.from_file(path), defaultdict(dict)
    sequences = defaultdict(list)
    for r in pack_documents(docs, path, end_id=2, longest=512).collect():
        ids[r["doc_id"]][r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, t in enumerate(texts):
        want = tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
        assert [x for _, piece in sorted(ids[i].items()) for x in piece] == want
    for pieces in sequences.values():
        ends = [a + n for a, n in sorted(pieces)]
        assert [a for a, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert pack_documents(empty, path).count() == 0
    words = ["Aİ.", "İ!", "é,", "ǅ?", "x̂.", "ŉ:"]
    assert [np.frombuffer(x, "<u4").tolist() for x in word_encoder(path).encode(words)] == [
        tokenizer.encode(w, add_special_tokens=False).ids for w in words]
    assert first_fit([6, 5, 4, 3, 2], 10) == [0, 1, 0, 1, 1]


def test_mixing(docs, empty):
    assert mixture_targets({"b": 100, "a": 10, None: 100}) == {"a": 30, "b": 72, None: 108}
    assert mix_sources(docs).count() == docs.count()
    docs = docs.where("text is null or length(text) < 50000")  # one document of most words can't be taken in part
    got = mix_sources(docs).toPandas()
    assert len(got) == docs.count() and got["copies"].max() <= 3
    taken = (got["size"] * got["copies"]).groupby(got["source"].fillna("-")).sum()
    target = got.groupby(got["source"].fillna("-"))["target"].first()
    assert (abs(taken - target) <= 0.02 * target + 5).all()
    assert mix_documents(docs).columns == docs.columns and mix_documents(docs).count() == got["copies"].sum()
    assert mix_sources(empty).count() == mix_documents(empty).count() == 0


def test_quality_separates_held_out_texts(spark, empty):
    r = random.Random(5)
    good = [passage(r, r.randrange(20, 80)) for _ in range(150)]
    bad = [passage(r, r.randrange(20, 80)).upper().replace(" ", "!! ") for _ in range(100)]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*good, *bad, "", None])], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 250, 2)], "doc_id long, label int")
    got = score_quality(rows.drop("score"), labels).toPandas().set_index("doc_id")["score"]
    assert np.mean([(got[i] >= 0.5) == (i < 150) for i in range(1, 250, 2)]) > 0.95
    assert 0 <= got[250] == got[251] <= 1
    assert set(score_quality(rows.drop("score"), labels.limit(0)).toPandas()["score"]) == {0.5}
    assert score_quality(empty.drop("score"), labels).count() == 0
    kept = drop_low_quality(rows, labels)  # the column that is called score stays
    assert kept.columns == rows.columns and {x["score"] for x in kept.collect()} == {"x"} and 140 < kept.count() < 160


def test_url_verdicts_pass_to_aliases(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "b.org", "/x"), Rule("block", "com", "/de/")]
    pages = [(1, "http://A.net/p?q=1#f", ""), (2, "http://b.com/de/1", '<LINK href="http://a.net/p?q=1" rel="canonical">'),
             (3, "http://c.net/", '<meta http-equiv="refresh" content="0; url=http://b.com/de/1">'),
             (4, "https://w.B.org/xy", None), (5, "https://b.org/y", None), (6, None, None), (7, "nothing", ""),
             (8, "http://d.net/", '<link rel=canonical href="http://b.com/de/9">'), (9, "http://b.com/de/9", ""),
             (10, "http://e.org/", '<link rel=canonical href="http://d.net/">')]
    got = {r["page_id"]: tuple(r)[1:] for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert got[1] == ("a.net", "/p", None, "block") and got[3][3] == "block"
    assert got[4] == ("w.b.org", "/xy", "b.org/x", "block") and got[5][2:] == ("org/", "allow")
    assert got[6] == got[7] == ("", "", None, "allow")
    assert got[8][3] == "allow" and got[9][3] == "block"  # an allowed alias goes before a blocked one, a rule before both


def test_relative_links_name_aliases(spark):
    to = lambda target: f'<link rel="canonical" href="{target}">'
    pages = [(1, "http://b.com/en/1", to("/de/1")), (2, "http://b.com/de", to("de/2?x=http://a.org/")), (3, "http://a.net/en/", to("//b.com/de/3")),
             (4, "http://b.com/en/x/4", '<meta http-equiv="refresh" content="0; url=../../de/./4">'), (5, "http://b.com", to("de/5#top")),
             (6, "http://b.com/en/6", to("de/6")), (7, "http://b.com/en/7", to("mailto:x@b.com/de/")), (8, "b.com", to("/de/8")),
             (9, "http://a.net/9", to("?p=2")), (10, "http://c.net/10", to("http://a.net/9?p=2")), (11, "http://d.net/", to("http://b.com/de/")),
             (12, "http://d.net/12", to("."))]
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), [Rule("block", "com", "/de/"), Rule("block", "c.net", "/")])
    assert {r["page_id"] for r in got.where("verdict = 'block'").collect()} == {1, 2, 3, 4, 5, 9, 10, 11, 12}


def test_pages_of_one_script_are_no_aliases(spark):
    pages = [(i, f"http://a.net/index.php?id={i}", '<link rel="canonical" href="http://b.com/de/1">' if i == 1 else "") for i in range(1, 5)]
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), [Rule("block", "com", "/de/")])
    assert {r["page_id"]: r["verdict"] for r in got.collect()} == {1: "block", 2: "allow", 3: "allow", 4: "allow"}


def test_main_text(spark):
    page = """<html><head><title>t</title></head><body><header>Site</header><div class="menu"><a href=x>Home</a></div>
      <div id="content"><h1>Title &amp; more</h1><p>First <b>para</b>graph with enough text to be an article,
      really.<p>Short.<div class="ad">Buy this now for nothing at all</div><p>Second paragraph of some length: &lt;ok&gt; 1 < 2.</p></div>
      <div class="comments"><p>A reader's comment, which is as long as a paragraph.</p></div><form>a</form><footer>(c)</footer></body></html>"""
    want = ("Title & more\n\nFirst paragraph with enough text to be an article, really.\n\nShort.\n\n"
            "Second paragraph of some length: <ok> 1 < 2.")
    assert main_text(page) == want
    assert main_text(page.replace('<div id="content">', "<article>").replace("1 < 2.</p></div>", "1 < 2.</p></article>")) == want
    rows = spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x")], "page_id long, html string, text string")
    assert {r["page_id"]: r["text"] for r in extract_text(rows).collect()} == {1: want, 2: "", 3: ""}


def test_main_text_loses_nothing_of_the_article(spark):
    # Made up for the test: a closed picture, a caption, a formula, and names that usually mean noise.
    parts = ['<h1 class="page-header">On waves</h1>', '<p>Seen <svg width="3"/>from afar.</p>', "<figure><img><figcaption>A wave.</figcaption></figure>",
             "<p>Thus <math><mi>v</mi><mo>=</mo><mfrac><mi>s</mi><mi>t</mi></mfrac></math> holds.</p>", '<p id="related-work">Others saw it too.</p>',
             "<p><svg><text>Axis</text></svg>The end.</p>"]
    want = "On waves\n\nSeen from afar.\n\nA wave.\n\nThus v=st holds.\n\nOthers saw it too.\n\nThe end."
    assert main_text(f"<body><nav>Menu</nav><article>{''.join(parts)}</article><footer>(c)</footer></body>") == want


def test_main_text_within_wrappers():
    text = "<h1>Title</h1>" + "<p>A paragraph of the article, made up for this test.</p>" * 3
    reply = '<div class="comments"><article>' + "<p>A reader's reply, longer than all of the article.</p>" * 9 + "</article></div>"
    want = main_text(f"<body><div>{text}</div></body>")
    assert want.count("made up") == 3
    for inner in (f"<div>{text}</div>", f"<article>{text}</article>"):
        for outer in ('<form id="aspnetForm">{}<label>Search</label><button>Go</button></form>', '<div class="content with-sidebar">{}</div>',
                      '<div class="no-comments">{}</div>', '<div class="page sidebar-left">{}</div>'):
            assert main_text(f"<body>{outer.format(inner)}<footer>(c)</footer></body>") == want
    assert main_text(f"<body><div>{text}</div>{reply}</body>") == want


def test_main_text_around_noise():
    long, ad = "<p>" + "Words of a long paragraph. " * 22 + "</p>", '<div class="ad">Buy</div>'  # made up for this test
    body = f'<h1>Title</h1><div class="share">Share</div>{long * 3}{ad}<p>{"The end. " * 22}</p>'
    for page in (f"<body>{body}</body>", f'<body><div id="text">{body}</div><div class="menu">Menu</div><p>Imprint</p></body>'):
        got = main_text(page).split("\n\n")
        assert len(got) == 5 and got[0] == "Title" and got[-1].startswith("The end.")


def test_nearest_neighbours(spark):
    r = np.random.default_rng(1)
    data = r.standard_normal((3000, 8)) * r.uniform(0.5, 2, (3000, 1))
    data[100:140] = data[100]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(5000, None), (5020, [0.0] * 8), (5040, [float("nan")] * 8), (5060, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=5).toPandas()
    hits = 0
    for q, group in got.sort_values("rank").groupby("query_id"):
        scores = (data * data[q]).sum(1)
        scores[q] = -np.inf
        want = np.lexsort((np.arange(3000), -scores))[:5]
        hits += len(set(want) & set(group.vec_id))
    assert len(got) == 5 * 150 and hits >= 0.9 * len(got)
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0
