"""Languages of texts that the model has not seen, in languages made up here."""

import random

import numpy as np

from tidewater.llm.language import learn_languages, predict_languages, subwords

SYLLABLES = {"aa": ["ka", "lo", "mi", "ru", "të"], "bb": ["sch", "ein", "ung", "er", "ich"], "cc": ["ção", "os", "que", "ão", "nha"]}


def sentence(r, lang, words):
    return " ".join("".join(r.choice(SYLLABLES[lang]) for _ in range(r.randrange(1, 4))) for _ in range(words))


def test_subwords_have_spaces_at_their_ends_only():
    data = np.frombuffer("Ab, c".encode() + "é".encode(), np.uint8)
    codes, at = subwords(data, np.array([0, 5, 5, 7]))
    one, _ = subwords(np.frombuffer(b"ab", np.uint8), np.array([0, 2]))
    other, _ = subwords(np.frombuffer(b"c", np.uint8), np.array([0, 1]))
    assert sorted(codes[:at[1]]) == sorted([*one, *other]) and at[1] == at[2] and len(one) == 6
    assert len(codes) - at[2] == 6


def test_held_out_texts(spark):
    r = random.Random(4)
    rows = [(i, sentence(r, lang, r.randrange(3, 60)), lang, 0.5) for i, lang in enumerate(r.choices(["aa", "bb", "cc"], [30, 5, 1], k=700))]
    odd = [(1000, None, "aa", 0.0), (1001, "", "aa", 0.0), (1002, "12 !?", "bb", 0.0), (1003, sentence(r, "bb", 20_000), None, 0.0), (None, "ung ein", None, 0.0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score double").repartition(3)
    model = learn_languages(docs.where("doc_id % 2 = 0"))
    got = {x["doc_id"]: x for x in predict_languages(docs, model).collect()}
    seen = [(lang, got[i]) for i, _, lang, _ in rows if i % 2]
    assert np.mean([x["lang_pred"] == lang for lang, x in seen]) > 0.98
    assert np.mean([x["reliable"] for _, x in seen]) > 0.9 and all(0 <= x["score"] <= 1 for x in got.values())
    assert [tuple(got[i])[1:] for i in (1000, 1001, 1002)] == [("und", 0.0, False)] * 3
    assert got[1003]["lang_pred"] == got[None]["lang_pred"] == "bb"


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None), (2, "1", "aa")], "doc_id long, text string, lang string")
    assert learn_languages(docs.limit(0)) is None
    none = predict_languages(docs, learn_languages(docs.where("doc_id = 1"))).collect()
    assert [x["lang_pred"] for x in none] == ["und", "und"]
    one = predict_languages(docs, learn_languages(docs.withColumn("lang", docs["text"]).where("doc_id = 1"))).collect()
    assert {x["doc_id"]: x["lang_pred"] for x in one} == {1: "text", 2: "und"}
    assert predict_languages(docs.limit(0), None).count() == 0
