"""Rearranged texts against a plain version, on random texts made up here."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tidewater.llm.fill_in_middle import fill_in_middle, restored_text

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
PIECES = ["a", "é", " ", "\n", "bc", "<", "P", ">", "漢 ", "x\x1cy", "M"]


def rearranged(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or three % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if four % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_and_their_inverse(spark):
    r = random.Random(21)
    texts = ["".join(r.choice(PIECES) for _ in range(r.randrange(12))) for _ in range(600)]
    texts += [None, "", " ", "<P>", "long é " * 300_000, "x" * 3_000_000]
    rows = [(i, t, "n", 1) for i, t in enumerate(texts)] + [(None, "no id", "n", 1), (3, texts[3], "n", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    moved = fill_in_middle(docs)
    got = moved.withColumn("restored", restored_text(F.col("text"), F.col("form"))).collect()
    assert len(got) == len(rows)
    for row in got:
        text = "no id" if row["doc_id"] is None else texts[row["doc_id"]]
        assert tuple(row)[1:] == (*rearranged(row["doc_id"], text), text or "")
    assert {row["form"] for row in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0
