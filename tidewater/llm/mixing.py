"""Mix sources to target shares of words by entropy balancing.

Each document gets a rate (expected copies) as close as possible, in entropy, to
one copy each, such that the rated words of every source meet the source's
target. The optimum tilts rates exponentially: a document of ``x`` words in a
source with mean size ``m`` has rate ``min(MOST_COPIES, exp(tilt * x / m))``, and
``tilt`` solves the convex dual of the source's constraint, found by Newton steps.

Rates depend on source and size only, so documents are first counted by both;
the dual of each source is then solved from its histogram, all sources in
parallel. Rates become whole copies in groups of bounded size whose rounding
errors cancel within the group.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tidewater.llm.arrow_rows import in_order
from tidewater.llm.stored import stored

MOST_COPIES = 3
ROUNDING_GROUP = 1000  # documents whose rounding errors cancel together
WORD = r"[^\x20\x09-\x0D]+"


def mixture_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (1, 2, 3)) -> dict[str | None, float]:
    """Target words of each source.

    Sources in code-point order (null last) weigh ``weights`` in turn and share the
    sum of all sizes. No target exceeds ``MOST_COPIES`` times its source's size; the
    excess is shared among the other sources by weight until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, targets = float(sum(sizes.values())), set(order), {}
    while free:
        share = left / sum(weight[s] for s in free)
        full = {s for s in free if share * weight[s] > MOST_COPIES * sizes[s]}
        if not full:
            return targets | {s: share * weight[s] for s in free}
        for s in full:
            targets[s] = float(MOST_COPIES * sizes[s])
        left = float(sum(sizes.values())) - sum(targets.values())
        free -= full
    return targets


def solve_tilt(x: np.ndarray, n: np.ndarray, target: float) -> float:
    """Root of ``sum(n * x * min(MOST_COPIES, exp(tilt * x))) = target`` by guarded Newton steps.

    ``x`` are distinct positive sizes in units of their mean, ``n`` their counts.
    """
    top = math.log(MOST_COPIES)
    low, high, tilt = -700.0 / x.min(), top / x.min(), 0.0
    for _ in range(200):
        power = np.minimum(tilt * x, top)
        words = n * x * np.exp(power)
        error = words.sum() - target
        if abs(error) <= 1e-9 * target:
            break
        low, high = (low, tilt) if error > 0 else (tilt, high)
        slope = (words * x)[power < top].sum()
        tilt = tilt - error / slope if slope else high
        if not low < tilt < high:
            tilt = (low + high) / 2
    return float(tilt)


def _tilts(histogram: pd.DataFrame) -> pd.DataFrame:
    first, h = histogram.iloc[0], histogram[histogram["size"] > 0].sort_values("size")
    mean = tilt = 0.0
    if len(h) and first["target"] > 0:
        x, n = h["size"].to_numpy(float), h["n"].to_numpy(float)
        mean = float((x * n).sum() / n.sum())
        tilt = solve_tilt(x / mean, n, first["target"] / mean) / mean
    return pd.DataFrame({"source": [first["source"]], "source_size": [first["source_size"]],
                         "target": [first["target"]], "tilt": [tilt]})


def _copies(group: pa.Table) -> pa.Table:
    """Whole copies from rates, largest documents first; each choice makes up for the error so far."""
    group = in_order(group, [("size", "descending"), ("doc_id", "ascending")])
    error, copies = 0.0, []
    for size, rate in zip(group["size"].to_pylist(), group["rate"].to_pylist()):
        low = math.floor(rate)
        high = min(low + 1, MOST_COPIES) if rate > low else low
        k = min((low, high), key=lambda c: abs(error + (c - rate) * size))
        error += (k - rate) * size
        copies.append(k)
    return group.drop_columns(["rate", "part"]).append_column("copies", pa.array(copies, pa.int32()))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Copies of each document of ``docs(doc_id, text, source)`` in the mix.

    Returns ``doc_id, source, size, source_size, target, copies``, one row for each
    row of ``docs``. ``size`` counts words (a null text has none); documents without
    words get one copy, as they take no words. A null source is a source of its own.
    Copies are whole, so a source misses its target by about half its smallest
    document, or by more if one document holds most of its words.
    One row for each source passes through the driver to share out the targets.
    """
    spark = docs.sparkSession
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", F.col("source").cast("string").alias("source"), words.alias("size")), "mixing")
    histogram = stored(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "mixing")
    totals = {r["source"]: r["words"] for r in
              histogram.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()}
    targets = mixture_targets(totals, weights)
    shares = spark.createDataFrame([(s, totals[s], targets[s]) for s in totals],
                                   "source string, source_size long, target double")
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    solved = (histogram.join(shares, same(histogram, shares)).drop(histogram["source"]).groupBy("source")
              .applyInPandas(_tilts, "source string, source_size long, target double, tilt double"))
    solved = stored(solved, "mixing")
    counts = histogram.groupBy("source").agg(F.sum("n").alias("docs"))
    solved = stored(solved.join(counts, same(solved, counts)).drop(counts["source"]), "mixing")
    rate = F.when(F.col("size") == 0, 1.0).otherwise(
        F.exp(F.least(F.col("tilt") * F.col("size"), F.lit(math.log(MOST_COPIES)))))
    rated = sized.join(solved, same(sized, solved)).drop(sized["source"]).select(
        "doc_id", "source", "size", "source_size", "target",
        F.least(F.round(rate, 9), F.lit(float(MOST_COPIES))).alias("rate"),
        F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("docs") / ROUNDING_GROUP)).alias("part"))
    result = StructType(rated.drop("rate", "part").schema.fields).add("copies", IntegerType())
    return rated.groupBy("source", "part").applyInArrow(_copies, result)


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mix takes it.

    Columns are those of ``docs``. Rows whose ``doc_id`` is null can't be told apart
    and occur once each.
    """
    copies = stored(mix_sources(docs, weights).where(F.col("doc_id").isNotNull()).groupBy("doc_id")
                    .agg(F.max("copies").alias("copies")), "mixing").withColumnRenamed("doc_id", "mixed_id")
    names = docs.columns
    row = docs.select("doc_id", F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names)]).alias("row"))
    times = F.explode(F.array_repeat("row", F.coalesce("copies", F.lit(1)))).alias("row")
    return (row.join(copies, row["doc_id"] == copies["mixed_id"], "left").select(times)
            .select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(names)]))
