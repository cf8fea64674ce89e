"""The corpus operators applied to whole stored tables.

Each function takes a session and the folder of the tables (``documents``, ``pages``,
``labels``, ``embeddings``) and returns one result for every row, with digests in place
of long texts where the operator returns texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.ann import nearest_neighbours
from tidewater.llm.exact_dedup import label_exact_copies
from tidewater.llm.fill_in_middle import fill_in_middle, restored_text
from tidewater.llm.html_text import extract_text
from tidewater.llm.language import learn_languages, predict_languages
from tidewater.llm.mixing import mix_sources
from tidewater.llm.near_dedup import near_duplicates
from tidewater.llm.packing import pack_documents
from tidewater.llm.paragraph_dedup import repeated_paragraphs
from tidewater.llm.quality import score_quality
from tidewater.llm.stored import stored
from tidewater.llm.suffix_dedup import repeated_spans, without_spans
from tidewater.llm.url_filter import Rule, judge_urls
from tidewater.sources.files import read_table

SITE_RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
              Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur elsewhere too."""
    docs = read_table(spark, folder, "documents")
    found = repeated_spans(docs, 200)
    bounds = F.col("spans")
    removed = F.aggregate(F.sequence(F.lit(0), F.size(bounds) - 1, F.lit(2)), F.lit(0).cast("long"),
                          lambda total, i: total + F.get(bounds, i + 1) - F.get(bounds, i))
    found = stored(found.select(F.col("doc_id").alias("cut_id"), removed.alias("n_removed"),
                                (F.size(bounds) / 2).cast("long").alias("n_spans"),
                                F.sha2(without_spans(F.col("text"), bounds), 256).alias("cut_sha256")), "repeated_strings")
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("sha256"))
    none = F.lit(0).cast("long")
    return whole.join(found, whole["doc_id"] == found["cut_id"], "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"), F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("cut_sha256", "sha256").alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), width=4, percent=80)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the site rules, or the page's aliases, allow each page."""
    return judge_urls(read_table(spark, folder, "pages"), SITE_RULES)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labels.

    The rows whose ``doc_id`` has remainder 1 (CRC-32 modulo 3) are held out for tests.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_quality(docs, labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def paragraph_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph that occurs in more than one place, exactly or nearly, and which are removed."""
    return repeated_paragraphs(read_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of each document's text stays."""
    return label_exact_copies(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens.

    The tokenizer is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_table(spark, folder, "documents"), tokenizer, end_id=2, longest=4096)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 in turn takes."""
    mixed = mix_sources(read_table(spark, folder, "documents"), weights=(1, 2, 3))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the known ones.

    The rows whose ``doc_id`` has remainder 2 (CRC-32 modulo 4) are held out for tests.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = predict_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "reliable")


def fill_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How each document was rearranged to train on missing middles, and digests that show it can be undone."""
    moved = fill_in_middle(read_table(spark, folder, "documents"), seed=42)
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                        F.sha2(restored_text(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
