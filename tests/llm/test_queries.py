"""Every corpus query and pipeline stage runs over whole tables with nulls, clashing columns or no rows."""

import os

import pytest

import corpus_pipeline
from tests.conftest import folder
from tidewater.llm import queries
from tidewater.session import new_work_dir

COLUMNS = {
    queries.repeated_strings: ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
    queries.near_duplicate_groups: ["doc_id", "n_shingles", "component_id", "kept"],
    queries.document_quality: ["doc_id", "held_out", "score", "predicted"],
    queries.exact_copies: ["doc_id", "keep_id", "group_size", "kept", "text_sha256"],
    queries.packed_sequences: ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
    queries.source_mixture: ["doc_id", "size", "source_size", "target", "taken"],
    queries.document_languages: ["doc_id", "held_out", "lang_pred", "score", "reliable"],
    queries.fill_in_middle_documents: ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"],
    queries.url_verdicts: ["page_id", "host", "path", "rule", "verdict"],
    queries.page_texts: ["page_id", "url", "text", "n_chars"],
}


@pytest.fixture(scope="module")
def small(spark):
    """Tables of a few rows made up here: nulls, equal texts, and columns named like those that the queries add."""
    path = new_work_dir(spark, "small")
    texts = ["one two three four five six"] * 3 + ["other words in it", None, "", "HELLO!! HELLO!!"]
    docs = [(i, t, None if i == 2 else "en", None if i == 1 else "s", None, "x", 1, "y") for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, score string, n int, `group` string") \
        .write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(0, 1, 0), (6, 0, None)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, None, None, "x"), (2, "http://a.org/", "<p>Text", "y")], "page_id long, url string, html string, text string") \
        .write.parquet(f"{path}/pages.parquet")
    return path


@pytest.fixture(scope="module")
def none(spark, small):
    path = new_work_dir(spark, "none")
    for name in ("documents", "labels", "pages"):
        spark.read.parquet(f"{small}/{name}.parquet").limit(0).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.mark.parametrize("query", COLUMNS, ids=lambda q: q.__name__)
def test_queries(spark, small, none, query):
    got = query(spark, small)
    assert [c for c in got.columns if c in COLUMNS[query]] == COLUMNS[query]
    assert got.count() == (2 if "page_id" in got.columns else 7)
    assert query(spark, none).count() == 0


def test_pipeline_stages(spark, small, none):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, small).columns == docs.columns, name
    assert corpus_pipeline.run(spark, none).count() == 0
    packed = corpus_pipeline.run(spark, folder("sf0.001")).count()
    assert packed > 0 and os.environ["TOKENIZER_DIR"]
