from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    PASSAGE,
    make_document_table,
    replace_random_words,
    random_text,
    write_corpus,
)

FILTERS = dict(corpus_pipeline.STAGES[:-1])

DROPPED_EDGE_CASE_IDS = {
    "language_id": [1, 2, 3, 4, 5, 6, 7, 8, None],
    "ngram_jaccard_join": [6, 9, None, 16],
    "substring_dedup": [None, 16],
    "benchmark_decontamination": [7, 15],
}


@pytest.mark.parametrize("name", FILTERS)
def test_stage_filters_edge_case_rows_and_preserves_columns(
    spark, odd_docs, odd_corpus, name
):
    result = FILTERS[name](spark, odd_docs, odd_corpus)
    output_rows = result.collect()
    all_ids = Counter(doc_id for doc_id, _ in EDGE_CASE_ROWS)
    assert result.dtypes == odd_docs.dtypes
    assert Counter(row.doc_id for row in output_rows) == all_ids - Counter(
        DROPPED_EDGE_CASE_IDS[name]
    )
    assert all(
        row.n_chars == (row.text and len(row.text))
        for row in output_rows
        if row.text != ""
    )
    assert {value for row in output_rows for value in row[5:]} == {"mine"}


def test_pipeline_applies_every_stage(spark, tmp_path):
    texts = [
        random_text(0, 100),
        "12345 !!!",
        replace_random_words(random_text(0, 100), 0, 1),
        f"{random_text(3, 100)} {PASSAGE}",
        f"{random_text(4, 40)} {PASSAGE}",
        f"{random_text(5, 100)} {random_text('question', 10)}",
        random_text(4, 40),
    ]
    write_corpus(tmp_path)
    pq.write_table(
        make_document_table(list(enumerate(texts))), tmp_path / "documents.parquet"
    )
    result = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    tokens_by_doc = dict(result.select("doc_id", "doc_tokens").collect())
    assert tokens_by_doc.keys() == {0, 3, 4, 6}
    assert tokens_by_doc[4] == tokens_by_doc[6]


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run_pipeline(spark, empty_corpus).collect() == []
