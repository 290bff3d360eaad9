"""Tests for behavior shared by all jobs."""

import pytest

from edgewise import SchemaError
from edgewise.llm import jobs, sql
from edgewise.llm.jaccard_join import jaccard_groups
from tests.helpers import assert_same_rows, connect_duckdb

EXPECTED_SCHEMAS = {
    jobs.repeated_bytes: (
        "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string"
    ),
    jobs.license_labels: (
        "doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
        "base_labels:string,labels:string,score:double"
    ),
    jobs.near_duplicate_documents: (
        "doc_id:bigint,n_shingles:bigint,component_id:bigint,n_links:bigint"
    ),
    jobs.document_likelihood: (
        "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
        "base_score:double,score:double"
    ),
    jobs.near_duplicate_vectors: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    jobs.packed_pieces: (
        "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,"
        "sequence_id:bigint,offset:bigint"
    ),
    jobs.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    jobs.benchmark_overlap: (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,"
        "contaminated:boolean"
    ),
    jobs.repeated_paragraphs: "doc_id:bigint,n_removed:bigint,n_spans:bigint,text:string",
}


@pytest.mark.parametrize("job", EXPECTED_SCHEMAS)
def test_empty_input_returns_no_rows_with_expected_schema(spark, empty_corpus, job):
    result_df = job(spark, empty_corpus)
    assert result_df.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[job]}>"
    assert result_df.collect() == []


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.near_duplicate_documents, sql.NEAR_DUPLICATE_DOCUMENTS_SQL),
        (jobs.benchmark_overlap, sql.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["near_duplicate_documents", "benchmark_overlap"],
)
def test_job_matches_reference_sql_on_sample_tables(spark, sample_dir, job, statement):
    result_df = job(spark, sample_dir)
    expected = connect_duckdb(sample_dir).sql(statement)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


def test_missing_text_column_raises_schema_error(spark):
    with pytest.raises(SchemaError, match="text is missing"):
        jaccard_groups(spark.range(3).toDF("doc_id"))
