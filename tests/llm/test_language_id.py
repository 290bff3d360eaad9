"""These tests use synthetic languages, each made of random words from its own alphabet."""

import zlib
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from edgewise.llm import jobs, language_id
from edgewise.llm.language_id import (
    LanguageFilters,
    identify_languages,
    filter_by_language_score,
)
from edgewise.llm.texts import Texts
from tests.helpers import table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    read_stored_rows,
)

ALPHABETS = {f"l{n}": ascii_lowercase[2 * n : 2 * n + 5] for n in range(10)} | {
    "greek": "αβγδε"
}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (random_text(0, 3000, letters), lang) for lang, letters in ALPHABETS.items()
    ]
    noisy_rows = [
        (random_text(1, 100, ALPHABETS["l9"]), "l0"),
        (None, "l0"),
        ("abc", None),
    ]
    return table(spark, rows + noisy_rows, "text string, lang string")


def test_identifies_more_languages_than_fit_in_one_mask_byte(spark, labelled):
    filters = LanguageFilters.fit(labelled)
    texts = [random_text(2, 30, letters) for letters in (*ALPHABETS.values(), "абвг")]
    docs_df = make_documents_df(
        spark, enumerate([*texts, texts[0] + " " + texts[5], None, "42"])
    )
    result = identify_languages(docs_df, filters).orderBy("doc_id").collect()
    assert [row.lang_pred for row in result[:11]] == list(ALPHABETS)
    assert min(row.score for row in result[:11]) > 0.95
    filtered_df = filter_by_language_score(docs_df, filters)
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in filtered_df.collect()) == [*range(11), 12]


def test_coverage_corrects_for_false_positives_in_undersized_filters(labelled):
    filters = LanguageFilters.fit(labelled, slot_bits=11)
    unseen_texts = Texts(
        pa.array([random_text(3, 5000, "абвгдежзийклмнопрстуф一二三四五六七")])
    )
    assert np.median(filters.false_positive_rates) > 0.3
    assert filters.coverage(unseen_texts).max() < 0.12


def test_chunking_does_not_change_coverage(monkeypatch):
    filters = LanguageFilters(
        ["a", "b"], np.random.default_rng(0).integers(4, size=(1, 64))
    )
    texts = Texts(pa.array([random_text(seed, 100) for seed in range(9)]))
    unchunked = filters.coverage(texts)
    monkeypatch.setattr(language_id, "_PART_BYTES", 50)
    assert unchunked.any() and filters.coverage(texts).tolist() == unchunked.tolist()


def test_held_out_accuracy_on_sample_tables(spark, medium_dir):
    true_labels = dict(read_stored_rows(medium_dir, columns=["doc_id", "lang"]))
    held_out = jobs.document_languages(spark, medium_dir).filter("held_out").collect()
    expected_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert {row.doc_id for row in held_out} == expected_ids
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) > 0.98 * len(held_out)


def test_only_texts_without_letters_are_undetermined(spark, odd_corpus):
    result = jobs.document_languages(spark, odd_corpus).collect()
    assert len(result) == len(EDGE_CASE_ROWS)
    assert {row.doc_id for row in result if row.lang_pred != "en"} == {1, 2, 3, 4, None}
    assert {row[2:] for row in result if row.lang_pred != "en"} == {("und", 0)}
    assert all(0 <= row.score <= 1 for row in result)


def test_all_texts_are_undetermined_without_training_labels(spark, odd_docs):
    filters = LanguageFilters.fit(odd_docs.filter("lang IS NULL"))
    assert {
        row.lang_pred for row in identify_languages(odd_docs, filters).collect()
    } == {"und"}
