import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from edgewise.llm import jobs
from edgewise.llm.lattice import END, PieceModel
from edgewise.llm.lm_scoring import log10_probability, score_documents
from edgewise.llm.vocabularies import vocabulary_file
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    read_stored_rows,
)

WEIGHTS = {bytes([byte]): 0.01 for byte in range(256)}
WEIGHTS |= {
    b" a": 3,
    b"ab": 2,
    b"ba": 1,
    b"aba": 4,
    b" abab": 1,
    "é".encode(): 2,
    b"b a": 5,
}
MODEL = PieceModel.from_weights(WEIGHTS)
PROBABILITY = dict(zip(WEIGHTS, np.exp(MODEL.log_probabilities[1:])))


def segmentations(word):
    """Return every segmentation of a word as a (pieces, probability) pair."""
    if not word:
        return [((), 1.0)]
    return [
        ((word[:size], *rest), PROBABILITY[word[:size]] * prob)
        for size in range(1, len(word) + 1)
        if word[:size] in PROBABILITY
        for rest, prob in segmentations(word[size:])
    ]


def marginal(word):
    return sum(prob for _, prob in segmentations(b" " + word))


def test_score_marginalizes_over_all_segmentations(spark):
    texts = ["abab ABABA\té", "b a", "", None, "\x00"]
    docs_df = make_documents_df(spark, enumerate(texts)).orderBy("doc_id")
    actual = [
        row[0]
        for row in docs_df.select(log10_probability(spark, MODEL, "text")).collect()
    ]
    end_prob = math.exp(MODEL.log_probabilities[END])
    probs = [
        end_prob * math.prod(map(marginal, brute_force.spaced_words(text)))
        for text in texts
    ]
    assert sum(PROBABILITY.values()) + end_prob == pytest.approx(1)
    assert actual == pytest.approx([math.log10(prob) for prob in probs])


def test_expected_counts_weight_segmentations_by_probability():
    word_counts = {b"ababa": 2, b"ba": 5}
    expected = Counter()
    for word, count in word_counts.items():
        for pieces, prob in segmentations(b" " + word):
            for piece in pieces:
                expected[piece] += count * prob / marginal(word)
    words = pa.array([word + b" " for word in word_counts])
    actual = MODEL.expected_counts(words, np.array(list(word_counts.values())))
    assert actual[1:] == pytest.approx([expected[piece] for piece in WEIGHTS])


def test_very_long_word_does_not_underflow():
    (score,) = MODEL.word_log_probabilities(pa.array([b"z" * 5000 + b" "]))
    assert score == pytest.approx(5001 * math.log(PROBABILITY[b"z"]))


def test_baseline_matches_brute_force_on_edge_cases(spark, in_small_pieces, odd_corpus):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    rows = [
        (doc_id, [*brute_force.spaced_words(text), "end"])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    counts = Counter(
        token for doc_id, tokens in rows if not is_held_out(doc_id) for token in tokens
    )
    total, expected = counts.total(), []
    for doc_id, tokens in rows:
        probs = [(counts[token] + 1) / (total + len(counts) + 1) for token in tokens]
        num_known = sum(token in counts for token in tokens)
        score = sum(map(math.log10, probs))
        expected.append(
            (doc_id, is_held_out(doc_id), len(tokens), num_known, total, score)
        )
    assert any(row[1] for row in expected)
    result = jobs.document_likelihood(spark, odd_corpus)
    assert_same_rows(
        result.filter("score BETWEEN -1e9 AND -0.1").drop("score"), expected
    )


def test_training_improves_scores_for_held_out_prose_but_not_noise(spark, sample_dir):
    vocabulary = PieceModel.from_vocabulary(vocabulary_file(jobs.SCORING_VOCABULARY))
    rows = [*read_stored_rows(sample_dir), (-5, random_text("noise", 300, "qxzjkvw7#"))]
    docs_df = make_documents_df(spark, rows)
    before = dict(
        docs_df.select("doc_id", log10_probability(spark, vocabulary, "text")).collect()
    )
    scored_df = score_documents(docs_df, vocabulary, training="doc_id % 5 <> 0").filter(
        "held_out"
    )
    after = dict(scored_df.select("doc_id", "score").collect())
    score_per_byte = {
        id_: after[id_] / len(text.encode()) for id_, text in rows if id_ in after
    }

    assert sum(after.values()) > 0.8 * sum(before[doc_id] for doc_id in after)
    assert after[-5] < before[-5]
    assert score_per_byte[-5] < 2 * np.median(list(score_per_byte.values()))
