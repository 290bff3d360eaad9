"""Text likelihood scoring with a subword lattice model and a word-level baseline.

A text is modelled as space-prefixed words followed by an end-of-text token. Words are split on
ASCII whitespace, with A-Z lower-cased. The model is a unigram model over an existing vocabulary,
so a text's probability is the sum over all its segmentations. Pieces never cross word boundaries,
so that sum factorizes over words, and each distinct word is scored once per chunk.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.functions import arrays
from edgewise.functions.expressions import Expression, as_column
from edgewise.llm import documents
from edgewise.llm.blocks import SUM, Blocks, AggregateRequest
from edgewise.llm.lattice import END, PieceModel
from edgewise.llm.tasks import store_and_release_shuffles, make_text_udf
from edgewise.llm.texts import NON_SPACE, Texts, Words, chunks
from edgewise.plans.batches import Columns, map_batches
from edgewise.plans.scratch import scratch_scope

# Larger than the default because bigger chunks have fewer distinct words per byte.
_SCORING_CHUNK_BYTES = 4 << 20


def score_documents(
    docs: DataFrame,
    vocabulary: PieceModel,
    training: Expression = "true",
    num_iterations: int = 2,
    prior_count: float = 1000.0,
) -> DataFrame:
    """Train on the documents that match the `training` predicate, then score all documents.

    Returns for every document:

    - ``doc_id``, and ``held_out``: whether `training` evaluated to false or null;
    - ``n_tokens``, the word count plus one end-of-text token, and ``n_known``, the number of
      those tokens seen in training;
    - ``train_tokens``, the total number N of training tokens;
    - ``base_score``, the sum of ``log10((count + 1) / (N + V + 1))`` over its tokens, where V is
      the number of distinct training tokens;
    - ``score``, the log10 of its marginal probability under the lattice model.

    The set of pieces is fixed by `vocabulary`. Its probabilities initialize `num_iterations` of
    expectation maximization and act as a prior of `prior_count` pseudocounts; with 0 iterations
    they are used unchanged. A null or empty text has only the end-of-text token. Duplicate rows
    are all counted.
    """
    documents.validate_documents(docs)
    held_out = ~F.coalesce(as_column(training), F.lit(False))
    flagged_docs = docs.select(
        F.col("doc_id").cast("bigint"), "text", held_out.alias("held_out")
    )
    train_docs = flagged_docs.filter("NOT held_out")
    num_train_docs = train_docs.count()
    with scratch_scope():
        counts = store_and_release_shuffles(
            word_counts(train_docs), words="nvl(sum(count), 0)"
        )
        model = vocabulary
        for _ in range(num_iterations):
            model = vocabulary.updated(
                _expected_piece_counts(counts.rows, model, num_train_docs), prior_count
            )

    train_tokens = counts.metrics["words"] + num_train_docs
    num_outcomes = counts.count + (num_train_docs > 0) + 1
    scored_docs = flagged_docs.withColumn(
        "score", log10_probability(docs.sparkSession, model, "text")
    )
    blocks = Blocks.for_texts(flagged_docs)
    schema = (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
        " base_score double, score double"
    )
    build_request = partial(
        _count_tokens,
        train_tokens=train_tokens,
        ends=num_train_docs,
        outcomes=num_outcomes,
    )
    return blocks.consult(
        blocks.assign(scored_docs, "doc_id", "text"), build_request, SUM, schema
    )


def log10_probability(
    spark: SparkSession, model: PieceModel, text: Column | str
) -> Column:
    """Return a text's log10 probability, marginalized over segmentations, without a shuffle."""
    broadcast_model = spark.sparkContext.broadcast(model)

    def score_texts(texts: Texts) -> Columns:
        words = Words(texts, NON_SPACE)
        unique_idx, inverse = arrays.distinct(words.hashes)
        word_log_probs = broadcast_model.value.word_log_probabilities(
            words.spell(unique_idx)
        )[inverse]
        text_log_probs = (
            arrays.segment_sum(words.counts, word_log_probs)
            + broadcast_model.value.log_probabilities[END]
        )
        return {"score": text_log_probs / np.log(10)}

    return make_text_udf(spark, score_texts, "score double", _SCORING_CHUNK_BYTES)(
        text
    )["score"]


def word_counts(docs: DataFrame) -> DataFrame:
    """Return ``(word, count)`` over all texts. Words are binary and include a trailing space."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            chunk_counts = [
                _count_words(batch["text"][chunk]) for chunk in chunks(batch["text"])
            ]
            grouped = pa.concat_tables(chunk_counts).group_by("word", use_threads=False)
            sums = grouped.aggregate([("count", "sum")])
            yield {"word": sums["word"], "count": sums["count_sum"]}

    partial_counts = map_batches(
        docs.select("text"), count_batches, "word binary, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _count_words(column: pa.Array) -> pa.Table:
    words = Words.of(column, NON_SPACE)
    unique_idx, inverse = arrays.distinct(words.hashes)
    return pa.table(
        {
            "word": words.spell(unique_idx).cast(pa.binary()),
            "count": np.bincount(inverse),
        }
    )


def _expected_piece_counts(
    words: DataFrame, model: PieceModel, ends: int
) -> np.ndarray:
    """Compute expected piece counts over the training texts (the E-step).

    `ends` is the number of end-of-text tokens. The driver collects at most one row per piece.
    """
    broadcast_model = words.sparkSession.sparkContext.broadcast(model)

    def accumulate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        piece_counts = np.zeros(len(broadcast_model.value.log_probabilities))
        for batch in batches:
            piece_counts += broadcast_model.value.expected_counts(
                batch["word"], batch["count"].to_numpy()
            )
        yield {
            "piece": np.flatnonzero(piece_counts),
            "uses": piece_counts[piece_counts != 0],
        }

    partial_sums = map_batches(words, accumulate_counts, "piece bigint, uses double")
    sums = partial_sums.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    broadcast_model.unpersist()
    counts = np.zeros(len(model.log_probabilities))
    counts[sums["piece"].to_numpy()] = sums["uses"].to_numpy()
    counts[END] = ends
    return counts


def _count_tokens(
    block: pa.Table, train_tokens: int, ends: int, outcomes: int
) -> AggregateRequest:
    words = Words.of(block["text"], NON_SPACE)
    (held_out,) = arrays.numpy_columns(block, "held_out")

    def score_baseline(counts: np.ndarray) -> Columns:
        smoothed_total = train_tokens + outcomes
        log_prob_sums = arrays.segment_sum(
            words.counts, np.log10((counts + 1) / smoothed_total)
        )
        return {
            **{name: block[name] for name in ("doc_id", "held_out", "score")},
            "n_tokens": words.counts + 1,
            "n_known": arrays.segment_sum(words.counts, counts > 0) + (ends > 0),
            "train_tokens": np.full(len(block), train_tokens),
            "base_score": log_prob_sums + np.log10((ends + 1) / smoothed_total),
        }

    return AggregateRequest(
        words.hashes, np.repeat(~held_out, words.counts), score_baseline
    )
