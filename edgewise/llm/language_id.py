"""Language identification with bit-sliced Bloom filters of n-grams.

Each language has a Bloom filter of its characteristic byte 3-grams and 4-grams. The filters share
their hash functions, and slot ``i`` of all filters is stored as one bit mask, so three lookups
return every language that contains an n-gram. A text is assigned the language with the highest
hit rate, after correcting for each filter's false positive rate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgewise.functions.expressions import aliased_columns
from edgewise.llm.tasks import store_and_release_shuffles, make_text_udf
from edgewise.llm.texts import ALPHABETIC, SPACE, Texts, chunks
from edgewise.plans.batches import Columns, map_batches
from edgewise.plans.scratch import scratch_scope
from edgewise.schema import require_columns

UNDETERMINED = "und"

# With at most 2**20 slots, this limits the broadcast model to 64 MB.
MAX_LANGUAGES = 512
MAX_SLOT_BITS = 20

# Odd multipliers below 2**31, one for each multiply-shift hash function.
_MULTIPLIERS = (0x61C88647, 0x2C1B3C6D, 0x45D9F3B5)

# Lookup table: row m holds the eight bits of mask m.
_BITS_OF_MASK = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)

# Smaller than the default because intermediate arrays have one element per input byte.
_CHUNK_BYTES = 1 << 17

# For the same reason, texts longer than this are processed in parts.
_PART_BYTES = 5 << 18


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language.

    Bit ``b`` of ``masks[p, i]`` is slot ``i`` in the filter of ``languages[8 * p + b]``.
    """

    languages: list[str]
    masks: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        min_frequency: float = 1e-5,
        min_ratio: float = 0.2,
        slot_bits: int = MAX_SLOT_BITS,
    ) -> LanguageFilters:
        """Fit the filters on ``(text, lang)`` rows, ignoring rows where either is null.

        An n-gram is added to a language's filter if its relative frequency in that language is at
        least `min_frequency`, and at least `min_ratio` times its maximum across languages. The
        ratio excludes noise from quotations and mislabelled rows, regardless of corpus size.
        """
        require_columns(
            labelled_docs, "labelled documents", text="string", lang="string"
        )
        if not 1 <= slot_bits <= MAX_SLOT_BITS:
            raise ValueError(
                f"slot_bits must be from 1 to {MAX_SLOT_BITS}, got {slot_bits}"
            )
        train_docs = labelled_docs.select("lang", "text").dropna()
        partial_counts = map_batches(
            train_docs, _count_ngrams, "lang string, gram bigint, count bigint"
        )
        with scratch_scope():
            counts = store_and_release_shuffles(
                partial_counts.groupBy("lang", "gram").agg(
                    *aliased_columns(count="sum(count)")
                )
            ).rows
            totals = _language_totals(counts)
            frequency = F.col("count") / F.col("total")
            max_frequency = F.max(frequency).over(Window.partitionBy("gram"))
            selected_ngrams = (
                counts.join(
                    F.broadcast(train_docs.sparkSession.createDataFrame(totals)), "lang"
                )
                .withColumn(
                    "typical",
                    frequency
                    >= F.greatest(F.lit(min_frequency), min_ratio * max_frequency),
                )
                .filter("typical")
            )
            return cls(
                totals["lang"].to_pylist(),
                _build_filter_masks(selected_ngrams, len(totals), slot_bits),
            )

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        """The estimated false positive rate of each language's filter."""
        set_bit_counts = [
            np.bincount(plane, minlength=256) @ _BITS_OF_MASK for plane in self.masks
        ]
        fill_ratios = (
            np.concatenate(set_bit_counts)[: len(self.languages)] / self.masks.shape[1]
        )
        return fill_ratios ** len(_MULTIPLIERS)

    def coverage(self, texts: Texts) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that belong to each language."""
        shift = 32 - (self.masks.shape[1] - 1).bit_length()
        hits = np.zeros((len(texts), len(self.masks), 8))
        totals = np.zeros(len(texts))
        for counts, ngrams in _grams(texts):
            slots = [
                (ngrams * multiplier >> shift).astype(np.intp)
                for multiplier in _MULTIPLIERS
            ]
            row_offsets = np.repeat(256 * np.arange(len(texts)), counts)
            for plane_idx, plane in enumerate(self.masks):
                mask = reduce(np.bitwise_and, map(plane.take, slots))
                mask_counts = np.bincount(
                    row_offsets + mask, minlength=256 * len(texts)
                )
                hits[:, plane_idx] += mask_counts.reshape(-1, 256) @ _BITS_OF_MASK
            totals += counts
        hits = hits.reshape(len(texts), -1)[:, : len(self.languages)]
        hit_rates = hits / np.maximum(totals, 1)[:, None]
        fp_rates = self.false_positive_rates
        return np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-12), 0, 1)

    def predict(self, spark: SparkSession, text: Column) -> tuple[Column, Column]:
        """Return the predicted language and score columns. See `identify_languages`."""
        if not self.languages:
            return F.lit(UNDETERMINED), F.lit(0.0)
        broadcast_model = spark.sparkContext.broadcast(self)

        def classify(texts: Texts) -> Columns:
            coverage = broadcast_model.value.coverage(texts)
            best_languages = pa.array(broadcast_model.value.languages).take(
                coverage.argmax(axis=1)
            )
            return {"lang": best_languages, "score": coverage.max(axis=1)}

        prediction = make_text_udf(
            spark, classify, "lang string, score double", _CHUNK_BYTES
        )(text)
        has_letter = text.rlike(r"\p{L}")
        return (
            F.when(has_letter, prediction["lang"]).otherwise(UNDETERMINED),
            F.when(has_letter, prediction["score"]).otherwise(0.0),
        )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its n-gram coverage as ``score``.

    Only ``text`` is read. Ties go to the language with more training text. The prediction is
    ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    """
    require_columns(docs, "documents", text="string")
    language, score = filters.predict(docs.sparkSession, docs["text"])
    return docs.withColumns({"lang_pred": language, "score": score})


def filter_by_language_score(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.4
) -> DataFrame:
    """Keep rows whose `identify_languages` score exceeds `min_score`, without adding columns.

    The default threshold retains texts that are split evenly between two known languages.
    """
    require_columns(docs, "documents", text="string")
    _, score = filters.predict(docs.sparkSession, docs["text"])
    return docs.filter(score > min_score)


def _grams(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(counts per text, values)`` for the 3-grams and 4-grams, in parts of bounded size.

    Each n-gram lies within one word and its surrounding spaces. Its value is its bytes packed
    into an integer.
    """
    normalized = b" " + texts.data.translate(ALPHABETIC)
    for start in range(0, len(normalized) - 3, _PART_BYTES):
        part = normalized[start : start + _PART_BYTES + 3]
        byte_windows = np.ndarray(len(part) - 3, "<u4", part, strides=(1,)).copy()
        in_word = np.frombuffer(part, np.uint8) != SPACE
        for is_valid, bits in (
            (in_word[1:-2], 24),
            (in_word[1:-2] & in_word[2:-1], 32),
        ):
            positions = np.flatnonzero(is_valid)
            counts = np.diff(
                np.searchsorted(positions, texts.starts - start), append=len(positions)
            )
            yield counts, byte_windows.take(positions) & (1 << bits) - 1


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for language in batch["lang"].unique():
            column = batch["text"].filter(pc.equal(batch["lang"], language))
            partial_counts = [
                np.unique(ngrams, return_counts=True)
                for chunk in chunks(column)
                for _, ngrams in _grams(Texts(column[chunk]))
            ]
            ngrams, counts = map(np.concatenate, zip(*partial_counts))
            ngrams, inverse = np.unique(ngrams, return_inverse=True)
            yield {
                "lang": pa.repeat(language, len(ngrams)),
                "gram": ngrams,
                "count": np.bincount(inverse, counts).astype(np.int64),
            }


def _language_totals(counts: DataFrame) -> pa.Table:
    """Collect ``(lang, total, number)``, numbering languages by descending n-gram count."""
    totals = counts.groupBy("lang").agg(*aliased_columns(total="sum(count)"))
    ranked = totals.orderBy(F.desc("total"), "lang").limit(MAX_LANGUAGES + 1).toArrow()
    if len(ranked) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    return ranked.append_column(
        "number", pa.array(np.arange(len(ranked), dtype=np.int32))
    )


def _build_filter_masks(
    ngrams: DataFrame, num_languages: int, slot_bits: int
) -> np.ndarray:
    """Build the Bloom filter masks from ``(number, gram)`` rows.

    The driver collects at most one row per slot for every 64 languages.
    """
    slot_exprs = [
        f"shiftright(gram * {factor} % {2**32}, {32 - slot_bits})"
        for factor in _MULTIPLIERS
    ]
    bitmasks = (
        ngrams.selectExpr("number", f"explode(array({', '.join(slot_exprs)})) AS slot")
        .groupBy("slot", F.expr("number DIV 64 AS word"))
        .agg(*aliased_columns(bits="bit_or(shiftleft(1L, number % 64))"))
        .toArrow()
    )
    table = np.zeros((1 << slot_bits, math.ceil(num_languages / 64)), "<i8")
    table[bitmasks["slot"].to_numpy(), bitmasks["word"].to_numpy()] = bitmasks[
        "bits"
    ].to_numpy()
    return np.ascontiguousarray(table.view(np.uint8).T[: math.ceil(num_languages / 8)])
