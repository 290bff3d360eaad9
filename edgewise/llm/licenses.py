"""License detection using k-gram seeding and diagonal voting.

Each word k-gram in a text is joined to its occurrences in the templates. A hit votes for a
*diagonal*, the text offset minus the template offset, which is the implied start of the template.
An insertion or deletion shifts later votes to an adjacent diagonal, so neighbouring votes are
merged into the local maximum. Candidates with enough votes are verified by aligning them with the
template. Texts are read once, and only short excerpts around the hits are shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgewise.functions import arrays
from edgewise.llm import documents
from edgewise.llm.documents import ROW_KEY, ROW_KEY_SCHEMA
from edgewise.llm.license_templates import NOTICES, PHRASES, Template
from edgewise.llm.tasks import map_texts
from edgewise.llm.texts import ALPHANUMERIC, Words
from edgewise.plans.batches import Columns, map_batches
from edgewise.plans.scratch import store

# Templates are sent to every executor, so their total size is capped.
MAX_TEMPLATE_WORDS = 1_000_000

_MATCH_FIELDS = {
    "first_word": "bigint",
    "end_word": "bigint",
    "template": "int",
    "label": "string",
    "similarity": "double",
}

_EXCERPT_TYPE = "struct<words_at bigint, words array<bigint>, hits array<struct<at int, gram bigint>>>"
_SCAN_SCHEMA = (
    f"doc_id bigint, {ROW_KEY_SCHEMA}, n_words bigint, stretches array<{_EXCERPT_TYPE}>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = PHRASES + NOTICES,
    gram_size: int = 3,
) -> DataFrame:
    """Match license templates and return ``(doc_id, n_words, matches)`` for every document.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. Each match
    has ``first_word`` and ``end_word`` (zero-based, half-open), the ``template`` index, its
    ``label``, and a ``similarity`` of 1 minus the word edits per template word. Matches are
    sorted. Templates with zero tolerance match at every exact occurrence.

    Null or empty texts have no words and no matches. Duplicate rows each get all matches.
    """
    patterns = _Patterns(templates, gram_size)
    docs = documents.validate_documents(docs)
    match_schema = ", ".join(
        f"{name} {sql_type}" for name, sql_type in _MATCH_FIELDS.items()
    )
    keyed_docs = docs.withColumns(documents.row_key(docs))
    scanned_docs = store(map_texts(keyed_docs, patterns.scan, _SCAN_SCHEMA)).rows
    candidates = _select_best_diagonals(_find_seed_hits(scanned_docs, patterns))
    matches = (
        map_batches(candidates, patterns.verify, f"{ROW_KEY_SCHEMA}, {match_schema}")
        .groupBy(*ROW_KEY)
        .agg(F.array_sort(F.collect_set(F.struct(*_MATCH_FIELDS))).alias("matches"))
    )
    return (
        scanned_docs.drop("stretches")
        .join(matches, list(ROW_KEY), "left")
        .selectExpr("doc_id", "n_words", "coalesce(matches, array()) AS matches")
    )


class _Patterns:
    """Templates compiled to word hashes, each with its maximum edit distance."""

    def __init__(self, templates: Sequence[Template], gram_size: int):
        self.labels = [template.label for template in templates]
        template_texts = pa.array(
            [template.text for template in templates], pa.string()
        )
        self.words = Words.of(template_texts, ALPHANUMERIC)
        tolerances = np.array([template.tolerance for template in templates])
        sizes = self.words.counts
        if not templates or sizes.min() < 1 or sizes.sum() > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"templates need a word each and at most {MAX_TEMPLATE_WORDS} in all"
            )
        if gram_size < 1 or tolerances.min() < 0 or tolerances.max() >= 0.5:
            raise ValueError(
                "gram_words must be positive, and tolerances from 0 to below 0.5"
            )
        self.edits = (tolerances * sizes + 1e-9).astype(np.int64)
        # Cap k so that at least one k-gram stays intact wherever the edits occur.
        self.gram_words = int(min(gram_size, (sizes // (self.edits + 1)).min()))
        self.grams = self._grams()
        self._reach = self._reach_of_grams()

    def _grams(self) -> pa.Table:
        """Build an index with one row per template k-gram. Each edit removes at most k votes."""
        counts, gram_starts = self.words.windows(self.gram_words)
        template_ids = arrays.parent_indices(counts)
        columns = {
            "gram": self.words.hash_runs(gram_starts, self.gram_words).view(np.int64),
            "template": template_ids,
            "template_at": arrays.concat_ranges(0, counts),
            "size": self.words.counts[template_ids],
            "edits": self.edits[template_ids],
            "needed": (counts - self.gram_words * self.edits)[template_ids],
        }
        return pa.table(columns)

    def _reach_of_grams(self) -> pa.Table:
        """Compute the words of context needed before and after each distinct k-gram's start."""
        gram, offset, size, max_edits = arrays.numpy_columns(
            self.grams, "gram", "template_at", "size", "edits"
        )
        context = pa.table(
            {
                "gram": gram,
                "before": offset + 2 * max_edits,
                "after": size - offset + 2 * max_edits,
            }
        )
        return context.group_by("gram").aggregate([("before", "max"), ("after", "max")])

    def scan(self, batch: pa.RecordBatch) -> Columns:
        """Return each text's word count and the excerpts that contain template k-grams.

        Excerpt length is bounded by the template lengths, regardless of the text length.
        """
        words = Words.of(batch["text"], ALPHANUMERIC)
        _, gram_starts = words.windows(self.gram_words)
        grams = words.hash_runs(gram_starts, self.gram_words).view(np.int64)
        lookup_idx = pc.index_in(grams, self._reach["gram"])
        is_hit = lookup_idx.is_valid().to_numpy(False)
        gram_idx = lookup_idx.drop_null().to_numpy()
        doc_idx = words.owners(gram_starts[is_hit])
        hit_offsets = gram_starts[is_hit] - words.firsts[doc_idx]
        hits = arrays.to_structs(at=hit_offsets.astype(np.int32), gram=grams[is_hit])

        before, after = arrays.numpy_columns(self._reach, "before_max", "after_max")
        starts = np.maximum(hit_offsets - before[gram_idx], 0)
        ends = np.minimum(
            starts + before[gram_idx] + after[gram_idx], words.counts[doc_idx]
        )
        run_starts, hit_counts = arrays.find_runs(
            doc_idx, hit_offsets // self.words.counts.max()
        )
        starts = np.minimum.reduceat(starts, run_starts)
        lengths = np.maximum.reduceat(ends, run_starts) - starts
        excerpt_hashes = words.hashes[
            arrays.concat_ranges(words.firsts[doc_idx[run_starts]] + starts, lengths)
        ]
        excerpts = arrays.to_structs(
            words_at=starts,
            words=arrays.to_lists(lengths, excerpt_hashes.view(np.int64)),
            hits=arrays.to_lists(hit_counts, hits),
        )
        excerpt_counts = np.bincount(doc_idx[run_starts], minlength=len(batch))
        return {
            **{name: batch[name] for name in ("doc_id", *ROW_KEY)},
            "n_words": words.counts,
            "stretches": arrays.to_lists(excerpt_counts, excerpts),
        }

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Align each candidate ``excerpt`` with its template and yield matches within tolerance."""
        for batch in batches:
            template_ids, excerpt_offsets = arrays.numpy_columns(
                batch, "template", "excerpt_at"
            )
            alignments = [
                align(self._wording(template_id), excerpt.values.to_numpy())
                for template_id, excerpt in zip(template_ids, batch["excerpt"])
            ]
            distances, starts, ends = np.array(alignments).T
            match_idx = np.flatnonzero(distances <= self.edits[template_ids])
            yield {
                **documents.take_row_keys(batch, match_idx),
                "first_word": (excerpt_offsets + starts)[match_idx],
                "end_word": (excerpt_offsets + ends)[match_idx],
                "template": template_ids[match_idx],
                "label": [
                    self.labels[template_id] for template_id in template_ids[match_idx]
                ],
                "similarity": (1 - distances / self.words.counts[template_ids])[
                    match_idx
                ],
            }

    def _wording(self, template_id: int) -> np.ndarray:
        start = self.words.firsts[template_id]
        return self.words.hashes[start : start + self.words.counts[template_id]].view(
            np.int64
        )


def align(pattern: np.ndarray, excerpt: np.ndarray) -> tuple[int, int, int]:
    """Return ``(edit distance, start, end)`` of the first best match of `pattern` in `excerpt`."""
    if np.array_equal(pattern, excerpt):
        return 0, 0, len(excerpt)
    # Each cell encodes `edit_cost * distance + start`, so a single minimum selects both.
    edit_cost = len(excerpt) + 1
    dp_row = np.arange(edit_cost)
    insertion_costs = edit_cost * np.arange(edit_cost)
    for word in pattern:
        next_row = dp_row + edit_cost
        next_row[1:] = np.minimum(
            next_row[1:], dp_row[:-1] + edit_cost * (excerpt != word)
        )
        dp_row = np.minimum.accumulate(next_row - insertion_costs) + insertion_costs
    end = int(dp_row.argmin())
    return *divmod(int(dp_row[end]), edit_cost), end


def _find_seed_hits(scanned_docs: DataFrame, patterns: _Patterns) -> DataFrame:
    """Return one row per k-gram hit, with an excerpt that covers any match near its diagonal."""
    excerpt_expr = "slice(words, int(excerpt_at - words_at + 1), int(size + 4 * edits))"
    return (
        scanned_docs.select(*ROW_KEY, F.inline("stretches"))
        .select(*ROW_KEY, "words_at", "words", F.inline("hits"))
        .join(
            F.broadcast(scanned_docs.sparkSession.createDataFrame(patterns.grams)),
            "gram",
        )
        .withColumn("diagonal", F.expr("at - template_at"))
        .withColumn("excerpt_at", F.expr("greatest(diagonal - 2 * edits, 0)"))
        .withColumn("excerpt", F.expr(excerpt_expr))
    )


def _select_best_diagonals(hits: DataFrame) -> DataFrame:
    votes = hits.groupBy(
        *ROW_KEY, "template", "edits", "needed", "diagonal", "excerpt_at", "excerpt"
    ).agg(F.count("*").alias("votes"))
    # Rescale so that diagonals at most `edits` apart differ by less than 1.
    scaled_diagonal = F.expr("diagonal / (edits + 0.5D)")
    neighbour_window = (
        Window.partitionBy(*ROW_KEY, "template")
        .orderBy(scaled_diagonal)
        .rangeBetween(-1, 1)
    )
    best_diagonal = F.max_by("diagonal", F.struct("votes", -F.col("diagonal")))
    return (
        votes.withColumn("merged", F.sum("votes").over(neighbour_window))
        .withColumn("winner", best_diagonal.over(neighbour_window))
        .filter("diagonal = winner AND merged >= needed")
        .select(*ROW_KEY, "template", "excerpt_at", "excerpt")
    )
