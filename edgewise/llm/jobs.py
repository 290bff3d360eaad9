"""Predefined jobs that each run one operator on a table in a data directory and report the results.

Where a job's result, or its exact columns, can be expressed in SQL, the equivalent query is in
`edgewise.llm.sql`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.functions.expressions import aliased_columns
from edgewise.llm import packing
from edgewise.llm.decontamination import find_contamination
from edgewise.llm.documents import read_table
from edgewise.llm.embedding_dedup import embedding_groups
from edgewise.llm.jaccard_join import jaccard_groups
from edgewise.llm.language_id import LanguageFilters, identify_languages
from edgewise.llm.lattice import PieceModel
from edgewise.llm.license_templates import NOTICES, PHRASES
from edgewise.llm.licenses import scan_licenses
from edgewise.llm.lm_scoring import score_documents
from edgewise.llm.paragraph_dedup import remove_repeated_paragraphs
from edgewise.llm.suffix_dedup import remove_duplicate_substrings
from edgewise.llm.vocabularies import vocabulary_file

SCORING_VOCABULARY = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

_REMOVED_BYTES = (
    "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 400 bytes or more and report statistics per document."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *aliased_columns(
            n_bytes=f"length(kept) + {_REMOVED_BYTES}",
            n_removed=_REMOVED_BYTES,
            n_spans="bigint(size(removed))",
            kept_sha256="sha2(kept, 256)",
        ),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document mentions; ``base`` columns cover only short phrases."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"), PHRASES + NOTICES)
    phrase_matches = F.filter("matches", lambda match: match["template"] < len(PHRASES))
    return scanned.withColumn("base", phrase_matches).select(
        "doc_id",
        "n_words",
        *aliased_columns(
            n_base="bigint(size(base))",
            first_word="array_min(base.first_word)",
            last_word="array_max(base.first_word)",
            base_labels="array_join(array_sort(array_distinct(base.label)), ',')",
            labels="array_join(array_sort(array_distinct(matches.label)), ',')",
            score="nvl(array_max(matches.similarity), 0D)",
        ),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.75 on 5-word shingles."""
    return jaccard_groups(read_table(spark, data_dir, "documents"))


def document_likelihood(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 6/7 of the documents."""
    vocabulary = PieceModel.from_vocabulary(
        vocabulary_file(SCORING_VOCABULARY, tokenizer_dir)
    )
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, vocabulary, training=~_is_held_out(folds=7))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors within each label at a cosine similarity threshold of 0.93."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"), within="label")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 4,096-token sequences and return the position of each piece."""
    return packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Build the sequence packing plan for `docs`, with a checksum in place of the token ids."""
    tokenizer = vocabulary_file(PACKING_TOKENIZER, tokenizer_dir)
    pieces = packing.tokenize_and_split(docs, tokenizer, END_OF_DOCUMENT)
    with_checksums = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.place_pieces(with_checksums, packing.group_count(docs)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the labels of 3/4 of the documents."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out(folds=4)
    )
    filters = LanguageFilters.fit(docs.filter("NOT held_out"))
    return identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark: matched words and items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        *aliased_columns(
            n_items="bigint(size(item_ids))",
            items_sha256="sha2(array_join(item_ids, ','), 256)",
            contaminated="n_hit > 0",
        ),
    )


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that already appear in an earlier document."""
    cleaned = remove_repeated_paragraphs(read_table(spark, data_dir, "documents"))
    stats_cols = aliased_columns(
        n_removed=_REMOVED_BYTES, n_spans="bigint(size(removed))"
    )
    return cleaned.select("doc_id", *stats_cols, "text")


def _is_held_out(folds: int) -> Column:
    """Return a predicate that is true for documents in fold 2. Null ids are never held out."""
    return F.expr(f"crc32(binary(string(doc_id))) % {folds} <=> 2")
