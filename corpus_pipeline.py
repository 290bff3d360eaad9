"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's output. All but the
last preserve their input columns. See `edgewise.llm` for how edge cases in the input are handled.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.llm.decontamination import drop_contaminated
from edgewise.llm.documents import read_table, unique_column_name
from edgewise.llm.jaccard_join import drop_near_duplicates
from edgewise.llm.jobs import packing_plan
from edgewise.llm.language_id import LanguageFilters, filter_by_language_score
from edgewise.llm.paragraph_dedup import remove_repeated_paragraphs
from edgewise.llm.tasks import store_and_release_shuffles
from edgewise.plans.scratch import StoredTable, store_result

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages learned from the ``lang`` labels.

    Null texts and texts without letters are dropped. If no row is labelled, all rows are dropped.
    """
    return filter_by_language_score(docs, LanguageFilters.fit(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id per group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document, and drop documents left blank as a result.

    ``n_chars`` is updated to match. Unmodified documents pass through, even if they are empty.
    """
    temp_column = unique_column_name(docs, "own_removed")
    cleaned = remove_repeated_paragraphs(docs.withColumnRenamed("removed", temp_column))
    is_unchanged = F.size("removed") == 0
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(
            F.length("text").cast(n_chars_type)
        )
        cleaned = cleaned.withColumn("n_chars", n_chars)
    filtered = cleaned.filter(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered.drop("removed").withColumnRenamed(temp_column, "removed")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram or an entire item from the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 4,096-token sequence."""
    return packing_plan(docs)


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""

    def materialize_stage(stage: Stage, docs: DataFrame) -> StoredTable:
        return store_result(
            lambda: store_and_release_shuffles(stage(spark, docs, sf_dir))
        )

    docs, previous_output = read_table(spark, sf_dir, "documents"), None
    for _, stage in STAGES:
        stage_output = materialize_stage(stage, docs)
        if previous_output:
            previous_output.discard()
        docs, previous_output = stage_output.rows, stage_output
    return docs
