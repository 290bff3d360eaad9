"""Helpers for document tables: schema validation, row keys, result joins and span removal."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.functions import arrays
from edgewise.functions.expressions import aliased_columns
from edgewise.llm.tasks import make_text_udf
from edgewise.llm.texts import Texts
from edgewise.plans.batches import Columns
from edgewise.schema import require_columns

INTEGER_TYPES = ("bigint", "int", "smallint", "tinyint")

# Ids may be null or duplicated, so results use these two non-null columns as their join key.
ROW_KEY = ("doc_key", "text_hash")
ROW_KEY_SCHEMA = "doc_key bigint, text_hash bigint"

# Half-open ranges of a text's UTF-8 bytes.
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_NULL_ID_KEY = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from `data_dir`. Schema validation is left to each operator."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def validate_documents(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)``; raise `SchemaError` if either is missing or has the wrong type."""
    require_columns(docs, "documents", doc_id=INTEGER_TYPES, text="string")
    return docs.selectExpr("bigint(doc_id) AS doc_id", "text")


def row_key(docs: DataFrame) -> dict[str, Column]:
    """Build the `ROW_KEY` expressions. ``doc_key`` is the id, with nulls mapped to sort last."""
    doc_key = F.coalesce(docs["doc_id"].cast("bigint"), F.lit(_NULL_ID_KEY))
    return {"doc_key": doc_key, "text_hash": F.xxhash64(docs["text"])}


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select the `ROW_KEY` and ``text`` of every document."""
    docs = validate_documents(docs)
    return docs.select(*aliased_columns(**row_key(docs)), "text")


def take_row_keys(batch: pa.Table | pa.RecordBatch, indices: np.ndarray) -> Columns:
    """Return the `ROW_KEY` columns of an Arrow batch at the given row indices."""
    return {name: batch[name].take(indices) for name in ROW_KEY}


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_on_row_key(docs: DataFrame, results: DataFrame, column: str) -> DataFrame:
    """Left-join `column` from `results`, which must have at most one row per `ROW_KEY`."""
    docs = docs.drop(column)
    join_condition = [expr == results[name] for name, expr in row_key(docs).items()]
    return docs.join(results, join_condition, "left").select(docs["*"], results[column])


def collect_spans(spans: DataFrame) -> DataFrame:
    """Aggregate distinct ``(start, end)`` spans into one ``removed`` array per `ROW_KEY`."""
    return spans.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("removed")
    )


def remove_spans(docs: DataFrame, output_col: str) -> DataFrame:
    """Write the bytes of ``text`` outside the ``removed`` spans to `output_col`.

    ``removed`` may be null or contain overlapping spans; it is returned sorted and merged.
    """
    remove_udf = make_text_udf(
        docs.sparkSession, _remove_spans_batch, f"kept binary, removed {SPANS_TYPE}"
    )
    result_col = unique_column_name(docs, "cut")
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a downstream filter.
    return (
        docs.withColumn(result_col, remove_udf.asNondeterministic()("text", "removed"))
        .withColumns(
            {
                output_col: F.col(result_col)["kept"],
                "removed": F.col(result_col)["removed"],
            }
        )
        .drop(result_col)
    )


def remove_word_spans(docs: DataFrame) -> DataFrame:
    """Apply `remove_spans` to word-aligned spans and overwrite ``text``, preserving nulls."""
    cleaned_col = unique_column_name(docs, "kept")
    cleaned_text = F.when(F.col("text").isNotNull(), F.col(cleaned_col).cast("string"))
    return (
        remove_spans(docs, cleaned_col)
        .withColumn("text", cleaned_text)
        .drop(cleaned_col)
    )


def _remove_spans_batch(texts: Texts, removed: pa.ListArray) -> Columns:
    counts, spans = arrays.from_lists(removed)
    offsets = np.repeat(texts.starts, counts)
    starts, ends = arrays.merge_spans(
        *(field.to_numpy() + offsets for field in spans.flatten())
    )
    gap_starts = np.sort(np.concatenate([texts.starts, ends]))
    gap_ends = np.sort(np.concatenate([starts, texts.starts + texts.lengths]))
    gap_lengths, content = arrays.from_binary(texts.slices(gap_starts, gap_ends))
    lengths = arrays.segment_sum(np.bincount(texts.owners(gap_starts)), gap_lengths)
    return {
        "kept": arrays.to_binary(lengths, content),
        "removed": texts.span_lists(starts, ends),
    }
