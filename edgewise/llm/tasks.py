"""Helpers for splitting corpus processing into bounded-size steps, chunks and tiles."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.functions.expressions import Expression
from edgewise.llm.texts import CHUNK_BYTES, Texts, chunks
from edgewise.plans.batches import Columns, map_batches, make_arrow_table_builder
from edgewise.plans.scratch import StoredTable, store
from edgewise.plans.settings import session_settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store_and_release_shuffles(df: DataFrame, **metrics: Expression) -> StoredTable:
    """Materialize `df` and clean up its shuffle files, which can be as large as the corpus."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return store(df, **metrics)


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Rebalance an aggregated DataFrame before joining it on a potentially skewed key.

    Adaptive query execution only splits a skewed join if both sides are shuffled for that
    join, so the aggregation's output partitioning is deliberately discarded.
    """
    return df.hint("rebalance")


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to chunks of rows, split by the byte size of the ``text`` column."""

    def map_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            func(batch[chunk]) for batch in batches for chunk in chunks(batch["text"])
        )

    return map_batches(df, map_chunks, schema)


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Build an Arrow UDF that maps a text column and any extra columns to a `schema` struct.

    `func` receives each chunk's `Texts` and extra columns, and returns one row per text.
    """
    build_table = make_arrow_table_builder(spark, schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        text, *extra_columns = columns
        results = [
            build_table(
                func(Texts(text[chunk]), *(column[chunk] for column in extra_columns))
            )
            for chunk in chunks(text, chunk_bytes)
        ]
        return pa.concat_tables(results).to_struct_array().combine_chunks()

    return F.arrow_udf(process_batch, schema)


def assign_tiles(
    df: DataFrame, key_col: str, member_col: str, shard_rows: int
) -> DataFrame:
    """Assign rows to bounded-size tiles so that any two rows with the same key share a tile.

    Each key's rows are hashed into shards of about `shard_rows` rows. Every pair of shards,
    including a shard paired with itself, forms a ``tile``. ``side`` is 0 in a single-shard
    tile and -1 or 1 otherwise. Rows with a unique key are dropped.
    """
    num_shards = F.ceil(F.col("count") / shard_rows).alias("shards")
    duplicate_keys = (
        df.groupBy(key_col).count().filter("count > 1").select(key_col, num_shards)
    )
    return (
        df.join(prepare_for_skew_join(duplicate_keys), key_col)
        .withColumn("own", F.pmod(F.xxhash64(member_col), "shards"))
        .withColumn("other", F.expr("explode(sequence(0L, shards - 1))"))
        .select(
            *df.drop(key_col).columns,
            F.xxhash64(
                key_col, F.least("own", "other"), F.greatest("own", "other")
            ).alias("tile"),
            F.expr("tinyint(sign(own - other)) AS side"),
        )
    )
