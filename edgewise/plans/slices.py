"""Run transformations one slice at a time when they shuffle far more data than they output."""

import math
from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from edgewise.plans.scratch import store
from edgewise.plans.settings import session_settings

SLICE_ROWS_PER_CORE = "spark.edgewise.sliceRowsPerCore"
DEFAULT_SLICE_ROWS_PER_CORE = 4_000_000

# Each slice rescans the input, so cap the slice count and use larger slices beyond it.
_MAX_SLICES = 16


def releasing_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context that cleans up a step's shuffle files as soon as it is materialized."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    return session_settings(spark, cleanup_conf)


def build_slice_predicates(
    spark: SparkSession, shuffled_rows: float, by: str
) -> list[str]:
    """Build SQL predicates that assign each row to exactly one slice by hashing columns `by`."""
    rows_per_core = int(
        spark.conf.get(SLICE_ROWS_PER_CORE, str(DEFAULT_SLICE_ROWS_PER_CORE))
    )
    target_count = math.ceil(
        shuffled_rows / rows_per_core / spark.sparkContext.defaultParallelism
    )
    slice_count = min(target_count, _MAX_SLICES)
    if slice_count < 2:
        return ["true"]
    return [
        f"pmod(xxhash64('slice', {by}), {slice_count}) = {i}"
        for i in range(slice_count)
    ]


def apply_in_slices(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    shuffled_rows: float,
    by: str,
) -> DataFrame:
    """Transform each slice and union the results, keeping one slice's shuffle files at a time."""
    predicates = build_slice_predicates(df.sparkSession, shuffled_rows, by)
    if len(predicates) == 1:
        return transform(df)
    with releasing_shuffles(df.sparkSession):
        return reduce(
            DataFrame.union, [store(transform(df.filter(p))).rows for p in predicates]
        )
