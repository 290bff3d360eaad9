"""Helpers for running NumPy code on Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgewise.functions.arrays import ArrowColumn
from edgewise.plans.shipping import ship_package

Columns = Mapping[str, np.ndarray | ArrowColumn | list]


def make_arrow_table_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.Table]:
    """Return a function that tasks call to convert arrays to an Arrow table with a DDL `schema`."""
    ship_package(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.table(dict(columns), schema=arrow_schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's iterator of Arrow batches."""
    build_table = make_arrow_table_builder(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from build_table(columns).to_batches()

    return df.mapInArrow(process_partition, schema)


def align_batches_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches sorted by `key` so that no key spans a batch boundary."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        keys = combined[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending
