"""DataFrame operations shared by multiple operators."""

from functools import reduce

from pyspark.sql import DataFrame

from edgewise.functions.expressions import aliased_columns
from edgewise.schema import other_columns

# Up to this limit (the setting's default), Spark applies the top-k filter map-side, before
# the shuffle, so no single task receives all the rows of a hot key.
WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
MAX_WINDOW_GROUP_LIMIT = 1000


def top_k_per_key(df: DataFrame, key: str, order_by: str, k: int) -> DataFrame:
    """Return the top `k` rows per key by the SQL `order_by` clause, with a 1-based ``rank``."""
    rank_expr = f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) AS rank"
    return df.selectExpr("*", rank_expr).filter(f"rank <= {k}")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Aggregating over this union replaces several outer joins with a single shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_id(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames, group by ``id`` and sum all other columns, defaulting to 0."""
    combined = union_by_name(*dfs)
    totals = {
        column: f"coalesce(sum({column}), 0)"
        for column in other_columns(combined, "id")
    }
    return combined.groupBy("id").agg(*aliased_columns(**totals))
