"""Small test graphs and helpers for comparing results."""

import random
from pathlib import Path

import duckdb
import pytest

from edgewise import Graph

INF = float("inf")
NAN = float("nan")

CYCLE = [(0, 1), (1, 2), (2, 0)]
MUTUAL_TRIANGLE = CYCLE + [(b, a) for a, b in CYCLE]
BARBELL = [(0, 1), (1, 2), (2, 0), (2, 3), (3, 4), (4, 5), (5, 3)]
FORK = [(0, 1), (0, 2)]


def table(spark, rows, schema):
    """Create a small JVM-backed DataFrame, which is faster to scan than Python objects."""
    return spark.createDataFrame(
        spark.createDataFrame(list(rows), schema).toArrow(), schema
    )


def make_graph(spark, pairs, isolated=()):
    """Build a graph with each edge duplicated, so that every test also covers parallel edges."""
    edges_df = table(spark, list(pairs) * 2, "src bigint, dst bigint")
    vertices_df = (
        table(spark, [(v,) for v in isolated], "id bigint") if isolated else None
    )
    return Graph.from_edges(edges_df, vertices_df)


def make_weighted_graph(spark, edges, isolated=()):
    vertices_df = (
        table(spark, [(v,) for v in isolated], "id bigint") if isolated else None
    )
    rows = [(src, dst, None if w is None else float(w)) for src, dst, w in edges]
    return Graph.from_edges(
        table(spark, rows, "src bigint, dst bigint, weight double"), vertices_df
    )


def random_pairs(seed, vertices, edges, hub_share=0.0):
    """Generate distinct random edges, forcing vertex 0 as an endpoint in `hub_share` of draws."""
    rng = random.Random(seed)
    pairs = set()
    for _ in range(edges):
        pair = [
            0 if rng.random() < hub_share else rng.randrange(vertices),
            rng.randrange(vertices),
        ]
        rng.shuffle(pair)
        pairs.add(tuple(pair))
    return sorted(pairs)


def _row_sort_key(row):
    rounded = (round(value, 6) if isinstance(value, float) else value for value in row)
    return [(value is None, 0 if value is None else value) for value in rounded]


def rows(df):
    """Collect a DataFrame as sorted tuples, nulls last."""
    return sorted(map(tuple, df.collect()), key=_row_sort_key)


def as_dict(df):
    """Collect the last column into a dict keyed by the other columns. Keys must be unique."""
    collected = df.collect()
    values = {row[0] if len(row) == 2 else row[:-1]: row[-1] for row in collected}
    assert len(values) == len(collected)
    return values


def assert_same_rows(df, expected):
    actual = rows(df)
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def query(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


def read_edge_pairs(data_dir):
    return query(
        data_dir, "SELECT DISTINCT src, dst FROM graph_edges WHERE src + dst NOTNULL"
    )


def read_file_lines(directory):
    """Return the sorted lines of a directory's part files, read without Spark."""
    text = b"".join(
        path.read_bytes() for path in Path(directory).glob("part-*")
    ).decode()
    return sorted(text.split("\n")[:-1])
