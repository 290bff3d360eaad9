import numpy as np
import pytest
from edgewise.operators.pairs import pair_graph
from edgewise.sources.tables import EDGE_CHANGES
from tests import brute_force
from tests.helpers import rows, table

DIAMOND = [(0, 1), (0, 3), (1, 2), (2, 1), (2, 3), (3, 1)]


def test_pair_graph_emits_each_pair_once_across_tiles(spark):
    edges_df = spark.range(400).selectExpr("1 AS site", "id AS src", "id + 1 AS dst")
    pair_edges_df = pair_graph(edges_df, "site")
    assert pair_edges_df.count() == pair_edges_df.distinct().count() == 400 * 400


def top_k_errors(top_k_rows, pairs, k, rounds=10):
    """Return each vertex's top-k error against exact SimRank.

    The error is the larger of the maximum absolute error in the returned scores and the
    amount by which the highest omitted exact score exceeds the k-th returned score.
    """
    vertex_index, exact = brute_force.simrank_matrix(pairs, rounds)
    estimated = np.zeros_like(exact)
    for row in top_k_rows:
        estimated[vertex_index[row.a], vertex_index[row.b]] = row.score
    score_errors = np.where(estimated > 0, np.abs(exact - estimated), 0).max(axis=1)
    omission_errors = (
        np.where(estimated > 0, 0, exact).max(axis=1)
        - np.sort(estimated, axis=1)[:, -k]
    )
    return np.maximum(score_errors, omission_errors)
