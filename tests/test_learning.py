import logging
from collections import Counter
from itertools import combinations

import pytest
from edgewise.learning.vertex_labels import predict_labels, distribute_votes
from edgewise.plans.settings import session_settings
from tests.helpers import CYCLE, as_dict, make_graph, random_pairs, rows, table

LABELS_SCHEMA = "id bigint, label string"


def most_common_label(labels):
    return min((-count, label) for label, count in Counter(labels).items())[1]


def test_predicts_from_neighbors_and_falls_back_to_majority_label(spark, salted):
    pairs = [
        *combinations(range(6), 2),
        *combinations(range(10, 15), 2),
        (14, 20),
        (20, 21),
    ]
    training = [(v, "red") for v in range(4)] + [(v, "blue") for v in (10, 11, 14)]
    graph = make_graph(spark, pairs, isolated=[99])
    predicted = as_dict(
        predict_labels(graph, table(spark, training + [(500, "x")], LABELS_SCHEMA))
    )
    assert [predicted[v] for v in (5, 13, 20, 21, 99)] == [
        "red",
        "blue",
        "blue",
        "blue",
        "red",
    ]


def test_predictions_are_null_without_training_labels(spark):
    predictions_df = predict_labels(
        make_graph(spark, CYCLE), table(spark, [], LABELS_SCHEMA)
    )
    assert as_dict(predictions_df) == {0: None, 1: None, 2: None}


def test_vote_weights_sum_to_one_at_any_degree(spark):
    degrees = [3, 700_000, 1_900_000, 3_450_000, 10**11]
    label_counts = [
        (n, label, count, n)
        for n in degrees
        for label, count in (("a", 1), ("b", n - 1))
    ]
    votes_df = distribute_votes(
        table(spark, label_counts, f"{LABELS_SCHEMA}, near bigint, neighbors bigint")
    )
    totals = as_dict(
        votes_df.selectExpr("id", "double(voices)").groupBy("id").sum("voices")
    )
    assert totals == pytest.approx(dict.fromkeys(degrees, 1), abs=1e-12)
    assert votes_df.filter(
        "label = 'a' AND voices = one_voice AND voices > 0"
    ).count() == len(degrees)


def test_label_counts_are_shuffled_as_one_row_per_vertex(spark, shuffle_bytes):
    graph = make_graph(spark, random_pairs(1, vertices=2000, edges=20_000))
    training_df = table(
        spark, [(v, f"topic {v % 100}") for v in range(2000)], LABELS_SCHEMA
    )
    cluster_like_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, cluster_like_settings):
        assert len(as_dict(predict_labels(graph, training_df))) == 2000
    assert shuffle_bytes() < 7_000_000
