"""Vertex label prediction from the labels in the one- and two-hop neighborhood."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions.expressions import aliased_columns
from edgewise.graph import Graph
from edgewise.learning.logistic import fit_logistic
from edgewise.links import Links, symmetrize
from edgewise.plans.relational import union_by_name
from edgewise.plans.scratch import store

FEATURES = ("near", "far", "prior")

# Vote weights are decimals so that their sum does not depend on row order. A vote split
# across a trillion neighbors still has five significant digits in this type.
_VOTE_WEIGHT_TYPE = "decimal(18, 17)"

# Shares are scaled to this range because the fit quantizes features to one decimal place.
_FULL_SHARE = 4


def predict_labels(graph: Graph, training: DataFrame) -> DataFrame:
    """Return ``(id, predicted)`` for every vertex, trained on at most one ``(id, label)`` each.

    A single model scores (vertex, label) pairs, so it supports any number of labels. Its
    features are:

    - ``near``: the label's share among the vertex's labelled neighbors;
    - ``far``: its share among their neighbors, with one vote per direct neighbor;
    - ``prior``: the log of its overall frequency.

    No feature uses the vertex's own label. With no labels nearby, the most frequent is predicted.
    """
    own_labels = training.selectExpr("id", "label AS own")
    vertices = store(graph.vertex_ids.join(own_labels, "id", "left")).rows
    labelled = vertices.filter("own IS NOT NULL")
    priors = store(
        labelled.groupBy(*aliased_columns(label="own")).agg(
            *aliased_columns(prior="ln(count(1))")
        )
    ).rows
    features = store(_neighbor_label_features(graph.links, labelled))
    candidates = features.hot_keys("label").join(
        features.rows, priors, "label", by=["id"]
    )
    model = fit_logistic(candidates.filter("own IS NOT NULL"), FEATURES, "label = own")
    best_label = F.min(F.struct(-model.log_odds(), "label")).label
    fallback_label = priors.orderBy(F.desc("prior"), "label").select("label").limit(1)
    predictions = candidates.groupBy("id").agg(best_label.alias("choice"))
    return vertices.join(predictions, "id", "left").select(
        "id", F.coalesce("choice", fallback_label.scalar()).alias("predicted")
    )


def accuracy(predictions: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Return one ``(vertices, accuracy)`` row over predictions with a known ``(id, label)``."""
    metrics = aliased_columns(
        vertices="count(1)", accuracy="avg(int(predicted <=> label))"
    )
    return predictions.join(ground_truth, "id").agg(*metrics)


def distribute_votes(label_counts: DataFrame, *extra_exprs: str) -> DataFrame:
    """Split each vertex's vote evenly across its ``neighbors``, ``near`` of which have ``label``."""
    return label_counts.selectExpr(
        "id",
        "label",
        f"CAST(near / neighbors AS {_VOTE_WEIGHT_TYPE}) AS voices",
        f"CAST(1 / neighbors AS {_VOTE_WEIGHT_TYPE}) AS one_voice",
        *extra_exprs,
    )


def _neighbor_label_features(links: Links, labelled: DataFrame) -> DataFrame:
    """Return ``(id, label, own, near, far)`` for the labels within two hops of each vertex."""
    edges = symmetrize(links.rows)
    counts = (
        links.hubs.join(edges, labelled.toDF("src", "label"), "src")
        .groupBy(*aliased_columns(id="dst"), "label")
        .agg(*aliased_columns(near="count(1)"))
    )
    # Pack a vertex's label counts into one row per neighbor, and explode it after the shuffle.
    per_vertex = counts.join(links.neighbor_counts(), "id").groupBy("id", "neighbors")
    histogram_expr = "map_from_entries(sort_array(collect_list((label, near))))"
    histograms = store(per_vertex.agg(*aliased_columns(counts=histogram_expr))).rows
    neighbor_messages = links.hubs.join(
        edges, histograms.withColumnRenamed("id", "src"), "src"
    )
    neighbor_messages = neighbor_messages.selectExpr("dst AS id", "counts", "neighbors")
    messages = union_by_name(histograms.drop("neighbors"), neighbor_messages)
    return links.hubs.aggregate(messages, "id", partial(_label_shares, labelled))


def _label_shares(labelled: DataFrame, heard: DataFrame) -> DataFrame:
    """Compute shares from ``(id, counts, neighbors)``; a vertex's own row has null ``neighbors``."""
    per_label = heard.selectExpr("id", "neighbors", "explode(counts) AS (label, near)")
    totals = {
        name: f"coalesce(sum({name}), 0)" for name in ("near", "voices", "one_voice")
    }
    # Smoothing constants in the denominators shrink shares that are based on few observations.
    shares = {
        "near": f"{_FULL_SHARE} * near / (sum(near) OVER (PARTITION BY id) + 1D)",
        "far": f"{_FULL_SHARE} * far / (sum(far) OVER (PARTITION BY id) + 0.05D)",
    }
    return (
        distribute_votes(per_label, "if(neighbors IS NULL, near, 0) AS near")
        .groupBy("id", "label")
        .agg(*aliased_columns(**totals))
        .join(labelled, "id", "left")
        .withColumn("far", F.expr("voices - if(label <=> own, one_voice, 0)"))
        .filter("near > 0 OR far > 0")
        .select("id", "label", "own", *aliased_columns(**shares))
    )
