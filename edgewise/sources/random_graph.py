"""Distributed random graph generation."""

import math
from statistics import NormalDist

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from edgewise.functions.draws import DEFAULT_SEED, standard_normal, uniform_index
from edgewise.functions.expressions import aliased_columns
from edgewise.graph import Graph
from edgewise.plans.loops import choose_partition_count
from edgewise.plans.scratch import store

# Probability that all samples for a vertex are rejected and it falls back to the maximum degree.
_FALLBACK_PROBABILITY = 1e-12

# When sigma is 0, prevents floating-point error from turning floor(exp(log(d))) into d - 1.
_ROUNDING_MARGIN = 1e-9


def lognormal_graph(
    spark: SparkSession,
    vertex_count: int,
    mu: float = 4.0,
    sigma: float = 1.3,
    seed: int = DEFAULT_SEED,
) -> Graph:
    """Generate a graph with ids 0 to ``vertex_count - 1`` and ``weight`` 1 on every edge.

    Each vertex samples its out-degree as ``floor(exp(mu + sigma * Z))`` until it is below
    `vertex_count`, then picks that many targets uniformly. Parallel edges and self-loops are kept.
    """
    if vertex_count < 1:
        raise ValueError(f"a graph needs at least one vertex, got {vertex_count}")
    if sigma < 0:
        raise ValueError(f"sigma must not be negative, got {sigma}")
    mean_degree = min(vertex_count, math.exp(mu + sigma**2 / 2))
    partition_count = choose_partition_count(spark, int(vertex_count * mean_degree))
    vertices = spark.range(vertex_count, numPartitions=partition_count)
    target = uniform_index(vertex_count, seed, "id", "slot")
    edges = (
        vertices.withColumn("degree", _sample_out_degree(vertex_count, mu, sigma, seed))
        .selectExpr("id", "explode(sequence(0, degree)) AS slot")
        .filter("slot > 0")
        .select(*aliased_columns(src="id", dst=target, weight="1D"))
    )
    # Spark's size estimate ignores the rows added by explode, so it would broadcast tables as
    # large as the full edge set. Materializing the edges gives it accurate size statistics.
    return Graph(vertices, store(edges).rows)


def _sample_out_degree(vertex_count: int, mu: float, sigma: float, seed: int) -> Column:
    """Sample a log-normal out-degree below `vertex_count` using rejection sampling."""
    if sigma == 0:
        return F.lit(min(math.floor(math.exp(mu + _ROUNDING_MARGIN)), vertex_count - 1))
    acceptance_rate = NormalDist(mu, sigma).cdf(math.log(vertex_count))
    if acceptance_rate < 1e-4:
        raise ValueError(
            f"mu={mu}, sigma={sigma} hardly ever give a degree below {vertex_count}"
        )
    max_attempts = math.ceil(-math.log(_FALLBACK_PROBABILITY) / acceptance_rate)
    samples = F.transform(
        F.sequence(F.lit(1), F.lit(max_attempts)),
        lambda attempt: F.floor(
            F.exp(mu + sigma * standard_normal(seed, "id", attempt))
        ),
    )
    accepted = F.filter(samples, lambda degree: degree < vertex_count)
    return F.coalesce(F.get(accepted, 0), F.lit(vertex_count - 1))
