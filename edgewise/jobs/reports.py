"""Jobs that write several graphs and compare them on the same metrics."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.functions.draws import DEFAULT_SEED
from edgewise.graph import Graph
from edgewise.jobs.inputs import load_link_graph, load_page_graph
from edgewise.jobs.text import adjacency_scan
from edgewise.operators.degrees import degree_lognormal_fit
from edgewise.operators.profile import transitivity_metrics, graph_metrics
from edgewise.plans.scratch import new_scratch_path
from edgewise.sources.folders import Folder
from edgewise.sources.graph_files import read_graph, write_graph
from edgewise.sources.random_graph import lognormal_graph

# Floating-point sums over partitions vary slightly between runs; round for a reproducible fit.
_FIT_DECIMALS = 9


def edge_table_report(spark: SparkSession, paths: str) -> DataFrame:
    """Compare Parquet edge tables with ``src`` and ``dst``, given as comma-separated paths."""
    return _union_metrics(
        (
            Folder(spark, path).name,
            graph_metrics(Graph.from_edges(spark.read.parquet(path))),
        )
        for path in paths.split(",")
    )


def edge_list_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the account, page and adjacency-list graphs as edge lists, and compare them."""
    output_dir = output or new_scratch_path(spark, "pairs")
    graphs = {
        "graph_edges": load_link_graph(spark, data_dir),
        "site_links": load_page_graph(spark, data_dir),
        "adjacency_lines": Graph.from_edges(adjacency_scan(spark, data_dir)),
    }
    for name, graph in graphs.items():
        graph.distinct_edges.write.parquet(f"{output_dir}/{name}")
    return edge_table_report(spark, ",".join(f"{output_dir}/{name}" for name in graphs))


def random_graph_baseline(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Compare the link graph's transitivity with a saved random graph of similar degrees."""
    observed = Graph.from_edges(
        load_link_graph(spark, data_dir).drop_self_loops().edges
    )
    # Counting materializes the links, so the fit and the metrics share one deduplication.
    vertex_count = observed.links.neighbor_counts().count()
    fit = degree_lognormal_fit(observed).filter("direction = 'out'").first()
    baseline = observed
    if fit.vertices:
        mu, sigma = (round(value, _FIT_DECIMALS) for value in (fit.mu, fit.sigma))
        baseline = lognormal_graph(spark, vertex_count, mu, sigma, seed)
    output_dir = output or new_scratch_path(spark, "random")
    write_graph(baseline, output_dir)
    graphs = {"given": observed, "random": read_graph(spark, output_dir)}
    return _union_metrics(
        (name, transitivity_metrics(graph)) for name, graph in graphs.items()
    )


def _union_metrics(metrics: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    named_metrics = (df.select(F.lit(name).alias("graph"), "*") for name, df in metrics)
    return reduce(DataFrame.union, named_metrics)
