"""A directed multigraph backed by vertex and edge DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.functions.draws import DEFAULT_SEED, validate_sampling_rate, uniform
from edgewise.functions.expressions import (
    Expression,
    as_column,
    as_columns,
    aliased_columns,
)
from edgewise.links import Links, to_directed_edges, to_undirected_links
from edgewise.plans.relational import union_by_name
from edgewise.plans.skew import HotKeys
from edgewise.schema import edge_id_type, other_columns, require_columns

VertexId = int | str
Pairs = Iterable[tuple[VertexId, VertexId]]

NON_NULL_ENDPOINTS = "src IS NOT NULL AND dst IS NOT NULL"


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """Return two ``(id)`` rows per edge, one for each endpoint."""
    return edges.selectExpr("explode(array(src, dst)) AS id")


def edges_from_pairs(spark: SparkSession, pairs: Pairs) -> DataFrame:
    """Create an edge DataFrame from in-memory ``(src, dst)`` pairs."""
    pairs = list(pairs)
    id_type = (
        "string"
        if any(isinstance(endpoint, str) for pair in pairs for endpoint in pair)
        else "bigint"
    )
    return spark.createDataFrame(pairs, f"src {id_type}, dst {id_type}")


def union_edges(
    spark: SparkSession, sources: Mapping[str, DataFrame | Pairs]
) -> DataFrame:
    """Union named edge DataFrames or lists of pairs into ``(src, dst, origin)`` rows."""
    if not sources:
        raise ValueError("there is no edge list to combine")
    edge_dfs = {
        origin: (
            edges if isinstance(edges, DataFrame) else edges_from_pairs(spark, edges)
        )
        for origin, edges in sources.items()
    }
    id_type = edge_id_type(next(iter(edge_dfs.values())))
    tagged_dfs = []
    for origin, edges in edge_dfs.items():
        require_columns(edges, origin, src=id_type, dst=id_type)
        tagged_dfs.append(edges.select("src", "dst", F.lit(origin).alias("origin")))
    return reduce(DataFrame.unionByName, tagged_dfs).filter(NON_NULL_ENDPOINTS)


@dataclass(frozen=True)
class Graph:
    """A graph of vertices ``(id, ...)`` and edges ``(src, dst, ...)``, with BIGINT or STRING ids.

    Vertex ids must be unique and every edge endpoint must be a vertex; use `from_edges` to
    build a valid graph from raw tables. Parallel edges and self-loops are allowed.

    `register` contains at least the vertices that have attributes or are isolated, and
    defaults to all vertices. Operators that already scan the edges use it instead of
    `vertices`, which may require an extra edge scan to compute.
    """

    vertices: DataFrame
    edges: DataFrame
    register: DataFrame | None = None

    def __post_init__(self) -> None:
        require_columns(self.vertices, "vertices", id=edge_id_type(self.edges))
        if self.register is None:
            object.__setattr__(self, "register", self.vertices)

    @classmethod
    def from_edges(
        cls,
        edges: DataFrame,
        vertices: DataFrame | None = None,
        defaults: Mapping[str, Any] | None = None,
    ) -> Graph:
        """Build a graph from an edge DataFrame, dropping rows with a null endpoint.

        The vertex set is the edge endpoints plus the ids in `vertices`, which must be unique.
        `defaults` supplies attribute values for endpoints missing from `vertices`.
        """
        id_type = edge_id_type(edges)
        edges = edges.filter(NON_NULL_ENDPOINTS)
        endpoints = edge_endpoints(edges)
        explicit_vertices = endpoints.limit(0) if vertices is None else vertices
        require_columns(explicit_vertices, "vertices", id=id_type)
        explicit_vertices = explicit_vertices.filter("id IS NOT NULL")
        if explicit_vertices.columns == ["id"] and not defaults:
            return cls(
                endpoints.union(explicit_vertices).distinct(),
                edges,
                register=explicit_vertices,
            )
        default_columns = {
            name: F.lit(value) for name, value in (defaults or {}).items()
        }
        inferred_vertices = (
            endpoints.distinct()
            .join(explicit_vertices, "id", "anti")
            .withColumns(default_columns)
        )
        return cls(
            union_by_name(explicit_vertices, inferred_vertices),
            edges,
            register=None if defaults else explicit_vertices,
        )

    @classmethod
    def from_pairs(cls, spark: SparkSession, pairs: Pairs) -> Graph:
        """Build a graph from in-memory ``(src, dst)`` pairs."""
        return cls.from_edges(edges_from_pairs(spark, pairs))

    @property
    def id_type(self) -> str:
        """The SQL type of the vertex ids."""
        return edge_id_type(self.edges)

    @property
    def vertex_ids(self) -> DataFrame:
        """One ``(id)`` row per vertex."""
        return self.vertices.select("id")

    @property
    def ids_beside_links(self) -> DataFrame:
        """``(id)`` rows for at least the vertices missing from `links`; may contain duplicates."""
        self_loop_ids = self.edges.filter("src = dst").select("src").distinct()
        return self.register.select("id").union(self_loop_ids)

    @property
    def distinct_edges(self) -> DataFrame:
        """Distinct ``(src, dst)`` pairs. Reuses `links`, if materialized, to avoid a shuffle."""
        pairs = self.edges.select("src", "dst")
        if not self._has_links():
            return pairs.distinct()
        return to_directed_edges(self.links.rows).union(
            pairs.filter("src = dst").distinct()
        )

    @property
    def links(self) -> Links:
        """The undirected edges, excluding self-loops. Computed unless already materialized."""
        if not self._has_links():
            vars(self)["_links"] = Links.store(to_undirected_links(self.edges))
        return vars(self)["_links"]

    def _has_links(self) -> bool:
        return "_links" in vars(self) and vars(self)["_links"].stored.exists()

    @cached_property
    def hubs(self) -> HotKeys:
        """Hot keys: vertices with too many edges for one task. Computed on first access."""
        return HotKeys.find(self.edges, "src", "dst")

    def vertex_count(self) -> DataFrame:
        """Return the vertex count as a single ``(vertices)`` row."""
        return self.vertices.agg(*aliased_columns(vertices="count(1)"))

    def isolated_vertices(self) -> DataFrame:
        """Return ``(id)`` for each vertex with no incident edges."""
        return self.vertex_ids.join(edge_endpoints(self.edges).distinct(), "id", "anti")

    def map_vertices(self, **attributes: Expression) -> Graph:
        """Add or recompute vertex attributes."""
        _check_no_key_overwrite(attributes, "id")
        return Graph(self.vertices.withColumns(as_columns(attributes)), self.edges)

    def map_edges(self, **attributes: Expression) -> Graph:
        """Add or recompute edge attributes."""
        _check_no_key_overwrite(attributes, "src", "dst")
        return replace(self, edges=self.edges.withColumns(as_columns(attributes)))

    def join_vertices(self, attributes_df: DataFrame, **defaults: Any) -> Graph:
        """Left-join vertex attributes from a DataFrame with at most one row per ``id``.

        Missing or null values fall back to the vertex's existing attribute of the
        same name, then to the constant or Column given in `defaults`.
        """
        temp_names = {
            name: f"_new_{name}" for name in other_columns(attributes_df, "id")
        }
        merged_columns = {}
        for name, temp_name in temp_names.items():
            existing = [name] if name in self.vertices.columns else []
            merged_columns[name] = F.coalesce(
                temp_name, *existing, F.lit(defaults.get(name))
            )
        joined = self.vertices.join(
            attributes_df.withColumnsRenamed(temp_names), "id", "left"
        )
        return Graph(
            joined.withColumns(merged_columns).drop(*temp_names.values()), self.edges
        )

    def triplets(self) -> DataFrame:
        """Return the edges with their endpoint attributes as ``src_attr`` and ``dst_attr``."""
        attributes = F.struct(*other_columns(self.vertices, "id"))
        edges = self.edges
        if self.hubs:
            # Duplicate edges hash to the same value, so salt them with their input partition id.
            edges = edges.withColumn("_partition", F.spark_partition_id())
        for endpoint in ("src", "dst"):
            lookup = self.register.select(
                *aliased_columns(**{endpoint: "id", f"{endpoint}_attr": attributes})
            )
            edges = self.hubs.join(
                edges, lookup, endpoint, "left", by=["src", "dst", "_partition"]
            )
        return edges.select(*self.edges.columns, "src_attr", "dst_attr")

    def filter_edges(self, condition: Expression) -> Graph:
        """Filter edges by a condition on the edge columns. All vertices are retained."""
        return Graph(self.vertices, self.edges.filter(as_column(condition)))

    def subgraph(self, condition: Expression) -> Graph:
        """Filter edges by a condition on the `triplets` columns. All vertices are retained."""
        filtered_triplets = self.triplets().filter(as_column(condition))
        return Graph(self.vertices, filtered_triplets.select(*self.edges.columns))

    def drop_self_loops(self) -> Graph:
        """Remove edges from a vertex to itself."""
        filtered_graph = self.filter_edges("src <> dst")
        if self._has_links():
            vars(filtered_graph)["_links"] = self.links
        return filtered_graph

    def sample_edges(self, p: float, seed: int = DEFAULT_SEED) -> Graph:
        """Keep each directed pair with probability `p`; parallel edges are sampled together."""
        validate_sampling_rate(p)
        return self.filter_edges(uniform(seed, "src", "dst") < p)

    def merge_edges(self, **aggregations: Expression) -> Graph:
        """Merge parallel edges into one edge per ``(src, dst)`` pair.

        `aggregations` are computed over each group of parallel edges. If none are given,
        one edge is kept with all its attributes, chosen deterministically by content hash.
        """
        if not aggregations:
            columns = other_columns(self.edges, "src", "dst")
            if not columns:
                return replace(self, edges=self.distinct_edges)
            content_hash = F.xxhash64(*columns, *map(F.isnull, columns))
            aggregations = {name: F.min_by(name, content_hash) for name in columns}
        return replace(
            self,
            edges=self.edges.groupBy("src", "dst").agg(
                *aliased_columns(**aggregations)
            ),
        )


def _check_no_key_overwrite(
    attributes: Mapping[str, Expression], *key_columns: str
) -> None:
    if conflicts := sorted(attributes.keys() & key_columns):
        raise ValueError(
            f"{', '.join(conflicts)} identifies a row and cannot be recomputed"
        )
