"""The undirected view of a graph."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions.expressions import aliased_columns, stack
from edgewise.plans.scratch import StoredTable, store
from edgewise.plans.skew import HotKeys


def to_undirected_links(edges: DataFrame) -> DataFrame:
    """Return one row per link ``a < b``, with flags ``a_to_b``, ``b_to_a`` and their sum ``ways``."""
    return (
        edges.filter("src <> dst")
        .groupBy(*aliased_columns(a="least(src, dst)", b="greatest(src, dst)"))
        .agg(*aliased_columns(a_to_b="any(src < dst)", b_to_a="any(src > dst)"))
        .withColumn("ways", F.expr("int(a_to_b) + int(b_to_a)"))
    )


def symmetrize(links: DataFrame, *columns: str) -> DataFrame:
    """Expand each ``(a, b)`` into a ``(src, dst)`` row per direction, keeping `columns`."""
    return links.select(
        stack({"src": "a", "dst": "b"}, {"src": "b", "dst": "a"}), *columns
    )


def to_directed_edges(links: DataFrame) -> DataFrame:
    """Recover the distinct ``(src, dst)`` edges from the output of `to_undirected_links`."""
    forward = {"src": "a", "dst": "b", "is_edge": "a_to_b"}
    reverse = {"src": "b", "dst": "a", "is_edge": "b_to_a"}
    return links.select(stack(forward, reverse)).filter("is_edge").drop("is_edge")


@dataclass(frozen=True)
class Links:
    """Distinct pairs ``a < b`` that are cheap to re-read, and the hubs among their endpoints."""

    rows: DataFrame
    count: int
    hubs: HotKeys
    stored: StoredTable | None = None

    @classmethod
    def store(cls, rows: DataFrame) -> Links:
        """Materialize the pairs so that they are computed only once."""
        stored = store(rows)
        return cls(stored.rows, stored.count, stored.hot_keys("a", "b"), stored)

    def ends(self) -> DataFrame:
        """Return two ``(id)`` rows per link, one for each endpoint."""
        return self.rows.selectExpr("explode(array(a, b)) AS id")

    def neighbor_counts(self) -> DataFrame:
        """Return the degree of every linked vertex as ``(id, neighbors)``."""
        return self.ends().groupBy("id").agg(*aliased_columns(neighbors="count(1)"))
