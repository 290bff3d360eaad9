"""Cluster near-duplicates from the links found by each task, without materializing all links."""

import numpy as np
from pyspark.sql import DataFrame

from edgewise.functions.expressions import aliased_columns
from edgewise.functions.forest import union_links
from edgewise.links import Links
from edgewise.llm.tasks import store_and_release_shuffles, prepare_for_skew_join
from edgewise.operators.components import find_component_roots
from edgewise.plans.batches import Columns
from edgewise.plans.relational import union_by_name

TALLY_SCHEMA = "id bigint, links bigint, root bigint"


class LinkTally:
    """Accumulates links as a count per member and a spanning forest.

    A member represents `copies` identical rows, so links to it are weighted by that count.
    """

    def __init__(self, ids: np.ndarray, copies: np.ndarray):
        self._ids, self._copies = ids, copies
        self._links = np.zeros(len(ids), np.int64)
        self._root = np.arange(len(ids))

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        """Record links between the members at indices `a` and `b`. Add each pair only once."""
        np.add.at(self._links, a, self._copies[b])
        np.add.at(self._links, b, self._copies[a])
        self._root = union_links(self._root, a, b)

    def columns(self) -> Columns:
        """Return `TALLY_SCHEMA` columns with one row per linked member."""
        linked = np.flatnonzero(self._links)
        root = self._ids[self._root[linked]]
        return {"id": self._ids[linked], "links": self._links[linked], "root": root}


def resolve_roots(tallies: DataFrame) -> DataFrame:
    """Return ``(id, root)`` per linked member, where ``root`` represents its connected component."""
    forest = tallies.filter("id <> root").select(
        *aliased_columns(a="least(id, root)", b="greatest(id, root)")
    )
    return find_component_roots(Links.store(forest.distinct())).rows


def assign_components(members: DataFrame, tallies: DataFrame) -> DataFrame:
    """Assign ``(id, first_id)`` members to connected components using the links in `tallies`.

    Returns ``(id, links, root, component_id)`` for every member. ``root`` is the component's
    representative member, and ``component_id`` is its smallest ``first_id``.
    """
    tallies = store_and_release_shuffles(tallies).rows
    roots = resolve_roots(tallies)
    combined = union_by_name(
        members.select("id", "first_id"), tallies.select("id", "links"), roots
    )
    agg_exprs = aliased_columns(
        first_id="min(first_id)", links="nvl(sum(links), 0)", root="nvl(min(root), id)"
    )
    per_member = combined.groupBy("id").agg(*agg_exprs)
    component_ids = per_member.groupBy("root").agg(
        *aliased_columns(component_id="min(first_id)")
    )
    return per_member.join(prepare_for_skew_join(component_ids), "root").select(
        "id", "links", "root", "component_id"
    )
