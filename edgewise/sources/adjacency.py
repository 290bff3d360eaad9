"""Adjacency list text format: one ``head:n1,n2`` line per source vertex and its targets.

A second colon and anything after it are ignored. Trailing empty entries are dropped and
other empty entries are preserved. Ids are read verbatim, without trimming or case folding.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.errors import MalformedLineError
from edgewise.functions.expressions import aliased_columns
from edgewise.functions.text import split_fields
from edgewise.plans.skew import HotKeys
from edgewise.sources.text import read_lines, write_lines

OnMalformed = Literal["skip", "fail"]

IS_WELL_FORMED = "status = 'ok'"
IS_MALFORMED = "status <> 'ok'"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``value`` column, adding ``status``, ``id`` and ``neighbors``.

    The status is 'no_colon', 'no_list' or 'ok'. The other two columns are null unless it is 'ok'.
    """
    parts = F.split("value", ":", 3)
    head, entries = F.get(parts, 0), F.get(parts, 1)
    status = (
        F.when(entries.isNull(), "no_colon")
        .when(entries == "", "no_list")
        .otherwise("ok")
    )
    return lines.withColumns(
        {
            "status": status,
            "id": F.when(entries != "", head),
            "neighbors": F.when(entries != "", split_fields(entries, ",")),
        }
    )


def read_adjacency(
    spark: SparkSession,
    path: str,
    on_malformed: OnMalformed = "fail",
    quarantine: str | None = None,
) -> DataFrame:
    """Read the well-formed lines of a text folder as ``(id, neighbors)`` rows.

    Malformed lines are written to the new text folder `quarantine`, if one is given.
    They then raise `MalformedLineError`, unless `on_malformed` is "skip".
    """
    if on_malformed not in ("skip", "fail"):
        raise ValueError(f"on_malformed must be 'skip' or 'fail', got {on_malformed!r}")
    parsed = parse_lines(read_lines(spark, path))
    malformed = parsed.filter(IS_MALFORMED)
    if quarantine:
        write_lines(malformed, quarantine)
    if on_malformed == "fail" and (line := malformed.select("status", "value").first()):
        raise MalformedLineError(
            f"{path} holds a line with {line.status}: {line.value!r}"
        )
    return parsed.filter(IS_WELL_FORMED).select("id", "neighbors")


def adjacency_edges(adjacency: DataFrame) -> DataFrame:
    """Explode ``(id, neighbors)`` rows into ``(src, dst)`` edges, keeping duplicates."""
    return adjacency.selectExpr("id AS src", "explode(neighbors) AS dst")


def write_adjacency(adjacency: DataFrame, path: str) -> None:
    """Write ``(id, neighbors)`` rows to a new text folder, skipping rows with no neighbors."""
    line = "concat(id, ':', array_join(CAST(neighbors AS array<string>), ','))"
    write_lines(
        adjacency.filter("size(neighbors) > 0").select(*aliased_columns(value=line)),
        path,
    )


def audit_lines(lines: DataFrame) -> DataFrame:
    """Report data quality issues for each ``(line_id, value)`` row.

    Returns the ``status`` and, for well-formed lines, the source vertex (``head``), the number of
    ``entries``, how many of them never appear as a head (``unknown_entries``), and whether
    another line has the same head (``repeated_head``).
    """
    # Position 0 holds the line's head, so one join looks up both heads and entries.
    parsed = parse_lines(lines)
    names = parsed.selectExpr(
        "line_id",
        "status",
        "posexplode_outer(array_prepend(neighbors, id)) AS (position, name)",
    )
    head_counts = (
        parsed.filter(IS_WELL_FORMED)
        .groupBy(*aliased_columns(name="id"))
        .agg(*aliased_columns(lines="count(1)"))
    )
    hot_keys = HotKeys.find(names, "name")
    return (
        hot_keys.join(names, head_counts, "name", "left", by=["line_id", "position"])
        .groupBy("line_id", "status")
        .agg(
            *aliased_columns(
                head="max(name) FILTER (WHERE position = 0)",
                entries="bigint(max(position))",
                unknown_entries="sum(int(position > 0 AND lines IS NULL))",
                repeated_head="any(lines > 1) FILTER (WHERE position = 0)",
            )
        )
    )
