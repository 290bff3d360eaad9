"""Parquet input tables for the jobs, and their schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from edgewise.schema import ID_TYPES, require_columns
from edgewise.sources.folders import Folder


@dataclass(frozen=True)
class Table:
    """A table stored as a ``<name>.parquet`` file or folder in a data directory.

    Its `optional` columns may be missing unless a job requires them. If the data directory is a
    stored graph, the table is resolved by its `name_in_graph`.
    """

    name: str
    columns: dict[str, str]
    optional: tuple[str, ...] = ()
    name_in_graph: str | None = None

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.columns.items()
        )

    def folder(self, spark: SparkSession, data_dir: str) -> Folder:
        """Return the table's location, or its default location if it does not exist."""
        default_location = Folder(spark, f"{data_dir}/{self.name}.parquet")
        if self.name_in_graph and not default_location.exists():
            graph_location = Folder(spark, f"{data_dir}/{self.name_in_graph}")
            return graph_location if graph_location.exists() else default_location
        return default_location

    def check(self, rows: DataFrame, *needed: str) -> list[str]:
        """Raise `SchemaError` for missing or mistyped columns; return the declared ones present."""
        skipped = set(self.optional) - {*rows.columns, *needed}
        expected = {
            name: dtype for name, dtype in self.columns.items() if name not in skipped
        }
        if self.name_in_graph:
            expected |= dict.fromkeys(expected.keys() & {"id", "src", "dst"}, ID_TYPES)
        require_columns(rows, self.name, **expected)
        return list(expected)

    def read(self, spark: SparkSession, data_dir: str, *needed: str) -> DataFrame:
        """Read the table's declared columns, treating optional columns in `needed` as required."""
        rows = spark.read.parquet(self.folder(spark, data_dir).path)
        return rows.selectExpr(*self.check(rows, *needed))


# Raw log of directed links between accounts, with duplicates and nulls. Ids may also be strings.
GRAPH_EDGES = Table(
    "graph_edges",
    {"src": "bigint", "dst": "bigint", "strength": "int", "seen_at": "timestamp_ntz"},
    optional=("strength", "seen_at"),
    name_in_graph="edges",
)

# Account dimension table. Ids are unique, but an account referenced by an edge may be missing.
GRAPH_VERTICES = Table(
    "graph_vertices",
    {"id": "bigint", "name": "string", "kind": "string", "score": "double"},
    optional=("name", "kind", "score"),
    name_in_graph="vertices",
)

# Change log of later edge updates. Valid ops are 'put' and 'delete'; events may be duplicated.
EDGE_CHANGES = Table(
    "edge_changes",
    {
        "change_id": "bigint",
        "src": "bigint",
        "dst": "bigint",
        "op": "string",
        "strength": "int",
        "changed_at": "timestamp_ntz",
    },
)

# Topic labels for a subset of accounts. An account may have multiple labels.
VERTEX_LABELS = Table("vertex_labels", {"id": "bigint", "label": "string"})

# A routing network of directed edges, in the same id space as the accounts.
WEIGHTED_EDGES = Table(
    "weighted_edges",
    {"src": "bigint", "dst": "bigint", "weight": "double"},
    name_in_graph="edges",
)

# A small set of vertices of interest.
LANDMARKS = Table("landmarks", {"id": "bigint", "name": "string"})

# Crawled links between the pages of small sites; broken links have a null dst.
SITE_LINKS = Table(
    "site_links",
    {"site_id": "bigint", "src": "bigint", "dst": "bigint"},
    optional=("site_id",),
)

# Text inputs: adjacency list lines, plain text lines and full documents.
_LINES = {"line_id": "bigint", "value": "string"}
ADJACENCY_LINES = Table("adjacency_lines", _LINES, optional=("line_id",))
TEXT_LINES = Table("text_lines", _LINES, optional=("line_id",))
DOCUMENTS = Table("documents", {"text": "string"})
