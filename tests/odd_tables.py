"""Generate a small directory of tables containing synthetic edge-case rows for tests."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from edgewise.sources import tables
from tests.helpers import INF, NAN, random_pairs

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

LARGE_ID = 2**61
START_TIME = datetime(2024, 1, 1)

ADJACENCY_LINES = [
    *(
        "a:b,c",
        "a:b,c",
        "b:c,c,a",
        "c:a,,d,,",
        "d:a:b,c",
        "a:e",
        "e:,",
        "x_y:a,x_y",
        ":a",
        "f:,a",
    ),
    *("A:a, a,a ", "007:7,007", "é:e\u0301,é,🌱", "🌱:é", "g:a\rh:g,a", "i:h\n"),
    *("", " ", "# note", "a", "a:", "a::b", ":"),
]

TEXT_LINES = [
    *(
        "a b",
        "a b",
        "a  b",
        " a",
        "a  ",
        "",
        "  ",
        "a\tb",
        "A a",
        '(a,1) "q"',
        "x\u00a0y\u2028z",
    ),
    *("é e\u0301 🌱", "one\rtwo\r\nthree\n", "end\r", "\ufeffmark", "w" * 70_000),
]


def _build_edge_case_rows():
    rng = random.Random(7)

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def random_timestamp():
        return maybe_null(START_TIME + timedelta(hours=rng.randrange(72)))

    pairs = random_pairs(1, vertices=24, edges=150, hub_share=0.3)
    pairs += [(-5, LARGE_ID), (LARGE_ID, 1), (1, -5), (40, 41), (50, 50)]
    pairs += [(60, None), (None, 3), (None, None)]
    edges = [
        (*pair, maybe_null(rng.randint(1, 4)), random_timestamp())
        for pair in pairs + pairs[::3]
    ]
    edges += edges[:5] * 10
    changes = [
        (
            change_id,
            *rng.choice(pairs + [(70, 2), (2, 71), (72, 73)] * 9),
            op,
            maybe_null(9),
            random_timestamp(),
        )
        for change_id, op in enumerate(
            ["put", "delete"] * 40 + [None, "", "PUT", "delete ", "touch"]
        )
    ]
    changes += [
        (200, 80, 81, "put", 1, START_TIME),
        (201, 80, 81, "delete", 5, START_TIME),
    ]
    scores = [None, NAN, INF, -INF, -1.5, 0.0, 2.0, 2.0, 3.25, 7.5]
    kinds = [None, "person", "person", "bot", "Person"]
    topics = [None, "art", "Art", "zoo", "é", "\uffff", "🌱"]
    weights = [None, NAN, INF, -INF, 0.0, 0.0, 0.25, 1.0, 1.0, 2.0, 2.0, 5.5]
    weighted_edges = [
        (*pair, rng.choice(weights)) for pair in random_pairs(2, 14, 50) * 2
    ]
    weighted_edges += [
        (1, 30, 2.0),
        (30, 31, -3.0),
        (90, 91, -1.0),
        (91, 90, 0.5),
        (91, 1, 1.0),
    ]
    weighted_edges += [(1, 32, NAN), (None, 1, 1.0), (33, None, 1.0)]
    site_links = [(1, *pair) for pair in random_pairs(3, 8, 16) * 2]
    site_links += [
        (2, 10, 11),
        (2, 10, 12),
        (2, 11, 3),
        (3, 20, 20),
        (4, 21, None),
        (5, 10, 11),
    ]
    return {
        tables.GRAPH_EDGES.name: edges,
        tables.GRAPH_VERTICES.name: [
            (
                vertex,
                rng.choice([None, "", " é "]),
                rng.choice(kinds),
                rng.choice(scores),
            )
            for vertex in [*range(2, 30), LARGE_ID, 60]
        ],
        tables.EDGE_CHANGES.name: changes + changes[::4],
        tables.VERTEX_LABELS.name: [
            (rng.randrange(35), rng.choice(topics)) for _ in range(25)
        ],
        tables.WEIGHTED_EDGES.name: weighted_edges,
        tables.LANDMARKS.name: [(0, "hub"), (1, None), (50, "loop"), (999, "retired")],
        tables.SITE_LINKS.name: site_links,
        tables.ADJACENCY_LINES.name: list(enumerate(ADJACENCY_LINES)),
        tables.TEXT_LINES.name: list(enumerate(TEXT_LINES)),
        tables.DOCUMENTS.name: [(text,) for text in ["\ufefffirst", None, *TEXT_LINES]],
    }


def write_edge_case_tables(output_dir, empty=False):
    """Write each table as Parquet with edge-case rows (none if `empty`) and return the directory."""
    rows_by_table = _build_edge_case_rows()
    for table in vars(tables).values():
        if isinstance(table, tables.Table):
            schema = pa.schema(
                {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
            )
            rows = [] if empty else rows_by_table[table.name]
            records = [dict(zip(table.columns, row)) for row in rows]
            pq.write_table(
                pa.Table.from_pylist(records, schema),
                output_dir / f"{table.name}.parquet",
            )
    return str(output_dir)
