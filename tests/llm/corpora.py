"""Small test corpora. All text is synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the operators also use, included to test for name collisions.
CLASHING_COLUMNS = (
    "block",
    "component_id",
    "count",
    "cut",
    "digest",
    "doc_key",
    "found",
    "group",
    "held_out",
    "id",
    "kept",
    "n_words",
    "offset",
    "removed",
    "score",
    "start",
    "text_hash",
)


def random_text(seed, num_words, alphabet="abcdefghé"):
    """Generate random words. Texts from different seeds overlap only by chance."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(5)}"
    return " ".join(words)


PASSAGE = random_text("passage", 70)

BENCHMARK_ROWS = [
    (2, random_text("question", 14)),
    (10, random_text("question", 14)),
    (10, random_text("question", 14)),
    (3, "Short, ITEM!"),
    (None, random_text("nameless", 10)),
    (4, None),
    (5, " ... "),
]

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "12 34 !!"),
    (5, "x"),
    (6, "X"),
    (7, "short item"),
    (8, "É\x00é 𝒳  <|endoftext|> İI"),
    (9, random_text(9, 90)),
    (9, random_text(9, 90)),
    (9, random_text("same id", 80)),
    (None, random_text(9, 90)),
    (None, random_text("no id", 60)),
    (None, None),
    (-(2**62), f"{random_text(11, 30)} {PASSAGE} {random_text(12, 80)}"),
    (
        2**62,
        f"{random_text(13, 100)}\n{random_text(14, 9)} {PASSAGE}\nUnder the MIT license, CC-BY-NC.",
    ),
    (
        15,
        f"{random_text(15, 20)} {random_text('question', 12).upper()}. {random_text('nameless', 10)}",
    ),
    (16, replace_random_words(random_text(9, 90), 16, 1)),
    (17, "a" * 3000),
    (18, random_text(18, 160_000)),
]


def make_document_table(rows):
    """Build an Arrow table from ``(doc_id, text)`` rows, adding metadata and `CLASHING_COLUMNS`."""
    texts = [text for _, text in rows]
    languages = [None if index % 7 == 6 else "en" for index in range(len(rows))]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(languages, pa.string()),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array(
            [text if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return pa.table(
        columns | {name: pa.repeat("mine", len(rows)) for name in CLASHING_COLUMNS}
    )


def make_documents_df(spark, rows):
    return spark.createDataFrame(make_document_table(list(rows))).coalesce(3)


def write_corpus(output_dir, empty=False):
    item_ids, texts = zip(*BENCHMARK_ROWS)
    embedding = pa.array([[1, 0], [2, 0], None], pa.list_(pa.float32()))
    tables = {
        "documents": make_document_table(EDGE_CASE_ROWS),
        "benchmark": pa.table({"item_id": item_ids, "text": texts}),
        "embeddings": pa.table(
            {"vec_id": [1, 2, 3], "embedding": embedding, "label": [0, 0, 0]}
        ),
    }
    for name, table in tables.items():
        pq.write_table(table[:0] if empty else table, output_dir / f"{name}.parquet")
    return str(output_dir)


def read_stored_rows(data_dir, table_name="documents", columns=("doc_id", "text")):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def collect_multiset(df):
    """Collect a DataFrame as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, df.collect()))
