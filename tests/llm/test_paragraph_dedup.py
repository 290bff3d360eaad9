from collections import Counter

import numpy as np
import pytest

from edgewise.functions import arrays
from edgewise.llm.minhash import Banding
from edgewise.llm.paragraph_dedup import Settings, remove_repeated_paragraphs
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    PASSAGE,
    make_documents_df,
    replace_random_words,
    random_text,
    read_stored_rows,
)


def assert_matches_brute_force(spark, rows, settings=Settings()):
    deduplicated = brute_force.without_repeated_paragraphs(rows, settings.min_words)
    expected = Counter(
        (doc_id, text and retained_bytes.decode(), spans)
        for (doc_id, text), (retained_bytes, spans) in zip(rows, deduplicated)
    )
    result = remove_repeated_paragraphs(
        make_documents_df(spark, rows), settings
    ).collect()
    assert (
        Counter((r.doc_id, r.text, tuple(map(tuple, r.removed))) for r in result)
        == expected
    )
    assert any(row.removed for row in result)


def test_lsh_collision_rate_matches_tuned_probability():
    banding = Banding.tune(threshold=0.75, recall=0.999, max_hashes=80)
    assert banding == Banding(bands=19, rows=4)
    tokens = arrays.mix64(np.arange(1, 400_001, dtype=np.uint64)).reshape(-1, 80)

    def measure_collision_rate(size):
        slices = (tokens[:, :size], tokens[:, -size:])
        left_keys, right_keys = (
            banding.keys(np.full(len(tokens), size), s.ravel()) for s in slices
        )
        return (left_keys == right_keys).any(axis=1).mean()

    assert measure_collision_rate(70) > 0.997
    assert measure_collision_rate(50) == pytest.approx(
        banding.collision_chance(0.25), abs=0.015
    )


def test_keeps_duplicate_paragraphs_and_passages_only_in_first_document(spark):
    paragraph = random_text("paragraph", 80)
    short_line = random_text("short", 49)
    near_duplicate = paragraph.replace(paragraph.split()[40], "changed")
    texts = [
        f"{paragraph}\n{random_text(1, 90)} {PASSAGE}\n1 {short_line}",
        f"title\n{near_duplicate}\n2 {short_line}",
        f"{random_text(2, 90)} {PASSAGE.replace(' ', chr(10), 30)} end",
        f"{random_text(3, 60)}\n{random_text(3, 60)}",
    ]
    texts = [text.replace("\n1 ", "\n1\n").replace("\n2 ", "\n2\n") for text in texts]
    result = remove_repeated_paragraphs(
        make_documents_df(spark, enumerate(texts))
    ).orderBy("doc_id")
    expected = [
        texts[0],
        f"title\n\n2\n{short_line}",
        f"{random_text(2, 90)}  end",
        texts[3],
    ]
    assert [row.text for row in result.collect()] == expected


@pytest.mark.parametrize("sizes", [(41, 42), (11, 49), (24, 3, 1, 22)])
def test_removes_near_duplicate_passage_of_short_paragraphs(spark, sizes):
    # Synthetic data. Change the last word of each longer line so no 50-word window matches exactly.
    lines = [random_text(f"line {size}", size).split() for size in sizes]
    edited_lines = [
        [*words[:-1], "changed"] if len(words) > 10 else words for words in lines
    ]
    original, edited = (
        "\n\n".join(map(" ".join, passage)) for passage in (lines, edited_lines)
    )
    texts = [original, f"{random_text(1, 70)}\n{edited}\n{random_text(2, 70)}"]
    result = remove_repeated_paragraphs(
        make_documents_df(spark, enumerate(texts))
    ).orderBy("doc_id")
    expected = [original, random_text(1, 70) + "\n\n" * len(sizes) + random_text(2, 70)]
    assert [row.text for row in result.collect()] == expected


def test_keeps_duplicate_lines_when_consecutive_run_is_below_min_words(spark):
    line_a = random_text(1, 30)
    line_b = random_text(2, 30)
    line_c = random_text(3, 19)
    rows = [
        (0, f"{line_a}\nfirst\n{line_b}\nsecond\n{line_c}"),
        (1, f"{random_text(4, 60)}\n{line_a}\n{random_text(5, 60)}"),
        (2, f"{line_a}\nbetween\n{line_b}"),
        *[(3, f"{line_c}\n{line_a}")] * 2,
        (3, f"{random_text(6, 49)}\n{line_b}"),
    ]
    result = remove_repeated_paragraphs(make_documents_df(spark, rows)).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)


def test_matches_brute_force_on_edge_cases(spark):
    assert_matches_brute_force(spark, EDGE_CASE_ROWS)


def test_matches_brute_force_on_sample_tables(spark, sample_dir):
    assert_matches_brute_force(spark, read_stored_rows(sample_dir))


def test_finds_all_duplicates_in_oversized_buckets(spark, in_small_pieces):
    original = random_text("hot", 75)
    texts = [
        f"{random_text(seed, 9)}\n{replace_random_words(original, seed, 1 + seed % 4)}"
        for seed in range(120)
    ]
    texts += [f"{random_text(seed, seed)} {PASSAGE}" for seed in range(60)]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), Settings(60, max_bucket=3)
    )
