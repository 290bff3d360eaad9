import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from edgewise.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_groups,
)
from edgewise.llm.set_join import Limits, skip_blocks
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    PASSAGE,
    collect_multiset,
    make_documents_df,
    replace_random_words,
    random_text,
)


@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(1, 6), st.integers(1, 8)), min_size=1
    )
)
def test_block_skipping_matches_full_scan(entries):
    pairs = [
        pair for batch in skip_blocks(*np.array(entries).T) for pair in zip(*batch)
    ]
    assert sorted(pairs) == [
        (probe, entry)
        for probe, (probe_list, probe_size, probe_max_size) in enumerate(entries)
        for entry, (entry_list, size, max_size) in enumerate(entries)
        if probe_list == entry_list
        and size <= min(probe_size, probe_max_size)
        and probe_size <= max_size
    ]


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = random_text(0, 20).split()
    rows = [
        (doc_id, " ".join(words[:size])) for doc_id, size in enumerate((20, 16, 13, 10))
    ]
    expected = [(0, 16, 0, 1), (1, 12, 0, 2), (2, 9, 0, 1), (3, 6, 3, 0)]
    assert collect_multiset(jaccard_groups(make_documents_df(spark, rows))) == Counter(
        expected
    )


def test_edge_case_rows_match_brute_force(odd_docs):
    assert collect_multiset(jaccard_groups(odd_docs)) == brute_force.jaccard_groups(
        EDGE_CASE_ROWS
    )


def test_splitting_skewed_groups_preserves_all_links(spark, in_small_pieces):
    original = random_text("hot", 120)
    texts = [replace_random_words(original, seed, seed % 5) for seed in range(150)]
    texts += [f"{random_text(seed, seed // 4)} {PASSAGE}" for seed in range(100)]
    texts += [
        replace_random_words(random_text(seed // 3, 60 + seed % 3 * 5), seed, 1)
        for seed in range(90)
    ]
    rows = list(zip(random.Random(0).sample(range(1000), len(texts)), texts))
    docs_df = make_documents_df(spark, rows)
    limits = Limits(pack_sets=4, shard_entries=6)
    expected = brute_force.jaccard_groups(rows)
    assert collect_multiset(jaccard_groups(docs_df, limits=limits)) == expected
    assert collect_multiset(jaccard_components(docs_df, limits=limits)) == Counter(
        row[:3] for row in expected
    )


def test_components_scale_linearly_with_group_size(spark, rows_stored):
    original = random_text("hot", 150)

    def count_intermediate_rows(size):
        rows = [
            (seed, f"{replace_random_words(original, seed, 1)} {seed}")
            for seed in range(size)
        ]
        docs_df = make_documents_df(
            spark, [*rows, (-1, replace_random_words(original, -1, 9))]
        )
        rows_stored.clear()
        components_df = jaccard_components(docs_df, limits=Limits(pack_sets=16))
        assert collect_multiset(components_df.select("component_id")) == {
            (0,): size,
            (-1,): 1,
        }
        return sum(rows_stored)

    assert count_intermediate_rows(6000) < 3.3 * count_intermediate_rows(2000)


def test_dense_sets_match_brute_force_with_custom_threshold(spark):
    rng = random.Random(1)
    rows = [
        (n, " ".join(rng.choices("abcd", k=rng.randint(1, 14)))) for n in range(200)
    ]
    groups_df = jaccard_groups(
        make_documents_df(spark, rows), threshold=0.6, shingle_words=2
    )
    assert collect_multiset(groups_df) == brute_force.jaccard_groups(
        rows, percent=60, size=2
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    dropped = [
        (6, "X"),
        (9, random_text(9, 90)),
        (None, random_text(9, 90)),
        (16, replace_random_words(random_text(9, 90), 16, 1)),
    ]
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert collect_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        EDGE_CASE_ROWS
    ) - Counter(dropped)


@pytest.mark.parametrize(
    "settings", [{"threshold": 0}, {"threshold": 1.1}, {"shingle_words": 0}]
)
def test_rejects_invalid_settings(odd_docs, settings):
    with pytest.raises(ValueError):
        jaccard_groups(odd_docs, **settings)
