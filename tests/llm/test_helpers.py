from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from edgewise.functions import arrays
from edgewise.llm.tasks import assign_tiles
from edgewise.llm.texts import ALPHANUMERIC, NON_SPACE, Words
from edgewise.plans.batches import align_batches_by_key
from tests.llm import brute_force

TEXTS = st.lists(st.none() | st.text("aB \n.é\x00", max_size=40), max_size=6)


@given(TEXTS, st.sampled_from(["spaced", "alphanumeric"]))
def test_tokenizes_words_and_hashes_ngrams_consistently(texts, mode):
    folding, tokenize = {
        "spaced": (NON_SPACE, brute_force.spaced_words),
        "alphanumeric": (ALPHANUMERIC, brute_force.alphanumeric_words),
    }[mode]
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:], folding)
    assert words.counts.tolist() == [len(tokenize(text)) for text in texts]

    _, starts = words.windows(2)
    bigrams = [
        b"%s %s " % pair
        for text in texts
        for pair in brute_force.windows(tokenize(text), 2)
    ]
    hashes = words.hash_runs(starts, 2).tolist()
    assert words.spell(starts, 2).to_pylist() == bigrams
    assert len(set(bigrams)) == len(set(hashes)) == len(set(zip(bigrams, hashes)))


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merge_spans_matches_brute_force(spans):
    starts, lengths = np.array(spans, np.int64).reshape(-1, 2).T
    _, expected = brute_force.remove_spans(bytes(40), zip(starts, starts + lengths))
    assert tuple(zip(*arrays.merge_spans(starts, starts + lengths))) == expected


@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_minimum_matches_brute_force(values, width):
    expected = [min(window) for window in brute_force.windows(values, width)]
    assert arrays.sliding_minimum(np.array(values), width).tolist() == expected


def test_slices_respect_weight_limit_unless_single_item_exceeds_it():
    slices = arrays.slice_by_weight(np.array([2, 3, 9, 0, 5, 1]), 5)
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 5), (5, 6)]


def test_key_groups_are_not_split_across_batches():
    batches = (
        pa.record_batch({"key": keys}) for keys in ([1, 2], [2, 2], [2, 3, 4], [5])
    )
    aligned = [
        batch["key"].to_pylist() for batch in align_batches_by_key(batches, "key")
    ]
    assert aligned == [[1], [2, 2, 2, 2, 3], [4], [5]]


def test_each_hot_key_pair_is_assigned_to_one_bounded_tile(spark):
    df = spark.range(300).selectExpr("if(id < 100, 0, id DIV 2) AS key", "id")
    tiles = {}
    for row in assign_tiles(
        df.filter("id < 299"), "key", "id", shard_rows=10
    ).collect():
        tiles.setdefault(row.tile, []).append((row.id, row.side))
    pair_counts = Counter(
        (a, b)
        for members in tiles.values()
        for (a, a_side), (b, b_side) in combinations(sorted(members), 2)
        if a_side == -b_side
    )
    assert pair_counts == Counter(
        [*combinations(range(100), 2), *((a, a + 1) for a in range(100, 298, 2))]
    )
    assert max(map(len, tiles.values())) <= 35
