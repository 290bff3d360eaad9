import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from edgewise.functions import arrays
from edgewise.llm import jobs
from edgewise.llm.multikey import SortedStrings
from edgewise.llm.suffix_dedup import remove_duplicate_substrings
from edgewise.plans import scratch
from edgewise.plans.settings import session_settings
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_multiset,
    make_documents_df,
    random_text,
    read_stored_rows,
)


@given(
    st.lists(st.text("\x00aé", max_size=20).map(str.encode), min_size=1, max_size=30)
)
def test_multikey_quicksort_orders_strings_and_finds_common_prefixes(strings):
    result = SortedStrings.of(*arrays.from_binary(pa.array(strings)))
    ordered = sorted(strings)
    assert [ordered[rank] for rank in result.rank] == strings
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in brute_force.windows(ordered, 2)
    ]
    assert result.common[1:].tolist() == prefix_lengths


def assert_matches_brute_force(spark, texts, min_bytes):
    result = remove_duplicate_substrings(
        make_documents_df(spark, enumerate(texts)), min_bytes
    ).orderBy("doc_id")
    actual = [
        (bytes(row.kept), tuple(map(tuple, row.removed))) for row in result.collect()
    ]
    assert actual == brute_force.remove_repeated_windows(texts, min_bytes)
    return [spans for _, spans in actual]


def test_removes_only_duplicates_of_at_least_min_bytes(spark):
    long, short, intra_doc = (
        random_text(seed, 99, "abcd")[:size]
        for seed, size in enumerate((400, 399, 450))
    )
    texts = [
        f"1{long}2",
        f"3{long}4",
        f"5{short}6",
        f"7{short}8",
        f"{intra_doc}-{intra_doc}",
        "z" * 401,
    ]
    texts += ["y" * 400, long[:200], long[200:]]
    spans = assert_matches_brute_force(spark, texts, 400)
    assert spans[:6] == [
        ((1, 401),),
        ((1, 401),),
        (),
        (),
        ((0, 450), (451, 901)),
        ((0, 401),),
    ]
    assert not any(spans[6:])


@pytest.mark.parametrize("min_bytes", [24, 400])
def test_deduplicates_passage_spanning_many_buckets(spark, in_small_pieces, min_bytes):
    rng = random.Random(min_bytes)
    source = random_text("source", min_bytes // 3)
    affixes = [random_text(seed, min_bytes // 12) for seed in range(60)]
    texts = ["ab" * min_bytes * 3, "abc" * (min_bytes // 3) + "ab", "abc" * min_bytes]
    for _ in range(90):
        start = rng.randrange(min_bytes // 2)
        middle = source[
            start : start + rng.randrange(min_bytes // 2, min_bytes * 5 // 4)
        ]
        texts.append(rng.choice(affixes) + middle + rng.choice(affixes))
        texts.append(
            rng.choice(affixes) + source[-min_bytes // 2 :] + rng.choice(affixes)
        )
    spans = assert_matches_brute_force(spark, texts, min_bytes)
    assert 20 < sum(map(bool, spans)) < len(texts)


@pytest.mark.parametrize("corpus", ["odd_corpus", "sample_dir"])
def test_job_matches_brute_force(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    ids, texts = zip(*read_stored_rows(data_dir))
    expected = Counter()
    for doc_id, text, (retained, spans) in zip(
        ids, texts, brute_force.remove_repeated_windows(texts, 400)
    ):
        size = len(brute_force.utf8(text))
        expected[
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        ] += 1
    assert collect_multiset(jobs.repeated_bytes(spark, data_dir)) == expected


def test_rejects_too_small_min_bytes(odd_docs):
    with pytest.raises(ValueError, match="min_bytes"):
        remove_duplicate_substrings(odd_docs, 8)


def test_file_count_is_bounded_with_many_shuffle_partitions(spark, monkeypatch):
    file_counts = []
    register_table = scratch._note_in_scope
    cores = spark.sparkContext.defaultParallelism

    def record_file_count(table):
        file_counts.append(len(table.rows.inputFiles()))
        register_table(table)

    monkeypatch.setattr(scratch, "_note_in_scope", record_file_count)
    settings = {
        "spark.sql.shuffle.partitions": str(4 * cores),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        assert_matches_brute_force(
            spark, [random_text(seed % 20, 150) for seed in range(40)], 400
        )
    assert max(file_counts) <= max(cores, 2)
