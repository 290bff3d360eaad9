"""Tests for the multi-hop shuffle that routes keys to buckets in very large corpora."""

from collections import Counter

import numpy as np
import pytest

from edgewise.functions import arrays
from edgewise.llm import blocks
from edgewise.llm.blocks import Blocks, ShuffleHop, AggregateRequest
from edgewise.llm.suffix_dedup import remove_duplicate_substrings
from edgewise.plans.settings import session_settings
from tests.helpers import as_dict, table
from tests.llm.corpora import make_documents_df, random_text


@pytest.mark.parametrize(
    "aggregate, combine, fan_out",
    [(blocks.SUM, sum, 4), (blocks.SUM_UPPER_BOUND, sum, 3), (blocks.MINIMUM, min, 4)],
)
def test_multi_hop_shuffle_returns_global_aggregates(
    spark, aggregate, combine, fan_out
):
    # Key 0 is a hot key with a third of the rows, and the last block requests no keys.
    rows = [(n, n % 39, n * n % 211 if n % 3 else 0) for n in range(3000)]
    input_df = table(
        spark, [*rows, (-1, 39, None)], "n bigint, block bigint, key bigint"
    )

    def build_request(block):
        n, key = arrays.numpy_columns(block.drop_null(), "n", "key")
        return AggregateRequest(
            arrays.mix64(key.view(np.uint64)), n, lambda total: {"n": n, "total": total}
        )

    assert not ShuffleHop.first(40, fan_out).is_last
    with session_settings(spark, {blocks.FAN_OUT: str(fan_out)}):
        result = Blocks(40).consult(
            input_df, build_request, aggregate, "n bigint, total bigint"
        )
    values_by_key = {}
    for n, _, key in rows:
        values_by_key.setdefault(key, []).append(n)
    assert as_dict(result) == {n: combine(values_by_key[key]) for n, _, key in rows}


def test_substring_dedup_is_unchanged_by_multi_hop_shuffle(spark):
    texts = [f"{random_text(n, 60)} {random_text(100 + n % 7, 120)}" for n in range(40)]
    docs_df = make_documents_df(spark, enumerate([*texts, "", None]))
    single_hop = as_dict(remove_duplicate_substrings(docs_df).select("doc_id", "kept"))
    with session_settings(spark, {blocks.FAN_OUT: "3", blocks.BLOCK_BYTES: "3000"}):
        assert not ShuffleHop.first(Blocks.for_texts(docs_df).count, 3).is_last
        assert (
            as_dict(remove_duplicate_substrings(docs_df).select("doc_id", "kept"))
            == single_hop
        )
    assert all(len(single_hop[n]) < len(text) for n, text in enumerate(texts))


def test_100_tb_corpus_needs_two_hops_with_bounded_fan_out():
    hop = ShuffleHop.first(10**14 // blocks.DEFAULT_BLOCK_BYTES, blocks.DEFAULT_FAN_OUT)
    keys = arrays.mix64(np.arange(700_000, dtype=np.uint64))
    assert len(np.unique(hop.receivers(hop.blocks - 1, keys))) <= blocks.DEFAULT_FAN_OUT
    assert hop.span <= blocks.DEFAULT_FAN_OUT and hop.onward().is_last


def test_fan_in_is_bounded_for_hot_key_in_every_block():
    hop, senders, key = (
        ShuffleHop.first(3000, 10),
        range(3000),
        np.array([1 << 63], np.uint64),
    )
    for _ in range(3):
        senders = Counter(int(hop.receivers(sender, key)[0]) for sender in senders)
        assert max(senders.values()) <= 30
        hop = hop.onward()
    assert list(senders) == [500]


def test_rejects_fan_out_of_one():
    with pytest.raises(ValueError, match="at least 2"):
        ShuffleHop.first(10, 1)
