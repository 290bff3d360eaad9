"""Batch tokenization with a per-process cache of the token ids of each distinct word."""

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from edgewise.functions import arrays
from edgewise.llm.texts import NON_SPACE_CASED, Words, chunks

ID_TYPE = np.dtype("<u4")

# The cache is cleared once it exceeds this many ids (about 100 MB).
_CACHED_IDS = 12_000_000
_BYTES_PER_CALL = 2048

# Words separated by every kind of ASCII whitespace, to detect whitespace-sensitive tokenizers.
_PROBE_TEXT = " New York's  été,\tΣΟΣ ́x\n\n12 34\r\nof the\x0b(a)\x0c- - "


class Encoder:
    """Wrapper around a ``tokenizers`` tokenizer that encodes without special tokens or truncation.

    If the tokenizer discards whitespace, texts are encoded word by word and the ids are cached.
    Otherwise, each text is encoded whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        full_text_ids = self._ids([_PROBE_TEXT])[1]
        per_word_ids = self._ids(_PROBE_TEXT.split())[1]
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._by_word = np.array_equal(full_text_ids, per_word_ids) and all(
            token.content.split() == [token.content]
            and not (token.lstrip or token.rstrip)
            for token in added_tokens
        )
        if self._by_word:
            # A space token marks word boundaries, so many words can be tokenized in one call.
            self._tokenizer.add_special_tokens([AddedToken(" ", normalized=False)])
            self._space = self._tokenizer.token_to_id(" ")
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count per text and the flattened ids. Null texts have no tokens."""
        if not self._by_word:
            raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
            return self._ids([text.decode(errors="replace") for text in raw_texts])
        if len(self._cached_ids) > _CACHED_IDS:
            self._forget()
        words = Words.of(texts, NON_SPACE_CASED)
        unique_indices, codes = arrays.distinct(words.hashes)
        order = np.argsort(words.hashes[unique_indices])
        cache_indices = np.empty(len(order), np.int64)
        cache_indices[order] = self._look_up(words, unique_indices[order])
        starts = self._starts[cache_indices][codes]
        lengths = self._lengths[cache_indices][codes]
        ids = self._cached_ids[arrays.concat_ranges(starts, lengths)]
        return arrays.segment_sum(words.counts, lengths), ids

    def _look_up(self, words: Words, sorted_indices: np.ndarray) -> np.ndarray:
        """Return the cache indices of distinct, hash-sorted words, inserting any cache misses."""
        hashes = words.hashes[sorted_indices]
        cache_indices = np.searchsorted(self._hashes, hashes)
        is_miss = np.searchsorted(self._hashes, hashes, "right") == cache_indices
        lengths, ids = self._word_ids(words.spell(sorted_indices[is_miss]))
        starts = len(self._cached_ids) + arrays.lengths_to_offsets(lengths)[:-1]
        self._hashes, self._starts, self._lengths, self._cached_ids = (
            np.insert(self._hashes, cache_indices[is_miss], hashes[is_miss]),
            np.insert(self._starts, cache_indices[is_miss], starts),
            np.insert(self._lengths, cache_indices[is_miss], lengths),
            np.concatenate([self._cached_ids, ids]),
        )
        return cache_indices + np.cumsum(is_miss) - is_miss

    def _word_ids(self, word_bytes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        buffers = [
            arrays.from_binary(word_bytes[chunk])[1]
            for chunk in chunks(word_bytes, _BYTES_PER_CALL)
        ]
        _, ids = self._ids(
            [buffer.tobytes().decode(errors="replace") for buffer in buffers]
        )
        is_space = ids == self._space
        return np.diff(np.flatnonzero(is_space), prepend=-1) - 1, ids[~is_space]

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        lengths = np.array([len(encoding) for encoding in encodings], np.int64)
        ids = chain.from_iterable(encoding.ids for encoding in encodings)
        return lengths, np.fromiter(ids, ID_TYPE, lengths.sum())

    def _forget(self) -> None:
        self._hashes, self._cached_ids = np.zeros(0, np.uint64), np.zeros(0, ID_TYPE)
        self._starts, self._lengths = np.zeros((2, 0), np.int32)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-process encoder for a tokenizer's JSON, reusing its cache across tasks.

    Tokenizer parallelism is disabled by default because Spark already runs one task per core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
