"""Text batches as contiguous UTF-8 buffers, with words as arrays of offsets and hashes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from edgewise.functions import arrays

SPACE = ord(" ")

# Bytes of text processed per chunk, small enough to keep the arrays in the CPU cache.
CHUNK_BYTES = 1 << 20

# Odd multiplier with good bit mixing: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15

_GOLDEN_RATIO_64_INVERSE = pow(GOLDEN_RATIO_64, -1, 1 << 64)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _make_translation_table(word_pattern: bytes, lower: bool = True) -> bytes:
    """Build a translation table that maps every non-word byte to a space."""
    table = bytes(
        byte if re.match(word_pattern, bytes([byte])) else SPACE for byte in range(256)
    )
    return table.lower() if lower else table


# Translation tables that define word characters. All but NON_SPACE_CASED lowercase A-Z.
NON_SPACE = _make_translation_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _make_translation_table(rb"[0-9A-Za-z\x80-\xFF]")
ALPHABETIC = _make_translation_table(rb"[A-Za-z\x80-\xFF]")
NON_SPACE_CASED = _make_translation_table(rb"[^\x20\x09-\x0D]", lower=False)


def chunks(column: arrays.ArrowColumn, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a text column into slices of at most `max_bytes`; a longer text gets its own slice."""
    return arrays.slice_by_weight(
        pc.binary_length(column).fill_null(0).to_numpy(), max_bytes
    )


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view of `data` as overlapping uint64 values, one per byte offset."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_slices(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash per slice. `data` needs seven padding bytes after the last slice."""
    view = sliding_uint64_view(data)
    hashes = arrays.mix64(view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_indices = np.flatnonzero(lengths > 8)
    for chunk in arrays.slice_by_weight(lengths[long_indices], CHUNK_BYTES):
        indices = long_indices[chunk]
        tail_counts = (lengths[indices] - 1) // 8
        offsets = 8 * arrays.concat_ranges(1, tail_counts)
        slice_ids = np.repeat(indices, tail_counts)
        blocks = (
            view[starts[slice_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[slice_ids] - offsets, 8)]
        )
        block_hashes = arrays.mix64(arrays.mix64(blocks) + offsets.view(np.uint64))
        hashes[indices] += np.add.reduceat(
            block_hashes, arrays.lengths_to_offsets(tail_counts)[:-1]
        )
    return hashes + lengths.astype(np.uint64) * GOLDEN_RATIO_64


class Texts:
    """A batch of texts concatenated in `data`, each followed by a newline.

    Text ``i`` occupies ``lengths[i]`` bytes starting at ``starts[i]``. Nulls are treated as empty.
    """

    def __init__(self, column: arrays.ArrowColumn):
        self.lengths, content = arrays.from_binary(column)
        self.starts = arrays.lengths_to_offsets(self.lengths + 1)[:-1]
        segments = np.split(content, np.cumsum(self.lengths))
        self.data = b"\n".join([*segments[:-1], b" " * 8])

    def __len__(self) -> int:
        return len(self.lengths)

    def owners(self, offsets: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte offset into `data`."""
        return np.searchsorted(self.starts, offsets, "right") - 1

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the given spans of `data` as a binary array."""
        spans = zip(starts.tolist(), ends.tolist())
        return pa.array([self.data[start:end] for start, end in spans], pa.binary())

    def span_lists(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Group sorted spans of `data` by text, with offsets relative to each text's start."""
        text_ids = self.owners(starts)
        spans = arrays.to_structs(
            start=starts - self.starts[text_ids], end=ends - self.starts[text_ids]
        )
        return arrays.to_lists(np.bincount(text_ids, minlength=len(self)), spans)


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Word ``w`` spans bytes ``starts[w]`` to ``ends[w]``. Text ``i`` contains ``counts[i]``
    words starting at word index ``firsts[i]``.
    """

    def __init__(self, texts: Texts, translation_table: bytes):
        self.folded = texts.data.translate(translation_table)
        is_word_byte = np.frombuffer(self.folded, np.uint8) != SPACE
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.firsts = np.searchsorted(self.starts, texts.starts)
        self.counts = np.diff(self.firsts, append=len(self.starts))

    @classmethod
    def of(cls, column: arrays.ArrowColumn, translation_table: bytes) -> Words:
        """Split an Arrow text column into words."""
        return cls(Texts(column), translation_table)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_slices(self.folded, self.starts, self.ends - self.starts)

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.firsts, word_indices, "right") - 1

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of `size`-word n-grams per text and each n-gram's first word index."""
        counts = np.maximum(self.counts - size + 1, 0)
        return counts, arrays.concat_ranges(self.firsts, counts)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like `windows`, but also return sizes. A shorter, non-empty text yields one shingle."""
        sizes = np.clip(self.counts, 1, size)
        counts = self.counts - sizes + 1
        return (
            counts,
            arrays.concat_ranges(self.firsts, counts),
            np.repeat(sizes, counts),
        )

    def shingle_sets(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of distinct `shingles` per text and their hashes."""
        counts, start_indices, sizes = self.shingles(size)
        return arrays.segment_unique(counts, self.hash_runs(start_indices, sizes))

    def hash_runs(
        self, start_indices: np.ndarray, sizes: np.ndarray | int
    ) -> np.ndarray:
        """Compute the 64-bit rolling hash of the ``sizes[i]`` words from ``start_indices[i]``."""
        prefix_sums, inverse_powers = self._rolling
        return arrays.mix64(
            (prefix_sums[start_indices + sizes] - prefix_sums[start_indices])
            * inverse_powers[start_indices]
        )

    def spell(
        self, start_indices: np.ndarray, sizes: np.ndarray | int = 1
    ) -> pa.LargeBinaryArray:
        """Return the bytes of each word n-gram, with one space after every word."""
        sizes = np.broadcast_to(sizes, len(start_indices))
        word_indices = arrays.concat_ranges(start_indices, sizes)
        lengths = self.ends[word_indices] - self.starts[word_indices] + 1
        content = np.frombuffer(self.folded, np.uint8)[
            arrays.concat_ranges(self.starts[word_indices], lengths)
        ]
        return arrays.to_binary(arrays.segment_sum(sizes, lengths), content)

    @cached_property
    def _rolling(self) -> tuple[np.ndarray, np.ndarray]:
        num_words = len(self.starts)
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            self.hashes * np.full(num_words, GOLDEN_RATIO_64, np.uint64).cumprod(),
            out=prefix_sums[1:],
        )
        return (
            prefix_sums,
            np.full(num_words, _GOLDEN_RATIO_64_INVERSE, np.uint64).cumprod(),
        )
