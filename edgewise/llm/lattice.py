"""A unigram subword model and its word segmentation lattice."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from edgewise.functions import arrays
from edgewise.llm.texts import chunks

# Piece 0 is the end-of-text token. Vocabularies do not score it, so it gets this initial
# probability.
END = 0
_END_PROBABILITY = 1e-3

# Bytes of distinct words per lattice.
_LATTICE_BYTES = 1 << 17


@dataclass(frozen=True)
class PieceModel:
    """A unigram model over subword pieces, with natural-log probabilities.

    Pieces are stored in a trie rooted at node 0. ``steps[i]`` encodes the transition to node
    ``i + 1`` as ``256 * parent + byte``. `piece_of` maps each node to its piece id, or to 0 if
    the node is not terminal.
    """

    steps: pd.Index
    piece_of: np.ndarray
    log_probabilities: np.ndarray

    @classmethod
    def from_weights(cls, weights: Mapping[bytes, float]) -> PieceModel:
        """Build a model by normalizing positive weights. Word-initial pieces start with a space.

        Missing single bytes are added as low-weight fallbacks, so every word can be segmented.
        """
        fallback_weight = float(np.quantile(list(weights.values()), 0.01))
        weights = {**{bytes([byte]): fallback_weight for byte in range(256)}, **weights}
        transitions: dict[int, int] = {}
        terminal_nodes = []
        for piece in weights:
            node = 0
            for byte in piece:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        node_to_piece = np.zeros(len(transitions) + 1, np.int64)
        node_to_piece[terminal_nodes] = 1 + np.arange(len(terminal_nodes))
        probs = (
            np.array(list(weights.values()))
            * (1 - _END_PROBABILITY)
            / sum(weights.values())
        )
        return cls(
            pd.Index(list(transitions)),
            node_to_piece,
            np.log(np.append(_END_PROBABILITY, probs)),
        )

    @classmethod
    def from_vocabulary(cls, path: str | Path) -> PieceModel:
        """Load pieces and scores from a SentencePiece model file.

        Unigram scores are log probabilities. BPE scores are negated integer ranks, which are
        converted to weights using Zipf's law.
        """
        vocabulary = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_checks = (
            vocabulary.is_control,
            vocabulary.is_unknown,
            vocabulary.is_byte,
        )
        ids = [
            id_
            for id_ in range(len(vocabulary))
            if not any(check(id_) for check in special_checks)
        ]
        pieces = [
            piece.replace("▁", " ").encode() for piece in vocabulary.id_to_piece(ids)
        ]
        scores = np.array(vocabulary.get_score(ids))
        are_ranks = np.array_equal(scores, np.round(scores))
        weights = 1 / (1 - scores) if are_ranks else np.exp(scores)
        return cls.from_weights(dict(zip(pieces, weights)))

    def word_log_probabilities(self, words: pa.Array) -> np.ndarray:
        """Return each word's log probability, marginalized over all segmentations.

        Each word must have a trailing space.
        """
        lattices = self._lattices(words)
        return np.concatenate(
            [np.zeros(0), *(lattice.totals for _, lattice in lattices)]
        )

    def expected_counts(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting `words` by their `counts`."""
        piece_counts = np.zeros(len(self.log_probabilities))
        for chunk, lattice in self._lattices(words):
            piece_counts += np.bincount(
                lattice.piece, lattice.usage(counts[chunk]), len(piece_counts)
            )
        return piece_counts

    def updated(self, counts: np.ndarray, prior_count: float) -> PieceModel:
        """Re-estimate from `counts`, using this model as a prior of `prior_count` pseudocounts."""
        weights = counts + prior_count * np.exp(self.log_probabilities)
        return replace(self, log_probabilities=np.log(weights / weights.sum()))

    def _lattices(self, words: pa.Array) -> Iterator[tuple[slice, _Lattice]]:
        for chunk in chunks(words, _LATTICE_BYTES):
            lengths, space_suffixed = arrays.from_binary(words[chunk])
            space_prefixed = np.roll(space_suffixed, 1)
            yield chunk, _Lattice(self, lengths, space_prefixed)


class _Lattice:
    """A segmentation lattice with a node per byte boundary and an edge per matching piece."""

    def __init__(self, model: PieceModel, lengths: np.ndarray, content: np.ndarray):
        offsets = arrays.lengths_to_offsets(lengths)
        word_idx = arrays.parent_indices(lengths)
        start, end, piece_ids = _find_matching_pieces(
            model, content, offsets[1:][word_idx]
        )
        depth = (start - offsets[word_idx[start]]).astype(
            np.min_scalar_type(lengths.max())
        )
        order = np.argsort(depth, kind="stable")

        self.piece = piece_ids[order]
        self._word = word_idx[start[order]]
        self._source, self._target = start[order] + self._word, end[order] + self._word
        self._weight = model.log_probabilities[self.piece]
        self._layers = [
            slice(*bounds)
            for bounds in pairwise(arrays.lengths_to_offsets(np.bincount(depth)))
        ]
        self._last_nodes = offsets[1:] + np.arange(len(lengths))
        self._forward = np.full(len(content) + len(lengths), -np.inf)
        self._forward[self._last_nodes - lengths] = 0
        # Edges in a layer start at the same offset within their words, so no two share a target.
        for layer in self._layers:
            path_log_probs = self._forward[self._source[layer]] + self._weight[layer]
            target = self._target[layer]
            self._forward[target] = np.logaddexp(self._forward[target], path_log_probs)
        self.totals = self._forward[self._last_nodes]

    def usage(self, counts: np.ndarray) -> np.ndarray:
        """Compute expected edge counts by propagating word counts backward through the lattice."""
        path_log_probs = self._forward[self._source] + self._weight
        edge_counts = np.exp(path_log_probs - self._forward[self._target])
        node_counts = np.zeros(len(self._forward))
        node_counts[self._last_nodes] = counts
        for layer in reversed(self._layers):
            edge_counts[layer] *= node_counts[self._target[layer]]
            np.add.at(node_counts, self._source[layer], edge_counts[layer])
        return edge_counts


def _find_matching_pieces(
    model: PieceModel, content: np.ndarray, limits: np.ndarray
) -> list[np.ndarray]:
    """Walk the trie from each byte and return the start, end and id of every matching piece."""
    start = np.arange(len(content))
    node = np.zeros(len(content), np.int64)
    matches, length = [], 0
    while len(start):
        node = model.steps.get_indexer(256 * node + content[start + length]) + 1
        length += 1
        piece_ids = model.piece_of[node]
        terminal_idx = np.flatnonzero(piece_ids)
        matches.append(
            (start[terminal_idx], start[terminal_idx] + length, piece_ids[terminal_idx])
        )
        active_idx = np.flatnonzero((node > 0) & (start + length < limits[start]))
        start, node = start[active_idx], node[active_idx]
    return [np.concatenate(column) for column in zip(*matches)]
