"""Batched Viterbi segmentation under a unigram model, computing each shared prefix only once.

The forward score of a prefix, the cost of its best segmentation, does not depend on what follows it. Distinct
words are therefore arranged in a trie: each node's score is computed from those of its ancestors, and a word's
terminal node holds its token count. The computation is vectorized over all nodes at the same depth.
"""

from collections.abc import Mapping
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from gradmart.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    find_runs,
)

WORD_START = "▁"

# Costs are fixed-point integers with this many units per nat, so sums and tie comparisons are exact.
COST_SCALE = 1 << 16
# Byte fallback: a byte not covered by any piece is its own token, costing this many nats more than the rarest piece.
FALLBACK_PENALTY = 10.0
# Below this many branches, a vectorized step is slower than traversing each branch individually.
FEW_BRANCHES = 32


def read_pieces(path: str) -> dict[str, float]:
    """Read the log-probability of each non-special piece from a SentencePiece model file.

    Unigram models store them directly. BPE models only store ranks, so probabilities are derived from Zipf's law.
    """
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = [
        piece_id
        for piece_id in range(model.get_piece_size())
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in normal_ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    total = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -log(rank * total)
        for rank, piece in enumerate(sorted(scores, key=scores.get, reverse=True), 1)
    }


class _Level:
    """The trie nodes at one depth, with each node's `cost`, token `count` and partial piece matches.

    Each column of `begun` is a partial match: its vocabulary state, and the cost and count of its start node.
    Every node also gets an empty match that starts at the node itself.
    """

    def __init__(
        self, cost: np.ndarray, count: np.ndarray, node: np.ndarray, matches: np.ndarray
    ):
        self.cost, self.count = cost, count
        self.begun_offsets = lengths_to_offsets(
            np.bincount(node, minlength=len(cost)) + 1
        )
        self.begun = np.zeros((3, self.begun_offsets[-1]), np.int64)
        self.begun[:, np.arange(len(node)) + node + 1] = matches
        self.begun[1:, self.begun_offsets[:-1]] = cost, count

    @classmethod
    def root(cls) -> "_Level":
        return cls(
            np.zeros(1, np.int64),
            np.zeros(1, np.int64),
            np.empty(0, np.int64),
            np.empty((3, 0), np.int64),
        )


class UnigramModel:
    """A unigram vocabulary stored as a trie over UTF-8 bytes, with state 0 as the root."""

    def __init__(self, log_probabilities: Mapping[str, float]):
        transitions, costs = {}, {}
        for piece, log_probability in log_probabilities.items():
            state = 0
            for byte in piece.encode():
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            costs[state] = round(-log_probability * COST_SCALE)
        self._move_to = transitions
        self._cost_of = costs
        sorted_transitions = sorted(transitions.items())
        self._moves = np.array(
            [key for key, _ in sorted_transitions] + [np.iinfo(np.int64).max]
        )
        self._targets = np.array([state for _, state in sorted_transitions], np.int64)
        self._costs = np.array(
            [costs.get(state, -1) for state in range(len(transitions) + 1)]
        )
        self.fallback_cost = max(costs.values(), default=0) + round(
            FALLBACK_PENALTY * COST_SCALE
        )

    def segment(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and cost of each word's lowest-cost segmentation, breaking ties by fewest tokens."""
        data, offsets = from_binary(words)
        counts, costs = np.zeros((2, len(words)), np.int64)
        # Sorting makes words with a common prefix adjacent, so the nodes at each depth are runs of equal prefixes.
        word_ids = pc.sort_indices(words).to_numpy().astype(np.int64)
        word_ids = word_ids[np.diff(offsets)[word_ids] > 0]
        positions = offsets[word_ids]
        nodes = np.zeros(len(word_ids), np.int64)
        level = _Level.root()
        while len(word_ids) > FEW_BRANCHES:
            edges = nodes << 8 | data[positions]
            is_new = run_start_mask(edges)
            nodes = np.cumsum(is_new) - 1
            level = self._descend(level, edges[is_new] >> 8, edges[is_new] & 0xFF)
            has_next = positions + 1 < offsets[word_ids + 1]
            finished_ids = word_ids[~has_next]
            terminal_nodes = nodes[~has_next]
            counts[finished_ids], costs[finished_ids] = (
                level.count[terminal_nodes],
                level.cost[terminal_nodes],
            )
            word_ids = word_ids[has_next]
            positions = positions[has_next] + 1
            nodes = nodes[has_next]
        for word_id, position, node in zip(word_ids, positions, nodes):
            matches = level.begun[
                :, level.begun_offsets[node] : level.begun_offsets[node + 1]
            ].T.tolist()
            costs[word_id], counts[word_id] = self._walk(
                matches, data[position : offsets[word_id + 1]].tobytes()
            )
        return counts, costs

    def _walk(self, matches: list, suffix: bytes) -> tuple[int, int]:
        """Extend a node's partial matches over `suffix` and return the final cost and count (scalar `_descend`)."""
        for byte in suffix:
            _, cost, count = matches[0]
            best = (cost + self.fallback_cost, count + 1)
            next_matches = []
            for state, cost, count in matches:
                if state := self._move_to.get(state << 8 | byte):
                    next_matches.append((state, cost, count))
                    if state in self._cost_of:
                        best = min(best, (cost + self._cost_of[state], count + 1))
            matches = [(0, *best), *next_matches]
        return matches[0][1:]

    def _descend(
        self, parent_level: _Level, parents: np.ndarray, edge_bytes: np.ndarray
    ) -> _Level:
        """Score the next trie level by extending each parent's partial matches by one byte."""
        match_counts = np.diff(parent_level.begun_offsets)[parents]
        nodes = parent_indices(match_counts)
        matches = parent_level.begun[
            :, concat_ranges(parent_level.begun_offsets[parents], match_counts)
        ]
        transition_keys = matches[0] << 8 | edge_bytes[nodes]
        transition_indices = np.searchsorted(self._moves, transition_keys)
        has_transition = self._moves[transition_indices] == transition_keys
        nodes = nodes[has_transition]
        matches = matches[:, has_transition]
        matches[0] = self._targets[transition_indices[has_transition]]

        cost = parent_level.cost[parents] + self.fallback_cost
        count = parent_level.count[parents] + 1
        is_complete = self._costs[matches[0]] >= 0
        if is_complete.any():
            states, prefix_costs, prefix_counts = matches[:, is_complete]
            run_starts, run_lengths = find_runs(nodes[is_complete])
            candidate_costs = prefix_costs + self._costs[states]
            end_nodes = nodes[is_complete][run_starts]
            min_costs = np.minimum.reduceat(candidate_costs, run_starts)
            tied_counts = np.where(
                candidate_costs == np.repeat(min_costs, run_lengths),
                prefix_counts + 1,
                np.iinfo(np.int64).max,
            )
            min_counts = np.minimum.reduceat(tied_counts, run_starts)
            is_better = (min_costs < cost[end_nodes]) | (
                (min_costs == cost[end_nodes]) & (min_counts < count[end_nodes])
            )
            cost[end_nodes[is_better]], count[end_nodes[is_better]] = (
                min_costs[is_better],
                min_counts[is_better],
            )
        return _Level(cost, count, nodes, matches)
