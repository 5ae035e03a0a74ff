"""Find the minimum-cost edit script that makes a conversation's roles alternate, breaking ties lexicographically.

The role initials must match `(s?(ua)+)?`, which is a four-state automaton. Each node is a state before a row, and each
edge is an edit. Once the minimum remaining cost of every node is known, only edges on shortest paths are kept. Prefix
doubling ranks each edge by the first 1, 2, 4, ... letters of the smallest edit script that starts with it, and pointer
jumping over the best-ranked edges then reconstructs the path. Many segments of rows are solved in one batch.
"""

from itertools import product

import numpy as np

from gradmart.llm.arrays import lengths_to_offsets, concat_ranges, find_runs

# Role codes. Each code is also the automaton state after a row with that role; state 0 is the start state.
OTHER, SYSTEM, USER, ASSISTANT = range(4)
START, STATES = 0, 4
NEXT_STATE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

# A row's kind is its role code, plus TRUNCATED if it is truncated. CLOSING is a sentinel after a conversation's last row.
TRUNCATED = 4
UNUSABLE = 8
CLOSING = 9
_BEYOND = 10

# Edit operations in alphabetical order. The empty edit terminates a script and sorts before all letters.
EDITS = ("", "D", "I", "K", "R")
END, DELETE, INSERT, KEEP, REROLE = range(len(EDITS))
EDIT_COSTS = {END: 0, DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATION_COST = 1
INFINITE_COST = 1 << 60


def _build_automaton() -> tuple[np.ndarray, np.ndarray]:
    """Build the cost and target tables by (row kind, state, edit). Targets are offsets from the row's first node."""
    costs = np.full((_BEYOND + 1, STATES, len(EDITS)), INFINITE_COST)
    targets = np.zeros_like(costs)
    for kind, state in product(range(CLOSING + 1), range(STATES)):
        transitions = {INSERT: NEXT_STATE[state]}
        if kind == CLOSING and state in (START, ASSISTANT):
            transitions[END] = STATES + START
        if kind < CLOSING:
            transitions[DELETE] = STATES + state
        if kind < UNUSABLE:
            role, transitions[REROLE] = kind % TRUNCATED, STATES + NEXT_STATE[state]
            if role == NEXT_STATE[state] or (state, role) == (START, SYSTEM):
                transitions[KEEP] = STATES + role
        for edit, target in transitions.items():
            stays_truncated = kind >= TRUNCATED and edit in (KEEP, REROLE)
            costs[kind, state, edit] = (
                EDIT_COSTS[edit] + TRUNCATION_COST * stays_truncated
            )
            targets[kind, state, edit] = target
    costs[_BEYOND, :, END], targets[_BEYOND, :, END] = 0, range(STATES)
    return costs, targets


_COSTS, _HEADS = _build_automaton()


def _compute_row_costs() -> np.ndarray:
    """Compute the minimum cost of consuming a row, including insertions, by (row kind, entry state, exit state)."""
    row_costs = np.full((CLOSING + 1, STATES, STATES), INFINITE_COST)
    for kind, entry_state in product(range(CLOSING + 1), range(STATES)):
        state = entry_state
        for num_insertions in range(STATES):
            for edit in np.flatnonzero(_HEADS[kind, state] >= STATES):
                index = kind, entry_state, _HEADS[kind, state, edit] - STATES
                row_costs[index] = min(
                    row_costs[index],
                    num_insertions * EDIT_COSTS[INSERT] + _COSTS[kind, state, edit],
                )
            state = NEXT_STATE[state]
    return row_costs


ROW_COSTS = _compute_row_costs()


class RankedPaths:
    """Ranked shortest paths through segments of rows, from any entry state to each segment's state in `exit_states`.

    `kinds` holds the concatenated row kinds of all segments, and `lengths` the number of rows in each segment.
    """

    def __init__(self, kinds: np.ndarray, lengths: np.ndarray, exit_states: np.ndarray):
        # Add a sentinel slot after each segment's last row to act as an absorbing state for its paths.
        self._first = lengths_to_offsets(lengths + 1)[:-1]
        slots = np.full(len(kinds) + len(lengths), _BEYOND)
        slots[concat_ranges(self._first, lengths)] = kinds
        self._to_go = _costs_to_go(slots, self._first + lengths, lengths, exit_states)

        targets = _HEADS[slots] + STATES * np.arange(len(slots))[:, None, None]
        path_costs = _COSTS[slots] + self._to_go.ravel()[targets]
        is_optimal = (path_costs == self._to_go[:, :, None]) & (
            path_costs < INFINITE_COST
        )
        self._tail, self._edit = np.divmod(np.flatnonzero(is_optimal), len(EDITS))
        self._head = targets[is_optimal]

        # An edit script has at most two letters per row, plus two.
        self._rank, jump_targets = self._edit, self._head
        for _ in range(int(2 * lengths.max() + 1).bit_length()):
            next_edges = self._best_arcs()[jump_targets]
            sort_keys = self._rank * (self._rank.max() + 1) + self._rank[next_edges]
            self._rank = np.unique(sort_keys, return_inverse=True)[1]
            jump_targets = jump_targets[next_edges]

    def from_each_state(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum cost and the best edit script's rank within the batch, by (segment, entry state)."""
        nodes = STATES * self._first[:, None] + np.arange(STATES)
        return self._to_go[self._first], self._rank[self._best_arcs()[nodes]]

    def walk(self, entry_states: np.ndarray) -> dict[str, np.ndarray]:
        """Return the ordered edits along each segment's best path from its state in `entry_states`.

        Each edit has its segment index (`stretch`), its `step` within the segment, the `row` that it changes or
        precedes, the resulting `state`, and its `cost`.
        """
        best_edges = self._best_arcs()
        edges = best_edges[STATES * self._first + entry_states]
        jump_table = best_edges[self._head]
        stride = 1
        segments = np.arange(len(edges))
        steps = np.zeros(len(edges), np.int64)
        while len(active := np.flatnonzero(self._edit[jump_table[edges]] != END)):
            segments = np.append(segments, segments[active])
            steps = np.append(steps, steps[active] + stride)
            edges = np.append(edges, jump_table[edges[active]])
            jump_table = jump_table[jump_table]
            stride = 2 * stride
        order = np.lexsort((steps, segments))
        order = order[self._edit[edges[order]] != END]
        sources = self._tail[edges[order]]
        targets = self._head[edges[order]]
        remaining_costs = self._to_go.ravel()
        return {
            "stretch": segments[order],
            "step": steps[order],
            "row": sources // STATES - segments[order],
            "edit": self._edit[edges[order]],
            "state": targets % STATES,
            "cost": remaining_costs[sources] - remaining_costs[targets],
        }

    def _best_arcs(self) -> np.ndarray:
        """Return the lowest-ranked outgoing edge for each node that has optimal edges."""
        run_starts = find_runs(self._tail)[0]
        num_edges = len(self._tail)
        best_edges = np.zeros(self._to_go.size, np.int64)
        best_edges[self._tail[run_starts]] = (
            np.minimum.reduceat(
                self._rank * num_edges + np.arange(num_edges), run_starts
            )
            % num_edges
        )
        return best_edges


def summarize_segments(
    kinds: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum cost and the best edit script's rank, by (segment, entry state, exit state)."""
    paths = RankedPaths(
        np.tile(kinds, STATES),
        np.tile(lengths, STATES),
        np.repeat(np.arange(STATES), len(lengths)),
    )
    costs, ranks = (
        values.reshape(STATES, -1, STATES).transpose(1, 2, 0)
        for values in paths.from_each_state()
    )
    return costs, ranks


def chain_segments(costs: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the best path's entry state for each summarized segment of one conversation.

    Every edit script for a segment ends at its last row, so none is a prefix of another and ranks alone break ties.
    """
    suffix_costs = np.empty((len(costs), STATES), np.int64)
    suffix_costs[-1] = ROW_COSTS[CLOSING, :, START]
    for segment in range(len(costs) - 1, 0, -1):
        suffix_costs[segment - 1] = (costs[segment] + suffix_costs[segment]).min(axis=1)
    entry_states = np.full(len(costs), START)
    for segment in range(len(costs) - 1):
        state = entry_states[segment]
        entry_states[segment + 1] = np.lexsort(
            (ranks[segment, state], costs[segment, state] + suffix_costs[segment])
        )[0]
    return entry_states


def _costs_to_go(
    slots: np.ndarray,
    end_positions: np.ndarray,
    lengths: np.ndarray,
    exit_states: np.ndarray,
) -> np.ndarray:
    """Compute each node's minimum cost to its segment's exit state, stepping backwards through all segments at once."""
    costs = np.full((len(slots), STATES), INFINITE_COST)
    costs[end_positions, exit_states] = 0
    positions, remaining_rows = end_positions, lengths
    while len(positions := positions[remaining_rows > 0] - 1):
        costs[positions] = (
            (ROW_COSTS[slots[positions]] + costs[positions + 1, None, :])
            .min(axis=2)
            .clip(max=INFINITE_COST)
        )
        remaining_rows = remaining_rows[remaining_rows > 0] - 1
    return costs
