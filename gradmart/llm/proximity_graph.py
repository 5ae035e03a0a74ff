"""A directed graph over unit vectors for greedy approximate nearest neighbour search.

Implements the Vamana construction (Subramanya et al., "DiskANN", 2019). Each new node's vector is used as a query to
find candidate neighbours. Robust pruning then repeatedly keeps the nearest candidate and drops those much closer to
it than to the node, so that the edges point in diverse directions. Inserts and queries are processed in batches.
"""

from dataclasses import dataclass

import numpy as np

from gradmart.llm.arrays import parent_indices, concat_ranges, find_runs

# Start each search from several random entry nodes to avoid getting stuck in a dense cluster.
NUM_ENTRY_NODES = 16
# Number of queries per batch, and number of nodes each query expands per step.
SEARCH_BATCH_SIZE = 64
EXPANSIONS_PER_STEP = 4

_PAIRS_IN_CACHE = 480

# A beam entry packs the distance bits, the node ID and an "expanded" flag into one integer that sorts by distance.
_EMPTY_ENTRY = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction parameters.

    `degree` is the maximum out-degree after pruning. `relaxation` is Vamana's alpha: a candidate is pruned when it is
    at least this many times closer to a selected neighbour than to the node.
    """

    degree: int = 32
    relaxation: float = 1.2
    build_beam: int = 64
    seed: int = 0


class ProximityGraph:
    """A Vamana graph in which row `i` of `edges` is the adjacency list of node `i`, padded with -1.

    Every search starts from all nodes in `entries`. `visits` counts the distance computations made by searches.
    """

    def __init__(self, vectors: np.ndarray, edges: np.ndarray, entry_nodes: np.ndarray):
        self.vectors = vectors.astype(np.float32)
        self.edges = edges
        self.entries = entry_nodes
        self.visits = 0

    @classmethod
    def build(cls, vectors: np.ndarray, settings: GraphSettings) -> "ProximityGraph":
        order = np.random.default_rng(settings.seed).permutation(len(vectors))
        # Allow a node to exceed the target degree by 50% before it is pruned again.
        edges = np.full(
            (len(vectors), settings.degree + settings.degree // 2), -1, np.int32
        )
        graph = cls(vectors, edges, order[:1])
        num_inserted = 1
        while num_inserted < len(order):
            nodes = order[
                num_inserted : num_inserted
                + min(1 + num_inserted // 4, SEARCH_BATCH_SIZE)
            ]
            graph.prune(
                nodes, graph.search(graph.vectors[nodes], settings.build_beam), settings
            )
            graph._link_back(nodes, settings)
            num_inserted += len(nodes)
            graph.entries = order[: min(num_inserted, NUM_ENTRY_NODES)]
        graph._open_unreached()
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the `beam` nearest nodes found by beam search for each unit vector, nearest first, padded with -1."""
        batches = np.array_split(
            queries.astype(np.float32), max(1, -(-len(queries) // SEARCH_BATCH_SIZE))
        )
        return np.concatenate([self._search_together(batch, beam) for batch in batches])

    def prune(
        self, nodes: np.ndarray, candidates: np.ndarray, settings: GraphSettings
    ) -> None:
        """Replace each node's edges by applying robust pruning to its row of distinct candidates."""
        rows = np.arange(len(nodes))
        deltas = self.vectors[candidates] - self.vectors[nodes, None]
        sq_distances = np.einsum("ijk,ijk->ij", deltas, deltas)
        dot_products = deltas @ deltas.transpose(0, 2, 1)
        remaining_sq_distances = np.where(candidates >= 0, sq_distances, np.inf)
        self.edges[nodes] = -1
        for edge in range(settings.degree):
            nearest = remaining_sq_distances.argmin(axis=1)
            has_candidate = np.isfinite(remaining_sq_distances[rows, nearest])
            if not has_candidate.any():
                break
            self.edges[nodes[has_candidate], edge] = candidates[rows, nearest][
                has_candidate
            ]
            sq_distances_to_nearest = (
                sq_distances
                + sq_distances[rows, nearest, None]
                - 2 * dot_products[rows, nearest]
            )
            remaining_sq_distances[
                settings.relaxation**2 * sq_distances_to_nearest <= sq_distances
            ] = np.inf
            remaining_sq_distances[rows, nearest] = np.inf

    def _search_together(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        beams = np.full((len(queries), beam_width), _EMPTY_ENTRY)
        # `visited` has one row per query, non-zero at visited nodes. An extra first cell covers the padding ID -1.
        max_candidates = max(
            len(self.entries), EXPANSIONS_PER_STEP * self.edges.shape[1]
        )
        visited = np.zeros(
            len(queries) * (len(self.vectors) + 1), np.min_scalar_type(max_candidates)
        )
        visited[:: len(self.vectors) + 1] = 1
        active = np.arange(len(queries))
        candidates = np.tile(self.entries, (len(queries), 1))
        while len(active):
            cells = (active * (len(self.vectors) + 1) + 1)[:, None] + candidates
            new_indices = np.flatnonzero(visited.take(cells) == 0)
            # Deduplicate each query's candidates, keeping the occurrence whose marker is written last.
            new_cells = cells.take(new_indices)
            markers = (new_indices % candidates.shape[1] + 1).astype(visited.dtype)
            visited[new_cells] = markers
            new_indices = new_indices[visited.take(new_cells) == markers]
            new_nodes = candidates.take(new_indices)

            sq_distances = self._squared_distances(
                new_nodes, queries, active.take(new_indices // candidates.shape[1])
            )
            new_entries = np.full(candidates.shape, _EMPTY_ENTRY)
            new_entries.put(
                new_indices,
                sq_distances.view(np.int32).astype(np.int64) << 32 | new_nodes << 1,
            )
            merged = np.sort(
                np.concatenate([beams[active], new_entries], axis=1), axis=1
            )[:, :beam_width]

            is_unexpanded = (merged & 1) == 0
            expansion_rank = np.cumsum(is_unexpanded, axis=1) - 1
            row, column = np.nonzero(
                is_unexpanded & (expansion_rank < EXPANSIONS_PER_STEP)
            )
            candidates = np.full(
                (len(active), EXPANSIONS_PER_STEP, self.edges.shape[1]), -1, np.int32
            )
            candidates[row, expansion_rank[row, column]] = self.edges[
                _decode_node_ids(merged[row, column])
            ]
            merged[row, column] |= 1
            beams[active] = merged
            is_unfinished = is_unexpanded.any(axis=1)
            active = active[is_unfinished]
            candidates = candidates.reshape(len(candidates), -1)[is_unfinished]
        return np.where(beams == _EMPTY_ENTRY, -1, _decode_node_ids(beams))

    def _squared_distances(
        self, nodes: np.ndarray, queries: np.ndarray, query_indices: np.ndarray
    ) -> np.ndarray:
        self.visits += len(nodes)
        sq_distances = np.empty(len(nodes), np.float32)
        for batch in (
            slice(start, start + _PAIRS_IN_CACHE)
            for start in range(0, len(nodes), _PAIRS_IN_CACHE)
        ):
            deltas = self.vectors.take(nodes[batch], axis=0)
            deltas -= queries.take(query_indices[batch], axis=0)
            np.einsum("ij,ij->i", deltas, deltas, out=sq_distances[batch])
        return sq_distances

    def _link_back(self, nodes: np.ndarray, settings: GraphSettings) -> None:
        """Add reverse edges from the new nodes' neighbours, and prune any neighbour whose adjacency list overflows."""
        row, column = np.nonzero(self.edges[nodes] >= 0)
        target_order = np.argsort(self.edges[nodes[row], column], kind="stable")
        sources = nodes[row][target_order]
        targets = self.edges[nodes[row], column][target_order]
        run_starts, new_edge_counts = find_runs(targets)
        unique_targets = targets[run_starts]
        max_degree = self.edges.shape[1]
        degrees = (self.edges[unique_targets] >= 0).sum(axis=1)
        padded_edges = np.pad(
            self.edges[unique_targets],
            ((0, 0), (0, new_edge_counts.max())),
            constant_values=-1,
        )
        padded_edges[
            parent_indices(new_edge_counts), concat_ranges(degrees, new_edge_counts)
        ] = sources
        self.edges[unique_targets] = padded_edges[:, :max_degree]
        if (exceeds_max_degree := degrees + new_edge_counts > max_degree).any():
            self.prune(
                unique_targets[exceeds_max_degree],
                padded_edges[exceeds_max_degree, : (degrees + new_edge_counts).max()],
                settings,
            )

    def _open_unreached(self) -> None:
        """Add entry nodes until every node is reachable, since pruning can remove a node's last incoming edge."""
        visited = np.zeros(len(self.vectors), bool)
        frontier = self.entries
        while True:
            visited[frontier] = True
            frontier = np.unique(self.edges[frontier])
            frontier = frontier[(frontier >= 0) & ~visited[frontier]]
            if not len(frontier):
                if visited.all():
                    return
                frontier = np.flatnonzero(~visited)[:1]
                self.entries = np.append(self.entries, frontier)


def _decode_node_ids(beam_entries: np.ndarray) -> np.ndarray:
    return (beam_entries & 0xFFFFFFFF) >> 1
