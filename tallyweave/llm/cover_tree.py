"""Cover trees (Beygelzimer, Kakade and Langford, 2006) and exact dual-tree maximum inner product
search (Curtin and Ram, 2014). Both operate on a single block of vectors within a task.
"""

from collections.abc import Iterator

import numpy as np

from tallyweave.llm.arrays import distinct, find_run_bounds, concat_ranges

# The covering radius shrinks by at least this factor from a node to its children.
_BASE = 1.3

# Nodes with at most this many rows hold them directly as leaf children.
_BUCKET_ROWS = 16

# Maximum number of sibling query nodes scored in one matrix product.
_SIBLINGS_PER_STEP = 64

# Widens every bound by this fraction of the product of the norms, so that rounding error never prunes a tie.
_ROUNDING_TOLERANCE = 1e-9


class CoverTree:
    """A cover tree over the rows of `vectors`. Node 0 is the root, and each row has one leaf.

    Each node is centred on the row `centre`, with vector `point`, and covers the rows `order[start:end]`,
    all within its `radius`. Its `num_children` children start at index `first_child`. They are either single
    rows or separated by more than their maximum covering radius. One child shares the parent's centre.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        points = vectors.astype(float)
        self.order = np.arange(len(points))
        distances = np.linalg.norm(points - points[0], axis=1)
        nodes = [(0, 0, len(points), distances.max())]
        children = []
        for centre, start, end, radius in nodes:
            first_child, members = len(nodes), self.order[start:end]
            if radius and len(members) > _BUCKET_ROWS:
                centres, nearest, distances[members] = _build_greedy_net(
                    points, members, centre, distances[members], radius / _BASE
                )
                self.order[start:end] = members[np.argsort(nearest, kind="stable")]
                first, last = find_run_bounds(np.sort(nearest))
                radii = np.maximum.reduceat(distances[self.order[start:end]], first)
                nodes += zip(centres, start + first, start + last + 1, radii)
            elif len(members) > 1:
                nodes += [
                    (row, position, position + 1, 0.0)
                    for position, row in enumerate(members, start)
                ]
            children.append((first_child, len(nodes) - first_child))
        self.centre, self.start, self.end, self.radius = map(np.array, zip(*nodes))
        self.first_child, self.num_children = map(np.array, zip(*children))
        self.is_leaf = self.num_children == 0
        self.point = points[self.centre]
        self.norm = np.linalg.norm(self.point, axis=1)

    def children(self, nodes: np.ndarray | list[int]) -> np.ndarray:
        """Return the indices of all children of `nodes`."""
        return concat_ranges(self.first_child[nodes], self.num_children[nodes])

    def least(self, row_values: np.ndarray) -> np.ndarray:
        """Return, for each node, the minimum of `row_values` over the rows it covers."""
        boundaries = np.column_stack([self.start, self.end]).ravel()
        return np.minimum.reduceat(
            np.append(row_values[self.order], np.inf), boundaries
        )[::2]


class DualTreeSearch:
    """Find the top `k` data rows by inner product for each query row, breaking ties by smallest id.

    Results are stored in `query_rows`, `data_rows` and `scores`, ordered by query and rank. A data row is excluded
    if it has the same id as the query, or if its score is clearly below the query's entry in `min_scores`.

    Both trees are traversed together. Each step scores sibling query nodes against their parent's remaining
    candidate data nodes. A node pair is pruned once the upper bound on its score, given the radii, is below
    the lower bound on the k-th best score of every query in the node.
    """

    def __init__(
        self,
        query_tree: CoverTree,
        query_ids: np.ndarray,
        min_scores: np.ndarray,
        data_tree: CoverTree,
        data_ids: np.ndarray,
        k: int,
    ):
        self._queries = query_tree
        self._query_ids = query_ids
        self._data = data_tree
        self._data_ids = data_ids
        self._k = k
        self._worst = query_tree.least(min_scores.astype(float))
        # Any set of this many data rows still has at least k after excluding a query's own id.
        self._enough_rows = k + distinct(data_ids)[1].max()
        self._is_surplus = (
            data_tree.is_leaf
            & _excess_duplicate_mask(data_tree, data_ids, k)[data_tree.centre]
        )
        self._answers = [np.empty(0, np.int64)] * len(query_ids)
        self.pairs_scored = 0
        stack = [(np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while stack:
            stack += self._visit(*stack.pop())
        self.query_rows = np.repeat(
            np.arange(len(query_ids)), [len(rows) for rows in self._answers]
        )
        self.data_rows = np.concatenate(self._answers)
        self.scores = self._exact_scores(self.query_rows, self.data_rows)

    def _visit(
        self, query_nodes: np.ndarray, data_nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Prune pairs of the given nodes and yield the (query nodes, data nodes) batches to visit next."""
        query_tree, data_tree = self._queries, self._data
        is_candidate = self._open_pairs(query_nodes, data_nodes)
        is_active = is_candidate.any(axis=1)
        is_leaf = is_active & query_tree.is_leaf[query_nodes]
        is_internal = is_active & ~query_tree.is_leaf[query_nodes]

        for node, candidate_mask in zip(
            query_nodes[is_internal], is_candidate[is_internal]
        ):
            siblings = query_tree.children([node])
            self._worst[siblings] = np.maximum(self._worst[siblings], self._worst[node])
            refined_nodes = self._refined(
                data_nodes[candidate_mask], query_tree.radius[siblings].max()
            )
            for start in range(0, len(siblings), _SIBLINGS_PER_STEP):
                yield siblings[start : start + _SIBLINGS_PER_STEP], refined_nodes

        leaf_query_candidates = data_nodes[is_candidate[is_leaf].any(axis=0)]
        if data_tree.is_leaf[leaf_query_candidates].all():
            for node, candidate_mask in zip(
                query_nodes[is_leaf], is_candidate[is_leaf]
            ):
                self._answer(
                    query_tree.centre[node],
                    data_tree.centre[data_nodes[candidate_mask]],
                )
        else:
            yield query_nodes[is_leaf], self._refined(leaf_query_candidates, 0.0)

    def _open_pairs(
        self, query_nodes: np.ndarray, data_nodes: np.ndarray
    ) -> np.ndarray:
        """Tighten the k-th score lower bounds using the data centres, and return a mask of the unpruned pairs."""
        query_tree, data_tree = self._queries, self._data
        scores = query_tree.point[query_nodes] @ data_tree.point[data_nodes].T
        self.pairs_scored += scores.size
        query_ball = (
            query_tree.norm[query_nodes, None],
            query_tree.radius[query_nodes, None],
        )
        if len(data_nodes) >= self._enough_rows:
            lower_bounds = scores - inner_product_error_bound(
                *query_ball, data_tree.norm[data_nodes], 0.0
            )
            lower_bounds.partition(-self._enough_rows)
            self._worst[query_nodes] = np.maximum(
                self._worst[query_nodes], lower_bounds[:, -self._enough_rows]
            )
        upper_bounds = scores + inner_product_error_bound(
            *query_ball, data_tree.norm[data_nodes], data_tree.radius[data_nodes]
        )
        return upper_bounds >= self._worst[query_nodes, None]

    def _refined(self, nodes: np.ndarray, min_radius: float) -> np.ndarray:
        """Replace internal data `nodes` of at least `min_radius` with their children, skipping excess duplicates."""
        should_split = ~self._data.is_leaf[nodes] & (
            self._data.radius[nodes] >= min_radius
        )
        children = self._data.children(nodes[should_split])
        return np.concatenate(
            [nodes[~should_split], children[~self._is_surplus[children]]]
        )

    def _answer(self, query_row: int, data_rows: np.ndarray) -> None:
        rows = data_rows[self._data_ids[data_rows] != self._query_ids[query_row]]
        rank_order = np.lexsort(
            (self._data_ids[rows], -self._exact_scores(query_row, rows))
        )
        self._answers[query_row] = rows[rank_order[: self._k]]

    def _exact_scores(
        self, query_rows: np.ndarray | int, data_rows: np.ndarray
    ) -> np.ndarray:
        return (self._queries.vectors[query_rows] * self._data.vectors[data_rows]).sum(
            axis=1
        )


def inner_product_error_bound(
    query_norm: np.ndarray,
    query_radius: np.ndarray | float,
    data_norm: np.ndarray,
    data_radius: np.ndarray | float,
) -> np.ndarray:
    """Bound how far the inner product of points in two balls can differ from that of the centres."""
    max_data_norm = (data_norm + data_radius) * (1 + _ROUNDING_TOLERANCE)
    return query_norm * (max_data_norm - data_norm) + query_radius * max_data_norm


def _excess_duplicate_mask(tree: CoverTree, ids: np.ndarray, k: int) -> np.ndarray:
    """Flag rows that cannot rank in the top `k`: over `k` smaller ids share the vector, and at most one is the query's."""
    is_excess = np.zeros(len(ids), bool)
    for node in np.flatnonzero((tree.radius == 0) & (tree.num_children > k + 1)):
        rows = tree.order[tree.start[node] : tree.end[node]]
        is_excess[rows] = ids[rows] > np.unique(ids[rows])[: k + 1].max()
    return is_excess


def _build_greedy_net(
    points: np.ndarray,
    members: np.ndarray,
    centre: int,
    distances: np.ndarray,
    radius: float,
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Select centres by farthest-first traversal until every member is within `radius` of one.

    Returns the centres and, for each member, the index of its nearest centre and the distance to it.
    """
    member_points = points[members]
    centres = [centre]
    nearest = np.zeros(len(members), np.int64)
    while distances[farthest := distances.argmax()] > radius:
        differences = member_points - member_points[farthest]
        new_distances = np.sqrt(np.einsum("ij,ij->i", differences, differences))
        nearest[new_distances < distances] = len(centres)
        distances = np.minimum(distances, new_distances)
        centres.append(members[farthest])
    return centres, nearest, distances
