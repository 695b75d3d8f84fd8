"""Cover tree over one tile of unit vectors, with dual-tree traversal for similarity search."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from courtcast.llm.arrays import concat_ranges

# Exceeds the rounding error of a distance derived from a cosine. Bounds are widened by this much.
DISTANCE_TOLERANCE = 1e-6
# A node that expands into more pairs than this uses matrix multiplication, `_STRIP_ROWS` children at a time.
_WIDE_PAIRS = 512
_STRIP_ROWS = 64
# All other nodes are expanded together, in batches of roughly this many child pairs.
_BATCH_PAIRS = 2048

# Parallel arrays of left nodes, right nodes, and the cosine similarity between their centres.
_NodePairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def cosine_to_euclidean(cosines: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree with nodes in breadth-first order. Node 0 is the root.

    A node covers `size` points from index `start`, all within `radius` of the first, which is its centre. Its
    `fan` children, starting at node `child`, cover those points with half the radius, and the first child shares
    the parent's centre. A leaf holds one point and is its own only child.
    """

    points: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    fan: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> tuple["CoverTree", np.ndarray]:
        """Build a tree from one or more unit vectors, and return it with the permutation applied to them."""
        order = np.arange(len(points))
        spans, node_attrs = [(0, len(points))], []
        for node, (start, size) in enumerate(spans):
            if size == 1:
                node_attrs.append((0.0, node, 1))
                continue
            members = order[start : start + size]
            radius = float(
                cosine_to_euclidean(points[members] @ points[members[0]]).max()
            )
            groups = _build_greedy_cover(points[members], radius)
            node_attrs.append((radius, len(spans), len(groups)))
            members[:] = members[np.concatenate(groups)]
            for group in groups:
                spans.append((start, len(group)))
                start += len(group)
        return (
            cls(
                points[order],
                *map(np.array, zip(*spans)),
                *map(np.array, zip(*node_attrs))
            ),
            order,
        )

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        """Return the centre of each of the given nodes."""
        return self.points.take(self.start[nodes], axis=0)

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of all the given nodes."""
        return concat_ranges(self.child[nodes], self.fan[nodes])

    def outline(self, max_nodes: int) -> np.ndarray:
        """Return up to `max_nodes` nodes that cover all points, by repeatedly expanding the largest-radius node."""
        nodes = np.zeros(1, int)
        while True:
            widest = nodes[self.radius[nodes].argmax()]
            if self.size[widest] == 1 or len(nodes) - 1 + self.fan[widest] > max_nodes:
                return nodes
            nodes = np.append(nodes[nodes != widest], self.children(widest[None]))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-point `values` within each node."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.start + self.size] - prefix_sums[self.start]

    def hand_down(self, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """For each point, sum the `values` of the `nodes` that cover it."""
        deltas = np.zeros(len(self.points) + 1, np.int64)
        np.add.at(deltas, self.start[nodes], values)
        np.subtract.at(deltas, self.start[nodes] + self.size[nodes], values)
        return np.cumsum(deltas[:-1])

    def spokes(self, nodes: np.ndarray) -> np.ndarray:
        """Return a (2, n) array of edges from every point of the given nodes to its node's centre."""
        nodes = np.unique(nodes)
        return np.stack(
            [
                concat_ranges(self.start[nodes], self.size[nodes]),
                np.repeat(self.start[nodes], self.size[nodes]),
            ]
        )


def _build_greedy_cover(points: np.ndarray, radius: float) -> list[np.ndarray]:
    """Greedily group points into balls whose radius is the next power of two below `radius`, each with its centre first."""
    if radius <= DISTANCE_TOLERANCE:
        return list(np.arange(len(points))[:, None])
    min_cosine = 1 - 4.0 ** (math.ceil(math.log2(radius)) - 1) / 2
    groups = []
    unassigned = np.ones(len(points), bool)
    for centre in range(len(points)):
        if unassigned[centre]:
            covered = unassigned[centre:] & (
                points[centre:] @ points[centre] > min_cosine
            )
            covered[0] = True
            groups.append(centre + np.flatnonzero(covered))
            unassigned[groups[-1]] = False
    # Rounding can put a boundary point inside the first ball, which would then never shrink.
    return groups if len(groups) > 1 else _build_greedy_cover(points, radius / 2)


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[np.ndarray]:
    """Yield (2, n) arrays of `left` and `right` nodes whose point pairs all have cosine similarity >= `threshold`.

    Every matching pair of points belongs to exactly one node pair. Based on the covering radii, a node pair is
    pruned if none of its points can match, yielded if all of them must match, and expanded otherwise.
    """
    max_distance = cosine_to_euclidean(threshold)

    def traverse(
        left_nodes: np.ndarray, right_nodes: np.ndarray, cosines: np.ndarray
    ) -> Iterator[np.ndarray]:
        if left is right:
            cosines[left.start[left_nodes] == right.start[right_nodes]] = 1
        distances = cosine_to_euclidean(cosines)
        radii = left.radius[left_nodes] + right.radius[right_nodes] + DISTANCE_TOLERANCE
        both_leaves = (left.size[left_nodes] == 1) & (right.size[right_nodes] == 1)
        is_match = np.where(
            both_leaves, cosines >= threshold, distances + radii <= max_distance
        )
        yield np.stack([left_nodes[is_match], right_nodes[is_match]])

        needs_expansion = (distances - radii <= max_distance) & ~is_match & ~both_leaves
        left_nodes = left_nodes[needs_expansion]
        right_nodes = right_nodes[needs_expansion]
        is_wide = (
            np.bincount(left_nodes, left.fan[left_nodes] * right.fan[right_nodes])
            > _WIDE_PAIRS
        )
        for node in np.argwhere(is_wide):
            for pairs in _find_candidate_pairs(
                left,
                right,
                left.children(node),
                right.children(right_nodes[left_nodes == node]),
                max_distance,
            ):
                yield from traverse(*pairs)
        is_narrow = ~is_wide[left_nodes]
        for pairs in _expand_child_pairs(
            left, right, left_nodes[is_narrow], right_nodes[is_narrow]
        ):
            yield from traverse(*pairs)

    root = np.zeros(1, int)
    return traverse(root, root, np.vecdot(left.centres(root), right.centres(root)))


def _find_candidate_pairs(
    left: CoverTree,
    right: CoverTree,
    left_nodes: np.ndarray,
    right_nodes: np.ndarray,
    max_distance: float,
) -> Iterator[_NodePairs]:
    """Yield the pairs of `left_nodes` and `right_nodes` whose bounding balls are within `max_distance`."""
    centres = right.centres(right_nodes)
    margins = right.radius[right_nodes] + max_distance + 2 * DISTANCE_TOLERANCE
    for offset in range(0, len(left_nodes), _STRIP_ROWS):
        batch = left_nodes[offset : offset + _STRIP_ROWS]
        cosines = left.centres(batch) @ centres.T
        radii, radius_indices = np.unique(left.radius[batch], return_inverse=True)
        min_cosines = 1 - (radii[:, None] + margins) ** 2 / 2
        candidates = np.flatnonzero(cosines >= min_cosines[radius_indices])
        rows, columns = np.divmod(candidates, len(right_nodes))
        yield batch[rows], right_nodes[columns], cosines.take(candidates)


def _expand_child_pairs(
    left: CoverTree, right: CoverTree, left_nodes: np.ndarray, right_nodes: np.ndarray
) -> Iterator[_NodePairs]:
    """Yield the Cartesian product of the left and right children of each node pair, in batches."""
    if len(left_nodes) == 0:
        return
    counts = left.fan[left_nodes] * right.fan[right_nodes]
    for batch in np.split(
        np.arange(len(left_nodes)),
        1 + np.flatnonzero(np.diff(counts.cumsum() // _BATCH_PAIRS)),
    ):
        left_parents = np.repeat(left_nodes[batch], counts[batch])
        right_parents = np.repeat(right_nodes[batch], counts[batch])
        rows, columns = np.divmod(
            concat_ranges(np.zeros_like(batch), counts[batch]), right.fan[right_parents]
        )
        left_children = left.child[left_parents] + rows
        right_children = right.child[right_parents] + columns
        yield left_children, right_children, np.vecdot(
            left.centres(left_children), right.centres(right_children)
        )
