"""Node table representation of decision trees, and vectorized tree traversal.

A tree's root has ``node_id`` 1, and node k has children 2k and 2k + 1. A row goes right if its
bin for ``feature_index`` is at least ``bin``, or if it is missing and ``missing_right`` is set.
A leaf has ``feature_index`` set to ``LEAF`` and adds its ``value`` to the margin.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
from numpy.typing import ArrayLike

from foresift.boosting.binning import Block

LEAF = -1
MAX_DEPTH = 30
# Fixed overhead per split and cost of one traversal step per row, in single-row split evaluations.
SPLIT_OVERHEAD, STEP_COST = 1 << 15, 64
ROWS_PER_CHUNK = 64
NODE_DTYPE = np.dtype(
    [(name, np.int32) for name in ("tree", "node_id", "depth", "feature_index", "bin")]
    + [("missing_right", bool)]
    + [(name, float) for name in ("gain", "gradient", "cover", "value")]
)
NODE_SCHEMA = """
    tree int, node_id int, depth int, feature_index int, bin int, missing_right boolean,
    gain double, gradient double, cover double, value double"""


def build_node_table(columns: Mapping[str, ArrayLike]) -> np.ndarray:
    """Build a ``NODE_DTYPE`` array from named columns. Missing columns default to zero."""
    nodes = np.zeros(len(columns["tree"]), NODE_DTYPE)
    for name in set(NODE_DTYPE.names) & set(columns):
        nodes[name] = columns[name]
    return nodes


def sort_nodes(nodes: np.ndarray) -> np.ndarray:
    """Sort nodes by ``tree`` and ``node_id``."""
    return nodes.take(np.lexsort([nodes["node_id"], nodes["tree"]]))


def _branchless_select(
    left: ArrayLike, right: ArrayLike, goes_right: np.ndarray
) -> np.ndarray:
    """Select between integers like ``np.where``, but without a branch per row."""
    return left ^ ((left ^ right) * goes_right.view(np.uint8))


def _evaluate_subtree(
    node: np.integer, children: Sequence[list], goes_right: Callable
) -> np.ndarray:
    """Return the leaf each row would reach from ``node``, preserving its compact integer dtype."""
    if children[node][0] == node:
        return node
    leaves = (
        _evaluate_subtree(type(node)(child), children, goes_right)
        for child in children[node]
    )
    return _branchless_select(*leaves, goes_right(int(node)))


def should_evaluate_all_splits(n_splits: int, n_steps: int, n_rows: int) -> bool:
    """Return whether evaluating every split on every row is faster than per-row traversal."""
    return n_splits * (n_rows + SPLIT_OVERHEAD) < n_steps * n_rows * STEP_COST


class SplitRules:
    """Split conditions by node index, with the indices of the left and right ``children``."""

    def __init__(self, nodes: np.ndarray, children: np.ndarray) -> None:
        self._children = children.ravel()
        self._tree = nodes["tree"].copy()
        self._feature = np.maximum(nodes["feature_index"], 0).astype(np.int64)
        # Subtracting 1 wraps the missing bin (0) around to 255, which sends missing values right.
        self._shift = nodes["missing_right"].astype(np.uint8)
        self._bin = nodes["bin"].astype(np.uint8) - self._shift

    def descend(self, block: Block, rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Route each row from its current node in ``nodes`` to a child."""
        # Terms are looked up row by row, unless the rows far outnumber the splits.
        if len(rows) >= ROWS_PER_CHUNK * len(self._feature) and block.has_room_for(
            self._feature
        ):
            vectors, vector_idx = block.lines(self._feature)
            bins = vectors.take((vector_idx * block.n_rows).take(nodes) + rows)
        else:
            bins = block.bins_at(rows, self._feature.take(nodes))
        bins -= self._shift.take(nodes)
        return self._children.take(2 * nodes + (bins >= self._bin.take(nodes)))

    def descend_lines(self, block: Block, nodes: np.ndarray) -> np.ndarray:
        """Advance a (trees, rows) array of unsigned node indices one level. All bits set is -1."""
        children = (self._children.reshape(-1, 2) + 1).astype(nodes.dtype)
        next_nodes = np.zeros_like(nodes)
        for node in np.flatnonzero(children.any(axis=1)).tolist():
            tree = self._tree[node]
            child = _branchless_select(*children[node], self._goes_right(block, node))
            next_nodes[tree] |= child * (nodes[tree] == node).view(np.uint8)
        return next_nodes - 1

    def sift(self, block: Block, tree: slice) -> np.ndarray:
        """Return each row's leaf index relative to the root, evaluating every split on every row."""
        children = (self._children.reshape(-1, 2)[tree] - tree.start).tolist()
        root = np.min_scalar_type(len(children)).type(0)
        return _evaluate_subtree(
            root, children, lambda n: self._goes_right(block, tree.start + n)
        )

    def _goes_right(self, block: Block, node: int) -> np.ndarray:
        bins = block.line(int(self._feature[node]))
        shift = self._shift[node]
        return (bins - shift if shift else bins) >= self._bin[node]


class Forest:
    """A sorted node table, laid out for fast traversal."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._values = nodes["value"].copy()
        self._roots = np.flatnonzero(nodes["node_id"] == 1)
        self._depths = np.maximum.reduceat(nodes["depth"], self._roots)
        self._sizes = np.diff(self._roots, append=len(nodes))
        node_keys = nodes["tree"].astype(np.int64) << 32 | nodes["node_id"]
        children = np.searchsorted(node_keys, node_keys + nodes["node_id"])[:, None] + [
            0,
            1,
        ]
        # Leaves point to themselves, so rows that reach one stay there while others descend.
        leaves = np.flatnonzero(nodes["feature_index"] == LEAF)
        children[leaves] = leaves[:, None]
        self._rules = SplitRules(nodes, children)

    def predict(self, trees: Sequence[int], block: Block) -> np.ndarray:
        """Return each tree's contribution to each row's margin, with shape (trees, rows).

        Vectorized byte comparisons are so fast that small trees evaluate every split on every row.
        """
        n_splits = self._sizes.take(trees).sum() // 2
        n_steps = self._depths.take(trees).sum()
        if not should_evaluate_all_splits(n_splits, n_steps, block.n_rows):
            return self._walk(trees, block)
        spans = [
            slice(self._roots[tree], self._roots[tree] + self._sizes[tree])
            for tree in trees
        ]
        predictions = np.empty((len(trees), block.n_rows))
        for prediction, span in zip(predictions, spans):
            prediction[:] = self._values[span].take(self._rules.sift(block, span))
        return predictions

    def _walk(self, trees: Sequence[int], block: Block) -> np.ndarray:
        nodes = self._roots.take(trees).repeat(block.n_rows)
        rows = np.tile(np.arange(block.n_rows), len(trees))
        for _ in range(self._depths.take(trees).max()):
            nodes = self._rules.descend(block, rows, nodes)
        return self._values.take(nodes).reshape(len(trees), -1)
