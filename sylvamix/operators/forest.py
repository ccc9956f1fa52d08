"""Decision tree and forest prediction from a table of rules.

Fitted and stored trees use the same representation, so a model can be saved as Parquet, inspected,
and applied later. A forest predicts by majority vote, with ties going to the lowest label.
`pyspark.ml` sums class probabilities instead, which can select a label that few trees predicted.

The root is node 1, and node n has children 2n (left) and 2n + 1 (right). A row goes left if its
`feature` is at most `threshold` or is in `left_codes`. Otherwise it goes right, including when the
split condition is missing from a corrupt table. At a leaf with a missing label, the tree returns
`NO_PREDICTION` and does not vote.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    get,
    greatest,
    length,
    lit,
    posexplode,
    sequence,
    transform,
)

from sylvamix.functions.columns import ColumnOrName, unpack_struct
from sylvamix.operators.batches import map_vectors

MAX_NODES = 20_000_000
MAX_BROADCAST_BYTES = 2**30
ABSENT = -1
NO_PREDICTION = -1
RULE_SCHEMA = (
    "tree_id bigint, node_no bigint, feature int, threshold double, "
    "left_codes array<int>, leaf_label int"
)


class _Nodes(NamedTuple):
    """The nodes of all trees packed into arrays, with each node identified by its index."""

    roots: np.ndarray
    node_no: np.ndarray
    label: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    left_codes: np.ndarray

    @classmethod
    def of(cls, rules: pa.Table) -> "_Nodes":
        """Build the node arrays from a rules table, deduplicating repeated nodes."""
        tree_ids, tree_indices = np.unique(
            rules["tree_id"].to_numpy(), return_inverse=True
        )
        node_numbers, ranks = np.unique(
            rules["node_no"].to_numpy(), return_inverse=True
        )
        keys, first_indices = np.unique(
            tree_indices * len(node_numbers) + ranks, return_index=True
        )
        rules, tree_indices, node_no = (
            rules.take(first_indices),
            tree_indices[first_indices],
            node_numbers[ranks[first_indices]],
        )

        def find_nodes(
            tree_index: np.ndarray, node_number: np.ndarray | int
        ) -> np.ndarray:
            lookup_keys = tree_index * len(node_numbers) + node_numbers.searchsorted(
                node_number
            )
            slots = keys.searchsorted(lookup_keys) % len(keys)
            return np.where(
                (tree_indices[slots] == tree_index) & (node_no[slots] == node_number),
                slots,
                ABSENT,
            )

        feature = rules["feature"].fill_null(ABSENT).to_numpy()
        threshold = np.where(feature == ABSENT, np.nan, rules["threshold"].to_numpy())
        code_lists = rules["left_codes"].combine_chunks()
        codes = code_lists.flatten()
        node_indices = (
            pc.list_parent_indices(code_lists).filter(codes.is_valid()).to_numpy()
        )
        code_keys = _code_key(node_indices, codes.drop_null().to_numpy())[
            feature[node_indices] != ABSENT
        ]
        return cls(
            roots=find_nodes(np.arange(len(tree_ids)), 1),
            node_no=node_no,
            label=rules["leaf_label"].fill_null(NO_PREDICTION).to_numpy(),
            feature=feature.clip(0),
            threshold=threshold,
            children=find_nodes(
                tree_indices[:, None], 2 * node_no[:, None] + [0, 1]
            ).astype(np.int32),
            left_codes=np.sort(np.append(code_keys, np.iinfo(np.int64).max)),
        )

    def descend(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's leaf index in each tree, advancing all rows one level at a time."""
        leaves = np.empty((len(self.roots), len(rows)), np.int64)
        children = self.children.ravel()
        for current_nodes, root in zip(leaves, self.roots):
            current_nodes[:] = root
            active_rows = np.flatnonzero(children[2 * current_nodes] != ABSENT)
            while len(active_rows):
                nodes = current_nodes[active_rows]
                goes_right = ~self.goes_left(
                    nodes, rows[active_rows, self.feature[nodes]]
                )
                current_nodes[active_rows] = nodes = children[2 * nodes + goes_right]
                active_rows = active_rows[children[2 * nodes] != ABSENT]
        return leaves.T

    def goes_left(self, nodes: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return whether each value satisfies its node's split condition."""
        thresholds = self.threshold[nodes]
        is_left = values <= thresholds
        categorical = np.flatnonzero(np.isnan(thresholds))
        keys = _code_key(nodes[categorical], values[categorical].astype(np.int64))
        is_left[categorical] = (
            self.left_codes[np.searchsorted(self.left_codes, keys)] == keys
        )
        return is_left

    def running_votes(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cumulative votes per row and label after each tree.

        `NO_PREDICTION` is counted in an extra last column that is excluded from the result.
        """
        votes = np.zeros((len(rows), self.label.max(initial=0) + 2), np.int32)
        for labels in self.label[self.descend(rows)].T:
            votes[np.arange(len(rows)), labels] += 1
            yield votes[:, :-1]


class Forest:
    """Decision trees over `n_features` features, ordered by `tree_id` and broadcast once."""

    def __init__(self, spark: SparkSession, rules: pa.Table, n_features: int):
        if not len(rules):
            raise ValueError("a forest needs at least one tree")
        nodes = _Nodes.of(rules)
        has_child = nodes.children != ABSENT
        if ABSENT in nodes.roots or (has_child[:, 0] != has_child[:, 1]).any():
            raise ValueError(
                "the rules lack a tree's root or one of a node's two children"
            )
        if nodes.feature.max() >= n_features:
            raise ValueError(
                f"the rules test features beyond the {n_features} of a vector"
            )
        if sum(array.nbytes for array in nodes) > MAX_BROADCAST_BYTES:
            raise ValueError(
                f"the trees take over {MAX_BROADCAST_BYTES:,} bytes: too many to send"
            )
        self.n_features = n_features
        self.tree_ids = sorted(rules["tree_id"].unique().to_pylist())
        self._arrays = spark.sparkContext.broadcast(tuple(nodes))

    @classmethod
    def from_table(cls, rules_df: DataFrame, n_features: int) -> "Forest":
        """Load a forest from a DataFrame of at most `MAX_NODES` rules."""
        rules = rules_df.limit(MAX_NODES + 1).toArrow()
        if len(rules) > MAX_NODES:
            raise ValueError(
                f"more than {MAX_NODES:,} tree nodes: too many for one model"
            )
        has_split = pc.field("threshold").is_valid() | pc.field("left_codes").is_valid()
        is_complete = (
            pc.field("leaf_label").is_valid()
            | pc.field("feature").is_valid() & has_split
        )
        if n_incomplete := len(rules.filter(~is_complete)):
            logging.getLogger(__name__).warning(
                "%d tree nodes are incomplete", n_incomplete
            )
        return cls(rules_df.sparkSession, rules, n_features)

    def vote(self, df: DataFrame, features: ColumnOrName = "features") -> DataFrame:
        """Add the majority `prediction` and its number of `votes`.

        Both are null if the feature vector is null or no tree votes.
        """

        def count_votes(nodes: _Nodes, rows: np.ndarray) -> list[np.ndarray]:
            *_, votes = nodes.running_votes(rows)
            predictions = _majority_vote(votes)
            counts = votes.max(axis=1)
            return [
                np.ma.masked_equal(predictions, NO_PREDICTION),
                np.ma.masked_equal(counts, 0),
            ]

        return df.select(
            "*",
            unpack_struct(
                self._map(features, count_votes, "prediction int, votes int")
            ),
        )

    def tree_predictions(self, features: ColumnOrName = "features") -> Column:
        """Return an array column with each tree's prediction."""
        return self._per_tree(
            features, lambda nodes, rows: nodes.label[nodes.descend(rows)], "int"
        )

    def growing_predictions(self, features: ColumnOrName = "features") -> Column:
        """Return an array of staged predictions: the majority vote of the first 1, 2, ... trees."""

        def predict_staged(nodes: _Nodes, rows: np.ndarray) -> np.ndarray:
            return np.column_stack(
                [_majority_vote(votes) for votes in nodes.running_votes(rows)]
            )

        return self._per_tree(features, predict_staged, "int")

    def leaf_numbers(self, features: ColumnOrName = "features") -> Column:
        """Return an array column with the `node_no` of the row's leaf in each tree."""
        return self._per_tree(
            features, lambda nodes, x: nodes.node_no[nodes.descend(x)], "bigint"
        )

    def leaf_finder(self) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Return an executor-side function mapping a matrix of rows to leaf numbers and labels."""
        broadcast_nodes = self._arrays

        def find_leaves(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            nodes = _Nodes(*broadcast_nodes.value)
            leaves = nodes.descend(rows)
            return nodes.node_no[leaves], nodes.label[leaves]

        return find_leaves

    def _per_tree(self, features: ColumnOrName, compute: Callable, kind: str) -> Column:
        return self._map(
            features, lambda *args: [compute(*args)], f"each array<{kind}>"
        )["each"]

    def _map(self, features: ColumnOrName, compute: Callable, schema: str) -> Column:
        broadcast_nodes = self._arrays

        def apply(rows: np.ndarray) -> Sequence[np.ndarray]:
            return compute(_Nodes(*broadcast_nodes.value), rows)

        return map_vectors(features, self.n_features, apply, schema)


def predict_subtree(rules: pa.Table, rows: np.ndarray) -> np.ndarray:
    """Predict labels for `rows` within a task, using the `rules` of a single subtree."""
    nodes = _Nodes.of(rules)._replace(roots=np.array([0]))
    return nodes.label[nodes.descend(rows)].ravel()


def count_node_visits(df: DataFrame, forest: Forest) -> DataFrame:
    """Count the rows (`n_rows`) visiting each `tree_id` and `node_no`, omitting unvisited nodes."""
    leaves_df = df.select(posexplode(forest.leaf_numbers()).alias("tree_no", "leaf"))
    path = transform(
        sequence(lit(0), _depth("leaf")), lambda depth: ancestor("leaf", depth)
    )
    tree_id = get(lit(forest.tree_ids), "tree_no").cast("bigint")
    return (
        leaves_df.groupBy("tree_no", "leaf")
        .count()
        .select(tree_id.alias("tree_id"), explode(path).alias("node_no"), "count")
        .groupBy("tree_id", "node_no")
        .agg(F.sum("count").alias("n_rows"))
    )


def ancestor(node_no: str, depth: Column) -> Column:
    """Return the ancestor of `node_no` at `depth`, or the node itself if it is no deeper."""
    levels = greatest(_depth(node_no) - depth, lit(0))
    return call_function("shiftright", col(node_no), levels)


def _depth(node_no: str) -> Column:
    return length(F.bin(node_no)) - 1


def _majority_vote(votes: np.ndarray) -> np.ndarray:
    return np.where(votes.any(axis=1), votes.argmax(axis=1), NO_PREDICTION).astype(
        np.int32
    )


def _code_key(slot: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Pack a node index and a 32-bit category code into one sortable key."""
    return slot * 2**32 + code
