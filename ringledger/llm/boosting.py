"""Gradient-boosted trees for binary classification, trained with aggregations and scored in SQL.

Trees grow level by level from histograms, with Newton steps on the logistic loss (Chen and
Guestrin, "XGBoost", 2016). For each level Spark sums gradients by node, feature and bin. Only those
sums are collected to the driver, which selects the splits.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    expr,
    percentile,
    posexplode,
)

from ringledger.storage import materialize, scratch_folder

_CELLS_PER_TASK = 100_000
_ROOT = 1

# A histogram bin: (upper edge, gradient sum, Hessian sum).
_Bin = tuple[float, float, float]


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters: tree count, maximum depth, bin count, learning rate and L2 penalty."""

    trees: int = 10
    depth: int = 3
    bins: int = 16
    learning_rate: float = 0.5
    penalty: float = 1.0


@dataclass
class Tree:
    """A decision tree. Node ``n`` routes values <= its threshold to ``2n``, others to ``2n + 1``."""

    splits: dict[int, tuple[str, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=lambda: {_ROOT: 0.0})

    def sql(self, leaves: dict[int, str], node: int = _ROOT) -> str:
        if node not in self.splits:
            return leaves[node]
        feature, threshold = self.splits[node]
        left = self.sql(leaves, 2 * node)
        right = self.sql(leaves, 2 * node + 1)
        return f"IF(`{feature}` <= {threshold!r}D, {left}, {right})"


@dataclass
class BoostedTrees:
    bias: float
    trees: list[Tree] = field(default_factory=list)

    def probability(self) -> Column:
        """Return the positive-class probability, computed from the feature columns."""
        terms = (
            tree.sql({n: f"{v!r}D" for n, v in tree.values.items()})
            for tree in self.trees
        )
        return 1 / (1 + exp(-expr(" + ".join([f"{self.bias!r}D", *terms]))))


def fit_boosted_trees(
    df: DataFrame, features: Sequence[str], label: str, params: Boosting = Boosting()
) -> BoostedTrees:
    """Fit a model to a materialised DataFrame of non-null numeric features and a boolean label.

    If the input is empty or has only one class, the model predicts a constant probability.
    """
    quantile_levels = [step / params.bins for step in range(1, params.bins + 1)]
    quantiles = (percentile(name, [0.0, *quantile_levels]) for name in features)
    total, positives, *edges = df.agg(count("*"), count_if(label), *quantiles).first()
    model = BoostedTrees(bias=log((positives + 0.5) / (total - positives + 1)))
    if positives in (0, total):
        return model

    # No tree can distinguish rows that fall in the same bins, so pre-aggregate them.
    cells = df.groupBy(*map(_bin_feature, features, edges)).agg(
        count("*").alias("_rows"), count_if(label).alias("_yes")
    )
    with scratch_folder(df.sparkSession) as scratch_dir:
        cells = materialize(
            cells.repartition(ceil(total / _CELLS_PER_TASK)), f"{scratch_dir}/cells"
        )
        cells = cells.coalesce(ceil(total / _CELLS_PER_TASK))
        for _ in range(params.trees):
            model.trees.append(_grow_tree(cells, features, model.probability(), params))
    return model


def _bin_feature(feature: str, edges: list[float]) -> Column:
    """Round a feature up to its bin edge, which keeps it on the same side of every threshold."""
    *lower_edges, max_edge = sorted(set(edges))
    cases = " ".join(
        f"WHEN `{feature}` <= {edge!r}D THEN {edge!r}D" for edge in lower_edges
    )
    return expr(
        f"CASE {cases} ELSE {max_edge!r}D END" if lower_edges else f"{max_edge!r}D"
    ).alias(feature)


def _grow_tree(
    cells: DataFrame, features: Sequence[str], probability: Column, params: Boosting
) -> Tree:
    expected = col("_rows") * col("_chance")
    gradients = cells.withColumn("_chance", probability).withColumns(
        {
            "_gradient": expected - col("_yes"),
            "_curvature": expected * (1 - col("_chance")),
        }
    )
    tree = Tree()
    for level in range(params.depth):
        gradient_sums = (
            gradients.withColumn(
                "_node", expr(tree.sql({n: str(n) for n in tree.values}))
            )
            .select("_node", "_gradient", "_curvature", posexplode(array(*features)))
            .groupBy("_node", "pos", "col")
            .sum("_gradient", "_curvature")
        )
        histograms = defaultdict(lambda: defaultdict(list))
        for node, feature_index, *bin_stats in sorted(gradient_sums.collect()):
            if node >= 2**level:
                histograms[node][features[feature_index]].append(tuple(bin_stats))
        if not sum(
            _split(tree, node, node_hists, params)
            for node, node_hists in histograms.items()
        ):
            break
    return tree


def _split(
    tree: Tree, node: int, histograms: dict[str, list[_Bin]], params: Boosting
) -> bool:
    """Set a node's weight and its best split, if any reduces the loss. Return whether it split."""

    def structure_score(gradient: float, hessian: float) -> float:
        return gradient**2 / (hessian + params.penalty)

    def leaf_weight(gradient: float, hessian: float) -> float:
        # Clip the Newton step, which overshoots badly when one class is rare.
        return params.learning_rate * min(
            max(-gradient / (hessian + params.penalty), -4), 4
        )

    best_gain = 0.0
    for feature, bins in histograms.items():
        parent = sum(stats[1] for stats in bins), sum(stats[2] for stats in bins)
        tree.values[node] = leaf_weight(*parent)
        left = (0.0, 0.0)
        for edge, gradient, hessian in bins[:-1]:
            left = left[0] + gradient, left[1] + hessian
            right = parent[0] - left[0], parent[1] - left[1]
            gain = (
                structure_score(*left)
                + structure_score(*right)
                - structure_score(*parent)
            )
            # The tolerance stops Spark's summation order from breaking ties between equal splits.
            if gain > best_gain * (1 + 1e-9) + 1e-6:
                best_gain, tree.splits[node] = gain, (feature, edge)
                tree.values |= {
                    2 * node: leaf_weight(*left),
                    2 * node + 1: leaf_weight(*right),
                }
    return node in tree.splits
