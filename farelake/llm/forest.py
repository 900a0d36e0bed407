"""Compile a random forest to a column expression that can score array elements without a join."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, call_function, col, expr

NUM_TREES = 31
MAX_DEPTH = 10

# Matches a split or leaf node in an MLlib tree's debug string, which lists nodes depth-first.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Forest:
    """Decision trees stored as SQL strings for easy serialization. Each maps a ``features`` array to 1 or 0."""

    trees: Sequence[str]

    def probability(self, features: Column) -> Column:
        """Return the fraction of trees that predict the positive class for an array of doubles."""
        mean_vote = expr(f"features -> ({' + '.join(self.trees)}) / {len(self.trees)}")
        return call_function("transform", array(features), mean_vote)[0]


def fit_forest(
    examples: DataFrame, num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH
) -> Forest:
    """Fit an MLlib random forest on the ``features`` array and boolean ``label`` columns.

    Empty input yields a forest that always predicts the positive class.
    """
    if examples.isEmpty():
        return Forest(["1"])
    train_df = examples.select(
        array_to_vector("features").alias("features"), col("label").cast("double")
    )
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=0
    )
    return Forest(
        [
            _tree_to_sql(_NODE_PATTERN.finditer(tree.toDebugString))
            for tree in classifier.fit(train_df).trees
        ]
    )


def _tree_to_sql(nodes: Iterator[re.Match]) -> str:
    feature, threshold, prediction = next(nodes).groups()
    if prediction:
        return str(int(float(prediction)))
    return f"if(features[{feature}] <= {threshold}D, {_tree_to_sql(nodes)}, {_tree_to_sql(nodes)})"
