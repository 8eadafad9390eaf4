"""Score with a depth-truncated random forest to avoid training a separate, shallower one."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from churnhouse.operators.execution import get_shared_dir


def truncated_forest_probability(
    spark: SparkSession, forest: RandomForestClassificationModel, depth: int
) -> Column:
    """Return the probability of label 1 for ``features`` as if the forest had been trained only to ``depth``.

    Trees grow level by level, so the same data, parameters and seed give the same upper levels for any ``maxDepth``.
    """
    trees = _extract_truncated_trees(spark, forest, depth)

    @F.arrow_udf("double")
    def probability(features: pa.Array) -> pa.Array:
        x = features.flatten().to_numpy().reshape(len(features), -1)
        votes = np.zeros((len(features), 2))
        stack = [(tree, np.arange(len(x))) for tree in reversed(trees)]
        while stack:
            (class_probs, split), row_idx = stack.pop()
            if split is None:
                votes[row_idx] += class_probs
            else:
                feature, threshold, left, right = split
                goes_left = x[row_idx, feature] <= threshold
                stack += [(left, row_idx[goes_left]), (right, row_idx[~goes_left])]
        return pa.array(votes[:, 1] / votes.sum(axis=1))

    return probability(vector_to_array(F.col("features")))


def _extract_truncated_trees(
    spark: SparkSession, forest: RandomForestClassificationModel, depth: int
) -> list[tuple]:
    """Return each tree as nested (class probabilities, split) pairs. Only a saved model exposes per-node counts."""
    model_dir = f"{get_shared_dir(spark)}/forest-{uuid.uuid4().hex}"
    forest.save(model_dir)
    nodes = {
        (tree_id, node.id): node
        for tree_id, node in spark.read.parquet(f"{model_dir}/data").collect()
    }

    def build_subtree(tree_id: int, node_id: int, remaining_depth: int) -> tuple:
        node = nodes[tree_id, node_id]
        class_probs = np.array(node.impurityStats) / (sum(node.impurityStats) or 1)
        if remaining_depth == 0 or node.leftChild < 0:
            return class_probs, None
        left, right = (
            build_subtree(tree_id, child, remaining_depth - 1)
            for child in (node.leftChild, node.rightChild)
        )
        # Match Spark's pruning, which merges sibling leaves that predict the same label.
        if (
            left[1] is None
            and right[1] is None
            and left[0].argmax() == right[0].argmax()
        ):
            return class_probs, None
        return class_probs, (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold[0],
            left,
            right,
        )

    return [build_subtree(tree_id, 0, depth) for tree_id in range(forest.getNumTrees)]
