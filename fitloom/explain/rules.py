"""Extract human-readable rules from a decision tree."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.features.steps import concat_feature_columns
from fitloom.functions.columns import column, literal
from fitloom.models.nodes import LEAF
from fitloom.models.trees import Trees
from fitloom.runtime import create_local_dataframe


def extract_tree_rules(tree: Trees, df: DataFrame, label: str) -> DataFrame:
    """Return the split, `n_rows`, `label_sum` and `rule` of each node reached by rows of `df`.

    The root has `node_id` 1. Node k routes rows whose `feature` is at most `threshold` to node 2k
    and the rest to 2k + 1. Leaves have a null `feature` and `threshold`.
    """
    nodes = tree.nodes
    paths = sorted(tree.paths(), key=lambda path: path[-1])
    rule_rows = []
    for path in paths:
        node_id, conditions = 1, []
        for parent, child in pairwise(path):
            is_right = child == nodes["right"][parent]
            name = tree.features[nodes["feature"][parent]]
            threshold = nodes["threshold"][parent]
            node_id = 2 * node_id + is_right
            conditions.append(f"{name} {'>' if is_right else '<='} {threshold}")
        node = path[-1]
        split = (None, None)
        if nodes["feature"][node] != LEAF:
            split = tree.features[nodes["feature"][node]], nodes["threshold"][node]
        rule_rows.append(
            (node, node_id, *split, " and ".join(conditions) or "all rows")
        )

    leaf = tree.leaves(concat_feature_columns(df, tree.features))[0]
    node_stats_df = (
        df.groupBy(leaf.alias("leaf"))
        .agg(F.count("*").alias("n_rows"), F.sum(column(label)).alias("label_sum"))
        .withColumn(
            "node", F.explode(literal(paths, "array<array<int>>")[F.col("leaf")])
        )
        .groupBy("node")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("label_sum").alias("label_sum"))
    )
    schema = "node int, node_id int, feature string, threshold double, rule string"
    return (
        create_local_dataframe(df.sparkSession, rule_rows, schema)
        .join(node_stats_df, "node")
        .select("node_id", "feature", "threshold", "n_rows", "label_sum", "rule")
    )
