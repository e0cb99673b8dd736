"""Tests for the histogram passes that grow the top levels of large trees."""

import numpy as np

from fitloom.arrow import deserialize_arrays
from fitloom.models import histograms, subtrees
from fitloom.models.histograms import Node, ClassCounts, iter_leaf_rows
from fitloom.models.splitting import TreeParams


def test_single_pass_class_counts_match_summed_indicators():
    rng = np.random.default_rng(0)
    bins = rng.integers(256, size=(3, 900), dtype=np.uint8)
    counts = rng.poisson(1, 900)
    labels = rng.integers(4, size=900).astype(float)
    indicator_stats = [
        counts,
        None,
        *((labels == label) * counts for label in range(5)),
    ]
    for row_indices in (np.flatnonzero(counts), np.arange(0)):
        stat_variants = ClassCounts(counts, labels, 5), indicator_stats
        results = (
            histograms._build_histograms(bins, [2, 0], row_indices, stats, 256)
            for stats in stat_variants
        )
        np.testing.assert_array_equal(*results)


def test_rows_are_routed_to_leaves_through_large_and_small_nodes():
    bins = np.arange(256, dtype=np.uint8)[None, ::-1]
    row_indices = np.arange(1, 256, 2)
    tree, expected = [Node(0)], {}
    for threshold in (127, 31, 7, 3, 1):
        tree[-2 if len(tree) > 1 else 0] = Node(
            0, feature=0, cut=threshold, left=len(tree)
        )
        parent_rows = expected.pop(len(tree) - 2, row_indices)
        left_mask = bins[0, parent_rows] <= threshold
        expected |= {
            len(tree): parent_rows[left_mask],
            len(tree) + 1: parent_rows[~left_mask],
        }
        tree += Node(0), Node(0)
    np.testing.assert_equal(dict(iter_leaf_rows(tree, bins, row_indices)), expected)


def test_bootstrap_samples_are_stored_with_their_blocks(spark):
    columns = "array(double(id)) point", "array(double(id % 2)) labels"
    df = spark.range(0, 200, numPartitions=2).selectExpr(*columns)
    params = TreeParams(np.array([[50, np.inf]]), 2, 1, 30, 1, True, 1.0, 0)
    for block_id, payload in subtrees.grow_top_levels(
        df, 200, 3, params
    ).blocks.collect():
        stored_counts = [
            subtrees._decompress_sample_counts(sample, 100)
            for sample in deserialize_arrays(payload)[2:]
        ]
        np.testing.assert_equal(
            stored_counts,
            [params.sample(tree_id, block_id, 100) for tree_id in range(3)],
        )
