"""Random forests that are trained, stored and applied as a DataFrame of nodes.

MLlib builds models in driver memory, so it is used only for small forests, a few trees at a time.
Larger forests are trained on the executors (see `subtrees`). In both cases the nodes are written
to shared storage, and tasks score chunks of rows against blocks of trees. Large forests are
materialized lazily, since many are fitted only to score a single holdout set.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fitloom.arrow import (
    serialize_arrays,
    build_binary_record_batch,
    to_list_array,
    to_numpy_matrix,
    to_numpy_vector,
    deserialize_arrays,
)
from fitloom.features.steps import ConstantPredictor, Step, concat_feature_columns
from fitloom.functions.columns import quoted
from fitloom.functions.numbers import argmax
from fitloom.models.histograms import compute_bin_edges
from fitloom.models.learners import COMPACT_DEPTH, MAX_CLASSES
from fitloom.models.nodes import (
    LEAF,
    NODE_SCHEMA,
    TreeBlock,
    unpack_nodes,
    extract_tree_nodes,
    pack_nodes,
)
from fitloom.models.splitting import TreeParams
from fitloom.models.subtrees import (
    SUBTREE_ROWS,
    PartialForest,
    grow_top_levels,
    grow_trees,
    grow_and_predict,
)
from fitloom.operators.frames import get_columns_by_type
from fitloom.runtime import (
    MAX_CONCURRENT_JOBS,
    MemoryBudget,
    run_concurrently,
    make_scratch_path,
    materialize,
    create_local_dataframe,
    get_task_count,
)

# Approximate limit on the nodes held in driver memory at once, unless a single tree exceeds it.
# The limit is shared by all forests that are trained concurrently.
GROUP_NODES = 640_000
# Approximate per-task limits on nodes (unless a single tree exceeds it) and on feature values.
BLOCK_NODES = 2**18
BATCH_CELLS = 2**19

ForestLearner = RandomForestRegressor | RandomForestClassifier
# Maps a block of trees and a feature matrix to one row of sums over those trees per input row.
TreeSumFn = Callable[[TreeBlock, np.ndarray], np.ndarray]

# Expected fraction of distinct rows that appear in a bootstrap sample.
_BOOTSTRAP_UNIQUE_FRACTION = 1 - 1 / math.e
# Adjacent rows are often similar, so keeping them in contiguous stripes improves compression.
_ROWS_PER_STRIPE = 64
_CHUNK_SCHEMA = "chunk int, task int, data binary"
_held_nodes = MemoryBudget(GROUP_NODES)


class Forest(Step):
    """A model that averages the `n_trees` trees in `nodes`, using the `features` columns as input.

    Adds the `output` column. If `classifies` is set, `output` is the most probable class and the
    `probability` array holds all class probabilities. `pieces` holds the same nodes in packed
    form, if they are stored that way.

    A forest may start as a `partial_forest` with only its top levels grown. The first DataFrame is
    then scored while the trees are grown, unless it has more rows than the training set. Any other
    use materializes the same trees permanently.
    """

    def __init__(
        self,
        nodes: DataFrame | None = None,
        partial_forest: PartialForest | None = None,
        **state,
    ):
        super().__init__(**{"output": "prediction", "classifies": False, **state})
        self._nodes = nodes
        self._tops = partial_forest
        self._has_scored = False
        self.pieces = None

    @property
    def nodes(self) -> DataFrame:
        return self.store()._nodes

    def store(self) -> "Forest":
        """Finish growing the trees and materialize them, to avoid regrowing them on reuse."""
        if partial_forest := self._tops:
            self.pieces, self.state["n_nodes"] = grow_trees(partial_forest)
            self._nodes, self._tops = unpack_nodes(self.pieces), None
        return self

    @classmethod
    def of(
        cls, spark: SparkSession, model: PipelineModel, features: Sequence[str]
    ) -> "Forest":
        """Build a `Forest` from any tree, forest or boosted model returned by `fit_model`."""
        first_stage = model.stages[0]
        if isinstance(first_stage, Forest):
            return first_stage
        if isinstance(first_stage, ConstantPredictor):
            return cls.constant(spark, features, first_stage.state["value"])
        nodes_df = extract_tree_nodes(spark, model.stages[1])
        n_trees, n_nodes = nodes_df.agg(F.max("tree") + 1, F.count("*")).first()
        is_classifier = model.stages[1].hasParam("probabilityCol")
        sizes = {"n_trees": n_trees, "n_nodes": n_nodes}
        return cls(nodes_df, features=list(features), classifies=is_classifier, **sizes)

    @classmethod
    def constant(
        cls, spark: SparkSession, features: Sequence[str], value: float | None
    ) -> "Forest":
        """Build a single-leaf forest that always predicts `value`."""
        leaf_df = create_local_dataframe(
            spark, [(0, 0, LEAF, 0.0, 0, 0, [value], 1.0, 0.0)], NODE_SCHEMA
        )
        return cls(leaf_df, features=list(features), n_trees=1, n_nodes=1)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ForestReader(cls)

    def write(self) -> DefaultParamsWriter:
        return _ForestWriter(self)

    @property
    def features(self) -> list[str]:
        return self.state["features"]

    def snapped(self, df: DataFrame) -> DataFrame:
        """Quantize each feature in `df` to the upper edge of its bin.

        Predictions and attributions are unchanged, but with few features this leaves far fewer
        distinct rows. Applies only to large forests on scalar columns, as it needs the candidate
        split `thresholds` of each column.
        """
        thresholds = self.state.get("thresholds")
        if not thresholds or set(self.features) & set(
            get_columns_by_type(df, ArrayType)
        ):
            return df
        feature_edges = zip(self.features, thresholds, strict=True)
        sql_by_column = {
            name: _build_upper_bound_sql(quoted(name), [*edges, math.inf])
            for name, edges in feature_edges
        }
        return df.withColumns(
            {name: F.expr(sql) for name, sql in sql_by_column.items()}
        )

    def with_means(
        self, df: DataFrame, sum_fn: TreeSumFn, nodes_per_block: int
    ) -> DataFrame:
        """Add the `_means` array: the result of `sum_fn` for each row, averaged over the trees.

        Rows are sent to every block of trees in serialized chunks. Blocks are replicated so that
        every task gets rows, but only while each replica gets about as many rows as a tree has
        nodes; beyond that, replication costs more than it saves. Block results are summed in a
        fixed order, so identical rows get identical means.
        """
        indexed_df, points_df = self._numbered(df)
        return indexed_df.join(
            self._stored_means(points_df, sum_fn, nodes_per_block), "_row"
        ).drop("_row")

    def _numbered(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        indexed_df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
        return indexed_df, indexed_df.select(
            "_row", concat_feature_columns(indexed_df, self.features).alias("point")
        )

    def _stored_means(
        self, points_df: DataFrame, sum_fn: TreeSumFn, nodes_per_block: int
    ) -> DataFrame:
        n_trees = self.state["n_trees"]
        n_nodes = self.store().state["n_nodes"]
        n_blocks = min(math.ceil(n_nodes / nodes_per_block), n_trees)
        spark = points_df.sparkSession
        n_rows, n_cells = points_df.agg(F.count("*"), F.sum(F.size("point"))).first()
        n_cores = get_task_count(spark)
        max_replicas = math.ceil(n_rows * n_trees / n_nodes)
        n_replicas = max(min(n_cores // n_blocks, max_replicas), 1)
        n_chunks = n_replicas * math.ceil((n_cells or 1) / (n_replicas * BATCH_CELLS))
        n_tasks = n_blocks * n_replicas
        first_task = F.col("tree") % n_blocks * n_replicas
        tree_tasks = F.sequence(first_task, first_task + n_replicas - 1)
        chunk_tasks = F.sequence(
            F.col("chunk") % n_replicas, F.lit(n_tasks - 1), F.lit(n_replicas)
        )

        chunks_df = (
            points_df.withColumn("chunk", _assign_chunk_id(n_chunks))
            .repartitionById(n_chunks, "chunk")
            .sortWithinPartitions("_row")
            .mapInArrow(_pack_chunk, "chunk int, n_bytes int, data binary")
        )
        packed_nodes_df = pack_nodes(self.nodes) if self.pieces is None else self.pieces
        means_df = (
            packed_nodes_df.select("tree", "data", F.explode(tree_tasks).alias("task"))
            .unionByName(
                chunks_df.withColumn("task", F.explode(chunk_tasks)),
                allowMissingColumns=True,
            )
            .repartitionById(n_tasks, "task")
            .sortWithinPartitions("chunk")
            .mapInArrow(
                lambda batches: _score_chunks(batches, sum_fn, n_replicas),
                _CHUNK_SCHEMA,
            )
            .repartitionById(
                min(n_chunks, max(n_cores, n_chunks * n_blocks // 128)), "chunk"
            )
            .sortWithinPartitions("chunk", "task")
            .mapInArrow(
                lambda batches: _average_predictions(batches, n_trees),
                "_row long, _means array<double>",
            )
        )
        return means_df.hint("merge")

    def _transform(self, df: DataFrame) -> DataFrame:
        output = self.state["output"]
        if self.state["classifies"]:
            output_cols = {
                "probability": F.col("_means"),
                output: argmax("_means").cast("double"),
            }
        else:
            output_cols = {output: F.col("_means")[0]}
        indexed_df, points_df = self._numbered(df)
        partial_forest, self._has_scored = (
            None if self._has_scored else self._tops
        ), True
        if partial_forest and (n_rows := points_df.count()) <= partial_forest.n_rows:
            n_chunks = n_rows // SUBTREE_ROWS + 1
            points_df = points_df.withColumn("chunk", _assign_chunk_id(n_chunks))
            means_df = grow_and_predict(partial_forest, points_df, n_chunks)
            means_df = materialize(means_df).hint("merge")
        else:
            means_df = self._stored_means(
                points_df, TreeBlock.summed_values, BLOCK_NODES
            )
        return (
            indexed_df.join(means_df, "_row")
            .withColumns(output_cols)
            .drop("_row", "_means")
        )


class _ForestWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        nodes_df = self.instance.nodes
        super().saveImpl(path)
        nodes_df.write.parquet(f"{path}/nodes")


class _ForestReader(DefaultParamsReader):
    def load(self, path: str) -> Forest:
        forest = super().load(path)
        forest._nodes = self.sparkSession.read.schema(NODE_SCHEMA).parquet(
            f"{path}/nodes"
        )
        return forest


def fit_forest(
    learner: ForestLearner, df: DataFrame, n_rows: int, features: Sequence[str]
) -> Forest:
    """Fit `learner` on `n_rows` rows containing its label, its weight and a `features` array.

    Converting arrays to vectors runs row by row, so it is done only when training with MLlib.
    """
    max_tree_nodes = max(GROUP_NODES // learner.getNumTrees(), 2 * 2**COMPACT_DEPTH)
    is_small = (
        n_rows <= SUBTREE_ROWS
        and _estimate_node_count(learner, n_rows) <= max_tree_nodes
    )
    vector_cols = {"features": array_to_vector(F.col("features"))} if is_small else {}
    df = materialize(df.withColumns(vector_cols))
    nodes_df, n_nodes = (
        _fit_small_forest(learner, df, n_rows) if is_small else (None, None)
    )
    partial_forest = None if is_small else _start_large_forest(learner, df, n_rows)
    return Forest(
        nodes_df,
        partial_forest,
        thresholds=partial_forest
        and [edges[edges < np.inf].tolist() for edges in partial_forest.growth.edges],
        features=list(features),
        n_trees=learner.getNumTrees(),
        n_nodes=n_nodes,
        output=learner.getPredictionCol(),
        classifies=isinstance(learner, RandomForestClassifier),
    )


def _start_large_forest(
    learner: ForestLearner, df: DataFrame, n_rows: int
) -> PartialForest:
    n_classes, seed = 0, abs(learner.getSeed())
    if isinstance(learner, RandomForestClassifier):
        label = F.col(learner.getLabelCol())
        is_valid_label = label.isin(list(range(MAX_CLASSES)))
        n_classes, all_labels_valid = df.agg(
            F.max(label) + 1, F.every(is_valid_label)
        ).first()
        if not all_labels_valid:
            raise ValueError(
                f"classes must be whole numbers from 0 to {MAX_CLASSES - 1}"
            )
    weight_cols = [learner.getWeightCol()] if learner.isSet("weightCol") else []
    labels = F.array(learner.getLabelCol(), *weight_cols).alias("labels")
    df = df.filter(F.col(weight_cols[0]) > 0) if weight_cols else df
    df = df.select(F.col("features").alias("point"), labels)
    edges = compute_bin_edges(df, n_rows, learner.getMaxBins(), seed)
    tree_params = TreeParams(
        edges,
        int(n_classes),
        _resolve_features_per_split(learner, len(edges)),
        learner.getMaxDepth(),
        learner.getMinInstancesPerNode(),
        learner.getBootstrap(),
        learner.getSubsamplingRate(),
        seed,
    )
    return grow_top_levels(df, n_rows, learner.getNumTrees(), tree_params)


def _resolve_features_per_split(learner: ForestLearner, width: int) -> int:
    strategy = learner.getFeatureSubsetStrategy().lower()
    subset_sizes = {
        "all": width,
        "onethird": width / 3,
        "sqrt": width**0.5,
        "log2": math.log2(width),
    }
    default_size = subset_sizes[
        "sqrt" if isinstance(learner, RandomForestClassifier) else "onethird"
    ]
    subset_sizes["auto"] = default_size if learner.getNumTrees() > 1 else width
    if strategy not in subset_sizes:
        subset_sizes[strategy] = (
            int(strategy) if strategy.isdigit() else float(strategy) * width
        )
    return min(max(math.ceil(subset_sizes[strategy]), 1), width)


def _fit_small_forest(
    learner: ForestLearner, df: DataFrame, n_rows: int
) -> tuple[DataFrame, int]:
    spark = df.sparkSession
    nodes_per_tree = _estimate_node_count(learner, n_rows)
    output_dir = make_scratch_path(spark, "forest")
    subforests = split_into_subforests(learner, n_rows)

    def fit_and_write(first_tree_id: int) -> int:
        model = subforests[first_tree_id].fit(df)
        nodes_df = extract_tree_nodes(spark, model).withColumn(
            "tree", F.col("tree") + first_tree_id
        )
        nodes_df.write.parquet(f"{output_dir}/{first_tree_id}")
        return model.totalNumNodes

    def fit_within_memory_budget(first_tree_id: int) -> int:
        with _held_nodes.share(
            subforests[first_tree_id].getNumTrees() * nodes_per_tree
        ):
            return fit_and_write(first_tree_id)

    n_nodes = sum(run_concurrently(spark, fit_within_memory_budget, subforests))
    return (
        spark.read.schema(NODE_SCHEMA).parquet(output_dir, recursiveFileLookup=True),
        n_nodes,
    )


def split_into_subforests(
    learner: ForestLearner, n_rows: int
) -> dict[int, ForestLearner]:
    """Split `learner` into smaller, separately seeded learners, keyed by their first tree ID.

    If they need several waves of concurrent jobs, their count is rounded up to fill the last wave.
    """
    n_trees = learner.getNumTrees()
    max_subforest_trees = max(
        GROUP_NODES // MAX_CONCURRENT_JOBS // _estimate_node_count(learner, n_rows), 1
    )
    n_subforests = math.ceil(n_trees / max_subforest_trees)
    if n_subforests > MAX_CONCURRENT_JOBS:
        n_subforests = min(
            math.ceil(n_subforests / MAX_CONCURRENT_JOBS) * MAX_CONCURRENT_JOBS, n_trees
        )
    tree_groups = np.array_split(range(n_trees), n_subforests)
    seeds = np.random.default_rng(abs(learner.getSeed())).integers(
        2**31, size=len(tree_groups)
    )
    return {
        int(tree_ids[0]): learner.copy().setNumTrees(len(tree_ids)).setSeed(int(seed))
        for tree_ids, seed in zip(tree_groups, seeds, strict=True)
    }


def _estimate_node_count(learner: ForestLearner, n_rows: int) -> int:
    unique_fraction = _BOOTSTRAP_UNIQUE_FRACTION if learner.getBootstrap() else 1.0
    n_leaves = n_rows * min(unique_fraction, 1 / learner.getMinInstancesPerNode())
    return 2 * min(math.ceil(n_leaves), 2 ** learner.getMaxDepth())


def _build_upper_bound_sql(value: str, edges: Sequence[float]) -> str:
    """Build SQL that binary-searches sorted `edges` for the first >= `value`, or else the last."""
    if len(edges) == 1:
        return f"double('{edges[0]!r}')"
    mid = len(edges) // 2
    lower_sql = _build_upper_bound_sql(value, edges[:mid])
    upper_sql = _build_upper_bound_sql(value, edges[mid:])
    return (
        f"if(double({value}) <= double('{edges[mid - 1]!r}'), {lower_sql}, {upper_sql})"
    )


def _assign_chunk_id(n_chunks: int) -> Column:
    return (
        (F.expr(f"_row div {_ROWS_PER_STRIPE}") + F.shiftright("_row", 33)) % n_chunks
    ).cast("int")


def _pack_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize and compress a chunk once, before it is replicated to every block of trees."""
    if batches := list(filter(len, batches)):
        table = pa.Table.from_batches(batches)
        data = serialize_arrays(
            to_numpy_vector(table["_row"], np.int64), to_numpy_matrix(table["point"])
        )
        metadata = {"chunk": table["chunk"][0].as_py(), "n_bytes": len(data)}
        yield build_binary_record_batch(
            pa.compress(data, "zstd", asbytes=True), **metadata
        )


def _score_chunks(
    batches: Iterator[pa.RecordBatch], sum_fn: TreeSumFn, n_replicas: int
) -> Iterator[pa.RecordBatch]:
    """Score a task's chunks. Trees must precede chunks, and only the first block emits row IDs."""
    packed_nodes, tree_block = [], None
    for row in (row for batch in batches for row in batch.to_pylist()):
        if row["chunk"] is None:
            packed_nodes.append((row["tree"], row["data"]))
            continue
        tree_block = tree_block or TreeBlock.of_pieces(packed_nodes)
        packed_nodes = []
        row_ids, points = deserialize_arrays(
            pa.decompress(row["data"], row["n_bytes"], "zstd", asbytes=True)
        )
        data = serialize_arrays(
            row_ids if row["task"] < n_replicas else row_ids[:0],
            sum_fn(tree_block, points),
        )
        yield build_binary_record_batch(data, chunk=row["chunk"], task=row["task"])


def _average_predictions(
    batches: Iterator[pa.RecordBatch], n_trees: int
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, partial_sums in groupby(rows, lambda row: row["chunk"]):
        row_ids, total = deserialize_arrays(next(partial_sums)["data"])
        for partial_sum in partial_sums:
            total += deserialize_arrays(partial_sum["data"])[1]
        yield pa.record_batch(
            {"_row": row_ids, "_means": to_list_array(total / n_trees)}
        )
