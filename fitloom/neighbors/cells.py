"""Partition training points into small cells and route queries to the cells they must search."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.arrow import to_list_array, to_numpy_matrix, to_numpy_vector
from fitloom.functions.draws import random_block, uniform_draw
from fitloom.neighbors.splitters import KDTreeSplitter, KMeansSplitter
from fitloom.operators.joins import LookupTable, lookup
from fitloom.runtime import materialize, get_task_count

BLOCK_ROWS = 2048
SAMPLE_ROWS_PER_CHILD = 32


class CellIndex:
    """A spatial index over training rows of (id, point, ...).

    Cells hold about `cell_rows` rows, and at least `min_rows`. The splitter partitions the space
    recursively for as many levels as the row count requires. The root split is bounded by the
    splitter's fan-out and is sent to every task; deeper splits stay in DataFrames. Sampling is
    only used to fit the cell boundaries: every row is assigned to a cell.
    """

    def __init__(
        self,
        train: DataFrame,
        splitter: KDTreeSplitter | KMeansSplitter,
        cell_rows: int,
        min_rows: int,
    ):
        self.splitter = splitter
        self.levels: list[DataFrame] = []
        self.rows = materialize(_assign_root_cell(train))
        n_rows = self.rows.count()
        n_levels = math.ceil(math.log(max(n_rows / cell_rows, 1), splitter.fan_out))
        for level in range(n_levels):
            if level == 0:
                counted_df = self.rows.withColumn("count", F.lit(n_rows))
            else:
                counted_df = lookup(
                    self.rows, self.rows.groupBy("cell").count(), ["cell"], ["id"]
                )
            n_children = F.ceil(
                F.pow(F.col("count") / cell_rows, 1 / (n_levels - level))
            )
            counted_df = counted_df.withColumn(
                "parts", F.least(n_children, F.lit(splitter.fan_out))
            )
            self.levels.append(
                materialize(_fit_cell_splits(counted_df, splitter, min_rows))
            )
            self.rows = materialize(self._descend(self.rows, level))

    def place(self, queries_df: DataFrame) -> DataFrame:
        """Assign each query a `cell`. With a `reach` column, return one row per cell to search."""
        routed_df = _assign_root_cell(queries_df)
        for level in range(len(self.levels)):
            routed_df = self._descend(
                materialize(routed_df) if level else routed_df, level
            )
            if level and isinstance(self.splitter, KMeansSplitter):
                routed_df = top_k_per_key(
                    routed_df, "id", ["gap", "cell"], self.splitter.probes
                ).drop("rank")
        return materialize(routed_df)

    def _descend(self, df: DataFrame, level: int) -> DataFrame:
        splitter = self.splitter

        def route(block: pa.Table, split_params: np.ndarray) -> pa.Table:
            radius = (
                to_numpy_vector(block["reach"])
                if "reach" in block.column_names
                else None
            )
            row_idx, child_ids, distances = splitter.route(
                split_params, to_numpy_matrix(block["point"]), radius
            )
            # k-d tree cells are identified by node ID, and there are twice as many nodes as leaves.
            cell_ids = (
                to_numpy_vector(block["cell"], np.int64)[row_idx]
                * (2 * splitter.fan_out)
                + child_ids
            )
            routed = block.drop_columns(["cell", "gap"]).take(row_idx)
            return routed.append_column("cell", [cell_ids]).append_column(
                "gap", [distances]
            )

        schema = df.schema.toNullable()
        if level:
            return cogroup_by_cell(
                df,
                self.levels[level],
                lambda block, split: route(block, to_numpy_matrix(split["learned"])[0]),
                schema,
            )
        root_split = to_numpy_matrix(self.levels[0].toArrow()["learned"])[0]

        def route_batches(batches):
            for batch in filter(len, batches):
                yield from route(pa.table(batch), root_split).to_batches()

        return df.mapInArrow(route_batches, schema)


def cogroup_by_cell(
    left_df: DataFrame,
    right_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cogroup two DataFrames of (id, cell, ...) by cell and apply `func` to each pair of blocks.

    Both sides of a skewed cell are salted into blocks of about `block_rows` rows, so task memory
    stays bounded even if one cell contains most of the rows.
    """

    def count_blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / block_rows).cast("int").alias(name)
        )

    block_counts_df = count_blocks(left_df, "_across").join(
        count_blocks(right_df, "_down"), "cell"
    )
    block_lookup = LookupTable(block_counts_df, ["cell"])
    keys = ["cell", "_across", "_down"]
    n_tasks = get_task_count(left_df.sparkSession)

    def salt_and_group(df: DataFrame, salt_col: str, replica_col: str):
        return (
            block_lookup.attach(df, ["id"], "inner")
            .withColumn(salt_col, random_block("id", blocks=F.col(salt_col)))
            .withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
            )
            .select(*[F.col(name).alias(name) for name in (*df.columns, *keys[1:])])
            .repartition(n_tasks, *keys)
            .groupBy(*keys)
        )

    arrow_schema = to_arrow_schema(schema)

    def apply_func(left: pa.Table, right: pa.Table) -> pa.Table:
        if not (left.num_rows and right.num_rows):
            return arrow_schema.empty_table()
        return func(left.drop_columns(keys[1:]), right.drop_columns(keys[1:])).cast(
            arrow_schema
        )

    cogrouped = salt_and_group(left_df, "_across", "_down").cogroup(
        salt_and_group(right_df, "_down", "_across")
    )
    return cogrouped.applyInArrow(apply_func, schema)


def top_k_per_key(df: DataFrame, key: str, order_by: list[str], k: int) -> DataFrame:
    """Return the top `k` rows per key with their `rank`. Each task prunes rows before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def _assign_root_cell(df: DataFrame) -> DataFrame:
    return df.withColumns({"cell": F.lit(0).cast("long"), "gap": F.lit(0.0)})


def _fit_cell_splits(
    counted_df: DataFrame, splitter: KDTreeSplitter | KMeansSplitter, min_rows: int
) -> DataFrame:
    """Return one row per cell with its split in `learned`, fitted on a bounded sample of points."""

    def fit_split(sample: pa.Table) -> pa.Table:
        points = to_numpy_matrix(sample.sort_by("id")["point"])
        split_params = splitter.learn(points, sample["parts"][0].as_py(), min_rows)
        cell = sample["cell"][:1]
        return pa.table(
            {
                "id": cell,
                "cell": cell,
                "learned": to_list_array(split_params.reshape(1, -1)),
            }
        )

    sample_size = F.col("parts") * max(SAMPLE_ROWS_PER_CHILD, 4 * min_rows)
    return (
        counted_df.where(
            uniform_draw("id", "cell", seed="cells") < sample_size / F.col("count")
        )
        .select("cell", "id", "point", "parts")
        .groupBy("cell")
        .applyInArrow(fit_split, "id bigint, cell bigint, learned array<double>")
    )
