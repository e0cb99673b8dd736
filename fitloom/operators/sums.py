"""Distributed summation of fixed-size statistics matrices over a DataFrame."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.arrow import to_list_array, to_numpy_matrix


def sum_matrices(
    df: DataFrame, compute_stats: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray | None:
    """Return the sum of `compute_stats` over all batches of `df`, or None if `df` is empty.

    Each partition emits one partial sum. These are then aggregated in parallel by matrix row index.
    """

    def sum_partition(batches):
        total = sum(map(compute_stats, filter(len, batches)))
        if isinstance(total, np.ndarray):
            values = to_list_array(total.astype(np.float64))
            yield pa.record_batch({"row": np.arange(len(total)), "values": values})

    sum_expr = vector_to_array(Summarizer.sum(array_to_vector(F.col("values"))))
    partial_sums_df = df.mapInArrow(sum_partition, "row bigint, values array<double>")
    totals = partial_sums_df.groupBy("row").agg(sum_expr.alias("values")).toArrow()
    return to_numpy_matrix(totals.sort_by("row")["values"]) if totals.num_rows else None
