"""Exact top-k search by inner product on a pivot-distance index (after Jagadish et al., 2005).

Every vector is keyed by its nearest pivot and its distance to it. A query first searches one page
of its highest-scoring pivot, which gives a lower bound on its k-th score. It is then routed only to
pivots whose triangle-inequality upper bound reaches that threshold, and their annuli are pruned by
the same test. How well the vectors cluster affects the speedup but never the result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.llm.batches import limit_arrow_batch_size
from fitloom.llm.pivot_pages import (
    NO_SCORE_THRESHOLD,
    OUT_OF_RANGE,
    Annuli,
    IndexPage,
    Points,
)
from fitloom.llm.vectors import (
    get_count_and_modal_width,
    to_truncated_matrix,
    is_finite,
)
from fitloom.runtime import get_task_count, materialize_as_parquet

_KMEANS_ITERATIONS = 8


@dataclass(frozen=True)
class IndexConfig:
    """Sizing options for a `PivotIndex`.

    Pivots are fitted on at most `sample_rows` vectors, but all vectors are indexed. There is about
    one pivot per page, clamped between `min_pivots` and `max_pivots`. A pivot with more than
    `page_rows` vectors is split into pages, so a task holds at most about that many at a time.
    """

    page_rows: int = 8192
    min_pivots: int = 16
    max_pivots: int = 1024
    sample_rows: int = 8192


class PivotIndex:
    """A pivot-distance index over `vectors_df (id, vector)`, materialized in shared storage.

    Components are integers of any magnitude, stored as doubles. Rows with a null id, a null vector,
    or a null or non-finite component are dropped. Vectors of unequal length are treated as
    zero-padded but stored unpadded. Duplicate rows are separate candidates, and other columns are
    ignored.
    """

    def __init__(self, vectors_df: DataFrame, layout: IndexConfig = IndexConfig()):
        limit_arrow_batch_size(vectors_df.sparkSession)
        valid_df = _filter_valid_vectors(vectors_df)
        n_rows, width = get_count_and_modal_width(valid_df)
        pivots = np.pad(_fit_pivots(valid_df, n_rows, width, layout), ((0, 0), (0, 1)))
        self.width, self.pivots = width, pivots

        def compute_index_keys(batch: pa.Array) -> pa.Array:
            points = Points.of(batch, width).matrix
            nearest = _assign_nearest_pivot(points, pivots)
            norms = (
                np.linalg.norm(matrix, axis=1)
                for matrix in (points - pivots[nearest], points)
            )
            return pa.StructArray.from_arrays(
                [nearest, *norms], ["pivot", "distance", "norm"]
            )

        key = F.arrow_udf(
            compute_index_keys, "pivot long, distance double, norm double"
        )("vector")
        keyed_df = materialize_as_parquet(
            valid_df.withColumn("key", key).select("key.*", "id", "vector")
        )
        # Collects one row per non-empty pivot, so at most `max_pivots` rows.
        self._spheres = sorted(
            keyed_df.groupBy("pivot")
            .agg(
                F.ceil(F.count("*") / layout.page_rows).alias("n_pages"),
                F.array(F.min("distance"), F.max("distance"), F.max("norm")).alias(
                    "extent"
                ),
            )
            .collect()
        )
        self.entries = keyed_df.withColumn("page", self._some_page()).drop("norm")

    def search(
        self, queries_df: DataFrame, k: int, exclude_self: bool = True
    ) -> DataFrame:
        """Return the top `k` matches by inner product for each query in `queries_df (id, vector)`.

        The output columns are `(query_id, rank, id, score)`. Ties are broken by the smaller id, and
        `exclude_self` drops matches with the query's own id. Queries are filtered like indexed rows
        and deduplicated by id, keeping the minimum vector. If there are fewer than `k` candidates,
        all are returned, so an empty index or query set gives no rows. Scores are exact; one that
        overflows a long raises an error only if it would be returned.
        """
        if k < 1:
            raise ValueError("k must be positive")
        deduped_df = (
            _filter_valid_vectors(queries_df)
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
        )

        initial_probes_df = self._route(
            deduped_df.withColumn("floor", F.lit(NO_SCORE_THRESHOLD)),
            _best_candidate_mask,
        )
        initial_hits_df = self._search_pages(
            initial_probes_df.withColumn("page", self._some_page()), k, exclude_self
        )
        thresholds_df = initial_hits_df.groupBy(F.col("query_id").alias("id")).agg(
            F.when(F.count("*") == k, F.min("score")).alias("floor")
        )
        bounded_df = deduped_df.join(thresholds_df, "id", "left").withColumn(
            "floor", F.coalesce("floor", F.lit(NO_SCORE_THRESHOLD))
        )

        all_pages = F.explode(F.sequence(F.lit(0), self._n_pages() - 1))
        probes_df = self._route(bounded_df, _meets_threshold_mask).withColumn(
            "page", all_pages
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        rank = F.row_number().over(rank_window).alias("rank")
        hits_df = self._search_pages(probes_df, k, exclude_self)
        top_k_df = hits_df.select("query_id", rank, "id", "score").filter(
            F.col("rank") <= k
        )
        overflow_error = F.raise_error(
            F.lit("no long holds a score; quantize with a smaller scale")
        )
        score = F.when(F.abs("score") < OUT_OF_RANGE, F.col("score")).otherwise(
            overflow_error
        )
        return top_k_df.withColumn("score", score)

    def _n_pages(self) -> Column:
        page_counts = np.ones(len(self.pivots), np.int64)
        for stats in self._spheres:
            page_counts[stats.pivot] = stats.n_pages
        return F.lit(page_counts)[F.col("pivot").cast("int")]

    def _some_page(self) -> Column:
        return F.pmod(F.xxhash64("id"), self._n_pages())

    def _route(self, queries_df: DataFrame, mask_fn: Callable) -> DataFrame:
        """Explode each query into one row per `pivot` selected by `mask_fn`."""
        pivot_ids = np.array([stats.pivot for stats in self._spheres], np.int64)
        pivots = self.pivots[pivot_ids]
        extents = [stats.extent for stats in self._spheres]
        width = self.width

        def select_pivots(vectors: pa.Array, floors: pa.Array) -> pa.Array:
            points = Points.of(vectors, width).matrix
            ceilings = np.empty((len(points), len(pivots)))
            for col_idx, (pivot, extent) in enumerate(zip(pivots, extents)):
                ceilings[:, [col_idx]] = Annuli(*extent).ceilings(points, pivot)
            mask = mask_fn(points @ pivots.T, ceilings, floors.to_numpy())
            offsets = np.concatenate([[0], np.cumsum(mask.sum(axis=1))]).astype(
                np.int32
            )
            return pa.ListArray.from_arrays(offsets, pivot_ids[np.nonzero(mask)[1]])

        target_pivots = F.arrow_udf(select_pivots, "array<long>")("vector", "floor")
        return queries_df.withColumn("pivot", F.explode(target_pivots))

    def _search_pages(
        self, probes_df: DataFrame, k: int, exclude_self: bool
    ) -> DataFrame:
        """Load each page's entries, sorted by distance, and search it with its queries in batches."""
        pivots, width = self.pivots, self.width

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for (pivot, _), runs in groupby(_runs(batches), lambda run: run[0][:2]):
                entries, page = [], None
                for (_, _, is_probe), batch in runs:
                    if not is_probe:
                        entries.append(batch)
                    elif entries:
                        if page is None:
                            entry_arrays = _to_numpy_arrays(
                                pa.concat_batches(entries), width, "distance"
                            )
                            page = IndexPage(pivots[pivot], *entry_arrays)
                        hits = page.search(
                            *_to_numpy_arrays(batch, width, "floor"), k, exclude_self
                        )
                        yield pa.record_batch(
                            list(hits), names=["query_id", "id", "score"]
                        )

        combined_df = self.entries.unionByName(probes_df, allowMissingColumns=True)
        return (
            combined_df.repartition(
                get_task_count(combined_df.sparkSession), "pivot", "page"
            )
            .sortWithinPartitions("pivot", "page", F.asc_nulls_last("distance"))
            .mapInArrow(search_partition, "query_id long, id long, score long")
        )


def _best_candidate_mask(
    products: np.ndarray, ceilings: np.ndarray, floors: np.ndarray
) -> np.ndarray:
    is_best = products == products.max(axis=1, keepdims=True, initial=-np.inf)
    return is_best & (is_best.cumsum(axis=1) == 1)


def _meets_threshold_mask(
    products: np.ndarray, ceilings: np.ndarray, floors: np.ndarray
) -> np.ndarray:
    return ceilings >= floors[:, None]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_cols = F.col("id").cast("long"), F.col("vector").cast("array<double>")
    return df.select(*typed_cols).filter(F.col("id").isNotNull() & is_finite("vector"))


def _fit_pivots(
    df: DataFrame, n_rows: int, width: int, layout: IndexConfig
) -> np.ndarray:
    """Return centroids from a few k-means iterations on a sample, with k-means++ initialization."""
    hash_bucket = F.pmod(F.xxhash64("id", "vector"), F.lit(max(n_rows, 1)))
    sample_df = (
        df.filter(hash_bucket < layout.sample_rows)
        .orderBy(hash_bucket, "id")
        .limit(layout.sample_rows)
    )
    vectors = sample_df.toArrow()["vector"]
    if not len(vectors):
        return np.zeros((1, width))
    points = to_truncated_matrix(vectors.combine_chunks(), width)
    rng = np.random.default_rng(0)
    n_pivots = min(
        max(n_rows // layout.page_rows, layout.min_pivots), layout.max_pivots
    )
    seeds = [points[0]]
    min_sq_dists = np.full(len(points), np.inf)
    while len(seeds) < n_pivots:
        min_sq_dists = np.minimum(
            min_sq_dists, np.square(points - seeds[-1]).sum(axis=1)
        )
        if not min_sq_dists.any():
            break
        seeds.append(rng.choice(points, p=min_sq_dists / min_sq_dists.sum()))
    pivots = np.array(seeds)
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _assign_nearest_pivot(points, pivots)
        pivots = np.array(
            [points[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return pivots


def _assign_nearest_pivot(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return (np.square(pivots).sum(axis=1) - 2 * points @ pivots.T).argmin(axis=1)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches into runs of consecutive rows with the same `(pivot, page, is_probe)` key."""
    for batch in batches:
        keys = np.column_stack(
            [batch["pivot"], batch["page"], batch["distance"].is_null()]
        )
        boundaries = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(keys)]):
            yield tuple(keys[start]), batch.slice(start, end - start)


def _to_numpy_arrays(
    batch: pa.RecordBatch, width: int, value_col: str
) -> tuple[np.ndarray, Points, np.ndarray]:
    return (
        batch["id"].to_numpy(),
        Points.of(batch["vector"], width),
        batch[value_col].to_numpy(),
    )
