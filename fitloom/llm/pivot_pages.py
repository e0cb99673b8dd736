"""Maximum inner product search within one page of a pivot-distance index."""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from fitloom.llm.vectors import inner_product, tails, truncate_with_tail_norms

ANNULUS_ROWS = 128
NO_SCORE_THRESHOLD = np.iinfo(np.int64).min
# Positive and negative scores are clamped to this magnitude.
OUT_OF_RANGE = int(np.iinfo(np.int64).max)
# Doubles represent all integers up to this limit, so fast matrix products are exact below it.
_EXACT_DOUBLE_LIMIT = 2.0**52
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Points:
    """Vectors truncated to a fixed width, with each tail's norm in the last column of `matrix`.

    This preserves the full vectors' norms and their distances to a pivot, which has no tail.
    """

    matrix: np.ndarray
    tails: dict[int, np.ndarray] = field(default_factory=dict)

    @classmethod
    def of(cls, vectors: pa.Array, width: int) -> "Points":
        return cls(truncate_with_tail_norms(vectors, width), tails(vectors, width))


@dataclass(frozen=True)
class Annuli:
    """Groups of vectors, each summarized by its pivot-distance range and maximum norm."""

    inner: np.ndarray
    outer: np.ndarray
    max_norm: np.ndarray

    def ceilings(self, queries: np.ndarray, pivot: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's inner product with the members of each annulus.

        By the triangle inequality, a member is at least `gap` from the query, and
        2 q.x = |q|^2 + |x|^2 - |q - x|^2. A second bound follows from the member being within
        `outer` of the pivot.
        """
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        distances = np.linalg.norm(queries - pivot, axis=1, keepdims=True)
        gap = np.maximum(np.maximum(self.inner - distances, distances - self.outer), 0)
        gap_bound = (norms**2 + self.max_norm**2 - gap**2) / 2
        ball_bound = (queries @ pivot)[:, None] + norms * self.outer
        tolerance = _ROUNDING_TOLERANCE * (1 + norms + self.max_norm + self.outer) ** 2
        return np.maximum(np.minimum(gap_bound, ball_bound) + tolerance, -OUT_OF_RANGE)


class IndexPage:
    """Integer vectors assigned to one pivot, sorted by distance to it and split into annuli."""

    def __init__(
        self, pivot: np.ndarray, ids: np.ndarray, vectors: Points, keys: np.ndarray
    ):
        self.pivot = pivot
        self.ids = ids
        self.vectors = vectors
        starts = np.arange(0, len(ids), ANNULUS_ROWS)
        self.norms = np.linalg.norm(vectors.matrix, axis=1)
        max_norm = np.maximum.reduceat(self.norms, starts)
        self.annuli = Annuli(keys[starts], np.maximum.reduceat(keys, starts), max_norm)
        self.n_scored = 0

    def search(
        self,
        query_ids: np.ndarray,
        queries: Points,
        min_scores: np.ndarray,
        k: int,
        exclude_self: bool,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return `(query id, id, score)` for each query's top `k` rows that meet its minimum score.

        Each query starts at the annulus matching its distance to the pivot, then scans outwards and
        finally inwards. Annuli whose upper bound is below its current k-th best score are pruned.
        """
        upper_bounds = self.annuli.ceilings(queries.matrix, self.pivot)
        start_annuli = self.annuli.outer.searchsorted(
            np.linalg.norm(queries.matrix - self.pivot, axis=1)
        )
        annulus_indices = range(len(self.annuli.outer))
        scan_order = [(i, start_annuli <= i) for i in annulus_indices] + [
            (i, start_annuli > i) for i in reversed(annulus_indices)
        ]

        top_scores = np.repeat(min_scores[:, None], k, axis=1)
        hit_batches = [np.empty((3, 0), np.int64)]
        for annulus, query_mask in scan_order:
            active = np.flatnonzero(
                query_mask & (upper_bounds[:, annulus] >= top_scores[:, 0])
            )
            if not len(active):
                continue
            members = slice(annulus * ANNULUS_ROWS, (annulus + 1) * ANNULUS_ROWS)
            ids = self.ids[members]
            scores = self._scores(queries, active, members)
            if exclude_self:
                scores[query_ids[active, None] == ids] = NO_SCORE_THRESHOLD
            top_scores[active] = np.partition(
                np.hstack([top_scores[active], scores]), -k, axis=1
            )[:, -k:]
            rows, columns = np.nonzero(
                scores >= np.maximum(top_scores[active, :1], NO_SCORE_THRESHOLD + 1)
            )
            hit_batches.append(
                np.stack([active[rows], ids[columns], scores[rows, columns]])
            )
            if sum(hits.shape[1] for hits in hit_batches) > 16 * top_scores.size:
                hit_batches = [_select_top_k(hit_batches, top_scores[:, 0], k)]
        query_indices, ids, scores = _select_top_k(hit_batches, top_scores[:, 0], k)
        return query_ids[query_indices], ids, scores

    def _scores(
        self, queries: Points, active: np.ndarray, members: slice
    ) -> np.ndarray:
        """Compute exact inner products, using Python ints if doubles may round or tails overlap."""
        query_vectors = queries.matrix[active]
        vectors = self.vectors.matrix[members]
        self.n_scored += len(query_vectors) * len(vectors)
        is_exact = (
            np.outer(np.linalg.norm(query_vectors, axis=1), self.norms[members])
            < _EXACT_DOUBLE_LIMIT
        )
        is_exact[np.ix_(query_vectors[:, -1] > 0, vectors[:, -1] > 0)] = False
        scores = np.where(is_exact, query_vectors @ vectors.T, 0).astype(np.int64)
        for row, member in np.argwhere(~is_exact):
            score = _to_python_ints(query_vectors[row, :-1]) @ _to_python_ints(
                vectors[member, :-1]
            )
            if query_vectors[row, -1] and vectors[member, -1]:
                tail_pair = (
                    queries.tails[active[row]],
                    self.vectors.tails[members.start + member],
                )
                score += inner_product(*map(_to_python_ints, tail_pair))
            scores[row, member] = min(max(score, -OUT_OF_RANGE), OUT_OF_RANGE)
        return scores


def _to_python_ints(vector: np.ndarray) -> np.ndarray:
    return np.array(list(map(int, vector)), object)


def _select_top_k(
    hit_batches: list[np.ndarray], min_scores: np.ndarray, k: int
) -> np.ndarray:
    """Keep each query's top `k` `(query, id, score)` columns, by descending score and then id."""
    hits = np.hstack(hit_batches)
    hits = hits[:, hits[2] >= min_scores[hits[0]]]
    hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
    return hits[:, np.arange(hits.shape[1]) - hits[0].searchsorted(hits[0]) < k]
