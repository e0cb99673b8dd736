"""Near-duplicate detection with SimHash fingerprints and BK-trees.

Only distinct fingerprints are searched. If two differ in at most r bits and the 64 bits are split
into r + m blocks, at least m blocks match exactly, so they share a bucket keyed on those blocks.
Each bucket is split into shards of bounded size, each shard is indexed as a BK-tree, and every tree
is broadcast to the shards of its bucket for probing. The search is exact but does not materialize
all matching pairs: each task emits only enough edges to preserve the connectivity it found.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fitloom.llm.batches import limit_arrow_batch_size
from fitloom.llm.bk_trees import build_trees, search_trees
from fitloom.llm.components import EDGES_PER_TASK, connected_components, union_edges
from fitloom.llm.expressions import (
    pack_rows,
    inclusive_range,
    document_key,
    unpack_rows,
)
from fitloom.llm.salting import salted_left_join, with_group_aggregates
from fitloom.operators.joins import lookup
from fitloom.runtime import materialize_as_parquet

FINGERPRINT_BITS = 64
SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SHINGLES_PER_BATCH = 2**15
_NODE_BYTES, _TREE_BYTES = 12, 100


@dataclass(frozen=True)
class SearchConfig:
    """Partitioning settings for the search. None of them affects the result."""

    # Match more blocks until buckets average `bucket_size` or `max_buckets_per_row` is reached.
    bucket_size: int = 64
    max_buckets_per_row: int = 128
    shard_size: int = 1024
    # Above this total tree size, use a shuffle join instead of a broadcast join.
    broadcast_bytes: int = 8 * 2**20
    links_per_task: int = EDGES_PER_TASK


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    config: SearchConfig = SearchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, SimHash `fingerprint` and `component_id` of each row.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest id in the connected component. Null and blank texts have
    fingerprint 0 and are matched like any other; long texts are not truncated. Null ids sort last,
    duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    keyed_df = _with_group_min_key(
        docs, shingle_words, max_distance, config, id_col, text_col
    )
    return keyed_df.select(
        F.col("key.id").alias(id_col),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    config: SearchConfig = SearchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one unchanged row with the smallest id per group from `find_near_duplicate_groups`."""
    keyed_df = _with_group_min_key(
        docs, shingle_words, max_distance, config, id_col, text_col
    )
    min_keys_df = keyed_df.select(F.col("first").alias("key")).distinct()
    # Materialized keys are nullable. An implicit cast in the join would shuffle the texts twice.
    join_key = F.col("key").cast(min_keys_df.schema["key"].dataType)
    retained_df = (
        pack_rows(docs, id_col, text_col)
        .withColumn("key", join_key)
        .join(min_keys_df, "key")
    )
    return unpack_rows(retained_df.dropDuplicates(["key"]))


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a
    shingle counts, and a text with fewer than `shingle_words` words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in raw_texts],
            pa.int64(),
        )

    return F.arrow_udf(compute_fingerprints, "long")(text)


def build_fingerprint_edges(
    fingerprints_df: DataFrame, max_distance: int, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return edges `(a, b)` with the same connectivity as all pairs within `max_distance` bits."""
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must be from 0 to {FINGERPRINT_BITS - 1}")
    distinct_df = materialize_as_parquet(
        fingerprints_df.select("fingerprint").distinct()
    )
    trees_df = materialize_as_parquet(
        _build_shard_trees(distinct_df, max_distance, config)
    )
    probes_df = trees_df.select(
        "bucket",
        F.explode(inclusive_range(0, F.col("shard"))).alias("shard"),
        F.col("nodes").alias("probes"),
    )
    n_bytes = trees_df.agg(F.sum(_NODE_BYTES * F.size("edges") + _TREE_BYTES)).first()[
        0
    ]
    if (n_bytes or 0) <= config.broadcast_bytes:
        trees_df = F.broadcast(trees_df)

    def probe_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, offsets = _flatten(batch["nodes"])
            probes, probe_offsets = _flatten(batch["probes"])
            tree_indices = np.repeat(np.arange(len(batch)), np.diff(probe_offsets))
            values, inverse = np.unique(
                np.concatenate([probes, nodes]), return_inverse=True
            )
            edges = batch["edges"].flatten().to_numpy()
            roots = np.arange(len(values))
            for a, b in search_trees(
                nodes, edges, offsets, probes, tree_indices, max_distance
            ):
                union_edges(roots, inverse[a], inverse[len(probes) + b])
            values = values.view(np.int64)
            is_non_root = values != values[roots]
            yield pa.record_batch(
                {"a": values[is_non_root], "b": values[roots[is_non_root]]}
            )

    return probes_df.join(trees_df, ["bucket", "shard"]).mapInArrow(
        probe_trees, "a long, b long"
    )


def _with_group_min_key(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    config: SearchConfig,
    id_col: str,
    text_col: str,
) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    key = document_key(id_col, text_col)
    fingerprint = simhash(text_col, shingle_words)
    df = materialize_as_parquet(
        docs.select(key.alias("key"), fingerprint.alias("fingerprint"))
    )
    edges_df = build_fingerprint_edges(df, max_distance, config)
    roots_df = connected_components(edges_df, config.links_per_task).toDF(
        "fingerprint", "root"
    )
    df = salted_left_join(df, roots_df, "fingerprint", spread_by="key")
    df = df.withColumn("root", F.coalesce("root", "fingerprint"))
    return with_group_aggregates(df, "root", "key", first=F.min("key"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _compute_bucket_masks(
    n_fingerprints: int, max_distance: int, config: SearchConfig
) -> list[int]:
    """Return signed bit masks such that any pair within `max_distance` bits matches under one."""
    n_matched = 1
    while (
        n_fingerprints
        > config.bucket_size
        * 2 ** (FINGERPRINT_BITS * n_matched / (max_distance + n_matched))
        and comb(max_distance + n_matched + 1, n_matched + 1)
        <= config.max_buckets_per_row
        and max_distance + n_matched < FINGERPRINT_BITS
    ):
        n_matched += 1
    n_blocks = max_distance + n_matched
    blocks = [
        sum(1 << bit for bit in range(start, FINGERPRINT_BITS, n_blocks))
        for start in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_matched)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_shard_trees(
    distinct_df: DataFrame, max_distance: int, config: SearchConfig
) -> DataFrame:
    """Build a BK-tree `(bucket, shard, nodes, edges)` per shard, skipping singleton buckets."""
    masks = _compute_bucket_masks(distinct_df.count(), max_distance, config)
    bucketed_df = distinct_df.withColumn(
        "mask", F.explode(F.lit(masks).cast("array<long>"))
    ).select(
        F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
            "bucket"
        ),
        "fingerprint",
    )
    shard_counts_df = bucketed_df.groupBy("bucket").agg(
        F.ceil(F.count("*") / config.shard_size).alias("shards")
    )
    bucketed_df = lookup(
        bucketed_df, shard_counts_df.filter("shards > 1"), ["bucket"], ["fingerprint"]
    )
    shard = F.coalesce(F.pmod(F.xxhash64("fingerprint"), F.col("shards")), F.lit(0))
    shards_df = bucketed_df.groupBy("bucket", "shards", shard.alias("shard")).agg(
        F.sort_array(F.collect_list("fingerprint")).alias("nodes")
    )

    def build_tree_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints, offsets = _flatten(batch["nodes"])
            nodes, edges = build_trees(fingerprints, offsets)
            trees = batch.select(["bucket", "shard"])
            for name, values in (
                ("nodes", nodes.view(np.int64)),
                ("edges", edges.astype(np.int32)),
            ):
                list_array = pa.ListArray.from_arrays(offsets.astype(np.int32), values)
                trees = trees.append_column(name, list_array)
            yield trees

    schema = "bucket long, shard long, nodes array<long>, edges array<int>"
    return shards_df.filter("shards > 1 OR size(nodes) > 1").mapInArrow(
        build_tree_batches, schema
    )


def _flatten(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    offsets = list_array.offsets.to_numpy().astype(np.int64)
    return list_array.flatten().to_numpy().view(np.uint64), offsets - offsets[0]
