"""Detect benchmark passages in training documents by winnowing, using only Spark expressions.

Each window of `window_words` words is fingerprinted by its minimum k-gram hash. Identical windows
have identical fingerprints, so no shared span of that length is missed. Adjacent windows usually
share a fingerprint, so few lookups are needed (Schleimer, Wilkerson and Aiken, 2003). Each
fingerprint match is expanded to its neighbouring windows, which are verified by exact comparison.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.expressions import (
    pack_rows,
    inclusive_range,
    document_key,
    unpack_rows,
)
from fitloom.operators.joins import lookup

# Words are delimited by non-alphanumeric ASCII characters. They are listed individually because
# Java's regex engine checks listed characters in a single lookup but tests ranges sequentially.
WORD_PATTERN = (
    "[^"
    + "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
WINDOW_WORDS = 10
NGRAM_WORDS = 5
MAX_BLOOM_FILTER_BLOCKS = 2**20


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = NGRAM_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, `n_words`, `n_hit`, `spans` and `item_ids` for each row of `docs`.

    `benchmark` has columns `(item_id, text)` and is split into sliding windows of `window_words`
    words. A shorter item forms a single window, and an item without words forms none. Only A to Z
    are lowercased. A document word is a hit if it falls within an occurrence of a benchmark window.
    `spans` holds the maximal runs of hits as zero-based, half-open `(start, end)` ranges, and
    `item_ids` holds the sorted ids of the matching items.

    Null texts have no words, and long texts are not truncated. Duplicate documents each produce a
    row, while duplicate items count once. Items with a null id produce hits but are omitted from
    `item_ids`. Other columns are ignored. An empty benchmark produces no hits, and empty `docs`
    produce an empty result.
    """
    matches = _find_benchmark_matches(
        docs, benchmark, window_words, gram_words, id_col, text_col
    )
    positions = F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)
    doc_matches = matches.groupBy("key").agg(
        _collect_array_union(positions).alias("hit"),
        _collect_array_union("items").alias("items"),
    )
    word_counts = docs.select(
        document_key(id_col, text_col).alias("key"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("n_words"),
    )
    hit_positions = F.coalesce("hit", F.array())
    return word_counts.join(doc_matches, "key", "left").select(
        F.col("key.id").alias(id_col),
        "n_words",
        F.size(hit_positions).cast("long").alias("n_hit"),
        _runs(hit_positions).alias("spans"),
        F.coalesce("items", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = NGRAM_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of `docs`, unchanged, for which `compute_benchmark_overlap` finds no hits."""
    matches = _find_benchmark_matches(
        docs, benchmark, window_words, gram_words, id_col, text_col
    )
    contaminated_keys = matches.select("key").distinct()
    return unpack_rows(
        pack_rows(docs, id_col, text_col).join(contaminated_keys, "key", "left_anti")
    )


def _find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    gram_words: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return `(key, start, length, items)` for every occurrence of a benchmark window."""
    if not 1 <= gram_words <= window_words:
        raise ValueError("a k-gram has at least one word and fits into a window")
    benchmark_windows = _build_benchmark_windows(benchmark, window_words, gram_words)
    # Winnow once per window length so that items shorter than a full window are not missed.
    window_lengths = [
        row.length for row in benchmark_windows.select("length").distinct().collect()
    ]
    tokenized = docs.select(
        document_key(id_col, text_col).alias("key"), _tokenize(text_col)
    )
    tokenized = tokenized.withColumn(
        "length", F.explode(F.lit(window_lengths).cast("array<int>"))
    )

    start = F.col("start")
    fingerprint = F.col("fingerprint")
    last_gram_hash = F.col("grams")[start + F.col("width") - 1]
    # Ties go to the rightmost hash, so a selected fingerprint covers at most `width` windows.
    is_new_fingerprint = (
        (start == 0)
        | (fingerprint == last_gram_hash)
        | (fingerprint != _window_fingerprint(start - 1))
    )
    prefiltered = _apply_bloom_filter(
        _explode_windows(tokenized, gram_words).filter(is_new_fingerprint),
        benchmark_windows,
    )

    last_start = F.least(start + F.col("width") - 1, F.size("words") - F.col("length"))
    expanded = prefiltered.withColumn("start", F.explode(F.sequence(start, last_start)))
    candidates = expanded.filter(_window_fingerprint(start) == fingerprint).select(
        "key", "start", "fingerprint", _window_text()
    )
    return lookup(
        candidates,
        benchmark_windows,
        ["fingerprint", "window"],
        row_id=["key"],
        how="inner",
    )


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return `(fingerprint, window, length, items)` for each distinct benchmark window."""
    items = benchmark.select("item_id", _tokenize("text"))
    length = F.greatest(F.least(F.size("words"), F.lit(window_words)), F.lit(1))
    windows = _explode_windows(items.withColumn("length", length), gram_words)
    item_windows = windows.select("fingerprint", _window_text(), "length", "item_id")
    return item_windows.groupBy("fingerprint", "window", "length").agg(
        F.collect_set("item_id").alias("items")
    )


def _explode_windows(tokenized: DataFrame, gram_words: int) -> DataFrame:
    """Explode `words` into one row per window of `length` words, with `start` and `fingerprint`."""
    words, length = F.col("words"), F.col("length")
    gram_size = F.least(length, F.lit(gram_words))

    def hash_gram(offset: Column) -> Column:
        tokens = [F.when(length > n, words[offset + n]) for n in range(gram_words)]
        return F.xxhash64(length, *tokens)

    gram_hashes = F.transform(inclusive_range(0, F.size(words) - gram_size), hash_gram)
    return (
        tokenized.withColumns({"grams": gram_hashes, "width": length - gram_size + 1})
        .withColumn("start", F.explode(inclusive_range(0, F.size(words) - length)))
        .withColumn("fingerprint", _window_fingerprint(F.col("start")))
    )


def _apply_bloom_filter(
    doc_windows: DataFrame, benchmark_windows: DataFrame
) -> DataFrame:
    """Keep the rows whose fingerprint may be in the benchmark, without shuffling them.

    The benchmark fingerprints are aggregated into a blocked Bloom filter. It has at most
    `MAX_BLOOM_FILTER_BLOCKS` rows of two longs for any benchmark size, so it is safe to broadcast.
    """

    def extract_bits(shift: int, size: int) -> Column:
        return F.shiftright("fingerprint", shift).bitwiseAND(size - 1)

    def bit_mask(shift: int) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("long"), extract_bits(shift, 64).cast("int")
        )

    block_index = extract_bits(12, MAX_BLOOM_FILTER_BLOCKS)
    mask = bit_mask(0).bitwiseOR(bit_mask(6))
    bloom_filter = benchmark_windows.groupBy(block_index.alias("cell")).agg(
        F.bit_or(mask).alias("bits")
    )
    might_contain = (block_index == F.col("cell")) & (
        F.col("bits").bitwiseAND(mask) == mask
    )
    return doc_windows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _tokenize(text_col: str) -> Column:
    lowercased = F.translate(text_col, ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0).alias("words")


def _window_fingerprint(start: Column) -> Column:
    return F.array_min(
        F.slice("grams", F.greatest(start + 1, F.lit(1)), F.col("width"))
    )


def _window_text() -> Column:
    return F.array_join(
        F.slice("words", F.col("start") + 1, F.col("length")), " "
    ).alias("window")


def _collect_array_union(arrays: Column | str) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _runs(positions: Column) -> Column:
    """Collapse sorted integers into half-open ranges of consecutive values."""
    run_starts = F.filter(
        positions, lambda n, index: ~F.get(positions, index - 1).eqNullSafe(n - 1)
    )
    run_ends = F.filter(
        positions, lambda n, index: ~F.get(positions, index + 1).eqNullSafe(n + 1)
    )
    return F.zip_with(
        run_starts,
        run_ends,
        lambda a, b: F.struct(a.alias("start"), (b + 1).alias("end")),
    )
