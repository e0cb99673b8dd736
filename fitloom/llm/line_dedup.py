"""Corpus-wide deduplication of runs of lines, using only native Spark expressions.

1. Split each text into content-defined chunks at the local maxima of a rolling hash over adjacent
   line hashes. Boundaries depend only on nearby lines, so a passage is chunked the same way
   wherever it occurs.
2. Count chunks by hash, without their text. Fetch the text only for repeated hashes, compare it
   byte for byte with the first occurrence, and remove the later duplicates.
3. A duplicate passage may also lie inside a chunk or extend past a boundary. To catch these, count
   and verify in the same way the minimum-length runs that no removed chunk contains. Runs of short
   lines are expanded until they reach the minimum byte size.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitloom.functions.columns import bind_once
from fitloom.llm.expressions import (
    pack_rows,
    inclusive_range,
    document_key,
    get_packed_field,
    running_totals,
    unpack_rows,
)
from fitloom.llm.salting import with_group_aggregates

CHUNKS_PER_COMPARISON = 64
MAX_COMPARISONS_PER_CHUNK = 2**16


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 2,
    min_bytes: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_col: str | None = "n_removed_lines",
) -> DataFrame:
    """Remove later occurrences of repeated runs of lines, counting removed lines in `count_col`.

    A line is removed if and only if it belongs to a run that also starts at an earlier position and
    has at least `min_lines` lines and `min_bytes` bytes, excluding line breaks. Positions are
    ordered by id and line number, so every distinct line is kept at least once. Lines are split on
    "\\n" and compared without normalization.

    All rows are returned. Null texts stay null, and a text whose lines are all removed becomes
    empty. Very long texts are processed in full, and repeats within a text also count. Null ids
    sort last. Rows with the same id and text count as one document, not as duplicates of each
    other. Other columns are preserved, but an existing `count_col` is overwritten. Empty input
    returns an empty DataFrame.
    """
    if min_lines < 2:
        raise ValueError("a chunk has at least two lines")
    packed = pack_rows(docs, id_col, text_col)
    text = get_packed_field(text_col)
    lines = F.split(text, "\n")
    meets_min_size = (F.col("end") - F.col("start") >= min_lines) & (
        F.col("n_bytes") >= min_bytes
    )
    candidate_cols = F.inline(
        bind_once(lines, lambda bound: _attach_candidate_text(bound, F.col("suspects")))
    )

    def find_duplicate_runs(runs: DataFrame) -> DataFrame:
        candidates = _find_candidate_duplicates(
            runs.filter(meets_min_size).drop("n_bytes")
        )
        return _verify_duplicates(
            packed.join(candidates, "key").select("key", candidate_cols)
        )

    key = document_key(id_col, text_col).alias("key")
    chunks = docs.select(key, F.inline(line_chunks(F.col(text_col), min_lines)))
    duplicate_spans = F.collect_set(F.struct("start", "end")).alias("copied")
    annotated = packed.join(
        find_duplicate_runs(chunks).groupBy("key").agg(duplicate_spans), "key", "left"
    )

    # Runs inside a duplicate chunk are safe to skip because they cannot be a first occurrence.
    excluded_starts = _run_starts_within_chunks(F.col("copied"), min_lines)
    remaining_runs = annotated.select(
        "key", F.inline(short_runs(text, excluded_starts, min_lines, min_bytes))
    )
    annotated = annotated.join(
        _compute_covered_lines(find_duplicate_runs(remaining_runs)), "key", "left"
    )

    removed_indices = F.array_union(
        _run_starts_within_chunks(F.col("copied"), 1), F.coalesce("covered", F.array())
    )
    deduped_text = bind_once(lines, lambda bound: _drop_lines(bound, removed_indices))
    is_unchanged = F.col("copied").isNull() & F.col("covered").isNull()
    updates = {text_col: F.when(is_unchanged, text).otherwise(deduped_text)}
    if count_col:
        updates[count_col] = F.size(removed_indices).cast("long")
    return unpack_rows(annotated, updates)


def line_chunks(text: Column, min_lines: int = 2) -> Column:
    """Return `(start, end, hash, n_bytes)` per content-defined chunk, with 0-based line indices."""

    def pair_cuts(cuts: Column) -> Column:
        return F.transform(
            inclusive_range(1, F.size(cuts) - 1),
            lambda i: F.array(cuts[i - 1], cuts[i]),
        )

    def get_bounds(hashes: Column) -> Column:
        cuts = bind_once(
            _rolling_hashes(hashes),
            lambda rolling_hashes: _cuts(rolling_hashes, min_lines),
        )
        return bind_once(cuts, pair_cuts)

    return _hash_line_runs(text, get_bounds)


def short_runs(
    text: Column, excluded_starts: Column, min_lines: int, min_bytes: int
) -> Column:
    """Like `line_chunks`, but for the shortest run from each line not in `excluded_starts`."""

    def get_bounds(hashes: Column) -> Column:
        starts = F.array_except(
            inclusive_range(0, F.size(hashes) - min_lines), excluded_starts
        )
        return F.transform(starts, lambda start: F.array(start, start + min_lines))

    return F.concat(
        _hash_line_runs(text, get_bounds),
        _expand_short_runs(text, min_lines, min_bytes),
    )


def _hash_line_runs(text: Column, bounds_fn: Callable[[Column], Column]) -> Column:
    """Hash and measure each `[start, end]` run that `bounds_fn` selects from the line hashes."""

    def build_runs(lines: Column, hashes: Column) -> Column:
        def build_run(bounds: Column) -> Column:
            start, end = bounds[0], bounds[1]
            run_lines, run_hashes = (
                _slice_array(values, start, end) for values in (lines, hashes)
            )
            n_bytes = F.aggregate(
                run_lines, F.lit(0), lambda acc, line: acc + F.octet_length(line)
            )
            return F.struct(
                start.alias("start"),
                end.alias("end"),
                F.xxhash64(run_hashes).alias("hash"),
                n_bytes.alias("n_bytes"),
            )

        return F.transform(bounds_fn(hashes), build_run)

    def runs_from_lines(lines: Column) -> Column:
        hashes = F.transform(lines, lambda line: F.xxhash64(line))
        return bind_once(hashes, lambda bound: build_runs(lines, bound))

    return bind_once(F.split(text, "\n"), runs_from_lines)


def _rolling_hashes(hashes: Column) -> Column:
    """Return the cyclic polynomial hash (Buzhash) of each line together with the previous line."""

    def hash_window(current_hash: Column, index: Column) -> Column:
        previous_hash = F.get(hashes, index - 1)
        rotated = F.shiftleft(previous_hash, 1).bitwiseOR(
            F.shiftrightunsigned(previous_hash, 63)
        )
        return rotated.bitwiseXOR(current_hash)

    return F.transform(hashes, hash_window)


def _cuts(rolling_hashes: Column, min_lines: int) -> Column:
    """Return chunk boundaries: both ends of the text and the rolling hash's strict local maxima."""
    n_lines = F.size(rolling_hashes)

    def is_boundary(index: Column) -> Column:
        neighbors = [
            rolling_hashes[index + offset]
            for offset in range(1 - min_lines, min_lines)
            if offset
        ]
        is_interior = index.between(min_lines, n_lines - min_lines)
        is_endpoint = (index == 0) | (index == n_lines)
        return F.when(
            is_interior, rolling_hashes[index] > F.greatest(*neighbors)
        ).otherwise(is_endpoint)

    return F.filter(inclusive_range(0, n_lines), is_boundary)


def _run_starts_within_chunks(chunks: Column, n_lines: int) -> Column:
    """Return the start index of each run of `n_lines` inside a chunk (empty if there are none)."""
    starts = F.transform(
        chunks, lambda chunk: inclusive_range(chunk["start"], chunk["end"] - n_lines)
    )
    return F.coalesce(F.flatten(starts), F.array())


def _expand_short_runs(text: Column, min_lines: int, min_bytes: int) -> Column:
    """Like `line_chunks`, but for minimum-length runs under `min_bytes`, expanded each way.

    Any passage of `min_bytes` is then covered by runs contained in it. A line too close to both
    ends of the passage is covered by the run expanded from the passage's first line.
    """

    def expand_runs(
        lines: Column,
        short_starts: Column,
        offsets: Column,
        non_empty: Column,
        ranks: Column,
    ):
        def expand_bounds(start: Column) -> Column:
            end = start + min_lines
            end_rank = F.least(ranks[start] + min_bytes, F.size(non_empty))
            forward_indices = _slice_array(non_empty, ranks[start], end_rank)
            backward_indices = _slice_array(
                non_empty, F.greatest(ranks[end] - min_bytes, F.lit(0)), ranks[end]
            )
            last_candidates = F.filter(
                forward_indices, lambda i: offsets[i + 1] - offsets[start] >= min_bytes
            )
            first_candidates = F.filter(
                backward_indices, lambda i: offsets[end] - offsets[i] >= min_bytes
            )
            first = F.array_max(first_candidates)
            last = F.array_min(last_candidates)
            return F.array(F.array(start, last + 1), F.array(first, end))

        def build_run(bounds: Column) -> Column:
            start, end = bounds[0], bounds[1]
            return F.struct(
                start.alias("start"),
                end.alias("end"),
                F.xxhash64(
                    _canonicalize_run(lines, non_empty, ranks, start, end)
                ).alias("hash"),
                (offsets[end] - offsets[start]).alias("n_bytes"),
            )

        valid_bounds = F.filter(
            F.flatten(F.transform(short_starts, expand_bounds)),
            lambda span: span[0] < span[1],
        )
        return F.transform(
            bind_once(F.sort_array(valid_bounds), _dedup_sorted_array), build_run
        )

    def runs_from_offsets(lines: Column, offsets: Column) -> Column:
        def runs_from_starts(short_starts: Column) -> Column:
            runs = _with_non_empty_line_index(
                lines, lambda *index: expand_runs(lines, short_starts, offsets, *index)
            )
            return F.when(F.size(short_starts) > 0, runs).otherwise(F.array())

        starts = inclusive_range(0, F.size(lines) - min_lines)
        short_starts = F.filter(
            starts,
            lambda start: offsets[start + min_lines] - offsets[start] < min_bytes,
        )
        return bind_once(short_starts, runs_from_starts)

    def runs_from_lines(lines: Column) -> Column:
        sizes = F.transform(lines, lambda line: F.octet_length(line))
        return bind_once(
            _prefix_sums(sizes), lambda offsets: runs_from_offsets(lines, offsets)
        )

    return bind_once(F.split(text, "\n"), runs_from_lines)


def _slice_array(values: Column, start: Column, end: Column) -> Column:
    """Return `values[start:end]`. Inside a lambda, `slice` would copy the whole array each time."""
    return F.transform(inclusive_range(start, end - 1), lambda index: values[index])


def _dedup_sorted_array(values: Column) -> Column:
    """Drop adjacent duplicates. `array_distinct` would take quadratic time on nested values."""
    return F.filter(
        values, lambda value, index: ~value.eqNullSafe(F.get(values, index - 1))
    )


def _prefix_sums(numbers: Column) -> Column:
    return F.array_prepend(bind_once(numbers, running_totals).cast("array<int>"), 0)


def _with_non_empty_line_index(
    lines: Column, fn: Callable[[Column, Column], Column]
) -> Column:
    """Call `fn` with the non-empty line indices and the count of such lines before each line."""
    non_empty = F.filter(
        inclusive_range(0, F.size(lines) - 1), lambda i: lines[i] != ""
    )
    ranks = _prefix_sums(F.transform(lines, lambda line: (line != "").cast("int")))
    return bind_once(F.array(non_empty, ranks), lambda bound: fn(bound[0], bound[1]))


def _canonicalize_run(
    lines: Column, non_empty: Column, ranks: Column, start: Column, end: Column
) -> Column:
    """Encode a run unambiguously as its length and its non-empty lines with their offsets.

    Empty lines are omitted to bound the size: every run that starts in a long block of empty lines
    extends past the end of that block.
    """
    run_indices = _slice_array(non_empty, ranks[start], ranks[end])
    numbered_lines = F.transform(
        run_indices, lambda i: F.concat_ws(" ", i - start, lines[i])
    )
    return F.concat_ws("\n", end - start, numbered_lines)


def _find_candidate_duplicates(chunks: DataFrame) -> DataFrame:
    """Collect each document's chunks whose hash occurs more than once, sorted by position."""
    position = F.struct("key", "start")
    with_counts = with_group_aggregates(
        chunks, "hash", position, n=F.count("*"), first=F.min(position)
    )
    n_groups = F.least(
        F.ceil(F.col("n") / CHUNKS_PER_COMPARISON), F.lit(MAX_COMPARISONS_PER_CHUNK)
    )
    candidate = F.struct(
        "start",
        "end",
        (position == F.col("first")).alias("is_first"),
        n_groups.alias("n_groups"),
    )
    grouped = with_counts.filter("n > 1").groupBy("key")
    return grouped.agg(F.sort_array(F.collect_set(candidate)).alias("suspects"))


def _attach_candidate_text(lines: Column, candidates: Column) -> Column:
    """Add a `text` field with the canonical form of each candidate run."""

    def attach_texts(non_empty: Column, ranks: Column) -> Column:
        def with_text(run: Column) -> Column:
            return run.withField(
                "text",
                _canonicalize_run(lines, non_empty, ranks, run["start"], run["end"]),
            )

        return F.transform(candidates, with_text)

    return _with_non_empty_line_index(lines, attach_texts)


def _verify_duplicates(candidates: DataFrame) -> DataFrame:
    """Return `(key, start, end)` for candidates that match an earlier occurrence byte for byte.

    Frequent chunks are salted to avoid skew, with the first occurrence replicated to every group.
    """
    salt = F.array(F.pmod(F.xxhash64("key", "start"), F.col("n_groups")))
    groups = F.when(
        F.col("is_first"), inclusive_range(0, F.col("n_groups") - 1)
    ).otherwise(salt)
    text_window = Window.partitionBy("text", "group").orderBy("key", "start")
    salted = candidates.withColumn("group", F.explode(groups))
    duplicates = salted.withColumn("rank", F.rank().over(text_window)).filter(
        "rank > 1"
    )
    return duplicates.select("key", "start", "end")


def _compute_covered_lines(duplicates: DataFrame) -> DataFrame:
    """Return `(key, covered)` line indices, trimming overlapping runs before exploding them."""
    doc_window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed = duplicates.select(
        "key", F.greatest("start", prev_max_end).alias("first"), "end"
    )
    exploded = trimmed.select(
        "key",
        F.explode(inclusive_range(trimmed["first"], trimmed.end - 1)).alias("line"),
    )
    return exploded.groupBy("key").agg(F.collect_set("line").alias("covered"))


def _drop_lines(lines: Column, removed_indices: Column) -> Column:
    retained_indices = F.array_except(
        inclusive_range(0, F.size(lines) - 1), removed_indices
    )
    return F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")
