"""Queries that run each corpus operator on its full table, reducing large outputs to digests."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from fitloom.functions.columns import literal
from fitloom.llm.bpe import BpeTokenizer
from fitloom.llm.chat import format_conversations, extract_loss_texts, parse_turns
from fitloom.llm.conversation_repair import repair_conversations
from fitloom.llm.decontamination import compute_benchmark_overlap
from fitloom.llm.embedding_dedup import find_embedding_duplicate_groups
from fitloom.llm.html_extraction import extract_main_text
from fitloom.llm.language_id import identify_language, train_language_model
from fitloom.llm.line_dedup import remove_repeated_lines
from fitloom.llm.simhash import find_near_duplicate_groups
from fitloom.llm.tables import read_table
from fitloom.llm.toxicity import score_toxicity, train_toxicity_model
from fitloom.llm.vector_search import PivotIndex
from fitloom.llm.vectors import is_finite, quantize
from fitloom.llm.warc import build_archive_manifest, archive_pages
from fitloom.llm.whitening import fit_whitening, identity_error, whiten
from fitloom.runtime import materialize_as_parquet
from fitloom.sources.outputs import OutputFolder

VECTOR_SCALE = 64
QUERY_STRIDE = 20
N_NEIGHBORS = 20
VECTOR_OFFSET = 1_000_000
N_COMPONENTS = 32
_DIGESTS_PER_BATCH = 4096


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then parse them back and hash the turns and loss-mask text."""
    text = F.col("text")
    parsed = format_conversations(turns).select(
        "conv_id",
        parse_turns(text).alias("turns"),
        F.array_join(extract_loss_texts(text, F.col("loss_spans")), "").alias("loss"),
        _char_count(text).alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        _char_count("loss").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents, removing runs of lines that occur earlier in the corpus."""
    docs = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return docs.withColumn("n_chars", _char_count("text"))


def measure_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return compute_benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def run_warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all pages as WARC files in `archives`, then read them back into a manifest."""
    pages = read_table(spark, data_dir, "pages")
    path = OutputFolder(spark, output_dir).publish(
        "archives", lambda dest: archive_pages(pages, dest)
    )
    return build_archive_manifest(spark, path)


def compute_token_digests(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Encode and decode each document, hashing both the token ids and the decoded text."""
    tokenizer = BpeTokenizer(spark, vocabulary)
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", tokenizer.encode("text").alias("ids")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier with a quarter of the labels held out and score all documents."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _assign_fold(4) == 2
    scored = score_toxicity(docs, train_toxicity_model(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", _char_count("text").alias("n_chars"))


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents, holding out a fifth of them from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    predictions = identify_language(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def find_simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors of every 20th vector by quantized inner product, excluding self."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    queries = vectors.where(F.col("id") % QUERY_STRIDE == 0)
    return (
        PivotIndex(vectors)
        .search(queries, N_NEIGHBORS)
        .withColumnRenamed("id", "vec_id")
    )


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten quantized vectors, returning quality metrics and one row per vector and component.

    `deviation` is `n ** 2` times the vector's squared distance from the mean. It is exact, or null
    if it overflows a long.
    """
    shifted = F.transform(
        quantize("embedding", VECTOR_SCALE), lambda x: x + VECTOR_OFFSET
    )
    valid_embeddings = read_table(spark, data_dir, "embeddings").where(
        is_finite("embedding")
    )
    vectors = materialize_as_parquet(
        valid_embeddings.select("vec_id", shifted.alias("embedding"))
    )
    model = fit_whitening(vectors, N_COMPONENTS)
    deviation = _scaled_squared_deviation(vectors, model.n_rows).alias("deviation")
    whitened = materialize_as_parquet(
        whiten(vectors, model).select("vec_id", deviation, "whitened")
    )
    return whitened.select("*", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.n_rows).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(literal(model.explained.tolist(), "array<double>"), "pos").alias(
            "explained"
        ),
        F.lit(identity_error(whitened)).alias("identity_error"),
    )


def compute_repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Repair `turns` and report on each `conv_id` in `conversations`, even those with no turns."""
    repair = repair_conversations(turns)
    joined = conversations.select(F.struct("conv_id").alias("key")).distinct()
    for df in (repair.report, _compute_transcript_digests(repair.turns)):
        keyed = df.withColumn("key", F.struct("conv_id")).drop("conv_id")
        joined = joined.join(keyed, "key", "left")
    count_cols = "gaps", "blank", "duplicate", "truncated", "illegal", "cost"
    return joined.select(
        "key.conv_id",
        *(F.zeroifnull(name).alias(name) for name in count_cols),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def find_embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and group among vectors with the same label."""
    return find_embedding_duplicate_groups(read_table(spark, data_dir, "embeddings"))


def _scaled_squared_deviation(vectors: DataFrame, n: int) -> Column:
    """Sum `(n * x - S) ** 2`, splitting each dimension's sum `S` to avoid intermediate overflow."""
    by_dimension = vectors.select(F.posexplode("embedding")).groupBy("pos")
    unshifted_sum = F.try_sum((F.col("col") - VECTOR_OFFSET).try_cast("long"))
    dimension_stats = sorted(by_dimension.agg(F.count("*"), unshifted_sum).collect())
    if any(total is None for *_, total in dimension_stats):
        return F.lit(None).cast("long")
    sums = [total + count * VECTOR_OFFSET for _, count, total in dimension_stats]
    means = [{"whole": total // n, "rest": total % n} for total in sums]

    def square_deviation(x: Column, mean: Column) -> Column:
        diff = F.try_subtract(F.zeroifnull(x).try_cast("long"), mean.whole)
        scaled = F.try_subtract(F.try_multiply(diff, F.lit(n)), mean.rest)
        return F.try_multiply(scaled, scaled)

    centroid = literal(means, "array<struct<whole: long, rest: long>>")
    squares = F.zip_with("embedding", centroid, square_deviation)
    return F.aggregate(squares, F.lit(0).cast("long"), lambda acc, x: F.try_add(acc, x))


def _compute_transcript_digests(turns: DataFrame) -> DataFrame:
    """Compute the SHA-256 of each conversation's `role:text` lines, streaming to bound memory."""
    line = F.concat_ws("", F.when(F.col("turn") > 0, "\n"), "role", F.lit(":"), "text")
    sorted_turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    schema = turns.select("conv_id").schema.toNullable().add("digest", "string")
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for conv_id, lines in groupby(rows, lambda row: row[0]):
            digest = hashlib.sha256()
            for _, data in lines:
                digest.update(data)
            yield {"conv_id": conv_id, "digest": digest.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while records := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    encoded = sorted_turns.select("conv_id", line.cast("binary").alias("line"))
    return encoded.mapInArrow(hash_partition, schema)


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.concat_ws("", "doc_id")) % n_folds


def _char_count(text: Column | str) -> Column:
    return F.length(text).cast("long")
