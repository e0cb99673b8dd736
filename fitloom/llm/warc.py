"""Read WARC archives, and write web pages to them with payload deduplication."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.batches import limit_arrow_batch_size
from fitloom.llm.salting import salted_left_join, with_group_aggregates
from fitloom.llm.warc_source import COLUMN_TYPES, WarcDataSource
from fitloom.runtime import materialize
from fitloom.sources.storage import HadoopStorage

MIN_REVISIT_BYTES = 100
PARTITION_BYTES = 16 * 2**20
PAGE_ID_HEADER = "Page-Id"
# The standard WARC profile for revisits whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def register_warc(spark: SparkSession) -> None:
    """Register `format("warc")` for this session and thread, and enable filter pushdown."""
    # Spark looks for Python sources in the calling thread's active session, which new threads lack.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    limit_arrow_batch_size(spark)
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMN_TYPES),
    where: Column | str = "true",
    partition_bytes: int = PARTITION_BYTES,
) -> DataFrame:
    """Read one row per record from a file, or all `.warc` and `.warc.gz` files under a directory.

    Predicates in `where` on header columns are evaluated before the payload is read. Payloads are
    also skipped if `columns` has neither `payload` nor `http_headers`. Missing headers are null, a
    directory without archives gives no rows, and a corrupt record fails the read with its offset.
    A path without a scheme resolves to Hadoop's default file system, as for built-in sources.
    """
    register_warc(spark)
    path = HadoopStorage(spark, path).qualified(path)
    schema = ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)
    records_df = (
        spark.read.format("warc")
        .schema(schema)
        .load(path, partition_bytes=partition_bytes)
    )
    # Spark 4.1 keeps one set of pushed filters per load and applies it to every use of that load.
    # The last filter is a pushdown barrier, so the result is safe to filter further and reuse.
    return records_df.filter(where).filter(F.spark_partition_id() >= 0)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    **options: int,
) -> None:
    """Append one record per row of `pages (page_id, url, html)` to the archive directory `path`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    id is written as a response and the others as revisits of it. Null html becomes an empty
    payload, and long html is never truncated. A null url or id omits that header, and null ids sort
    last. Duplicate rows produce duplicate records. Other columns are ignored, and empty input
    creates an empty directory. `options` are passed to `WarcDataSource`.
    """
    register_warc(pages.sparkSession)
    path = HadoopStorage(pages.sparkSession, path).qualified(path)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads_df = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    payloads_df = with_group_aggregates(
        payloads_df, "digest", F.struct("page_id", "url"), first=F.min("page_id")
    )

    n_bytes = F.length("payload")
    is_revisit = (n_bytes >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(
        F.col("first")
    )
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("first")),
        "Content-Type": F.lit("application/http;msgtype=response"),
        PAGE_ID_HEADER: F.col("page_id").cast("string"),
    }
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, n_bytes).cast("binary")
    records_df = payloads_df.select(
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.when(is_revisit, http_header)
        .otherwise(F.concat(http_header, "payload"))
        .alias("block"),
    )
    records_df.write.format("warc").mode("append").save(path, **options)


def build_archive_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return `(page_id, payload_bytes, payload_digest, record_type, refers_to, url)` per page.

    Size and SHA-256 are computed from the stored payload. A revisit takes them from the response it
    references, and `refers_to` is that response's page id. All three are null if the response is
    not in the archive.
    """

    def read_records(record_type: str, *extra_columns: str) -> DataFrame:
        columns = ["record_type", "target_uri", "headers", *extra_columns]
        df = read_warc(spark, path, columns, where=F.col("record_type") == record_type)
        return df.withColumn(
            "page_id", F.col("headers")[PAGE_ID_HEADER.lower()].try_cast("long")
        )

    common_cols = ["page_id", "record_type", F.col("target_uri").alias("url")]
    responses_df = materialize(
        read_records("response", "record_id", "payload").select(
            *common_cols,
            "record_id",
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
        )
    )
    revisits_df = materialize(
        read_records("revisit", "refers_to").select(
            *common_cols, F.col("refers_to").alias("record_id")
        )
    )
    originals_df = responses_df.select(
        "record_id",
        "payload_bytes",
        "payload_digest",
        F.col("page_id").alias("refers_to"),
    ).dropDuplicates(["record_id"])
    resolved_df = salted_left_join(
        revisits_df, originals_df, "record_id", F.struct("page_id", "url")
    )
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _record_id(page_id_col: str) -> Column:
    """Derive a name-based UUID from page id and digest, so a revisit can reference its response."""
    md5_hex = F.md5(F.concat_ws(":", page_id_col, "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(md5_hex, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
