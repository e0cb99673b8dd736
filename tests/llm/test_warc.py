"""Tests for WARC round trips, file splitting and filter pushdown. All pages are synthetic."""

import gzip
import io
import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType

from fitloom.llm.queries import run_warc_round_trip
from fitloom.llm.tables import SCHEMAS
from fitloom.llm.warc import archive_pages, read_warc
from fitloom.llm.warc_records import WarcRecordReader, serialize_record
from fitloom.llm.warc_source import WarcReader, WarcWriter
from fitloom.runtime import create_local_dataframe
from fitloom.sources.outputs import OutputFolder
from tests.llm.support import sha256, read_rows
from tests.support import physical_plan

SCHEMA = StructType().add("target_uri", StringType()).add("payload", BinaryType())
LARGE_BLOCK = random.Random(0).randbytes(2**21)
# The third payload is a nested archive, which the reader must not parse as additional records.
BLOCKS = [b"", b"\r\n\r\nWARC/1.1\r\n", serialize_record([], b"inner", 0), LARGE_BLOCK]
RECORDS = [
    serialize_record(
        [("WARC-Type", "resource"), ("WARC-Target-URI", f"u{n}")], block, 1
    )
    for n, block in enumerate([*BLOCKS, b"last"])
]


def read_partitions(
    path: Path, *filters: ds.Filter, partition_bytes: int = 2**27
) -> list[list[dict]]:
    reader = WarcReader(str(path), SCHEMA, partition_bytes)
    assert reader.pushFilters(list(filters)) == []
    return [
        [row for batch in reader.read(partition) for row in batch.to_pylist()]
        for partition in reader.partitions()
    ]


@pytest.mark.parametrize(
    "store",
    [
        b"".join,
        lambda members: gzip.decompress(b"".join(members)),
        lambda members: gzip.compress(gzip.decompress(b"".join(members)), 1),
        lambda members: b"".join(
            gzip.compress(gzip.decompress(member), 1) for member in members
        ),
    ],
    ids=["own", "plain", "one member", "foreign members"],
)
def test_reads_filters_and_detects_truncation_for_each_compression_layout(
    tmp_path, store
):
    file = tmp_path / "a.warc"
    file.write_bytes(store(RECORDS))
    assert [row["payload"] for row in read_partitions(file)[0]] == [*BLOCKS, b"last"]
    uri_filter = ds.Not(ds.In(("target_uri",), ("u0", "u2", "u3")))
    assert [row["payload"] for row in read_partitions(file, uri_filter)[0]] == [
        BLOCKS[1],
        b"last",
    ]
    assert read_partitions(file, ds.Not(ds.EqualTo(("refers_to",), "x"))) == [[]]

    file.write_bytes(store(RECORDS)[:-5000])
    for filters in ([], [uri_filter]):
        with pytest.raises(ValueError, match="a.warc, from byte"):
            read_partitions(file, *filters)


def test_filtered_out_payloads_are_not_decompressed(tmp_path):
    # Deliberately corrupted in the middle of the large payload.
    corrupt_record = RECORDS[3][:100_000] + bytes(1000) + RECORDS[3][101_000:]
    (tmp_path / "a.warc.gz").write_bytes(corrupt_record + RECORDS[4])
    assert (
        read_partitions(tmp_path, ds.LessThan(("content_length",), 100))[0][0][
            "payload"
        ]
        == b"last"
    )
    with pytest.raises(ValueError, match="damaged"):
        read_partitions(tmp_path)


def test_headers_are_unfolded_merged_and_escaped_against_injection():
    folded = (
        b"WARC/1.0\r\nA: one\r\n two\r\na:three\r\nCONTENT-LENGTH: 0\r\n\r\n\r\n\r\n"
    )
    assert WarcRecordReader(io.BytesIO(folded)).next_headers()["a"] == "one two, three"
    injected = serialize_record([("A", "x\r\nB: y"), ("C", None)], b"", 1)
    headers = WarcRecordReader(io.BytesIO(injected)).next_headers()
    assert headers == {"a": "x%0D%0AB: y", "content-length": "0"}


def test_large_files_are_split_and_uncommitted_writes_are_not_visible(tmp_path):
    blocks = [random.Random(n).randbytes(1000) for n in range(200)]
    headers = pa.nulls(len(blocks), pa.map_(pa.string(), pa.string()))
    batch = pa.record_batch({"headers": headers, "block": blocks})
    writer = WarcWriter(str(tmp_path), file_bytes=150_000, split_bytes=2000, level=1)
    writer.write(iter([batch]))
    writer.abort([writer.write(iter([batch])), None])
    writer.commit([writer.write(iter([batch]))])
    partitions = read_partitions(tmp_path, partition_bytes=20_000)
    assert len(list(tmp_path.glob("*.warc.gz"))) == 2
    assert len(partitions) >= 10
    assert sorted(row["payload"] for rows in partitions for row in rows) == sorted(
        blocks
    )


def test_pages_round_trip_with_revisit_records(spark, tmp_path):
    large_html = "é" * 50
    small_html = "x" * 99
    huge_html = "<p>text</p>" * 300_000
    rows = [(n, f"http://example.org/{n}", large_html) for n in range(10, 300)]
    rows += [
        (1, None, small_html),
        (2, "a\r\nb", small_html),
        (3, "c", None),
        (4, "d", ""),
        (5, "e", huge_html),
    ]
    rows += [rows[0], rows[1], (None, "f", large_html)]
    pages = create_local_dataframe(spark, rows, SCHEMAS["pages"]).withColumn(
        "digest", F.lit(1)
    )
    pages.repartition(3).write.parquet(str(tmp_path / "pages.parquet"))

    expected = []
    for page_id, _, html in rows:
        is_revisit = html == large_html and page_id != 10
        type_and_ref = ("revisit", 10) if is_revisit else ("response", None)
        expected.append(
            (page_id, len((html or "").encode()), sha256(html or ""), *type_and_ref)
        )
    manifest = run_warc_round_trip(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()
    assert sorted((row[:5] for row in manifest), key=str) == sorted(expected, key=str)

    archive_dir = OutputFolder(spark, str(tmp_path / "out")).require("archives")
    filtered_df = read_warc(
        spark, archive_dir, where="record_type = 'response' AND target_uri LIKE 'http%'"
    )
    assert "StartsWith(target_uri#" not in physical_plan(filtered_df)
    assert [bytes(row.payload) for row in filtered_df.collect()] == [
        large_html.encode()
    ] * 2

    records = read_warc(spark, archive_dir)
    by_type = [
        records.filter(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    ]
    assert by_type[0].union(by_type[1]).count() == records.count() == len(rows)


def test_empty_input_writes_empty_archive_from_worker_thread(spark, tmp_path):
    empty_df = create_local_dataframe(spark, [], SCHEMAS["pages"])
    with ThreadPoolExecutor(1) as pool:
        pool.submit(archive_pages, empty_df, str(tmp_path / "none")).result()
    assert read_warc(spark, str(tmp_path / "none")).collect() == []


def test_stored_pages_round_trip_with_space_in_output_path(spark, tiny_dir, tmp_path):
    first_id_by_html, expected = {}, []
    for page in sorted(read_rows(tiny_dir, "pages"), key=lambda page: page["page_id"]):
        page_id = page["page_id"]
        html = page["html"] or ""
        first_id = first_id_by_html.setdefault(html, page_id)
        size = len(html.encode())
        type_and_ref = (
            ("revisit", first_id)
            if first_id != page_id and size >= 100
            else ("response", None)
        )
        expected.append((page_id, size, sha256(html), *type_and_ref, page["url"]))
    assert (
        sorted(run_warc_round_trip(spark, tiny_dir, f"{tmp_path}/a b").collect())
        == expected
    )
