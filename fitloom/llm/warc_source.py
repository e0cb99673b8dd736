"""The `warc` data source, for any file system that PyArrow supports."""

import io
import operator
import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.llm.batches import MAX_BATCH_BYTES
from fitloom.llm.warc_records import (
    HEADER_TERMINATOR,
    WarcRecordReader,
    serialize_record,
)

# Maps column names to the WARC headers they are read from.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
COLUMN_TYPES = {
    "path": "string",
    "offset": "bigint",
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "bigint",
    "headers": "map<string,string>",
    "http_headers": "string",
    "payload": "binary",
}
BLOCK_COLUMNS = {"http_headers", "payload"}
SUFFIXES = (".warc", ".warc.gz")
OFFSETS_SUFFIX = ".offsets"
_IN_PROGRESS_SUFFIX = ".open"
_BUFFER_BYTES = 2**18
_HEADER_BYTES = 1024

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
    ds.In: lambda value, values: value in values or (None if None in values else False),
}


class WarcDataSource(ds.DataSource):
    """Reads any subset of `COLUMN_TYPES`, and writes rows of `(headers, block)`.

    The read option `partition_bytes` is the target input size per task. The write options are
    `file_bytes`, the size at which to roll over to a new file, `split_bytes`, the spacing of the
    record offsets in each sidecar index file, and the gzip compression `level`.

    Reload the path for each different filter, or use `read_warc`, whose result is safe to reuse.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items()
        )

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partition_bytes", 2**27))
        return WarcReader(
            _to_absolute_path(self.options["path"]), schema, partition_bytes
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are only added to; use the mode 'append'")
        return WarcWriter(
            _to_absolute_path(self.options["path"]),
            file_bytes=int(self.options.get("file_bytes", 2**30)),
            split_bytes=int(self.options.get("split_bytes", 2**20)),
            level=int(self.options.get("level", 4)),
        )


@dataclass
class FileRanges(ds.InputPartition):
    """The `(path, start, end)` byte ranges that one task reads. Each starts at a record boundary."""

    ranges: list[tuple[str, int, int]]


class WarcReader(ds.DataSourceReader):
    def __init__(self, location: str, schema: StructType, partition_bytes: int):
        self.location = location
        self.schema = schema
        self.partition_bytes = partition_bytes
        self.filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> list[ds.Filter]:
        """Push down supported filters on header columns, and return the rest to Spark."""
        self.filters = [
            condition for condition in filters if _is_header_filter(condition)
        ]
        return [condition for condition in filters if not _is_header_filter(condition)]

    def partitions(self) -> list[FileRanges]:
        """Pack small files together, and split large ones at their indexed record offsets.

        A file without an offsets index is read by one task. Scanning for record boundaries is
        unsafe because a payload can look like a record.
        """
        partitions, n_bytes = [FileRanges([])], 0
        filesystem, root = fs.FileSystem.from_uri(self.location)
        for archive in _select_archive_files(filesystem, root):
            for start, end in pairwise(self._cuts(filesystem, archive)):
                if n_bytes and n_bytes + end - start > self.partition_bytes:
                    partitions.append(FileRanges([]))
                    n_bytes = 0
                partitions[-1].ranges.append((archive.path, start, end))
                n_bytes += end - start
        return partitions

    def read(self, partition: FileRanges) -> Iterator[pa.RecordBatch]:
        filesystem, _ = fs.FileSystem.from_uri(self.location)
        schema = to_arrow_schema(self.schema)
        rows = []
        n_bytes = 0
        for row in chain.from_iterable(
            self._rows(filesystem, *file_range) for file_range in partition.ranges
        ):
            rows.append(row)
            n_bytes += _HEADER_BYTES + len(row.get("payload", b""))
            if n_bytes >= MAX_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _cuts(self, filesystem: fs.FileSystem, archive: fs.FileInfo) -> list[int]:
        split_offsets = [0]
        index_path = archive.path + OFFSETS_SUFFIX
        if (
            archive.size > self.partition_bytes
            and filesystem.get_file_info(index_path).is_file
        ):
            with filesystem.open_input_stream(index_path) as stream:
                for offset in map(int, stream.read().split()):
                    if offset - split_offsets[-1] >= self.partition_bytes:
                        split_offsets.append(offset)
        return [*split_offsets, archive.size]

    def _rows(
        self, filesystem: fs.FileSystem, path: str, start: int, end: int
    ) -> Iterator[dict]:
        needs_block = not BLOCK_COLUMNS.isdisjoint(self.schema.names)
        with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as file:
            reader = WarcRecordReader(file, start)
            try:
                while (
                    headers := reader.next_headers()
                ) is not None and reader.offset < end:
                    size = int(headers["content-length"])
                    row = {
                        column: headers.get(name)
                        for column, name in HEADER_COLUMNS.items()
                    }
                    row.update(path=path, offset=reader.offset)
                    row.update(content_length=size, headers=headers)
                    matches_filters = all(
                        _evaluate_filter(condition, row) for condition in self.filters
                    )
                    if matches_filters and needs_block:
                        row.update(
                            _split_block(reader.read_block(size), row["content_type"])
                        )
                    else:
                        reader.skip_block(size)
                    if matches_filters:
                        yield row
            except ValueError as error:
                raise ValueError(
                    f"{path}, from byte {reader.offset}: {error}"
                ) from error


@dataclass
class WrittenFiles(ds.WriterCommitMessage):
    paths: list[str]


@dataclass
class WarcWriter(ds.DataSourceArrowWriter):
    """Writes temporary files that readers ignore; commit renames those of successful attempts."""

    location: str
    file_bytes: int
    split_bytes: int
    level: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        filesystem, root = fs.FileSystem.from_uri(self.location)
        filesystem.create_dir(root)
        records = (
            serialize_record(headers or (), block or b"", self.level)
            for batch in iterator
            for headers, block in zip(
                batch["headers"].to_pylist(), batch["block"].to_pylist()
            )
        )
        paths = []
        for first_record in records:
            paths.append(f"{root}/{uuid.uuid4().hex}.warc.gz")
            self._fill(filesystem, paths[-1], chain([first_record], records))
        return WrittenFiles(paths)

    def commit(self, messages: list[WrittenFiles | None]) -> None:
        filesystem, root = fs.FileSystem.from_uri(self.location)
        filesystem.create_dir(root)
        for path in _get_written_paths(messages):
            filesystem.move(path + _IN_PROGRESS_SUFFIX, path)

    def abort(self, messages: list[WrittenFiles | None]) -> None:
        filesystem, _ = fs.FileSystem.from_uri(self.location)
        for path in _get_written_paths(messages):
            filesystem.delete_file(path + _IN_PROGRESS_SUFFIX)
            filesystem.delete_file(path + OFFSETS_SUFFIX)

    def _fill(
        self, filesystem: fs.FileSystem, path: str, records: Iterator[bytes]
    ) -> None:
        offsets, size = [0], 0
        with filesystem.open_output_stream(
            path + _IN_PROGRESS_SUFFIX, None, _BUFFER_BYTES
        ) as stream:
            for record in records:
                if size - offsets[-1] >= self.split_bytes:
                    offsets.append(size)
                size += stream.write(record)
                if size >= self.file_bytes:
                    break
        with filesystem.open_output_stream(path + OFFSETS_SUFFIX) as stream:
            stream.write("\n".join(map(str, offsets)).encode())


def _to_absolute_path(location: str) -> str:
    """Convert a local location to an absolute path, leaving remote URIs unchanged.

    Hadoop does not escape the local paths that it qualifies, so they must not be parsed as URIs.
    """
    location = location.removeprefix("file://").removeprefix("file:")
    return location if ":/" in location else os.path.abspath(location)


def _get_written_paths(messages: list[WrittenFiles | None]) -> list[str]:
    return [path for message in messages if message for path in message.paths]


def _select_archive_files(filesystem: fs.FileSystem, root: str) -> list[fs.FileInfo]:
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [root_info]
    entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    archives = (
        entry for entry in entries if entry.is_file and entry.path.endswith(SUFFIXES)
    )
    return sorted(archives, key=operator.attrgetter("path"))


def _split_block(block: bytes, content_type: str | None) -> dict:
    if not (content_type or "").lower().startswith("application/http"):
        return {"payload": block}
    http_headers, _, payload = block.partition(HEADER_TERMINATOR)
    return {"http_headers": http_headers.decode("latin-1"), "payload": payload}


def _is_header_filter(condition: ds.Filter) -> bool:
    if isinstance(condition, ds.Not):
        return _is_header_filter(condition.child)
    is_supported = type(condition) in (*_COMPARISONS, ds.IsNull, ds.IsNotNull)
    return is_supported and condition.attribute[0] in (
        *HEADER_COLUMNS,
        "content_length",
    )


def _evaluate_filter(condition: ds.Filter, row: dict) -> bool | None:
    """Evaluate a filter on a row using SQL three-valued logic, where None means unknown."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    compare: Callable | None = _COMPARISONS.get(type(condition))
    if compare is None:
        return (value is None) == isinstance(condition, ds.IsNull)
    return None if value is None else compare(value, condition.value)
