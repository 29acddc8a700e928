"""Spark Python data source for reading and writing the ``warc`` format."""

import io
import operator
import os
import posixpath
import uuid
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

from voxtally.llm.warc_format import (
    MalformedArchiveError,
    encode_record,
    read_records,
    split_http,
)

# Header columns included in every scan, mapped to their WARC header names.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_OTHER_COLUMNS = {
    "headers": ("map<string, string>", pa.map_(pa.string(), pa.string())),
    "path": ("string", pa.string()),
    "offset": ("bigint", pa.int64()),
    "http_headers": ("string", pa.string()),
    "payload": ("binary", pa.binary()),
}
_COMPARISONS: dict[type, Callable] = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
    ds.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
}
_BATCH_BYTES = 2**22
_RECORD_OVERHEAD = 512


class WarcDataSource(ds.DataSource):
    """Reads ``.warc`` and ``.warc.gz`` files, and appends ``.warc.gz`` files to a directory.

    Read options: ``header_columns`` (comma-separated headers to add as columns; ``Page-ID`` becomes
    ``page_id``), ``payloads`` (``false`` skips reading ``http_headers`` and ``payload``, leaving them null),
    ``partition_bytes`` and ``pushdown``. Write option: ``split_bytes``, the interval between the record offsets
    in each file's sidecar index, which lets multiple tasks read the file.

    Filter pushdown is opt-in because Spark 4.1 retains one query's pushed filters for later queries on the same
    loaded DataFrame. ``warc.read_warc`` uses it safely.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        header_fields = [
            f"`{column}` string" for column in _header_columns(self.options)
        ]
        return ", ".join(
            [
                *header_fields,
                *(f"`{column}` {types[0]}" for column, types in _OTHER_COLUMNS.items()),
            ]
        )

    def reader(self, schema: StructType) -> "WarcReader":
        pushdown = self.options.get("pushdown", "false").lower() == "true"
        return (FilteringWarcReader if pushdown else WarcReader)(
            self.options, schema.names
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("Archives are never overwritten; use mode('append')")
        return WarcWriter(self.options)


def _header_columns(options: Mapping[str, str]) -> dict[str, str]:
    names = filter(
        None,
        (name.strip().lower() for name in options.get("header_columns", "").split(",")),
    )
    return HEADER_COLUMNS | {name.replace("-", "_"): name for name in names}


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    return (
        fs.FileSystem.from_uri(location)
        if ":/" in location
        else (fs.LocalFileSystem(), os.path.abspath(location))
    )


def _hidden_path(path: str, suffix: str) -> str:
    directory, name = posixpath.split(path)
    return f"{directory}/.{name}.{suffix}"


def write_offset_index(location: str, path: str, offsets: Sequence[int]) -> None:
    """Write a sidecar index of split offsets for the file at ``path`` under ``location``, unless one exists."""
    file_system, _ = _resolve_filesystem(location)
    index_path = _hidden_path(path, "offsets")
    temp_path = _hidden_path(path, uuid.uuid4().hex)
    if not file_system.get_file_info(index_path).is_file:
        with file_system.open_output_stream(temp_path) as stream:
            stream.write("\n".join(map(str, offsets)).encode())
        file_system.move(temp_path, index_path)


@dataclass
class ByteRanges(ds.InputPartition):
    """An input partition listing the ``(path, start, end)`` byte ranges that one task reads."""

    ranges: list[tuple[str, int, int]]


class WarcReader(ds.DataSourceReader):
    """Parses headers first, and decodes a payload only if it is requested and the record passes the filters."""

    def __init__(self, options: Mapping[str, str], columns: Sequence[str]):
        self.location = options["path"]
        self.columns = columns
        self.header_columns = _header_columns(options)
        self.payloads = options.get("payloads", "true").lower() == "true"
        self.payloads &= not {"http_headers", "payload"}.isdisjoint(columns)
        self.partition_bytes = int(options.get("partition_bytes", 2**27))
        self.filters: list[ds.Filter] = []

    def partitions(self) -> list[ByteRanges]:
        """Plan input partitions by bin-packing small files and splitting large ones at their indexed offsets.

        Unindexed files are not split: a payload may itself be an archive, so searching for a record boundary
        is unreliable. Use ``warc.index_archives`` to index externally written files.
        """
        file_system, root = _resolve_filesystem(self.location)
        info = file_system.get_file_info(root)
        entries = (
            [info]
            if info.is_file
            else file_system.get_file_info(fs.FileSelector(root, recursive=True))
        )
        files = (
            file
            for file in entries
            if file is info
            or file.is_file
            and file.path.endswith((".warc", ".warc.gz"))
        )
        partitions = [ByteRanges([])]
        remaining_bytes = self.partition_bytes
        for file in sorted(files, key=operator.attrgetter("path")):
            for start, end in pairwise(self._cuts(file_system, file)):
                if end - start > remaining_bytes and partitions[-1].ranges:
                    partitions.append(ByteRanges([]))
                    remaining_bytes = self.partition_bytes
                partitions[-1].ranges.append((file.path, start, end))
                remaining_bytes -= end - start
        return partitions

    def _cuts(self, file_system: fs.FileSystem, file: fs.FileInfo) -> list[int]:
        index_path = _hidden_path(file.path, "offsets")
        offsets = []
        if (
            file.size > self.partition_bytes
            and file_system.get_file_info(index_path).is_file
        ):
            with file_system.open_input_stream(index_path) as stream:
                offsets = [int(offset) for offset in stream.read().split()]
        return [0, *offsets, file.size]

    def read(self, partition: ByteRanges) -> Iterator[pa.RecordBatch]:
        types = dict.fromkeys(self.header_columns, pa.string())
        types |= {
            column: arrow_type for column, (_, arrow_type) in _OTHER_COLUMNS.items()
        }
        schema = pa.schema([(column, types[column]) for column in self.columns])
        rows, buffered_bytes = [], 0
        for row in self._rows(partition):
            rows.append(row)
            buffered_bytes += _RECORD_OVERHEAD + len(row["payload"] or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, partition: ByteRanges) -> Iterator[dict]:
        file_system, _ = _resolve_filesystem(self.location)
        for path, start, end in partition.ranges:
            with io.BufferedReader(file_system.open_input_file(path), 2**20) as file:
                try:
                    for record in read_records(
                        file, start, end, self._wanted, self.payloads
                    ):
                        row = {
                            column: record.headers.get(name)
                            for column, name in self.header_columns.items()
                        }
                        row.update(
                            zip(
                                _OTHER_COLUMNS,
                                (
                                    record.headers,
                                    path,
                                    record.offset,
                                    *split_http(record),
                                ),
                            )
                        )
                        yield row
                except (MalformedArchiveError, zlib.error) as error:
                    raise MalformedArchiveError(f"{path}: {error}") from error

    def _wanted(self, headers: dict[str, str]) -> bool:
        return all(self._holds(condition, headers) for condition in self.filters)

    def _holds(self, condition: ds.Filter, headers: dict[str, str]) -> bool | None:
        """Evaluate a filter using SQL three-valued logic, where comparing a missing header returns None."""
        if isinstance(condition, ds.Not):
            child_result = self._holds(condition.child, headers)
            return None if child_result is None else not child_result
        value = headers.get(self.header_columns[condition.attribute[0]])
        if isinstance(condition, (ds.IsNull, ds.IsNotNull)):
            return (value is None) == isinstance(condition, ds.IsNull)
        return (
            None
            if value is None
            else _COMPARISONS[type(condition)](value, condition.value)
        )


class FilteringWarcReader(WarcReader):
    """Pushes down supported filters on header columns and returns the rest for Spark to evaluate."""

    def pushFilters(self, filters: list[ds.Filter]) -> Iterator[ds.Filter]:
        for condition in filters:
            leaf = condition.child if isinstance(condition, ds.Not) else condition
            if (
                isinstance(leaf, (*_COMPARISONS, ds.IsNull, ds.IsNotNull))
                and leaf.attribute[0] in self.header_columns
            ):
                self.filters.append(condition)
            else:
                yield condition


@dataclass
class WrittenFile(ds.WriterCommitMessage):
    """Commit message with the final path of a task's staged file, or None if the task had no rows."""

    path: str | None


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes rows of ``headers`` (a map) and ``block`` (binary), one file per task.

    Output is staged in hidden files until the job commits, so failed or retried tasks add no extra records.
    """

    def __init__(self, options: Mapping[str, str]):
        self.location = options["path"]
        self.split_bytes = int(options.get("split_bytes", 2**22))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        records = (
            encode_record(headers, block.as_py() or b"")
            for batch in iterator
            for headers, block in zip(
                _iter_map_entries(batch["headers"]), batch["block"]
            )
        )
        if (record := next(records, None)) is None:
            return WrittenFile(None)
        file_system, directory = _resolve_filesystem(self.location)
        file_system.create_dir(directory)
        path = f"{directory}/part-{uuid.uuid4().hex}.warc.gz"
        offsets = [0]
        with file_system.open_output_stream(
            _hidden_path(path, "open"), buffer_size=2**20
        ) as stream:
            stream.write(record)
            for record in records:
                if stream.tell() - offsets[-1] >= self.split_bytes:
                    offsets.append(stream.tell())
                stream.write(record)
        write_offset_index(self.location, path, offsets[1:])
        return WrittenFile(path)

    def commit(self, messages: list[WrittenFile]) -> None:
        file_system, directory = _resolve_filesystem(self.location)
        file_system.create_dir(directory)
        for message in messages:
            if message.path:
                file_system.move(_hidden_path(message.path, "open"), message.path)


def _iter_map_entries(maps: pa.MapArray) -> Iterator[list[tuple]]:
    """Iterate over each map's key-value pairs, converting the Arrow array in bulk."""
    entries = list(
        zip(
            *(array.to_numpy(zero_copy_only=False) for array in (maps.keys, maps.items))
        )
    )
    return (entries[start:end] for start, end in pairwise(maps.offsets.to_pylist()))
