"""Python data source implementing the ``warc`` format for ``spark.read`` and ``DataFrame.write``.

The reader bin-packs small files into partitions and splits oversized files into byte ranges.
Predicates on the record type and other header columns are pushed down: they are evaluated as soon as
a header is parsed, and the blocks of non-matching records are not decoded. Predicates on ``file``
prune files without opening them. Paths are opened through PyArrow, so local or mounted directories,
HDFS and object stores are all supported.
"""

from __future__ import annotations

import io
import math
import operator
import os
import zlib
from base64 import b32encode
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from hashlib import sha1
from http.client import responses
from itertools import chain, pairwise
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from onefold.llm.warc_records import (
    SplitBoundaryError,
    format_record,
    parse_fields,
    read_range,
    decode_chunked_body,
)

FILE_BYTES = 1 << 27
# Crawlers roll over files at about 1 GB. Those are read whole; only larger files are split.
SPLIT_BYTES = 1 << 31
BATCH_BYTES = 1 << 22
# Estimated cost of opening a file, expressed in bytes read.
OPEN_COST = 1 << 20

# Maps string columns to their WARC header fields.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
LOCATION_COLUMNS = {"file": pa.string(), "offset": pa.int64()}
HEADER_COLUMNS = (
    dict.fromkeys(FIELDS, pa.string())
    | {"content_length": pa.int64()}
    | LOCATION_COLUMNS
)
# Maps string columns to their HTTP header fields.
HTTP_FIELDS = {"payload_type": "Content-Type", "payload_encoding": "Content-Encoding"}
BLOCK_COLUMNS = (
    {"http_status": pa.int32()}
    | dict.fromkeys(HTTP_FIELDS, pa.string())
    | {"payload": pa.binary()}
)
COLUMNS = pa.schema(
    HEADER_COLUMNS | {"headers": pa.map_(pa.string(), pa.string())} | BLOCK_COLUMNS
)

HTTP_CONTENT_TYPE = "application/http"
HTTP_RESPONSE_CONTENT_TYPE = f"{HTTP_CONTENT_TYPE}; msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.In: lambda value, values: value in values
    or (None if None in values else False),
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}

Record = dict[str, Any]


def register(spark: SparkSession) -> None:
    """Register the ``warc`` format with the session and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def payload_digest(payload: bytes) -> str:
    return "sha1:" + b32encode(sha1(payload).digest()).decode()


class WarcSource(source.DataSource):
    """WARC data source with one row per record and the schema defined by ``COLUMNS``.

    ``headers`` holds the remaining header fields, keyed by lowercase name. Missing fields are null.
    The payload of an HTTP response is its de-chunked body, still encoded with ``payload_encoding``;
    for any other record it is the raw block. No blocks are decoded if the read schema has none of the
    ``BLOCK_COLUMNS``. ``file`` and ``offset`` give the position from which a record can be re-read.
    A corrupt file fails the job with an error that includes its path. The ``partitions`` option sets
    the minimum number of partitions, provided there are enough files.

    Files larger than ``split_bytes`` are read by multiple tasks, unless gzipped as a single member.
    If a split boundary falls inside a payload that is itself an archive, the job fails with an
    explanatory error.

    The ``pushdown`` option is off by default because Spark 4.1 reuses the most recently pushed
    filters for every query on a loaded DataFrame. ``read_warc`` enables it safely.

    The writer accepts any subset of the columns and fills in null type, id, date and digest values.
    It appends files to a directory and never overwrites. The ``compression`` option is gzip or none.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(COLUMNS)

    def reader(self, schema: StructType) -> WarcReader:
        reader_cls = (
            FilteringWarcReader
            if self.options.get("pushdown") == "true"
            else WarcReader
        )
        partition_args = int(self.options.get("partitions", 1)), int(
            self.options.get("split_bytes", SPLIT_BYTES)
        )
        return reader_cls(self.options["path"], schema.names, *partition_args)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("Archives are only ever added to; use the mode 'append'.")
        return WarcWriter(
            self.options["path"], self.options.get("compression", "gzip") != "none"
        )


@dataclass
class WarcInputPartition(source.InputPartition):
    """The byte ranges read by one task, as ``(path, start, end)`` tuples."""

    ranges: list[tuple[str, int, int]]


@dataclass
class WarcCommitMessage(source.WriterCommitMessage):
    """The paths of the files written by one task."""

    paths: list[str]


class WarcReader(source.DataSourceReader):
    def __init__(
        self,
        location: str,
        columns: list[str],
        min_partitions: int,
        split_bytes: int = SPLIT_BYTES,
    ):
        if min(min_partitions, split_bytes) < 1:
            raise ValueError("The options partitions and split_bytes must be positive.")
        self.location = _to_absolute_path(location)
        self.columns = columns
        self.min_partitions = min_partitions
        self.split_bytes = split_bytes
        self.pushed: list[source.Filter] = []

    def partitions(self) -> list[WarcInputPartition]:
        files = self._files()
        target_bytes = min(
            FILE_BYTES,
            self.split_bytes,
            sum(file.size + OPEN_COST for file in files) / self.min_partitions,
        )
        partitions = [WarcInputPartition([])]
        current_bytes = 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            num_splits = max(math.ceil(file.size / self.split_bytes), 1)
            for start, end in pairwise(
                file.size * i // num_splits for i in range(num_splits + 1)
            ):
                if current_bytes and current_bytes + end - start > target_bytes:
                    partitions.append(WarcInputPartition([]))
                    current_bytes = 0
                partitions[-1].ranges.append((file.path, start, end))
                current_bytes += end - start + OPEN_COST
        return partitions

    def read(self, partition: WarcInputPartition) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([COLUMNS.field(name) for name in self.columns])
        filesystem, _ = fs.FileSystem.from_uri(self.location)
        records = chain.from_iterable(
            self._records(filesystem, *file_range) for file_range in partition.ranges
        )
        for batch in _batch_by_size(
            records, lambda record: record["content_length"] + 1024, BATCH_BYTES
        ):
            yield pa.RecordBatch.from_pylist(list(batch), schema)

    def _files(self) -> list[fs.FileInfo]:
        filesystem, path = fs.FileSystem.from_uri(self.location)
        files = [filesystem.get_file_info(path)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            files = [
                file
                for file in entries
                if file.is_file and file.base_name.endswith((".warc", ".warc.gz"))
            ]
        file_filters = [
            predicate
            for predicate in self.pushed
            if _get_filter_column(predicate) == "file"
        ]
        return [
            file
            for file in files
            if all(
                _evaluate_filter(predicate, {"file": file.path})
                for predicate in file_filters
            )
        ]

    def _records(
        self, filesystem: fs.FileSystem, path: str, start: int, end: int
    ) -> Iterator[Record]:
        needs_blocks = not BLOCK_COLUMNS.keys().isdisjoint(self.columns)
        with io.BufferedReader(filesystem.open_input_file(path), OPEN_COST) as file:
            try:
                for fields, reader in read_range(file, start, end):
                    record = {
                        column: fields.pop(name.lower(), None)
                        for column, name in FIELDS.items()
                    }
                    record |= {
                        "content_length": int(fields.pop("content-length")),
                        "headers": fields,
                    }
                    record |= {"file": path, "offset": reader.offset}
                    if all(
                        _evaluate_filter(predicate, record) for predicate in self.pushed
                    ):
                        yield (
                            record | _parse_block(record, reader.block())
                            if needs_blocks
                            else record
                        )
            except SplitBoundaryError as error:
                raise SplitBoundaryError(
                    f"{path} cannot be split, since {error}. Choose other split_bytes."
                ) from error
            except (ValueError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error


class FilteringWarcReader(WarcReader):
    def pushFilters(self, filters: list[source.Filter]) -> list[source.Filter]:
        self.pushed = [
            predicate
            for predicate in filters
            if _get_filter_column(predicate) in HEADER_COLUMNS
        ]
        return [
            predicate
            for predicate in filters
            if _get_filter_column(predicate) not in HEADER_COLUMNS
        ]


class WarcWriter(source.DataSourceArrowWriter):
    """Writes temporary ``.open`` files that readers ignore, and renames only those of committed task attempts."""

    def __init__(self, location: str, compress: bool):
        self.location = _to_absolute_path(location)
        self.compress = compress
        self.date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, batches: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, output_dir = fs.FileSystem.from_uri(self.location)
        filesystem.create_dir(output_dir)
        records = (
            self._format(record) for batch in batches for record in batch.to_pylist()
        )
        message = WarcCommitMessage([])
        for file_records in _batch_by_size(records, len, FILE_BYTES):
            message.paths.append(
                f"{output_dir}/{uuid4().hex}.warc{'.gz' * self.compress}.open"
            )
            with filesystem.open_output_stream(
                message.paths[-1], compression=None, buffer_size=BATCH_BYTES
            ) as file:
                file.writelines(file_records)
        return message

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, output_dir = fs.FileSystem.from_uri(self.location)
        filesystem.create_dir(output_dir)
        for path in chain.from_iterable(message.paths for message in messages):
            filesystem.move(path, path.removesuffix(".open"))

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        """Delete the files written by this job's completed tasks."""
        filesystem, _ = fs.FileSystem.from_uri(self.location)
        for path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            filesystem.delete_file(path)

    def _format(self, record: Record) -> bytes:
        values = {
            column: value for column, value in record.items() if value is not None
        }
        record_type = values.get("record_type", "response")
        block = values.get("payload", b"")
        defaults = {
            "record_type": record_type,
            "record_id": f"<urn:uuid:{uuid4()}>",
            "date": self.date,
        }
        extra_headers = {
            name.lower(): value
            for name, value in values.get("headers", ())
            if value is not None
        }
        if record_type == "revisit":
            extra_headers.setdefault("warc-profile", IDENTICAL_PAYLOAD_PROFILE)
        elif "payload_digest" not in values:
            defaults["payload_digest"] = payload_digest(block)
        if record_type in ("response", "revisit") and values.setdefault(
            "content_type", HTTP_RESPONSE_CONTENT_TYPE
        ).startswith(HTTP_CONTENT_TYPE):
            block = (
                _format_http_header(
                    values, None if record_type == "revisit" else len(block)
                )
                + block
            )
        values = defaults | values
        headers = {
            name: values[column] for column, name in FIELDS.items() if column in values
        }
        return format_record(headers | extra_headers, block, self.compress)


def _to_absolute_path(location: str) -> str:
    return location if ":/" in location else os.path.abspath(location)


def _batch_by_size(
    items: Iterator, size_fn: Callable[[Any], int], target_size: int
) -> Iterator[Iterator]:
    """Lazily group items into batches, ending each batch once its total size reaches ``target_size``."""

    def iter_batch(first_item: Any) -> Iterator:
        batch_size = 0
        for item in chain([first_item], items):
            yield item
            if (batch_size := batch_size + size_fn(item)) >= target_size:
                return

    return map(iter_batch, items)


def _get_filter_column(predicate: source.Filter) -> str | None:
    """Return the column a predicate references, or None if ``_evaluate_filter`` does not support it."""
    if isinstance(predicate, source.Not):
        return _get_filter_column(predicate.child)
    is_supported = isinstance(
        predicate,
        (*_COMPARISONS, source.IsNull, source.IsNotNull, source.EqualNullSafe),
    )
    return (
        predicate.attribute[0]
        if is_supported and len(predicate.attribute) == 1
        else None
    )


def _evaluate_filter(
    predicate: source.Filter, record: Mapping[str, Any]
) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where a comparison with null returns None."""
    if isinstance(predicate, source.Not):
        child_result = _evaluate_filter(predicate.child, record)
        return None if child_result is None else not child_result
    value = record[predicate.attribute[0]]
    if isinstance(predicate, (source.IsNull, source.IsNotNull)):
        return (value is None) == isinstance(predicate, source.IsNull)
    if isinstance(predicate, source.EqualNullSafe):
        return value == predicate.value
    return (
        None
        if value is None or predicate.value is None
        else _COMPARISONS[type(predicate)](value, predicate.value)
    )


def _parse_block(record: Record, block: bytes) -> Record:
    if not (record["content_type"] or "").startswith(
        HTTP_CONTENT_TYPE
    ) or not block.startswith(b"HTTP/"):
        return {"payload": block}
    header, _, payload = block.partition(b"\r\n\r\n")
    status_line, fields = parse_fields(header)
    code = status_line.partition(" ")[2][:3]
    status = int(code) if code.isdecimal() else None
    if fields.get("transfer-encoding", "").lower().endswith("chunked"):
        payload = decode_chunked_body(payload)
    http_metadata = {
        column: fields.get(name.lower()) for column, name in HTTP_FIELDS.items()
    }
    return {"http_status": status, "payload": payload} | http_metadata


def _format_http_header(record: Record, content_length: int | None) -> bytes:
    status = record.get("http_status", 200)
    lines = [f"HTTP/1.1 {status} {responses.get(status, '')}"]
    lines += [
        f"{name}: {' '.join(record[column].split())}"
        for column, name in HTTP_FIELDS.items()
        if column in record
    ]
    if content_length is not None:
        lines.append(f"Content-Length: {content_length}")
    return "\r\n".join([*lines, "", ""]).encode()
