"""Split JSON files of any size, each one object with long arrays of objects, into many small documents.

Tasks read a file's splits in parallel, so they cannot know their starting nesting depth or whether they
start inside a string. Each chunk therefore reports its quote count and its depth change for both cases,
and prefix sums over these statistics give the parser state at the start of every chunk. The chunk is then
split at its first comma between two elements of a top-level array. The text between consecutive split
points, with the array reopened before it and closed after it, is a standalone JSON document (a part).
The file is well formed if and only if all of its parts are.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    last,
    lead,
    lit,
    octet_length,
    sort_array,
    struct,
    try_element_at,
    when,
)

from onefold.session import settings
from onefold.sources.scratch import stage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 1 << 21
# A file counts as malformed if it has no split point within this many bytes, e.g. after an unbalanced quote.
MAX_PART_BYTES = 1 << 28
# Spark's default file open cost of 4 MB would create a task and a staged file for every 32 small files.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}

CHUNK_KEY = ["file_name", "split_start", "piece_no"]
_CHUNK_SCHEMA = (
    "file_name string, split_start bigint, file_size bigint, piece_no bigint, text binary, size bigint, "
    "quotes bigint, deeper_if_outside bigint, deeper_if_inside bigint"
)
_SEGMENT_SCHEMA = "file_name string, split_start long, piece_no long, after_cut boolean, text binary, opens array<string>"
_BOM_LENGTH = 3
_OBJECT_SEPARATOR_PATTERN = re.compile(rb"(?:\A|\})\s*+(,)\s*+\{")


def read_chunks(
    spark: SparkSession, path: str, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read files as binary ``text`` chunks keyed by ``CHUNK_KEY``, each with its starting ``in_string`` and ``depth``.

    A chunk ends at a closing brace or at end of file, so multi-byte characters are never split. A byte order
    mark is dropped, an empty file yields no chunks, and ``is_plain`` is false for a compressed file.
    """
    fragments = spark.read.text(path, lineSep="}").selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "_metadata.file_size AS file_size",
        "binary(value || '}') AS text",
    )
    with settings(spark, _SMALL_FILE_SETTINGS):
        chunks = stage(
            fragments.mapInArrow(partial(_pack_chunks, piece_bytes), _CHUNK_SCHEMA),
            "json-pieces",
        )
    file_window = Window.partitionBy("file_name")
    preceding_window = file_window.orderBy(*CHUNK_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    in_string = coalesce(F.sum("quotes").over(preceding_window) % 2 == 1, lit(False))
    depth = coalesce(
        F.sum(expr("if(in_string, deeper_if_inside, deeper_if_outside)")).over(
            preceding_window
        ),
        lit(0),
    )
    # The reader does not report whether the last fragment ended with a brace, so infer it from the file size.
    size_diff = F.sum("size").over(file_window) - col("file_size")
    is_last = lead("size").over(file_window.orderBy(*CHUNK_KEY)).isNull()
    parser_states = chunks.withColumn("in_string", in_string).select(
        *CHUNK_KEY,
        "in_string",
        depth.alias("depth"),
        (
            col("size") - (is_last & size_diff.isin(1, 1 - _BOM_LENGTH)).cast("int")
        ).alias("true_size"),
        size_diff.isin(0, 1, -_BOM_LENGTH, 1 - _BOM_LENGTH).alias("is_plain"),
    )
    joined = chunks.join(stage(parser_states, "json-states"), CHUNK_KEY)
    return joined.selectExpr(
        *CHUNK_KEY,
        "in_string",
        "depth",
        "is_plain",
        "substring(text, 1, true_size) AS text",
    )


def build_standalone_documents(chunks: DataFrame, members: Sequence[str]) -> DataFrame:
    """Reassemble chunks into ``(file_name, part_no, payload, overridden)`` documents covering the ``members`` arrays.

    ``payload`` is null if the bytes are not valid UTF-8. For duplicate top-level keys the last occurrence
    wins, so ``overridden`` lists the members that a later part redefines.
    """
    segments = chunks.mapInArrow(partial(_split_chunks, list(members)), _SEGMENT_SCHEMA)
    segments = stage(
        segments.withColumn("size", octet_length("text")), "json-stretches"
    )
    segment_key = [*CHUNK_KEY, "after_cut"]
    file_window = Window.partitionBy("file_name").orderBy(*segment_key)
    current_member = last(try_element_at("opens", lit(-1)), ignorenulls=True)
    metadata = segments.drop("text").withColumns(
        {
            "part_no": count_if("after_cut").over(file_window),
            "continues": current_member.over(
                file_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    last_definition_sql = (
        "max(if(array_contains(opens, '{}'), part_no, 0)) OVER (PARTITION BY file_name)"
    )
    overridden_exprs = (
        f"if(part_no < {last_definition_sql.format(name)}, '{name}', NULL)"
        for name in members
    )
    metadata = metadata.selectExpr(
        *segment_key,
        "part_no",
        """if(after_cut, '{"' || coalesce(continues, '') || '":[', '') AS opening""",
        "if(part_no < max(part_no) OVER (PARTITION BY file_name), ']}', '') AS closing",
        f"sum(size) OVER (PARTITION BY file_name, part_no) <= {MAX_PART_BYTES} AS fits",
        f"array_compact(array({', '.join(overridden_exprs)})) AS overridden",
    )
    segment = when(
        col("fits"),
        struct(*segment_key[1:], expr("opening || string(text)").alias("text")),
    )
    parts = segments.join(stage(metadata, "json-places"), segment_key).groupBy(
        "file_name", "part_no", "closing", "overridden"
    )
    parts = parts.agg(
        array_join(sort_array(collect_list(segment)).text, "").alias("text")
    )
    return parts.selectExpr(
        "file_name",
        "part_no",
        "try_validate_utf8(text || closing) AS payload",
        "overridden",
    )


def _scan_json_structure(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bytes with escape sequences masked, plus the running quote parity and depth change at each byte."""
    data = np.frombuffer(re.sub(rb"(?s)\\.", b"__", text), np.uint8)
    # Setting this bit maps square brackets to braces, so one comparison matches both.
    normalized = data | 0x20
    depth_deltas = (normalized == ord("{")).astype(np.int8) - (normalized == ord("}"))
    return data, np.logical_xor.accumulate(data == ord('"')), depth_deltas


def _pack_chunks(
    piece_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive fragments of a split into chunks, and compute their size, quote and depth statistics."""
    chunk_numbers = count()
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["text"]).to_numpy()
        file_ids = batch["file_name"].dictionary_encode().indices
        group_keys = np.column_stack(
            [file_ids, batch["split_start"], (np.cumsum(sizes) - sizes) // piece_bytes]
        )
        chunks = []
        for start, end in pairwise(
            [
                0,
                *np.flatnonzero(np.diff(group_keys, axis=0).any(axis=1)) + 1,
                len(batch),
            ]
        ):
            text = b"".join(batch["text"][start:end].to_pylist())
            data, quote_parity, depth_deltas = _scan_json_structure(text)
            stats = {"size": len(text), "quotes": np.count_nonzero(data == ord('"'))}
            stats |= {
                "deeper_if_outside": int(depth_deltas[~quote_parity].sum()),
                "deeper_if_inside": int(depth_deltas[quote_parity].sum()),
            }
            split_metadata = {
                name: batch[name][start].as_py()
                for name in ("file_name", "split_start", "file_size")
            }
            chunks.append(
                split_metadata | {"piece_no": next(chunk_numbers), "text": text} | stats
            )
        yield pa.RecordBatch.from_pylist(chunks)


def _split_chunks(
    members: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each chunk into the segments before and after its split point, listing the top-level members each opens."""
    for batch in filter(len, batches):
        segments = [
            (i, *segment)
            for i, chunk in enumerate(batch.to_pylist())
            for segment in _iter_segments(chunk, members)
        ]
        row_indices, after_cut, texts, opens = map(list, zip(*segments))
        segment_columns = {
            "after_cut": after_cut,
            "text": texts,
            "opens": pa.array(opens, pa.list_(pa.string())),
        }
        yield pa.record_batch(
            {name: batch[name].take(row_indices) for name in CHUNK_KEY}
            | segment_columns
        )


def _iter_segments(
    chunk: dict, members: list[str]
) -> Iterator[tuple[bool, bytes, list[str]]]:
    text = chunk["text"] if chunk["is_plain"] else b""
    data, quote_parity, depth_deltas = _scan_json_structure(text)
    outside_string = quote_parity == chunk["in_string"]
    depth = chunk["depth"] + np.cumsum(depth_deltas * outside_string)
    quotes = np.flatnonzero(data == ord('"'))
    colons = np.flatnonzero((data == ord(":")) & outside_string & (depth == 1))

    def parse_member_name(colon: int) -> str:
        """Return the key before ``colon`` if in ``members``, else "". Keys spanning chunks contain a brace, so never match."""
        try:
            start, end = quotes[: quotes.searchsorted(colon)][-2:]
            name = json.loads(text[start : end + 1].decode())
        except ValueError:
            return ""
        return name if name in members else ""

    commas = (match.start(1) for match in _OBJECT_SEPARATOR_PATTERN.finditer(text))
    split_point = next(
        (comma for comma in commas if outside_string[comma] and depth[comma] == 2),
        len(text),
    )
    yield False, text[:split_point], [
        parse_member_name(colon) for colon in colons[colons < split_point]
    ]
    if split_point < len(text):
        yield True, text[split_point + 1 :], [
            parse_member_name(colon) for colon in colons[colons > split_point]
        ]
