"""Ingestion of delivered JSON files. Each file holds one object with an array of rows per entity."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    coalesce,
    col,
    encode,
    expr,
    json_array_length,
    lit,
    map_from_entries,
    posexplode_outer,
    regexp_replace,
    sha2,
    struct,
    substring,
    try_validate_utf8,
    when,
)

from onefold.functions.json_values import (
    parse_array,
    parse_document,
    parse_object,
    cast_marked_value,
)
from onefold.functions.logic import any_of
from onefold.model import (
    BATCH_FILES,
    CUSTOMERS,
    ENTITIES,
    INVOICES,
    LINES,
    PRODUCTS,
    TEXT,
    Entity,
)
from onefold.operators.frames import (
    alias_columns,
    repartition_by_size,
    repartition_small_input,
)
from onefold.operators.joins import lookup_join
from onefold.operators.numbering import add_row_number
from onefold.sources.json_parts import (
    CHUNK_KEY,
    CHUNK_BYTES,
    read_chunks,
    build_standalone_documents,
)
from onefold.sources.scratch import stage

# Maps each source column to its JSON key. The top-level arrays are keyed by entity label.
JSON_KEYS = {
    CUSTOMERS: {
        "customer_id": "idClienteOrigen",
        "doc_no": "documento",
        "first_name": "nombre",
        "last_name": "apellido",
        "email": "correo",
        "phone": "telefono",
        "address": "direccion",
        "city": "ciudad",
        "birth_text": "fechaNacimiento",
        "registered_text": "fechaRegistro",
        "status_text": "estado",
    },
    PRODUCTS: {
        "product_id": "idProductoOrigen",
        "product_code": "codigo",
        "product_name": "nombre",
        "category": "categoria",
        "price": "precio",
        "status_text": "estado",
    },
    INVOICES: {
        "invoice_id": "idFacturaOrigen",
        "invoice_no": "numeroFactura",
        "customer_id": "idClienteOrigen",
        "issued_text": "fechaEmision",
        "status_text": "estado",
        "subtotal": "subtotal",
        "tax": "iva",
        "total": "total",
    },
    LINES: {
        "line_id": "idDetalleOrigen",
        "invoice_id": "idFacturaOrigen",
        "product_id": "idProductoOrigen",
        "quantity": "cantidad",
        "unit_price": "precioUnitario",
        "discount": "descuento",
        "line_total": "totalLinea",
    },
}
# Maximum length of the excerpt kept in the load log to identify a rejected file.
MAX_EXCERPT_CHARS = 2000
# Maximum number of file hashes per output Arrow batch.
HASHED_FILES = 1000


def read_json_files(
    spark: SparkSession, path: str, is_full: bool, after_batch_id: int = 0
) -> DataFrame:
    """Read UTF-8 files as ``batch_files`` rows, assigning batch ids after ``after_batch_id`` in file name order.

    A file that is not valid UTF-8 gets a null payload and so counts as malformed. Each file is loaded
    as a single value; use ``read_chunked_documents`` for large files.
    """
    payload = regexp_replace(
        try_validate_utf8(col("content").cast("string")), r"\A\uFEFF", ""
    )
    files = spark.read.load(path, format="binaryFile").select(
        col("path").alias("file_name"),
        expr("convert_timezone('UTC', modificationTime)").alias("received_at"),
        lit(is_full).alias("is_full"),
        payload.alias("payload"),
    )
    return add_row_number(files, ["file_name"], "batch_id", after_batch_id).select(
        *BATCH_FILES.columns
    )


def payload_hash() -> Column:
    """Return the SHA-256 of the payload, encoded as UTF-16LE to match the hashes in existing load logs."""
    return sha2(encode("payload", "UTF-16LE"), 256).alias("payload_hash")


def fingerprint_files(files: DataFrame) -> DataFrame:
    """Return each file's hash, the first batch id with that hash, and whether the file is a duplicate delivery."""
    hashed = stage(
        files.select("batch_id", "file_name", payload_hash()), "fingerprints"
    )
    first_batches = hashed.groupBy("payload_hash").agg(
        F.min("batch_id").alias("first_batch_id")
    )
    return lookup_join(
        hashed, first_batches, ["payload_hash"], by="batch_id"
    ).selectExpr(
        *hashed.columns,
        "first_batch_id",
        "coalesce(first_batch_id != batch_id, false) AS is_resend",
    )


def documents(files: DataFrame, entities: tuple[Entity, ...] = ENTITIES) -> DataFrame:
    """Parse each payload into a ``document`` struct with one array per entity, or null if it is malformed."""
    return repartition_small_input(files, "batch_id").select(
        "batch_id",
        "file_name",
        "is_full",
        payload_hash(),
        substring("payload", 1, MAX_EXCERPT_CHARS).alias("payload_excerpt"),
        parse_document(col("payload"), [entity.label for entity in entities]).alias(
            "document"
        ),
        struct(*(lit(0).alias(entity.label) for entity in entities)).alias("preceding"),
    )


def read_chunked_documents(
    spark: SparkSession,
    path: str,
    is_full: bool,
    after_batch_id: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Read UTF-8 files of any size. Return a row per file, numbered by name, and a ``documents`` row per part.

    ``preceding`` holds the part's element offset in each array. A file with an unparsable part is flagged
    ``malformed`` and yields no parts. Files are never loaded whole; only hashing needs a sequential pass.
    """
    chunks = read_chunks(spark, path, chunk_bytes)
    labels = [entity.label for entity in ENTITIES]
    sorted_chunks = (
        chunks.repartition("file_name")
        .sortWithinPartitions(*CHUNK_KEY)
        .select("file_name", "text")
    )
    files = sorted_chunks.mapInArrow(
        _make_file_hasher(),
        "file_name string, payload_hash string, payload_excerpt string",
    )
    files = add_row_number(
        stage(files, "file-hashes"), ["file_name"], "batch_id", after_batch_id
    )

    parts = build_standalone_documents(chunks, labels).withColumn(
        "parsed", parse_document(col("payload"), labels)
    )
    arrays = {
        label: when(~array_contains("overridden", label), parts.parsed[label])
        for label in labels
    }
    lengths = {
        label: coalesce(json_array_length(array), lit(0))
        for label, array in arrays.items()
    }
    part_columns = {
        "broken": parts.parsed.isNull(),
        "document": struct(*alias_columns(arrays)),
        **lengths,
    }
    parts = stage(
        parts.select("file_name", "part_no", *alias_columns(part_columns)), "documents"
    )

    malformed_flags = parts.groupBy("file_name").agg(F.max("broken").alias("malformed"))
    files = stage(
        files.join(malformed_flags, "file_name").withColumn("is_full", lit(is_full)),
        "files",
    )
    running_window = Window.partitionBy("file_name").orderBy("part_no")
    preceding = struct(
        *(
            (F.sum(label).over(running_window) - col(label)).alias(label)
            for label in labels
        )
    )
    offsets = parts.select("file_name", "part_no", preceding.alias("preceding"))
    offsets = offsets.join(
        files.filter("NOT malformed").select("file_name", "batch_id", "is_full"),
        "file_name",
    )
    return files, stage(
        parts.join(stage(offsets, "part-places"), ["file_name", "part_no"]),
        "placed-documents",
    )


def _make_file_hasher() -> Callable:
    """Build a streaming ``payload_hash`` for ``mapInArrow``, as a closure so executors need not import this module."""

    def iter_file_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, str | None, str | None]]:
        chunks = (
            chunk for batch in batches for chunk in zip(*batch.to_pydict().values())
        )
        for file_name, file_chunks in groupby(chunks, key=itemgetter(0)):
            digest, excerpt = sha256(), ""
            try:
                for text in (data.decode() for _, data in file_chunks):
                    digest.update(text.encode("utf-16-le"))
                    excerpt += text[: MAX_EXCERPT_CHARS - len(excerpt)]
                yield file_name, digest.hexdigest(), excerpt
            except UnicodeDecodeError:
                yield file_name, None, None

    def hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_hashes = iter_file_hashes(batches)
        while rows := list(islice(file_hashes, HASHED_FILES)):
            columns = [pa.array(values, pa.string()) for values in zip(*rows)]
            yield pa.record_batch(
                columns, ["file_name", "payload_hash", "payload_excerpt"]
            )

    return hash_files


def explode_elements(entity: Entity, parsed_files: DataFrame) -> DataFrame:
    """Explode the entity's array in the output of ``documents`` into one typed row per element.

    A value that cannot be cast to its column's numeric type becomes null and sets ``unreadable``.
    The ``misread`` map then holds the raw text, keyed by column name.
    """
    exploded = posexplode_outer(parse_array(col(f"document.{entity.label}"))).alias(
        "place", "element"
    )
    elements = parsed_files.select("batch_id", "is_full", "preceding", exploded)
    # With a non-outer explode, Spark would infer a filter that parses each file two more times.
    elements = elements.filter("place IS NOT NULL").withColumn(
        "element_no", elements.place + elements.preceding[entity.label]
    )
    # A single full-load file can hold the entire source, so repartition its elements before casting them.
    elements = repartition_by_size(
        elements, ["batch_id", "element_no"], like=parsed_files
    )
    parsed = elements.withColumn(
        "value", parse_object(col("element"), JSON_KEYS[entity].values())
    )
    return parsed.select("batch_id", "is_full", "element_no", *_typed_columns(entity))


def _typed_columns(entity: Entity) -> list[Column]:
    column_types = entity.source.types
    raw = {column: col(f"value.{key}") for column, key in JSON_KEYS[entity].items()}
    typed = {
        column: cast_marked_value(value, column_types[column])
        for column, value in raw.items()
    }
    numeric_columns = [column for column in raw if column_types[column] != TEXT]
    cast_failed = {
        column: raw[column].isNotNull() & typed[column].isNull()
        for column in numeric_columns
    }
    unreadable = any_of(cast_failed.values())
    entries = (
        when(cast_failed[name], struct(lit(name), cast_marked_value(raw[name], TEXT)))
        for name in numeric_columns
    )
    misread = when(unreadable, map_from_entries(array_compact(F.array(*entries))))
    if entity is LINES:
        typed["discount"] = when(raw["discount"].isNull(), 0).otherwise(
            typed["discount"]
        )
    return alias_columns(typed | {"unreadable": unreadable, "misread": misread})
