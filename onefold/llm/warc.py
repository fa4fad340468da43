"""Archive web pages as WARC files with deduplicated payloads, and read them back."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    create_map,
    desc,
    lit,
    lpad,
    octet_length,
    regexp_replace,
    sha1,
    sha2,
    spark_partition_id,
    substring,
    translate,
    try_element_at,
    when,
)

from onefold.llm.rows import LOW_FOOTPRINT_CONF, text_or_empty
from onefold.llm.warc_source import SPLIT_BYTES, register
from onefold.operators.frames import union_all
from onefold.operators.joins import lookup_join
from onefold.session import settings
from onefold.sources.scratch import scratch_scope, stage

# WARC header field that stores the page id.
PAGE_ID = "page-id"


def read_warc(
    spark: SparkSession,
    location: str,
    where: Column | str = "true",
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the records of a WARC file or a directory of WARC files. See ``WarcSource`` for the schema.

    Predicates on header columns in ``where`` are pushed down, so payloads of filtered-out records
    are not decoded. Files larger than ``split_bytes`` are split across multiple tasks.
    """
    register(spark)
    parallelism = spark.sparkContext.defaultParallelism
    records = spark.read.load(
        location,
        format="warc",
        partitions=parallelism,
        split_bytes=split_bytes,
        pushdown=True,
    )
    # The nondeterministic filter blocks pushdown of later filters, so every query on the result pushes the same ones.
    return records.filter(where).filter(spark_partition_id() >= 0)


def write_warc(records: DataFrame, output_dir: str, compression: str = "gzip") -> None:
    """Append the records to a directory of WARC files. See ``WarcSource`` for the schema."""
    register(records.sparkSession)
    records.write.save(
        output_dir, format="warc", mode="append", compression=compression
    )


def archive_pages(
    pages: DataFrame, output_dir: str, min_revisit_bytes: int = 0
) -> None:
    """Write one WARC record per row of ``pages (page_id, url, html)``, deduplicating payloads.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Among pages with the same
    payload, the one with the largest id is written as a response and the rest as revisits of it.
    Null ids rank lowest, ties go to the largest URL, and only one of any duplicate rows becomes the
    response. Payloads smaller than ``min_revisit_bytes`` are always stored in full. A null id or URL
    is omitted from the header, and other columns are ignored. Empty input creates an empty directory.
    """
    pages = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    is_large = (
        octet_length("payload") >= min_revisit_bytes if min_revisit_bytes else lit(True)
    )
    large_pages = pages.filter(is_large).withColumn("content", sha2("payload", 256))
    record_id = _record_id(sha2(concat_ws("/", "content", "page_id", "url"), 256))

    with settings(pages.sparkSession, LOW_FOOTPRINT_CONF), scratch_scope(
        pages.sparkSession
    ):
        digests = stage(
            large_pages.withColumn("sha1", sha1("payload")).drop("payload"),
            "page-digests",
        )
        canonical_pages = stage(_select_largest_per_digest(digests), "stored-pages")
        originals = canonical_pages.select("content", record_id.alias("refers_to"))
        revisits = lookup_join(
            digests.exceptAll(canonical_pages),
            originals,
            ["content"],
            "inner",
            by="page_id",
            keys_like=digests,
        )
        records = union_all(
            [
                _select_largest_per_digest(large_pages).withColumn(
                    "record_id", record_id
                ),
                revisits.withColumns(
                    {
                        "record_type": lit("revisit"),
                        "payload_digest": _format_sha1_base32("sha1"),
                    }
                ),
                pages.filter(~is_large),
            ]
        )
        metadata_cols = {
            "headers": create_map(lit(PAGE_ID), col("page_id").cast("string")),
            "payload_type": lit("text/html; charset=utf-8"),
        }
        write_warc(
            records.withColumns(metadata_cols).drop("page_id", "content"), output_dir
        )


def restore_pages(
    spark: SparkSession, location: str, with_payloads: bool = True
) -> DataFrame:
    """Read archived pages, returning one row per response or revisit record.

    The columns are ``(page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload, intact)``.

    A revisit takes the payload of the response it references, and ``refers_to`` is that response's
    page id. Both are null if the response is missing from the archives. If several responses share a
    record id, an arbitrary one is used. If ``with_payloads`` is false, only each payload's digest and
    size are returned, and each payload is decoded once.

    ``payload_digest`` is computed from the payload as read. ``intact`` indicates whether it matches the
    digest in the record header, and is null if the header has no SHA-1 or the payload is missing.
    """

    def read_records(record_type: str) -> DataFrame:
        records = read_warc(spark, location, where=col("record_type") == record_type)
        records = records.withColumnRenamed("payload_digest", "stated_digest")
        return records.withColumn(
            "page_id", try_element_at("headers", lit(PAGE_ID)).try_cast("bigint")
        )

    header_cols = ["page_id", "url", "record_type", "stated_digest"]
    payload_cols = [
        "payload_digest",
        "payload_bytes",
        *(["payload"] if with_payloads else []),
    ]
    payload_stats = {
        "payload_digest": _format_sha1_base32("sha1"),
        "payload_bytes": octet_length("payload").cast("bigint"),
    }
    responses = (
        read_records("response")
        .withColumn("sha1", sha1("payload"))
        .withColumns(payload_stats)
    )
    if not with_payloads:
        responses = stage(
            responses.select("record_id", *header_cols, *payload_cols), "responses"
        )
    originals = responses.selectExpr(
        "record_id", "page_id AS refers_to", *payload_cols
    ).dropDuplicates(["record_id"])
    revisits = stage(
        read_records("revisit").selectExpr(
            *header_cols, "refers_to AS record_id", "record_id AS visit"
        ),
        "revisits",
    )
    resolved_revisits = lookup_join(
        revisits, originals, ["record_id"], by="visit"
    ).select(*header_cols, "refers_to", *payload_cols)
    pages = union_all(
        [resolved_revisits, responses.select(*header_cols, *payload_cols)]
    )
    digest_matches = when(
        pages.stated_digest.startswith("sha1:"),
        pages.stated_digest == pages.payload_digest,
    )
    return pages.withColumn("intact", digest_matches).drop("stated_digest")


def _select_largest_per_digest(pages: DataFrame) -> DataFrame:
    """Keep the page with the largest ``(page_id, url)`` for each content digest.

    Spark applies the rank limit within each task before the shuffle, so the copies of a heavily
    duplicated payload do not all end up in one task.
    """
    row_number = F.row_number().over(
        Window.partitionBy("content").orderBy(desc("page_id"), desc("url"))
    )
    return pages.withColumn("place", row_number).filter("place = 1").drop("place")


def _record_id(hex_digest: Column) -> Column:
    """Format a hex digest as a version 8 UUID URN."""
    return regexp_replace(
        hex_digest,
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )


def _format_sha1_base32(sha1_col: str) -> Column:
    """Convert a hex SHA-1 to the base32 form used in WARC headers. Ten hex digits map to eight base32 digits."""
    chunks = (
        lpad(conv(substring(sha1_col, pos, 10), 16, 32), 8, "0")
        for pos in range(1, 40, 10)
    )
    conv_alphabet = (string.digits + string.ascii_uppercase)[:32]
    return concat(
        lit("sha1:"),
        translate(concat(*chunks), conv_alphabet, string.ascii_uppercase + "234567"),
    )
