"""Predefined queries taking ``(spark, data_dir)``. Each runs one operator on a full table and reports on every row.

The directory contains ``documents.parquet`` (doc_id, text, lang, source), ``benchmark.parquet`` (item_id, text)
and ``pages.parquet`` (page_id, url, html). Texts and token lists are returned as digests.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
    xxhash64,
)

from onefold.llm import bpe
from onefold.llm.decontamination import decontaminate
from onefold.llm.divergence import audit_sources
from onefold.llm.language_id import identify_language, learn_dictionaries
from onefold.llm.lm_scoring import score_texts, train_language_model
from onefold.llm.near_dedup import find_near_duplicates
from onefold.llm.quality import score_quality
from onefold.llm.rows import text_or_empty
from onefold.llm.sharding import assign_shards
from onefold.llm.substring_dedup import remove_repeated_windows
from onefold.llm.suffix_dedup import remove_repeated_bytes
from onefold.llm.url_filters import filter_urls
from onefold.llm.warc import archive_pages, restore_pages
from onefold.sources.scratch import new_scratch_folder
from onefold.sources.tables import create_small_df

SHARDS = 40
# Storage overhead per document, in addition to its text.
RECORD_OVERHEAD_BYTES = 16
TOKENIZER_FILE = "byte_bpe_50k.json"
# The crawl policy, as (host, path, verdict) tuples.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for a query that has one. The SQL assumes unique ids."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def load_default_tokenizer(tokenizer_dir: str | None = None) -> bpe.ByteBpe:
    """Load the byte-level BPE tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.ByteBpe(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's words in ten-word benchmark windows: exact matches, matched items and near matches."""
    contamination = decontaminate(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "benchmark"),
        window=10,
        slop=1,
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(
            array_join(sort_array(col("items").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and margin, with one of four folds held out from training."""
    docs = read(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out(folds=4)
    )
    predictions = identify_language(
        docs, learn_dictionaries(docs.filter("NOT held_out"))
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "lang_pred",
        "lang_margin AS score",
        "lang_rejected AS rejected",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards whose row counts differ by at most one. Identical texts are adjacent."""
    text = text_or_empty("text")
    doc_metadata = read(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
        xxhash64(text).alias("content"),
    )
    return assign_shards(doc_metadata, SHARDS, "content").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability, with one of seven folds held out from training."""
    docs = read(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out(folds=7)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    scored = score_texts(docs, model).withColumn(
        "train_tokens", lit(model.train_tokens).cast("bigint")
    )
    metric_cols = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    ]
    return scored.select("doc_id", "held_out", *metric_cols)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class of exact and near duplicates, identified by its minimum id."""
    return find_near_duplicates(read(spark, data_dir, "documents")).selectExpr(
        "doc_id", "class_id", "class_size", "is_first AS kept"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents to keep: those that are not too short or repetitive and have quality of at least 0.5."""
    scored = score_quality(read(spark, data_dir, "documents"))
    scored = scored.withColumn(
        "base_failed", expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.selectExpr(
        "doc_id",
        *metric_cols,
        "base_failed",
        "NOT base_failed AND quality >= 0.5 AS kept",
        "quality",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with payload deduplication, then return the record read back for each page."""
    archive_dir = new_scratch_folder(spark, "archives")
    archive_pages(read(spark, data_dir, "pages"), archive_dir)
    digest_expr = "substring_index(payload_digest, ':', -1) AS payload_digest"
    restored = restore_pages(spark, archive_dir, with_payloads=False)
    return restored.selectExpr(
        "page_id", "payload_bytes", digest_expr, "record_type", "refers_to", "intact"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing the 20-word windows that also occur earlier."""
    deduplicated = remove_repeated_windows(
        read(spark, data_dir, "documents"), window=20
    )
    normalized_text = trim(regexp_replace("kept_text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, and digests of its token ids and decoded text."""
    decoded = bpe.round_trip(
        read(spark, data_dir, "documents"), load_default_tokenizer()
    )
    return decoded.select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(decoded.token_ids.cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing the 400-byte substrings that occur more than once.

    A repeated passage of over 50 words can be shorter than 400 bytes, so those words are counted separately.
    """
    deduplicated = remove_repeated_bytes(
        read(spark, data_dir, "documents"),
        min_bytes=400,
        min_words=51,
        cut_passages=False,
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "n_passage_words",
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's term divergence from every other in its language, and its 50 most overrepresented terms."""
    return audit_sources(
        read(spark, data_dir, "documents"), min_documents=30, smoothing=5, top_terms=50
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed by the crawl policy, falling back to templates learned from its verdicts."""
    rules = (dict(zip(("host", "path", "verdict"), rule)) for rule in URL_RULES)
    rules = create_small_df(spark, rules, "host string, path string, verdict string")
    return filter_urls(
        read(spark, data_dir, "pages").select("page_id", "url"), rules
    ).drop("url")


def _is_held_out(folds: int) -> Column:
    """Return whether a document is in the held-out fold. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(2)
