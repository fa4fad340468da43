"""Five-stage pipeline from raw documents to training tokens, built on the ``onefold.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``documents.parquet`` and
``benchmark.parquet``. All stages but the last preserve the input columns, regardless of their names.
In every stage, null text is treated as empty, null ids sort last, and empty input yields empty output.

Executors are reused across stages, so memory usage is kept low: stages whose output still passes through
Python at write time set a small Arrow batch size, unless the session already configures one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit, struct, when

from onefold.llm import bpe
from onefold.llm.decontamination import decontaminate
from onefold.llm.language_id import identify_language, learn_dictionaries
from onefold.llm.near_dedup import drop_near_duplicates
from onefold.llm.queries import load_default_tokenizer, read
from onefold.llm.rows import SMALL_BATCH_CONF
from onefold.llm.suffix_dedup import remove_repeated_bytes
from onefold.sources.scratch import stage_result


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or have no clear best match among the labelled languages.

    Unlabelled rows are classified like any other, and duplicate rows are kept or dropped together.
    """
    _set_small_batch_defaults(spark)
    return _unwrap_row(
        identify_language(_wrap_row(docs), learn_dictionaries(docs)).filter(
            "NOT lang_rejected"
        )
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 51 words or 250 bytes, and drop documents left blank as a result.

    ``n_chars`` is recomputed when the text changes. Rows with nothing removed are returned unchanged.
    """
    _set_small_batch_defaults(spark)
    deduped = remove_repeated_bytes(_wrap_row(docs), min_bytes=250, min_words=51)
    updates = {"text": deduped.kept_text}
    if "n_chars" in docs.columns:
        updates["row"] = deduped.row.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    updates = {
        name: when(deduped.n_removed > 0, value).otherwise(deduped[name])
        for name, value in updates.items()
    }
    return _unwrap_row(
        deduped.filter(
            (deduped.n_removed == 0) | deduped.kept_text.rlike(r"\S")
        ).withColumns(updates)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return _unwrap_row(
        decontaminate(_wrap_row(docs), read(spark, sf_dir, "benchmark")).filter(
            "NOT contaminated"
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``(doc_id, token_ids, n_tokens, decodes_to_text)``."""
    _set_small_batch_defaults(spark)
    return bpe.round_trip(
        docs.select("doc_id", "text"), load_default_tokenizer()
    ).selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "decoded = coalesce(text, '') AS decodes_to_text",
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage."""
    docs = read(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage_result(spark, name, partial(stage_fn, spark, docs, sf_dir))
    return docs


def _set_small_batch_defaults(spark: SparkSession) -> None:
    for key, value in SMALL_BATCH_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))


def _wrap_row(docs: DataFrame) -> DataFrame:
    """Select id and text, and nest the input row in a struct so operator output cannot overwrite its columns."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unwrap_row(docs: DataFrame) -> DataFrame:
    return docs.select(docs.row.withField("text", docs.text).alias("row")).select(
        "row.*"
    )
