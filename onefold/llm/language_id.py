"""Compression-based language identification.

A text compresses best against a dictionary of its own language. Each language gets a zstandard
raw-content dictionary made of excerpts from labelled texts, and each text is compressed once
per language. Identification takes a single scan and no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    length,
    lit,
    row_number,
    substring,
    xxhash64,
)

from onefold.llm.batches import to_struct_array, batch_udf
from onefold.llm.rows import text_or_empty, add_struct_fields
from onefold.sources.scratch import stage_measured

UNDETERMINED = "und"
# Texts are compressed in chunks of this size. In longer frames, matches within the text would outweigh the dictionary.
FRAME_BYTES = 4096
COMPRESSION_LEVEL = 5
# Even syllable-length matches help distinguish languages.
MIN_MATCH = 4
# Appended to every frame. Without compressible padding, short texts would be stored raw and tie across all languages.
PADDING = bytes(64)

_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)


def learn_dictionaries(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_texts: int = 1000,
    excerpt_chars: int = 256,
    sample_rows: int = 100_000,
    min_share: float = 0.01,
) -> dict[str, bytes]:
    """Build one dictionary per label, most frequent first, from a bounded hash-based sample of the labelled rows.

    The sample has at most ``sample_rows`` rows. Each label gets a proportional quota, rounded down and
    capped at ``sample_texts``, so any number of labels is supported. Labels with less than ``min_share``
    of the largest quota are dropped as noise, since so few texts cannot represent a language. A
    dictionary holds the middle ``excerpt_chars`` characters of each sampled text, with excerpts
    deduplicated. Rows with a null label or no letters are not sampled.
    """
    text = col(text_col)
    lang = col(lang_col).cast("string").alias("lang")
    label_counts = docs.groupBy(lang).count().dropna()
    label_counts, stats = stage_measured(
        label_counts, "labels", all=F.sum("count"), most=F.max("count")
    )

    def build_quota_sql(count: str | int) -> str:
        share = (
            f"CAST({count} AS decimal(19, 0)) * {sample_rows} DIV {stats['all'] or 1}"
        )
        return f"least({share}, {sample_texts}, {count})"

    # Every retained quota is at least one sample row, which bounds the broadcast size.
    quotas = label_counts.withColumn("quota", expr(build_quota_sql("count")))
    quotas = broadcast(
        quotas.filter(
            f"quota >= greatest({min_share} * {build_quota_sql(stats['most'] or 0)}, 1)"
        )
    )
    excerpt_start = greatest((length(text) - excerpt_chars) / 2, lit(0)).cast("int") + 1
    labelled = docs.filter(col(lang_col).isNotNull() & text.rlike(r"\p{L}")).select(
        lang,
        xxhash64(id_col, text).alias("lot"),
        substring(text, excerpt_start, lit(excerpt_chars)).alias("excerpt"),
    )
    # Pre-filter each language to a small multiple of its quota so that large languages do not become hot keys.
    candidates = labelled.join(quotas, "lang").filter("pmod(lot, count) < 4 * quota")
    candidates = candidates.withColumn(
        "place", row_number().over(Window.partitionBy("lang").orderBy("lot", "excerpt"))
    )
    sample = candidates.filter("place <= quota").selectExpr(
        "-count", "lang", "place", "excerpt"
    )
    excerpts: dict[str, dict[bytes, None]] = {}
    for _, label, _, excerpt in sorted(sample.collect()):
        excerpts.setdefault(label, {})[_normalize_text(excerpt)] = None
    return {
        label: b" ".join(distinct_excerpts)
        for label, distinct_excerpts in excerpts.items()
    }


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    text_col: str = "text",
    min_margin: float = 0.02,
) -> DataFrame:
    """Add ``lang_pred``, ``lang_margin`` and ``lang_rejected`` columns, computed from the full text.

    The prediction is the language with the smallest compressed size; ties go to the earlier one. The
    margin, from 0 to 1, is the relative size reduction over the runner-up, and texts with a margin below
    ``min_margin`` are rejected. A single language is compared against a no-dictionary baseline.

    Texts that are null or have no letters are labelled ``und`` with margin 0 and rejected. If there are no
    dictionaries, all other texts are also ``und`` but are not rejected, since there is no evidence against them.
    """
    languages = list(dictionaries)
    dictionaries_bc = docs.sparkSession.sparkContext.broadcast(
        [dictionaries[lang] for lang in languages]
    )

    def classify_text(
        text: str, compressors: list[zstandard.ZstdCompressor]
    ) -> tuple[str, float, bool]:
        if not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        if not languages:
            return UNDETERMINED, 0.0, False
        data = _normalize_text(text)
        frames = [
            data[start : start + FRAME_BYTES] + PADDING
            for start in range(0, len(data), FRAME_BYTES)
        ]
        sizes = [
            sum(len(compressor.compress(frame)) for frame in frames)
            for compressor in compressors
        ]
        best_index = min(range(len(languages)), key=sizes.__getitem__)
        margin = max(1 - sizes.pop(best_index) / min(sizes), 0.0)
        return languages[best_index], margin, margin < min_margin

    def classify_batch(texts: pa.Array) -> pa.Array:
        compressors = [
            _build_compressor(content)
            for content in dictionaries_bc.value + [b""] * (len(languages) == 1)
        ]
        labels, margins, rejected = zip(
            *(classify_text(text, compressors) for text in texts.to_pylist())
        )
        return to_struct_array(
            lang_pred=pa.array(labels),
            lang_margin=pa.array(margins),
            lang_rejected=pa.array(rejected),
        )

    # Mark as nondeterministic, or a filter on the result would be pushed below the projection and run the UDF twice.
    classify_udf = batch_udf(
        classify_batch, "lang_pred string, lang_margin double, lang_rejected boolean"
    ).asNondeterministic()
    return add_struct_fields(docs, classify_udf(text_or_empty(text_col)))


def _normalize_text(text: str) -> bytes:
    """Return lowercase words joined by single spaces. ASCII digits and punctuation carry no language signal."""
    return b" ".join(text.lower().encode().translate(_LETTERS_ONLY).split())


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=FRAME_BYTES,
        dict_size=len(content),
        min_match=MIN_MATCH,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
