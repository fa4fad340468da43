"""Audit how term distributions differ between the sources of a corpus.

Each language's vocabulary comes from ``frequent_terms``. Shares are integer parts per billion, so
results are exact and independent of partitioning. Distances between sources are summed over tiles
that each cover a subset of sources and terms, with missing terms filled in per tile. Term tables
stay sparse, with no rows for terms a source lacks, and no task holds a source's full vocabulary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, greatest, least, lit, row_number

from onefold.llm.frequent_terms import count_frequent_terms
from onefold.llm.rows import conclude, text_or_empty
from onefold.operators.frames import alias_columns, union_all
from onefold.operators.joins import lookup_join
from onefold.sources.scratch import stage, stage_result

BILLION = 10**9
# A tile compares two blocks of about TILE_SOURCES sources on about TILE_TERMS terms.
TILE_SOURCES = 64
TILE_TERMS = 4096

_GROUP_KEYS = ["lang", "source"]


def audit_sources(
    docs: DataFrame,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Report each source's divergence within its language as ``(lang, source, part, item, value, rank)``.

    A language's vocabulary is the V terms that occur in at least ``min_documents`` of its rows; see
    ``count_frequent_terms``. For a source or whole language with N occurrences of these terms, each term's
    share is ``1 + floor(BILLION * (count + smoothing) / (N + smoothing * V))``. ``part`` is one of:

    - ``pair``: every other source in the language, with the L1 distance between their shares as the value;
    - ``term``: the source's ``top_terms`` whose share most exceeds the language's, with the excess as the value.

    Ranks start at 1 per source and part, ordered by descending value with ties broken by the item's bytes.
    A null text, language or source is treated as an empty string, and texts are never truncated.
    Duplicate rows count as separate documents. Sources with no terms are still compared, and all distances
    are 0 if the vocabulary is empty. Other columns are ignored, and empty input gives empty output.
    """
    if min(min_documents, smoothing) < 1 or top_terms < 0:
        raise ValueError(
            "The threshold and the smoothing must be positive, and top_terms must not be negative."
        )
    columns = {"lang": lang_col, "source": source_col, "text": text_col}
    texts = docs.select(
        *alias_columns(
            {name: text_or_empty(column) for name, column in columns.items()}
        )
    )

    def build_report() -> DataFrame:
        counts = stage_result(
            docs.sparkSession,
            "term-counts",
            lambda: count_frequent_terms(texts, min_documents),
        )
        source_totals = stage(_group_totals(texts, counts), "source-totals")
        shares = lookup_join(
            counts, source_totals, _GROUP_KEYS, "inner", by="term"
        ).withColumn("p", _smoothed_share("count", "total", smoothing))
        excess_share = col("p") - _smoothed_share("lang_count", "lang_total", smoothing)
        overrepresented_terms = shares.select(
            *_GROUP_KEYS, col("term").alias("item"), excess_share.alias("value")
        ).filter("value > 0")
        distances = _compute_source_distances(
            shares,
            source_totals.withColumn("p", _smoothed_share("0", "total", smoothing)),
        )
        return _rank_items(distances, "pair").union(
            _rank_items(overrepresented_terms, "term").filter(col("rank") <= top_terms)
        )

    return conclude(docs.sparkSession, "source-divergence", build_report)


def _group_totals(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each source's ``total`` term count, with its language's ``lang_total``, ``terms`` and ``sources``."""
    source_counts = union_all(
        [
            counts.select(*_GROUP_KEYS, "count"),
            texts.selectExpr(*_GROUP_KEYS, "0L AS count"),
        ]
    )
    source_totals = stage(
        source_counts.groupBy(*_GROUP_KEYS).agg(F.sum("count").alias("total")),
        "sources",
    )
    lang_totals = union_all(
        [source_totals, counts.select("lang", "term").distinct()]
    ).groupBy("lang")
    lang_totals = lang_totals.agg(
        F.sum("total").alias("lang_total"),
        F.count("term").alias("terms"),
        F.count("source").alias("sources"),
    )
    return lookup_join(
        source_totals, stage(lang_totals, "languages"), ["lang"], "inner", by="source"
    )


def _smoothed_share(count: str, total: str, smoothing: int) -> Column:
    """Compute the smoothed share in parts per billion from SQL expressions, using decimals to avoid 64-bit overflow."""
    numerator = f"CAST({count} + {smoothing} AS decimal(20, 0)) * {BILLION}"
    return expr(f"1 + ({numerator}) DIV greatest({total} + {smoothing} * terms, 1)")


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(desc("value"), "item")
    )
    return items.select(
        *_GROUP_KEYS, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def _compute_source_distances(
    shares: DataFrame, default_shares: DataFrame
) -> DataFrame:
    """Return L1 distances between sources as ``(lang, source, item, value)``, in both directions.

    ``default_shares`` holds each source's smoothed share for a term it does not contain.
    """
    num_slices_expr = f"greatest(ceil(terms / {TILE_TERMS}), 1)"
    num_blocks_expr = f"ceil(sources / {TILE_SOURCES})"
    common_cols = [*_GROUP_KEYS, "p", "terms", "sources"]
    cells = union_all(
        [
            shares.selectExpr(
                *common_cols,
                "term",
                f"pmod(xxhash64(term), {num_slices_expr}) AS slice",
            ),
            default_shares.selectExpr(
                *common_cols, f"explode(sequence(0L, {num_slices_expr} - 1)) AS slice"
            ),
        ]
    )
    cells = cells.withColumn(
        "block", expr(f"pmod(xxhash64(source), {num_blocks_expr})")
    )
    cells = cells.withColumn(
        "facing", expr(f"explode(sequence(0L, {num_blocks_expr} - 1))")
    )
    cells = cells.withColumns(
        {"upper": least("block", "facing"), "lower": greatest("block", "facing")}
    )
    tiles = cells.drop("sources", "facing").groupBy("lang", "slice", "upper", "lower")
    partial_distances = tiles.applyInArrow(
        _tile_distances, "lang string, a string, b string, value bigint"
    )
    distances = partial_distances.groupBy("lang", "a", "b").agg(
        F.sum("value").alias("value")
    )
    return distances.selectExpr(
        "lang", "stack(2, a, b, b, a) AS (source, item)", "value"
    )


def _tile_distances(tile: pa.Table) -> pa.Table:
    """Compute partial L1 distances for one slice of terms, between two blocks of sources or within one block.

    The first slice counts every term in the language as missing from both sources. Each slice then
    subtracts that contribution for the terms present in its tile.
    """
    default_shares = tile.filter(tile["term"].is_null()).sort_by(
        [("block", "ascending"), ("source", "ascending")]
    )
    term_shares = tile.filter(tile["term"].is_valid())
    sources = default_shares["source"].combine_chunks()
    terms = term_shares["term"].combine_chunks().dictionary_encode()
    share_matrix = np.repeat(
        default_shares["p"].to_numpy()[:, None], len(terms.dictionary) + 1, axis=1
    )
    share_matrix[
        pc.index_in(term_shares["source"], sources).to_numpy(), terms.indices.to_numpy()
    ] = term_shares["p"].to_numpy()
    first_row = tile.slice(0, 1).to_pylist()[0]
    weights = np.ones(share_matrix.shape[1], np.int64)
    weights[-1] = first_row["terms"] * (first_row["slice"] == 0) - len(terms.dictionary)

    block_ids = default_shares["block"].to_numpy()
    pair_mask = np.triu(
        (block_ids == first_row["upper"])[:, None] & (block_ids == first_row["lower"]),
        1,
    )
    distances = np.concatenate(
        [
            np.abs(share_matrix[row_mask] - source_shares) @ weights
            for source_shares, row_mask in zip(share_matrix, pair_mask)
        ]
    )
    a, b = np.nonzero(pair_mask)
    return pa.table(
        {
            "lang": default_shares["lang"].take(a),
            "a": sources.take(a),
            "b": sources.take(b),
            "value": distances,
        }
    )
