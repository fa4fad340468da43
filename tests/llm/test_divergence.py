from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from onefold.llm import divergence, frequent_terms, queries
from onefold.llm.divergence import audit_sources
from onefold.sources.tables import create_small_df
from tests.llm.corpus import COLLIDING_COLUMNS, EDGE_CASE_DOCS, generate_text
from tests.support import assert_same_records, read_parquet_records


def create_corpus_df(spark, rows):
    records = (dict(zip(("lang", "source", "text"), row)) for row in rows)
    df = create_small_df(
        spark, records, "lang string, source string, text string"
    ).coalesce(3)
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in [*COLLIDING_COLUMNS, "term", "rank", "value"]
        ),
    )


def reference_divergence(rows, min_documents=30, top_terms=50):
    doc_freqs = defaultdict(Counter)
    term_counts = defaultdict(lambda: defaultdict(Counter))
    for lang, source, text in rows:
        terms = re.findall(
            rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        doc_freqs[lang or ""].update(set(terms))
        term_counts[lang or ""][source or ""].update(terms)

    def compute_smoothed_shares(counts, vocabulary):
        total = sum(counts[term] + 5 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocabulary}

    for lang, counts_by_source in term_counts.items():
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        overall_shares = compute_smoothed_shares(
            sum(counts_by_source.values(), Counter()), vocabulary
        )
        shares_by_source = {
            source: compute_smoothed_shares(counts, vocabulary)
            for source, counts in counts_by_source.items()
        }
        for source, p in shares_by_source.items():
            distances = {
                name.encode(): sum(abs(p[t] - q[t]) for t in vocabulary)
                for name, q in shares_by_source.items()
                if name != source
            }
            terms = {
                t: p[t] - overall_shares[t]
                for t in vocabulary
                if counts_by_source[source][t] and p[t] > overall_shares[t]
            }
            for part, values, limit in (
                ("pair", distances, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted((-value, item) for item, value in values.items())[
                    :limit
                ]
                for rank, (value, item) in enumerate(ranked, 1):
                    yield dict(
                        lang=lang,
                        source=source,
                        part=part,
                        item=item.decode(),
                        value=-value,
                        rank=rank,
                    )


def test_matches_hand_computed_values(spark):
    rows = [
        ("en", "a", "Cat cat, CAT dog"),
        ("en", "b", "cat dog dog dog dog dog bird"),
        ("en", "c", None),
    ]
    # In parts per billion, the share of "cat" is 571,428,572 in a, 375,000,001 in b, 500,000,001 in c and 450,000,001 overall.
    assert sorted(
        audit_sources(create_corpus_df(spark, rows), min_documents=2)
        .drop("lang")
        .collect()
    ) == [
        ("a", "pair", "b", 392_857_143, 1),
        ("a", "pair", "c", 142_857_143, 2),
        ("a", "term", "cat", 121_428_571, 1),
        ("b", "pair", "a", 392_857_143, 1),
        ("b", "pair", "c", 250_000_000, 2),
        ("b", "term", "dog", 75_000_000, 1),
        ("c", "pair", "a", 142_857_143, 2),
        ("c", "pair", "b", 250_000_000, 1),
    ]


def test_edge_cases_with_small_tiles_and_broadcast_disabled(
    spark, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(frequent_terms, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(frequent_terms, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(divergence, "TILE_SOURCES", 3)
    monkeypatch.setattr(divergence, "TILE_TERMS", 40)
    rows = [
        ("en", f"s{seed % 10 * (seed % 3)}", generate_text(seed, 30, "a é ko"))
        for seed in range(90)
    ]
    rows += [
        (("en", None, "")[i % 3], (None, "", "ü")[i % 2], text)
        for i, (_, text) in enumerate(EDGE_CASE_DOCS)
    ]
    # Cover terms ending exactly at a prefix level, a level splitting a multibyte character, and a prefix shared only by rare terms.
    rows += [
        ("xx", source, f"abcd abcdefgh abc漢字 {'w' * 17} shared{source}")
        for source in "pqqr"
    ]
    rows += [
        ("bare", "p", "once"),
        ("bare", "q", None),
        ("lonely", "p", "word"),
        (None, None, "again"),
    ] * 2
    assert_same_records(
        audit_sources(create_corpus_df(spark, rows), min_documents=3, top_terms=4),
        reference_divergence(rows, 3, 4),
    )


def test_prunes_terms_with_infrequent_prefix(spark):
    # These counts are impossible for real text: the second term meets the threshold, so only prefix pruning excludes it.
    prefix_counts = [
        (4, b"good", 3),
        (8, b"goods", 3),
        (4, b"rare", 2),
        (8, b"rarely", 9),
    ]
    counts_df = spark.createDataFrame(
        prefix_counts, "level long, prefix binary, documents long"
    )
    frequent_df, _ = frequent_terms._find_frequent_terms(
        counts_df.selectExpr("*", "'en' AS lang", "7L AS occurrences", "0 AS task"), 3
    )
    assert frequent_df.collect() == [("en", b"goods", 7)]


def test_smoothed_share_avoids_int64_overflow(spark):
    count, total = 3 * 10**14 + 1, 9 * 10**14 + 7
    counts_df = spark.sql(f"SELECT {count} AS count, {total} AS total, 2L AS terms")
    assert counts_df.select(divergence._smoothed_share("count", "total", 5)).first()[
        0
    ] == 1 + 10**9 * (count + 5) // (total + 10)


def test_empty_input_and_invalid_parameters(spark):
    assert audit_sources(create_corpus_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        audit_sources(create_corpus_df(spark, []), smoothing=0)


def test_query_matches_reference_implementation(spark, data_dir):
    rows = [
        (row["lang"], row["source"], row["text"])
        for row in read_parquet_records(data_dir, "documents")
    ]
    report_df = queries.source_divergence(spark, data_dir)
    assert report_df.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert_same_records(report_df, reference_divergence(rows))
