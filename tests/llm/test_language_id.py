from __future__ import annotations

import re
from zlib import crc32

import zstandard
from pyspark.sql.functions import expr

from onefold.llm import queries
from onefold.llm.language_id import identify_language, learn_dictionaries
from tests.llm.corpus import EDGE_CASE_DOCS, documents, collect_results, generate_text
from tests.support import index_by, read_parquet_records

CONSONANT_SYLLABLES = "krz stv psk trn zgr"
DICTIONARIES = {
    "soft": generate_text(1, 3000).encode(),
    "harsh": generate_text(1, 3000, CONSONANT_SYLLABLES).encode(),
}


def predict_languages(spark, docs, dictionaries):
    rows = collect_results(identify_language(documents(spark, docs), dictionaries))
    assert len(rows) == len(docs) and all(0 <= row["lang_margin"] <= 1 for row in rows)
    return {row["doc_id"]: (row["lang_pred"], row["lang_rejected"]) for row in rows}


def test_predicts_language_and_rejection_flag(spark):
    docs = [
        (1, generate_text(2, 50, CONSONANT_SYLLABLES).upper()),
        (2, generate_text(3, 800) + " " + generate_text(4, 9000, CONSONANT_SYLLABLES)),
        (3, "ξένη γλώσσα"),
    ]
    predictions = predict_languages(spark, docs + EDGE_CASE_DOCS, DICTIONARIES)
    assert predictions[1] == predictions[2] == ("harsh", False)
    assert predictions[3] == ("soft", True)
    assert {predictions[doc_id] for doc_id in (9001, 9002, 9003, 9004)} == {
        ("und", True)
    }
    assert {predictions[doc_id] for doc_id in (9008, 9009, 9010)} == {("soft", False)}


def test_handles_single_dictionary_no_dictionaries_and_empty_input(spark):
    docs = [(1, generate_text(2, 50)), (2, "ξένη γλώσσα"), (3, None)]
    single_dictionary = {"soft": DICTIONARIES["soft"]}
    assert predict_languages(spark, docs, single_dictionary) == {
        1: ("soft", False),
        2: ("soft", True),
        3: ("und", True),
    }
    assert predict_languages(spark, docs, {}) == {
        1: ("und", False),
        2: ("und", False),
        3: ("und", True),
    }
    assert predict_languages(spark, [], DICTIONARIES) == {}


def test_learned_dictionaries_are_bounded_and_independent_of_partitioning(spark):
    docs_df = documents(
        spark,
        [(doc_id, generate_text(doc_id, 40)) for doc_id in range(60)]
        + EDGE_CASE_DOCS[:4],
    )
    docs_df = docs_df.withColumn(
        "lang",
        expr("if(doc_id > 9000, 'letterless', get(array('a', 'b'), int(doc_id % 3)))"),
    )
    dictionaries = learn_dictionaries(docs_df, sample_texts=5, excerpt_chars=20)
    assert list(dictionaries) == ["a", "b"] and all(
        80 < len(content) <= 5 * 21 for content in dictionaries.values()
    )
    assert (
        learn_dictionaries(docs_df.repartition(7), sample_texts=5, excerpt_chars=20)
        == dictionaries
    )
    assert learn_dictionaries(docs_df.limit(0)) == {}
    assert all(
        len(content) <= 3 * 21
        for content in learn_dictionaries(
            docs_df, sample_rows=8, excerpt_chars=20
        ).values()
    )


def test_rare_labels_do_not_affect_main_languages(spark):
    docs_df = documents(
        spark,
        [
            (
                i,
                (
                    generate_text(i, 40, CONSONANT_SYLLABLES)
                    if i % 2
                    else generate_text(i, 40)
                ),
            )
            for i in range(1000)
        ],
    )
    docs_df = docs_df.withColumn(
        "lang",
        expr("if(doc_id < 300, 'stray' || doc_id, array('soft', 'harsh')[doc_id % 2])"),
    )
    dictionaries = learn_dictionaries(docs_df.filter("doc_id < 900"))
    assert (
        list(dictionaries) == ["harsh", "soft"]
        and len(learn_dictionaries(docs_df, min_share=0)) == 302
    )
    held_out_df = identify_language(docs_df.filter("doc_id >= 900"), dictionaries)
    assert held_out_df.filter("lang_pred = lang AND NOT lang_rejected").count() == 100


def test_labels_and_margins_match_reference(spark):
    def compressed_size(text, content):
        data = b" ".join(re.findall(rb"[a-z\x80-\xff]+", text.lower().encode()))
        frame_options = {
            "min_match": 4,
            "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
            "write_content_size": False,
        }
        params = zstandard.ZstdCompressionParameters.from_level(
            5, source_size=4096, dict_size=len(content), **frame_options
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )
        return sum(
            len(compressor.compress(data[offset : offset + 4096] + bytes(64)))
            for offset in range(0, len(data), 4096)
        )

    docs = [
        (
            i,
            f"{generate_text(i, 3**i)}, 7 É! {generate_text(i, 90, CONSONANT_SYLLABLES)}",
        )
        for i in range(2, 9)
    ]
    for row in collect_results(identify_language(documents(spark, docs), DICTIONARIES)):
        sizes = (
            (compressed_size(row["text"], content), name)
            for name, content in DICTIONARIES.items()
        )
        (best_size, lang), (second_best_size, _) = sorted(sizes)
        assert (row["lang_pred"], row["lang_margin"]) == (
            lang,
            1 - best_size / second_best_size,
        )


def test_held_out_accuracy(spark, data_dir):
    predictions = index_by("doc_id", queries.document_languages(spark, data_dir))
    held_out = [
        row
        for row in read_parquet_records(data_dir, "documents")
        if crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    }
    assert sum(
        predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out
    ) >= 0.98 * len(held_out)
    assert sum(row["rejected"] for row in predictions.values()) <= 0.02 * len(
        predictions
    )
