from __future__ import annotations

import pyarrow as pa

import corpus_pipeline
from onefold.llm.queries import read
from onefold.llm.rows import SMALL_BATCH_CONF
from onefold.session import settings
from onefold.sources.scratch import stage
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    EDGE_CASE_DOCS,
    replace_every_nth_word,
    generate_text,
    write_tables,
)
from tests.support import collect_records

CONSONANT_SYLLABLES = "krz stv psk trn zgr"
PASSAGE = generate_text(501, 100)
LEAK = generate_text(502, 12)
CLEAN_DOCS = {
    doc_id: (
        generate_text(doc_id, 150, CONSONANT_SYLLABLES)
        if doc_id % 2
        else generate_text(doc_id, 150)
    )
    for doc_id in range(100, 300)
}
SEEDED_DEFECT_DOCS = {
    1: "ξένη γλώσσα " * 3,
    400: CLEAN_DOCS[100],
    402: replace_every_nth_word(CLEAN_DOCS[102], 30),
    404: f"{generate_text(404, 80)}<{PASSAGE}>",
    406: f"[{PASSAGE}]{generate_text(406, 80)}",
    408: PASSAGE,
    410: f"{generate_text(410, 80)} {LEAK}",
}
EXTRA_COLUMNS = [
    *COLLIDING_COLUMNS,
    "lang_rejected",
    "class_id",
    "kept_text",
    "n_removed",
    "contaminated",
    "token_ids",
]


def write_corpus(directory, docs):
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in docs], pa.int64()),
        "text": pa.array([text for _, text in docs], pa.string()),
        "lang": pa.array(
            [("soft", "harsh")[i % 2] if i in CLEAN_DOCS else None for i, _ in docs],
            pa.string(),
        ),
        "source": pa.nulls(len(docs), pa.string()),
        "n_chars": pa.array(
            [text and len(text) or None for _, text in docs], pa.int64()
        ),
    }
    extra_columns = dict.fromkeys(EXTRA_COLUMNS, pa.repeat("mine", len(docs)))
    benchmark = pa.table({"item_id": [1], "text": [LEAK]})
    return write_tables(
        directory, documents=pa.table(columns | extra_columns), benchmark=benchmark
    )


def test_stages_remove_seeded_defects_and_preserve_clean_documents(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, [*CLEAN_DOCS.items(), *SEEDED_DEFECT_DOCS.items(), *EDGE_CASE_DOCS]
    )
    docs_df = input_df = read(spark, corpus_dir, "documents")
    dropped_ids, output_rows = {}, {}
    for name, transform in corpus_pipeline.STAGES:
        input_ids = {row["doc_id"] for row in collect_records(docs_df)}
        assert docs_df.dtypes == input_df.dtypes
        docs_df = stage(transform(spark, docs_df, corpus_dir), name)
        output_rows[name] = collect_records(docs_df)
        dropped_ids[name] = input_ids - {row["doc_id"] for row in output_rows[name]}

    assert dropped_ids["language_id"] - {9005, 9006, 9007} == {
        1,
        9001,
        9002,
        9003,
        9004,
    }
    assert dropped_ids["near_dedup"] == {400, 402, None}
    assert (
        dropped_ids["suffix_dedup"],
        dropped_ids["decontamination"],
        dropped_ids["bpe"],
    ) == ({408}, {410}, set())
    texts = {row["doc_id"]: row["text"] for row in output_rows["decontamination"]}
    assert CLEAN_DOCS.items() <= texts.items()
    assert (texts[404], texts[406]) == (
        f"{generate_text(404, 80)}<>",
        f"[]{generate_text(406, 80)}",
    )
    assert all(
        row["n_chars"] == len(row["text"]) for row in output_rows["decontamination"]
    )
    assert all(
        row[name] == "mine"
        for row in output_rows["decontamination"]
        for name in EXTRA_COLUMNS
    )
    assert [row["doc_id"] for row in output_rows["bpe"]].count(9009) == 1
    assert all(
        row["decodes_to_text"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in output_rows["bpe"]
    )


def test_removes_repeated_passages_over_fifty_words_regardless_of_byte_length(
    spark, tmp_path
):
    regular_words = generate_text(601, 51)
    short_words = generate_text(602, 51, "a é i o u")
    single_letters = " ".join(generate_text(603, 51).replace(" ", "")[:51])
    fifty_words = generate_text(604, 50, "a e i o u")
    assert (
        len(single_letters) == 101
        and len(short_words.encode()) < 250 < len(regular_words) < 400
    )
    docs = [(1, f"{single_letters.upper()} and {single_letters.upper()}"), (2, None)]
    expected = {1: " and ", 2: None}
    for doc_id, passage in enumerate(
        [regular_words, short_words, single_letters, fifty_words] * 2, 10
    ):
        prefix = f"{generate_text(doc_id, 30)} <{doc_id}"
        suffix = f"{doc_id % 10}> {generate_text(doc_id + 50, 30)}"
        separator = " " if doc_id < 14 else "\n"
        docs.append((doc_id, separator.join([prefix, passage, suffix])))
        expected[doc_id] = separator.join(
            [prefix, fifty_words if passage == fifty_words else "", suffix]
        )
    corpus_dir = write_corpus(tmp_path, docs)
    deduped_df = corpus_pipeline.cut_repeated_passages(
        spark, read(spark, corpus_dir, "documents"), corpus_dir
    )
    assert {
        row["doc_id"]: row["text"] for row in collect_records(deduped_df)
    } == expected


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    tokens_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert (
        tokens_df.columns == ["doc_id", "token_ids", "n_tokens", "decodes_to_text"]
        and tokens_df.isEmpty()
    )


def test_small_batch_default_applies_only_when_unset(spark):
    [(conf_key, default_size)] = SMALL_BATCH_CONF.items()
    with settings(spark, {conf_key: "32m"}):
        corpus_pipeline._set_small_batch_defaults(spark)
        assert spark.conf.get(conf_key) == "32m"
        spark.conf.unset(conf_key)
        corpus_pipeline._set_small_batch_defaults(spark)
        assert spark.conf.get(conf_key) == default_size
