from __future__ import annotations

import os
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from onefold.llm import bpe, queries
from onefold.sources.tables import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_doc_rows_equal,
    documents,
    collect_results,
)
from tests.support import assert_same_records, read_parquet_records

EDGE_CASE_FRAGMENTS = [
    "'",
    "s",
    "t",
    "re",
    "ll",
    "l",
    "d",
    "ve",
    "m",
    "S",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "\x1c",
    "1",
    "²",
    ".",
]
EDGE_CASE_FRAGMENTS += ["aaa", "---", "é", "漢", "🙂", "՘", "<|endoftext|>", "<|", "|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_default_tokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_batch_encoding_matches_reference_tokenizer(tokenizer, library, texts):
    encoded = bpe._encode(tokenizer, pa.array(texts))
    assert encoded.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert bpe._decode(tokenizer, encoded).to_pylist() == texts


@pytest.mark.parametrize("docs", [EDGE_CASE_DOCS, []])
def test_round_trip(spark, tokenizer, library, docs):
    result_df = bpe.decode(bpe.encode(documents(spark, docs), tokenizer), tokenizer)
    expected = [
        {
            "doc_id": doc_id,
            "text": text,
            "token_ids": library.encode(text or "").ids,
            "decoded": text or "",
        }
        for doc_id, text in docs
    ]
    assert_doc_rows_equal(collect_results(result_df), expected)


def test_decode_handles_malformed_token_ids(spark, tokenizer, library):
    partial_char_ids = library.encode("🙂").ids[:1]
    token_id_lists = [None, [], [64, None, -5, 10**6, 65], partial_char_ids, [50256]]
    df = create_small_df(
        spark, ({"token_ids": ids} for ids in token_id_lists), "token_ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(df, tokenizer).collect()] == [
        "",
        "",
        "ab",
        "�",
        "<|endoftext|>",
    ]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_query_matches_reference_tokenizer(spark, data_dir, library):
    expected = []
    for row in read_parquet_records(data_dir, "documents"):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        hash_inputs = {
            "ids": ",".join(map(str, ids)),
            "decoded": library.decode(ids, skip_special_tokens=False),
        }
        digests = {
            f"{name}_sha256": sha256(text.encode()).hexdigest()
            for name, text in hash_inputs.items()
        }
        expected.append({"doc_id": row["doc_id"], "n_tokens": len(ids)} | digests)
    assert_same_records(queries.bpe_round_trip(spark, data_dir), expected)
