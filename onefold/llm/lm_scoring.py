"""Text scoring with a hashed maximum-entropy language model (Mikolov et al., 2011).

    P(word | history) = P(class | history) * P(slot | class, history) * P(cell | slot, history) * P(word | cell)

The most frequent words each have a dedicated slot. Other words share slots by suffix and are hashed
to a cell within their slot. The first three factors are softmaxes over hashed n-gram and skip-gram features
of the preceding words and their slots. The last is the word's add-one smoothed frequency within its cell,
where an unknown word has a count of one. With all weights at zero this is the unigram model, which is
the starting point for training.

Each training text is assigned to one of several rounds. In each round, map tasks compute partial gradients
for the weight rows they touch, and reduce tasks each sum a range of rows and apply the update. The
weights have a fixed size. The vocabulary is unbounded, so it stays a DataFrame: only its head (the most
frequent words) is broadcast, and other words are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
)

from onefold.llm.batches import (
    Words,
    to_byte_buffer,
    to_list_array,
    to_struct_array,
    batch_udf,
    broadcast_model,
    from_bytes,
    mix64,
    offsets_to_row_indices,
    split_batches,
    sum_by_row,
)
from onefold.llm.maxent import CELLS, SLOTS, WIDTH, Maxent, aligned_zeros
from onefold.llm.rows import (
    LOW_FOOTPRINT_CONF,
    DOC_KEY,
    join_results,
    conclude,
    to_keyed_texts,
    add_struct_fields,
)
from onefold.operators.joins import lookup_join
from onefold.session import settings
from onefold.sources.scratch import scratch_scope, stage, stage_measured

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = b""
DEDICATED_SLOTS = SLOTS // 2
ENDING_BYTES = 3
# Number of most frequent words whose counts are broadcast.
HEAD_WORDS = 1 << 17
TEXT_BYTES = 1 << 22
# A task's gradient is as large as the weights, so it should cover at least roughly this many tokens.
TOKENS_PER_GRADIENT = 2_500_000
# Row ranges per partial gradient. Each range then receives a fixed fraction of one gradient's size.
RANGES_PER_GRADIENT = 8

_SCORE_SCHEMA = (
    "n_tokens bigint, n_known bigint, log_counts double, log_cells double, "
    "rare array<struct<word: binary, times: bigint>>"
)


class Lexicon:
    """The head of the vocabulary in descending frequency order, used to map any word to its slot."""

    def __init__(self, top_words: pa.Table):
        self.words = top_words["word"].combine_chunks().cast(pa.binary())
        # Words outside the head have rank -1, which indexes this trailing count of 0.
        self.counts = np.append(top_words["count"].to_numpy(), 0)

    def ranks(self, words: pa.Array) -> np.ndarray:
        return pc.index_in(words, self.words).fill_null(-1).to_numpy()

    def slots(self, words: pa.Array) -> np.ndarray:
        dedicated_words = self.words[:DEDICATED_SLOTS]
        data, offsets = to_byte_buffer(words)
        data = np.append(data, np.uint8(0))
        suffixes = np.zeros(len(words), np.uint64)
        for from_end in range(1, ENDING_BYTES + 1):
            suffixes = (
                suffixes << 8
                | data[
                    np.where(np.diff(offsets) >= from_end, offsets[1:] - from_end, -1)
                ]
            )
        ranks = pc.index_in(words, dedicated_words).fill_null(-1).to_numpy()
        shared_slots = len(dedicated_words) + (
            mix64(suffixes) % (SLOTS - len(dedicated_words))
        ).astype(np.int32)
        return np.where(ranks >= 0, ranks, shared_slots).astype("<i2")

    def codes(self, words: pa.Array) -> np.ndarray:
        """Pack each word's hash (high bits) and slot (low bits), so words sharing a slot stay distinct as context."""
        hashes = np.fromiter(
            map(xxhash.xxh32_intdigest, words.to_numpy(zero_copy_only=False)),
            "<u4",
            len(words),
        )
        return hashes // SLOTS * SLOTS + self.slots(words).astype("<u4")


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` has ``train_types`` rows of ``(word, count)``, summing to ``train_tokens``."""

    vocabulary: DataFrame
    train_tokens: int
    train_types: int
    lexicon: Lexicon
    maxent: Maxent


def train_language_model(
    docs: DataFrame,
    rounds: int = 6,
    hash_bits: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LanguageModel:
    """Train on all rows, splitting on ASCII whitespace, lowercasing A-Z and appending an end token.

    A null or empty text contributes only its end token, and rows are not deduplicated. Features are hashed to
    ``2 ** hash_bits`` weight rows for words and as many for slots. With empty input, every word is unknown.
    """
    spark = docs.sparkSession
    texts = to_keyed_texts(docs, id_col, text_col)
    with settings(spark, LOW_FOOTPRINT_CONF):
        counts = texts.select("text").mapInArrow(
            _count_tokens, "word binary, count bigint"
        )
        counts = counts.groupBy("word").agg(F.sum("count").alias("count"))
        vocabulary, stats = stage_measured(
            counts, "vocabulary", tokens=F.sum("count"), types=count("*")
        )
        num_tokens = stats["tokens"] or 0
        lexicon = Lexicon(_collect_top_words(vocabulary))
        lexicon_bc = broadcast_model(spark, lexicon)

        cell_udf = batch_udf(
            lambda words: pa.array(lexicon_bc.value.codes(words) % CELLS, pa.int32()),
            "int",
        )
        masses = (
            np.arange(CELLS) % SLOTS >= min(len(lexicon.words), DEDICATED_SLOTS)
        ).astype(float)
        cells, smoothed_counts = (
            vocabulary.groupBy(cell_udf("word"))
            .agg(expr("sum(count + 1)"))
            .toArrow()
            .columns
        )
        masses[cells.to_numpy()] += smoothed_counts.to_numpy()
        maxent = Maxent(masses, hash_bits)

        with scratch_scope(spark):
            encoded = texts.select(
                batch_udf(partial(_encode, lexicon_bc), "binary", TEXT_BYTES)(
                    "text"
                ).alias("text"),
                pmod(F.hash(*DOC_KEY), lit(max(rounds, 1))).alias("turn"),
            )
            encoded = stage(encoded, "encoded-texts", partition_by="turn")
            for round_index in range(rounds):
                num_tasks = min(
                    num_tokens // (rounds * TOKENS_PER_GRADIENT) + 2,
                    2 * spark.sparkContext.defaultParallelism,
                )
                _run_training_step(
                    encoded.filter(encoded.turn == round_index), maxent, num_tasks
                )
    return LanguageModel(vocabulary, num_tokens, stats["types"], lexicon, maxent)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add each text's total log10 probability as ``score``, and its per-token ``perplexity``.

    Also adds ``n_tokens``, ``n_known`` (tokens seen in training) and ``base_score`` (the log10
    probability under the add-one unigram model). A null or empty text has only the end token.
    """
    model_bc = broadcast_model(docs.sparkSession, (model.lexicon, model.maxent))

    def compute_scores() -> DataFrame:
        texts = to_keyed_texts(docs, id_col, text_col)
        scored = add_struct_fields(
            texts,
            batch_udf(partial(_score, model_bc), _SCORE_SCHEMA, TEXT_BYTES)("text"),
        ).drop("text")
        scored = stage(
            scored.withColumn("row", monotonically_increasing_id()), "scored-texts"
        )
        vocabulary = model.vocabulary.hint("shuffle_hash")
        rare_counts = lookup_join(
            scored.select("row", inline("rare")),
            vocabulary,
            ["word"],
            "inner",
            by="row",
        )
        rare_counts = rare_counts.groupBy("row").agg(
            F.sum("times").alias("rare_known"),
            expr("sum(times * log10(count + 1))").alias("rare_counts"),
        )
        joined = (
            scored.drop("rare")
            .join(rare_counts, "row", "left")
            .fillna(0)
            .dropDuplicates(DOC_KEY)
        )
        log_counts = joined.log_counts + joined.rare_counts
        return joined.select(
            *DOC_KEY,
            "n_tokens",
            (joined.n_known + joined.rare_known).alias("n_known"),
            (
                log_counts
                - joined.n_tokens
                * math.log10(model.train_tokens + model.train_types + 1)
            ).alias("base_score"),
            (log_counts + joined.log_cells).alias("score"),
        ).withColumn("perplexity", expr("pow(10, -score / n_tokens)"))

    return join_results(
        docs,
        conclude(docs.sparkSession, "text-scores", compute_scores),
        id_col,
        text_col,
    )


def _collect_top_words(vocabulary: DataFrame) -> pa.Table:
    """Collect the most frequent words, pre-filtering by a coarse histogram so partitions do not each send a full top-k."""
    bins = (
        vocabulary.groupBy(floor(8 * log2("count")))
        .agg(F.min("count"), count("*"))
        .collect()
    )
    min_count = num_words = 0
    for _, bin_min_count, bin_size in sorted(bins, reverse=True):
        if num_words < HEAD_WORDS:
            min_count = bin_min_count
            num_words = num_words + bin_size
    return (
        vocabulary.filter(col("count") >= min_count)
        .orderBy(desc("count"), "word")
        .limit(HEAD_WORDS)
        .toArrow()
    )


def _run_training_step(encoded: DataFrame, maxent: Maxent, num_tasks: int) -> None:
    """Run one training step in place, collecting only the updated weight rows to the driver."""
    maxent_bc = broadcast_model(encoded.sparkSession, maxent)
    range_size = math.ceil(len(maxent.weights) / (RANGES_PER_GRADIENT * num_tasks))
    gradient_fn = partial(_compute_partial_gradients, maxent_bc, range_size)
    by_range = (
        encoded.coalesce(num_tasks)
        .mapInArrow(gradient_fn, "first long, rows binary, counts binary")
        .groupBy("first")
    )
    updates = by_range.applyInArrow(
        lambda partials: _compute_updated_weights(maxent_bc, range_size, partials),
        "rows binary, weights binary",
    ).toArrow()
    maxent_bc.destroy()
    for rows, weights in zip(*updates.columns):
        maxent.weights[_unpack_array(rows, "<i4")] = _unpack_array(
            weights, "<i2"
        ).reshape(-1, WIDTH)


def _compute_partial_gradients(
    maxent: Broadcast, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield observed and expected feature counts for the weight rows a task touches, per range of ``size`` rows."""
    counts = aligned_zeros((2, *maxent.value.weights.shape), np.float32)
    for batch in split_batches(batches):
        data, offsets = to_byte_buffer(batch["text"])
        maxent.value.count_features(data.view("<u4"), offsets // 4, *counts)
    for range_start in range(0, counts.shape[1], size):
        rows = range_start + np.flatnonzero(
            counts[0, range_start : range_start + size].any(axis=1)
        ).astype("<i4")
        if len(rows):
            yield pa.record_batch(
                {
                    "first": [range_start],
                    "rows": [rows.tobytes()],
                    "counts": [counts[:, rows].tobytes()],
                }
            )


def _compute_updated_weights(
    maxent: Broadcast, size: int, partials: pa.Table
) -> pa.Table:
    """Sum the partial gradients for one row range and return its updated weights."""
    range_start = partials["first"][0].as_py()
    totals = np.zeros((2, size, WIDTH))
    for rows, counts in zip(partials["rows"], partials["counts"]):
        totals[:, _unpack_array(rows, "<i4") - range_start] += _unpack_array(
            counts, "<f4"
        ).reshape(2, -1, WIDTH)
    active_rows = np.flatnonzero(totals[0].any(axis=1)).astype("<i4")
    weights = maxent.value.stepped(
        range_start + active_rows, *totals[:, active_rows]
    ).astype("<i2")
    return pa.table(
        {
            "rows": [(range_start + active_rows).tobytes()],
            "weights": [weights.tobytes()],
        }
    )


def _unpack_array(packed: pa.Scalar, dtype: str) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), dtype)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, each token's index into them, and the token offsets of the texts."""
    words = Words(texts, lower=True)
    distinct_tokens, token_ids = words.encoded()
    token_ids = np.insert(token_ids, words.bounds[1:], len(distinct_tokens))
    return (
        pa.concat_arrays([distinct_tokens, pa.array([END_TOKEN])]),
        token_ids,
        words.bounds + np.arange(len(words.bounds)),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 2 * TEXT_BYTES):
        distinct_tokens, token_ids, _ = _tokenize(batch["text"])
        yield pa.record_batch(
            {"word": distinct_tokens, "count": np.bincount(token_ids)}
        )


def _encode(lexicon: Broadcast, texts: pa.Array) -> pa.Array:
    distinct_tokens, token_ids, offsets = _tokenize(texts)
    return from_bytes(lexicon.value.codes(distinct_tokens)[token_ids], offsets)


def _score(model: Broadcast, texts: pa.Array) -> pa.Array:
    """Compute partial scores per text. Words outside the head are returned in ``rare`` for a later count lookup."""
    lexicon, maxent = model.value
    distinct_tokens, token_ids, offsets = _tokenize(texts)
    counts = lexicon.counts[lexicon.ranks(distinct_tokens)]
    codes = lexicon.codes(distinct_tokens)[token_ids]
    in_head = (counts > 0)[token_ids]
    rare_keys, occurrences = np.unique(
        (offsets_to_row_indices(offsets) << 32 | token_ids)[~in_head],
        return_counts=True,
    )
    return to_struct_array(
        n_tokens=np.diff(offsets),
        n_known=sum_by_row(in_head, offsets),
        log_counts=sum_by_row(np.log10(counts + 1)[token_ids], offsets),
        log_cells=sum_by_row(
            np.log10(
                maxent.probabilities(codes, offsets) / maxent.masses[codes % CELLS]
            ),
            offsets,
        ),
        rare=to_list_array(
            to_struct_array(
                word=distinct_tokens.take(rare_keys & 0xFFFFFFFF), times=occurrences
            ),
            rare_keys.searchsorted(np.arange(len(offsets)) << 32),
        ),
    )
