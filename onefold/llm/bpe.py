"""Byte-level BPE encoding and decoding with a pair occurrence index.

Instead of encoding word by word, each task stores the distinct pieces (pre-tokens) of a partition
slice in one linked list of symbols and indexes the positions of every mergeable pair. Merges are
applied in ascending rank order, each to all its occurrences at once, and only pairs adjacent to a
merge are reindexed. Encoding and decoding each take a single scan with no shuffle.
"""

from __future__ import annotations

import heapq
import json
import re
import sys
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers

from onefold.llm.batches import (
    to_byte_buffer,
    to_list_array,
    to_struct_array,
    batch_udf,
    broadcast_model,
    run_start_mask,
    flatten_lists,
    from_bytes,
    lengths_to_offsets,
    positions_in_runs,
    iter_row_slices,
)
from onefold.llm.rows import text_or_empty, add_struct_fields

# Bytes of text per pair index. The cost of processing a rank is amortized over all pieces in the index.
INDEX_BYTES = 1 << 22
# Bytes of text per pre-tokenization step, which allocates several values per character.
SPLIT_BYTES = 1 << 19

OTHER, LETTER, NUMBER, SPACE = range(4)
# Suffixes that form a separate piece together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class ByteBpe:
    """Byte-level BPE vocabulary and merges, loaded from a ``tokenizers`` JSON file."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(spec)
        vocab = spec["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        self.specials = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        id_to_bytes = {token_id: token for token, token_id in self.specials.items()}
        id_to_bytes |= {
            vocab[token]: bytes(map(char_to_byte.get, token))
            for token in vocab
            if vocab[token] not in id_to_bytes
        }
        self.spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )
        self.byte_ids = np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        )

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self.merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        ).reshape(-1, 3)
        keys = np.append(self.merges[:, 0] << 32 | self.merges[:, 1], sys.maxsize)
        self._ranks = np.argsort(keys)
        self._keys = keys[self._ranks]
        self.classes = _character_classes()

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or -1 if the pair has no merge rule."""
        keys = left.astype(np.int64) << 32 | right
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], -1)


def encode(
    docs: DataFrame, bpe: ByteBpe, text_col: str = "text", ids_col: str = "token_ids"
) -> DataFrame:
    """Add a column of token IDs for each text, without truncation. Null or empty text gives an empty list.

    No special tokens are added, but any that appear literally in the text map to their IDs. When
    identical pairs overlap, the leftmost is merged first.
    """
    return docs.withColumn(
        ids_col,
        _make_bpe_udf(docs, bpe, _encode, "array<int>", INDEX_BYTES)(
            text_or_empty(text_col)
        ),
    )


def decode(
    docs: DataFrame, bpe: ByteBpe, ids_col: str = "token_ids", text_col: str = "decoded"
) -> DataFrame:
    """Add a column of text decoded from the token IDs, including special tokens.

    A null list decodes to an empty string, null and unknown IDs are skipped, and invalid UTF-8
    is replaced with U+FFFD.
    """
    return docs.withColumn(
        text_col, _make_bpe_udf(docs, bpe, _decode, "string", SPLIT_BYTES)(ids_col)
    )


def round_trip(docs: DataFrame, bpe: ByteBpe, text_col: str = "text") -> DataFrame:
    """Encode to ``token_ids`` and decode to ``decoded``, using one Python worker per task instead of two."""
    round_trip_udf = _make_bpe_udf(
        docs, bpe, _round_trip, "token_ids array<int>, decoded string", INDEX_BYTES
    )
    return add_struct_fields(docs, round_trip_udf(text_or_empty(text_col)))


def _make_bpe_udf(
    docs: DataFrame, bpe: ByteBpe, func: Callable, return_type: str, slice_size: int
) -> Callable:
    broadcast_bpe = broadcast_model(docs.sparkSession, bpe)
    return batch_udf(
        lambda values: func(broadcast_bpe.value, values), return_type, slice_size
    )


def _round_trip(bpe: ByteBpe, texts: pa.Array) -> pa.Array:
    id_lists = _encode(bpe, texts)
    return to_struct_array(token_ids=id_lists, decoded=_decode(bpe, id_lists))


def _encode(bpe: ByteBpe, texts: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffer(texts)
    piece_starts = np.concatenate(
        [
            offsets[rows.start] + _find_piece_starts(bpe, texts[rows])
            for rows in iter_row_slices(offsets, SPLIT_BYTES)
        ]
        + [[len(data)]]
    )
    pieces = from_bytes(data, piece_starts).dictionary_encode()
    tokens, piece_offsets = flatten_lists(
        _apply_merges(bpe, pieces.dictionary).take(pieces.indices)
    )
    return to_list_array(tokens, piece_offsets[piece_starts.searchsorted(offsets)])


def _decode(bpe: ByteBpe, id_lists: pa.Array) -> pa.Array:
    ids, offsets = flatten_lists(id_lists)
    ids = ids.fill_null(-1).to_numpy()
    data, token_offsets = to_byte_buffer(
        bpe.spellings.take(pa.array(ids, mask=(ids < 0) | (ids >= len(bpe.spellings))))
    )
    byte_strings = from_bytes(data, token_offsets[offsets]).to_pylist()
    return pa.array(
        [text.decode(errors="replace") for text in byte_strings], pa.string()
    )


def _apply_merges(bpe: ByteBpe, pieces: pa.Array) -> pa.Array:
    """Apply the BPE merges and return the token IDs of each piece."""
    data, offsets = to_byte_buffer(pieces)
    # A sentinel position with no token serves as the neighbor at both ends of every piece.
    sentinel = len(data)
    tokens = np.append(bpe.byte_ids[data], np.int32(-1))
    next_pos = np.arange(1, sentinel + 2)
    prev_pos = np.arange(-1, sentinel)
    next_pos[offsets[1:] - 1] = prev_pos[offsets[:-1]] = sentinel
    for special_token, token_id in bpe.specials.items():
        if (piece_index := pieces.index(special_token).as_py()) >= 0:
            tokens[offsets[piece_index] : offsets[piece_index + 1]] = [token_id] + [
                -1
            ] * (len(special_token) - 1)

    positions_by_rank: dict[int, list[np.ndarray]] = {}
    rank_heap: list[int] = []

    def index_pairs(positions: np.ndarray) -> None:
        ranks = bpe.ranks(tokens[positions], tokens[next_pos[positions]])
        order = ranks.argsort()
        positions, ranks = positions[order], ranks[order]
        run_starts = np.flatnonzero(run_start_mask(ranks))
        for rank, (start, end) in zip(
            ranks[run_starts].tolist(), pairwise([*run_starts.tolist(), None])
        ):
            if rank >= 0:
                if rank not in positions_by_rank:
                    heapq.heappush(rank_heap, rank)
                positions_by_rank.setdefault(rank, []).append(positions[start:end])

    index_pairs(np.arange(sentinel))
    while rank_heap:
        rank = heapq.heappop(rank_heap)
        left, right, merged_id = bpe.merges[rank].tolist()
        positions = np.concatenate(positions_by_rank.pop(rank))
        # Lazily drop positions invalidated by earlier merges.
        positions = positions[
            (tokens[positions] == left) & (tokens[next_pos[positions]] == right)
        ]
        if not len(positions):
            continue
        if left == right:
            positions.sort()
            positions = positions[
                positions_in_runs(prev_pos[positions] != np.roll(positions, 1)) % 2 == 0
            ]
        right_positions = next_pos[positions]
        tokens[positions], tokens[right_positions] = merged_id, -1
        next_pos[positions] = next_pos[right_positions]
        prev_pos[next_pos[positions]] = positions
        affected = np.sort(np.concatenate([prev_pos[positions], positions]))
        index_pairs(affected[run_start_mask(affected) & (affected != sentinel)])
    has_token = tokens >= 0
    return to_list_array(tokens[has_token], lengths_to_offsets(has_token)[offsets])


def _find_piece_starts(bpe: ByteBpe, texts: pa.Array) -> np.ndarray:
    """Return the start byte offset of each piece under the byte-level pre-tokenization pattern.

    A piece is a special token, a contraction, a run of whitespace, or a run of letters, numbers
    or other characters with an optional leading space. Merges never cross piece boundaries.
    """
    data, offsets = to_byte_buffer(texts)
    raw_bytes = data.tobytes()
    chars = np.frombuffer(raw_bytes.decode().encode("utf-32-le"), "<u4")
    char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    special_pattern = re.compile(
        b"|".join(map(re.escape, sorted(bpe.specials, key=len, reverse=True)))
        or b"(?!)"
    )
    byte_spans = [
        match.span()
        for bounds in pairwise(offsets.tolist())
        for match in special_pattern.finditer(raw_bytes, *bounds)
    ]
    special_spans = char_offsets.searchsorted(np.array(byte_spans, int).reshape(-1, 2))
    # Lookahead never crosses the boundary of a text or special token.
    is_boundary = np.zeros(len(chars) + 3, bool)
    is_boundary[char_offsets.searchsorted(offsets)] = is_boundary[special_spans] = True

    char_classes = bpe.classes[chars]
    is_piece_start = is_boundary.copy()
    is_piece_start[: len(chars)] |= run_start_mask(char_classes)
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_boundary[1 : len(chars)]
    )
    is_piece_start[last_spaces] = True
    is_piece_start[last_spaces + 1] = chars[last_spaces] != ord(" ")

    apostrophes = np.flatnonzero(is_piece_start[: len(chars)] & (chars == ord("'")))
    for suffix in CONTRACTIONS:
        positions = apostrophes
        for step, letter in enumerate(suffix, 1):
            positions = positions[~is_boundary[positions + step]]
            positions = positions[chars[positions + step] == ord(letter)]
        is_piece_start[positions + 1], is_piece_start[positions + 1 + len(suffix)] = (
            False,
            True,
        )
    for start, end in special_spans.tolist():
        is_piece_start[start + 1 : end] = False
    return char_offsets[is_piece_start[: len(chars)]]


def _byte_alphabet() -> dict[str, int]:
    """Map token characters to bytes. Visible Latin-1 maps to itself; other bytes use code points from U+0100 on."""
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    remapped_bytes = [byte for byte in range(256) if byte not in visible_bytes]
    return {chr(byte): byte for byte in visible_bytes} | {
        chr(0x100 + index): byte for index, byte in enumerate(remapped_bytes)
    }


def _character_classes() -> np.ndarray:
    """Classify every code point using the Unicode version of ``tokenizers``, which differs from Python's."""
    classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for plane in np.arange(sys.maxunicode + 1, dtype="<u4").reshape(-1, 0x10000):
        chars = plane.tobytes().decode("utf-32-le", errors="ignore")
        for char_class, negated_pattern in (
            (LETTER, r"\P{L}+"),
            (NUMBER, r"\P{N}+"),
            (SPACE, r"\S+"),
        ):
            members = normalizers.Replace(Regex(negated_pattern), "").normalize_str(
                chars
            )
            classes[np.frombuffer(members.encode("utf-32-le"), "<u4")] = char_class
    return classes


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported_options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported_options += [
        token[option]
        for token in spec["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, affixes, prefix space or dropout."
        )
