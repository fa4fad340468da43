"""Near-duplicate detection: Order MinHash sketches generate candidates, and edit distance verifies them.

Exact duplicates are collapsed first. The members of each bucket are then compared with its shortest
text, the hub, which resolves every bucket that holds a single duplicate class. If several classes remain,
they collided on common content such as a shared passage. Each member is then sketched again, excluding the
k-mers in the hub of its largest unresolved bucket, and the process repeats on the new buckets. A text is
compared with at most one hub per sketch, regardless of how many texts share a passage.

Pairwise comparison is used only across classes, and only where sketches cannot separate the texts further:
in small buckets of later rounds, and among texts that consist almost entirely of a hub's k-mers in
the same order. Buckets are never truncated.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    struct,
)

from onefold.llm.alignment import within_edit_distance
from onefold.llm.batches import (
    Words,
    to_byte_buffer,
    to_struct_array,
    batch_udf,
    run_start_mask,
    factorize_by_row,
    flatten_lists,
    from_bytes,
    mix64,
    offsets_to_row_indices,
    sum_by_row,
)
from onefold.llm.order_minhash import (
    Kmers,
    to_bucket_lists,
    build_labelled_kmers,
    filter_kmers,
    compute_sketches_by_size,
    compute_sketches,
)
from onefold.llm.rows import (
    DOC_KEY,
    NULL_ID_SENTINEL,
    join_results,
    conclude,
    to_keyed_texts,
    hint_hash_join,
    add_struct_fields,
)
from onefold.operators.components import connected_components
from onefold.operators.frames import union_all
from onefold.operators.joins import lookup_join, tiled_join
from onefold.operators.numbering import add_row_number
from onefold.sources.scratch import stage, stage_with_count, stage_measured

SKETCH_BYTES = 1 << 19
# After the first round, unresolved buckets with at most this many texts are compared pairwise.
SMALL_BUCKET_SIZE = 64
# Sketch parameters for the k-mers a text shares with a hub. The larger sample distinguishes their orderings.
COMMON_SAMPLED, COMMON_SKETCHES = 8, 8

# Floating-point tolerance, so that a product such as 0.8 * 15 does not fall on the wrong side of an integer.
_EPSILON = 1e-9


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Two texts match if their edit similarity, 1 - word edits / word count of the longer text, is at
    least ``threshold``. With k-mer Jaccard similarity J and unchanged order, they share a sketch
    with probability 1 - (1 - J ** sampled) ** sketches. One edit in every five words leaves no
    5-mer intact, so the ``short_`` parameters add sketches of shorter k-mers. With the defaults, these
    have 96% recall on such pairs, and 99% if the same number of edits is placed at random.
    """

    kmer_words: int = 5
    threshold: float = 0.8
    sampled: int = 2
    sketches: int = 32
    short_kmer_words: int = 2
    short_sampled: int = 4
    short_sketches: int = 96

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(vars(self).values()) <= 0:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and all counts must be positive."
            )


def find_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``class_id`` (the minimum id in the connected component), ``class_size`` in rows, and ``is_first``.

    Texts are split on ASCII whitespace, and A-Z is lowercased. Texts with the same words are exact
    duplicates, so all null, empty and blank texts form one class. ``is_first`` marks the document
    whose id is the class id; ties between different texts with that id are broken by hash. A class
    with only null ids has a null id. Texts of any length are aligned in full, in linear memory and
    in time quadratic in the number of edits: a few seconds for 30,000 edits.
    """
    return join_results(
        docs,
        _compute_duplicate_classes(docs, method, id_col, text_col),
        id_col,
        text_col,
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the first document of each class with its columns unchanged, once even if its row is duplicated."""
    representatives = (
        _compute_duplicate_classes(docs, method, id_col, text_col)
        .filter("is_first")
        .select(*DOC_KEY)
    )
    return join_results(docs, representatives, id_col, text_col, "left_semi", once=True)


def _compute_duplicate_classes(
    docs: DataFrame, method: OrderMinHash, id_col: str, text_col: str
) -> DataFrame:
    def build_classes() -> DataFrame:
        texts = to_keyed_texts(docs, id_col, text_col)
        sketch_udf = batch_udf(
            partial(_sketch, method),
            "digest binary, length long, buckets array<long>",
            SKETCH_BYTES,
        )
        sketched = stage(
            add_struct_fields(texts, sketch_udf("text")).drop("text"), "sketches"
        )
        deduplicated = sketched.groupBy("length", "digest").agg(
            F.min(struct(*DOC_KEY)).alias("first"),
            F.first("buckets").alias("buckets"),
            F.count("*").alias("copies"),
        )
        # Assign node ids in length order, so that the lower id of a pair is never the longer text.
        nodes = add_row_number(deduplicated, ["length", "digest"], "node")
        assigned = _assign_classes(nodes, _find_components(nodes, texts, method))
        classes = assigned.groupBy("class").agg(
            F.min("first").alias("head"), F.sum("copies").alias("class_size")
        )
        assigned = lookup_join(
            assigned.select("digest", "class"), classes, ["class"], "inner", by="digest"
        )
        members = lookup_join(
            sketched.select(*DOC_KEY, "digest").distinct(),
            assigned,
            ["digest"],
            "inner",
            by="doc",
        )
        return members.selectExpr(
            *DOC_KEY,
            f"nullif(head.doc, {NULL_ID_SENTINEL}) AS class_id",
            "class_size",
            "head = struct(doc, version) AS is_first",
        )

    return conclude(
        docs.sparkSession, "near-duplicate-classes", build_classes, small_batches=True
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return ``(node, component)`` for each distinct text with at least one verified match."""
    members, _ = _find_shared_buckets(
        nodes.select("node", "length", explode("buckets").alias("bucket"))
    )
    candidate_nodes = nodes.join(
        members.select("node").distinct(), "node", "left_semi"
    ).select("node", "first.*")
    words = texts.join(hint_hash_join(candidate_nodes), DOC_KEY).withColumn(
        "words", batch_udf(_hash_words, "binary")("text")
    )
    graph = _SimilarityGraph(
        stage(words.select("node", "words").dropDuplicates(["node"]), "words"), method
    )

    members = members.withColumn("is_common", lit(False))
    round_overlaps = []
    pairwise_members = []
    while True:
        graph.verify(graph.across_classes(_build_hub_pairs(members, method)))
        is_final = col("is_common") | (
            col("size") <= (SMALL_BUCKET_SIZE if round_overlaps else 0)
        )
        unresolved, counts = stage_measured(
            _filter_unresolved_buckets(members, graph),
            "divided-buckets",
            final=count_if(is_final),
            open=count_if(~is_final),
        )
        if counts["final"]:
            pairwise_members.append(
                unresolved.filter(is_final).select("bucket", "node", "length")
            )
        if not counts["open"]:
            break
        round_overlaps.append(
            _compute_hub_overlap(unresolved.filter(~is_final), graph.words, method)
        )
        members, member_count = _find_shared_buckets(
            _rebucket_residuals(round_overlaps, graph.words, method)
        )
        if not member_count:
            break
    if pairwise_members:
        graph.verify(
            _build_cross_class_pairs(
                union_all(pairwise_members).distinct(), graph, method
            )
        )
    return graph.components


class _SimilarityGraph:
    """The edges verified so far between the texts in ``words``, and their connected ``components``."""

    def __init__(self, words: DataFrame, method: OrderMinHash):
        self.words = words
        self._threshold = method.threshold
        self._found = []
        self._count = 0
        self.components = words.selectExpr("node", "node AS component").limit(0)

    def verify(self, candidates: DataFrame) -> None:
        """Add an edge for each pair ``(a, b)`` whose edit similarity meets the threshold."""
        pairs, count = stage_with_count(
            candidates.select("a", "b").distinct(), "candidates"
        )
        if not count:
            return
        is_similar_udf = batch_udf(
            partial(_verify_similarity, self._threshold), "boolean"
        ).asNondeterministic()
        edges = (
            _with_words(pairs, self.words)
            .filter(is_similar_udf("words_b", "words_a"))
            .select("a", "b")
        )
        edges, count = stage_with_count(edges, "links")
        if count:
            self._found.append(edges)
            self._count += count
            self.components = connected_components(union_all(self._found), self._count)

    def across_classes(self, pairs: DataFrame) -> DataFrame:
        """Filter distinct pairs ``(a, b)`` to those that are not yet in the same component."""
        if not self._found:
            return pairs
        with_classes = lookup_join(
            pairs, self.components.toDF("a", "class_a"), ["a"], by="b"
        )
        with_classes = with_classes.join(
            self.components.toDF("b", "class_b"), "b", "left"
        )
        return with_classes.filter("coalesce(class_a, a) != coalesce(class_b, b)")


def _assign_classes(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(hint_hash_join(components), "node", "left")
    return joined.withColumn("class", coalesce("component", "node")).drop("component")


def _find_shared_buckets(members: DataFrame) -> tuple[DataFrame, int]:
    """Return the members of multi-text buckets, with each bucket's ``size`` and ``hub``, and the row count."""
    hubs = members.groupBy("bucket").agg(
        F.min("node").alias("hub"),
        F.min("length").alias("hub_length"),
        F.count("*").alias("size"),
    )
    shared_buckets = hint_hash_join(hubs.filter("size > 1"))
    return stage_with_count(
        lookup_join(members, shared_buckets, ["bucket"], "inner", by="node"),
        "shared-buckets",
    )


def _length_filter_sql(shorter: str, longer: str, method: OrderMinHash) -> str:
    return f"{shorter} >= {longer} * {method.threshold - _EPSILON}D"


def _build_hub_pairs(members: DataFrame, method: OrderMinHash) -> DataFrame:
    candidates = members.filter(
        f"hub != node AND {_length_filter_sql('hub_length', 'length', method)}"
    )
    return candidates.selectExpr("hub AS a", "node AS b").distinct()


def _filter_unresolved_buckets(
    members: DataFrame, graph: _SimilarityGraph
) -> DataFrame:
    """Return the members of buckets that still span several classes, excluding the already compared hub."""
    non_hub_members = members.filter("size > 2 AND hub != node")
    by_bucket = _assign_classes(
        non_hub_members.select("node", "bucket"), graph.components
    ).groupBy("bucket")
    unresolved = by_bucket.agg(
        expr("min(class) != max(class)").alias("is_divided")
    ).filter("is_divided")
    return lookup_join(
        non_hub_members, hint_hash_join(unresolved), ["bucket"], "left_semi", by="node"
    )


def _compute_hub_overlap(
    members: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return ``(node, length, spent, common)`` from ``_compare_with_hubs``, using each text's largest bucket."""
    hub_pairs = members.groupBy(members.node.alias("b")).agg(
        expr("max_by(hub, struct(size, -hub)) AS a")
    )
    pairs = _with_words(stage(hub_pairs, "spokes"), words)
    compare_udf = batch_udf(
        partial(_compare_with_hubs, method),
        "spent binary, common array<long>",
        SKETCH_BYTES,
    )
    overlaps = add_struct_fields(pairs, compare_udf("words_b", "words_a"))
    return stage(
        overlaps.selectExpr(
            "b AS node", "length(words_b) DIV 4 AS length", "spent", "common"
        ),
        "hub-kmers",
    )


def _rebucket_residuals(
    round_overlaps: list[DataFrame], words: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Assign the last round's texts to new buckets, using only the k-mers absent from all their hubs so far.

    A text whose overlap with one hub meets the threshold can match on that overlap alone, so it also
    gets buckets from the overlap, flagged ``is_common``.
    """
    hub_masks = union_all(round_overlaps).join(
        round_overlaps[-1].select("node"), "node", "left_semi"
    )
    hub_masks = hub_masks.groupBy("node", "length").agg(
        collect_list("spent").alias("masks")
    )
    buckets_col = batch_udf(
        partial(_sketch_residual_kmers, method), "array<long>", SKETCH_BYTES
    )("words", "masks")
    residuals = stage(
        words.join(hint_hash_join(hub_masks), "node").select(
            "node", "length", buckets_col.alias("buckets")
        ),
        "sketches",
    )
    common = (
        round_overlaps[-1]
        .selectExpr("node", "length", "explode(common) AS bucket", "true AS is_common")
        .distinct()
    )
    return residuals.selectExpr(
        "node", "length", "explode(buckets) AS bucket", "false AS is_common"
    ).union(common)


def _build_cross_class_pairs(
    members: DataFrame, graph: _SimilarityGraph, method: OrderMinHash
) -> DataFrame:
    """Return each bucket's cross-class pairs ``(a, b)`` without generating pairs within its largest class."""
    assigned = stage(_assign_classes(members, graph.components), "inseparable-texts")
    class_sizes = assigned.groupBy("bucket", "class").count().groupBy("bucket")
    largest_classes = stage(
        class_sizes.agg(expr("max_by(class, struct(count, class)) AS largest")),
        "largest-classes",
    )
    minority_members = (
        lookup_join(assigned, largest_classes, ["bucket"], "inner", by="node")
        .filter("class != largest")
        .drop("largest")
    )
    all_members = assigned.selectExpr(
        "bucket", "node AS rival", "length AS rival_length", "class AS rival_class"
    )
    length_filter = _length_filter_sql(
        "least(length, rival_length)", "greatest(length, rival_length)", method
    )
    pairs = tiled_join(minority_members, all_members, ["bucket"]).filter(
        f"class != rival_class AND {length_filter}"
    )
    return pairs.selectExpr("least(node, rival) AS a", "greatest(node, rival) AS b")


def _with_words(pairs: DataFrame, words: DataFrame) -> DataFrame:
    with_words_a = lookup_join(
        pairs, words.toDF("a", "words_a"), ["a"], "inner", by="b"
    )
    return lookup_join(
        with_words_a,
        words.toDF("b", "words_b"),
        ["b"],
        "inner",
        by="a",
        keys_like=pairs,
    )


def _verify_similarity(
    threshold: float, firsts: pa.Array, seconds: pa.Array
) -> pa.Array:
    matches = []
    for pair in zip(firsts.to_pylist(), seconds.to_pylist()):
        first, second = (np.frombuffer(words, "<u4") for words in pair)
        max_edits = int(max(len(first), len(second)) * (1 - threshold) + _EPSILON)
        matches.append(within_edit_distance(first, second, max_edits))
    return pa.array(matches, pa.bool_())


def _hash_words(texts: pa.Array) -> pa.Array:
    """Encode each text as a sequence of 32-bit word hashes."""
    words = Words(texts, lower=True)
    return from_bytes(words.hashes()[0].astype("<u4"), words.bounds)


def _build_short_kmers(method: OrderMinHash, word_codes: pa.Array) -> Kmers:
    data, offsets = to_byte_buffer(word_codes)
    return build_labelled_kmers(
        mix64(data.view("<u4").astype(np.uint64)), offsets // 4, method.short_kmer_words
    )


def _sketch(method: OrderMinHash, texts: pa.Array) -> pa.Array:
    words = Words(texts, lower=True)
    hashes = words.hashes()[0]
    long_kmers, short_kmers = (
        build_labelled_kmers(hashes, words.bounds, k)
        for k in (method.kmer_words, method.short_kmer_words)
    )
    short_sketches = compute_sketches_by_size(
        short_kmers, method.short_sampled, method.short_sketches
    )
    return to_struct_array(
        digest=pa.array(
            map(xxhash.xxh3_128_digest, from_bytes(hashes, words.bounds).to_pylist()),
            pa.binary(),
        ),
        length=np.diff(words.bounds),
        buckets=to_bucket_lists(
            [
                compute_sketches(long_kmers, method.sampled, method.sketches),
                *short_sketches,
            ],
            len(texts),
        ),
    )


def _compare_with_hubs(
    method: OrderMinHash, word_codes: pa.Array, hub_codes: pa.Array
) -> pa.Array:
    """Return a byte mask of the k-mers shared with the hub, and their sketches if coverage meets the threshold."""
    text_kmers = _build_short_kmers(method, word_codes)
    hub_kmers = _build_short_kmers(method, hub_codes)
    row_indices = offsets_to_row_indices(text_kmers.bounds)
    codes = factorize_by_row(
        np.append(text_kmers.hashes, hub_kmers.hashes),
        np.append(row_indices, offsets_to_row_indices(hub_kmers.bounds)),
    )
    is_shared = np.bincount(codes)[codes[: len(row_indices)]] > 1
    is_run_start = is_shared & run_start_mask(is_shared, row_indices)
    covered_words = sum_by_row(is_shared, text_kmers.bounds) + (
        method.short_kmer_words - 1
    ) * sum_by_row(is_run_start, text_kmers.bounds)
    is_covered = covered_words >= (method.threshold - _EPSILON) * (
        np.diff(text_kmers.bounds) + method.short_kmer_words - 1
    )
    common_sketches = compute_sketches(
        filter_kmers(text_kmers, is_shared & is_covered[row_indices]),
        COMMON_SAMPLED,
        COMMON_SKETCHES,
    )
    shared_masks = from_bytes(is_shared.view(np.uint8), text_kmers.bounds)
    return to_struct_array(
        spent=shared_masks, common=to_bucket_lists([common_sketches], len(hub_codes))
    )


def _sketch_residual_kmers(
    method: OrderMinHash, word_codes: pa.Array, masks: pa.Array
) -> pa.Array:
    """Compute each text's buckets from the k-mers that are not flagged in any of its masks."""
    kmers = _build_short_kmers(method, word_codes)
    masks, bounds = flatten_lists(masks)
    mask_bytes, offsets = to_byte_buffer(masks)
    kmer_indices = (
        np.arange(len(mask_bytes))
        + (kmers.bounds[offsets_to_row_indices(bounds)] - offsets[:-1])[
            offsets_to_row_indices(offsets)
        ]
    )
    is_residual = np.ones(len(kmers.hashes), bool)
    is_residual[kmer_indices[mask_bytes > 0]] = False
    sketches = compute_sketches_by_size(
        filter_kmers(kmers, is_residual), method.short_sampled, method.short_sketches
    )
    return to_bucket_lists(sketches, len(word_codes))
