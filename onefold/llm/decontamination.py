"""Benchmark decontamination with a positional inverted index, in built-in functions only.

The index holds a posting for every word of the corpus. A phrase is looked up by shifting the
posting list of each of its terms back by the term's offset and intersecting the lists, rarest
first: the two rarest leave so few places that the long lists of common words are cut down to a
few documents before anything is shuffled. Lists meet on document and position, never on the term,
so a common word is no hot key. The first two lists are intersected once for all the phrases that
have the same two terms at the same distance.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from onefold.llm import rows
from onefold.llm.rows import (
    DOC_KEY,
    join_results,
    broadcast_if_small,
    conclude,
    to_keyed_texts,
    text_or_empty,
)
from onefold.operators.joins import lookup_join
from onefold.sources.scratch import stage, stage_with_count, stage_measured

# Words are made of ASCII letters and digits, and of everything beyond ASCII.
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
# The term that follows a document's last word, so that its list has all their lengths. No word is empty.
END = ""

# The terms take, one after the other, the first of their options that is still free. All have equally
# wide ranges, so this finds a position of its own for each whenever that is possible.
_DISTINCT_POSITIONS_SQL = """aggregate(
    options,
    struct(-1 AS offset, anchor AS taken),
    (so_far, next) -> if(
        next.offset = so_far.offset OR array_contains(so_far.taken, next.position),
        so_far,
        struct(next.offset AS offset, array_append(so_far.taken, next.position) AS taken)
    )
).taken"""


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    index: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add what every document shares with the ``benchmark (item_id, text)``.

    Every ``window`` consecutive words of an item are a phrase; an item with fewer is one phrase,
    and one without words is none. A stored ``index`` of the same documents saves building it
    again. The new columns are:

    - ``n_words``, and ``n_hit`` for the words inside any exact match;
    - ``hit_spans``: the runs of those words, as positions from ``start`` up to ``end``;
    - ``items``: the ids of the matching items, ascending, each once. An item with a null id hits
      words but is not listed;
    - ``contaminated``: whether any word is hit;
    - ``n_near``: the words inside any match within ``slop``, exact ones included; see ``find_phrases``.
    """
    if window < 1 or slop < 0:
        raise ValueError(
            "The window must be positive, and the slop must not be negative."
        )

    def findings() -> DataFrame:
        postings = (
            stage(build_index(docs, id_col, text_col), "postings")
            if index is None
            else index
        )
        windows = stage(benchmark_windows(benchmark, window), "benchmark-windows")
        matches = stage(
            find_phrases(
                postings, windows.select("phrase_id", "terms").distinct(), slop
            ),
            "matches",
        )
        sources = windows.select("phrase_id", "item_id").distinct()
        exact = matches.filter("exact")
        items = lookup_join(exact, sources, ["phrase_id"], "inner", by="doc").groupBy(
            *DOC_KEY
        )
        items = items.agg(sort_array(collect_set("item_id")).alias("items"))
        near = _merge_match_spans(matches).selectExpr(*DOC_KEY, "n_hit AS n_near")
        ends = postings.filter(
            (postings.term_hash == xxhash64(lit(END))) & (postings.term == END)
        )
        lengths = ends.groupBy(*DOC_KEY).agg(
            F.max("position").cast("bigint").alias("n_words")
        )
        return (
            lengths.join(_merge_match_spans(exact), DOC_KEY, "left")
            .join(items, DOC_KEY, "left")
            .join(near, DOC_KEY, "left")
        )

    found = join_results(
        docs, conclude(docs.sparkSession, "contamination", findings), id_col, text_col
    )
    lists = {name: coalesce(name, array()) for name in ("hit_spans", "items")}
    return found.fillna(0, ["n_words", "n_hit", "n_near"]).withColumns(
        lists | {"contaminated": col("n_hit") > 0}
    )


def build_index(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The postings ``(term_hash, term, doc, version, position)`` of all words, A-Z in lower case, and each ``END``.

    Every partition is a segment in order of ``term_hash``. So the index needs no shuffle, and in
    its Parquet files a term's list is one run. The hash serves to find lists; the term decides.
    """
    each = posexplode(array_append(_words(col("text")), END)).alias("position", "word")
    words = to_keyed_texts(docs, id_col, text_col).select(*DOC_KEY, each)
    postings = words.withColumn("term", _normalize_term(words.word)).withColumn(
        "term_hash", xxhash64("term")
    )
    return postings.select(
        "term_hash", "term", *DOC_KEY, "position"
    ).sortWithinPartitions("term_hash")


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """``(item_id, phrase_id, terms)`` for every window of every item; equal windows share an id."""
    items = benchmark.select(
        "item_id",
        transform(_words(text_or_empty("text")), _normalize_term).alias("all_terms"),
    )
    starts = sequence(lit(1), greatest(size("all_terms") - window + 1, lit(1)))
    windows = items.filter("size(all_terms) > 0").select(
        "item_id",
        explode(
            transform(starts, lambda start: F.slice("all_terms", start, window))
        ).alias("terms"),
    )
    return windows.withColumn("phrase_id", unhex(sha2(array_join("terms", " "), 256)))


def find_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Every match of the ``phrases (phrase_id, terms)``, as ``(phrase_id, doc, version, start, end, exact)``.

    Without ``slop`` the terms follow one another exactly. With it, this is a proximity search: every
    occurrence of the phrase's rarest term, the first of equally rare ones, is a match if each other term
    has an occurrence of its own within that many words of where it belongs. A match that is not
    ``exact`` extends over the earliest such occurrences.
    """
    terms, term_count = _rank_terms_by_rarity(index, phrases)

    def joined(
        postings: DataFrame, wanted: DataFrame, on: list[str], how: str
    ) -> DataFrame:
        if term_count <= rows.BROADCAST_ROWS:
            return postings.join(broadcast(wanted), on, how)
        return lookup_join(postings, wanted, on, how, by="doc")

    def postings_of(
        wanted: DataFrame, candidates: DataFrame | None = None
    ) -> DataFrame:
        postings = index
        if candidates is not None:
            holders, count = stage_with_count(
                candidates.select("doc").distinct(), "candidate-documents"
            )
            postings = index.join(
                broadcast_if_small(holders, count), "doc", "left_semi"
            )
        return joined(
            postings, wanted.select("term_hash").distinct(), ["term_hash"], "left_semi"
        )

    pairs, widest = stage_measured(
        _select_rarest_pairs(terms), "term-pairs", gap=F.max(F.abs("gap"))
    )
    rare = postings_of(
        terms.filter("rarity <= 2"), postings_of(terms.filter("rarity = 1"))
    )
    met = joined(
        _pair_nearby_postings(rare, widest["gap"] or 0, slop),
        pairs,
        ["term_hash", "second_hash", "gap"],
        "inner",
    )
    candidate = ["phrase_id", *DOC_KEY, "origin"]
    seeds = met.select(*DOC_KEY, "position", inline("phrases")).withColumn(
        "origin", expr("position - offset")
    )
    seeds = stage(seeds.select(*candidate).distinct(), "seeds")

    needed = seeds.join(
        broadcast_if_small(terms.drop("term_hash"), term_count), "phrase_id"
    )
    needed = needed.withColumn(
        "shift", expr(f"explode(if(rarity = 1, array(0), sequence({-slop}, {slop})))")
    )
    needed = needed.withColumn("position", expr("origin + offset + shift"))
    found = needed.join(
        postings_of(terms, seeds).drop("term_hash"),
        [*DOC_KEY, "position", "term"],
        "left_semi",
    )
    found = found.groupBy(*candidate, "length").agg(
        expr("count_if(shift = 0) = length AS exact"),
        expr("collect_list(position) FILTER (WHERE rarity = 1) AS anchor"),
        expr(
            "sort_array(collect_list(struct(offset, position)) FILTER (WHERE rarity > 1)) AS options"
        ),
    )
    matches = found.withColumn(
        "taken",
        expr(
            f"if(exact, sequence(origin, origin + length - 1), {_DISTINCT_POSITIONS_SQL})"
        ),
    )
    edges = ["array_min(taken) AS start", "array_max(taken) + 1 AS end"]
    return matches.filter("size(taken) = length").selectExpr(
        "phrase_id", *DOC_KEY, *edges, "exact"
    )


def _select_rarest_pairs(terms: DataFrame) -> DataFrame:
    """``(term_hash, second_hash, gap, phrases)``: each pair of rarest terms once. A lone term is both."""
    two = terms.filter("rarity <= 2").selectExpr(
        "phrase_id", "struct(rarity, term_hash, offset) AS term"
    )
    pairs = two.groupBy("phrase_id").agg(
        F.min("term").alias("a"), F.max("term").alias("b")
    )
    pairs = pairs.selectExpr(
        "phrase_id", "a.*", "b.term_hash AS second_hash", "b.offset - a.offset AS gap"
    )
    phrases = collect_list(struct("phrase_id", "offset")).alias("phrases")
    return pairs.groupBy("term_hash", "second_hash", "gap").agg(phrases)


def _pair_nearby_postings(postings: DataFrame, reach: int, slop: int) -> DataFrame:
    """Every posting with the ``second_hash`` of each one nearby, and the ``gap`` between the two, give or take."""
    around = (
        Window.partitionBy(*DOC_KEY)
        .orderBy("position")
        .rangeBetween(-reach - slop, reach + slop)
    )
    postings = postings.select(*DOC_KEY, "position", "term_hash").distinct()
    nearby = postings.withColumn(
        "others", collect_list(struct("term_hash", "position")).over(around)
    )
    gaps = f"explode(sequence(other.position - position - {slop}, other.position - position + {slop})) AS gap"
    each = nearby.withColumn("other", explode("others"))
    return each.selectExpr(*postings.columns, "other.term_hash AS second_hash", gaps)


def _rank_terms_by_rarity(
    index: DataFrame, phrases: DataFrame
) -> tuple[DataFrame, int]:
    """A row per term of every phrase, ranked within it by the length of its posting list; and their number."""
    terms = phrases.select(
        "phrase_id",
        size("terms").alias("length"),
        posexplode("terms").alias("offset", "term"),
    )
    terms = terms.withColumn("term_hash", xxhash64("term"))
    wanted, count = stage_with_count(
        terms.select("term_hash").distinct(), "wanted-terms"
    )
    if count <= rows.BROADCAST_ROWS:
        index = index.join(broadcast(wanted), "term_hash", "left_semi")
    frequencies = index.groupBy("term_hash").agg(F.count("*").alias("postings"))
    rarest_first = Window.partitionBy("phrase_id").orderBy(
        asc_nulls_first("postings"), "offset"
    )
    counted = lookup_join(terms, frequencies, ["term_hash"], by="phrase_id")
    return stage_with_count(
        counted.withColumn("rarity", row_number().over(rarest_first)).drop("postings"),
        "terms",
    )


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Per document, the union of its matches. A document has no more different ones than its length allows."""
    in_order = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    reach = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    spans = (
        matches.select(*DOC_KEY, "start", "end")
        .distinct()
        .withColumn("opens", col("start") > reach)
    )
    runs = spans.withColumn("run", count_if("opens").over(in_order)).groupBy(
        *DOC_KEY, "run"
    )
    runs = runs.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return runs.groupBy(*DOC_KEY).agg(
        F.sum(runs.end - runs.start).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("hit_spans"),
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _normalize_term(word: Column) -> Column:
    """The word with A-Z in lower case. ``lower`` is much faster, but would change other letters too."""
    is_ascii = octet_length(word) == length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, string.ascii_uppercase, string.ascii_lowercase)
    )
