"""Filtering URLs by rules and by a tree of path templates, in built-in functions only.

The tree grows for all hosts at once, one path segment per pass. Below each node,

1. a segment that few different URLs share is variable, and becomes a wildcard for its shape:
   ``#`` for a number and ``?`` for anything else, with its file extension;
2. branches whose labels a chi-squared test cannot tell from the rest of the node merge into ``*``.
   The others merge with those that have about the same share of bad labels, or no labels at all,
   under the name ``first|*``. What lies below merged branches pools its evidence from then on.

A node without a bad label has nothing to separate, and ends in ``/**`` for whatever follows. Every
step is an aggregate or a salted lookup, so a host with a third of the URLs is never in one task.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    expr,
    get,
    length,
    lit,
    nvl2,
    regexp_extract,
    replace,
    size,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from onefold.llm.rows import conclude, text_or_empty
from onefold.operators.frames import alias_columns, union_all
from onefold.operators.joins import lookup_join
from onefold.sources.scratch import stage, stage_measured

ALLOW, BLOCK = "allow", "block"
OUTPUT_COLUMNS = [
    "host",
    "path",
    "rule",
    "verdict",
    "template",
    "purity",
    "template_verdict",
]
# Branches that stand out merge if their shares of bad labels lie in the same one of this many bands.
SHARE_BANDS = 10

_HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"
_URL_KEYS = ["host", "path"]
_NODE_KEYS = ["host", "template"]


@dataclass(frozen=True)
class TemplateTree:
    """How templates are formed and judged.

    A segment stays literal if ``min_urls`` different URLs share it at its node. A branch stands out
    from a chi-squared statistic of ``critical_value`` on; the default is the 1% level. Segments
    beyond ``max_depth`` fall under ``/**``. A template's purity is its share of bad labels after adding
    ``prior_labels`` that are bad with the share ``prior``, and from ``min_purity`` on it is blocked.
    """

    min_urls: int = 5
    critical_value: float = 6.63
    max_depth: int = 8
    prior: float = 0.1
    prior_labels: float = 3.0
    min_purity: float = 0.8

    def __post_init__(self) -> None:
        if (
            not 0 <= self.prior < self.min_purity <= 1
            or self.prior_labels <= 0
            or self.max_depth < 0
        ):
            raise ValueError(
                "The prior must have a positive weight and lie below min_purity, which is at most 1."
            )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    label_col: str | None = None,
    tree: TemplateTree = TemplateTree(),
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Add the ``FINDINGS`` on every page's URL. ``verdict`` is its rule's if one fits, else its template's.

    ``host`` follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case, and ``path``
    goes on from there up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    One of the ``rules (host, path, verdict)`` fits its host and all subdomains where the path starts
    with its own. The longest wins, in a tie that with the longer host and then ``block``; ``rule``
    is its host and path. A null path is an empty one, and a rule without a host or whose verdict is
    neither ``allow`` nor ``block`` is ignored.

    Templates learn from the boolean ``label_col``, which is true for a bad page, and where that is
    null or not given from the rules' verdicts. A repeated row counts its label again. Without labels
    a template is allowed. URLs of any length are read whole, and no rows give no rows.
    """
    label = col(label_col) if label_col else lit(None)
    host, path = (
        regexp_extract(text_or_empty(url_col), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    own = [
        col(f"`{name.replace('`', '``')}`")
        for name in pages.columns
        if name.lower() not in OUTPUT_COLUMNS
    ]
    parts = {
        "host": _ascii_lower(host),
        "path": path,
        "label": label.cast("boolean"),
        "id": col(id_col),
    }
    located = pages.select(struct(*own).alias("page"), *alias_columns(parts))

    def work() -> DataFrame:
        places = located.groupBy(*_URL_KEYS).agg(
            F.count("*").alias("pages"),
            F.count("label").alias("labels"),
            count_if("label").alias("bad"),
        )
        places = stage(places, "places")
        places = places.join(
            _match_longest_rules(places, rules), _URL_KEYS, "left"
        ).selectExpr(
            *_URL_KEYS,
            "rule",
            "verdict",
            "if(rule IS NULL, labels, pages) AS labels",
            f"bad + if(verdict = '{BLOCK}', pages - labels, 0) AS bad",
        )
        return _with_verdicts(
            _with_templates(stage(places, "labelled-places"), tree), tree
        )

    judged = conclude(pages.sparkSession, "url-verdicts", work)
    return lookup_join(located, judged, _URL_KEYS, by="id").select(
        "page.*", *OUTPUT_COLUMNS
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _match_longest_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, path, rule, verdict)`` where a rule fits.

    A URL looks up the beginnings of its path, at the lengths that its domains have rules of. So it
    never meets the rules that do not fit, however many a domain has.
    """
    rules = rules.filter(col("host").isNotNull() & col("verdict").isin(ALLOW, BLOCK))
    rules = rules.groupBy(
        _ascii_lower(col("host")).alias("domain"), text_or_empty("path").alias("start")
    )
    rules, most = stage_measured(
        rules.agg(F.max("verdict").alias("verdict")),
        "rules",
        names=F.max(size(split("domain", r"\."))),
    )
    lengths = rules.groupBy("domain").agg(collect_set(length("start")).alias("lengths"))
    endings = f"transform(sequence(1, {most['names'] or 1}), names -> substring_index(host, '.', -names))"
    domains = places.selectExpr(
        *_URL_KEYS, f"explode(array_distinct({endings})) AS domain"
    )
    starts = lookup_join(
        domains, stage(lengths, "rule-lengths"), ["domain"], "inner", by="path"
    ).selectExpr(
        *_URL_KEYS,
        "domain",
        "explode(transform(filter(lengths, n -> n <= length(path)), n -> left(path, n))) AS start",
    )
    fitting = lookup_join(starts, rules, ["domain", "start"], "inner", by="path")
    best = expr(
        "max(struct(length(domain || start), length(domain), domain || start AS rule, verdict))"
    )
    return (
        fitting.groupBy(*_URL_KEYS)
        .agg(best.alias("best"))
        .select(*_URL_KEYS, "best.rule", "best.verdict")
    )


def _label_count_aggs(owner: str) -> list[Column]:
    return [F.sum(count).alias(f"{owner}{count}") for count in ("labels", "bad")]


def _with_templates(places: DataFrame, tree: TemplateTree) -> DataFrame:
    """Walk all URLs down their host's tree as it grows, and add the ``template`` at which each one stops."""
    hosts = stage(places.groupBy("host").agg(*_label_count_aggs("node_")), "hosts")
    walking = lookup_join(places, hosts, ["host"], "inner", by="path").withColumn(
        "template", lit("")
    )
    # A literal asterisk is written as its escape, so that only wildcards have one.
    segments = split(replace("path", lit("*"), lit("%2A")), "/", tree.max_depth + 2)
    stopped = []
    for depth in range(1, tree.max_depth + 2):
        segment = get(segments, depth)
        goes_on = (
            segment.isNotNull() & (col("node_bad") > 0) & lit(depth <= tree.max_depth)
        )
        walking, measured = stage_measured(
            walking, f"depth-{depth}", going=count_if(goes_on)
        )
        template = concat("template", nvl2(segment, lit("/**"), lit("")))
        stopped.append(
            walking.filter(~goes_on).select(*places.columns, template.alias("template"))
        )
        if not measured["going"]:
            break
        walking = _descend_one_level(
            walking.filter(goes_on).withColumn("segment", segment), tree
        )
    return union_all(stopped)


def _descend_one_level(urls: DataFrame, tree: TemplateTree) -> DataFrame:
    """Move the URLs along their ``segment`` to a child node, which brings its own template and totals."""
    literals = (
        urls.groupBy(*_NODE_KEYS, "segment")
        .count()
        .filter(col("count") >= tree.min_urls)
    )
    shape = r"if(segment RLIKE r'\A\d++(\.\w++)?\z', '#', '?') || regexp_extract(segment, r'\.[A-Za-z]\w{1,4}\z', 0)"
    urls = lookup_join(
        urls, stage(literals, "literal-segments"), [*_NODE_KEYS, "segment"], by="path"
    )
    urls = urls.withColumn("branch", expr(f"nvl2(count, segment, {shape})")).drop(
        "segment", "count"
    )
    urls = stage(urls, "generalised-urls")

    branches = urls.groupBy(*_NODE_KEYS, "node_labels", "node_bad", "branch").agg(
        *_label_count_aggs("")
    )
    branches = stage(branches.withColumn("kind", _classify_branch(tree)), "branches")
    name = "CASE WHEN count(*) = 1 THEN min(branch) WHEN kind = 'usual' THEN '*' ELSE min(branch) || '|*' END"
    children = branches.groupBy(*_NODE_KEYS, "kind").agg(
        expr(name).alias("name"), *_label_count_aggs("node_")
    )
    ways = lookup_join(
        branches.select(*_NODE_KEYS, "kind", "branch"),
        children,
        [*_NODE_KEYS, "kind"],
        "inner",
        by="branch",
    )
    moved = lookup_join(
        urls.drop("node_labels", "node_bad"),
        stage(ways, "ways"),
        [*_NODE_KEYS, "branch"],
        "inner",
        by="path",
    )
    return moved.withColumn("template", concat_ws("/", "template", "name")).drop(
        "branch", "kind", "name"
    )


def _classify_branch(tree: TemplateTree) -> Column:
    """Siblings of one kind merge. The statistic is Pearson's, for the branch against the rest of its node."""
    labels, bad, all_labels, all_bad = (
        col(count).cast("double")
        for count in ("labels", "bad", "node_labels", "node_bad")
    )
    margins = labels * (all_labels - labels) * all_bad * (all_labels - all_bad)
    statistic = try_divide(
        all_labels * (bad * all_labels - all_bad * labels) ** 2, margins
    )
    band = expr(f"string(least({SHARE_BANDS} * bad DIV labels, {SHARE_BANDS - 1}))")
    return (
        when(labels == 0, "unlabelled")
        .when(statistic >= tree.critical_value, band)
        .otherwise("usual")
    )


def _with_verdicts(places: DataFrame, tree: TemplateTree) -> DataFrame:
    purity = (F.sum("bad") + tree.prior * tree.prior_labels) / (
        F.sum("labels") + tree.prior_labels
    )
    templates = stage(
        places.groupBy(*_NODE_KEYS).agg(purity.alias("purity")), "templates"
    )
    learned = when(col("purity") >= tree.min_purity, BLOCK).otherwise(ALLOW)
    judged = lookup_join(places, templates, _NODE_KEYS, "inner", by="path").withColumn(
        "template_verdict", learned
    )
    return judged.withColumn("verdict", coalesce("verdict", "template_verdict")).select(
        *OUTPUT_COLUMNS
    )
