"""URL filtering with a per-host tree of path templates, using only built-in functions.

Numbers and identifiers in paths are first replaced with wildcards. Each host's tree is then built
level by level. At each node, branches with too few labels, or whose bad-page rate does not differ
significantly from their siblings', are merged into one wildcard branch. Significant branches are
merged with siblings that have a similar rate. Merging branches also merges their subtrees. Each
leaf is a template, which is blocked if its smoothed bad-page rate is high. This generalises the
labels to unlabelled URLs.

All hosts are processed together using aggregates per normalised path (``shape``), so no task has to
hold an entire host.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    expr,
    floor,
    get,
    isnotnull,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    substring,
    try_divide,
    when,
    xxhash64,
)

from skyledger.llm.urls import ALLOW, BLOCK, Rule, host_of, path_of, match_longest_rule
from skyledger.sources.scratch import materialize

_IDENTIFIER = r"(?<![0-9A-Za-z-])(?=[A-Fa-f-]*+[0-9])[0-9A-Fa-f-]{16,}+(?![0-9A-Za-z])"
_WILDCARD, _ENDED = -1, -2


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for building template trees and blocking templates.

    A branch is significant if it has at least ``min_labels`` labels and its bad-page rate is more
    than ``significance`` standard errors from its siblings'. Rates are similar if they fall in the
    same one of ``bands`` equal-width bins. A template's rate is smoothed towards the global rate
    with a pseudocount of ``smoothing``, and it is blocked at or above ``min_purity``. ``levels`` is
    the maximum depth; the last level holds the remainder of the path.
    """

    min_labels: int = 5
    significance: float = 3.0
    bands: int = 3
    smoothing: float = 2.0
    min_purity: float = 0.75
    levels: int = 6


def _normalise_path(path: Column) -> Column:
    without_ids = regexp_replace(substring(path, 2, length(path)), _IDENTIFIER, "{id}")
    return regexp_replace(without_ids, "[0-9]+", "{n}")


def _label_totals() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("labelled", "bad")]


def _grow_tree_level(
    routes: DataFrame, level: int, tree: TemplateTreeConfig
) -> DataFrame:
    """Advance each route's ``node`` to the merged child branch for its next path segment."""
    routes = routes.withColumn("segment", get("segments", level))
    active_routes = routes.filter("segment IS NOT NULL")
    grouped = active_routes.groupingSets(
        [["node", "segment"], ["node"]], "node", "segment"
    )
    totals = grouped.agg(*_label_totals())
    counts = materialize(
        totals.filter(col("labelled") >= tree.min_labels), "url-branches"
    )
    parents = counts.filter("segment IS NULL").selectExpr(
        "node", "labelled AS n", "bad AS n_bad"
    )
    # Two-proportion chi-square test of a branch against its siblings, rearranged to avoid division.
    chi2_numerator = expr("pow(double(bad) * n - double(n_bad) * labelled, 2) * n")
    chi2_denominator = expr("double(labelled) * (n - labelled) * n_bad * (n - n_bad)")
    band = least(floor(col("bad") / col("labelled") * tree.bands), lit(tree.bands - 1))
    significant_branches = (
        counts.filter("segment IS NOT NULL")
        .join(parents, "node")
        .filter(chi2_numerator > tree.significance**2 * chi2_denominator)
        .select("node", "segment", band.alias("band"))
    )
    branch = coalesce(
        "band", when(col("segment").isNull(), _ENDED).otherwise(_WILDCARD)
    )
    joined = routes.join(significant_branches, ["node", "segment"], "left")
    return joined.withColumn("node", xxhash64("node", branch)).drop("segment", "band")


def _segment_name(level: int) -> Column:
    """Return the segment shared by a leaf's routes, or a ``{min..max}`` wildcard if they differ."""
    min_segment, max_segment = (
        agg_fn(get("segments", level)) for agg_fn in (F.min, F.max)
    )
    wildcard = concat(lit("{"), min_segment, lit(".."), max_segment, lit("}"))
    return when(min_segment == max_segment, min_segment).otherwise(wildcard)


def _build_templates(urls: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Map each ``host`` and ``shape`` to a ``template`` with its ``labelled`` count and ``purity``."""
    shapes = urls.groupBy("host", "shape").agg(
        count("is_bad").alias("labelled"), count_if("is_bad").alias("bad")
    )
    root_cols = {"node": xxhash64("host"), "segments": split("shape", "/", tree.levels)}
    routes = materialize(shapes.withColumns(root_cols), "url-routes")
    depth, labelled_count, bad_count = routes.agg(
        F.max(size("segments")), *_label_totals()
    ).first()
    for level in range(depth or 0):
        routes = materialize(_grow_tree_level(routes, level, tree), "url-routes")

    prior = bad_count / labelled_count if labelled_count else 0.0
    purity = try_divide(
        F.sum("bad") + tree.smoothing * prior, F.sum("labelled") + tree.smoothing
    )
    template = concat_ws("/", lit(""), *map(_segment_name, range(depth or 0)))
    leaves = routes.groupBy("node").agg(
        template.alias("template"),
        F.sum("labelled").alias("labelled"),
        purity.alias("purity"),
    )
    return routes.select("host", "shape", "node").join(
        materialize(leaves, "url-leaves"), "node"
    )


def classify_urls(
    pages: DataFrame,
    is_bad: Column | str,
    rules: Sequence[Rule] = (),
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    key: str = "page_id",
) -> DataFrame:
    """Classify each ``url`` by the longest matching rule, falling back to its template.

    ``is_bad`` is the row's label, or null if unlabelled. Returns ``key``, ``host``, ``path``, ``rule``
    (null if none matches), ``verdict``, ``template`` and ``purity`` (its smoothed bad-page rate).

    URLs that are null or lack ``://`` get an empty host and path and are classified as one group.
    Templates without labels are allowed, and those exactly at ``min_purity`` are blocked. Duplicate
    rows are each counted and classified. Paths are never truncated, and empty input produces
    no rows.
    """
    label = col(is_bad) if isinstance(is_bad, str) else is_bad
    parsed = pages.select(
        col(key).alias("key"),
        host_of("url").alias("host"),
        path_of("url").alias("path"),
        label.cast("boolean").alias("is_bad"),
    )
    urls = materialize(parsed.withColumn("shape", _normalise_path(col("path"))), "urls")
    is_blocked = (col("labelled") > 0) & (col("purity") >= tree.min_purity)
    matched_rule = match_longest_rule(col("host"), col("path"), rules)
    return urls.join(_build_templates(urls, tree), ["host", "shape"]).select(
        col("key").alias(key),
        "host",
        "path",
        matched_rule["rule"].alias("rule"),
        coalesce(
            matched_rule["verdict"], when(is_blocked, BLOCK).otherwise(ALLOW)
        ).alias("verdict"),
        "template",
        "purity",
    )


def is_junk_page(html: Column | str, min_words: int = 50) -> Column:
    """Derive a heuristic junk label from page content, for unlabelled crawls; null for null HTML.

    A page is junk if its visible text has fewer than ``min_words`` words, if fewer than 20% of its
    words are distinct, or if it has more symbols than words.
    """
    markup_pattern = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>"
    visible_text = regexp_replace(html, markup_pattern, " ")
    words = regexp_extract_all(visible_text, lit(r"\p{L}+"), 0)
    num_symbols = regexp_count(visible_text, lit(r"[!#$%&*@^|~]"))
    num_words = size(words)
    is_junk = (
        (num_words < min_words)
        | (5 * size(array_distinct(words)) < num_words)
        | (num_symbols > num_words)
    )
    return when(isnotnull(html), is_junk)
