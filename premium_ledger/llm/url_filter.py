"""Allow or block URLs using explicit rules, falling back to the labels of URLs with the same template.

Each host's paths form a prefix tree with one level per segment. Numbers, hashes and slugs are replaced
with wildcards first. Then, from the root down, sibling branches with indistinguishable labels are merged
into one wildcard, so their subtrees pool their label counts. Each leaf is a template, which is rejected
if its smoothed bad-label rate is high. Each level takes a few aggregations across all hosts, so the tree
of a very large host is never materialised on a single node.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premium_ledger.llm.frames import sanitize_text
from premium_ledger.operators.keyed import lookup
from premium_ledger.session import pin

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# A slug of four or more words, a hash, or a number.
VARIABLE_PART_PATTERN = r"(?<=/)(?:[^/.-]++-){3}[^/.]++|[0-9a-fA-F]{16,}+|[0-9]++"
NODE_KEYS = ["host", "template"]


@dataclass(frozen=True)
class TreeSettings:
    """Settings for learning URL templates.

    ``min_labels`` is the number of labels required to keep a branch separate or to reject a template.
    ``smoothing`` is a pseudo-count of labels. The deepest level treats the rest of the path as one segment.
    """

    min_labels: int = 5
    min_z_score: float = 2.0
    smoothing: float = 2.0
    reject_from: float = 0.8
    levels: int = 8


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and path, both empty if the URL lacks ``://``. Only A-Z in the host are lowercased."""
    host, path = (
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return F.translate(host, ASCII_UPPERCASE, ASCII_UPPERCASE.lower()).alias(
        "host"
    ), path.alias("path")


def longest_matching_rule(
    host: Column, path: Column, rules: Mapping[str, str]
) -> Column:
    """Return the longest matching ``host/path-prefix`` rule. A rule's host also matches its subdomains.

    Ties are broken lexicographically.
    """
    candidates = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        domain, slash, path_prefix = rule.partition("/")
        is_match = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            slash + path_prefix
        )
        candidates.append(F.when(is_match, rule))
    return F.coalesce(*candidates, F.lit(None).cast("string"))


def host_has_word(url: Column, words: Sequence[str]) -> Column:
    """Return true if any of ``words`` is a word in the hostname, otherwise null (unlabelled, never false)."""
    return F.when(
        F.arrays_overlap(
            F.split(parse_host_and_path(url)[0], "[^a-z]+"), F.lit(list(words))
        ),
        True,
    )


def _sum_label_counts(
    df: DataFrame, keys: Sequence[str], target: str, source: str = "own"
) -> DataFrame:
    """Sum ``<source>_labels`` and ``<source>_bad`` by ``keys`` into ``<target>_labels`` and ``<target>_bad``."""
    sums = (
        F.sum(f"{source}_{suffix}").alias(f"{target}_{suffix}")
        for suffix in ("labels", "bad")
    )
    return df.groupBy(*keys).agg(*sums)


def _should_keep_branch(settings: TreeSettings) -> Column:
    """Keep a branch with enough labels, unless a two-proportion z-test finds it similar to its siblings."""
    n_labels = F.col("branch_labels")
    n_bad = F.col("branch_bad")
    sibling_labels = F.col("parent_labels") - n_labels
    sibling_bad = F.col("parent_bad") - n_bad
    pooled_rate = F.col("parent_bad") / F.col("parent_labels")
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (1 / n_labels + F.try_divide(F.lit(1), sibling_labels))
    )
    rate_diff = F.abs(n_bad / n_labels - F.try_divide(sibling_bad, sibling_labels))
    is_significant = rate_diff > settings.min_z_score * F.sqrt(variance)
    return (n_labels >= settings.min_labels) & (
        (sibling_labels < settings.min_labels) | is_significant
    )


def _extend_templates(
    shapes: DataFrame, depth: int, settings: TreeSettings
) -> DataFrame:
    """Append the path segment at ``depth``, or a wildcard, to each ``template``."""
    shapes = shapes.withColumn("segment", F.get("segments", depth))
    labelled = shapes.filter(F.col("segment").isNotNull() & (F.col("own_labels") > 0))
    branches = _sum_label_counts(labelled, [*NODE_KEYS, "segment"], "branch")
    literal_branches = (
        lookup(
            branches,
            _sum_label_counts(branches, NODE_KEYS, "parent", source="branch"),
            NODE_KEYS,
            "inner",
        )
        .filter(_should_keep_branch(settings))
        .select(*NODE_KEYS, "segment", F.col("segment").alias("step"))
    )
    next_segment = F.when(F.col("segment").isNotNull(), F.coalesce("step", F.lit("*")))
    return (
        lookup(shapes, literal_branches, [*NODE_KEYS, "segment"])
        .withColumn("template", F.concat_ws("/", "template", next_segment))
        .drop("segment", "step")
    )


def learn_templates(
    urls: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Learn ``template``, ``template_labels`` and ``purity`` per ``host`` and ``shape`` from ``is_bad``.

    A template's bad-label rate is smoothed towards the rate for the rest of its host, which is in turn
    smoothed towards the global rate, capped at 0.5.
    """
    shapes = pin(
        urls.groupBy("host", "shape")
        .agg(
            F.count("is_bad").alias("own_labels"), F.count_if("is_bad").alias("own_bad")
        )
        .withColumns(
            {"segments": F.split("shape", "/", settings.levels), "template": F.lit("")}
        )
    )
    max_depth = F.max(F.size("segments"))
    n_levels, total_labels, total_bad = shapes.agg(
        max_depth, F.sum("own_labels"), F.sum("own_bad")
    ).first()
    for depth in range(n_levels or 0):
        shapes = pin(_extend_templates(shapes, depth, settings))

    def smooth_rate(n_bad: Column, n_labels: Column, prior: Column | float) -> Column:
        return (n_bad + settings.smoothing * prior) / (n_labels + settings.smoothing)

    templates = _sum_label_counts(shapes, NODE_KEYS, "template")
    n_labels = F.col("template_labels")
    n_bad = F.col("template_bad")
    global_prior = min(total_bad / total_labels, 0.5) if total_labels else 0.0
    host_prior = smooth_rate(
        F.col("host_bad") - n_bad, F.col("host_labels") - n_labels, global_prior
    )
    purities = lookup(
        templates,
        _sum_label_counts(templates, ["host"], "host", source="template"),
        "host",
    ).select(
        *NODE_KEYS, n_labels, smooth_rate(n_bad, n_labels, host_prior).alias("purity")
    )
    return lookup(shapes.select(*NODE_KEYS, "shape"), purities, NODE_KEYS)


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    is_bad: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for each row.

    ``rules`` maps each rule to ``ALLOW`` or ``BLOCK``. A URL that matches a rule takes both its verdict and
    its label from that rule. Other URLs are labelled by ``is_bad``, an expression on ``pages`` that is null
    for unlabelled rows, and take the verdict of their template.

    Null and malformed URLs get an empty host and path. Duplicate rows are each counted and returned,
    other columns are ignored, and empty input gives empty output.
    """
    matched_rule = longest_matching_rule(F.col("host"), F.col("path"), rules)
    is_block_rule = F.col("rule").isin(
        [rule for rule, verdict in rules.items() if verdict == BLOCK]
    )
    segments = F.array_remove(
        F.split(F.regexp_replace("path", VARIABLE_PART_PATTERN, "*"), "/"), ""
    )
    label = (F.lit(None) if is_bad is None else is_bad).cast("boolean")
    urls = (
        pages.select(
            "page_id", *parse_host_and_path(sanitize_text("url")), label.alias("is_bad")
        )
        .withColumns({"rule": matched_rule, "shape": F.array_join(segments, "/")})
        .withColumn(
            "is_bad", F.when(F.isnull("rule"), F.col("is_bad")).otherwise(is_block_rule)
        )
    )
    has_enough_labels = F.col("template_labels") >= settings.min_labels
    is_rejected = has_enough_labels & (F.col("purity") >= settings.reject_from)
    is_blocked = F.when(F.isnull("rule"), is_rejected).otherwise(is_block_rule)
    return lookup(urls, learn_templates(urls, settings), ["host", "shape"]).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.when(is_blocked, BLOCK).otherwise(ALLOW).alias("verdict"),
        "template",
        "purity",
    )
