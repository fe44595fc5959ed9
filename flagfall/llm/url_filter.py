"""Filter URLs with explicit rules and a per-host path-template tree, using only DataFrame operations.

A site's junk pages tend to share a few path patterns, such as ``/tag/*`` or ``/user/{n}/likes``. The tree
finds those patterns level by level, so a few labelled pages can classify all pages of a template.

Pages are first counted by host and masked path. Every later step is a sum over those counts or a window
over at most eleven rows, so even a host with a third of the crawl doesn't cause partition skew.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    format_string,
    get,
    lag,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
)

from flagfall.llm.tables import (
    left_join_results,
    materialize_for_join,
    materialize_and_cleanup,
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_RATE_STEPS = 10


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Return the text after the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased. Empty if missing."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the text after the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Block rules win ties."""
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule.name), rule.verdict == "block", rule),
            reverse=True,
        )
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )


def is_junk_page(html: Column) -> Column:
    """Cheaply flag pages whose visible text is under 200 characters or over 8% symbols. Null for null HTML."""
    markup_pattern = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>"

    def is_junk_text(visible_text: Column) -> Column:
        return (length(visible_text) < 200) | (
            regexp_count(visible_text, lit("[#*$%&|!]")) > 0.08 * length(visible_text)
        )

    return transform(array(regexp_replace(html, markup_pattern, "")), is_junk_text)[0]


@dataclass(frozen=True)
class PathTemplateFilter:
    rules: Sequence[UrlRule] = ()
    depth: int = 6
    """Maximum tree depth. The last level treats the remainder of a longer path as one segment."""
    min_pages: int = 5
    """Segments with fewer pages under them are treated as variables and grouped in the wildcard branch ``*``."""
    min_labels: int = 5
    """Branches with fewer labelled pages are never merged, as there is too little evidence to compare them."""
    max_z_score: float = 2.0
    """Sibling branches merge unless their bad-page rates differ by more than this many standard errors."""
    smoothing: float = 5.0
    """Pseudo-count for smoothing a template's bad-page rate towards its host's, and the host's towards ``prior``."""
    prior: float = 0.2
    max_bad_share: float = 0.7

    def judge(self, pages: DataFrame, bad: Column) -> DataFrame:
        """Add ``host``, ``path``, ``template``, ``bad_share``, ``rule`` and ``verdict`` to every row.

        ``bad`` labels a page as true, false or null (unknown). If a rule matches, its verdict is used as both
        the page's label and its result. Any other page is blocked if its template's smoothed ``bad_share``
        exceeds ``max_bad_share``.

        URLs that are null or lack ``://`` get an empty host and path and are scored as one group. Duplicate
        rows are kept and counted individually. Existing columns with the six output names are replaced, and
        all others are preserved. Empty input produces an empty result.
        """
        host = extract_host(col("url"))
        path = extract_path(col("url"))
        rule = longest_matching_rule(self.rules, col("host"), col("path"))
        labelled_pages = pages.select(
            host.alias("host"), path.alias("path"), bad.alias("bad")
        )
        label = coalesce(rule["verdict"] == "block", col("bad"))
        count_aggs = [
            count("*").alias("pages"),
            count(label).alias("labelled"),
            count_if(label).alias("bad"),
        ]
        path_counts = self._grow_tree(
            materialize_and_cleanup(
                labelled_pages.groupBy("host", self._segments().alias("segments")).agg(
                    *count_aggs
                )
            )
        )

        join_key = struct("host", self._segments().alias("segments"))
        path_scores = self._score(path_counts).select(
            struct("host", "segments").alias("shape"), "template", "bad_share"
        )
        scored_pages = left_join_results(
            pages.withColumns({"host": host, "path": path}), join_key, path_scores
        )
        template_verdict = when(
            col("bad_share") > self.max_bad_share, "block"
        ).otherwise("allow")
        return scored_pages.withColumns(
            {
                "rule": rule["name"],
                "verdict": coalesce(rule["verdict"], template_verdict),
            }
        )

    def _segments(self) -> Column:
        """Mask long hexadecimal ids and numbers in the path, then split it into segments."""
        masked_path = regexp_replace(
            regexp_replace("path", "[0-9a-fA-F-]{16,}", "{id}"), "[0-9]+", "{n}"
        )
        return split(btrim(masked_path, lit("/")), "/", self.depth)

    def _grow_tree(self, path_counts: DataFrame) -> DataFrame:
        """Assign a ``template`` to each masked path. Merged branches share their subtrees at deeper levels."""
        (n_levels,) = path_counts.agg(F.max(size("segments"))).first()
        path_counts = path_counts.withColumn("template", lit(""))
        for level in range(n_levels or 0):
            path_counts = path_counts.withColumn("segment", get("segments", level))
            branches = _sum_page_counts(
                path_counts.filter(col("segment").isNotNull()),
                "host",
                "template",
                "segment",
            )
            branch_names = materialize_for_join(
                self._merge_siblings(branches.filter(col("pages") >= self.min_pages))
            )
            template_segment = when(
                col("segment").isNotNull(), coalesce("branch", lit("*"))
            )
            path_counts = path_counts.join(
                branch_names, ["host", "template", "segment"], "left"
            )
            path_counts = materialize_and_cleanup(
                path_counts.withColumn(
                    "template", concat_ws("/", "template", template_segment)
                ).drop("segment", "branch")
            )
        return path_counts

    def _merge_siblings(self, branches: DataFrame) -> DataFrame:
        """Return each branch's name after merging: its own segment, or ``{first..last}`` of its merged group.

        Siblings are bucketed by bad-page rate in steps of 0.1. Adjacent buckets are then merged unless a
        two-proportion z-test finds a significant difference.
        """
        bad_rate = try_divide("bad", "labelled")
        rate_bucket = when(
            col("labelled") >= self.min_labels,
            F.round(bad_rate * _RATE_STEPS).cast("int"),
        )
        branches = branches.withColumn("pool", rate_bucket)
        segment_bounds = [
            F.min("segment").alias("first"),
            F.max("segment").alias("last"),
        ]
        buckets = _sum_page_counts(
            branches.filter(col("pool").isNotNull()),
            "host",
            "template",
            "pool",
            more=segment_bounds,
        )

        rate_window = Window.partitionBy("host", "template").orderBy("pool")
        prev_bad = lag("bad").over(rate_window)
        prev_labelled = lag("labelled").over(rate_window)
        pooled_rate = (col("bad") + prev_bad) / (col("labelled") + prev_labelled)
        standard_error = sqrt(
            pooled_rate * (1 - pooled_rate) * (1 / col("labelled") + 1 / prev_labelled)
        )
        buckets = buckets.withColumn(
            "apart",
            bad_rate - prev_bad / prev_labelled > self.max_z_score * standard_error,
        )
        buckets = buckets.withColumn("merger", count_if("apart").over(rate_window))
        group_window = Window.partitionBy("host", "template", "merger")
        first_segment = F.min("first").over(group_window)
        last_segment = F.max("last").over(group_window)
        merged_name = when(
            first_segment != last_segment,
            format_string("{%s..%s}", first_segment, last_segment),
        )
        bucket_names = buckets.select(
            "host", "template", "pool", merged_name.alias("merged")
        )
        named_branches = branches.join(
            bucket_names, ["host", "template", "pool"], "left"
        )
        return named_branches.select(
            "host", "template", "segment", coalesce("merged", "segment").alias("branch")
        )

    def _score(self, path_counts: DataFrame) -> DataFrame:
        def smooth_bad_rate(prior: Column) -> Column:
            return (col("bad") + self.smoothing * prior) / (
                col("labelled") + self.smoothing
            )

        host_rates = _sum_page_counts(path_counts, "host").select(
            "host", smooth_bad_rate(lit(self.prior)).alias("host_share")
        )
        template_counts = _sum_page_counts(path_counts, "host", "template").join(
            materialize_for_join(host_rates), "host"
        )
        template_rates = template_counts.select(
            "host", "template", smooth_bad_rate(col("host_share")).alias("bad_share")
        )
        return path_counts.join(
            materialize_for_join(template_rates), ["host", "template"]
        )


def _sum_page_counts(
    df: DataFrame, *group_keys: str, more: Sequence[Column] = ()
) -> DataFrame:
    return df.groupBy(*group_keys).agg(
        *[F.sum(name).alias(name) for name in ("pages", "labelled", "bad")], *more
    )
