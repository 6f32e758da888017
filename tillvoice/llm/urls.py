"""Classify pages using URL rules and host trust scores from the link graph.

Trust propagates from allowed hosts along outgoing links, and distrust from blocked hosts along
incoming links. Based on Gyöngyi et al., "Combating web spam with TrustRank" (2004), and Krishnan
and Raj, "Web spam detection with Anti-Trust Rank" (2006). Only DataFrame functions are used.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    translate,
    when,
)

from tillvoice.operators.joins import skew_join
from tillvoice.operators.skew import HotKeys
from tillvoice.sources.workspace import IterationMaterializer, materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Captures the host of an href. Relative links point to the page's own host and are ignored.
_HREF_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)
_CHECKPOINT_INTERVAL = 5


class UrlRule(NamedTuple):
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    threshold: float = 0.25,
    damping: float = 0.85,
    steps: int = 20,
) -> DataFrame:
    """Classify each page as allowed or blocked, using its `url` and the links in all pages' `html`.

    The longest matching rule wins. The fractions of a host's pages that rules allow and block seed
    its trust and distrust scores. A page with no matching rule is blocked if its host's distrust
    exceeds its trust by more than `threshold`, where 1 is the seed score of a fully blocked host.
    The graph also includes edges in both directions between a subdomain and its parent domain.

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, `trust` and `distrust`. A URL that is null
    or has no ``://`` has an empty host and path, and is allowed. Null HTML has no links. Null and
    duplicate ids are passed through. Ties between rules of equal length go to the longer host, and
    then to the blocking rule.
    """
    urls = materialize(
        _with_matching_rule(pages.select("page_id", _extract_host(), _path()), rules)
    )
    fractions = (
        avg(col("ruling").eqNullSafe(label).cast("double")) for label in (ALLOW, BLOCK)
    )
    seeds = urls.where("host != ''").groupBy("host").agg(*fractions)
    seeds = materialize(seeds.toDF("host", "trust", "distrust"))
    edges = extract_host_links(pages).union(_build_parent_domain_edges(seeds))
    host_scores = compute_host_trust(edges, seeds, damping, steps)

    scored_urls = skew_join(urls, host_scores, on="host", spread_by=["page_id", "path"])
    is_distrusted = col("distrust") - col("trust") > threshold
    verdict = coalesce("ruling", when(is_distrusted, BLOCK).otherwise(ALLOW)).alias(
        "verdict"
    )
    return scored_urls.fillna(0.0, ["trust", "distrust"]).select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return an edge from each page's `source` host to each `target` host it links to."""
    targets = array_distinct(regexp_extract_all("html", lit(_HREF_HOST_PATTERN)))
    links = pages.select(_extract_host(), explode(targets).alias("target")).where(
        "host != ''"
    )
    return links.select(
        col("host").alias("source"), _ascii_lower(col("target")).alias("target")
    )


def compute_host_trust(
    edges: DataFrame, seeds: DataFrame, damping: float, steps: int
) -> DataFrame:
    """Return `trust` and `distrust` for each `host` reached from `seeds` in `steps` iterations.

    The scores are personalised PageRanks over the forward and reversed `edges`, on the same scale
    as the seeds: a host's score is its seed plus `damping` times the sum of its neighbours' scores,
    each divided by that neighbour's out-degree. Duplicate edges and self-loops are ignored.
    """
    transitions = _build_transitions(edges)
    keys = ["walk", "host"]
    hot_keys = HotKeys.of(transitions, keys)
    transitions = transitions.withColumn("salt", hot_keys.one_piece(["to"]))
    seed_scores = seeds.unpivot("host", ["trust", "distrust"], "walk", "score").where(
        "score > 0"
    )
    scores = seed_scores = seed_scores.select(*keys, "score")

    materializer = IterationMaterializer()
    for step in range(1, steps + 1):
        joined = transitions.join(
            scores.withColumn("salt", hot_keys.every_piece()), [*keys, "salt"]
        )
        contributions = joined.select(
            "walk", "to", damping * col("score") / col("degree")
        )
        scores = (
            seed_scores.union(contributions)
            .groupBy(keys)
            .agg(F.sum("score").alias("score"))
        )
        if step % _CHECKPOINT_INTERVAL == 0 or step == steps:
            scores = materializer.store(scores)
    return (
        scores.groupBy("host")
        .pivot("walk", ["trust", "distrust"])
        .sum("score")
        .fillna(0.0)
    )


def _build_transitions(edges: DataFrame) -> DataFrame:
    """Build the (`host`, `to`) transitions of each `walk`, with the host's out-degree as `degree`."""
    distinct_edges = materialize(edges.where("source != target").distinct())
    forward = distinct_edges.select(lit("trust"), "source", "target")
    transitions = forward.union(
        distinct_edges.select(lit("distrust"), "target", "source")
    )
    transitions = transitions.toDF("walk", "host", "to")
    degrees = transitions.groupBy("walk", "host").agg(count("*").alias("degree"))
    return materialize(
        skew_join(
            transitions, degrees, on=["walk", "host"], spread_by="to", how="inner"
        )
    )


def _build_parent_domain_edges(hosts: DataFrame) -> DataFrame:
    """Build bidirectional edges along each host's chain of parent domains, excluding the TLD."""
    # IP addresses have no parent domain, and domain names are limited to 253 characters.
    domains = hosts.where(
        col("host").rlike(r"\.[a-z][a-z0-9-]*$") & (length("host") <= 253)
    )
    domains = domains.withColumn("labels", size(split("host", r"\."))).where(
        "labels > 2"
    )
    levels = domains.select("host", explode(sequence(lit(3), "labels")).alias("labels"))
    edges = levels.selectExpr(
        "substring_index(host, '.', -labels) AS child",
        "substring_index(host, '.', 1 - labels) AS parent",
    )
    return edges.union(edges.select("parent", "child"))


def _with_matching_rule(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    def match_rule(rule: UrlRule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        url_matches = host_matches & col("path").startswith(rule.path)
        return when(url_matches, lit([rule.host + rule.path, rule.verdict]))

    ranked_rules = sorted(
        rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r.verdict != BLOCK)
    )
    best_match = coalesce(
        *map(match_rule, ranked_rules), lit(None).cast("array<string>")
    )
    return urls.withColumns({"rule": best_match[0], "ruling": best_match[1]})


def _extract_url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)


def _extract_host() -> Column:
    return _ascii_lower(_extract_url_part(1)).alias("host")


def _path() -> Column:
    return _extract_url_part(2).alias("path")


def _ascii_lower(column: Column) -> Column:
    return translate(column, string.ascii_uppercase, string.ascii_lowercase)
