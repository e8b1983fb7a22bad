"""Classify URLs using explicit rules and host reputation scores. Everything runs in the JVM."""

import re
import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from importlib.resources import files
from statistics import NormalDist
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.llm.common import stage, stage_with_count, stage_with_aggregates
from playlytics.operators.frames import broadcast_if_small, total
from playlytics.operators.skew import salted_join, salted_joins

_LEVELS = ("suffix", "domain", "site")

# Lower and upper bounds on prior strength, as a pseudo-count of pages.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class Rule:
    """An allow or block rule matching a lowercase ``host`` (including subdomains) and a ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    labelled_pages: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_share: float = 0.3,
    confidence: float = 0.95,
    suffixes: Sequence[str] | None = None,
) -> DataFrame:
    """Classify each page as allowed or blocked based on its ``url``.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``bad_share`` and ``bad_share_bound``.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches, a
    page is blocked when its host's share of bad pages exceeds ``max_bad_share`` at the given
    ``confidence``. The share is estimated from ``labelled_pages``, which has a ``url`` and a boolean
    ``bad``. Estimates are smoothed hierarchically: a host towards its registered domain, a domain
    towards its suffix, and a suffix towards the global share. ``suffixes`` are rules in Public Suffix
    List format and default to ``public_suffixes()``.

    URLs that are null or lack ``://`` get an empty host and path and the global reputation. Labelled
    pages with no host or a null ``bad`` are ignored; with no labelled pages, only rules can block.
    Rows are not deduplicated, and other columns are ignored.
    """
    suffix_label_count = _count_suffix_labels(
        public_suffixes() if suffixes is None else suffixes
    )
    labelled = _parse_urls(labelled_pages, "bad", suffix_label_count).filter(
        F.isnotnull("bad") & (F.col("site") != "")
    )
    site_counts, totals = stage_with_aggregates(
        labelled.groupBy(*_LEVELS).agg(
            F.count_if("bad").alias("bad"), F.count("*").alias("pages")
        ),
        bad=total("bad"),
        pages=total("pages"),
    )
    global_beta = _beta_params(
        F.lit(totals["bad"] + 1.0), F.lit(totals["pages"] - totals["bad"] + 1.0)
    )
    parsed = stage(_parse_urls(pages, "page_id", suffix_label_count))
    scored = salted_joins(
        parsed, *_estimate_reputations(site_counts, global_beta), how="left"
    )

    # Unseen hosts fall back to the prior of the most specific level that has labelled pages.
    beta = F.coalesce(
        "site_belief",
        "domain_belief",
        "suffix_belief",
        _prior_from_parent(global_beta, _WEAKEST_PRIOR),
    )
    scored = scored.select(
        "page_id",
        "host",
        "path",
        _longest_matching_rule(rules).alias("fit"),
        beta.alias("belief"),
    )
    lower_bound = _beta_lower_bound(F.col("belief"), confidence)
    return scored.select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        F.coalesce(
            "fit.verdict",
            F.when(lower_bound > max_bad_share, "block").otherwise("allow"),
        ).alias("verdict"),
        _beta_mean(F.col("belief")).alias("bad_share"),
        lower_bound.alias("bad_share_bound"),
    )


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the host and path from a URL.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    """
    host, path = [
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    ]
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def public_suffixes() -> list[str]:
    """Load the rules from the bundled Public Suffix List, including private domains."""
    lines = (
        files("playlytics.llm")
        .joinpath("public_suffix_list.dat")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    return [
        line.split()[0] for line in lines if line.strip() and not line.startswith("//")
    ]


def _count_suffix_labels(suffixes: Sequence[str]) -> Column:
    """Count the labels in the public suffix of ``site``.

    Exception rules take precedence, followed by the longest matching rule. The default is one label.
    """
    rule_groups = defaultdict(set)
    for rule in suffixes:
        prefix, name = re.fullmatch(r"(!|\*\.|)(.*)", rule).groups()
        encoded = [
            part if part.isascii() else "xn--" + part.encode("punycode").decode()
            for part in name.split(".")
        ]
        rule_groups[prefix, len(encoded)] |= {name, ".".join(encoded)}
    exceptions, matches = [], [F.lit(1)]
    for (prefix, depth), names in rule_groups.items():
        # Build the IN list as a SQL string to send thousands of names to the JVM in one call.
        is_listed = F.expr(
            f"substring_index(site, '.', {-depth}) IN ({', '.join(map(repr, sorted(names)))})"
        )
        if prefix == "!":
            exceptions.append(F.when(is_listed, depth - 1))
        elif prefix:
            matches.append(
                F.when(
                    is_listed
                    & (F.substring_index("site", ".", -depth) != F.col("site")),
                    depth + 1,
                )
            )
        elif depth > 1:
            matches.append(F.when(is_listed, depth))
    return F.coalesce(*exceptions, F.array_max(F.array(*matches)))


def _parse_urls(
    df: DataFrame, passthrough_col: str, suffix_label_count: Column
) -> DataFrame:
    """Parse each ``url`` into ``host``, ``path``, ``site``, ``suffix`` and ``domain``.

    ``site`` is the host without user info, port or trailing dot.
    """
    host, path = host_and_path("url")
    df = df.select(passthrough_col, host.alias("host"), path.alias("path"))
    df = df.withColumn(
        "site",
        F.regexp_replace(F.substring_index("host", "@", -1), r"\.?(:\d*)?\z", ""),
    )
    df = df.withColumn("labels", suffix_label_count)

    def take_last_labels(count: Column) -> Column:
        return F.call_function("substring_index", F.col("site"), F.lit("."), -count)

    is_ip_address = F.col("site").rlike(r"^(\[|[\d.]+\z)")
    suffix = F.when(is_ip_address, "").otherwise(take_last_labels(F.col("labels")))
    domain = F.when(is_ip_address, F.col("site")).otherwise(
        take_last_labels(F.col("labels") + 1)
    )
    return df.withColumns(
        {"suffix": F.when(F.col("site") != "", suffix), "domain": domain}
    ).drop("labels")


def _estimate_reputations(
    site_counts: DataFrame, global_beta: Column
) -> list[tuple[DataFrame, str]]:
    """Return, for each level, a table of beta parameters for the share of bad pages and its join key.

    Sites store their posterior. Domains and suffixes store the prior for their children.
    """
    tables, parents = [], None
    for depth, level in enumerate(_LEVELS):
        groups = site_counts.groupBy(*_LEVELS[: depth + 1]).agg(
            F.sum("bad").alias("bad"), F.sum("pages").alias("pages")
        )
        parent_level = _LEVELS[depth - 1]
        groups = (
            salted_join(groups, parents, parent_level)
            if depth
            else groups.withColumn("parent", global_beta)
        )
        groups, group_count = stage_with_count(groups)
        prior = _prior_from_parent(F.col("parent"), _estimate_prior_strength(groups))
        if depth:
            tables.append(
                (
                    parents.select(parent_level, prior.alias(f"{parent_level}_belief")),
                    parent_level,
                )
            )
        posterior = _beta_params(
            prior["bad"] + F.col("bad"), prior["good"] + F.col("pages") - F.col("bad")
        )
        parents = broadcast_if_small(
            groups.select(level, posterior.alias("parent")), group_count
        )
    return [*tables, (parents.toDF("site", "site_belief"), "site")]


def _estimate_prior_strength(groups: DataFrame) -> float:
    """Estimate prior strength, as a pseudo-count of pages, from the overdispersion of the groups.

    Uses the beta-binomial method of moments, measuring overdispersion as the covariance between
    the labels of two pages in the same group.
    """
    share = _beta_mean(F.col("parent"))
    bad = F.col("bad")
    pages = F.col("pages")
    cross_products = (
        (bad - pages * share) ** 2 - bad * (1 - share) ** 2 - (pages - bad) * share**2
    )
    aggregates = total(cross_products / (pages - 1)), total(pages * share * (1 - share))
    covariance, variance = groups.filter(pages > 1).agg(*aggregates).first()
    if not variance:
        return _WEAKEST_PRIOR
    return (
        min(max(variance / covariance - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR)
        if covariance > 0
        else _STRONGEST_PRIOR
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    host = F.concat(F.lit("."), "host")
    path = F.col("path")
    matches = [
        F.when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.struct(
                F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    return F.coalesce(*matches, F.lit(None).cast("struct<rule string, verdict string>"))


def _beta_params(bad: Column, good: Column) -> Column:
    return F.struct(bad.alias("bad"), good.alias("good"))


def _beta_mean(params: Column) -> Column:
    return params["bad"] / (params["bad"] + params["good"])


def _prior_from_parent(parent: Column, strength: float) -> Column:
    """Build a prior with the parent's mean, capping ``strength`` at the parent's pseudo-count."""
    pseudo_count = F.least(F.lit(strength), parent["bad"] + parent["good"])
    return _beta_params(
        pseudo_count * _beta_mean(parent), pseudo_count * (1 - _beta_mean(parent))
    )


def _beta_lower_bound(params: Column, confidence: float) -> Column:
    """Return a lower quantile of a beta distribution using a moment-matched normal approximation."""
    mean = _beta_mean(params)
    stddev = F.sqrt(mean * (1 - mean) / (params["bad"] + params["good"] + 1))
    return F.greatest(mean - NormalDist().inv_cdf(confidence) * stddev, F.lit(0.0))
