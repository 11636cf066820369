"""URL filtering by explicit rules, falling back to an empirical Bayes host reputation when no rule matches.

The bad-page rate of each suffix, registered domain and host is modelled as a beta distribution. Each group's
prior comes from the rest of its parent group, and between-group variance is estimated per level from all labels.
A host with few or no labels is shrunk towards its domain, while one with many is dominated by its own labels.
"""

import string
from collections.abc import Sequence
from statistics import NormalDist
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    expr,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from chargelake.llm.columns import carried, null_to_empty, unpack_results
from chargelake.operators.hot_keys import look_up
from chargelake.operators.staging import stage_with_metrics

# Common two-label public suffixes. Pass a complete list as `suffixes` for wider coverage.
TWO_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "org.uk",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Bounds on the intraclass correlation, equivalent to a prior sample size of 2 to 200 labelled pages.
_LEAST_CORRELATION = 1 / 201
_MOST_CORRELATION = 1 / 3


class Rule(NamedTuple):
    """An allow or block rule matching a host and its subdomains, for paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Add `host`, `path`, the longest matching `rule`, `verdict`, `bad_share` and `bad_share_bound` for each `url`.

    `outcomes` has a `url` and a boolean `bad` per labelled page. If no rule matches, a page is blocked when the
    lower posterior bound of its host's bad-page rate, at the given confidence, exceeds `max_bad_share`.

    A URL that is null or lacks `://` gets an empty host and path; URL length is unlimited. Null labels are
    ignored and duplicate labels each count; with no labels, only rules can block. Block rules win ties between
    rules of equal length. Each page is classified by its URL alone, so null ids and duplicate rows are safe.
    Other columns pass through unless they share a name with an output column. Empty input produces empty output.
    """
    parsed = pages.select(
        carried(pages), url_host().alias("host"), _extract_url_part(2).alias("path")
    )
    labelled = outcomes.select(url_host().alias("host"), "bad")
    observations = labelled.unionByName(parsed.select("host"), allowMissingColumns=True)
    posteriors = compute_host_posteriors(observations, suffixes)
    reputations = posteriors.select(
        "host",
        expr("alpha / (alpha + beta) AS bad_share"),
        beta_lower_bound(col("alpha"), col("beta"), confidence).alias(
            "bad_share_bound"
        ),
    )

    reputation_verdict = when(
        col("bad_share_bound") > max_bad_share, "block"
    ).otherwise("allow")
    scored = look_up(parsed, reputations, ["host"]).withColumn(
        "fitting", _longest_matching_rule(rules)
    )
    verdict_columns = {
        "rule": col("fitting.rule"),
        "verdict": coalesce("fitting.verdict", reputation_verdict),
    }
    return unpack_results(
        scored.withColumns(verdict_columns),
        "host",
        "path",
        "rule",
        "verdict",
        "bad_share",
        "bad_share_bound",
    )


def url_host() -> Column:
    """Extract the part of `url` between the first `://` and the path, query or fragment, lowercasing ASCII letters."""
    return translate(
        _extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )


def compute_host_posteriors(
    observations: DataFrame, suffixes: Sequence[str] = TWO_LABEL_SUFFIXES
) -> DataFrame:
    """Compute the posterior `alpha` and `beta` of each host's bad-page rate from (`host`, `bad`) rows."""
    counts = observations.groupBy("host").agg(
        count_if("bad").alias("bad"), count_if(~col("bad")).alias("good")
    )
    hosts = stage_with_metrics(
        counts.withColumns(_extract_domain_and_suffix(suffixes)),
        bad=F.sum("bad"),
        good=F.sum("good"),
    )

    def sum_counts_by(*keys: str) -> DataFrame:
        return hosts.rows.groupBy(*keys).agg(
            F.sum("bad").alias("bad"), F.sum("good").alias("good")
        )

    global_posterior = {
        "alpha": lit(1.0 + (hosts.metrics["bad"] or 0)),
        "beta": lit(1.0 + (hosts.metrics["good"] or 0)),
    }
    by_suffix = _apply_shrinkage(
        sum_counts_by("suffix").withColumns(global_posterior), "suffix"
    )
    by_domain = _apply_shrinkage(
        look_up(sum_counts_by("suffix", "domain"), by_suffix, ["suffix"]), "domain"
    )
    return _apply_shrinkage(look_up(hosts.rows, by_domain, ["domain"]), "host")


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return a beta distribution's one-sided lower bound at `confidence`, using Paulson's cube-root approximation.

    If a shape parameter is too small for the approximation, the bound is conservatively low.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = greatest(beta, lit(0.25))
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    spread = sqrt(a * (1 - b) ** 2 + b * (1 - a) ** 2 - z * z * a * b)
    odds = (
        alpha
        / beta
        * (((1 - a) ** 2 - z * z * a) / ((1 - a) * (1 - b) + z * spread)) ** 3
    )
    return when(1 - a > z * sqrt(a), odds / (1 + odds)).otherwise(0.0)


def _apply_shrinkage(groups: DataFrame, key: str) -> DataFrame:
    """Replace the parent's posterior (`alpha`, `beta`) with each group's own, shrunk towards the parent.

    A group's counts are first subtracted from its parent's to avoid double counting. The correlation is a method-of-moments
    estimate, based on the between-group variance not explained by sampling noise or uncertainty about the parent.
    """
    leave_out_total = "(alpha - bad + beta - good)"
    groups = groups.selectExpr(
        key,
        "bad",
        "good",
        f"greatest((alpha - bad) / {leave_out_total}, 1e-9) AS mean",
        f"1 / ({leave_out_total} + 1) AS doubt",
    )
    page_count = col("bad") + col("good")
    mean = col("mean")
    uncertainty = col("doubt")
    variance = mean * (1 - mean)
    excess_factor = (1 - 1 / page_count) * (1 - uncertainty)
    staged = stage_with_metrics(
        groups,
        excess=F.sum(
            when(
                page_count > 1,
                (col("bad") / page_count - mean) ** 2 - variance * (1 - excess_factor),
            )
        ),
        most=F.sum(when(page_count > 1, variance * excess_factor)),
    )
    estimate = (
        round(staged.metrics["excess"] / staged.metrics["most"], 6)
        if staged.metrics["most"]
        else 1.0
    )
    correlation = min(max(estimate, _LEAST_CORRELATION), _MOST_CORRELATION)
    prior_strength = 1 / (correlation + (1 - correlation) * uncertainty) - 1
    return staged.rows.select(
        key,
        (prior_strength * mean + col("bad")).alias("alpha"),
        (prior_strength * (1 - mean) + col("good")).alias("beta"),
    )


def _extract_url_part(group: int) -> Column:
    return regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)


def _extract_domain_and_suffix(suffixes: Sequence[str]) -> dict[str, Column]:
    """Extract a host's registered `domain` and public `suffix`. Each IP address is its own domain under one shared suffix."""
    hostname = regexp_replace(substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", "")
    is_ip = hostname.rlike(r"\A([0-9.]+|\[.*\])\z")
    tld, last_two, last_three = (
        substring_index(hostname, ".", -label_count) for label_count in (1, 2, 3)
    )
    domain = (
        when(is_ip, concat(lit("/"), hostname))
        .when(last_two.isin(*suffixes), last_three)
        .otherwise(last_two)
    )
    return {
        "domain": domain,
        "suffix": when(is_ip, "/")
        .when(last_two.isin(*suffixes), last_two)
        .otherwise(tld),
    }


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")
    matches = (
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (
                -len(rule.host + rule.path),
                rule.verdict != "block",
                rule,
            ),
        )
    )
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))
