"""Tests for URL filtering rules and host reputation. All URLs are synthetic."""

import numpy as np
from pyspark.sql.functions import col

from chargelake.llm import duckdb_sql, queries
from chargelake.llm.url_filter import beta_lower_bound, filter_urls
from tests.llm.support import collect_checked_records, add_conflicting_columns
from tests.support.compare import assert_matches_sql, assert_rows_equal, collect_records
from tests.support.rows import make_dataframe

OUTCOME_SCHEMA = "url string, bad boolean"


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    long_path = "/es/" + "x" * 100_000
    cases = [
        (
            "https://A.Example.ORG/en/12?x=/es/",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/en/2#top", "example.org", "/en/2", "org/", "allow"),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        (
            f"x://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        ("http://a.org?u=http://b.com/de/", "a.org", "", None, "allow"),
        ("http://É.com:80/de/\n1", "É.com:80", "/de/\n1", None, "allow"),
        *[("http://com/de/", "com", "/de/", "com/de/", "block")] * 2,
        *((url, "", "", None, "allow") for url in (None, "", "example.org/es/")),
    ]
    pages = add_conflicting_columns(
        make_dataframe(
            spark, "page_id bigint, url string", [(None, case[0]) for case in cases]
        ),
        "rule",
    )
    result = collect_checked_records(
        filter_urls(
            pages, make_dataframe(spark, OUTCOME_SCHEMA, []), queries.URL_RULES
        ),
        "host",
    )
    assert_rows_equal(
        [
            [row[name] for name in ("url", "host", "path", "rule", "verdict")]
            for row in result
        ],
        cases,
    )


def test_sparse_hosts_use_domain_prior_and_high_volume_hosts_override_it(any_session):
    counts = {
        f"{subdomain}.good{i}.co.uk": (1, 19) for i in range(12) for subdomain in "ab"
    }
    counts |= {f"{subdomain}.spam.co.uk": (19, 1) for subdomain in "abcdef"}
    counts |= {
        "once.good0.co.uk": (1, 0),
        "taken.good1.co.uk": (180, 10),
        "once.spam.co.uk": (1, 0),
    }
    labels = {
        host: [True] * n_bad + [False] * n_good + [None]
        for host, (n_bad, n_good) in counts.items()
    }
    outcomes = [(f"http://{host}/", label) for host in labels for label in labels[host]]
    expected = {
        "once.good0.co.uk": "allow",
        "new.good2.co.uk": "allow",
        "unknown.example": "allow",
        "taken.good1.co.uk": "block",
        "once.spam.co.uk": "block",
        "a.spam.co.uk": "block",
    }
    pages = make_dataframe(
        any_session, "url string", [(f"https://{host}/page",) for host in expected]
    )
    result = {
        row["host"]: row
        for row in collect_records(
            filter_urls(pages, make_dataframe(any_session, OUTCOME_SCHEMA, outcomes))
        )
    }
    assert {host: row["verdict"] for host, row in result.items()} == expected
    assert (
        result["new.good2.co.uk"]["bad_share"]
        < result["once.good0.co.uk"]["bad_share"]
        < 0.5
    )


def test_beta_lower_bound_approximates_simulated_quantile(spark):
    shape_params = [
        (0.1, 5.0),
        (1.0, 1.0),
        (2.0, 30.0),
        (20.0, 2.0),
        (400.0, 300.0),
        (9.0, 0.5),
    ]
    params_df = make_dataframe(spark, "alpha double, beta double", shape_params)
    for alpha, beta, bound in params_df.select(
        "*", beta_lower_bound(col("alpha"), col("beta"), 0.95)
    ).collect():
        assert (
            abs(
                bound
                - np.quantile(np.random.default_rng(0).beta(alpha, beta, 200_000), 0.05)
            )
            < 0.015
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_urls(
            make_dataframe(spark, "url string", []),
            make_dataframe(spark, OUTCOME_SCHEMA, [(None, True)]),
        ).count()
        == 0
    )


def test_query_applies_production_rules(spark, sample_dir):
    result_df = queries.url_verdicts(spark, sample_dir)
    rule_verdicts_df = result_df.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_matches_sql(rule_verdicts_df, sample_dir, duckdb_sql.URL_RULE_VERDICTS)
