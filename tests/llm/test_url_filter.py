"""Tests for URL filtering by rules and host reputation. The hosts are synthetic."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from atalaya.llm import queries, urls
from atalaya.llm.url_filter import RULES_SCHEMA, beta_quantile, filter_urls
from tests.llm.corpora import table, write_corpus
from tests.support import assert_same_rows, make_dataframe, collect_rows

URL_CASES = {
    "https://A.Example.COM/en/x?q#f": (
        "a.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "ftp://net/fr/a://b": ("net", "/fr/a://b", "net/fr/", "block"),
    "http://É.net/es": ("É.net", "/es", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    f"x://{'a.' * 20_000}net/es/": (f"{'a.' * 20_000}net", "/es/", "net/es/", "block"),
}


def test_applies_longest_matching_rule_without_python_udfs(
    spark, tmp_path, executed_plans
):
    pages = [(None, url) for url in URL_CASES] * 2
    actual_df = queries.url_verdicts(spark, write_corpus(tmp_path, pages=pages))
    assert_same_rows(
        actual_df.select("host", "path", "rule", "verdict"), [*URL_CASES.values()] * 2
    )
    assert not re.search("EvalPython|InPandas|InArrow", executed_plans())


def test_extracts_registered_domain_and_public_suffix(spark):
    expected = {
        "a.b.example.co.uk": ("example.co.uk", "co.uk"),
        "me@www.example.org.:8080": ("example.org", "org"),
        "192.0.2.1:80": ("192.0.2.1", ""),
        "localhost": ("localhost", "localhost"),
    }
    hosts_df = make_dataframe(spark, "host string", zip(expected))
    hostname = urls.normalize_hostname("host")
    actual_df = hosts_df.select(
        urls.registered_domain(hostname), urls.public_suffix(hostname)
    )
    assert collect_rows(actual_df) == list(expected.values())


def test_beta_quantiles_approximate_sample_quantiles(spark):
    shapes = [
        (1.0, 1.0),
        (2.0, 1.0),
        (1.0, 9.0),
        (3.5, 2.0),
        (40.0, 1.0),
        (900.0, 300.0),
    ]
    sample_beta = np.random.default_rng(1).beta
    shapes_df = make_dataframe(spark, "a double, b double", shapes)
    actual_df = shapes_df.select(beta_quantile(F.col("a"), F.col("b"), 0.05))
    expected = [np.quantile(sample_beta(*shape, 200_000), 0.05) for shape in shapes]
    assert [value for (value,) in collect_rows(actual_df)] == pytest.approx(
        expected, abs=0.03
    )


def test_host_inherits_domain_reputation_until_it_has_enough_observations(
    spark, as_if_large
):
    sample_binomial = np.random.default_rng(2).binomial
    domain_bad_rates = {f"good{n}.test": 0.05 + n / 100 for n in range(12)} | {
        "bad.test": 0.95
    }
    host_counts = {
        f"h{n}.{domain}": (sample_binomial(30, bad_rate), 30)
        for domain, bad_rate in domain_bad_rates.items()
        for n in range(8)
    }
    host_counts |= {"unlucky.good0.test": (2, 2), "rogue.good1.test": (29, 30)}
    host_counts |= {"lucky.bad.test": (0, 1)}
    outcomes = [
        (f"http://{host}/{n}", bool(n < bad_count))
        for host, (bad_count, page_count) in host_counts.items()
        for n in range(page_count)
    ]
    expected = {
        "unseen.bad.test": "block",
        "lucky.bad.test": "block",
        "rogue.good1.test": "block",
        "pardoned.bad.test": "allow",
        "unlucky.good0.test": "allow",
        "unseen.good2.test": "allow",
        "nowhere.invalid": "allow",
    }
    actual_df = filter_urls(
        table(spark, "pages", [(1, f"http://{host}/") for host in expected]),
        make_dataframe(
            spark,
            "url string, is_bad boolean",
            [*outcomes, (None, True), ("x://y", None)],
        ),
        make_dataframe(
            spark,
            RULES_SCHEMA,
            [("pardoned.bad.test", "/", "allow"), ("test", None, "block")],
        ),
        max_bad_share=0.3,
    )
    assert dict(collect_rows(actual_df.select("host", "verdict"))) == expected
