"""URL filtering by allow/block rules and host reputation, using only built-in Spark functions.

Reputation is a hierarchical model. A host's share of bad pages is beta-distributed around that of
its registered domain, a domain's around that of its public suffix, and a suffix's around the global
share. Prior strengths are estimated from the labels (empirical Bayes). A host with few labels is
therefore shrunk towards its prior, while one with many is scored mostly on its own labels.
"""

import math
from collections.abc import Collection
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atalaya.llm import urls
from atalaya.operators.joins import LookupTable, lookup_join
from atalaya.sources.scratch import materialize

RULES_SCHEMA = "host string, path string, verdict string"

# Hierarchy levels from coarsest to finest. The global level, "web", is the implicit root.
_HOST_LEVELS = ("suffix", "domain", "machine")
# Bounds on the prior strength, as a pseudo-count of labelled pages.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: DataFrame,
    max_bad_share: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = urls.PUBLIC_SUFFIXES,
) -> DataFrame:
    """Assign each page (``page_id``, ``url``) a ``verdict`` of allow or block.

    A rule matches pages on its host or any subdomain whose path starts with the rule's path. The
    longest matching rule applies and is reported in ``rule``; ties go to the longer host, then to
    block. If no rule matches, a page is blocked when its host's share of bad pages exceeds
    ``max_bad_share`` with posterior probability ``confidence``. ``labels`` holds the training
    data, with columns ``url`` and boolean ``is_bad``.

    The result also has ``host``, ``path``, the posterior mean ``bad_share`` and its lower bound
    ``bad_share_low``. URLs that are null or lack ``://`` all map to the empty host. Null labels
    and rules with a null field are ignored, and labels are not deduplicated. If there are no
    labels, only rules can block a page.
    """
    parsed_pages = pages.select(
        "page_id",
        urls.extract_host("url").alias("host"),
        urls.extract_path("url").alias("path"),
    )
    hosts = materialize(parsed_pages.select("host").distinct())
    reputation = compute_host_reputation(hosts, labels, confidence, suffixes)
    host_lookup = reputation.join(_collect_rules_by_host(hosts, rules), "host", "left")

    matched_rule = F.get(
        F.filter("rules", lambda rule: F.startswith("path", rule.path)), 0
    )
    reputation_verdict = F.when(
        F.col("bad_share_low") > max_bad_share, "block"
    ).otherwise("allow")
    enriched_pages = lookup_join(parsed_pages, host_lookup, ["host"]).withColumn(
        "fitting", matched_rule
    )
    return enriched_pages.select(
        "page_id",
        "host",
        "path",
        F.concat("fitting.host", "fitting.path").alias("rule"),
        F.coalesce("fitting.verdict", reputation_verdict).alias("verdict"),
        "bad_share",
        "bad_share_low",
    )


def compute_host_reputation(
    hosts: DataFrame,
    labels: DataFrame,
    confidence: float = 0.95,
    suffixes: Collection[str] = urls.PUBLIC_SUFFIXES,
) -> DataFrame:
    """Return the posterior mean and lower bound of the share of bad pages for each ``host``.

    To avoid double counting, each level of the hierarchy excludes the labels that are counted at
    the host's next finer level.
    """
    label_counts = (
        labels.filter(F.col("is_bad").isNotNull())
        .groupBy(urls.extract_host("url").alias("host"))
        .agg(F.count("*").alias("pages"), F.count_if("is_bad").alias("bad"))
    )
    label_counts = materialize(_with_host_levels(label_counts, suffixes))

    def sum_counts(level: str) -> list[Column]:
        return [
            F.zeroifnull(F.sum(name)).alias(f"{level}_{name}")
            for name in ("pages", "bad")
        ]

    global_counts = label_counts.agg(*sum_counts("web")).first().asDict()
    lookups = [
        LookupTable(label_counts.groupBy(level).agg(*sum_counts(level)), [level])
        for level in _HOST_LEVELS
    ]

    def with_counts(df: DataFrame) -> DataFrame:
        for lookup in lookups:
            df = lookup.join(df, "left")
        return df.fillna(0).withColumns(
            {name: F.lit(total) for name, total in global_counts.items()}
        )

    strengths = (
        _estimate_prior_strengths(with_counts(label_counts))
        if global_counts["web_pages"]
        else {}
    )
    hosts = with_counts(_with_host_levels(hosts.select("host"), suffixes))
    hosts = hosts.withColumn("bad_share", F.lit(0.5))
    for level, child_level in zip(("web", *_HOST_LEVELS), (*_HOST_LEVELS, None)):
        page_count, bad_count = (
            F.col(f"{level}_{name}")
            - (F.col(f"{child_level}_{name}") if child_level else 0)
            for name in ("pages", "bad")
        )
        # Cap the prior strength according to the number of labels it was estimated from.
        max_strength = F.col("web_pages") - F.col(f"{level}_pages") + _WEAKEST_PRIOR
        strength = F.least(F.lit(strengths.get(level, _WEAKEST_PRIOR)), max_strength)
        posterior = (strength * F.col("bad_share") + bad_count) / (
            strength + page_count
        )
        hosts = hosts.withColumns(
            {"bad_share": posterior, "evidence": strength + page_count}
        )
    hosts = hosts.selectExpr(
        "*", "bad_share * evidence AS a", "(1 - bad_share) * evidence AS b"
    )
    lower_bound = beta_quantile(F.col("a"), F.col("b"), 1 - confidence)
    return hosts.select("host", "bad_share", lower_bound.alias("bad_share_low"))


def beta_quantile(alpha: Column, beta: Column, probability: float) -> Column:
    """Approximate a beta distribution quantile from the first three cumulants of its log-odds.

    This Cornish-Fisher expansion is accurate to within 0.03 for shape parameters of at least 1.
    Shape parameters below 1/2 are clamped to 1/2.
    """
    z = NormalDist().inv_cdf(probability)
    (a1, a2, a3), (b1, b2, b3) = (
        _polygammas(F.greatest(x, F.lit(0.5))) for x in (alpha, beta)
    )
    log_odds = a1 - b1 + z * F.sqrt(a2 + b2) + (z * z - 1) / 6 * (a3 - b3) / (a2 + b2)
    return 1 / (1 + F.exp(-log_odds))


def _polygammas(x: Column) -> tuple[Column, Column, Column]:
    """Approximate digamma and its first two derivatives using digamma(x + 1) ~ ln(x + 1/2)."""
    shifted = x + 0.5
    return F.ln(shifted) - x**-1, shifted**-1 + x**-2, -(shifted**-2) - 2 * x**-3


def _with_host_levels(hosts: DataFrame, suffixes: Collection[str]) -> DataFrame:
    return hosts.withColumn("machine", urls.normalize_hostname("host")).withColumns(
        {
            "domain": urls.registered_domain("machine", suffixes),
            "suffix": urls.public_suffix("machine", suffixes),
        }
    )


def _estimate_prior_strengths(label_counts: DataFrame) -> dict[str, float]:
    """Estimate each level's beta-binomial prior strength (alpha + beta) from its overdispersion.

    This is Kleinman's moment estimator (1973), pooled over all parents: the squared deviations of
    groups from their parent exceed the binomial variance in proportion to 1 / (strength + 1).
    """
    sums = []
    for parent, level in zip(("web", *_HOST_LEVELS), _HOST_LEVELS):
        page_count = F.col(f"{level}_pages")
        parent_count = F.col(f"{parent}_pages")
        share = F.col(f"{level}_bad") / page_count
        parent_share = F.col(f"{parent}_bad") / parent_count
        binomial_var = (
            parent_share * (1 - parent_share) * (1 - page_count / parent_count)
        )
        # A group has one row per host, so weight each row by its share of the group's pages.
        weight = F.col("pages") / page_count
        sums.append(
            F.sum(weight * (page_count * (share - parent_share) ** 2 - binomial_var))
        )
        sums.append(F.sum(weight * binomial_var * (page_count - 1)))
    sums = label_counts.agg(*sums).first()

    def estimate_strength(excess: float | None, scale: float | None) -> float:
        if not scale:
            return _WEAKEST_PRIOR
        estimate = scale / excess - 1 if excess > 0 else math.inf
        return min(max(estimate, _WEAKEST_PRIOR), _STRONGEST_PRIOR)

    return dict(zip(_HOST_LEVELS, map(estimate_strength, sums[::2], sums[1::2])))


def _collect_rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules for each host and its parent domains, highest precedence first."""
    rules = rules.select("host", "path", "verdict").dropna()
    max_depth = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    host_suffixes = F.array(
        *(F.substring_index("host", ".", -n) for n in range(1, max_depth + 1))
    )
    rule = F.struct(
        (F.length("host") + F.length("path")).alias("length"),
        F.length("host").alias("host_length"),
        "verdict",
        "host",
        "path",
    )
    matched_rules = lookup_join(
        hosts.withColumn("ending", F.explode(F.array_distinct(host_suffixes))),
        rules.select(F.col("host").alias("ending"), rule.alias("rule")),
        ["ending"],
    )
    return matched_rules.groupBy("host").agg(
        F.sort_array(F.collect_set("rule"), False).alias("rules")
    )
