"""Classify URLs by allow/block rules, falling back to host reputation when no rule matches.

Reputation is an empirical-Bayes estimate of the bad-page rate. A host's own outcomes update a beta prior
centred on the other hosts of its registered domain. The domain's prior is centred on the other domains of
its suffix, and the suffix's prior on the overall rate. The strength of each prior is estimated from the
variance between the groups at its level. As a result, a few bad pages do not get a host blocked, and an
unseen host inherits the estimate of its domain or suffix. Only built-in Spark functions are used.
"""

from itertools import pairwise
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citewell.functions.sql import is_in, named_aggregates
from citewell.functions.text import lower_ascii
from citewell.llm.corpus import read_table, unpack_rows
from citewell.llm.page_outcomes import label_pages, learn_term_weights
from citewell.llm.steps import checkpoint_frame
from citewell.operators.joins import join_per_key
from citewell.sources.control import collect_distinct_values, create_literal_df

# Common second-level domains under country-code TLDs, as in org.uk and com.br.
SECOND_LEVEL_DOMAINS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gouv",
    "gov",
    "mil",
    "ne",
    "net",
    "or",
    "org",
    "sch",
)
# The rules used by ``page_verdicts``, as (host, path, verdict).
CRAWL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
RULE_SCHEMA = "host string, path string, verdict string"

_LEVELS = ("everything", "suffix", "domain", "site")
# Minimum, default and maximum prior strength, in pages. The default applies when there is too little data.
_WEAKEST_PRIOR = 2.0
_USUAL_PRIOR = 10.0
_STRONGEST_PRIOR = 200.0


def _extract_url_part(url: str, group: int) -> str:
    return f"coalesce(regexp_extract({url}, '://([^/?#]*)([^?#]*)', {group}), '')"


def _extract_host(url: str) -> str:
    return lower_ascii(_extract_url_part(url, 1))


def _count_suffix_labels(site: str, suffixes: list[str]) -> str:
    """Build SQL counting the labels in the site's public suffix. The longest match wins, unless an exception rule matches."""

    def last_labels(num_labels: str) -> str:
        return f"substring_index({site}, '.', -({num_labels}))"

    default_count = rf"if({site} RLIKE r'(^|\.)({'|'.join(SECOND_LEVEL_DOMAINS)})\.[a-z]{{2}}$', 2, 1)"
    lengths = f"sequence(1, least({max((rule.count('.') + 1 for rule in suffixes), default=1)}, size(split({site}, '[.]'))))"
    exact, wildcard, exception = (
        f"array_max(filter({lengths}, n -> {is_in(candidate, suffixes)}))"
        for candidate in (
            last_labels("n"),
            f"'*.' || {last_labels('n - 1')}",
            f"'!' || {last_labels('n')}",
        )
    )
    return f"coalesce({exception} - 1, greatest({exact}, {wildcard}, {default_count}))"


def _with_levels(hosts: DataFrame, suffixes: list[str]) -> DataFrame:
    """Add each host's ``site`` (without user info, port or trailing dot), registered ``domain`` and ``suffix``."""
    is_ip_address = r"site RLIKE r'^([0-9.]+|\[.*\])$'"
    return (
        hosts.selectExpr(
            "*",
            r"regexp_replace(substring_index(host, '@', -1), r'\.?(:[0-9]*)?$', '') AS site",
        )
        .selectExpr("*", f"{_count_suffix_labels('site', suffixes)} AS labels")
        .selectExpr(
            "* EXCEPT (labels)",
            f"if({is_ip_address}, site, substring_index(site, '.', -1 - labels)) AS domain",
            f"if({is_ip_address}, '', substring_index(site, '.', -labels)) AS suffix",
            "true AS everything",
        )
    )


def _aggregate_page_counts(sites: DataFrame, *levels: str) -> DataFrame:
    return sites.groupBy(*levels).agg(
        *named_aggregates(pages="sum(pages)", bad="sum(bad)")
    )


def _estimate_prior_strength(sites: DataFrame, parent_level: str, level: str) -> float:
    """Estimate the beta-binomial prior strength, in pages, by the method of moments over all groups of a level."""
    parent_stats = (
        _aggregate_page_counts(sites, parent_level, level)
        .groupBy(parent_level)
        .agg(
            *named_aggregates(
                groups="count(*)",
                total="sum(pages)",
                rate="sum(bad) / sum(pages)",
                bad_squares="sum(bad * bad / pages)",
                page_squares="sum(pages * pages)",
            )
        )
    )
    # Under independence, the expected chi-square is groups - 1. The excess measures the intraclass correlation.
    excess = "(bad_squares - total * rate * rate) / (rate * (1 - rate)) - (groups - 1)"
    informative = parent_stats.where(
        "groups > 1 AND total > groups AND rate > 0 AND rate < 1"
    )
    (correlation,) = informative.selectExpr(
        f"try_divide(sum({excess}), sum(total - page_squares / total - (groups - 1)))"
    ).first()
    if correlation is None:
        return _USUAL_PRIOR
    return max(1 / max(correlation, 1 / (_STRONGEST_PRIOR + 1)) - 1, _WEAKEST_PRIOR)


class Reputation(NamedTuple):
    """Outcome counts per site, the overall bad-page rate, and the prior strength at each level."""

    sites: DataFrame
    overall_rate: float
    strengths: dict[str, float]
    suffixes: list[str]

    def rate(self, hosts: DataFrame, confidence: float) -> DataFrame:
        """Add each ``host``'s posterior mean ``bad_rate``, and a lower bound by normal approximation."""
        scored = _with_levels(hosts, self.suffixes)
        for level in _LEVELS[1:]:
            level_counts = _aggregate_page_counts(self.sites, level).toDF(
                level, f"{level}_pages", f"{level}_bad"
            )
            scored = join_per_key(scored, level_counts, [level], "left").fillna(
                0.0, level_counts.columns[1:]
            )

        scored = scored.withColumn("bad_rate", F.lit(self.overall_rate))
        for level, child_level in zip(_LEVELS[1:], (*_LEVELS[2:], None), strict=True):
            # Exclude the child level's pages from its own prior to avoid counting them twice.
            pages, bad = (
                F.col(f"{level}_{metric}")
                - (F.col(f"{child_level}_{metric}") if child_level else 0)
                for metric in ("pages", "bad")
            )
            weight = self.strengths[level] + pages
            scored = scored.withColumn(
                "bad_rate", (self.strengths[level] * F.col("bad_rate") + bad) / weight
            )

        stddev = F.sqrt(F.expr("bad_rate * (1 - bad_rate)") / (weight + 1))
        lower_bound = F.greatest(
            F.col("bad_rate") - NormalDist().inv_cdf(confidence) * stddev, F.lit(0.0)
        )
        return scored.select(
            *hosts.columns, "bad_rate", lower_bound.alias("bad_rate_bound")
        )


def learn_reputation(
    outcomes: DataFrame, public_suffixes: DataFrame | None = None
) -> Reputation:
    """Count outcomes (``url``, ``bad``) per host and fit the priors. Duplicates are counted; null outcomes are ignored.

    ``public_suffixes`` has one ``suffix`` per row, in Public Suffix List syntax: ``github.io``, ``*.ck`` or
    ``!www.ck``. A host's TLD, or one of ``SECOND_LEVEL_DOMAINS`` under a country code, also counts as a suffix.
    """
    suffixes = (
        []
        if public_suffixes is None
        else collect_distinct_values(public_suffixes, lower_ascii("suffix"))
    )
    # Project the outcome once and never filter on it, since it may be expensive to compute.
    host_counts = (
        outcomes.selectExpr(f"{_extract_host('url')} AS host", "int(bad) AS outcome")
        .groupBy("host")
        .agg(
            *named_aggregates(
                pages="double(count(outcome))", bad="double(sum(outcome))"
            )
        )
    )
    sites = checkpoint_frame(_with_levels(host_counts.where("pages > 0"), suffixes))
    (overall_rate,) = sites.selectExpr("coalesce(sum(bad) / sum(pages), 0D)").first()
    strengths = {
        level: _estimate_prior_strength(sites, parent_level, level)
        for parent_level, level in pairwise(_LEVELS)
    }
    return Reputation(sites, overall_rate, strengths, suffixes)


def _with_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``rules`` matching each host or its parent domains, highest precedence first."""
    valid_rules = rules.where("verdict IN ('allow', 'block')").selectExpr(
        f"{lower_ascii('host')} AS tail", "coalesce(path, '') AS path", "verdict"
    )
    (max_labels,) = valid_rules.selectExpr(
        "coalesce(max(array_size(split(tail, '[.]'))), 1)"
    ).first()
    host_suffixes = f"array_distinct(transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n)))"
    precedence_key = "struct(length(tail || path), verdict, length(tail), path, tail || path AS rule)"
    matched_rules = (
        hosts.selectExpr("host", f"explode({host_suffixes}) AS tail")
        .join(valid_rules, "tail")
        .groupBy("host")
        .agg(
            *named_aggregates(rules=f"sort_array(collect_set({precedence_key}), false)")
        )
    )
    return hosts.join(matched_rules, "host", "left")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    reputation: Reputation,
    max_bad_rate: float = 0.3,
    confidence: float = 0.95,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``bad_rate`` and ``bad_rate_bound`` to rows with a ``url``.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains if its path is a prefix of the
    URL's path. The longest match wins, and block wins ties. A null rule path matches all paths. Rules with
    no host, or with a verdict other than allow or block, are ignored. If no rule matches, a URL is blocked
    when its host's bad-page rate exceeds ``max_bad_rate`` at the given confidence level.

    URLs that are null or have no ``://`` get an empty host and path, and all share one reputation.
    If there are no outcomes, only rules can block. Each row is classified independently, including
    duplicates. Other columns pass through unless their names collide with an output column.
    """
    parsed = pages.selectExpr(
        "struct(*) AS row",
        f"{_extract_host('url')} AS host",
        f"{_extract_url_part('url', 2)} AS path",
    )
    hosts = checkpoint_frame(parsed.select("host").distinct())
    scored_hosts = checkpoint_frame(
        reputation.rate(_with_rules(hosts, rules), confidence)
    )
    enriched = parsed.join(scored_hosts, "host").withColumn(
        "winner",
        F.expr("get(filter(rules, fitting -> startswith(path, fitting.path)), 0)"),
    )
    return unpack_rows(
        enriched,
        host="host",
        path="path",
        rule="winner.rule",
        verdict=f"coalesce(winner.verdict, if(bad_rate_bound > {max_bad_rate}, 'block', 'allow'))",
        bad_rate="bad_rate",
        bad_rate_bound="bad_rate_bound",
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each crawled page, using ``CRAWL_RULES`` and how closely its host's pages resemble bad documents."""
    pages, docs, labels = (
        read_table(spark, data_dir, name) for name in ("pages", "documents", "labels")
    )
    reputation = learn_reputation(label_pages(pages, learn_term_weights(docs, labels)))
    return classify_urls(
        pages.select("page_id", "url"),
        create_literal_df(spark, CRAWL_RULES, RULE_SCHEMA),
        reputation,
    ).drop("url")
