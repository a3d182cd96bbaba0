"""Tests for URL filtering. All hosts, pages and outcomes are synthetic."""

import math
import random
from statistics import NormalDist

import numpy as np
import pytest

from citewell.llm.page_outcomes import (
    held_out_accuracy,
    label_pages,
    learn_term_weights,
)
from citewell.llm.urls import (
    CRAWL_RULES,
    RULE_SCHEMA,
    classify_urls,
    learn_reputation,
    page_verdicts,
)
from tests.checks import assert_same_rows, rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_conflicting_columns,
    words,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
PAGES_SCHEMA = "page_id long, url string, html string"


def make_labeled_pages(spark, host_counts: dict[str, tuple[int, int]]):
    pages = [
        (f"http://{host}/{n}", n < bad)
        for host, (bad, total) in host_counts.items()
        for n in range(total)
    ]
    return table(
        spark, [*pages, ("http://unlabelled.org/", None)], "url string, bad boolean"
    )


def urls(spark, raw_urls):
    return with_conflicting_columns(
        table(spark, [(url, "stale") for url in raw_urls], "url string, host string")
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "https://Example.COM/en/a?x=/#y",
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?to=/en/", "example.com", "", None, "allow"),
        (
            "ftp://É.net/fr/http://b.com/",
            "É.net",
            "/fr/http://b.com/",
            "net/fr/",
            "block",
        ),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        (
            "http://tie.org/\n" + "x" * 200_000,
            "tie.org",
            "/\n" + "x" * 200_000,
            "tie.org",
            "block",
        ),
        (
            "http://" + "a." * 50_000 + "net/es/",
            "a." * 50_000 + "net",
            "/es/",
            "net/es/",
            "block",
        ),
        *[
            (url, "", "", None, "allow")
            for url in ("example.com/en/", "", "://", None, None)
        ],
    ]
    edge_case_rules = [
        ("TIE.org", None, "allow"),
        ("tie.org", "", "block"),
        (None, "/", "block"),
        ("net", "/", None),
    ]
    rules = table(spark, [*CRAWL_RULES, *CRAWL_RULES, *edge_case_rules], RULE_SCHEMA)
    empty_reputation = learn_reputation(make_labeled_pages(spark, {}))
    classified_df = classify_urls(
        urls(spark, [row[0] for row in expected]), rules, empty_reputation
    ).where("row = 'untouched'")
    assert_same_rows(
        rows(classified_df, "url", "host", "path", "rule", "verdict"), expected
    )
    assert rows(classify_urls(urls(spark, []), rules, empty_reputation)) == []


def test_host_rates_shrink_towards_domain_prior(spark):
    host_counts = {f"h{n}.fine{n % 10}.org": (n % 3, 20) for n in range(50)}
    host_counts |= {f"h{n}.farm.co.uk": (18 + n % 3, 20) for n in range(8)} | {
        "a.shop.co.uk": (1, 60)
    }
    host_counts |= {
        "unlucky.fine0.org": (1, 1),
        "rotten.fine1.org": (70, 80),
        "ruled.farm.co.uk": (20, 20),
    }
    reputation = learn_reputation(make_labeled_pages(spark, host_counts))
    expected_verdicts = {
        "unlucky.fine0.org": "allow",
        "me@rotten.fine1.org.:8080": "block",
        "new.farm.co.uk": "block",
        "new.shop.co.uk": "allow",
        "ruled.farm.co.uk": "allow",
        "10.0.0.1": "allow",
    }
    rules = table(spark, [("ruled.farm.co.uk", "/", "allow")], RULE_SCHEMA)
    classified_df = classify_urls(
        urls(spark, [f"https://{host}/" for host in expected_verdicts]),
        rules,
        reputation,
    )
    assert dict(rows(classified_df, "host", "verdict")) == expected_verdicts

    def sum_counts(suffix: str) -> np.ndarray:
        return sum(
            (
                np.array(counts)
                for host, counts in host_counts.items()
                if host.endswith(suffix)
            ),
            np.zeros(2),
        )

    rate = np.divide(*sum_counts(""))
    suffixes = ["org", "fine0.org", "unlucky.fine0.org", "none below"]
    for strength, parent, child in zip(
        reputation.strengths.values(), suffixes, suffixes[1:], strict=False
    ):
        bad, total = sum_counts(parent) - sum_counts(child)
        rate = (strength * rate + bad) / (strength + total)
    assert dict(rows(classified_df, "host", "bad_rate"))[
        "unlucky.fine0.org"
    ] == pytest.approx(rate)


def test_recovers_prior_strength(spark):
    rng = np.random.default_rng(0)
    host_counts = {
        f"h{n}.d{n % 5}.org": (rng.binomial(30, rng.beta(4, 12)), 30)
        for n in range(1500)
    }
    strengths = learn_reputation(make_labeled_pages(spark, host_counts)).strengths
    assert strengths["site"] == pytest.approx(16, rel=0.2)
    assert strengths["domain"] > 100


def test_bad_rate_bound_matches_reference_for_every_host(spark):
    rng = random.Random(5)
    domains = [
        (suffix, f"d{domain}.{suffix}")
        for suffix in ("org", "org.uk", "uk", "com.br")
        for domain in range(6)
    ]
    levels = {
        f"h{n}.{domain}": (suffix, domain, f"h{n}.{domain}")
        for suffix, domain in domains
        for n in range(4)
    }
    host_counts = {
        host: tuple(sorted((rng.randrange(9), rng.randint(1, 30))))
        for host in rng.sample(sorted(levels), 60)
    }
    reputation = learn_reputation(make_labeled_pages(spark, host_counts))

    def lower_bound(host_levels: tuple) -> float:
        rate = sum(bad for bad, _ in host_counts.values()) / sum(
            total for _, total in host_counts.values()
        )
        for depth, strength in enumerate(reputation.strengths.values()):
            level_counts = [
                counts
                for host, counts in host_counts.items()
                if len(set(levels[host]) & set(host_levels)) == depth + 1
            ]
            weight = strength + sum(total for _, total in level_counts)
            rate = (strength * rate + sum(bad for bad, _ in level_counts)) / weight
        return max(
            rate
            - NormalDist().inv_cdf(0.95) * math.sqrt(rate * (1 - rate) / (weight + 1)),
            0.0,
        )

    classified_df = classify_urls(
        urls(spark, [f"http://{host}/" for host in levels]),
        table(spark, [], RULE_SCHEMA),
        reputation,
    )
    expected = [
        (
            host,
            lower_bound(host_levels),
            "block" if lower_bound(host_levels) > 0.3 else "allow",
        )
        for host, host_levels in levels.items()
    ]
    assert_same_rows(rows(classified_df, "host", "bad_rate_bound", "verdict"), expected)
    assert {verdict for *_, verdict in expected} == {"allow", "block"}


def test_longest_public_suffix_determines_registered_domain(spark):
    domains = {
        "a.charity.org.uk": "charity.org.uk",
        "b.spam.org.uk": "spam.org.uk",
        "www.org.example": "org.example",
        "docs.ana.pages.example": "ana.pages.example",
        "x.bo.eu.pages.example": "bo.eu.pages.example",
        "www.shop.any.ck": "shop.any.ck",
        "m.www.ck": "www.ck",
        "localhost": "localhost",
        "10.0.0.1": "10.0.0.1",
    }
    suffixes = table(
        spark,
        zip(["Pages.example", "eu.pages.example", "*.ck", "!www.ck", None]),
        "suffix string",
    )
    sites = learn_reputation(
        make_labeled_pages(spark, dict.fromkeys(domains, (0, 1))), suffixes
    ).sites
    assert dict(rows(sites, "host", "domain")) == domains


@pytest.fixture(scope="module")
def labelled(spark):
    """Return documents and labels, where a synthetic insult or a run of symbols marks a document as bad."""
    rng = random.Random(6)
    markers = ["", "", "", "", "", " pills", " Blork", " buy$$$"]
    texts = [" ".join(words(rng, 20)) + markers[doc_id % 8] for doc_id in range(400)]
    label_rows = [
        (doc_id, int(doc_id % 8 != 7), int(doc_id % 8 == 6)) for doc_id in range(400)
    ]
    label_rows += [
        (400, 0, None),
        (401, None, None),
        (None, 0, 1),
        (9999, 0, 1),
        label_rows[0],
    ]
    return documents(
        spark, enumerate([*texts, *EDGE_CASE_TEXTS])
    ), with_conflicting_columns(table(spark, label_rows, LABELS_SCHEMA))


def test_labels_pages_by_learned_terms_in_visible_text(spark, labelled):
    weights = learn_term_weights(*labelled)
    assert_same_rows(
        rows(weights),
        [(term, (50 + 10 * 101 / 402) / 60) for term in ("$$$", "blork", "buy")],
    )
    expected = {
        "<p class='$$$'>Plain words, nothing else.</p><script>blork($$$)</script>&copy;": False,
        "<p>Take two pills daily with water, says the hospital</p>": False,
        "<p>" + "ordinary words " * 50_000 + "BLORK</p>": True,
        "<p>It unblorks</p><script>" + "never closed blork " * 50_000: False,
        "<p>now$$$</p>": True,
        "<p> </p>": None,
        None: None,
    }
    pages = with_conflicting_columns(
        table(spark, [(1, html, html) for html in expected] * 2, PAGES_SCHEMA)
    )
    assert_same_rows(rows(label_pages(pages, weights)), expected.items())


def test_held_out_accuracy_exceeds_threshold(spark, sample_dir):
    docs, labels = (
        spark.read.parquet(f"{sample_dir.with_name('sf0.1')}/{name}.parquet")
        for name in ("documents", "labels")
    )
    assert held_out_accuracy(docs, labels) > 0.95


def test_page_verdicts_blocks_clean_page_on_host_reputation_alone(
    spark, labelled, tmp_path
):
    pages = [
        (f"http://{host}.org/{n}", text)
        for host, text in (("farm", "blork"), ("fine", "hello"))
        for n in range(30)
    ]
    pages += [("http://farm.org/about", "hello"), ("http://fine.org/slip", "blork")]
    tables = dict(zip(("documents", "labels"), labelled, strict=True))
    tables["pages"] = table(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / "full" / f"{name}.parquet"))
        df.limit(0).write.parquet(str(tmp_path / "empty" / f"{name}.parquet"))

    classified_df = page_verdicts(spark, str(tmp_path / "full")).where("page_id >= 60")
    assert rows(classified_df, "host", "rule", "verdict") == [
        ("farm.org", None, "block"),
        ("fine.org", None, "allow"),
    ]
    assert rows(page_verdicts(spark, str(tmp_path / "empty"))) == []


def test_page_verdicts_classifies_every_page(spark, sample_dir):
    classified_df = page_verdicts(spark, str(sample_dir))
    assert rows(classified_df, "page_id") == rows(
        spark.read.parquet(f"{sample_dir}/pages.parquet"), "page_id"
    )
    valid_pairs = {(host + path, verdict) for host, path, verdict in CRAWL_RULES} | {
        (None, "allow"),
        (None, "block"),
    }
    required_pairs = {("com/", "allow"), ("example.com/en/", "block"), (None, "allow")}
    assert required_pairs <= set(rows(classified_df, "rule", "verdict")) <= valid_pairs
