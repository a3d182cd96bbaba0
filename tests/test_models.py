"""Evaluate the models on held-out works."""

import random
import re
from collections import Counter, defaultdict
from statistics import mean

import pytest

from citewell.functions.dates import utc_midnight
from citewell.functions.text import StopWords
from citewell.functions.works import DOMAIN, IMPACT, MAIN_DOMAINS
from citewell.models.domains import DomainClassifier, fill_unknown_domains
from citewell.models.forecast import settled_counts
from citewell.models.impact import ImpactModel, predict_high_impact
from citewell.models.language import EnglishDetector, english_title_confidence
from citewell.models.themes import weekly_themes
from citewell.models.training import IS_HELD_OUT, MODEL_QUALITY
from citewell.plans.recommend.keywords import title_keyword_job_detected
from citewell.sources.inputs import Inputs
from tests.builders import at, day, work
from tests.checks import inject_read_failure, rows, run_spec_sql, values
from tests.odd_tables import make_edge_case_tables


@pytest.fixture(scope="module")
def odd_works(inputs_of):
    return inputs_of(works=make_edge_case_tables()["works"]).works


def test_distinguishes_english_from_other_languages(spark, sample):
    catalog = {
        row[0]: row[1:] for row in rows(sample.works, "id", "display_name", "lang")
    }
    scored = rows(english_title_confidence(spark, sample.folder.path))
    predictions_by_label = defaultdict(list)
    scores_by_title = defaultdict(set)
    for work_id, held_out, confidence, is_english in scored:
        title, lang = catalog[work_id]
        assert held_out == work_id.endswith(("0", "5"))
        assert 0 <= confidence <= 1 and is_english == (confidence >= 0.65)
        scores_by_title[title].add(confidence)
        if held_out and title is not None and lang is not None:
            predictions_by_label[lang == "en"].append(is_english)

    assert len(scored) == len(catalog)
    assert scores_by_title[None] == {0.0} and all(
        len(scores) == 1 for scores in scores_by_title.values()
    )
    assert (
        mean(predictions_by_label[True]) >= 0.95
        and mean(predictions_by_label[False]) <= 0.1
    )


def test_detected_and_tagged_languages_yield_similar_keywords(
    spark, sample, sample_dir
):
    top_keywords = {
        (run_date, term)
        for run_date, _, term, *_ in run_spec_sql(sample_dir, "top_title_keywords")
    }
    picks = rows(
        title_keyword_job_detected(spark, str(sample_dir)),
        "execution_date",
        "keyword",
        "work_url",
    )
    assert [pick[0] for pick in picks] == sorted(
        {run_date for run_date, _ in top_keywords}
    )
    assert mean(pick[:2] in top_keywords for pick in picks) >= 0.8

    catalog = sorted(
        rows(
            sample.works,
            f"coalesce(-{IMPACT}, double('inf'))",
            "id",
            "coalesce(display_name, '')",
        )
    )
    for _, keyword, picked_id in picks:
        matching_ids = [
            work_id
            for _, work_id, title in catalog
            if f" {keyword} " in re.sub("[^a-z0-9]+", " ", f" {title} ".lower())
        ]
        assert (
            picked_id
            == matching_ids[(0, 0, 2, 0, 4, 4, 4, 1, 1, 9)[len(matching_ids[:10]) - 1]]
        )


def test_predicts_domains_for_held_out_and_unlabelled_works(spark, sample):
    domains = dict(rows(sample.works, "id", DOMAIN))
    predictions = rows(fill_unknown_domains(spark, sample.folder.path))

    assert {row[0] for row in predictions if not row[1]} == {
        key for key in domains if domains[key] is None
    }
    assert all(
        domain in MAIN_DOMAINS and 0.25 <= confidence <= 1
        for _, _, domain, confidence in predictions
    )
    assert (
        mean(
            domain == domains[work_id]
            for work_id, held_out, domain, _ in predictions
            if held_out
        )
        >= 0.8
    )


def test_impact_predictions_meet_auc_and_calibration_thresholds(spark, sample):
    scores = dict(rows(sample.works, "id", IMPACT))
    predictions = rows(predict_high_impact(spark, sample.folder.path))
    positives = [
        probability
        for work_id, held_out, probability in predictions
        if held_out and scores[work_id] >= 2
    ]
    negatives = [
        probability
        for work_id, held_out, probability in predictions
        if held_out and scores[work_id] < 2
    ]

    assert {row[0] for row in predictions if not row[1]} == {
        key for key in scores if scores[key] is None
    }
    assert mean((a > b) + (a == b) / 2 for a in positives for b in negatives) >= 0.68
    assert mean(positives + negatives) == pytest.approx(
        len(positives) / len(positives + negatives), abs=0.04
    )


@pytest.mark.parametrize(
    ("model", "label", "output"),
    [
        (EnglishDetector, "lang", "confidence"),
        (DomainClassifier, "primary_topic", "confidence"),
        (ImpactModel, "fwci", "probability"),
    ],
)
def test_saved_model_scores_edge_cases_without_label_leakage(
    odd_works, warehouse, model, label, output
):
    model.retrain(odd_works, warehouse)
    scoring_df = inject_read_failure(odd_works, label)
    scores = rows(model.load(warehouse).score(scoring_df), "id", output)
    assert len(scores) == odd_works.count() and all(
        0 <= value <= 1 for _, value in scores
    )
    assert "works" in values(warehouse.read(MODEL_QUALITY, [model.name]), "measure")

    masked_df = odd_works.selectExpr(
        f"* EXCEPT ({label})", f"if({IS_HELD_OUT}, NULL, {label}) AS {label}"
    )
    assert dict(
        rows(model.train(masked_df).score(scoring_df), "id", output)
    ) == pytest.approx(dict(scores))


def test_forecast_uses_typical_indexing_delays_without_lookahead(inputs_of):
    delays = [-3] + [0] * 9 + [1] * 4 + [2, 2, 4, 6, 8, 9, 15]
    copies_by_day = {
        day_num: 3 if day_num == 6 else 2 for day_num in range(-30, 8) if day_num != 4
    }
    arrivals = [
        (day_num, delay)
        for day_num, copies in copies_by_day.items()
        for delay in delays * copies
    ]
    bulk_import = [(-20, 9)] * 2000
    works = inputs_of(
        works=[
            work(n, publication_date=day(day_num), indexed_at=at(day_num + delay, 12))
            for n, (day_num, delay) in enumerate(arrivals + bulk_import)
        ]
        + [work(-1)]
    ).works

    forecast = rows(settled_counts(works, day(8)))
    observed = Counter(day_num for day_num, delay in arrivals if day_num + delay < 8)
    assert forecast == [
        (day(n), observed[n], pytest.approx(20 * copies_by_day.get(n, 0), rel=0.1))
        for n in range(1, 8)
    ]
    assert (
        rows(settled_counts(works.where("indexed_at < '2025-11-08T00:00:00Z'"), day(8)))
        == forecast
    )


def test_forecast_trains_on_settled_days_regardless_of_age(inputs_of):
    arrivals = [(-200, 0), (-200, 3), (7, 0)] * 10
    works = [
        work(n, publication_date=day(day_num), indexed_at=at(day_num + delay))
        for n, (day_num, delay) in enumerate(arrivals)
    ]
    assert rows(settled_counts(inputs_of(works=works).works, day(8)))[-1] == (
        day(7),
        10,
        pytest.approx(20),
    )


def test_forecast_error_on_sample_is_within_ten_percent(spark, sample_dir):
    works = Inputs(spark, str(sample_dir.with_name("sf0.1"))).works
    arrivals = rows(
        works.where("publication_date >= '2025-11-01'"),
        "publication_date",
        "indexed_at",
    )
    actuals = Counter(
        published
        for published, indexed in arrivals
        if (indexed - utc_midnight(published)).days < 10
    )
    forecast = rows(settled_counts(works, day(8)))
    total = sum(actuals[published] for published, *_ in forecast)
    assert total >= 1000
    assert (
        sum(abs(predicted - actuals[published]) for published, _, predicted in forecast)
        <= 0.1 * total
    )


def test_every_title_is_assigned_a_theme_with_large_vocabulary(inputs_of):
    titles = [f"word{n // 2}a word{n // 2}b" for n in range(25_000)] + [
        "unheard",
        "the",
    ]
    works = [
        work(n, display_name=title, lang="en", publication_date=day(3 + n // 5000 * 7))
        for n, title in enumerate(titles)
    ]
    themes_df = weekly_themes(
        inputs_of(works=works).works, StopWords(general=("the",)), passes=2
    )
    expected = [(day(3 + 7 * n), 5000) for n in range(5)] + [(day(38), 1)]
    assert rows(themes_df.groupBy("week_start").sum("titles")) == expected


def test_separates_themes_with_overlapping_vocabularies(inputs_of):
    rng = random.Random(2)
    vocabularies = [
        [f"w{n % 30}" for n in range(10 * theme, 10 * theme + 14)] for theme in range(3)
    ]
    titles = [
        " ".join(
            [*rng.sample(vocabularies[n % 3], 5), *rng.sample(["aa", "bb", "cc"], 2)]
        )
        for n in range(600)
    ]
    works = [
        work(n, display_name=title, lang="en", publication_date=day(3 + n % 3 * 7))
        for n, title in enumerate(titles)
    ]
    dominant_df = weekly_themes(
        inputs_of(works=works).works, StopWords(), themes=3
    ).where("share > 0.95")
    assert values(dominant_df, "theme") == [1, 2, 3]
    assert all(name.count(", ") == 2 for name in values(dominant_df, "name"))


def test_synthetic_themes_are_recovered_labelled_and_tracked_by_week(inputs_of):
    rng = random.Random(4)
    marine = "tide kelp shoal lagoon plankton".split()
    space = "orbit comet nebula quasar pulsar".split()
    work_specs = (
        [("coral reef", marine, 3)] * 60
        + [("dark matter", space, 3)] * 20
        + [("dark matter", space, 10)] * 40
    )
    works = [
        work(
            n,
            display_name=f"The {name} {' '.join(rng.sample(vocabulary, 2))}",
            publication_date=day(week_start + n % 7),
        )
        for n, (name, vocabulary, week_start) in enumerate(work_specs)
    ]
    works += [work(-1, display_name="???", publication_date=day(3))]
    works += [work(-2, display_name="coral reef"), work(-3)]
    english_df = inputs_of(works=[row | {"lang": "en"} for row in works]).works

    themes_df = weekly_themes(english_df, StopWords(general=("the",)), themes=2)
    assert rows(themes_df, "split(name, ', ')[0]", "week_start", "titles", "share") == [
        ("coral reef", day(3), 60, 0.75),
        ("dark matter", day(3), 20, 0.25),
        ("dark matter", day(10), 40, 1.0),
    ]
