"""Tests comparing sketch-based estimates with exact counts."""

import math
import random
from collections import Counter

import pytest

from citewell.plans.citations import estimates
from tests.builders import day, record, topic, url, work
from tests.checks import inject_read_failure, rows


@pytest.mark.parametrize("rare_ids", [3, 200_000])
def test_heavy_hitters_are_within_error_bounds(inputs_of, rare_ids):
    references = [f"rare {n}" for n in range(rare_ids)] + ["", "", None]
    references += [
        url(n) for n in range(1, 300) for _ in range(1 + rare_ids // (10 * n))
    ]
    random.Random(1).shuffle(references)
    citing_works = [work(n, referenced_works=references[n::500]) for n in range(500)]
    works_df = inputs_of(works=[work(-1), *citing_works]).works
    exact_counts = Counter(cited_id for cited_id in references if cited_id is not None)
    total = exact_counts.total()

    actual = rows(estimates.find_heavy_hitters(works_df.repartition(5)))
    assert {
        cited_id for cited_id, count in exact_counts.items() if count >= total / 1000
    } <= {row[0] for row in actual}
    for cited_id, mentions, total_mentions in actual:
        assert total_mentions == total
        assert (
            abs(mentions - exact_counts[cited_id])
            <= total / 2000
            <= exact_counts[cited_id]
        )


def test_coverage_updates_incrementally_without_rereading_previous_runs(
    inputs_of, warehouse
):
    records = [
        record(0, 1, 0),
        record(1, 1, 0, referenced_works=[None]),
        record(2, 2, 0, referenced_works=[""]),
    ]
    for run_day, work_numbers in ((3, range(30_000)), (5, range(20_000, 60_000))):
        records += [
            record(
                run_day * 100_000 + n, run_day, n, referenced_works=[url(n // 2)] * 2
            )
            for n in work_numbers
        ]
    batch_df = inputs_of(landed_works=records).landed_works

    estimates.store_run_sketches(warehouse, batch_df, [day(1), day(2), day(3)])
    estimates.store_run_sketches(
        warehouse,
        inject_read_failure(batch_df, "id", "day(execution_date) < 5"),
        [day(5)],
    )
    assert [
        row[1:]
        for row in rows(
            estimates.estimate_distinct_coverage(warehouse.read(estimates.RUN_SKETCHES))
        )
    ] == [
        (2, 1, 0, 1, 0),
        (1, 1, 1, 1, 1),
        pytest.approx((30_000, 30_000, 15_000, 30_000, 15_001), rel=0.05),
        pytest.approx((40_000, 40_000, 20_000, 60_000, 30_001), rel=0.05),
    ]


def test_approximate_percentiles_are_within_rank_error_bounds(inputs_of):
    rng = random.Random(2)
    scores = {
        "Large": [round(rng.expovariate(1), 3) for _ in range(60_000)],
        "unknown": [0.0],
    }
    works = [
        work(-1, fwci=0.0, publication_date=day(1)),
        work(-2, fwci=math.nan, publication_date=day(1)),
    ]
    works += [work(-3, fwci=99.0), work(-4, publication_date=day(1))]
    works += [
        work(n, fwci=score, publication_date=day(1), primary_topic=topic(field="Large"))
        for n, score in enumerate(scores["Large"])
    ]

    actual = rows(
        estimates.estimate_impact_percentiles(
            inputs_of(works=works).works.repartition(16)
        )
    )
    assert [row[:2] for row in actual] == [("Large", 2025), ("unknown", 2025)]
    for field, _, count, *percentiles, max_score in actual:
        assert (count, max_score) == (len(scores[field]), max(scores[field]))
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert estimate in scores[field]
            assert (
                sum(score < estimate for score in scores[field])
                <= (quantile + 0.002) * count + 1
            )
            assert (
                sum(score <= estimate for score in scores[field])
                >= (quantile - 0.002) * count - 1
            )
