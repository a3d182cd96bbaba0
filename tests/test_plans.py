"""Test the physical plan properties required to run at scale."""

import re

import pytest

from citewell.functions.sql import named_aggregates
from citewell.operators.joins import join_per_key
from citewell.plans.collection.extract import extract_recent_works
from citewell.plans.recommend.highlights import get_top_per_domain
from citewell.plans.recommend.random_picks import sample_work_card
from citewell.plans.recommend.references import get_most_cited
from citewell.plans.snapshots.census import CatalogCounts
from citewell.plans.snapshots.run import build_catalog_counts
from citewell.plans.snapshots.tables import META_DAILY, META_MAIN, META_RECENT_FIELD
from citewell.session import overridden
from citewell.sources.day_files import get_latest_uploads

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_highlights_apply_window_group_limit_before_shuffle(sample, plan_of):
    plan = plan_of(get_top_per_domain(sample.landed_works))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit", plan)
    assert "referenced_works" not in plan and "subfield" not in plan


def test_most_cited_catalog_lookup_uses_broadcast_join(spark, sample, plan_of):
    with overridden(spark, NO_BROADCAST_CONF):
        plan = plan_of(get_most_cited(sample.landed_works, sample.works))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_extraction_pushes_down_date_filter(sample, plan_of):
    plan = plan_of(extract_recent_works(sample.works, sample.starts()[:1]))
    assert re.search(r"PushedFilters: .*In\(publication_date", plan)
    assert "authorships" not in plan


def test_snapshot_prunes_columns_and_avoids_nested_loop_join(sample, plan_of):
    plan = plan_of(CatalogCounts(sample.works, sample.starts()).by_type())
    assert "ReadSchema: struct<type:string,indexed_at:timestamp>" in plan
    assert "NestedLoop" not in plan


def test_most_cited_pushes_down_id_filters_to_catalog_and_replies(sample, plan_of):
    plan = plan_of(
        get_most_cited(sample.landed_works, sample.works, sample.detail_replies)
    )
    assert re.search(r"PushedFilters: .*In\(id", plan) and re.search(
        r"PushedFilters: .*In\(work_url", plan
    )


def test_recent_snapshots_push_down_date_filter(sample, plan_of):
    def get_pushed_start_dates(*tables) -> list[str]:
        plan = plan_of(
            build_catalog_counts(
                sample.works, sample.starts()[-1:], tables
            ).by_day_and_domain()
        )
        return re.findall(
            r"PushedFilters: .*GreaterThanOrEqual\(publication_date,([-\d]+)", plan
        )

    assert get_pushed_start_dates(META_RECENT_FIELD) == ["2025-11-11"]
    assert get_pushed_start_dates(META_RECENT_FIELD, META_DAILY) == ["2025-11-08"]
    assert get_pushed_start_dates(META_DAILY, META_MAIN) == []


def test_random_card_is_fetched_by_id_without_shuffle(sample, plan_of):
    plan = plan_of(sample_work_card(sample.works, seed=1))
    assert re.search(r"PushedFilters: .*EqualTo\(id", plan) and "Exchange" not in plan


def test_get_latest_uploads_does_not_shuffle_bodies(sample, plan_of):
    assert "hashpartitioning" not in plan_of(get_latest_uploads(sample.day_files))


def test_join_with_own_aggregate_splits_skewed_partition(spark, plan_of):
    skew_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "64",
    }
    skewed_df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    with overridden(spark, NO_BROADCAST_CONF | skew_conf):
        joined_df = join_per_key(
            skewed_df,
            skewed_df.groupBy("key").agg(*named_aggregates(size="count(*)")),
            ["key"],
        )
        assert joined_df.toArrow().num_rows == 200_000
        assert "skew=true" in plan_of(joined_df)
