"""Evaluate published highlights against the current catalog."""

from pyspark.sql import DataFrame, SparkSession

from citewell.functions.dates import in_any_window, window_days
from citewell.functions.sql import is_in, named_aggregates
from citewell.functions.works import IMPACT
from citewell.plans.recommend.highlights import (
    HIGHLIGHT_DOMAIN_COLUMNS,
    get_top_per_domain,
)
from citewell.sources.control import collect_distinct_values
from citewell.sources.inputs import Inputs
from citewell.sources.scratch import materialize

_HIGHLIGHT_KEY = ["execution_date", "domain_id", "domain_name"]


def evaluate_highlights(
    highlights_df: DataFrame, batch: DataFrame, works: DataFrame
) -> DataFrame:
    """Return each positive-impact highlight with its current impact and counts of works that now outrank it.

    ``rivals`` counts the other works in the same domain and publication window whose current impact
    is positive, and ``better`` counts those that outrank the highlight. ``better_uncollected`` counts
    the better works that were not in the run's ``batch`` and so could not have been picked.
    """
    picks_df = materialize(
        highlights_df.where(f"{IMPACT} > 0").selectExpr(
            *_HIGHLIGHT_KEY, "work_url", "fwci AS picked_fwci"
        )
    )
    picked_works_df = works.where(
        is_in("id", collect_distinct_values(picks_df, "work_url"))
    )
    current_impact_df = picked_works_df.selectExpr(
        "id AS work_url", f"{IMPACT} AS current_fwci"
    )
    picks_df = materialize(picks_df.join(current_impact_df, "work_url", "left"))

    window_days_df = picks_df.selectExpr(
        "*", f"explode({window_days('execution_date')}) AS publication_date"
    )
    collected_df = batch.selectExpr(
        "execution_date", "id", "true AS collected"
    ).distinct()
    comparison_df = (
        works.where(
            f"{IMPACT} > 0 AND {in_any_window('publication_date', collect_distinct_values(picks_df, 'execution_date'))}"
        )
        .selectExpr("id", "publication_date", "fwci", *HIGHLIGHT_DOMAIN_COLUMNS)
        .join(window_days_df, ["publication_date", "domain_id", "domain_name"])
        .where("id <> work_url")
        .join(collected_df, ["execution_date", "id"], "left")
        .selectExpr("*", "current_fwci IS NULL OR fwci > current_fwci AS is_better")
        .groupBy(_HIGHLIGHT_KEY)
        .agg(
            *named_aggregates(
                rivals="count(*)",
                better="count_if(is_better)",
                better_uncollected="count_if(is_better AND collected IS NULL)",
                best_id="min(if(is_better, struct(-fwci, publication_date, id), NULL)).id",
            )
        )
    )
    return picks_df.join(comparison_df, _HIGHLIGHT_KEY, "left").fillna(
        0, ["rivals", "better", "better_uncollected"]
    )


def highlight_hindsight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each highlight's current impact and how many better works were missed or not yet collected."""
    inputs = Inputs(spark, data_dir)
    return evaluate_highlights(
        get_top_per_domain(inputs.landed_works), inputs.landed_works, inputs.works
    )
