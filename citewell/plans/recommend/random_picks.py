"""Randomly sample works from the full catalog."""

from pyspark.sql import DataFrame, SparkSession

from citewell.functions.sql import is_in
from citewell.operators.sampling import sample_per_request, sample_one
from citewell.plans.catalog.details import build_work_cards
from citewell.sources.inputs import Inputs


def sample_work_card(works: DataFrame, seed: int) -> DataFrame:
    """Return the card of one uniformly sampled work. Sampling reads only the id column."""
    sampled_ids = [
        row.id for row in sample_one(works.select("id"), "id", seed).collect()
    ]
    return build_work_cards(works.where(is_in("id", sampled_ids)))


def sample_works_for_presses(
    selections: DataFrame, works: DataFrame, seed: int
) -> DataFrame:
    """Sample a separate work ``id`` for each press of the random button, deterministically per press."""
    presses_df = (
        selections.where("answer = 'random' AND user_id IS NOT NULL")
        .select("selection_id", "user_id")
        .distinct()
    )
    return sample_per_request(
        presses_df, "selection_id", works.select("id"), "id", seed
    )


def answer_random_presses(
    selections: DataFrame, works: DataFrame, seed: int
) -> DataFrame:
    """Return each press of the random button with the title and type of its sampled work."""
    return (
        sample_works_for_presses(selections, works, seed)
        .join(works, "id")
        .selectExpr(
            "selection_id", "user_id", "id AS work_url", "display_name AS title", "type"
        )
    )


def random_work_card(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Return the card of one uniformly sampled work."""
    return sample_work_card(Inputs(spark, data_dir).works, seed)


def random_picks_for_selections(
    spark: SparkSession, data_dir: str, seed: int = 1
) -> DataFrame:
    """Return a random work for each press of the random button."""
    inputs = Inputs(spark, data_dir)
    return answer_random_presses(inputs.selections, inputs.works, seed)
