"""Respond to button presses with the report as of the time of the press, or with a random work."""

from collections.abc import Collection, Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citewell.functions.sql import array_of, named_aggregates
from citewell.plans.catalog.details import build_work_cards
from citewell.plans.progress import (
    COUNT_STAGE,
    RECOMMEND_STAGE,
    get_finished_dates,
    run_branches,
)
from citewell.plans.recommend.random_picks import (
    sample_works_for_presses,
    sample_work_card,
)
from citewell.plans.recommend.run import recommend_from_records
from citewell.plans.serving.publish import (
    RECOMMENDATIONS,
    SERVED_TYPES,
    SERVING_MAIN,
    SERVING_TYPE,
    refresh_main,
    refresh_recommendations,
    refresh_types,
)
from citewell.plans.serving.reports import (
    DOMAIN_LINES,
    RECOMMENDATION_LINES,
    TYPE_LINES,
)
from citewell.plans.snapshots.run import run_snapshots
from citewell.plans.snapshots.tables import DOMAIN_COLUMNS
from citewell.plans.usage.log import IS_VALID_PRESS, Press, append_selections, log_press
from citewell.sources.control import collect_distinct_values, create_literal_df
from citewell.sources.inputs import Inputs, DailyRun
from citewell.sources.scratch import materialize
from citewell.sources.tables import Warehouse

_REPORT_BY_BUTTON = {
    "type": TYPE_LINES,
    "field": DOMAIN_LINES,
    "recommend": RECOMMENDATION_LINES,
}


def _iter_report_dates(
    run_starts: Sequence[DailyRun], recommendation_dates: Collection[date]
) -> Iterator[tuple[int, str, date]]:
    """Yield (number of starts so far, button, latest report date) for each report available after each run start."""
    latest_by_button: dict[str, date] = {}
    for start_count, (_, run_date) in enumerate(run_starts, start=1):
        for button in (
            ("type", "field", "recommend")
            if run_date in recommendation_dates
            else ("type", "field")
        ):
            latest_by_button[button] = max(
                latest_by_button.get(button, run_date), run_date
            )
        yield from ((start_count, *entry) for entry in latest_by_button.items())


def _build_reports_by_start(
    warehouse: Warehouse, run_starts: Sequence[DailyRun]
) -> DataFrame:
    """Return each button's report contents as of each run start, with at most three rows per start."""

    def select_counts(
        df: DataFrame, button: str, columns: Collection[str]
    ) -> DataFrame:
        return df.selectExpr(
            "execution_date",
            f"'{button}' AS answer",
            f"array({', '.join(columns)}) AS counts",
        )

    recommendations = warehouse.read(RECOMMENDATIONS)
    recommendations_by_date = recommendations.groupBy("execution_date").agg(
        *named_aggregates(
            answer="'recommend'",
            urls="sort_array(collect_list(url))",
            keyword="max(keyword)",
        )
    )
    reports_df = (
        select_counts(warehouse.read(SERVING_TYPE), "type", SERVED_TYPES)
        .union(select_counts(warehouse.read(SERVING_MAIN), "field", DOMAIN_COLUMNS))
        .unionByName(recommendations_by_date, allowMissingColumns=True)
        .withColumnRenamed("execution_date", "report_date")
    )
    report_dates = _iter_report_dates(
        run_starts, set(collect_distinct_values(recommendations, "execution_date"))
    )
    timeline_df = create_literal_df(
        warehouse.spark,
        report_dates,
        "starts_before int, answer string, report_date date",
    )
    return timeline_df.join(reports_df, ["answer", "report_date"])


def serve_presses(
    selections: DataFrame, inputs: Inputs, warehouse: Warehouse, seed: int = 1
) -> DataFrame:
    """Build one response per valid press from the serving tables, then log the presses.

    A run date's reports are visible from its first start onward. A press with no report or no work to sample
    keeps its row with nulls. Idempotent: replaying the same presses returns the same responses and logs nothing new.
    """
    run_starts = inputs.starts()
    start_times_expr = f"cast({array_of(start.started_at for start in run_starts)} AS array<timestamp>)"
    valid_presses = selections.where(IS_VALID_PRESS).selectExpr(
        "selection_id",
        "user_id",
        "answer",
        f"array_size(filter({start_times_expr}, moment -> moment <= selected_at)) AS starts_before",
    )
    cards = build_work_cards(inputs.works)
    sampled_works = sample_works_for_presses(selections, inputs.works, seed).selectExpr(
        "selection_id", "id AS work_url"
    )
    responses = materialize(
        valid_presses.distinct()
        .join(sampled_works.join(cards, "work_url"), "selection_id", "left")
        .join(
            F.broadcast(_build_reports_by_start(warehouse, run_starts)),
            ["starts_before", "answer"],
            "left",
        )
        .select(
            "selection_id",
            "user_id",
            "answer",
            "report_date",
            "counts",
            "urls",
            "keyword",
            *cards.columns,
        )
    )
    append_selections(warehouse, selections)
    return responses


def answer_press(press: Press, inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Log one press and return the latest report for its button, or the card of a random work.

    A redelivered press is not logged again and samples the same work. A press with no user or an unknown button is
    recorded as rejected and raises ``ValueError``.
    """
    log_press(warehouse, press)
    if not press.is_valid():
        raise ValueError(
            f"no answer to button {press.answer!r} of user {press.user_id!r}"
        )
    if report := _REPORT_BY_BUTTON.get(press.answer):
        return report.of(warehouse.read(report.table))
    return sample_work_card(inputs.works, press.selection_id)


def serve_run(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Load the serving tables for all run dates, then respond to and log every button press."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)

    def run_count_stage() -> None:
        run_snapshots(inputs, warehouse)
        refresh_main(warehouse)
        refresh_types(warehouse)

    def run_recommend_stage() -> None:
        recommend_from_records(inputs, warehouse)
        refresh_recommendations(
            warehouse, sorted(get_finished_dates(warehouse, RECOMMEND_STAGE))
        )

    run_branches(
        spark, {COUNT_STAGE: run_count_stage, RECOMMEND_STAGE: run_recommend_stage}
    )
    return serve_presses(inputs.selections, inputs, warehouse, seed)
