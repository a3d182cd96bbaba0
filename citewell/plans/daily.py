"""End-to-end daily pipeline, from the catalog to the serving tables."""

import logging
from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from citewell.models.language import EnglishDetector
from citewell.plans.collection.extract import write_day_files
from citewell.plans.collection.ingest import DAY_RECORDS, store_day_records
from citewell.plans.progress import (
    COUNT_STAGE,
    RECOMMEND_STAGE,
    get_finished_dates,
    get_finished_options,
    mark_finished,
    run_branches,
    clear_finished_markers,
)
from citewell.plans.recommend.highlights import HIGHLIGHT
from citewell.plans.recommend.keywords import TITLE_KEYWORD, filter_english_by_detector
from citewell.plans.recommend.references import REF_WORK
from citewell.plans.recommend.run import Refinements, recommendation_branches
from citewell.plans.serving.publish import RECOMMENDATIONS, SERVING_MAIN, run_publishing
from citewell.plans.snapshots.run import run_snapshots
from citewell.sources.day_files import read_landing
from citewell.sources.inputs import Inputs
from citewell.sources.tables import Warehouse

log = logging.getLogger(__name__)

COLLECT_STAGE = "collecting"
PUBLISH_STAGE = "publishing"
STAGES = (
    COLLECT_STAGE,
    HIGHLIGHT.name,
    TITLE_KEYWORD.name,
    REF_WORK.name,
    COUNT_STAGE,
    PUBLISH_STAGE,
)


class DailyRun:
    """Pipeline for one run date. Each stage writes a completion marker so that a restart skips it.

    Restarting with different ``refinements`` reruns the affected stages and republishes.
    """

    def __init__(
        self,
        inputs: Inputs,
        warehouse: Warehouse,
        run_date: date,
        refinements: Refinements = Refinements(),
    ):
        self.inputs = inputs
        self.warehouse = warehouse
        self.run_date = run_date
        self.refinements = refinements
        self._starts = [
            start for start in inputs.starts() if start.execution_date <= run_date
        ]
        if not any(start.execution_date == run_date for start in self._starts):
            raise ValueError(f"job_runs has no start for {run_date}")

    def run(self, stages: Collection[str] = STAGES) -> None:
        """Run each requested stage that is unfinished and whose upstream stages have finished."""
        if unknown_stages := set(stages) - set(STAGES):
            raise ValueError(f"unknown stages: {sorted(unknown_stages)}")
        for stage, options in self.refinements.by_job().items():
            if stage in stages and get_finished_options(
                self.warehouse, stage, self.run_date
            ) not in (None, options):
                self._reopen(stage)
        run_branches(
            self.warehouse.spark,
            {
                RECOMMEND_STAGE: partial(self._recommend, stages),
                COUNT_STAGE: partial(self._attempt, COUNT_STAGE, self._count, stages),
            },
        )
        if self.has_finished(RECOMMEND_STAGE) and self.has_finished(COUNT_STAGE):
            publish = partial(run_publishing, self.warehouse, [self.run_date])
            self._attempt(PUBLISH_STAGE, publish, stages)

    def has_finished(self, stage: str) -> bool:
        return self.run_date in get_finished_dates(self.warehouse, stage)

    def _reopen(self, stage: str) -> None:
        """Clear downstream markers before the stage's own, so an interruption cannot cause a skipped rerun."""
        for stale_stage in (PUBLISH_STAGE, RECOMMEND_STAGE, stage):
            clear_finished_markers(self.warehouse, stale_stage, [self.run_date])

    def _attempt(
        self, stage: str, task: Callable[[], object], stages: Collection[str]
    ) -> None:
        if stage in stages and not self.has_finished(stage):
            task()
            mark_finished(
                self.warehouse,
                stage,
                [self.run_date],
                self.refinements.by_job().get(stage, ""),
            )
            log.info("run %s finished %s", self.run_date, stage)

    def _count(self) -> None:
        """Take snapshots for the run date and backfill any missing for earlier dates."""
        started_dates = {start.execution_date for start in self._starts}
        pending_dates = started_dates - get_finished_dates(self.warehouse, COUNT_STAGE)
        run_snapshots(self.inputs, self.warehouse, sorted(pending_dates))

    def _collect(self) -> None:
        landing = self.warehouse.folder / "landing"
        starts = [
            start for start in self._starts if start.execution_date == self.run_date
        ]
        write_day_files(self.inputs.works, starts, landing)
        store_day_records(
            self.warehouse, read_landing(landing, [self.run_date]), [self.run_date]
        )

    def _recommend(self, stages: Collection[str]) -> None:
        self._attempt(COLLECT_STAGE, self._collect, stages)
        if not self.has_finished(COLLECT_STAGE):
            return
        warehouse = self.warehouse
        run_dates = [self.run_date]
        batch = warehouse.read(DAY_RECORDS, run_dates).selectExpr(
            "*", "struct(publication_date, id) AS record_id"
        )
        branches = recommendation_branches(
            self.inputs, warehouse, batch, run_dates, self.refinements
        )
        run_branches(
            warehouse.spark,
            {
                stage: partial(self._attempt, stage, task, stages)
                for stage, task in branches.items()
            },
        )
        if all(map(self.has_finished, branches)):
            mark_finished(warehouse, RECOMMEND_STAGE, run_dates)


def _read_served_results(warehouse: Warehouse, *extra_exprs: str) -> DataFrame:
    metrics_df = warehouse.read(SERVING_MAIN).selectExpr(
        "execution_date", *extra_exprs, "total", "total_diff", "top_field"
    )
    return warehouse.read(RECOMMENDATIONS).join(metrics_df, "execution_date")


def daily_run_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the latest date, stopping after highlights and restarting, and return its served results."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    if run_dates := [start.execution_date for start in inputs.starts()]:
        DailyRun(inputs, warehouse, max(run_dates)).run(
            [COLLECT_STAGE, HIGHLIGHT.name, COUNT_STAGE]
        )
        DailyRun(inputs, warehouse, max(run_dates)).run()
    return _read_served_results(warehouse)


def daily_run_with_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the latest date with language detection, inflection matching and lookups enabled.

    Returns the served results and the number of English titles.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    english_title_count = 0
    if run_dates := [start.execution_date for start in inputs.starts()]:
        refinements = Refinements(
            EnglishDetector.train(inputs.works), any_inflection=True, look_up=True
        )
        DailyRun(inputs, warehouse, max(run_dates), refinements).run()
        english_title_count = filter_english_by_detector(
            warehouse.read(DAY_RECORDS), refinements.detector
        ).count()
    return _read_served_results(warehouse, f"{english_title_count}L AS english_titles")
