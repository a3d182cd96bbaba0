"""Batch job that builds the three recommendation tables from a run's raw day files."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession

from citewell.models.language import EnglishDetector
from citewell.plans.collection.ingest import DAY_RECORDS, store_day_records
from citewell.plans.progress import (
    RECOMMEND_STAGE,
    mark_finished,
    run_branches,
    clear_finished_markers,
)
from citewell.plans.recommend.highlights import HIGHLIGHT, store_highlights
from citewell.plans.recommend.keywords import TITLE_KEYWORD, store_keyword_picks
from citewell.plans.recommend.references import REF_WORK, store_most_cited
from citewell.plans.titles.index import TitleIndex
from citewell.sources.control import filter_by_run_dates
from citewell.sources.day_files import read_run_files
from citewell.sources.files import Location
from citewell.sources.inputs import Inputs
from citewell.sources.repairs import Repairs
from citewell.sources.tables import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Refinements:
    """Optional language detection, keyword matching and lookup settings for the recommendation jobs."""

    # Detects English titles regardless of language tag.
    detector: EnglishDetector | None = None
    # Lets the keyword match a title in any inflected form.
    any_inflection: bool = False
    # Resolves the most cited works from lookup replies.
    look_up: bool = False
    # Finds works matching any inflected form of the keyword without scanning the titles.
    index: TitleIndex | None = None

    def by_job(self) -> dict[str, str]:
        """Return the space-separated names of enabled options, keyed by the table they affect."""
        options_by_job = {
            TITLE_KEYWORD.name: {
                "detector": self.detector,
                "any_inflection": self.any_inflection,
                "index": self.index,
            },
            REF_WORK.name: {"look_up": self.look_up},
        }
        return {
            job: " ".join(name for name, enabled in options.items() if enabled)
            for job, options in options_by_job.items()
        }


def recommendation_branches(
    inputs: Inputs,
    warehouse: Warehouse,
    batch: DataFrame,
    run_dates: Sequence[date],
    refinements: Refinements = Refinements(),
) -> dict[str, Callable[[], None]]:
    """Return the three independent jobs for a batch, keyed by output table name."""
    keyword_options = (
        refinements.detector,
        refinements.any_inflection,
        refinements.index,
    )
    replies = inputs.detail_replies if refinements.look_up else None
    return {
        TITLE_KEYWORD.name: partial(
            store_keyword_picks, warehouse, batch, inputs, run_dates, *keyword_options
        ),
        REF_WORK.name: partial(
            store_most_cited, warehouse, batch, inputs.works, run_dates, replies
        ),
        HIGHLIGHT.name: partial(store_highlights, warehouse, batch, run_dates),
    }


def recommend_from_records(
    inputs: Inputs, warehouse: Warehouse, run_dates: Sequence[date] | None = None
) -> None:
    """Populate the three tables from ``landed_works`` for the given run dates (default: all)."""
    batch, run_dates = filter_by_run_dates(inputs.landed_works, run_dates)
    clear_finished_markers(warehouse, RECOMMEND_STAGE, run_dates)
    run_branches(
        warehouse.spark, recommendation_branches(inputs, warehouse, batch, run_dates)
    )
    mark_finished(warehouse, RECOMMEND_STAGE, run_dates)


def run_recommendations(
    inputs: Inputs,
    warehouse: Warehouse,
    run_dates: Sequence[date] | None = None,
    landing: Location | None = None,
    refinements: Refinements = Refinements(),
    repairs: Repairs | None = None,
) -> list[Row]:
    """Populate the three tables from day files in ``landing`` (default: the upload table), applying any ``repairs``.

    Highlights and keywords use all readable records. References are counted only for runs whose
    seven days are all valid, and only those runs are marked as finished. For incomplete runs, any
    references and completion marker from an earlier attempt are cleared. Returns the invalid days.
    """
    files_df, run_dates = read_run_files(inputs, run_dates, landing)
    files_df = repairs.applied_to(files_df, run_dates) if repairs else files_df
    clear_finished_markers(warehouse, RECOMMEND_STAGE, run_dates)
    invalid_days = store_day_records(warehouse, files_df, run_dates)
    for day in invalid_days:
        log.warning("references of run %s are not counted: %s is %s", *day)
    incomplete_runs = {day.execution_date for day in invalid_days}
    complete_runs = sorted(set(run_dates) - incomplete_runs)
    warehouse.table(REF_WORK).clear(incomplete_runs)

    batch = warehouse.read(DAY_RECORDS, run_dates).selectExpr(
        "*", "struct(file_name, position) AS record_id"
    )
    build_branches = partial(
        recommendation_branches, inputs, warehouse, batch, refinements=refinements
    )
    run_branches(
        warehouse.spark,
        build_branches(run_dates)
        | {REF_WORK.name: build_branches(complete_runs)[REF_WORK.name]},
    )
    mark_finished(warehouse, RECOMMEND_STAGE, complete_runs)
    return invalid_days


def recommend_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch for every uploaded run date, and return the union of its three output tables."""
    warehouse = Warehouse.scratch(spark)
    run_recommendations(Inputs(spark, data_dir), warehouse)
    columns_by_table = {
        HIGHLIGHT: ["work_url", "title", "domain_name"],
        TITLE_KEYWORD: ["work_url", "title", "keyword"],
        REF_WORK: ["id AS work_url", "title", "ref_cnt_in_source"],
    }
    table_dfs = (
        warehouse.read(spec).selectExpr(
            "execution_date", f"'{spec.name}' AS table_name", *columns
        )
        for spec, columns in columns_by_table.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), table_dfs
    )
