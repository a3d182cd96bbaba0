"""The command line: one subcommand for each job that a scheduler or a person would start."""

import argparse
import inspect
import logging
import secrets
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from citewell.functions.dates import LOOKBACK_DAYS
from citewell.models.domains import DomainClassifier
from citewell.models.impact import ImpactModel
from citewell.models.language import EnglishDetector
from citewell.operators.compaction import compact as compact_table
from citewell.plans.catalog.exports import export_by_year, export_cards
from citewell.plans.collection.extract import write_day_files
from citewell.plans.collection.ingest import store_day_records
from citewell.plans.collection.repair import repair_runs
from citewell.plans.daily import DailyRun
from citewell.plans.recommend.random_picks import sample_work_card
from citewell.plans.recommend.run import Refinements, run_recommendations
from citewell.plans.serving import reports
from citewell.plans.serving.derived import Derivation, derive_tables
from citewell.plans.serving.freshness import compute_freshness, publish_changes
from citewell.plans.serving.presses import answer_press, serve_presses
from citewell.plans.serving.publish import split_dates_by_readiness, run_publishing
from citewell.plans.serving.reader import SqlReader
from citewell.plans.serving.views import create_report_views
from citewell.plans.snapshots.run import run_snapshots
from citewell.plans.titles.index import TitleIndex, refresh_title_index
from citewell.plans.titles.search import get_top_matches
from citewell.plans.usage.log import Press
from citewell.plans.warehouse import register_warehouse_tables, load_warehouse
from citewell.queries import all_queries
from citewell.session import build_session
from citewell.sources.day_files import read_run_files
from citewell.sources.files import Location
from citewell.sources.inputs import FILES_PER_BATCH, Inputs
from citewell.sources.repairs import Repairs
from citewell.sources.scratch import materialize, release_scratch
from citewell.sources.tables import Warehouse
from citewell.streaming.citations import follow_citations
from citewell.streaming.deliveries import stream_deliveries
from citewell.streaming.selections import follow_selections
from citewell.streaming.titles import follow_titles
from citewell.streaming.uploads import follow_uploads
from citewell.streaming.works import follow_counts, follow_highlights

# The exit status of a job that did what it could, but has to be started again later.
INCOMPLETE = 3

_REPORT_FORMATS = {
    "main": reports.HEADLINE,
    "domains": reports.DOMAIN_LINES,
    "types": reports.TYPE_LINES,
    "recommendations": reports.RECOMMENDATION_LINES,
}
_STREAMS = {
    "selections": ("selections", follow_selections),
    "uploads": ("day_files", follow_uploads),
    "counts": ("works", follow_counts),
    "highlights": ("works", follow_highlights),
    "titles": ("works", follow_titles),
    "citations": ("landed_works", follow_citations),
}
_MODELS = {
    model.name: model for model in (EnglishDetector, DomainClassifier, ImpactModel)
}
_EXPORTS = {"parquet": export_by_year, "csv": export_cards}

_OPTIONS = {
    "--data": {"required": True, "help": "folder of the input tables"},
    "--warehouse": {"required": True, "help": "folder of the stored tables"},
    "--date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "run date, yyyy-mm-dd",
    },
    "--dates": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "run dates; all if left out",
    },
    "--landing": {"help": "folder of day files; the day_files table if left out"},
    "--repairs": {
        "help": "folder of repaired days, which take the place of their uploads"
    },
    "--field-map": {"help": "CSV file to use in place of the field_domains table"},
    "--detect-language": {
        "action": "store_true",
        "help": "find English titles with the stored detector",
    },
    "--any-inflection": {
        "action": "store_true",
        "help": "match the keyword in any inflected form",
    },
    "--use-index": {
        "action": "store_true",
        "help": "do so through the stored title index",
    },
    "--look-up": {
        "action": "store_true",
        "help": "let look-up replies take precedence over the catalog",
    },
    "--database": {
        "help": "database for the tables' names; the current one if left out"
    },
    "--interval": {"help": "keep running, e.g. '1 minute'"},
    "--files-per-batch": {"type": int, "help": "most files in a micro-batch"},
    "--seed": {"type": int, "help": "seed of the random draws"},
}
_REFINEMENT_FLAGS = (
    "--detect-language",
    "--any-inflection",
    "--use-index",
    "--look-up",
)


def _get_landing_location(
    spark: SparkSession, args: argparse.Namespace
) -> Location | None:
    return Location(spark, args.landing) if args.landing else None


def _get_repairs(spark: SparkSession, args: argparse.Namespace) -> Repairs | None:
    return Repairs(Location(spark, args.repairs)) if args.repairs else None


def _load_title_index(inputs: Inputs, warehouse: Warehouse) -> TitleIndex:
    stored = TitleIndex(warehouse, inputs.inflection)
    if not stored.generations():
        raise FileNotFoundError(
            f"{warehouse.folder} has no title index; the command 'index' builds it"
        )
    return stored


def _build_refinements(
    inputs: Inputs, warehouse: Warehouse, args: argparse.Namespace
) -> Refinements:
    detector = EnglishDetector.load(warehouse) if args.detect_language else None
    titles = _load_title_index(inputs, warehouse) if args.use_index else None
    return Refinements(detector, args.any_inflection, args.look_up, titles)


def _seed_kwargs(args: argparse.Namespace) -> dict[str, int]:
    return {} if args.seed is None else {"seed": args.seed}


def _moment(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _print_json_lines(few_rows: DataFrame) -> None:
    for line in few_rows.toJSON().collect():
        print(line)


def _show_or_write(result: DataFrame, folder: str | None) -> None:
    if folder:
        result.write.parquet(folder)
    else:
        result.show(truncate=60)


def daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one day from the catalog to the serving tables, or finish a stopped one."""
    inputs = Inputs(spark, args.data, args.field_map)
    warehouse = Warehouse(spark, args.warehouse)
    DailyRun(
        inputs, warehouse, args.date, _build_refinements(inputs, warehouse, args)
    ).run()


def collect(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the recent works of each run date to JSON day files."""
    inputs = Inputs(spark, args.data)
    landing = Location(spark, args.landing)
    write_day_files(inputs.works, inputs.starts(args.dates), landing, args.lookback)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load day files into the table of typed records, and quarantine what cannot be read."""
    files, run_dates = read_run_files(
        Inputs(spark, args.data), args.dates, _get_landing_location(spark, args)
    )
    if repairs := _get_repairs(spark, args):
        files = repairs.applied_to(files, run_dates)
    store_day_records(Warehouse(spark, args.warehouse), files, run_dates, args.strict)


def repair(spark: SparkSession, args: argparse.Namespace) -> int:
    """Collect the missing and broken days of runs again from the catalog, and print them as JSON lines."""
    days = repair_runs(
        Inputs(spark, args.data),
        Location(spark, args.to),
        args.dates,
        _get_landing_location(spark, args),
    )
    _print_json_lines(
        days.where("action <> 'kept'").orderBy("execution_date", "file_date")
    )
    return 0 if days.where("NOT run_ok").isEmpty() else INCOMPLETE


def recommend(spark: SparkSession, args: argparse.Namespace) -> int:
    """Fill the three recommendation tables from day files."""
    inputs = Inputs(spark, args.data)
    warehouse = Warehouse(spark, args.warehouse)
    bad_days = run_recommendations(
        inputs,
        warehouse,
        args.dates,
        landing=_get_landing_location(spark, args),
        refinements=_build_refinements(inputs, warehouse, args),
        repairs=_get_repairs(spark, args),
    )
    return INCOMPLETE if bad_days else 0


def snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fill the five snapshot tables."""
    inputs = Inputs(spark, args.data, args.field_map)
    run_snapshots(inputs, Warehouse(spark, args.warehouse), args.dates)


def publish(spark: SparkSession, args: argparse.Namespace) -> int:
    """Refresh the serving tables for the run dates whose two batches have finished."""
    warehouse = Warehouse(spark, args.warehouse)
    _, waiting = split_dates_by_readiness(warehouse, args.dates)
    (publish_changes if args.only_changes else run_publishing)(warehouse, args.dates)
    return INCOMPLETE if waiting else 0


def status(spark: SparkSession, args: argparse.Namespace) -> int:
    """Print the run dates of each serving table that are stale, unpublished or waiting, as JSON lines."""
    behind = materialize(
        compute_freshness(Warehouse(spark, args.warehouse)).where("status <> 'current'")
    )
    _print_json_lines(behind.orderBy("execution_date", "table_name"))
    return 0 if behind.isEmpty() else INCOMPLETE


def derive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store what the SELECT statement in each <name>.sql file gives as the table of that name."""
    derivations = [Derivation.from_file(Location(spark, file)) for file in args.files]
    derive_tables(
        Warehouse(spark, args.warehouse), derivations, args.dates, args.database
    )


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print one of the chat bot's reports as JSON lines."""
    chosen = _REPORT_FORMATS[args.name]
    _print_json_lines(chosen.of(Warehouse(spark, args.warehouse).read(chosen.table)))


def random(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the card of a random work as a JSON line; a new one each time, unless a seed is given."""
    seed = secrets.randbits(63) if args.seed is None else args.seed
    _print_json_lines(sample_work_card(Inputs(spark, args.data).works, seed))


def press(spark: SparkSession, args: argparse.Namespace) -> None:
    """Log one button press, and print its answer as JSON lines."""
    if (args.id is None) != (args.at is None):
        raise ValueError("--id and --at identify a press only together")
    pressed = (
        Press(args.id, args.user, args.button, args.at)
        if args.at
        else Press.now(args.user, args.button)
    )
    _print_json_lines(
        answer_press(
            pressed, Inputs(spark, args.data), Warehouse(spark, args.warehouse)
        )
    )


def serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Answer all button presses from the serving tables, and log them."""
    inputs = Inputs(spark, args.data)
    warehouse = Warehouse(spark, args.warehouse)
    serve_presses(
        inputs.selections, inputs, warehouse, **_seed_kwargs(args)
    ).write.parquet(args.to)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Declare the warehouse's twelve tables and its reports under their SQL names, and load every run date."""
    warehouse = Warehouse(spark, args.warehouse)
    create_report_views(warehouse, args.database)
    load_warehouse(Inputs(spark, args.data, args.field_map), warehouse, args.database)


def attach(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the tables that are missing, and name all tables and reports in the catalog. Nothing is loaded."""
    warehouse = Warehouse(spark, args.warehouse)
    register_warehouse_tables(warehouse, args.database)
    create_report_views(warehouse, args.database)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SELECT statement over the names of the stored tables and the reports, and show or write its result."""
    reader = SqlReader(Warehouse(spark, args.warehouse), args.database)
    _show_or_write(reader.sql(args.statement, **dict(args.value)), args.to)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of the named tables, or of all, and print what was rewritten."""
    tables = {
        table.spec.name: table for table in Warehouse(spark, args.warehouse).tables()
    }
    if unknown := set(args.tables) - set(tables):
        raise ValueError(f"the warehouse has no tables {sorted(unknown)}")
    for name in args.tables or tables:
        for partition in compact_table(tables[name]):
            print(f"{name}/{partition}")


def unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders and version lists that no table reads any more, for a retention job to remove."""
    warehouse = Warehouse(spark, args.warehouse)
    for path in warehouse.unused_loads() + warehouse.outdated_lists():
        print(path)


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring a live table up to date, or keep it so."""
    (table, start), inputs = _STREAMS[args.name], Inputs(spark, args.data)
    if start is follow_titles:
        start = partial(start, inflection=inputs.inflection)
    files_per_batch = (
        FILES_PER_BATCH if args.files_per_batch is None else args.files_per_batch
    )
    start(
        inputs.stream(table, files_per_batch),
        Warehouse(spark, args.warehouse),
        args.interval,
    ).awaitTermination()


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the JSON day files that are new, changed or gone in a landing folder, or keep doing so."""
    landing = Location(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    stream_deliveries(
        landing, warehouse, args.interval, args.files_per_batch
    ).awaitTermination()


def index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the title index, or bring it up to date by analysing only the titles that have changed."""
    refresh_title_index(
        Inputs(spark, args.data), Warehouse(spark, args.warehouse), args.look_up
    )


def search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the ten best catalog works for a keyword in any inflection as JSON lines, from the title index."""
    inputs = Inputs(spark, args.data)
    best = get_top_matches(
        inputs.works,
        _load_title_index(inputs, Warehouse(spark, args.warehouse)).search(
            [args.keyword]
        ),
    )
    _print_json_lines(
        best.selectExpr("rank", "id", "display_name AS title", "fwci").orderBy("rank")
    )


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train a model on the catalog, store it, and record its held-out quality."""
    _MODELS[args.name].retrain(
        Inputs(spark, args.data).works, Warehouse(spark, args.warehouse)
    )


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the catalog as Parquet by year, or its cards as CSV."""
    _EXPORTS[args.format](
        Inputs(spark, args.data).works, args.to, replace=not args.keep
    )


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run any query over a data folder, and show or write its result."""
    function = all_queries()[args.name]
    if args.seed is not None and "seed" not in inspect.signature(function).parameters:
        raise ValueError(f"{args.name} takes no seed")
    _show_or_write(function(spark, args.data, **_seed_kwargs(args)), args.to)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="citewell")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(job: Callable, *options: str) -> argparse.ArgumentParser:
        command = commands.add_parser(job.__name__, help=inspect.getdoc(job))
        command.set_defaults(job=job)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
        return command

    add(daily, "--data", "--warehouse", "--date", "--field-map", *_REFINEMENT_FLAGS)

    command = add(collect, "--data", "--dates")
    command.add_argument("--landing", required=True, help="folder for the day files")
    command.add_argument(
        "--lookback", type=int, default=LOOKBACK_DAYS, help="days per run"
    )

    command = add(ingest, "--data", "--warehouse", "--dates", "--landing", "--repairs")
    command.add_argument(
        "--strict", action="store_true", help="fail unless all days are sound"
    )

    command = add(repair, "--data", "--dates", "--landing")
    command.add_argument(
        "--to",
        required=True,
        help="folder for the repaired days; may be the landing folder",
    )

    add(
        recommend,
        "--data",
        "--warehouse",
        "--dates",
        "--landing",
        "--repairs",
        *_REFINEMENT_FLAGS,
    )
    add(snapshot, "--data", "--warehouse", "--dates", "--field-map")
    add(status, "--warehouse")
    add(derive, "--warehouse", "--dates", "--database").add_argument(
        "files", nargs="+", help="in the order to run in"
    )
    add(report, "--warehouse").add_argument("name", choices=_REPORT_FORMATS)
    add(train, "--data", "--warehouse").add_argument("name", choices=_MODELS)
    add(random, "--data", "--seed")
    add(index, "--data", "--warehouse", "--look-up")
    add(search, "--data", "--warehouse").add_argument("keyword")
    add(load, "--data", "--warehouse", "--field-map", "--database")
    add(attach, "--warehouse", "--database")
    add(compact, "--warehouse").add_argument(
        "tables", nargs="*", help="names of tables"
    )
    add(unused, "--warehouse")

    command = add(publish, "--warehouse", "--dates")
    command.add_argument(
        "--only-changes",
        action="store_true",
        help="load only the tables and dates whose rows change",
    )

    command = add(sql, "--warehouse", "--database")
    command.add_argument("statement")
    command.add_argument(
        "--value",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "TEXT"),
        help="what :NAME stands for",
    )
    command.add_argument("--to", help="new folder for the result as Parquet")

    command = add(press, "--data", "--warehouse")
    command.add_argument("user")
    command.add_argument("button", help="type, field, recommend or random")
    command.add_argument(
        "--id",
        type=int,
        help="the press's own number, so that a retry is not logged again",
    )
    command.add_argument(
        "--at", type=_moment, help="its time, in ISO form; UTC unless it names a zone"
    )

    command = add(serve, "--data", "--warehouse", "--seed")
    command.add_argument(
        "--to", required=True, help="new folder for the answers as Parquet"
    )

    command = add(follow, "--data", "--warehouse", "--interval", "--files-per-batch")
    command.add_argument("name", choices=_STREAMS)

    command = add(watch, "--warehouse", "--interval", "--files-per-batch")
    command.add_argument(
        "--landing",
        required=True,
        help="folder with a folder of JSON files per run date",
    )

    command = add(export, "--data")
    command.add_argument("format", choices=_EXPORTS)
    command.add_argument("--to", required=True, help="folder for the export")
    command.add_argument(
        "--keep", action="store_true", help="fail rather than replace an export"
    )

    command = add(query, "--data", "--seed")
    command.add_argument(
        "name", choices=all_queries(), metavar="name", help="%(choices)s"
    )
    command.add_argument("--to", help="new folder for the result as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("citewell").setLevel(logging.INFO)
    spark = build_session()
    try:
        return args.job(spark, args) or 0
    finally:
        release_scratch(spark)
