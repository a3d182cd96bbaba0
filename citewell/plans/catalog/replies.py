"""Parse replies to single-work lookups into typed records and merge them into the catalog."""

import logging

from pyspark.sql import DataFrame, SparkSession

from citewell.functions.dates import parse_iso_date
from citewell.functions.loose_json import (
    as_boolean,
    as_double,
    as_integer,
    preserve_number_literal,
    elements,
    is_json_object,
    get_json_member,
)
from citewell.functions.works import keyword_text
from citewell.operators.loads import insert_if_absent
from citewell.operators.parallelism import repartition_if_small
from citewell.operators.ranking import first_per_group
from citewell.plans.progress import run_branches
from citewell.sources.control import collect_small
from citewell.sources.inputs import Inputs
from citewell.sources.scratch import discard, materialize
from citewell.sources.tables import TableSpec, Warehouse

log = logging.getLogger(__name__)

CITATION_COUNTS = TableSpec(
    "citation_counts",
    "id string, cited_by_count bigint, origin string, refreshed_at timestamp",
)
IGNORED_REPLIES = TableSpec(
    "ignored_replies", "reply_id bigint, work_url string, problem string"
)
DELETED_WORKS = TableSpec(
    "deleted_works", "reply_id bigint, id string, fetched_at timestamp"
)

# Fields are read as strings, or as variants where quoting matters, so that a type mismatch in one
# field cannot break parsing of the others.
_REPLY_BODY_SCHEMA = """
    display_name string, doi string, publication_date string, type string, is_oa string,
    primary_topic string, cited_by_count variant, counts_by_year string, keywords string, fwci string"""

_PROBLEM_EXPR = f"""
    CASE WHEN http_status IS NULL THEN 'no status'
         WHEN http_status <> 200 THEN concat('status ', string(http_status))
         WHEN NOT {is_json_object("body")} THEN 'unreadable body' END"""


def _sum_yearly_counts_expr(counts_json: str) -> str:
    """Build SQL that sums the integer counts in a JSON array, for entries whose year is an integer or missing."""
    entries = f"""transform(coalesce({elements(counts_json)}, array()), item -> struct(
        array_contains(json_object_keys(item), 'year') AS has_year,
        from_json(item, 'year variant, cited_by_count variant') AS members))"""
    year_condition = (
        f"NOT entry.has_year OR {as_integer('entry.members.year')} IS NOT NULL"
    )
    count_expr = f"if({year_condition}, coalesce({as_integer('entry.members.cited_by_count')}, 0), 0)"
    return f"aggregate({entries}, 0L, (sum, entry) -> try_add(sum, {count_expr}))"


def parse_replies(replies: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse each reply into a detail record, setting ``problem`` if the reply failed or is malformed."""
    parsed = repartition_if_small(replies).selectExpr(
        "*", f"from_json(body, '{_REPLY_BODY_SCHEMA}') AS work"
    )
    topic = (
        "from_json(work.primary_topic, 'domain string, field string, subfield string')"
    )
    keyword_names = f"transform({elements('work.keywords')}, item -> {get_json_member('item', 'display_name')})"
    return parsed.selectExpr("*", f"{topic} AS topic").selectExpr(
        "reply_id",
        "work_url",
        *passthrough_columns,
        f"{preserve_number_literal('work.display_name', 'body', 'display_name')} AS title",
        f"{preserve_number_literal('work.doi', 'body', 'doi')} AS doi",
        f"{parse_iso_date('work.publication_date')} AS publication_date",
        f"{preserve_number_literal('work.type', 'body', 'type')} AS type",
        f"{as_boolean('work.is_oa')} AS is_oa",
        *(
            f"{get_json_member(f'topic.{level}', 'display_name')} AS {level}"
            for level in ("domain", "field", "subfield")
        ),
        f"{as_integer('work.cited_by_count')} AS cited_by_count",
        f"{_sum_yearly_counts_expr('work.counts_by_year')} AS citations_past_decade",
        f"{keyword_text(keyword_names)} AS keywords",
        f"{as_double('work.fwci')} AS fwci",
        f"{_PROBLEM_EXPR} AS problem",
    )


def get_latest_usable_replies(replies: DataFrame) -> DataFrame:
    """Return the latest valid or 404 reply for each requested ``id``. A 404 has ``problem`` set."""
    usable = parse_replies(replies, "fetched_at", "http_status").where(
        "problem IS NULL OR http_status = 404"
    )
    latest = first_per_group(usable, ["work_url"], ["fetched_at DESC", "reply_id DESC"])
    return latest.withColumnRenamed("work_url", "id")


def _classify_replies(replies: DataFrame) -> DataFrame:
    """Classify each reply as a delete (``gone``), an upsert (``count``) or invalid (``problem``)."""
    raw_count = "from_json(body, 'cited_by_count string').cited_by_count"
    with_counts = repartition_if_small(replies).selectExpr(
        "*",
        rf"try_cast(regexp_extract({raw_count}, r'^(\d{{1,18}})\z') AS bigint) AS count",
    )
    return with_counts.selectExpr(
        "reply_id",
        "work_url",
        "fetched_at",
        "http_status <=> 404 AS gone",
        "count",
        f"""if(http_status <=> 404, NULL,
               coalesce({_PROBLEM_EXPR}, if(count IS NULL, 'no citation count', NULL))) AS problem""",
    )


def seed_citation_counts(warehouse: Warehouse, works: DataFrame) -> None:
    """Overwrite the citation counts table with the counts from the catalog."""
    warehouse.table(CITATION_COUNTS).replace(
        works.selectExpr(
            "id",
            "cited_by_count",
            "'kept' AS origin",
            "timestamp(NULL) AS refreshed_at",
        )
    )


def merge_replies(warehouse: Warehouse, replies: DataFrame) -> None:
    """Merge each work's latest usable reply: a 404 deletes the work and a 200 upserts it.

    A reply older than the last one applied has no effect and does not restore a deleted work.
    Ignored replies and deletions are written first, so that a retry loses neither.
    """
    classified = materialize(_classify_replies(replies))
    changes = classified.where("problem IS NULL").withColumnRenamed("work_url", "id")
    tombstones = warehouse.read(DELETED_WORKS).selectExpr("*", "true AS gone")
    latest_changes = first_per_group(
        changes.unionByName(tombstones, allowMissingColumns=True),
        ["id"],
        ["fetched_at DESC", "reply_id DESC"],
    )

    target = warehouse.table(CITATION_COUNTS)
    joined = materialize(
        target.read()
        .join(latest_changes, "id", "full")
        .selectExpr(
            "*",
            "coalesce(fetched_at >= refreshed_at, fetched_at IS NOT NULL) AS applies",
        )
    )

    def insert_new_replies(spec: TableSpec, df: DataFrame) -> None:
        insert_if_absent(warehouse.table(spec), df, ["reply_id"], ["reply_id"])

    deleted = joined.where("applies AND gone AND origin IS NOT NULL")
    run_branches(
        warehouse.spark,
        {
            IGNORED_REPLIES.name: lambda: insert_new_replies(
                IGNORED_REPLIES, classified.where("problem IS NOT NULL")
            ),
            DELETED_WORKS.name: lambda: insert_new_replies(DELETED_WORKS, deleted),
        },
    )
    target.replace(
        joined.where("NOT (applies AND gone)").selectExpr(
            "id",
            "if(applies, count, cited_by_count) AS cited_by_count",
            """CASE WHEN NOT applies THEN origin
                    WHEN origin IN ('kept', 'updated') THEN 'updated'
                    ELSE 'inserted' END AS origin""",
            "if(applies, fetched_at, refreshed_at) AS refreshed_at",
        )
    )
    discard(classified, joined)


def parse_work_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a typed detail record for each successful, parseable reply and log counts of skipped replies."""
    parsed = materialize(parse_replies(Inputs(spark, data_dir).detail_replies))
    for problem, count in collect_small(
        parsed.where("problem IS NOT NULL").groupBy("problem").count()
    ):
        log.info("%d replies are skipped: %s", count, problem)
    return parsed.where("problem IS NULL").drop("problem")


def merge_detail_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all replies into the catalog's citation counts and return the result."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    seed_citation_counts(warehouse, inputs.works)
    merge_replies(warehouse, inputs.detail_replies)
    return warehouse.read(CITATION_COUNTS)
