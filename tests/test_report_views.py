"""Tests that report views are queryable with plain SQL and reflect every load."""

import pytest

from citewell.plans.serving.publish import (
    CITED_LABEL,
    HIGHLIGHT_LABEL,
    KEYWORD_LABEL,
    RECOMMENDATIONS,
)
from citewell.plans.serving.views import REPORT_LINES, create_report_views
from citewell.plans.warehouse import load_warehouse
from citewell.sources.catalog import SchemaConflictError
from citewell.sources.tables import Warehouse
from tests.builders import day, make_df
from tests.checks import rows
from tests.odd_tables import make_edge_case_tables


@pytest.fixture(autouse=True)
def names_are_given_back(warehouse):
    yield
    warehouse.detach()


@pytest.fixture(scope="module")
def loaded(spark, inputs_of, tmp_path_factory):
    """Create the report views first, then load the edge-case tables into the warehouse."""
    inputs = inputs_of(**make_edge_case_tables())
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    create_report_views(warehouse, "loaded")
    load_warehouse(inputs, warehouse, "loaded")
    yield inputs
    warehouse.detach()


def test_filtering_lines_by_report_scans_one_table(spark, loaded):
    lines_df = spark.sql(f"SELECT * FROM loaded.{REPORT_LINES} WHERE report = 'type'")
    assert {
        file.split("/load=")[0].rpartition("/")[2] for file in lines_df.inputFiles()
    } == {"serving_type"}
    assert lines_df.count() == 9


def test_report_lines_use_latest_execution_date_across_reloads(spark, warehouse):
    query = f"SELECT position, execution_date, detail FROM {create_report_views(warehouse, 'served').view(REPORT_LINES)}"
    table = warehouse.table(RECOMMENDATIONS)

    def publish(run_day: int, *recommendations: tuple[str | None, str]) -> None:
        records = [
            (day(run_day), title, None, label, None) for title, label in recommendations
        ]
        table.replace_partitions(
            make_df(spark, records, RECOMMENDATIONS.schema), [day(run_day)]
        )

    assert rows(spark.sql(query)) == []
    publish(1, ("old", KEYWORD_LABEL))
    publish(2, ("a", HIGHLIGHT_LABEL), (None, CITED_LABEL), ("z", CITED_LABEL))
    assert rows(spark.sql(query)) == [
        (1, day(2), "z"),
        (2, day(2), None),
        (3, day(2), "a"),
    ]
    publish(2, ("again", HIGHLIGHT_LABEL))
    assert rows(spark.sql(query)) == [(1, day(2), "again")]
    publish(2)
    assert rows(spark.sql(query)) == [(1, day(1), "old")]


def test_only_warehouse_owned_views_are_replaced_and_dropped(spark, warehouse):
    for _ in range(2):
        create_report_views(warehouse, "shared")
    spark.sql("CREATE OR REPLACE VIEW shared.report_main AS SELECT 'theirs' AS owner")
    with pytest.raises(SchemaConflictError, match="already names"):
        create_report_views(warehouse, "shared")

    warehouse.detach()
    assert [
        table.name
        for table in spark.catalog.listTables("shared")
        if not table.isTemporary
    ] == ["report_main"]
    assert rows(spark.table("shared.report_main")) == [("theirs",)]
