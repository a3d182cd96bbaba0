"""Catalog exports for downstream teams."""

from pyspark.sql import DataFrame, SparkSession

from citewell.functions.sql import array_length, named_aggregates
from citewell.plans.catalog.details import CARD_SCHEMA, build_work_cards
from citewell.schemas import INPUT_SCHEMAS
from citewell.sources.exports import read_csv, write_csv, write_parquet
from citewell.sources.inputs import Inputs
from citewell.sources.scratch import new_scratch_path


def export_by_year(works: DataFrame, path: str, replace: bool = True) -> DataFrame:
    """Write works as Parquet partitioned by publication year (0 if unknown), and read them back."""
    with_year = works.selectExpr(
        "*", "coalesce(year(publication_date), 0) AS publication_year"
    )
    write_parquet(with_year, path, "publication_year", replace)
    return works.sparkSession.read.schema(
        f"{INPUT_SCHEMAS['works']}, publication_year int"
    ).parquet(path)


def export_cards(works: DataFrame, path: str, replace: bool = True) -> DataFrame:
    """Write one card per work as CSV, and read the cards back."""
    write_csv(build_work_cards(works), path, replace)
    return read_csv(works.sparkSession, path, CARD_SCHEMA)


def export_works_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog by year, and return control totals computed from the written files."""
    exported = export_by_year(
        Inputs(spark, data_dir).works, new_scratch_path(spark, "works").path
    )
    return exported.groupBy("publication_year").agg(
        *named_aggregates(
            works="count(*)",
            with_topic="count(primary_topic)",
            null_reference_lists="count_if(referenced_works IS NULL)",
            reference_entries=f"sum({array_length('referenced_works')})",
            author_entries=f"sum({array_length('authorships')})",
            first_id="min(id)",
            last_id="max(id)",
        )
    )


def export_work_cards_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every work's card as CSV, and return the cards read back from the export."""
    return export_cards(
        Inputs(spark, data_dir).works, new_scratch_path(spark, "cards").path
    )
