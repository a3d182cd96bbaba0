"""Flattened views of the nested work records."""

from pyspark.sql import DataFrame, SparkSession

from citewell.functions.display import truncate_title
from citewell.functions.works import DETAIL_COLUMNS, DOMAIN, SUBFIELD, short_id
from citewell.sources.inputs import Inputs

CARD_SCHEMA = """
    work_url string, title string, first_author string, publication_date date,
    cited_by_count bigint, type string, domain string, subfield string"""


def build_work_cards(works: DataFrame) -> DataFrame:
    """Build the summary card shown for each work in chat messages."""
    return works.selectExpr(
        "id AS work_url",
        f"{truncate_title('display_name')} AS title",
        "get(authorships, 0).author.display_name AS first_author",
        "publication_date",
        "cited_by_count",
        "type",
        f"{DOMAIN} AS domain",
        f"{SUBFIELD} AS subfield",
    )


def work_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every work with its short id, topic names, citation total and keywords as text."""
    works = Inputs(spark, data_dir).works
    return works.selectExpr("id", f"{short_id('id')} AS work_id", *DETAIL_COLUMNS)
