"""Find related works by co-citation and bibliographic coupling (shared references)."""

from pyspark.sql import DataFrame, SparkSession

from citewell.functions.works import DISTINCT_REFERENCES
from citewell.operators.cooccurrence import top_cooccurring_items
from citewell.operators.overlap import find_overlapping_pairs
from citewell.plans.citations.graph import build_citation_graph
from citewell.sources.inputs import Inputs


def find_co_cited_works(
    works: DataFrame, limit: int = 5, at_least: int = 2
) -> DataFrame:
    """Return the top ``limit`` co-cited works for each work.

    ``at_least`` sets the minimum co-citation count, since a single co-citation may be coincidental.
    """
    graph = build_citation_graph(works, ordered=True)
    co_cited_pairs = top_cooccurring_items(
        graph.edges.toDF("list", "item"), limit, at_least
    )
    return (
        co_cited_pairs.join(graph.nodes.toDF("id", "item"), "item")
        .join(graph.nodes.toDF("related_id", "other"), "other")
        .selectExpr("id", "rank", "related_id", "together AS co_citations")
    )


def co_cited_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five works most often co-cited with each work."""
    return find_co_cited_works(Inputs(spark, data_dir).works)


def works_sharing_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of works with at least five shared references and a Jaccard similarity of 0.5 or more."""
    reference_sets = Inputs(spark, data_dir).works.selectExpr(
        "id", f"{DISTINCT_REFERENCES} AS items"
    )
    return find_overlapping_pairs(reference_sets, min_shared=5, min_overlap=0.5)
