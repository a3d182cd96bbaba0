"""PageRank, connected components and reachability in the citation graph."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citewell.functions.sql import named_aggregates
from citewell.functions.works import DISTINCT_REFERENCES
from citewell.operators.graph.components import connected_components
from citewell.operators.graph.distances import compute_shortest_distances
from citewell.operators.graph.pagerank import pagerank
from citewell.operators.joins import join_per_key
from citewell.operators.numbering import add_row_ids
from citewell.sources.inputs import Inputs
from citewell.sources.scratch import materialize


class CitationGraph(NamedTuple):
    """``nodes`` maps work ids to numeric node ids; ``edges`` point from the citing to the cited node."""

    nodes: DataFrame
    edges: DataFrame


def build_citation_graph(works: DataFrame, ordered: bool = False) -> CitationGraph:
    """Build the graph of distinct citations between catalog works, excluding self-citations.

    If ``ordered`` is set, node ids follow the order of the work ids, at the cost of a sort.
    """
    reference_lists = works.selectExpr("id", f"{DISTINCT_REFERENCES} AS cited")
    nodes = add_row_ids(reference_lists, "node", order="id" if ordered else None)
    references = nodes.selectExpr("node AS source", "explode(cited) AS id")
    # The filter drops both unresolved references and self-citations.
    edges = join_per_key(
        references, nodes.selectExpr("id", "node AS target"), ["id"], "left"
    ).where("coalesce(target, source) <> source")
    return CitationGraph(
        nodes.select("id", "node"), materialize(edges.select("source", "target"))
    )


def standing(graph: CitationGraph) -> DataFrame:
    """Compute each work's PageRank, in-degree (``cited_by``) and out-degree (``cites``)."""
    degrees = (
        graph.edges.selectExpr("posexplode(array(source, target)) AS (is_cited, node)")
        .groupBy("node")
        .agg(*named_aggregates(cited_by="sum(is_cited)", cites="sum(1 - is_cited)"))
    )
    return (
        graph.nodes.join(pagerank(graph.nodes, graph.edges), "node")
        .join(degrees, "node", "left")
        .selectExpr(
            "id",
            "score",
            "coalesce(cited_by, 0) AS cited_by",
            "coalesce(cites, 0) AS cites",
        )
    )


def find_citation_components(graph: CitationGraph) -> DataFrame:
    """Label each work with the smallest work id and the size of its connected component."""
    members = materialize(connected_components(graph.nodes, graph.edges))
    components = members.groupBy("component").agg(
        *named_aggregates(component_id="min(id)", component_size="count(*)")
    )
    return join_per_key(members, components, ["component"]).select(
        "id", "component_id", "component_size"
    )


def compute_citation_reach(graph: CitationGraph, num_sources: int = 3) -> DataFrame:
    """Count the works at each shortest-path distance from each of the ``num_sources`` most cited works."""
    origins = materialize(
        graph.edges.groupBy(F.expr("target AS origin"))
        .agg(*named_aggregates(citations="count(*)"))
        .join(graph.nodes.toDF("source_id", "origin"), "origin")
        .orderBy(F.desc("citations"), "source_id")
        .limit(num_sources)
    )
    return (
        compute_shortest_distances(origins, graph.edges)
        .where("distance > 0")
        .groupBy("origin", "distance")
        .agg(*named_aggregates(works="count(*)"))
        .join(F.broadcast(origins), "origin")
        .selectExpr(
            "source_id",
            "distance",
            "works",
            "sum(works) OVER (PARTITION BY origin ORDER BY distance) AS works_within",
        )
    )


def citation_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work's PageRank, normalized to a mean of 1 and accurate to within 0.1%."""
    return standing(build_citation_graph(Inputs(spark, data_dir).works))


def citation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work's weakly connected component in the citation graph."""
    return find_citation_components(build_citation_graph(Inputs(spark, data_dir).works))


def citation_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of works at each citation distance from the three most cited works."""
    return compute_citation_reach(build_citation_graph(Inputs(spark, data_dir).works))
