"""Keyword of the day: a top TF-IDF phrase from a run's English titles, and a work whose title contains it."""

import random
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citewell.functions.inflection import Inflection
from citewell.functions.sql import array_of
from citewell.functions.text import StopWords
from citewell.functions.works import IMPACT_DESC, DOMAIN, DOMAIN_ID, short_id
from citewell.models.language import EnglishDetector
from citewell.operators.parallelism import repartition_if_small
from citewell.operators.ranking import top_n_per_group
from citewell.operators.tfidf import get_top_terms
from citewell.plans.titles.index import TitleIndex, refresh_title_index
from citewell.plans.titles.search import get_top_matches, scan_titles
from citewell.sources.control import (
    collect_small,
    filter_by_run_dates,
    create_literal_df,
)
from citewell.sources.inputs import Inputs
from citewell.sources.tables import TableSpec, Warehouse

TITLE_KEYWORD = TableSpec(
    "title_keyword",
    """execution_date date, keyword string, work_url string, work_id string, title string,
       doi string, publication_date date, domain_id string, domain_name string""",
    partition_by="execution_date",
    few_rows=True,
)

KEYWORD_CHOICES = 5
WORK_CHOICES = 10
SAMPLING_SEED = 1


def filter_english_by_tag(batch: DataFrame, works: DataFrame) -> DataFrame:
    """Return the titles of records whose work is tagged as English in the catalog."""
    titles_df = repartition_if_small(
        batch.selectExpr("execution_date", "id", "display_name AS title").dropna()
    )
    # Catalog ids are unique, so an inner join is safe. Unlike a semi join, it lets a small batch be broadcast.
    return titles_df.join(works.where("lang = 'en'").select("id"), "id").drop("id")


def filter_english_by_detector(
    batch: DataFrame, detector: EnglishDetector
) -> DataFrame:
    """Return the titles that the detector classifies as English, regardless of language tag."""
    scored_df = detector.score(batch.select("execution_date", "display_name"))
    return scored_df.where("is_english").selectExpr(
        "execution_date", "display_name AS title"
    )


def sample_ranks(seed: int, num_keywords: int, num_candidates: int) -> tuple[int, int]:
    """Sample a 1-based keyword rank and work rank for lists of the given sizes, using ``seed``."""
    rng = random.Random(seed)
    return rng.randrange(num_keywords) + 1, rng.randrange(num_candidates) + 1


def pick_keywords(
    titles_df: DataFrame, stop_words: StopWords, seed: int = SAMPLING_SEED
) -> DataFrame:
    """Sample a ``keyword`` per run date, along with the work rank to select for each candidate count."""
    top_terms_df = get_top_terms(
        titles_df, ["execution_date"], stop_words, KEYWORD_CHOICES
    ).selectExpr("*", "int(count(*) OVER (PARTITION BY execution_date)) AS choices")
    sampled_ranks = [
        [
            sample_ranks(seed, num_keywords, num_candidates)
            for num_candidates in range(1, WORK_CHOICES + 1)
        ]
        for num_keywords in range(1, KEYWORD_CHOICES + 1)
    ]
    keyword_ranks = array_of(rank_pairs[0][0] for rank_pairs in sampled_ranks)
    work_ranks = ", ".join(
        array_of(rank for _, rank in rank_pairs) for rank_pairs in sampled_ranks
    )
    return top_terms_df.where(
        f"rank = element_at({keyword_ranks}, choices)"
    ).selectExpr(
        "execution_date",
        "term AS keyword",
        f"element_at(array({work_ranks}), choices) AS work_ranks",
    )


def pick_works(
    keywords_df: DataFrame,
    works: DataFrame,
    matcher: Inflection | TitleIndex | None = None,
) -> DataFrame:
    """For each row from ``pick_keywords``, select one of the top works whose title contains the keyword.

    With an ``Inflection``, matches allow inflected forms and general stop words between the words.
    A ``TitleIndex`` returns the same matches without scanning the titles.
    """
    # There is one row per run date. Collecting them checks the size before they are broadcast in joins.
    keyword_rows = collect_small(keywords_df)
    phrases = {row.keyword for row in keyword_rows}
    works = works.selectExpr(
        "id",
        "display_name AS title",
        "doi",
        "publication_date",
        f"{DOMAIN_ID} AS domain_id",
        f"{DOMAIN} AS domain_name",
        "fwci",
    )
    if isinstance(matcher, TitleIndex):
        candidates_df = get_top_matches(works, matcher.search(phrases), WORK_CHOICES)
    else:
        matches_df = scan_titles(works, phrases, matcher).withColumnRenamed(
            "phrase", "keyword"
        )
        candidates_df = top_n_per_group(
            matches_df, ["keyword"], [IMPACT_DESC, "id"], WORK_CHOICES
        )
    return (
        candidates_df.selectExpr(
            "*", "int(count(*) OVER (PARTITION BY keyword)) AS choices"
        )
        .join(
            F.broadcast(
                create_literal_df(
                    works.sparkSession, keyword_rows, keywords_df.schema.toDDL()
                )
            ),
            "keyword",
        )
        .where("rank = element_at(work_ranks, choices)")
        .selectExpr(
            "* EXCEPT (id, fwci, rank, choices, work_ranks)",
            "id AS work_url",
            f"{short_id('id')} AS work_id",
        )
    )


def store_keyword_picks(
    warehouse: Warehouse,
    batch: DataFrame,
    inputs: Inputs,
    run_dates: Sequence[date] | None = None,
    detector: EnglishDetector | None = None,
    any_inflection: bool = False,
    index: TitleIndex | None = None,
) -> None:
    """Overwrite the keyword partitions for the given run dates (default: all dates in the batch).

    English titles are identified by ``detector`` if given, otherwise by the catalog's language tag.
    Searching with an ``index`` always matches inflected forms.
    """
    batch, run_dates = filter_by_run_dates(batch, run_dates)
    titles_df = (
        filter_english_by_detector(batch, detector)
        if detector
        else filter_english_by_tag(batch, inputs.works)
    )
    matcher = index or (inputs.inflection if any_inflection else None)
    picks_df = pick_works(
        pick_keywords(titles_df, inputs.stop_words), inputs.works, matcher
    )
    warehouse.table(TITLE_KEYWORD).replace_partitions(picks_df, run_dates)


def top_title_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 title phrases per run."""
    inputs = Inputs(spark, data_dir)
    titles_df = filter_english_by_tag(inputs.landed_works, inputs.works)
    return get_top_terms(titles_df, ["execution_date"], inputs.stop_words, limit=20)


def title_keyword_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each run's keyword of the day with its matching work, and return the table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    store_keyword_picks(warehouse, inputs.landed_works, inputs)
    return warehouse.read(TITLE_KEYWORD)


def title_keyword_job_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant of ``title_keyword_job`` that uses the stored title index and matches inflected forms."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    store_keyword_picks(
        warehouse,
        inputs.landed_works,
        inputs,
        index=refresh_title_index(inputs, warehouse),
    )
    return warehouse.read(TITLE_KEYWORD)


def title_keyword_job_detected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant of ``title_keyword_job`` that uses a detector trained on the catalog instead of language tags."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    detector = EnglishDetector.train(inputs.works)
    store_keyword_picks(warehouse, inputs.landed_works, inputs, detector=detector)
    return warehouse.read(TITLE_KEYWORD)
