"""Build a training mix from raw documents in five stages, each consuming the full output of the previous one.

Each stage takes the session, the documents and the data directory. It drops input columns that are not
in the documents schema, and returns an empty result for an empty input. See ``citewell.llm.corpus``
for how null ids and duplicate rows are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citewell.llm.corpus import DOCUMENT_COLUMNS, read_table
from citewell.llm.decontamination import flag_contamination
from citewell.llm.language import drop_unidentified, train_language_model
from citewell.llm.minhash import SimilarityConfig, drop_near_duplicates
from citewell.llm.mixing import MixConfig, mix_sources
from citewell.llm.steps import checkpoint_frame
from citewell.llm.substring_dedup import remove_duplicate_passages
from citewell.session import build_session
from citewell.sources.scratch import discard, release_scratch

# Shorter duplicate passages are mostly common phrases and boilerplate, which do not justify altering a document.
PASSAGE_WORDS = 50


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not mostly in one of the corpus's languages.

    The model is trained on the rows that have a ``lang`` label, and is also applied to unlabeled rows.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Documents with no words are never clustered."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def cut_seen_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id. Drop a document only if it loses every word."""
    deduplicated_docs = remove_duplicate_passages(
        docs.select(*DOCUMENT_COLUMNS), PASSAGE_WORDS
    )
    return (
        deduplicated_docs.where("n_removed = 0 OR n_removed < n_words")
        .withColumn("n_chars", F.expr("if(n_removed = 0, n_chars, length(text))"))
        .select(*DOCUMENT_COLUMNS)
    )


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with a benchmark item. Documents with null or empty text are kept."""
    flagged_docs = flag_contamination(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_docs.where("NOT contaminated").select(*DOCUMENT_COLUMNS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample documents to match the source weights; ``copy`` numbers each document's copies.

    Documents with no source are treated as a single source, and documents with no words are dropped.
    """
    return mix_sources(
        docs.select(*DOCUMENT_COLUMNS), MixConfig((5, 2, 1), scale=1.5, max_copies=2)
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("minhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_seen_passages),
    ("benchmark_decontamination", drop_benchmark_overlaps),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the documents in ``sf_dir``, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_input = docs
        docs = checkpoint_frame(stage(spark, docs, sf_dir))
        discard(stage_input)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("to", help="new folder for the mix as Parquet")
    args, spark = parser.parse_args(), build_session()
    try:
        run(spark, args.data).write.parquet(args.to)
    finally:
        release_scratch(spark)


if __name__ == "__main__":
    main()
