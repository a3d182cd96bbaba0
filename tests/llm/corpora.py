"""Builders for small test corpora. All words, texts and sources are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citewell.specs import read_spec_sql

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "id",
    "version",
    "row",
    "spans",
    "cut",
    "start",
    "score",
    "size",
    "copy",
    "n_words",
    "a.b",
    "count",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "two words",
    "\u00a0\u2003",
    "naïve 😀 \x00 日本語 É é",
]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("untouched").alias(name) for name in CONFLICTING_COLUMNS)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create documents from (doc_id, text, ...) tuples, with omitted columns null and conflicting columns added."""
    return with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [
        f"w{word_id}" + "é" * (word_id % 13)
        for word_id in rng.choices(range(vocab_size), k=count)
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for position in rng.sample(range(len(edited)), n_edits):
        edited[position] = f"new{rng.getrandbits(40)}"
    return edited


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Return (doc_id, text) rows plus edge cases: unusual texts, a duplicate row, a reused ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS], start=-2))
    return [*rows, rows[3], (rows[4][0], texts[0]), (None, texts[1]), (None, None)]


def run_reference_sql(data_dir, name: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for view in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {view} AS FROM '{data_dir}/{view}.parquet'"
            )
        return connection.execute(read_spec_sql(name)).fetchall()
