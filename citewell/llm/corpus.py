"""Corpus table helpers and the document key shared by all operators.

Unless an operator documents otherwise:

- Null text is treated as empty, and an empty input produces an empty result.
- Every row is a document and gets an output row, even if the row or its ``doc_id`` is a duplicate.
- A null ``doc_id`` sorts last.
- Other columns pass through unchanged, whatever their names, except that an output column
  replaces an input column of the same name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citewell.operators.parallelism import repartition_if_small
from citewell.operators.ranking import first_per_group

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

NULL_ID_SENTINEL = 2**63 - 1
# Join key for attaching results to documents. ``version`` distinguishes different texts with the same id.
DOC_KEY = ["id", "version"]
_KEY_COLUMNS = (
    f"coalesce(bigint(doc_id), {NULL_ID_SENTINEL}) AS id",
    "hash(text) AS version",
)

# Regex character ranges for scripts without spaces between words: Thai, Lao, Tibetan, Burmese, Khmer, kana and Han.
UNSPACED_SCRIPTS = r"\x{0E00}-\x{109F}\x{1780}-\x{17FF}\x{3041}-\x{30FA}\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"

_TEXT_BYTES_PER_CORE = 3 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return a predicate for whether the CRC32 of ``doc_id`` assigns a document to ``fold``. False for null ids."""
    return F.expr(f"crc32(binary(string(doc_id))) % {n_folds} <=> {fold}")


def repartition_texts(texts: DataFrame) -> DataFrame:
    return repartition_if_small(texts, _TEXT_BYTES_PER_CORE)


def select_keyed_text(docs: DataFrame, *columns: str) -> DataFrame:
    """Select each document's key and text, plus any additional ``columns``."""
    return repartition_texts(docs.selectExpr(*_KEY_COLUMNS, "text", *columns))


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select each document's key and pack all input columns into the ``row`` struct to avoid name collisions."""
    return docs.selectExpr(*_KEY_COLUMNS, "struct(*) AS row")


def deduplicate_by_key(rows: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep one packed row per document key and ``extra_keys``."""
    return first_per_group(rows, [*DOC_KEY, *extra_keys], ["xxhash64(string(row))"])


def unpack_rows(rows: DataFrame, **result_exprs: str) -> DataFrame:
    """Expand the ``row`` struct and add ``result_exprs`` as columns, replacing any of the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    columns |= {
        name: F.expr(expression).alias(name)
        for name, expression in result_exprs.items()
    }
    return rows.select(*columns.values())
