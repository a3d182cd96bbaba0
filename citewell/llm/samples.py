"""Size-limited samples of labelled texts for training the classifiers."""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citewell.sources.control import collect_small, create_literal_df

_DRAW_RESOLUTION = 2**40


class SampleLimits(NamedTuple):
    """Upper limits on the training data held in memory, regardless of corpus size."""

    rows: int = 4000
    text_bytes: int = 12_000_000


def sample_rows(labelled: DataFrame, limits: SampleLimits, balanced: bool) -> DataFrame:
    """Sample about ``limits.rows`` rows by hashing ``doc_id``, adding a ``draw`` between 0 and 1.

    If ``balanced``, stratify by ``label`` with equal quotas; otherwise sample uniformly.
    """
    counts = dict(collect_small(labelled.groupBy("label").count()))
    denominators = {
        label: count * len(counts) if balanced else sum(counts.values())
        for label, count in counts.items()
    }
    fractions = [
        (label, min(limits.rows / denominator, 1.0))
        for label, denominator in denominators.items()
    ]
    schema = f"label {labelled.schema['label'].dataType.simpleString()}, chance double"
    return (
        labelled.join(
            F.broadcast(create_literal_df(labelled.sparkSession, fractions, schema)),
            "label",
        )
        .selectExpr(
            "* EXCEPT (chance)",
            f"pmod(xxhash64(doc_id), {_DRAW_RESOLUTION}) / {_DRAW_RESOLUTION} / chance AS draw",
        )
        .where("draw < 1")
    )


def collect_sample(sampled: DataFrame, limits: SampleLimits) -> pa.Table:
    """Collect the ``label`` and full ``text`` of as many sampled rows as ``limits`` allows, lowest ``draw`` first."""
    # The window runs after the limit. The constant partition key only suppresses Spark's unpartitioned window warning.
    window_spec = "OVER (PARTITION BY everything ORDER BY draw, text, label ROWS UNBOUNDED PRECEDING)"
    return (
        sampled.where(f"octet_length(text) <= {limits.text_bytes}")
        .select("draw", "text", "label")
        .orderBy("draw", "text", "label")
        .limit(limits.rows)
        .selectExpr("*", "draw >= 0 AS everything")
        .selectExpr("label", "text", f"sum(octet_length(text)) {window_spec} AS used")
        .where(f"used <= {limits.text_bytes}")
        .toArrow()
    )
