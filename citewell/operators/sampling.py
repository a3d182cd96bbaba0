"""Uniform random sampling that is deterministic for a given seed and dataset, regardless of partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citewell.functions.sql import named_aggregates
from citewell.operators.joins import join_per_key
from citewell.sources.control import collect_small, create_literal_df

_ROWS_PER_BUCKET = 2_000
_MAX_BUCKET_BITS = 16


def sample_one(population: DataFrame, key: str, seed: int) -> DataFrame:
    """Sample one row uniformly by taking the smallest seeded hash of ``key``, which must be unique."""
    return population.orderBy(F.expr(f"xxhash64({seed}L, {key})"), key).limit(1)


def sample_per_request(
    requests: DataFrame, request_key: str, population: DataFrame, key: str, seed: int
) -> DataFrame:
    """Assign each request the ``key`` of a population row, sampled uniformly with replacement.

    The population is ordered by hash, and each request's hash selects a position in that order.
    Rows are numbered within evenly sized hash buckets, of which there are at most 65,536.
    """
    population_size = population.count()
    bucket_bits = min(
        max((population_size // _ROWS_PER_BUCKET).bit_length(), 4), _MAX_BUCKET_BITS
    )
    bucketed = population.selectExpr(
        key, f"shiftright(xxhash64({key}), {64 - bucket_bits}) AS bucket"
    )
    numbered = bucketed.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY bucket ORDER BY xxhash64({key}), {key}) - 1L AS place",
    )

    # Index each bucket by the fixed-size pages of positions it overlaps. This turns the range
    # lookup from position to bucket into an equi-join.
    page_size = (population_size >> bucket_bits) + 1
    pages, offset = [], 0
    for bucket, row_count in sorted(
        collect_small(bucketed.groupBy("bucket").agg(*named_aggregates(n="count(*)")))
    ):
        page_range = range(
            offset // page_size, (offset + row_count - 1) // page_size + 1
        )
        pages += [(page, bucket, offset, row_count) for page in page_range]
        offset += row_count
    bucket_index = create_literal_df(
        requests.sparkSession,
        pages,
        "page bigint, bucket bigint, first bigint, size bigint",
    )

    sampled_positions = (
        requests.selectExpr(
            "*",
            f"pmod(xxhash64({seed}L, {request_key}), {max(population_size, 1)}) AS position",
        )
        .selectExpr("*", f"position DIV {page_size} AS page")
        .join(F.broadcast(bucket_index), "page")
        .where("position >= first AND position < first + size")
        .selectExpr(*requests.columns, "bucket", "position - first AS place")
    )
    return join_per_key(sampled_positions, numbered, ["bucket", "place"]).drop(
        "bucket", "place"
    )
