"""Datasets for the dashboard charts."""

from pyspark.sql import DataFrame, SparkSession

from citewell.functions.sql import named_aggregates
from citewell.functions.works import DOMAIN, FIELD, SUBFIELD, or_unknown
from citewell.plans.serving.statements import Report
from citewell.plans.snapshots.run import snapshot_daily_job, snapshot_field_job
from citewell.plans.snapshots.tables import DOMAIN_COLUMNS, META_DAILY, META_FIELD
from citewell.sources.inputs import Inputs

# Each field's share and rank within its domain; unmapped fields form their own group.
FIELD_SHARES = Report(
    "dashboard_field_shares",
    META_FIELD,
    """SELECT *, sum(count) OVER siblings AS domain_count, count / sum(count) OVER siblings AS share,
              row_number() OVER (PARTITION BY execution_date, domain ORDER BY count DESC, field) AS rank
       FROM {rows}
       WINDOW siblings AS (PARTITION BY execution_date, domain)""",
    newest_only=False,
)
# Latest counts per publication day, and the number of late arrivals since its first snapshot.
DAILY_TREND = Report(
    "dashboard_daily_trend",
    META_DAILY,
    f"""SELECT *, total - first_total AS late_added
        FROM (
            SELECT publication_date, max(execution_date) AS last_execution_date, count(*) AS snapshots,
                   {", ".join(f"max_by(`{name}`, execution_date) AS `{name}`" for name in ("total", *DOMAIN_COLUMNS))},
                   min_by(total, execution_date) AS first_total
            FROM {{rows}}
            GROUP BY publication_date
        )""",
    newest_only=False,
)


def compute_topic_rollup(works: DataFrame) -> DataFrame:
    """Count works at each level of the topic hierarchy by rolling up pre-aggregated subfield counts."""
    levels = {"domain": DOMAIN, "field": FIELD, "subfield": SUBFIELD}
    leaf_counts_df = (
        works.selectExpr(
            *(f"{or_unknown(path)} AS {name}" for name, path in levels.items()), "is_oa"
        )
        .groupBy(*levels)
        .agg(*named_aggregates(works="count(*)", oa_works="count_if(is_oa)"))
    )
    # A zero-count placeholder guarantees a grand total row even when the catalog is empty.
    placeholder_df = works.sparkSession.sql("SELECT NULL, NULL, NULL, 0L, 0L")
    rollup_df = (
        leaf_counts_df.union(placeholder_df)
        .rollup(*levels)
        .agg(
            *named_aggregates(
                depth="3 - bit_count(grouping_id())",
                works="sum(works)",
                oa_works="sum(oa_works)",
            )
        )
        .where("works > 0 OR depth = 0")
    )
    sibling_window = (
        "PARTITION BY depth, if(depth > 1, domain, NULL), if(depth > 2, field, NULL)"
    )
    return rollup_df.selectExpr(
        "depth",
        *(f"coalesce({name}, '') AS {name}" for name in levels),
        "works",
        "oa_works",
        f"if(depth = 0, 1, works / sum(works) OVER ({sibling_window})) AS share_of_parent",
    )


def dashboard_field_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's share and rank within its domain for every snapshot."""
    return FIELD_SHARES.of(snapshot_field_job(spark, data_dir))


def dashboard_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest counts for every publication day covered by a snapshot."""
    return DAILY_TREND.of(snapshot_daily_job(spark, data_dir))


def dashboard_topic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and open-access work counts at the catalog, domain, field and subfield levels."""
    return compute_topic_rollup(Inputs(spark, data_dir).works)
