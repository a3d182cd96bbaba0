"""Point-in-time work counts for each daily run start, computed in a single pass over the catalog."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citewell.functions.dates import in_any_window, in_window, window_days, window_start
from citewell.functions.sql import named_aggregates
from citewell.functions.works import DOMAIN, FIELD, or_unknown, to_column_name
from citewell.operators.as_of import carry_forward, tag_first_cutoff
from citewell.plans.snapshots.tables import DOMAIN_COLUMNS, TYPE_COLUMNS
from citewell.sources.control import create_literal_df
from citewell.sources.inputs import DailyRun
from citewell.sources.scratch import materialize

# The recent window looks back three days from the run date, so it spans four dates.
RECENT_DAYS = 4

_RUN_START_KEY = ["execution_date", "started_at"]
_DOMAIN_COUNTS = {"total": "sum(works)"} | {
    column: f"sum(if({to_column_name(or_unknown('domain'))} = '{name}', works, 0))"
    for column, name in DOMAIN_COLUMNS.items()
}


def field_map(field_domains: DataFrame) -> DataFrame:
    """Return one row per raw field name with its mapping line count (``map_lines``) and the last line's ``domain``."""
    return (
        field_domains.where("field IS NOT NULL")
        .groupBy("field")
        .agg(*named_aggregates(map_lines="count(*)", domain="max_by(domain, line_no)"))
    )


class CatalogCounts:
    """Point-in-time catalog counts for one or more run starts.

    Each aggregation returns rows per run start, identified by execution_date and started_at.
    """

    def __init__(self, works: DataFrame, run_starts: Sequence[DailyRun]):
        run_starts = sorted(run_starts)
        self._moments = len(run_starts)
        self._starts = create_literal_df(
            works.sparkSession,
            ((index, *start) for index, start in enumerate(run_starts)),
            "moment int, started_at timestamp, execution_date date",
        )
        in_lookback_window = in_any_window(
            "publication_date", [start.execution_date for start in run_starts]
        )
        tagged_df = tag_first_cutoff(
            works, "indexed_at", [start.started_at for start in run_starts]
        )
        self._counts = tagged_df.selectExpr(
            "moment",
            f"if({in_lookback_window}, publication_date, NULL) AS publication_date",
            f"{DOMAIN} AS domain",
            f"{FIELD} AS field",
            "type",
            "is_oa",
            "1L AS works",
        )

    def condense(self) -> None:
        """Materialize a small pre-aggregated cube so that multiple snapshots share one catalog scan."""
        dimensions = [name for name in self._counts.columns if name != "works"]
        cube = self._counts.groupBy(*dimensions).agg(
            *named_aggregates(works="sum(works)")
        )
        self._counts = materialize(cube)

    def _seen(self, *keys: str) -> DataFrame:
        cumulative_df = carry_forward(self._counts, keys, "works", self._moments)
        return cumulative_df.join(F.broadcast(self._starts), "moment")

    def _with_zeros(self, counts_df: DataFrame, *keys: str) -> DataFrame:
        """Add zero-count rows so that every run start appears, even with no matching works."""
        zeros_df = self._starts.selectExpr(*_RUN_START_KEY, *keys, "0L AS works")
        return counts_df.unionByName(zeros_df, allowMissingColumns=True)

    def by_domain(self) -> DataFrame:
        """Return total, per-domain and open access work counts. Unlisted domains count only toward the total."""
        counts_df = self._with_zeros(self._seen("domain", "is_oa"))
        return counts_df.groupBy(*_RUN_START_KEY).agg(
            *named_aggregates(**_DOMAIN_COUNTS, oa_true="sum(if(is_oa, works, 0))")
        )

    def by_day_and_domain(self) -> DataFrame:
        """Count works per domain for each publication date in the run's window, zero-filling dates with no works."""
        counts_df = self._seen("publication_date", "domain").where(
            in_window("publication_date", "execution_date")
        )
        daily_counts_df = self._with_zeros(
            counts_df, f"explode({window_days('execution_date')}) AS publication_date"
        )
        return daily_counts_df.groupBy(*_RUN_START_KEY, "publication_date").agg(
            *named_aggregates(**_DOMAIN_COUNTS)
        )

    def by_type(self) -> DataFrame:
        """Pivot work counts into one column per listed publication type. Works of other types are excluded."""
        counts_df = self._seen("type").selectExpr(
            *_RUN_START_KEY, f"{to_column_name('type')} AS kind", "works"
        )
        count_exprs = {
            name: f"sum(if(kind = '{name}', works, 0))" for name in TYPE_COLUMNS
        }
        return (
            self._with_zeros(counts_df)
            .groupBy(*_RUN_START_KEY)
            .agg(*named_aggregates(**count_exprs))
        )

    def by_field(self, field_domains: DataFrame) -> DataFrame:
        """Count works per field and look up each field's domain in ``field_domains``."""
        return self._per_field(self._seen("field"), field_domains)

    def by_recent_field(self, field_domains: DataFrame) -> DataFrame:
        """Like ``by_field``, but limited to works published on the run date or the three preceding days."""
        counts_df = self._seen("publication_date", "field").where(
            in_window("publication_date", "execution_date", RECENT_DAYS)
        )
        return self._per_field(counts_df, field_domains).selectExpr(
            "*",
            f"{window_start('execution_date', RECENT_DAYS)} AS start_date",
            "execution_date AS end_date",
        )

    @staticmethod
    def _per_field(counts_df: DataFrame, field_domains: DataFrame) -> DataFrame:
        """Sum counts per field and add its domain. The raw name is the join key; the normalized name is stored."""
        return (
            counts_df.where("field IS NOT NULL")
            .groupBy(*_RUN_START_KEY, "field")
            .agg(*named_aggregates(count="sum(works)"))
            .join(field_map(field_domains), "field", "left")
            .selectExpr(
                *_RUN_START_KEY,
                f"{to_column_name('field')} AS field",
                "field AS raw_field",
                "domain",
                "count",
            )
        )
