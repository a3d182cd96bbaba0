"""Reports defined once in Spark SQL and used both as DataFrame transformations and as views."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from citewell.sources.control import newest
from citewell.sources.tables import TableSpec


class Report(NamedTuple):
    """A SELECT template where ``{rows}`` is the latest run date's rows if ``newest_only``, or else the whole table."""

    name: str
    table: TableSpec
    statement: str
    newest_only: bool = True

    def of(self, df: DataFrame) -> DataFrame:
        """Apply the report to any DataFrame that has the table's columns."""
        return df.sparkSession.sql(
            self.statement, rows=newest(df) if self.newest_only else df
        )

    def over(self, table_name: str) -> str:
        """Render the report's SQL for ``table_name``. The latest date is resolved at query time."""
        latest_rows_sql = f"(SELECT * FROM {table_name} WHERE execution_date = (SELECT max(execution_date) FROM {table_name}))"
        return self.statement.format(
            rows=latest_rows_sql if self.newest_only else table_name
        )
