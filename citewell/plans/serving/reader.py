"""SQL access for long-running processes, such as a chat bot or dashboard, while other processes load the warehouse.

A load updates table registrations only in its own catalog. Without a shared metastore, other processes would keep
reading the table versions they originally registered, and would see no rows once those versions are cleaned up.
"""

import re
import threading

from pyspark.sql import DataFrame

from citewell.functions.sql import Scalar
from citewell.plans.serving.views import create_report_views
from citewell.sources.tables import Warehouse

_METADATA_STATEMENT_PATTERN = re.compile(
    r"\s*(DESC|DESCRIBE|SHOW|EXPLAIN)\s", re.IGNORECASE
)


def _ensure_read_only(statement: str) -> str:
    """Wrap non-metadata statements in parentheses, where Spark parses only queries and so rejects any write."""
    statement = re.sub(r"[;\s]+\Z", "", statement)
    return (
        statement
        if _METADATA_STATEMENT_PATTERN.match(statement)
        else f"({statement}\n)"
    )


class SqlReader:
    """Runs read-only SQL against a warehouse's tables and report views. Thread-safe.

    Uses a separate Spark session, so the caller's current database is unaffected.
    """

    def __init__(self, warehouse: Warehouse, database: str | None = None):
        database = database or warehouse.spark.catalog.currentDatabase()
        self._warehouse = Warehouse(warehouse.spark.newSession(), warehouse.folder.path)
        self._named_versions = {
            table.spec.name: table.versions.highest()
            for table in self._warehouse.tables()
        }
        self._database = create_report_views(self._warehouse, database)
        self._database.spark.catalog.setCurrentDatabase(database)
        self._lock = threading.RLock()

    def sql(self, statement: str, /, **params: Scalar) -> DataFrame:
        """Run the statement against the current table versions, binding each ``:name`` marker from ``params``.

        Parameters are never interpreted as SQL. Anything but a query, DESCRIBE, SHOW or EXPLAIN raises
        ``ParseException``. Consume the result promptly: its files may be deleted after two more loads.
        """
        with self._lock:
            self.catch_up()
            return self._database.spark.sql(_ensure_read_only(statement), args=params)

    def catch_up(self) -> None:
        """Register tables created or loaded since the last check. Unchanged tables need no catalog call."""
        with self._lock:
            for table in self._warehouse.tables():
                # Read the version before registering, so a concurrent load is detected on the next call.
                version = table.versions.highest()
                if self._named_versions.get(table.spec.name) != version:
                    self._database.declare(table)
                    self._named_versions[table.spec.name] = version
