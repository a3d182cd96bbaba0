"""Register warehouse tables in the Spark catalog so they can be queried with SQL.

Each table has two catalog entries: an external Parquet table in ``<database>_files`` with one partition per folder,
and a view ``<database>.<name>`` that selects the active partitions. A load adds its partitions and then alters
the view, so loads are atomic for SQL readers too. Partition pruning works through the view.

With a shared metastore, the entries are visible to every Spark SQL client. Spark's default catalog is in-memory, so
each session using it must register the tables again, which is a metadata-only operation.
"""

from collections.abc import Iterable
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from citewell.functions.sql import Scalar, is_in, literal, quoted
from citewell.sources.files import Location
from citewell.sources.versions import (
    label_of,
    build_partition_label_expr,
    parse_partition_values,
)

if TYPE_CHECKING:
    from citewell.sources.tables import Table, TableSpec

_OWNER_PROPERTY = "citewell.folder"


class SchemaConflictError(ValueError):
    """Raised when data or a table definition conflicts with the existing definition."""


class Database:
    """Manages the catalog entries for a warehouse's tables within one database."""

    def __init__(self, warehouse: Location, name: str):
        self.spark = warehouse.spark
        self.name = name
        self._warehouse = warehouse

    @classmethod
    def attached_to(cls, warehouse: Location) -> list["Database"]:
        """Return the databases in which any session has registered this warehouse's tables."""
        return [
            cls(warehouse, name) for name in sorted((warehouse / "_catalog").names())
        ]

    def create(self) -> None:
        """Create the database if missing, and add a marker to the warehouse so that loads keep it up to date."""
        marker_folder = self._warehouse / "_catalog" / self.name
        marker_folder.make_folder()
        for name in (self.name, f"{self.name}_files"):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {literal((marker_folder / name).uri())}"
            )

    def view(self, table_name: str) -> str:
        """Return the quoted, fully qualified name of the table's view."""
        return f"{quoted(self.name)}.{quoted(table_name)}"

    def read(
        self, spec: "TableSpec", partitions: Iterable[Scalar] | None = None
    ) -> DataFrame:
        """Like ``Warehouse.read``, but resolve the table through the catalog."""
        df = self.spark.table(self.view(spec.name))
        return (
            df if partitions is None else df.where(is_in(spec.partition_by, partitions))
        )

    def holds(self, table: "Table") -> bool:
        """Return whether the table's name is registered in this database and points to its location."""
        return self._owner_of(self.view(table.spec.name)) == table.folder.uri()

    def declare(self, table: "Table") -> None:
        """Register the table if needed. An unrelated catalog entry with the same name is never overwritten."""
        view = self.view(table.spec.name)
        external_table = self._files(table)
        uri = table.folder.uri()
        if any(
            self._owner_of(name) not in (None, uri) for name in (view, external_table)
        ):
            raise SchemaConflictError(
                f"{view} already names something other than {uri}"
            )
        column_types = {
            field.name: field.dataType.simpleString() for field in table.schema
        }
        column_types = column_types | {
            column: column_types.get(column, "string") for column in self._levels(table)
        }
        properties_clause = f"TBLPROPERTIES ('{_OWNER_PROPERTY}' = {literal(uri)})"
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {external_table} ({", ".join(f"{quoted(name)} {data_type}" for name, data_type in column_types.items())})
                USING parquet PARTITIONED BY ({", ".join(map(quoted, self._levels(table)))})
                LOCATION {literal(uri)} {properties_clause}"""
        )
        if dict(self.spark.table(external_table).dtypes) != column_types:
            raise SchemaConflictError(
                f"the catalog declares {view} with other columns than {table.spec.schema}"
            )
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {view} {properties_clause} AS {self._select(table, set())}"
        )
        self.refresh(table)

    def refresh(self, table: "Table") -> None:
        """Point the view at the latest table version. Queries planned against the previous version can still finish."""
        external_table, (version, active_partitions) = (
            self._files(table),
            table.versions.newest(),
        )
        registered_partitions = {
            row.partition
            for row in self.spark.sql(f"SHOW PARTITIONS {external_table}").collect()
        }
        if new_partitions := sorted(active_partitions - registered_partitions):
            uri = table.folder.uri()
            add_specs = (
                f"{self._partition(table, folder)} LOCATION {literal(f'{uri}/{folder}')}"
                for folder in new_partitions
            )
            self.spark.sql(
                f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(add_specs)}"
            )
        self.spark.sql(
            f"ALTER VIEW {self.view(table.spec.name)} AS {self._select(table, active_partitions)}"
        )
        if stale_partitions := sorted(
            registered_partitions
            - active_partitions
            - table.versions.listed(version - 1)
        ):
            drop_specs = ", ".join(
                self._partition(table, folder) for folder in stale_partitions
            )
            self.spark.sql(f"ALTER TABLE {external_table} DROP IF EXISTS {drop_specs}")

    def define(self, name: str, query: str) -> None:
        """Create or replace a view for a SELECT query. Only views owned by this warehouse can be replaced."""
        view, uri = self.view(name), self._warehouse.uri()
        if self._owner_of(view) not in (None, uri):
            raise SchemaConflictError(
                f"{view} already names something other than a view of {uri}"
            )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ('{_OWNER_PROPERTY}' = {literal(uri)}) AS {query}"
        )

    def forget_definitions(self) -> None:
        """Drop all views created by ``define``."""
        if self.spark.catalog.databaseExists(quoted(self.name)):
            for row in self.spark.sql(f"SHOW VIEWS IN {quoted(self.name)}").collect():
                if self._owner_of(self.view(row.viewName)) == self._warehouse.uri():
                    self.spark.sql(f"DROP VIEW {self.view(row.viewName)}")

    def forget(self, table: "Table") -> None:
        """Drop the table's catalog entries without deleting its data files."""
        if self.holds(table):
            self.spark.sql(f"DROP VIEW {self.view(table.spec.name)}")
            self.spark.sql(f"DROP TABLE IF EXISTS {self._files(table)}")

    def _owner_of(self, name: str) -> str | None:
        """Return the entry's owner folder URI, an empty string if citewell does not own it, or None if it is missing."""
        if not self.spark.catalog.tableExists(name):
            return None
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
            _OWNER_PROPERTY, ""
        )

    def _files(self, table: "Table") -> str:
        return f"{quoted(f'{self.name}_files')}.{quoted(table.spec.name)}"

    @staticmethod
    def _levels(table: "Table") -> list[str]:
        return ["load", *table.levels]

    def _partition(self, table: "Table", folder: str) -> str:
        values = (
            "NULL" if value is None else literal(value)
            for value in parse_partition_values(folder)
        )
        assignments = (
            f"{quoted(column)} = {value}"
            for column, value in zip(self._levels(table), values, strict=True)
        )
        return f"PARTITION ({', '.join(assignments)})"

    def _select(self, table: "Table", folders: set[str]) -> str:
        select_list = ", ".join(
            quoted(name)
            for name in table.schema.names
            if name not in table.spec.internal
        )
        partition_filter = is_in(
            build_partition_label_expr(self._levels(table)),
            sorted(map(label_of, folders)),
        )
        return (
            f"SELECT {select_list} FROM {self._files(table)} WHERE {partition_filter}"
        )
