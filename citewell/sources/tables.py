"""Partitioned Parquet tables with a declared schema and atomic loads.

A load writes to a new directory and never modifies existing files. It then commits, with a single rename, a
numbered manifest of the table's partition directories. Readers use the latest manifest, so they see a consistent
snapshot from before or after a load, even if that load fails or is killed. A table supports one writer at a
time. ``Warehouse.attach`` registers the tables in the SQL catalog, and every later load refreshes their entries.
"""

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from itertools import accumulate, combinations
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citewell.functions.sql import Scalar, is_in, literal
from citewell.sources.catalog import Database, SchemaConflictError
from citewell.sources.control import collect_distinct_values, create_literal_df
from citewell.sources.files import Location
from citewell.sources.scratch import new_scratch_path
from citewell.sources.versions import (
    TableVersion,
    VersionLog,
    group_by_slot,
    load_of,
    parse_partition_values,
)

# Once a partition or bucket has this many similarly sized directories, the next load that adds rows compacts them.
COMPACTION_THRESHOLD = 8

# Unpartitioned tables get a single synthetic partition, so that an empty load creates no partition directory.
_DEFAULT_PARTITION_COLUMN = "content"
# Columns that partition discovery derives from a table's directory structure.
PATH_COLUMNS = frozenset({"load", _DEFAULT_PARTITION_COLUMN, "bucket"})
_SPEC_FILE_NAME = "_declaration.json"
# The only implicit casts that a load performs, as (source type, target type).
_TYPE_WIDENINGS = {
    *combinations(("tinyint", "smallint", "int", "bigint"), 2),
    ("float", "double"),
}


@dataclass(frozen=True)
class TableSpec:
    """Name, schema and storage layout of a table.

    ``few_rows`` indicates that each partition fits in one small file. ``bucket_by`` hash-buckets each partition by
    that column, so that updating or looking up a few keys touches only their buckets. ``sorted_by`` sets the sort
    order within each file. ``internal`` columns are used by the jobs and hidden from SQL.
    """

    name: str
    schema: str
    partition_by: str | None = None
    few_rows: bool = False
    bucket_by: str | None = None
    buckets: int = 8
    internal: tuple[str, ...] = ()
    sorted_by: tuple[str, ...] = ()

    def shape(self) -> tuple:
        """Return the schema, partitioning and bucketing that the stored files depend on."""
        return (
            StructType.fromDDL(self.schema).simpleString(),
            self.partition_by,
            self.bucket_by,
            self.buckets,
        )


def _read_table_spec(folder: Location) -> TableSpec | None:
    if not (folder / _SPEC_FILE_NAME).exists():
        return None
    spec_fields = json.loads((folder / _SPEC_FILE_NAME).read_text())
    tuple_fields = {
        name: tuple(value)
        for name, value in spec_fields.items()
        if isinstance(value, list)
    }
    return TableSpec(**spec_fields | tuple_fields | {"name": folder.name})


class Table:
    """A stored table, created empty if missing. Raises if it was declared with a different schema or layout."""

    def __init__(self, warehouse: Location, spec: TableSpec):
        self.folder = warehouse / spec.name
        self.spec = spec
        self.schema = StructType.fromDDL(spec.schema)
        self.levels = [
            spec.partition_by or _DEFAULT_PARTITION_COLUMN,
            *(["bucket"] if spec.bucket_by else []),
        ]
        self.versions = VersionLog(self.folder)
        self._warehouse = warehouse

        (self.folder / _SPEC_FILE_NAME).create_text_if_missing(json.dumps(asdict(spec)))
        if (
            stored_spec := _read_table_spec(self.folder)
        ) != spec and stored_spec.shape() != spec.shape():
            raise SchemaConflictError(
                f"{self.folder} is declared as {stored_spec.shape()}, not as {spec.shape()}"
            )

    def read(self, partitions: Iterable[Scalar] | None = None) -> DataFrame:
        """Read the current version of the table, optionally limited to the given partitions."""
        return self.scan(self._among(self.versions.newest(), partitions)).to(
            self.schema
        )

    def look_up(
        self, keys: Iterable[str], partitions: Iterable[Scalar] | None = None
    ) -> DataFrame:
        """Return the rows whose ``bucket_by`` value is in a small set of string keys, reading only their buckets."""
        keys, folders = sorted(keys), self._among(self.versions.newest(), partitions)
        if not keys or not folders:
            return self.scan(set()).to(self.schema)
        buckets = ", ".join(f"int({self._bucket_of(literal(key))})" for key in keys)
        return (
            self.scan(folders)
            .where(f"bucket IN ({buckets}) AND {is_in(self.spec.bucket_by, keys)}")
            .to(self.schema)
        )

    def partitions(self) -> set[str | None]:
        """Return the values of the non-empty partitions as strings."""
        return {
            parse_partition_values(folder)[1]
            for folder in self.versions.newest().folders
        }

    def is_new(self) -> bool:
        """Return whether the table is empty."""
        return not self.versions.newest().folders

    def append(self, rows: DataFrame) -> None:
        """Append the rows, compacting small directories from earlier appends in the same load."""
        base = self.versions.newest()
        folders_to_compact = self._worth_merging(base)
        self._add(
            base,
            rows,
            folders_to_compact,
            self.scan(folders_to_compact) if folders_to_compact else None,
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table. ``rows`` may be derived from the table itself."""
        base = self.versions.newest()
        self.publish(base, self.write(base, rows))

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable[Scalar] | None = None
    ) -> None:
        """Overwrite the given partitions with ``rows``, leaving the others untouched.

        A listed partition that receives no rows is cleared, and a row outside the listed partitions fails the load.
        If ``partitions`` is None, only the partitions present in ``rows`` are replaced (dynamic partition overwrite).
        """
        column = self.levels[0]
        target_partitions = list(partitions or ())
        base = self.versions.newest()
        if partitions is not None:
            error_expr = f"raise_error('a row of {self.spec.name} is outside the replaced partitions')"
            rows = self._conformed(rows).selectExpr(
                f"* EXCEPT ({column})",
                f"if({is_in(column, target_partitions)}, {column}, {error_expr}) AS {column}",
            )
        new_folders = self.write(base, rows)
        old_folders = self._among(
            base,
            [
                *target_partitions,
                *(parse_partition_values(folder)[1] for folder in new_folders),
            ],
        )
        self.publish(base, base.folders - old_folders | new_folders)

    def clear(self, partitions: Iterable[Scalar]) -> None:
        """Delete all rows in the given partitions."""
        base = self.versions.newest()
        self.publish(base, base.folders - self._among(base, partitions))

    def replace_keys(
        self, rows: DataFrame, keys_df: DataFrame, partitions: Iterable[Scalar]
    ) -> None:
        """Upsert by key: delete the rows in the given partitions that match ``keys_df``, and insert ``rows``.

        Only directories that contain a match, or that ``append`` would compact, are rewritten.
        """
        base = self.versions.newest()
        candidates = self._among(base, partitions)
        folders_to_rewrite = self._worth_merging(base._replace(folders=candidates))
        if candidates:
            folder_expr = f"regexp_extract(_metadata.file_path, '(load=[^/]+(/[^/]+){{{len(self.levels)}}})/[^/]+$')"
            key_folders = self.scan(candidates).selectExpr(
                *keys_df.columns, f"{folder_expr} AS _folder"
            )
            folders_to_rewrite |= set(
                map(
                    unquote,
                    collect_distinct_values(
                        key_folders.join(keys_df, keys_df.columns, "left_semi"),
                        "_folder",
                    ),
                )
            )
        self._add(
            base,
            rows,
            folders_to_rewrite,
            self.scan(folders_to_rewrite).join(keys_df, keys_df.columns, "left_anti"),
        )

    def scan(self, folders: set[str]) -> DataFrame:
        """Read the given table directories, including a partition column for each path level."""
        if not folders:
            return create_literal_df(self.folder.spark, [], self.spec.schema).limit(0)
        reader = self.folder.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(
            *(f"{self.folder}/{folder}" for folder in sorted(folders))
        )

    def write(
        self, base: TableVersion, rows: DataFrame, as_divided: bool = False
    ) -> set[str]:
        """Stage a load: write the rows to new directories, not yet visible to readers, and return those directories.

        With ``as_divided``, the shuffle is skipped and each DataFrame partition is written to its own files.
        """
        rows = self._with_levels(self._conformed(rows))
        load_folder = (self.folder / f"load=v{base.number + 1}").unique()
        try:
            writer = self._in_file_order(
                rows if as_divided else self._divided(rows)
            ).write.partitionBy(self.levels)
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
            ).parquet(load_folder.path)
        except Exception:
            load_folder.delete_if_own()
            raise
        if not (new_folders := self._folders_in(load_folder.name)):
            load_folder.delete_if_own()
        return new_folders

    def publish(self, base: TableVersion, folders: set[str]) -> None:
        """Commit a load: make ``folders`` the table's contents, unless another load has committed since ``base``."""
        if folders != base.folders:
            self.versions.publish(base, folders)
        # Refresh even after a no-op load: it may be a retry of one that was killed between commit and refresh.
        for database in Database.attached_to(self._warehouse):
            if database.holds(self):
                database.refresh(self)
        self.versions.free_own()

    def unused_folders(self) -> list[str]:
        """List the load directories with no live data, and the superseded partition directories of other loads."""
        live_folders = self.versions.newest().folders
        loads = {name for name in self.folder.names() if name.startswith("load=")}
        live_loads = set(map(load_of, live_folders))
        superseded_folders = {
            folder for load in live_loads for folder in self._folders_in(load)
        } - live_folders
        return [
            f"{self.folder}/{name}" for name in loads - live_loads | superseded_folders
        ]

    @staticmethod
    def _among(
        version: TableVersion, partitions: Iterable[Scalar | None] | None
    ) -> set[str]:
        if partitions is None:
            return version.folders
        partition_values = {
            None if value in (None, "") else str(value) for value in partitions
        }
        return {
            folder
            for folder in version.folders
            if parse_partition_values(folder)[1] in partition_values
        }

    def _folders_in(self, load_name: str) -> set[str]:
        folders = {load_name}
        for _ in self.levels:
            folders = {
                f"{folder}/{child}"
                for folder in folders
                for child in (self.folder / folder).names()
            }
        return folders

    def _worth_merging(self, version: TableVersion) -> set[str]:
        """Select directories for size-tiered compaction.

        Within each slot (partition or bucket), sort the directories by size and select up to the last one that is no
        larger than all smaller ones combined, provided that this selects at least ``COMPACTION_THRESHOLD``.
        A row is thus only rewritten into a directory of about twice the size or more, and the remaining directories
        grow geometrically. Both the directory count and the write amplification are logarithmic in the slot's size.
        """
        folders_to_compact = set()
        for folders in group_by_slot(version.folders).values():
            if len(folders) >= COMPACTION_THRESHOLD:
                sizes, names = zip(
                    *sorted(
                        ((self.folder / name).usage().size, name) for name in folders
                    ),
                    strict=True,
                )
                prefix_lengths = [
                    n
                    for n, total in enumerate(accumulate(sizes), start=1)
                    if 2 * sizes[n - 1] <= total
                ]
                if max(prefix_lengths, default=0) >= COMPACTION_THRESHOLD:
                    folders_to_compact.update(names[: prefix_lengths[-1]])
        return folders_to_compact

    def _add(
        self,
        base: TableVersion,
        rows: DataFrame,
        folders_to_rewrite: set[str],
        retained_rows: DataFrame | None,
    ) -> None:
        """Commit ``rows`` together with the ``retained_rows`` from ``folders_to_rewrite``, replacing those folders."""
        if folders_to_rewrite:
            retained_rows = retained_rows.to(self.schema)
            rows = self._conformed(rows).union(
                retained_rows
                if self.spec.partition_by
                else retained_rows.hint("rebalance")
            )
        self.publish(base, base.folders - folders_to_rewrite | self.write(base, rows))

    def _conformed(self, rows: DataFrame) -> DataFrame:
        source_types = dict(rows.dtypes)
        if missing_columns := set(self.schema.names) - set(source_types):
            raise SchemaConflictError(
                f"rows for {self.spec.name} lack the columns {sorted(missing_columns)}"
            )
        for field in self.schema:
            type_pair = source_types[field.name], field.dataType.simpleString()
            if (
                type_pair[0] not in ("void", type_pair[1])
                and type_pair not in _TYPE_WIDENINGS
            ):
                raise SchemaConflictError(
                    f"{self.spec.name}.{field.name} is declared as {type_pair[1]}, not as {type_pair[0]}"
                )
        return rows.to(self.schema)

    def _bucket_of(self, key_expr: str) -> str:
        return f"pmod(xxhash64({key_expr}), {self.spec.buckets})"

    def _with_levels(self, rows: DataFrame) -> DataFrame:
        if self.spec.bucket_by:
            rows = rows.selectExpr(
                "*", f"{self._bucket_of(self.spec.bucket_by)} AS bucket"
            )
        return (
            rows
            if self.spec.partition_by
            else rows.selectExpr("*", f"'current' AS {_DEFAULT_PARTITION_COLUMN}")
        )

    def _divided(self, rows: DataFrame) -> DataFrame:
        if self.spec.partition_by is None:
            return rows
        if self.spec.few_rows:
            return rows.repartition(
                rows.sparkSession.sparkContext.defaultParallelism, *self.levels
            )
        # Rebalancing writes one file per small partition and splits skewed partitions across many tasks.
        return rows.hint("rebalance", *self.levels)

    def _in_file_order(self, rows: DataFrame) -> DataFrame:
        """Sort within partitions so that key lookups can skip unrelated Parquet row groups and pages."""
        sort_keys = list(filter(None, (self.spec.bucket_by, *self.spec.sorted_by)))
        return (
            rows.sortWithinPartitions(*self.levels, *sort_keys) if sort_keys else rows
        )


class Warehouse:
    """An output directory that holds tables, models and streaming checkpoints."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = Location(spark, output_dir)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint directory, for one-off runs."""
        return cls(spark, new_scratch_path(spark, "warehouse").path)

    def table(self, spec: TableSpec) -> Table:
        return Table(self.folder, spec)

    def read(
        self, spec: TableSpec, partitions: Iterable[Scalar] | None = None
    ) -> DataFrame:
        return self.table(spec).read(partitions)

    def tables(self) -> list[Table]:
        """List all tables that any job has declared in this warehouse."""
        folders = (self.folder / name for name in sorted(self.folder.names()))
        return [self.table(spec) for spec in map(_read_table_spec, folders) if spec]

    def attach(self, database_name: str | None = None) -> Database:
        """Register all declared tables in the SQL catalog, under the given database or the session's current one."""
        database = Database(
            self.folder, database_name or self.spark.catalog.currentDatabase()
        )
        database.create()
        for table in self.tables():
            database.declare(table)
        return database

    def detach(self) -> None:
        """Unregister the tables, and the views defined on them, from this session's catalog."""
        for database in Database.attached_to(self.folder):
            database.forget_definitions()
            for table in self.tables():
                database.forget(table)

    def unused_loads(self) -> list[str]:
        """List the directories of aborted and superseded loads. They are safe to delete while no job is running."""
        return sorted(
            folder for table in self.tables() for folder in table.unused_folders()
        )

    def outdated_lists(self) -> list[str]:
        """List the expired manifests left by earlier processes. They are safe to delete while no job is running."""
        return sorted(
            str(manifest)
            for table in self.tables()
            for manifest in table.versions.outdated_lists()
        )
