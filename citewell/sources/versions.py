"""Numbered manifests that record which directories make up each version of a table.

A directory is named ``load=<load>/<column>=<value>``, followed by ``/bucket=<n>`` if the table is bucketed. The
partition path after the load is its *slot*; appends create multiple directories for the same slot.
"""

from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple
from urllib.parse import unquote

from citewell.sources.files import Location

# Spark's directory name for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_RETAINED_MANIFESTS = 3


def load_of(folder: str) -> str:
    return folder.partition("/")[0]


def parse_partition_values(folder: str) -> list[str | None]:
    """Return the partition value at each path level, decoding Spark's directory name escaping."""
    escaped_values = (segment.partition("=")[2] for segment in folder.split("/"))
    return [
        None if value == _HIVE_DEFAULT_PARTITION else unquote(value)
        for value in escaped_values
    ]


def label_of(folder: str) -> str:
    """Join the path's partition values into the label that ``build_partition_label_expr`` computes for its rows."""
    return "/".join(filter(None, parse_partition_values(folder)))


def build_partition_label_expr(partition_columns: Iterable[str]) -> str:
    return f"concat_ws('/', {', '.join(f'string(`{column}`)' for column in partition_columns)})"


def group_by_slot(folders: Iterable[str]) -> dict[str, list[str]]:
    folders_by_slot = defaultdict(list)
    for folder in sorted(folders):
        folders_by_slot[folder.partition("/")[2]].append(folder)
    return folders_by_slot


class TableVersion(NamedTuple):
    """A snapshot of a table. Version 0 is the empty table before its first load."""

    number: int
    folders: set[str]


class VersionLog:
    """The manifests of one table. The highest version is current, regardless of which older manifests remain."""

    def __init__(self, table_folder: Location):
        self._table = table_folder
        self._folder = table_folder / "_versions"

    def listed(self, version: int) -> set[str]:
        """Return the directories of an earlier version, or an empty set if its manifest no longer exists."""
        return self._read(version) if (self._folder / str(version)).exists() else set()

    def highest(self) -> int:
        return max(
            (int(name) for name in self._folder.names() if name.isdecimal()), default=0
        )

    def newest(self) -> TableVersion:
        version = self.highest()
        return TableVersion(version, self._read(version) if version else set())

    def publish(self, base: TableVersion, folders: set[str]) -> None:
        """Commit ``folders`` as the next version with a single rename, provided that ``base`` is still the latest."""
        if self.highest() != base.number:
            raise OSError(f"{self._table} was changed by another writer")
        (self._folder / str(base.number + 1)).create_text(
            "".join(f"{folder}\n" for folder in sorted(folders))
        )

    def free_own(self) -> None:
        """Delete files written by this process that the two latest versions no longer need.

        Retaining the previous version gives in-flight readers until the next commit to finish.
        """
        version, folders = self.newest()
        retained_folders = folders | self.listed(version - 1)
        for name in self._table.own_names() - set(map(load_of, retained_folders)):
            if name.startswith("load="):
                (self._table / name).delete_if_own()
        for folder in self.listed(version - 2) - retained_folders:
            load_name, _, slot = folder.partition("/")
            (self._table / load_name).delete_part_if_own(slot)
        for manifest in self._outdated(self._folder.own_names(), version):
            manifest.delete_if_own()

    def outdated_lists(self) -> list[Location]:
        """List the remaining expired manifests and orphaned temporary files."""
        return self._outdated(self._folder.names(), self.highest())

    def _outdated(self, names: set[str], latest: int) -> list[Location]:
        return [
            self._folder / name
            for name in names
            - {str(latest - offset) for offset in range(_RETAINED_MANIFESTS)}
        ]

    def _read(self, version: int) -> set[str]:
        return set(filter(None, (self._folder / str(version)).read_text().split("\n")))
