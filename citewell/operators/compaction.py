"""Compact a table's many small files into a few large ones.

Appends already limit their own folder count. This job goes further, and is worth running on partitions
that have stopped growing: it reduces each to the number of files that its size requires.
"""

import math
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import functions as F

from citewell.sources.control import create_literal_df
from citewell.sources.tables import Table
from citewell.sources.versions import (
    TableVersion,
    group_by_slot,
    label_of,
    build_partition_label_expr,
)

TARGET_FILE_BYTES = 128 << 20
# Skip partitions that exceed the file count required for their size by at most this many files.
MAX_EXTRA_FILES = 2


class PendingCompaction(NamedTuple):
    """Compacted files that are written but not yet committed. If the job stops here, the table is unchanged."""

    table: Table
    base: TableVersion
    replaced: set[str]
    written: set[str]

    def finish(self) -> list[str]:
        """Commit the new files atomically, and return the partitions or buckets that were rewritten.

        Fails without changing anything if another write was committed since the files were staged.
        """
        self.table.publish(self.base, self.base.folders - self.replaced | self.written)
        return sorted(group_by_slot(self.replaced))


def prepare_compaction(
    table: Table, file_bytes: int = TARGET_FILE_BYTES
) -> PendingCompaction:
    """Stage a rewrite of every partition or bucket that has too many files, targeting ``file_bytes`` per file.

    All are rewritten in one job, with one task per output file, so a very large partition does not cause skew.
    """
    base = table.versions.newest()
    replaced = set()
    target_counts = {}
    for partition, folders in group_by_slot(base.folders).items():
        total_bytes, num_files = map(
            sum,
            zip(*((table.folder / folder).usage() for folder in folders), strict=True),
        )
        # Large files compress better than small ones, so files of half the target size also count as full.
        if num_files > math.ceil(2 * total_bytes / file_bytes) + MAX_EXTRA_FILES:
            target_counts[label_of(partition)] = math.ceil(total_bytes / file_bytes)
            replaced.update(folders)
    if not target_counts:
        return PendingCompaction(table, base, set(), set())

    layout_rows = zip(
        target_counts,
        target_counts.values(),
        accumulate(target_counts.values(), initial=0),
        strict=False,
    )
    layout_df = create_literal_df(
        table.folder.spark, layout_rows, "_slot string, _files int, _first_file int"
    )
    salt_expr = "xxhash64(_metadata.file_path, _metadata.row_index) AS _draw"
    repartitioned_df = (
        table.scan(replaced)
        .selectExpr(
            "*", f"{build_partition_label_expr(table.levels)} AS _slot", salt_expr
        )
        .join(F.broadcast(layout_df), "_slot", "left")
        .repartitionById(
            sum(target_counts.values()),
            F.expr("int(_first_file + pmod(_draw, _files))"),
        )
    )
    return PendingCompaction(
        table, base, replaced, table.write(base, repartitioned_df, as_divided=True)
    )


def compact(table: Table, file_bytes: int = TARGET_FILE_BYTES) -> list[str]:
    """Compact the table atomically, skipping partitions that are already compact. See ``prepare_compaction``."""
    return prepare_compaction(table, file_bytes).finish()
