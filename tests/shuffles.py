"""Measure how many rows a job shuffles at runtime."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def measure_largest_shuffle(df: DataFrame) -> tuple[list[tuple], int]:
    """Return the DataFrame's sorted rows and the row count of its largest shuffle, to three significant digits."""
    sorted_rows = sorted(map(tuple, df.collect()))
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    row_counts = re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan.getvalue())
    return sorted_rows, max(int(float(count)) for count in row_counts)
