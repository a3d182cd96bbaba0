"""Builders for small test input tables."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citewell.schemas import INPUT_SCHEMAS


def day(number: int) -> date:
    """Return the given day of November 2025; numbers outside 1-30 roll over into other months."""
    return date(2025, 10, 31) + timedelta(number)


def at(number: int, hours: float = 0) -> datetime:
    return datetime(2025, 10, 31, tzinfo=UTC) + timedelta(number, hours=hours)


def url(number: int) -> str:
    return f"https://works.example/W{number}"


def topic(
    domain="Life Sciences",
    field="Cell Biology",
    subfield="Membranes",
    domain_id="domains/1",
):
    return {
        "domain": {"id": domain_id, "display_name": domain},
        "field": {"display_name": field},
        "subfield": {"display_name": subfield},
    }


def work(number: int, **columns) -> dict:
    return {"id": url(number), "indexed_at": at(-100)} | columns


def record(record_id: int, run: int, number: int, **columns) -> dict:
    return {
        "record_id": record_id,
        "execution_date": day(run),
        "id": url(number),
    } | columns


def start(run: int, hours: float = 24) -> dict:
    return {
        "run_id": run * 1000 + int(hours),
        "execution_date": day(run),
        "started_at": at(run, hours),
    }


def upload(
    upload_id: int, run: int, file_day: int, body: str | list | None, part: int = 1
) -> dict:
    return {
        "upload_id": upload_id,
        "execution_date": day(run),
        "file_name": f"work_{day(run)}_{day(file_day)}_{part}.json",
        "file_date": day(file_day),
        "body": json.dumps(body, default=str) if isinstance(body, list) else body,
    }


def press(
    selection_id: int,
    user_id: str | None,
    answer: str | None,
    selected_at: datetime,
    late_hours=0,
) -> dict:
    return {
        "selection_id": selection_id,
        "user_id": user_id,
        "answer": answer,
        "selected_at": selected_at,
        "received_at": selected_at + timedelta(hours=late_hours),
    }


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> Path:
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return data_dir


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
