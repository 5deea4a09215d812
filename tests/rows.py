"""Builders for small source tables. All test data is synthetic."""

from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name
from pyspark.sql.pandas.types import to_arrow_schema

from askmill.sources.layout import Table
from askmill.sources.schemas import (
    ANSWERS,
    QUESTIONS,
    SCHEMAS,
    SNAPSHOT_ARCHIVES,
    TAGS,
    USERS,
)
from askmill.sources.warehouse import Warehouse


def at(timestamp: str | datetime | None) -> datetime | None:
    """Parse an ISO string as a UTC datetime. Datetimes and None are returned unchanged."""
    if isinstance(timestamp, str):
        return datetime.fromisoformat(timestamp).replace(tzinfo=timezone.utc)
    return timestamp


def plain(timestamp: str) -> datetime:
    """Parse an ISO string as a naive UTC datetime, the form that ``to_sorted_rows`` returns."""
    return datetime.fromisoformat(timestamp)


def question(id, created="2020-01-01", active=None, **columns) -> dict:
    timestamps = {"creation_date": at(created), "last_activity_date": at(active)}
    return {"id": id, "post_type_id": 1, **timestamps, **columns}


def answer(id, parent_id=None, created="2020-01-01", active=None, **columns) -> dict:
    return question(
        id, created, active, parent_id=parent_id, **{"post_type_id": 2, **columns}
    )


def user(id, created="2010-01-01", **columns) -> dict:
    return {"id": id, "creation_date": at(created), **columns}


def tag(id, name, **columns) -> dict:
    return {"id": id, "tag_name": name, **columns}


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the source's schema, filling missing columns with nulls."""
    source_by_archive = {
        archive: source for source, archive in SNAPSHOT_ARCHIVES.items()
    }
    schema = to_arrow_schema(SCHEMAS[source_by_archive.get(table_name, table_name)])
    if table_name in source_by_archive:
        schema = schema.append(pa.field("snapshot_date", pa.date32()))
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(table_name, rows))


def sources(
    spark: SparkSession, questions=(), answers=(), users=(), tags=()
) -> dict[str, DataFrame]:
    tables = {QUESTIONS: questions, ANSWERS: answers, USERS: users, TAGS: tags}
    return {
        table_name: make_dataframe(spark, table_name, rows)
        for table_name, rows in tables.items()
    }


def write_sources(
    folder: Path,
    questions=(),
    answers=(),
    users=(),
    tags=(),
    user_snapshots=(),
    tag_snapshots=(),
) -> str:
    """Write the source tables to ``folder`` as Parquet files and return its path."""
    tables = {
        QUESTIONS: questions,
        ANSWERS: answers,
        USERS: users,
        TAGS: tags,
        SNAPSHOT_ARCHIVES[USERS]: user_snapshots,
        SNAPSHOT_ARCHIVES[TAGS]: tag_snapshots,
    }
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(arrow_table(table_name, rows), folder / f"{table_name}.parquet")
    return str(folder)


def list_data_files(folder: str) -> dict[str, set[str]]:
    """Return the Parquet file names under each subdirectory. Spark never reuses a file name."""
    root = Path(folder.removeprefix("file:"))
    return {
        subdir.name: {file.name for file in subdir.rglob("*.parquet")}
        for subdir in root.iterdir()
        if subdir.is_dir() and not subdir.name.startswith(("_", "."))
    }


def list_files_by_month(warehouse: Warehouse, table: Table) -> dict[str, set[Path]]:
    """Return the files scanned when reading the table, keyed by month partition directory name."""
    files_by_month = {}
    for row in warehouse.read(table).select(input_file_name()).distinct().collect():
        file = Path(unquote(urlparse(row[0]).path))
        files_by_month.setdefault(file.parent.name, set()).add(file)
    return files_by_month


def corrupt_files(files: Iterable[Path]) -> None:
    """Overwrite files with zeros so that any attempt to read them fails the test."""
    for file in files:
        file.write_bytes(bytes(file.stat().st_size))
