"""Safe Parquet overwrites using double buffering: writes alternate between two copies, tracked by a state record."""

import json
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from askmill.files import HadoopFileSystem
from askmill.parallel import run_concurrently

# Partition column that distinguishes the two copies within a directory.
COPY = "copy"

_EMPTIED = "_EMPTIED"

# Spark stages dynamic partition overwrites in directories with this prefix. A killed application leaves them behind.
_STAGING_DIR_PREFIX = ".spark-staging-"


def save_record(fs: HadoopFileSystem, directory: str, record: Mapping) -> None:
    """Save a state record, alternating files by ``version`` so an interrupted write leaves the previous one intact."""
    fs.write_text(
        f"{directory}/_state_{record['version'] % 2}.json", json.dumps(record)
    )


def load_latest_record(fs: HadoopFileSystem, directory: str) -> dict | None:
    """Return the latest fully written state record, or None if there is none."""
    records = filter(
        None, (fs.read_json(f"{directory}/_state_{slot}.json") for slot in (0, 1))
    )
    return max(records, key=lambda record: record["version"], default=None)


def write_empty(template_df: DataFrame, directories: Iterable[str]) -> None:
    """Overwrite each directory with a single empty Parquet file that has the schema of ``template_df``."""
    fs = HadoopFileSystem(template_df.sparkSession)

    def truncate(directory: str) -> None:
        template_df.limit(0).write.mode("overwrite").parquet(directory)
        fs.write_text(f"{directory}/{_EMPTIED}")

    run_concurrently(
        template_df.sparkSession,
        [partial(truncate, directory) for directory in directories],
    )


def may_contain_rows(fs: HadoopFileSystem, directory: str) -> bool:
    """Return whether the directory exists and was not last written by ``write_empty``."""
    return fs.exists(directory) and not fs.exists(f"{directory}/{_EMPTIED}")


def list_staging_dirs(fs: HadoopFileSystem, directory: str) -> list[str]:
    """List the staging subdirectories, which may contain data left by interrupted writes."""
    return [
        f"{directory}/{name}"
        for name in fs.names(directory)
        if name.startswith(_STAGING_DIR_PREFIX)
    ]
