"""The landing zone: posts partitioned by year, users and tags partitioned by snapshot date.

    <root>/posts_questions/year=2015/copy=0/*.parquet
    <root>/users/snapshot_date=2024-04-01/copy=1/*.parquet

Historical snapshots exist nowhere else, so partitions are never overwritten in place. An export writes to
the inactive copies, commits them with one small state write, and only then truncates the previous copies.
Exports are therefore atomic: after a failure at any point, readers see either all old or all new partitions.

The year and snapshot date are stored only in the directory names. They appear neither in the files nor
in the DataFrames returned by the load methods.
"""

import threading
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, isnotnull

from askmill.files import HadoopFileSystem
from askmill.functions.time import extract_year, in_years
from askmill.session import (
    configure,
    get_compression_codec,
    with_tuned_shuffle_partitions,
)
from askmill.sources.copies import (
    COPY,
    load_latest_record,
    may_contain_rows,
    save_record,
    list_staging_dirs,
    write_empty,
)
from askmill.sources.widening import read_merged

YEAR = "year"
SNAPSHOT_DATE = "snapshot_date"


class MissingExportError(RuntimeError):
    """Raised when a table or partition has no committed export."""


class Landing:
    """Parquet exports of the source tables, used to load the raw layer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self._files = HadoopFileSystem(spark)
        # Exports of different years of the same table may commit concurrently.
        self._switching = threading.Lock()

    def table_folder(self, table: str) -> str:
        return f"{self.root}/{table}"

    def export_by_year(
        self,
        table: str,
        df: DataFrame,
        years: Iterable[int],
        time_column: str = "creation_date",
    ) -> None:
        """Atomically overwrite the partitions for the given UTC years, leaving other partitions unchanged.

        Uses a single scan and no shuffle, so a large year is written in parallel by every task that
        holds its rows. Rows from other years or with a null timestamp are skipped.
        """
        years = set(years)
        if years:
            with_year_df = df.filter(in_years(time_column, years)).withColumn(
                YEAR, extract_year(time_column)
            )
            self.replace_folders(table, with_year_df, YEAR, years)

    def export_snapshot(self, table: str, df: DataFrame, snapshot_date: date) -> None:
        """Overwrite a table's snapshot for one date, leaving other dates unchanged."""
        partition = f"{SNAPSHOT_DATE}={snapshot_date}"
        target_copy = _inactive_copy(self._current_copies(table), partition)
        writer = df.write.mode("overwrite").option(
            "compression", get_compression_codec(self.spark)
        )
        writer.parquet(self._copy_folder(table, partition, target_copy))
        self._switch(table, {partition: target_copy}, df)

    def export_archive(
        self, table: str, archive_df: DataFrame, dates: Iterable[date] = ()
    ) -> None:
        """Overwrite the partition for every ``snapshot_date`` in an archive, using a single scan.

        Partitions for ``dates`` are overwritten even if the archive has no rows for them.
        """
        self.replace_folders(
            table,
            archive_df.filter(isnotnull(SNAPSHOT_DATE)),
            SNAPSHOT_DATE,
            set(dates),
        )

    def replace_folders(
        self, table: str, df: DataFrame, column: str, expected: set
    ) -> None:
        """Atomically overwrite the partition for each value of ``column`` that is in ``df`` or in ``expected``.

        ``df`` may be derived from the partitions being overwritten.
        """
        active = self._current_copies(table)
        observation = Observation()
        second_copy_values = [
            name.partition("=")[2] for name in active if _inactive_copy(active, name)
        ]
        (
            df.observe(observation, collect_set(column).alias("values"))
            .withColumn(
                COPY, col(column).cast("string").isin(second_copy_values).cast("int")
            )
            .write.mode("overwrite")
            .options(
                partitionOverwriteMode="dynamic",
                compression=get_compression_codec(self.spark),
            )
            .partitionBy(column, COPY)
            .parquet(self.table_folder(table))
        )
        written = {f"{column}={value}" for value in observation.get.get("values") or ()}
        staged = {
            name: _inactive_copy(active, name)
            for name in written | {f"{column}={value}" for value in expected}
        }
        # Dynamic partition overwrite skips partitions that receive no rows, which would leave stale files.
        write_empty(
            df.drop(column),
            [
                self._copy_folder(table, name, staged[name])
                for name in staged.keys() - written
            ],
        )
        self._switch(table, staged, df.drop(column))

    def empty_spare_copies(self, table: str) -> None:
        """Truncate inactive copies and staging data left by interrupted exports, so only current rows remain."""
        active = self._current_copies(table)
        table_dir = self.table_folder(table)
        names = [name for name in self._files.names(table_dir) if "=" in name]
        stale = [
            self._copy_folder(table, name, copy)
            for name in names
            for copy in (0, 1)
            if copy != active.get(name)
        ]
        stale += list_staging_dirs(self._files, table_dir)
        if dirs_to_truncate := [
            path for path in stale if may_contain_rows(self._files, path)
        ]:
            write_empty(self.browse(table).drop(YEAR, SNAPSHOT_DATE), dirs_to_truncate)

    def load_years(self, table: str, years: Iterable[int]) -> DataFrame:
        """Read only the given year partitions. Raises ``MissingExportError`` if any is missing.

        File schemas are merged by column name, and each column is widened to a type that fits all its values.
        """
        paths = self._current_folders(
            table, [f"{YEAR}={year}" for year in sorted(set(years))]
        )
        return with_tuned_shuffle_partitions(read_merged(self.spark.read, paths))

    def load_snapshot(self, table: str, snapshot_date: date) -> DataFrame:
        """Read the snapshot for one date. Raises ``MissingExportError`` if it is missing."""
        return self.spark.read.parquet(
            *self._current_folders(table, [f"{SNAPSHOT_DATE}={snapshot_date}"])
        )

    def browse(self, table: str, merge_schemas: bool = False) -> DataFrame:
        """Read all landed partitions of a table, including the ``year`` or ``snapshot_date`` partition column."""
        if not (partitions := sorted(self._current_copies(table))):
            raise MissingExportError(
                f"No complete export is at {self.table_folder(table)}."
            )
        reader = self.spark.read.option("basePath", self.table_folder(table))
        paths = self._current_folders(table, partitions)
        return (
            read_merged(reader, paths) if merge_schemas else reader.parquet(*paths)
        ).drop(COPY)

    def years(self, table: str) -> list[int]:
        """List a table's landed years in ascending order, including those with empty partitions."""
        partition_specs = (name.split("=") for name in self._current_copies(table))
        return sorted(int(value) for column, value in partition_specs if column == YEAR)

    def snapshot_dates(self, table: str) -> list[date]:
        """List a table's landed snapshot dates in ascending order."""
        partition_specs = (name.split("=") for name in self._current_copies(table))
        return sorted(
            date.fromisoformat(value)
            for column, value in partition_specs
            if column == SNAPSHOT_DATE
        )

    def _switch(
        self, table: str, copies: dict[str, int], template_df: DataFrame
    ) -> None:
        """Commit the given copies as active, then truncate the copies they replace."""
        with self._switching:
            previous = self._record(table)
            record = {
                "version": previous["version"] + 1,
                "copies": previous["copies"] | copies,
            }
            save_record(self._files, self.table_folder(table), record)
        replaced = copies.keys() & previous["copies"].keys()
        write_empty(
            template_df,
            [
                self._copy_folder(table, name, previous["copies"][name])
                for name in replaced
            ],
        )

    def _record(self, table: str) -> dict:
        return load_latest_record(self._files, self.table_folder(table)) or {
            "version": 0,
            "copies": {},
        }

    def _current_copies(self, table: str) -> dict[str, int]:
        """Map each landed partition, such as ``year=2015``, to its active copy."""
        return self._record(table)["copies"]

    def _current_folders(self, table: str, partitions: list[str]) -> list[str]:
        active = self._current_copies(table)
        if missing := [name for name in partitions if name not in active]:
            raise MissingExportError(
                f"{self.table_folder(table)} has no complete export of {', '.join(missing)}."
            )
        return [self._copy_folder(table, name, active[name]) for name in partitions]

    def _copy_folder(self, table: str, partition: str, copy: int) -> str:
        return f"{self.table_folder(table)}/{partition}/{COPY}={copy}"


def _inactive_copy(active_copies: dict[str, int], partition: str) -> int:
    return 1 - active_copies.get(partition, 1)
