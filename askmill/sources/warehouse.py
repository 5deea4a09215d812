"""Warehouse of layered Parquet tables, with one database per layer in the session catalog.

Parquet has no atomic overwrite, so live data is never modified in place. Each table alternates
between two directories, and within each, every monthly or yearly partition alternates between two copies:

    <root>/<layer>/<table>/a/copy=0/creation_month=2020-01-01/*.parquet

A write goes to the inactive directory or the inactive copies, then commits a new ``TableState`` and
updates the table's view. Until then readers see the old rows, and the next write overwrites any
output of a failed one. The state also lets a session with an empty catalog re-register the table.

The view ``<table>`` exposes exactly the columns that were written, without the partition columns.
"""

import logging
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from datetime import datetime
from functools import partial
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit, struct
from pyspark.sql.types import StructType

from askmill.files import HadoopFileSystem
from askmill.functions.time import in_range
from askmill.parallel import run_concurrently
from askmill.scratch import register_cleanup, new_scratch_folder
from askmill.session import configure, tune_shuffle_partitions, get_compression_codec
from askmill.sources.copies import (
    COPY,
    load_latest_record,
    may_contain_rows,
    save_record,
    list_staging_dirs,
    write_empty,
)
from askmill.sources.landing import Landing
from askmill.sources.layout import Table
from askmill.sources.scans import filter_scans
from askmill.sources.table_state import NULL_PARTITION, Periods, TableState, period_name
from askmill.sources.widening import common_schema, conform_to_schema

logger = logging.getLogger(__name__)

_VERSION_PROPERTY = "askmill.version"


class IncompleteTableError(RuntimeError):
    """Raised when a table has no committed write."""


class Warehouse:
    """Manages the landing area and the tables of one deployment under a single root directory.

    If its job fails, ``write`` makes up to ``write_attempts`` attempts in total, reusing the shuffle output.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str = "askmill",
        write_attempts: int = 1,
    ):
        if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
            raise ValueError(f"A warehouse name is a plain identifier, not {name!r}.")
        if write_attempts < 1:
            raise ValueError("A write needs at least one attempt.")
        self.spark = configure(spark)
        self.files = HadoopFileSystem(spark)
        self.root = self.files.absolute(root)
        self.name = name
        self.write_attempts = write_attempts
        self.landing = Landing(spark, f"{self.root}/landing")
        self._layers: set[str] = set()
        self._shown: dict[Table, TableState] = {}
        tune_shuffle_partitions(spark, partial(self.files.size, f"{self.root}/raw"))

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse in the cluster's shared directory, for one-off runs."""
        warehouse = cls(
            spark,
            new_scratch_folder(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}",
        )

        def drop_scratch_databases() -> None:
            for layer in warehouse._layers:
                spark.sql(f"DROP DATABASE {warehouse.database(layer)} CASCADE")

        register_cleanup(drop_scratch_databases)
        return warehouse

    def location(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def database(self, layer: str) -> str:
        """Return the name of a layer's database, creating the database if it does not exist."""
        database = f"{self.name}_{layer}"
        layer_path = f"{self.root}/{layer}"
        if layer not in self._layers:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_sql_string_literal(layer_path)}"
            )
            catalog_path = self.files.absolute(
                unquote(self.spark.catalog.getDatabase(database).locationUri)
            )
            if catalog_path != layer_path:
                raise ValueError(
                    f"The database {database} belongs to {catalog_path}; use another name."
                )
            self._layers.add(layer)
        return database

    def sql_name(self, table: Table) -> str:
        """Return the table's database-qualified name."""
        return f"{self.database(table.layer)}.{table.name}"

    def exists(self, table: Table) -> bool:
        """Return whether a full write of the table has been committed."""
        return self._saved_state(table) is not None

    def state(self, table: Table) -> TableState:
        """Return the table's latest committed state."""
        state = self._saved_state(table)
        if state is None:
            raise IncompleteTableError(
                f"No complete table is at {self.location(table)}."
            )
        return state

    def write(
        self,
        table: Table,
        rows: DataFrame,
        notes: Mapping[str, object] | None = None,
        like: DataFrame | None = None,
        latest_by: Sequence[str] = (),
    ) -> None:
        """Create the table, or atomically replace its data, schema and ``notes``.

        If ``rows`` is expensive to compute, pass a cheaper DataFrame with similar keys as ``like``.
        With ``latest_by``, rows are deduplicated by period and cluster keys without an extra shuffle,
        keeping the row with the highest values in the ``latest_by`` columns.
        """
        clustered_df = table.arrange(
            rows, like, reusable=self.write_attempts > 1, latest_by=latest_by
        )
        state = TableState.replacing(
            self._saved_state(table), clustered_df.schema.jsonValue(), notes or {}
        )
        for attempt in range(1, self.write_attempts + 1):
            try:
                self._fill_folder(table, state, clustered_df)
                break
            except (PySparkException, Py4JJavaError):
                if attempt == self.write_attempts:
                    raise
                logger.warning(
                    "Attempt %d to write %s failed",
                    attempt,
                    self.location(table),
                    exc_info=True,
                )
        save_record(self.files, self.location(table), asdict(state))
        self._point_view(table, state)

    def write_all(self, tables: Mapping[Table, DataFrame]) -> None:
        """Write several independent tables concurrently."""
        run_concurrently(
            self.spark, [partial(self.write, *item) for item in tables.items()]
        )

    def replace_periods(
        self,
        table: Table,
        periods: Periods,
        rows: DataFrame,
        notes: Mapping[str, object] | None = None,
        like: DataFrame | None = None,
        merge_columns: bool = False,
    ) -> None:
        """Atomically overwrite the given monthly or yearly partitions with ``rows`` and add ``notes``.

        Other partitions are untouched. ``rows`` may be derived from the table itself, and ``like``
        works as in ``write``. With ``merge_columns``, columns missing from either side are filled
        with nulls. Mismatched column types are widened to a common type; if there is none,
        ``SchemaConflictError`` is raised before anything is written.
        """
        existing_df = self.read(table)
        previous_state = self.state(table)
        rows = rows if merge_columns else rows.select(*existing_df.columns)
        rows = conform_to_schema(
            rows,
            common_schema(
                {"the stored table": existing_df.schema, "the new rows": rows.schema}
            ),
        )
        [partition_col], state = table.partition_columns, previous_state.rewriting(
            periods, notes or {}
        )
        if periods:

            def filter_to_periods(df: DataFrame) -> DataFrame:
                return df.filter(_in_periods(table.period_of(df), periods))

            clustered_df = table.arrange(
                filter_to_periods(rows),
                None if like is None else filter_to_periods(like),
            )
            observation = Observation()
            (
                clustered_df.observe(
                    observation, collect_set(struct(partition_col)).alias("periods")
                )
                .withColumn(COPY, expr(_active_copy_sql(table, state)))
                .sortWithinPartitions(*_folder_columns(table), *table.cluster_by)
                .write.mode("overwrite")
                .options(
                    partitionOverwriteMode="dynamic",
                    compression=get_compression_codec(self.spark),
                )
                .partitionBy(*_folder_columns(table))
                .parquet(self._folder(table, state))
            )
            # Dynamic overwrite skips partitions that receive no rows, so clear their stale files explicitly.
            empty_periods = set(periods) - {
                period for (period,) in observation.get.get("periods") or ()
            }
            write_empty(
                rows,
                [
                    self._period_folder(table, state, period_name(period))
                    for period in empty_periods
                ],
            )
            self.spark.catalog.recoverPartitions(self._stored_name(table, state))
        if schema_changed := rows.dtypes != existing_df.dtypes:
            fields = [
                *rows.schema.toNullable().jsonValue()["fields"],
                previous_state.schema["fields"][-1],
            ]
            state = replace(state, schema=previous_state.schema | {"fields": fields})
        if not (periods or notes or schema_changed):
            return
        save_record(self.files, self.location(table), asdict(state))
        if rows.dtypes[: len(existing_df.columns)] != existing_df.dtypes:
            # The catalog cannot alter a column's type, so re-register the table.
            self._register(table, state)
            return
        if added_fields := rows.schema[len(existing_df.columns) :].toNullable():
            self.spark.sql(
                f"ALTER TABLE {self._stored_name(table, state)} ADD COLUMNS ({added_fields.toDDL()})"
            )
        self._point_view(table, state)

    def empty_spare_copies(self, table: Table) -> None:
        """Purge data left by previous and failed writes, so that only the current rows remain in storage."""
        state = self.state(table)
        inactive_paths = [
            self._folder(table, TableState.replacing(state, state.schema, {}))
        ]
        if table.time_column:
            inactive_paths += list_staging_dirs(self.files, self._folder(table, state))
            for copy_id in (0, 1):
                copy_path = f"{self._folder(table, state)}/{COPY}={copy_id}"
                for name in self.files.names(copy_path):
                    period = name.partition("=")[2]
                    if period and copy_id != (period in state.second_copies):
                        inactive_paths.append(f"{copy_path}/{name}")
        write_empty(
            self.read(table),
            [path for path in inactive_paths if may_contain_rows(self.files, path)],
        )

    def read(self, table: Table) -> DataFrame:
        """Read the whole table. The DataFrame remains valid across one subsequent write to the table."""
        return self.browse(table).drop(*table.partition_columns)

    def browse(self, table: Table) -> DataFrame:
        """Read the whole table, including its partition column if it has one."""
        state = self.state(table)
        if table not in self._shown or self._shown[table].version != state.version:
            self._register(table, state)
        return self.spark.sql(
            self._current_rows(table, state, StructType.fromJson(state.schema).names)
        )

    def read_periods(self, table: Table, periods: Periods) -> DataFrame:
        """Read the given monthly or yearly partitions without scanning any others."""
        [partition_col] = table.partition_columns
        return (
            self.browse(table)
            .filter(_in_periods(col(partition_col), periods))
            .drop(partition_col)
        )

    def read_range(self, table: Table, start: datetime, end: datetime) -> DataFrame:
        """Read the rows from ``start`` (inclusive) to ``end`` (exclusive), with partition pruning."""
        return self.prune(
            self.read(table).filter(in_range(table.time_column, start, end))
        )

    def needed_periods(self, rows: DataFrame) -> dict[Table, Column]:
        """Return the partition predicate implied by the DataFrame's filters for each table it reads."""
        tables = self._tables_by_stored_name()
        return {
            tables[name]: condition
            for name, condition in needed_periods(rows, tables).items()
        }

    def prune(self, rows: DataFrame) -> DataFrame:
        """Return an equivalent DataFrame that scans only the partitions matching its time filters."""
        return prune(rows, self._tables_by_stored_name())

    def restrict(
        self, rows: DataFrame, conditions: Mapping[Table, Column]
    ) -> DataFrame:
        """Return the DataFrame with each table's condition applied as a filter on its scans of that table."""
        tables = self._tables_by_stored_name()
        return filter_scans(rows, lambda scan: conditions.get(tables.get(scan.table)))

    def create_view(self, view: Table, query: str, **inputs: Table) -> DataFrame:
        """Create or replace a view and return it. ``query`` refers to its inputs by ``{name}`` placeholders."""
        for table in inputs.values():
            self.browse(table)
        table_names = {
            placeholder: self.sql_name(table) for placeholder, table in inputs.items()
        }
        self._define_view(self.sql_name(view), query.format(**table_names))
        return self.spark.table(self.sql_name(view))

    def _fill_folder(
        self, table: Table, state: TableState, clustered_df: DataFrame
    ) -> None:
        """Overwrite the directory of an uncommitted state, which has no readers yet."""
        (
            clustered_df.withColumns({COPY: lit(0)} if table.time_column else {})
            .write.format("parquet")
            .mode("overwrite")
            .options(path=self._folder(table, state), partitionOverwriteMode="static")
            .option("compression", get_compression_codec(self.spark))
            .partitionBy(*_folder_columns(table))
            .saveAsTable(self._stored_name(table, state))
        )

    def _saved_state(self, table: Table) -> TableState | None:
        record = load_latest_record(self.files, self.location(table))
        return record and TableState(**record)

    def _register(self, table: Table, state: TableState) -> None:
        """Register a state, such as one committed by another session, unless the catalog is up to date."""
        view = self.sql_name(table)
        name = self._stored_name(table, state)
        if self.spark.catalog.tableExists(view):
            [version_row] = self.spark.sql(
                f"SHOW TBLPROPERTIES {view} ('{_VERSION_PROPERTY}')"
            ).collect()
            if version_row.value == str(state.version):
                self._shown[table] = state
                return
        schema = StructType.fromJson(state.schema)
        partition_cols = ", ".join(_folder_columns(table))
        columns = f"{schema.toDDL()}, {COPY} INT" if partition_cols else schema.toDDL()
        # The table is external, so dropping it does not delete the data files.
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet {partition_cols and f'PARTITIONED BY ({partition_cols})'} "
            f"LOCATION {_sql_string_literal(self._folder(table, state))}"
        )
        if partition_cols:
            self.spark.catalog.recoverPartitions(name)
        self._point_view(table, state)

    def _point_view(self, table: Table, state: TableState) -> None:
        view = self.sql_name(table)
        columns = StructType.fromJson(state.schema).names
        view_columns = [
            column for column in columns if column not in table.partition_columns
        ]
        self._define_view(view, self._current_rows(table, state, view_columns))
        self.spark.sql(
            f"ALTER VIEW {view} SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{state.version}')"
        )
        self._shown[table] = state

    def _define_view(self, name: str, query: str) -> None:
        # Use ALTER VIEW because replacing a view briefly drops it.
        self.spark.sql(
            f"{'ALTER' if self.spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {query}"
        )

    def _current_rows(self, table: Table, state: TableState, columns: list[str]) -> str:
        select_list = ", ".join(
            "`" + column.replace("`", "``") + "`" for column in columns
        )
        where_clause = (
            f" WHERE {COPY} = {_active_copy_sql(table, state)}"
            if table.time_column
            else ""
        )
        return (
            f"SELECT {select_list} FROM {self._stored_name(table, state)}{where_clause}"
        )

    def _tables_by_stored_name(self) -> dict[str, Table]:
        """Index each table by both backing table names, since another session may swap them at any time."""
        return {
            self._stored_name(table, candidate_state).lower(): table
            for table, state in self._shown.copy().items()
            for candidate_state in (
                state,
                TableState.replacing(state, state.schema, {}),
            )
        }

    def _stored_name(self, table: Table, state: TableState) -> str:
        return f"{self.sql_name(table)}_stored_{state.folder}"

    def _folder(self, table: Table, state: TableState) -> str:
        return f"{self.location(table)}/{state.folder}"

    def _period_folder(self, table: Table, state: TableState, period: str) -> str:
        [partition_col] = table.partition_columns
        return f"{self._folder(table, state)}/{COPY}={int(period in state.second_copies)}/{partition_col}={period}"


def round_trip_table(table: Table, rows: DataFrame) -> DataFrame:
    """Write a table to a scratch warehouse and read it back."""
    warehouse = Warehouse.scratch(rows.sparkSession)
    warehouse.write(table, rows)
    return warehouse.read(table)


def _folder_columns(table: Table) -> list[str]:
    return [COPY, *table.partition_columns] if table.time_column else []


def _active_copy_sql(table: Table, state: TableState) -> str:
    """Build the SQL expression for the active copy of a row's period.

    It references only a partition column, so partition pruning still applies.
    """
    if not state.second_copies:
        return "0"
    [partition_col] = table.partition_columns
    period_literals = ", ".join(f"'{period}'" for period in state.second_copies)
    return f"int(coalesce(string({partition_col}), '{NULL_PARTITION}') IN ({period_literals}))"


def _in_periods(period: Column, periods: Periods) -> Column:
    matches_date = period.isin([day for day in periods if day])
    return matches_date | period.isNull() if None in periods else matches_date


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
