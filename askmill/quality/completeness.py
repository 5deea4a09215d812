"""Completeness check between landing and raw that stops an incomplete export from overwriting good tables.

An export can succeed and still be missing a year, because of a wrong filter or a source that was itself
being rebuilt. Landed row counts are therefore compared with the raw layer before any table is loaded.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from askmill.operators.frames import labelled, union_by_name
from askmill.plans.tables import RAW
from askmill.sources.landing import YEAR
from askmill.sources.layout import Table
from askmill.sources.schemas import POST_SOURCES, SNAPSHOT_SOURCES
from askmill.sources.warehouse import Warehouse

# Findings of every attempt, numbered from 1. ``accepted`` is true if all of the attempt's checks passed.
EXPORT_COUNTS = Table("audit", "export_counts")

# Percentage by which a period's row count may drop between runs, since posts and accounts do get deleted.
DEFAULT_ALLOWED_LOSS = 10

# Period label for sources that are landed as full snapshots.
ALL_PERIODS = "all"

_FINDINGS_SCHEMA = """attempt_number long, run_date date, table_name string, period string,
    stored_rows long, landed_rows long, passed boolean"""


class IncompleteExportError(Exception):
    """Raised when an export is missing more rows than allowed. Nothing has been loaded from it."""


def check_exports(
    warehouse: Warehouse,
    years: Sequence[int],
    run_date: date | None,
    allowed_loss_pct: int = DEFAULT_ALLOWED_LOSS,
) -> None:
    """Record row count checks for the landed years and snapshots; raise ``IncompleteExportError`` if any fail.

    A period passes if it is missing at most ``allowed_loss_pct`` percent of its stored rows, so an initial load
    always passes. Without a ``run_date``, only posts are checked. Row counts come from the Parquet footers.
    """
    periods = [(name, str(year)) for name in POST_SOURCES for year in years]
    periods += [(name, ALL_PERIODS) for name in SNAPSHOT_SOURCES if run_date]
    counts = _count_rows_by_period(
        warehouse, {name for name, _ in periods}, years, run_date
    )

    history = [warehouse.read(EXPORT_COUNTS)] if warehouse.exists(EXPORT_COUNTS) else []
    attempt = 1 + (history[0].agg(F.max("attempt_number")).first()[0] if history else 0)
    findings, failures = [], []
    for name, period in periods:
        stored_count, landed_count = (
            counts.get((name, side, period), 0) for side in ("stored", "landed")
        )
        passed = 100 * landed_count >= (100 - allowed_loss_pct) * stored_count
        findings.append(
            (attempt, run_date, name, period, stored_count, landed_count, passed)
        )
        if not passed:
            failures.append(
                f"{name} ({period}) has {landed_count} rows of {stored_count}"
            )
    findings_df = warehouse.spark.createDataFrame(
        findings, _FINDINGS_SCHEMA
    ).withColumn("accepted", lit(not failures))
    warehouse.write(
        EXPORT_COUNTS, union_by_name([*history, findings_df]).repartition(1)
    )
    if failures:
        raise IncompleteExportError(
            f"The export is held, as it has lost over {allowed_loss_pct}%: {'; '.join(failures)}."
        )


def _count_rows_by_period(
    warehouse: Warehouse,
    table_names: set[str],
    years: Sequence[int],
    run_date: date | None,
) -> dict[tuple[str, str, str], int]:
    """Count rows by table, side (landed or stored) and period in a single job."""

    def select_period(df: DataFrame, period: Column, name: str, side: str) -> DataFrame:
        return labelled(
            df.select(period.cast("string").alias("period")), table_name=name, side=side
        )

    period_dfs = []
    for name in table_names:
        table, is_yearly = RAW[name], name in POST_SOURCES
        if is_yearly:
            landed_df = warehouse.landing.browse(name).filter(
                col(YEAR).isin(list(years))
            )
        else:
            landed_df = warehouse.landing.load_snapshot(name, run_date)
        period_dfs.append(
            select_period(
                landed_df, col(YEAR) if is_yearly else lit(ALL_PERIODS), name, "landed"
            )
        )
        if warehouse.exists(table):
            period = F.year(*table.partition_columns) if is_yearly else lit(ALL_PERIODS)
            period_dfs.append(
                select_period(warehouse.browse(table), period, name, "stored")
            )
    counts = union_by_name(period_dfs).groupBy("table_name", "side", "period").count()
    return {
        (name, side, period): count for name, side, period, count in counts.collect()
    }
