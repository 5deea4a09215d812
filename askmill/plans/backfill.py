"""Backfill or reload individual years of posts without a full refresh.

Landing and raw files for other years are untouched, and only the affected months of the staging and
fact tables are rewritten. The result matches a full refresh. Both operations are idempotent: rerunning
after an interruption completes the remaining work without creating duplicates.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from askmill.parallel import run_concurrently
from askmill.plans import incremental, refresh
from askmill.plans.deleted_accounts import scrub_sources
from askmill.plans.journal import RunJournal, require_finished_run
from askmill.plans.staging import stage_answers
from askmill.plans.tables import FACT_ANSWERS, FACT_QUESTIONS, RAW, STAGED
from askmill.quality.completeness import check_exports
from askmill.sources.folder import Sources
from askmill.sources.layout import Table
from askmill.sources.schemas import ANSWERS, POST_SOURCES, QUESTIONS
from askmill.sources.warehouse import Warehouse


def backfill_years(
    sources: Sources, warehouse: Warehouse, years: Iterable[int]
) -> list[int]:
    """Load any ``years`` missing from the warehouse, from landing through to the facts, and return them.

    A newly landed version of a question can move it out of an existing month. The run journal is updated last.
    """
    loaded_years, run_date = require_finished_run(warehouse)
    if missing_years := sorted(set(years) - set(loaded_years)):
        _land_years(sources, warehouse, missing_years)
        _load_years(warehouse, missing_years)
        RunJournal.record(warehouse, sorted(loaded_years + missing_years), run_date)
    return missing_years


def reload_years(
    sources: Sources,
    warehouse: Warehouse,
    years: Iterable[int],
    allowed_loss: int | None = None,
) -> None:
    """Overwrite previously loaded years with current source data, e.g. after an upstream correction.

    If a question's latest row was deleted, an older one is used, even from another year. If an export has lost
    more than ``allowed_loss`` percent of a year, ``IncompleteExportError`` is raised and nothing is loaded.
    """
    years, (loaded_years, _) = sorted(set(years)), require_finished_run(warehouse)
    if missing_years := [year for year in years if year not in loaded_years]:
        raise ValueError(
            f"The warehouse does not hold {missing_years}; add them with a backfill."
        )
    if years:
        _land_years(sources, warehouse, years)
        if allowed_loss is not None:
            check_exports(warehouse, years, None, allowed_loss)
        _load_years(warehouse, years)


def restage_years(warehouse: Warehouse, source_name: str, years: Sequence[int]) -> None:
    """Rebuild the given years of a staged post table from the current raw table."""
    rows = warehouse.read_periods(
        RAW[source_name], [date(year, 1, 1) for year in years]
    )
    restage = _restage_questions if source_name == QUESTIONS else _restage_answers
    restage(warehouse, rows, years)


def _land_years(sources: Sources, warehouse: Warehouse, years: Sequence[int]) -> None:
    sources = scrub_sources(warehouse, sources)
    exports = [
        partial(warehouse.landing.export_by_year, name, sources[name], years)
        for name in POST_SOURCES
    ]
    run_concurrently(warehouse.spark, exports)


def _load_years(warehouse: Warehouse, years: Sequence[int]) -> None:
    def load(source_name: str, fact: Table) -> None:
        refresh.load_raw_years(warehouse, source_name, years)
        restage_years(warehouse, source_name, years)
        incremental.update_fact(warehouse, fact)

    run_concurrently(
        warehouse.spark,
        [
            partial(load, QUESTIONS, FACT_QUESTIONS),
            partial(load, ANSWERS, FACT_ANSWERS),
        ],
    )
    # Recreate the view: its column types are fixed at definition time, and the new years may have widened them.
    refresh.expose_bridge(warehouse)


def _restage_questions(
    warehouse: Warehouse, rows: DataFrame, years: Sequence[int]
) -> None:
    raw_table = RAW[QUESTIONS]
    staged_table = STAGED[QUESTIONS]
    if stale_months := _get_stored_months(warehouse, staged_table, years):
        # These months are overwritten, so deduplication must reconsider their questions' versions from other
        # years. Find those years by scanning two narrow columns, then read only those years in full.
        ids_df = warehouse.read_periods(staged_table, stale_months).select("id")
        versions_df = warehouse.read(raw_table).join(ids_df, "id", "left_semi")
        other_years = {
            period
            for period in incremental.get_distinct_months(
                versions_df, raw_table.period_of(versions_df)
            )
            if period.year not in years
        }
        rows = rows.unionByName(
            warehouse.read_periods(raw_table, other_years).join(
                ids_df, "id", "left_semi"
            )
        )
    incremental.merge_questions(warehouse, rows, replacing=stale_months)


def _restage_answers(
    warehouse: Warehouse, rows: DataFrame, years: Sequence[int]
) -> None:
    months = _get_stored_months(
        warehouse, STAGED[ANSWERS], years
    ) | incremental.get_distinct_months(rows)
    warehouse.replace_periods(STAGED[ANSWERS], months, stage_answers(rows))


def _get_stored_months(
    warehouse: Warehouse, table: Table, years: Sequence[int]
) -> set[date]:
    """Return the months in ``years`` for which the table has rows."""
    all_months = [date(year, month, 1) for year in years for month in range(1, 13)]
    return incremental.get_distinct_months(warehouse.read_periods(table, all_months))
