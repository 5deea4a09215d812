"""Monthly refresh that rewrites only the years of posts that have changed.

The sources have no change tracking: votes do not update a timestamp, and posts are hard-deleted. Changes are
detected by comparing a per-year fingerprint of all source rows with that of the raw table, which takes one scan
and does not shuffle the posts. Only the years that differ are landed and loaded.

Staging tracks the raw table version it was built from, and the facts track the staging version. Each layer can
therefore determine its pending work after an interrupted run, a raw-only load, or batches merged into staging.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from askmill.functions.time import extract_year, in_years
from askmill.parallel import run_concurrently
from askmill.plans import backfill, incremental, refresh
from askmill.plans.deleted_accounts import scrub_sources
from askmill.plans.journal import RunJournal, last_attempt_finished
from askmill.plans.tables import RAW, STAGED
from askmill.sources.folder import Sources
from askmill.sources.layout import Table
from askmill.sources.schemas import POST_SOURCES, SNAPSHOT_SOURCES
from askmill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Raw table metadata key: cached per-year fingerprints and the table version they were computed at.
_FINGERPRINTS_KEY = "year_fingerprints"

# Staging table metadata key: the last staging version that contained only rows derived from raw.
_SYNCED_VERSION_KEY = "caught_up_in"


@dataclass(frozen=True)
class SourceDiff:
    """The ``years`` in which a raw table differs from its source, with fingerprints cached in ``notes``.

    ``is_whole`` means a full reload is needed: the table is missing, its schema differs, or every year changed.
    """

    years: list[int]
    is_whole: bool
    notes: dict


def refresh_changes(
    sources: Sources,
    warehouse: Warehouse,
    years: Iterable[int],
    run_date: date,
    allowed_loss: int | None = None,
    extra_stages: Sequence[refresh.Stage] = (),
) -> dict[str, list[int]]:
    """Incrementally produce the same tables as ``full_refresh``; return the replaced years per raw post table.

    Users and tags are landed and rebuilt in full. ``years`` may grow or shrink between runs, and the warehouse
    may be empty. To recover from an interruption, rerun with the same or newer sources.
    """
    if not (years := sorted(set(years))):
        raise ValueError("A refresh needs at least one year of posts.")
    spark, landing, sources = (
        warehouse.spark,
        warehouse.landing,
        scrub_sources(warehouse, sources),
    )
    comparisons = [
        partial(compare_years, warehouse, name, sources[name], years)
        for name in POST_SOURCES
    ]
    diffs = dict(zip(POST_SOURCES, run_concurrently(spark, comparisons)))
    # A blocked or interrupted attempt may have left landing partitions out of sync with the raw tables.
    can_reuse_landing = last_attempt_finished(warehouse)
    journal = RunJournal.start(warehouse, years, run_date)

    def land_posts(name: str) -> None:
        up_to_date_years = (
            set(landing.years(name)) - set(diffs[name].years)
            if can_reuse_landing
            else set()
        )
        landing.export_by_year(name, sources[name], set(years) - up_to_date_years)

    def load(table: Table, name: str) -> None:
        if name in POST_SOURCES:
            logger.info("The years %s of %s have changed.", diffs[name].years, name)
            _load_raw(warehouse, name, years, diffs[name])
            update_staging(warehouse, name)
            _update_fact(warehouse, table, name)
        else:
            refresh.load_raw_snapshot(warehouse, name, run_date)
            refresh.build_staged_table(warehouse, name)
            refresh.build_mart(warehouse, table)

    snapshot_exports = [
        partial(landing.export_snapshot, name, sources[name], run_date)
        for name in SNAPSHOT_SOURCES
    ]
    for steps in (
        [*(partial(land_posts, name) for name in POST_SOURCES), *snapshot_exports],
        refresh.completeness_check_stage(
            warehouse, journal, years, run_date, allowed_loss
        ).values(),
        [
            partial(load, table, name)
            for table, (name, _) in refresh.MART_MODELS.items()
        ],
        [partial(refresh.expose_bridge, warehouse)],
        *(stage.values() for stage in extra_stages),
    ):
        run_concurrently(spark, steps)
    journal.finish()
    return {name: diff.years for name, diff in diffs.items()}


def compare_years(
    warehouse: Warehouse, name: str, source: DataFrame, years: Sequence[int]
) -> SourceDiff:
    """Diff a raw post table against the given years of its source, without writing anything.

    Row order is ignored, but duplicate counts matter. A stored year outside ``years`` is reported as changed.
    Only the raw partitions rewritten since the last comparison are read.
    """
    table = RAW[name]
    if not warehouse.exists(table) or warehouse.read(table).dtypes != source.dtypes:
        return SourceDiff(list(years), True, {})
    state = warehouse.state(table)
    cached = state.notes.get(_FINGERPRINTS_KEY)
    if cached is None:
        raw_fingerprints = _compute_year_fingerprints(warehouse.read(table))
    else:
        rewritten_periods = state.periods_changed_since(cached["version"])
        raw_fingerprints = {
            tuple(entry)
            for entry in cached["years"]
            if date(entry[0], 1, 1) not in rewritten_periods
        }
        raw_fingerprints |= _compute_year_fingerprints(
            warehouse.read_periods(table, rewritten_periods)
        )
    source_fingerprints = _compute_year_fingerprints(
        source.filter(in_years(table.time_column, years))
    )
    changed_years = {year for year, *_ in raw_fingerprints ^ source_fingerprints}
    metadata = {
        _FINGERPRINTS_KEY: {"version": state.version, "years": sorted(raw_fingerprints)}
    }
    return SourceDiff(sorted(changed_years), changed_years >= set(years), metadata)


def update_staging(warehouse: Warehouse, name: str) -> None:
    """Sync a staged post table with raw by restaging the years that have changed in either table.

    As in a full rebuild, rows that arrived only through batches are dropped and the batch IDs are cleared.
    """
    table = STAGED[name]
    raw_state = warehouse.state(RAW[name])
    if not warehouse.exists(table):
        refresh.build_staged_table(warehouse, name)
        return
    staged_state = warehouse.state(table)
    raw_changes = raw_state.periods_changed_since(
        staged_state.notes.get(refresh.RAW_VERSION_KEY, 0)
    )
    staged_changes = staged_state.periods_changed_since(
        staged_state.notes.get(_SYNCED_VERSION_KEY, staged_state.written_in)
    )
    if raw_changes is None or None in raw_changes | staged_changes:
        refresh.build_staged_table(warehouse, name)
    elif years := sorted({period.year for period in raw_changes | staged_changes}):
        backfill.restage_years(warehouse, name, years)
        metadata = {
            refresh.RAW_VERSION_KEY: raw_state.version,
            _SYNCED_VERSION_KEY: warehouse.state(table).version,
        }
        warehouse.replace_periods(
            table, (), warehouse.read(table), metadata | {incremental.BATCHES_KEY: []}
        )


def _compute_year_fingerprints(df: DataFrame) -> set[tuple]:
    return incremental.compute_fingerprints(df, extract_year("creation_date"))


def _load_raw(
    warehouse: Warehouse, name: str, years: Sequence[int], diff: SourceDiff
) -> None:
    if diff.is_whole:
        refresh.load_raw_posts(warehouse, name, years)
        return
    table = RAW[name]
    years_to_load = set(years) & set(diff.years)
    df = (
        warehouse.landing.load_years(name, years_to_load)
        if years_to_load
        else warehouse.read(table).limit(0)
    )
    warehouse.replace_periods(
        table, [date(year, 1, 1) for year in diff.years], df, diff.notes
    )


def _update_fact(warehouse: Warehouse, fact: Table, name: str) -> None:
    synced_version = (
        warehouse.state(fact).notes.get(refresh.STAGED_VERSION_KEY, 0)
        if warehouse.exists(fact)
        else 0
    )
    if warehouse.state(STAGED[name]).periods_changed_since(synced_version) is None:
        refresh.build_mart(warehouse, fact)
    else:
        incremental.update_fact(warehouse, fact)
