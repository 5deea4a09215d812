"""Monthly refresh pipeline: sources to landing area, raw layer, staging tables and star schema.

Steps within a stage are independent and run concurrently. A stage starts only after every step of
the previous stage has succeeded. Each step overwrites its entire output, so steps are idempotent, and
readers see a table's old rows until the write completes. Erased accounts are never re-ingested.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from askmill.parallel import run_concurrently
from askmill.plans import marts
from askmill.plans.deleted_accounts import scrub_sources
from askmill.plans.journal import RunJournal
from askmill.plans.staging import (
    STAGING_MODELS,
    TIE_BREAKERS,
    VERSION_ORDER,
    colocate_versions,
)
from askmill.plans.tables import (
    BRIDGE,
    DIM_TAGS,
    DIM_USERS,
    FACT_ANSWERS,
    FACT_QUESTIONS,
    RAW,
    STAGED,
)
from askmill.quality.completeness import IncompleteExportError, check_exports
from askmill.quality.quarantine import clean_sources, quarantine_posts
from askmill.sources.folder import Sources
from askmill.sources.identity import source_identity
from askmill.sources.landing import SNAPSHOT_DATE
from askmill.sources.layout import Table
from askmill.sources.schemas import (
    ANSWERS,
    POST_SOURCES,
    QUESTIONS,
    SCHEMAS,
    SNAPSHOT_SOURCES,
    TAGS,
    USERS,
)
from askmill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# The steps of one stage, keyed by step name.
Stage = dict[str, Callable[[], object]]

# Metadata key recording the staging table version that a mart was built from.
STAGED_VERSION_KEY = "staged_version"

# Metadata key recording the raw table version that a staging table was built from.
RAW_VERSION_KEY = "raw_version"

# Maps each fact and dimension to its upstream staging table and model function.
MART_MODELS = {
    FACT_QUESTIONS: (QUESTIONS, marts.fact_questions),
    FACT_ANSWERS: (ANSWERS, marts.fact_answers),
    DIM_USERS: (USERS, marts.dim_users),
    DIM_TAGS: (TAGS, marts.dim_tags),
}


def full_refresh(
    sources: Sources,
    warehouse: Warehouse,
    years: Iterable[int],
    run_date: date,
    years_per_step: int | None = None,
    before_step: Callable[[str], None] = lambda step_name: None,
    quarantine: bool = False,
    later_stages: Sequence[Stage] = (),
    allowed_loss: int | None = None,
) -> list[str]:
    """Rebuild the entire warehouse from the sources and return the names of the steps that ran.

    To resume an interrupted run, call this again with the same arguments. Completed steps are skipped
    unless the sources or the ``quarantine`` flag, which quarantines invalid posts, have changed.
    ``years_per_step`` lands posts in batches, which loses less work on interruption but scans the
    source once per batch. ``before_step`` is called with each step's name and may raise to abort.
    ``later_stages`` run after the star schema is built, as part of the same resumable run.

    If ``allowed_loss`` (a percentage) is set, landed row counts are first compared with the raw tables. If
    any year or snapshot has shrunk by more, ``IncompleteExportError`` is raised and no table is overwritten.
    """
    years = sorted(set(years))
    fingerprints = run_concurrently(
        warehouse.spark, [partial(source_identity, df) for df in sources.values()]
    )
    journal = RunJournal.open(
        warehouse,
        years,
        run_date,
        dict(zip(sources, fingerprints), quarantine=quarantine),
    )

    def run_step(name: str, step: Callable[[], object]) -> str:
        before_step(name)
        logger.info("Starting %s", name)
        step()
        journal.mark_done(name)
        return name

    def run_stage(stage: Stage) -> list[str]:
        pending_steps = [
            partial(run_step, *step)
            for step in stage.items()
            if not journal.is_done(step[0])
        ]
        return run_concurrently(warehouse.spark, pending_steps)

    completed_steps, sources = [], scrub_sources(warehouse, sources)
    if quarantine:
        completed_steps += run_stage(
            {"quarantine_posts": partial(quarantine_posts, sources, warehouse)}
        )
        sources = clean_sources(sources, warehouse)
    for stage in (
        _landing_stage(sources, warehouse, years, run_date, years_per_step),
        completeness_check_stage(warehouse, journal, years, run_date, allowed_loss),
        _load_stage(warehouse, years, run_date),
        _staging_stage(warehouse),
        _marts_stage(warehouse),
        {f"expose_{BRIDGE.name}": partial(expose_bridge, warehouse)},
        *later_stages,
    ):
        completed_steps += run_stage(stage)
    journal.finish()
    return completed_steps


def ingest_raw(
    sources: Sources,
    warehouse: Warehouse,
    years: Iterable[int],
    run_date: date,
    allowed_loss: int | None = None,
) -> None:
    """Land the four sources, check them as ``full_refresh`` does, and load the raw layer from the landed files."""
    years = sorted(set(years))
    # This run is not resumable, and it also prevents any interrupted refresh from being resumed.
    journal = RunJournal.record(warehouse, years, run_date)
    for stage in (
        _landing_stage(scrub_sources(warehouse, sources), warehouse, years, run_date),
        completeness_check_stage(warehouse, journal, years, run_date, allowed_loss),
        _load_stage(warehouse, years, run_date),
    ):
        run_concurrently(warehouse.spark, stage.values())


def build_staging(warehouse: Warehouse, names: Iterable[str] = SCHEMAS) -> None:
    """Rebuild the staging tables, all four by default, from the raw layer."""
    run_concurrently(warehouse.spark, _staging_stage(warehouse, names).values())


def build_marts(warehouse: Warehouse) -> None:
    """Rebuild the facts and dimensions from staging, then create the bridge view."""
    run_concurrently(warehouse.spark, _marts_stage(warehouse).values())
    expose_bridge(warehouse)


def load_raw_posts(warehouse: Warehouse, name: str, years: Iterable[int]) -> None:
    """Overwrite a raw post table with only the given years of landed data."""
    warehouse.write(RAW[name], warehouse.landing.load_years(name, years))


def load_raw_years(warehouse: Warehouse, name: str, years: Sequence[int]) -> None:
    """Add or overwrite the given year partitions of a raw post table from the landing area.

    Other partitions are untouched. The table schema evolves to match the landed data: new columns
    are added, and existing column types are widened where needed.
    """
    periods = [date(year, 1, 1) for year in years]
    landed_df = warehouse.landing.load_years(name, years)
    warehouse.replace_periods(RAW[name], periods, landed_df, merge_columns=True)


def load_raw_snapshot(warehouse: Warehouse, name: str, run_date: date) -> None:
    """Overwrite the raw users or tags table with the snapshot for ``run_date``, even if later ones exist."""
    warehouse.write(
        RAW[name],
        warehouse.landing.load_snapshot(name, run_date),
        {SNAPSHOT_DATE: run_date.isoformat()},
    )


def build_staged_table(warehouse: Warehouse, name: str) -> None:
    """Rebuild one staging table from its raw table."""
    metadata = {RAW_VERSION_KEY: warehouse.state(RAW[name]).version}
    write_staged(warehouse, name, warehouse.read(RAW[name]), metadata)


def write_staged(
    warehouse: Warehouse, name: str, raw_df: DataFrame, metadata: dict | None = None
) -> None:
    """Apply the staging model to raw rows and write the result.

    File range boundaries come from the raw keys, so the model is evaluated only once. Questions are
    deduplicated to their latest version in the same shuffle that partitions and clusters the output.
    """
    table = STAGED[name]
    if name == QUESTIONS:
        versions_df = colocate_versions(raw_df, table)
        warehouse.write(
            table,
            versions_df,
            metadata,
            like=raw_df,
            latest_by=(*VERSION_ORDER, *TIE_BREAKERS),
        )
    else:
        warehouse.write(table, STAGING_MODELS[name](raw_df), metadata, like=raw_df)


def build_mart(warehouse: Warehouse, table: Table) -> None:
    """Rebuild one fact or dimension from its staging table."""
    name, model = MART_MODELS[table]
    metadata = {STAGED_VERSION_KEY: warehouse.state(STAGED[name]).version}
    warehouse.write(table, model(warehouse.read(STAGED[name])), metadata)


def expose_bridge(warehouse: Warehouse) -> DataFrame:
    """Create and return the bridge view over the staged questions and the tag dimension."""
    return warehouse.create_view(
        BRIDGE, marts.BRIDGE_QUERY, questions=STAGED[QUESTIONS], tags=DIM_TAGS
    )


def _landing_stage(
    sources: Sources,
    warehouse: Warehouse,
    years: Sequence[int],
    run_date: date,
    years_per_step: int | None = None,
) -> Stage:
    if not years:
        raise ValueError("A refresh needs at least one year of posts.")
    landing = warehouse.landing
    batch_size = years_per_step or len(years)
    year_batches = [
        years[start : start + batch_size] for start in range(0, len(years), batch_size)
    ]
    post_steps = {
        f"land_{name}_{batch[0]}_{batch[-1]}": partial(
            landing.export_by_year, name, sources[name], batch
        )
        for name in POST_SOURCES
        for batch in year_batches
    }
    return post_steps | {
        f"land_{name}": partial(landing.export_snapshot, name, sources[name], run_date)
        for name in SNAPSHOT_SOURCES
    }


def completeness_check_stage(
    warehouse: Warehouse,
    journal: RunJournal,
    years: Sequence[int],
    run_date: date,
    allowed_loss: int | None,
) -> Stage:
    """Return the stage that checks export completeness between landing and the raw load.

    An incomplete export marks the run as held and raises. The stage is empty if ``allowed_loss`` is None.
    """

    def check_completeness() -> None:
        try:
            check_exports(warehouse, years, run_date, allowed_loss)
        except IncompleteExportError:
            journal.hold()
            raise

    return {} if allowed_loss is None else {"check_exports": check_completeness}


def _load_stage(warehouse: Warehouse, years: Sequence[int], run_date: date) -> Stage:
    post_steps = {
        f"load_{name}": partial(load_raw_posts, warehouse, name, years)
        for name in POST_SOURCES
    }
    return post_steps | {
        f"load_{name}": partial(load_raw_snapshot, warehouse, name, run_date)
        for name in SNAPSHOT_SOURCES
    }


def _staging_stage(warehouse: Warehouse, names: Iterable[str] = SCHEMAS) -> Stage:
    return {
        f"stage_{name}": partial(build_staged_table, warehouse, name) for name in names
    }


def _marts_stage(warehouse: Warehouse) -> Stage:
    return {
        f"build_{table.name}": partial(build_mart, warehouse, table)
        for table in MART_MODELS
    }
