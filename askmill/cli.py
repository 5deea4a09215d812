"""Build, update and query a warehouse of question-and-answer data."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from askmill import catalog
from askmill.analytics.dashboard import publish_extracts
from askmill.analytics.marts import build_analytics_marts
from askmill.functions.time import in_years
from askmill.plans import backfill, changes, erasure, history, incremental, refresh
from askmill.plans.deleted_accounts import scrub_sources
from askmill.plans.journal import get_latest_years
from askmill.plans.staging import stage_answers
from askmill.plans.statements import run_sql, scan_costs
from askmill.plans.tables import DIM_TAGS, FACT_ANSWERS, FACT_QUESTIONS, RAW, STAGED
from askmill.plans.totals import warehouse_totals
from askmill.quality.completeness import DEFAULT_ALLOWED_LOSS, IncompleteExportError
from askmill.quality.freshness import check_freshness
from askmill.quality.quarantine import clean_sources, quarantine_posts
from askmill.quality.queries import drifted_source_files, layer_reconciliation
from askmill.reports import REPORTS, SOURCE_REPORTS, WAREHOUSE_REPORTS
from askmill.scratch import cached, scratch_scope
from askmill.session import build_session
from askmill.sources.folder import Sources, read_with_declared_types
from askmill.sources.identity import source_identity
from askmill.sources.schemas import ANSWERS, QUESTIONS, SCHEMAS, YEARS
from askmill.sources.warehouse import Warehouse
from askmill.sources.widening import can_widen
from askmill.streaming import ingest, monitors
from askmill.streaming.arrivals import read_source_stream

logger = logging.getLogger(__name__)

STREAM_JOBS = (
    "land-answers",
    "latest-questions",
    "daily-tags",
    "fast-answers",
    "alerts",
)

_ALL_REPORTS = REPORTS | SOURCE_REPORTS | WAREHOUSE_REPORTS

_STORAGE_HELP = "root folder of the warehouse"
_SOURCES_HELP = "folder that holds each source as <table>.parquet"


class DataCheckError(Exception):
    """Raised when a data quality check fails. The CLI logs the reason and exits with status 1."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("askmill").setLevel(logging.INFO)
    spark = build_session(options.master)
    try:
        with scratch_scope():
            options.command(spark, options)
    except (DataCheckError, IncompleteExportError) as error:
        logger.error("%s", error)
        return 1
    return 0


def run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run or resume the monthly refresh, building the star schema, marts and extracts from the sources."""
    warehouse = _create_warehouse(spark, options)

    def merge_history(name: str) -> None:
        history.merge_snapshot(
            warehouse, name, warehouse.read(RAW[name]), options.run_date
        )

    downstream_stages = [
        {
            f"history_{name}": partial(merge_history, name)
            for name in history.HISTORY_DIMENSIONS
            if options.history
        },
        {"build_analytics": partial(build_analytics_marts, warehouse, options.years)},
        {"publish_extracts": partial(publish_extracts, warehouse, options.run_date)},
    ]
    if options.changes_only:
        sources = _read_sources_for_landing(warehouse, options)
        changes.refresh_changes(
            sources,
            warehouse,
            options.years,
            options.run_date,
            options.allowed_loss,
            downstream_stages,
        )
    else:
        refresh.full_refresh(
            _read_validated_sources(warehouse, options),
            warehouse,
            options.years,
            options.run_date,
            options.years_per_step,
            quarantine=options.quarantine,
            later_stages=downstream_stages,
            allowed_loss=options.allowed_loss,
        )
    warehouse_totals(warehouse).show(truncate=False)


def run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land the sources and load the raw layer only."""
    warehouse = _create_warehouse(spark, options)
    sources = _read_sources_for_landing(warehouse, options)
    refresh.ingest_raw(
        sources, warehouse, options.years, options.run_date, options.allowed_loss
    )


def run_build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild one layer from its upstream layer."""
    warehouse = _create_warehouse(spark, options)
    match options.layer:
        case "staging":
            refresh.build_staging(warehouse)
        case "marts":
            refresh.build_marts(warehouse)
        case "analytics":
            build_analytics_marts(warehouse, get_latest_years(warehouse))


def run_merge_questions(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert a batch of exported question rows into staging and propagate the changes to the fact table."""
    warehouse = _create_warehouse(spark, options)
    batch = (
        _read_batch(warehouse, options)
        if options.batch
        else ingest.get_question_changelog(warehouse).current()
    )
    incremental.merge_questions(warehouse, batch)
    logger.info(
        "Rewrote %d months of the fact.",
        len(incremental.update_fact(warehouse, FACT_QUESTIONS)),
    )


def run_add_answers(spark: SparkSession, options: argparse.Namespace) -> None:
    """Idempotently append a batch of answers to staging and the fact table, rewriting only the affected months."""
    warehouse = _create_warehouse(spark, options)
    batch = _read_batch(warehouse, options)
    incremental.append_batch(
        warehouse,
        STAGED[ANSWERS],
        stage_answers(batch),
        options.batch_id or source_identity(batch),
    )
    logger.info(
        "Rewrote %d months of the fact.",
        len(incremental.update_fact(warehouse, FACT_ANSWERS)),
    )


def run_repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare every monthly partition of both fact tables with staging and rebuild those that differ."""
    warehouse = _create_warehouse(spark, options)
    for fact in (FACT_QUESTIONS, FACT_ANSWERS):
        logger.info(
            "Rewrote %d months of %s.",
            len(incremental.update_fact(warehouse, fact, verify=True)),
            fact.name,
        )


def run_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill posts for years missing from the warehouse, rewriting only the affected months."""
    added_years = backfill.backfill_years(
        _read_sources(spark, options), _create_warehouse(spark, options), options.years
    )
    logger.info("Added the years %s.", added_years)


def run_reload(spark: SparkSession, options: argparse.Namespace) -> None:
    """Re-export posts for the given years and overwrite only those years in raw, staging and the fact tables."""
    sources = _read_sources(spark, options)
    backfill.reload_years(
        sources, _create_warehouse(spark, options), options.years, options.allowed_loss
    )


def run_erase(spark: SparkSession, options: argparse.Namespace) -> None:
    """Erase deleted accounts from the snapshots, marts and extracts, and unlink their posts in every layer."""
    for (layer, name), count in erasure.erase_deleted_users(
        _create_warehouse(spark, options)
    ).items():
        logger.info("%s.%s: %d rows removed or changed.", layer, name, count)


def run_statement(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL query with monthly partition pruning, or list the table names if no query is given."""
    warehouse = _create_warehouse(spark, options)
    if options.query:
        query_fn = scan_costs if options.dry_run else run_sql
        _output_result(
            query_fn(warehouse, options.query, options.range, options.time_zone),
            options,
        )
    else:
        print(*catalog.register_tables(warehouse), sep="\n")


def run_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a report against a warehouse or a source folder. Exit with status 1 if a data test fails."""
    if options.report in SOURCE_REPORTS and not options.sources:
        raise SystemExit(f"{options.report} reads the sources; give --sources.")
    if options.report in WAREHOUSE_REPORTS and not options.storage:
        raise SystemExit(f"{options.report} reads a warehouse; give --storage.")
    result = _ALL_REPORTS[options.report](
        spark, options.sources or _create_warehouse(spark, options)
    )
    if "passed" not in result.columns:
        _output_result(result, options)
        return
    with cached(result) as test_results:
        _output_result(test_results, options)
        if failed_count := test_results.filter(~test_results.passed).count():
            raise DataCheckError(f"{failed_count} of the tests failed.")


def run_reconcile(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reconcile source post rows with the fact tables, counting each as not landed, superseded or kept."""
    counts = layer_reconciliation(
        spark, options.sources, _create_warehouse(spark, options)
    )
    _output_result(counts.orderBy("table_name", "period"), options)


def run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in <inbox>/posts_questions and posts_answers."""
    warehouse = _create_warehouse(spark, options)
    job_kwargs = {
        "warehouse": warehouse,
        "years": get_latest_years(warehouse),
        "every": options.every,
    }

    def read_stream(name: str) -> DataFrame:
        return read_source_stream(spark, f"{options.inbox}/{name}", name)

    match options.job:
        case "land-answers":
            active_queries = ingest.land_answers(read_stream(ANSWERS), **job_kwargs)
        case "latest-questions":
            active_queries = [
                ingest.upsert_latest_questions(read_stream(QUESTIONS), **job_kwargs)
            ]
        case "daily-tags":
            tags = warehouse.read(DIM_TAGS)
            active_queries = [
                monitors.count_daily_tags(read_stream(QUESTIONS), tags, **job_kwargs)
            ]
        case "fast-answers":
            active_queries = [
                monitors.match_fast_answers(
                    read_stream(QUESTIONS), read_stream(ANSWERS), **job_kwargs
                )
            ]
        case "alerts":
            active_queries = [
                monitors.monitor_unanswered_questions(
                    read_stream(QUESTIONS), read_stream(ANSWERS), **job_kwargs
                )
            ]
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(timeout=1)
        ]


def _create_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.storage, options.name)


def _read_sources(spark: SparkSession, options: argparse.Namespace) -> Sources:
    return {
        name: read_with_declared_types(spark, options.sources, name) for name in SCHEMAS
    }


def _read_sources_for_landing(
    warehouse: Warehouse, options: argparse.Namespace
) -> Sources:
    sources = _read_validated_sources(warehouse, options)
    if not options.quarantine:
        return sources
    quarantine_posts(scrub_sources(warehouse, sources), warehouse)
    return clean_sources(sources, warehouse)


def _read_validated_sources(
    warehouse: Warehouse, options: argparse.Namespace
) -> Sources:
    """Read the sources after validating that every file has each declared column, with the same or a narrower type."""
    schema_drift = drifted_source_files(warehouse.spark, options.sources).filter(
        "status != 'extra'"
    )
    mismatches = (
        schema_drift.groupBy("table_name", "column_name", "actual_type", "status")
        .agg(F.min("path"))
        .collect()
    )
    schema_errors = [
        f"{table}.{column} ({status}, as in {path})"
        for table, column, actual_type, status, path in mismatches
        if actual_type is None
        or not can_widen(DataType.fromDDL(actual_type), SCHEMAS[table][column].dataType)
    ]
    if schema_errors:
        raise DataCheckError(
            f"The sources do not have the declared columns: {', '.join(schema_errors)}."
        )
    sources = _read_sources(warehouse.spark, options)
    for stale_source in (
        check_freshness(sources, options.run_date).filter("NOT passed").collect()
    ):
        logger.warning(
            "%s shows no activity in the month before the run date.",
            stale_source.table_name,
        )
    return sources


def _read_batch(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    batch = warehouse.spark.read.parquet(options.batch)
    return batch.filter(in_years("creation_date", get_latest_years(warehouse)))


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=60)


def _parse_year_range(text: str) -> range:
    start_year, _, end_year = text.partition("-")
    return range(int(start_year), int(end_year or start_year) + 1)


def _build_parser() -> argparse.ArgumentParser:
    session_args, storage_args, load_args, completeness_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    session_args.add_argument(
        "--master", help="Spark master; leave out under spark-submit"
    )
    session_args.add_argument(
        "--name", default="askmill", help="prefix of the catalog databases"
    )
    storage_args.add_argument("--storage", required=True, help=_STORAGE_HELP)
    load_args.add_argument("--sources", required=True, help=_SOURCES_HELP)
    load_args.add_argument(
        "--run-date",
        type=date.fromisoformat,
        required=True,
        help="date of the snapshots",
    )
    load_args.add_argument(
        "--years",
        type=_parse_year_range,
        default=YEARS,
        help="years of posts, as in 2008-2022",
    )
    load_args.add_argument(
        "--quarantine", action="store_true", help="set faulty posts aside first"
    )
    completeness_args.add_argument(
        "--allowed-loss",
        type=int,
        default=DEFAULT_ALLOWED_LOSS,
        metavar="PERCENT",
        help="hold an export in which a year or snapshot has lost more of its rows; 100 lets any pass",
    )
    output_args.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )
    output_args.add_argument(
        "--rows", type=int, default=50, help="rows to print when there is no --output"
    )

    parser = argparse.ArgumentParser(prog="askmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parent_parsers: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            name,
            parents=[session_args, *parent_parsers],
            help=summary,
            description=summary,
        )
        subparser.set_defaults(command=handler)
        return subparser

    subparser = add_command(
        "refresh", run_refresh, storage_args, load_args, completeness_args
    )
    mode_group = subparser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--years-per-step", type=int, help="land posts in restartable groups of years"
    )
    mode_group.add_argument(
        "--changes-only",
        action="store_true",
        help="rewrite only the years of posts that differ",
    )
    subparser.add_argument(
        "--history", action="store_true", help="also update the user and tag histories"
    )

    add_command("ingest", run_ingest, storage_args, load_args, completeness_args)

    subparser = add_command("build", run_build, storage_args)
    subparser.add_argument("layer", choices=("staging", "marts", "analytics"))

    subparser = add_command("merge-questions", run_merge_questions, storage_args)
    subparser.add_argument(
        "batch",
        nargs="?",
        help="Parquet files of question rows; by default the streamed ones",
    )

    subparser = add_command("add-answers", run_add_answers, storage_args)
    subparser.add_argument(
        "batch",
        help="Parquet files of answer rows that the warehouse does not have yet",
    )
    subparser.add_argument(
        "--batch-id",
        help="name under which the batch is added only once; by default its files say",
    )

    add_command("repair", run_repair, storage_args)
    add_command("erase", run_erase, storage_args)

    subparser = add_command("backfill", run_backfill, storage_args)
    subparser.add_argument("--sources", required=True, help=_SOURCES_HELP)
    subparser.add_argument(
        "--years",
        type=_parse_year_range,
        required=True,
        help="the wider span of years, as in 2007-2024",
    )

    subparser = add_command("reload", run_reload, storage_args, completeness_args)
    subparser.add_argument("--sources", required=True, help=_SOURCES_HELP)
    subparser.add_argument(
        "--years",
        type=_parse_year_range,
        required=True,
        help="the years to replace, as in 2015 or 2015-2016",
    )

    subparser = add_command("sql", run_statement, storage_args, output_args)
    subparser.add_argument(
        "query",
        nargs="?",
        help="as in 'SELECT count(*) FROM askmill_marts.fact_answers'",
    )
    subparser.add_argument(
        "--range",
        nargs=2,
        type=datetime.fromisoformat,
        metavar=("START", "END"),
        help="limit the facts to these UTC creation times",
    )
    subparser.add_argument(
        "--time-zone",
        help="zone of the query's calendar fields and literal times, as in Europe/Paris",
    )
    subparser.add_argument(
        "--dry-run",
        action="store_true",
        help="only show the folders, files and bytes it would open",
    )

    subparser = add_command("report", run_report, output_args)
    subparser.add_argument("report", choices=sorted(_ALL_REPORTS))
    origin_group = subparser.add_mutually_exclusive_group(required=True)
    origin_group.add_argument("--storage", help=_STORAGE_HELP)
    origin_group.add_argument("--sources", help=_SOURCES_HELP)

    subparser = add_command("reconcile", run_reconcile, storage_args, output_args)
    subparser.add_argument("--sources", required=True, help=_SOURCES_HELP)

    subparser = add_command("stream", run_stream, storage_args)
    subparser.add_argument("job", choices=STREAM_JOBS)
    subparser.add_argument("--inbox", required=True, help="folder that files arrive in")
    subparser.add_argument(
        "--every", help="keep running at this interval, as in '5 minutes'"
    )
    return parser
