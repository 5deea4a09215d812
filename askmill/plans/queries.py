"""Warehouse jobs that load a source directory into a scratch warehouse.

Each job writes its tables to storage and returns results read back from them.
"""

from collections.abc import Callable, Iterable
from contextlib import suppress
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, left, lit

from askmill.functions.measures import row_count, total
from askmill.functions.time import extract_year, month_bucket
from askmill.operators.frames import labelled, union_by_name
from askmill.parallel import run_concurrently
from askmill.plans import (
    backfill,
    erasure,
    history,
    lookups,
    refresh,
    staging,
    statements,
)
from askmill.plans.deleted_accounts import USER_LINK_COLUMNS
from askmill.plans.journal import get_blocked_run_dates, get_latest_run_date
from askmill.plans.star import DataOrigin, StarSchema
from askmill.plans.tables import (
    BRIDGE,
    DIM_TAGS,
    DIM_USERS,
    FACT_ANSWERS,
    FACT_QUESTIONS,
    RAW,
    STAGED,
)
from askmill.plans.totals import control_totals, mart_totals, warehouse_totals
from askmill.quality.profile import profile_completeness
from askmill.scratch import materialize
from askmill.sources.folder import (
    get_archived_snapshot,
    list_snapshot_dates,
    read_archive,
    read_raw_layer_rows,
    read_source,
    read_sources,
)
from askmill.sources.layout import Table
from askmill.sources.queries import RUN_DATE, backfill_snapshots
from askmill.sources.schemas import (
    ANSWERS,
    POST_SOURCES,
    QUESTIONS,
    SCHEMAS,
    SNAPSHOT_SOURCES,
    TAGS,
    USERS,
    YEARS,
)
from askmill.sources.warehouse import Warehouse

LAST_RUN_DATE = date(2024, 3, 1)

# A typical analyst query: each question with its asker and aggregated answer metrics.
THREADS_REPORT_SQL = """
    WITH threads AS (
        SELECT question_id, count(*) AS answer_rows, sum(score) AS answer_score, max(reputation) AS reputation
        FROM {marts}.fact_answers LEFT JOIN {marts}.dim_users ON user_id = owner_user_id
        GROUP BY question_id
    )
    SELECT question_id, q.creation_date, asker.display_name AS asker_name,
        coalesce(answer_rows, 0) AS answer_rows, coalesce(answer_score, 0) AS answer_score,
        threads.reputation AS top_answerer_reputation
    FROM {marts}.fact_questions q
    LEFT JOIN threads USING (question_id)
    LEFT JOIN {marts}.dim_users asker ON asker.user_id = q.owner_user_id
"""

# SQL statements with their own timestamp predicates. Each selects a creation timestamp and a measure.
TIME_FILTER_STATEMENTS = {
    "range": """
        SELECT creation_date, score FROM {marts}.fact_answers
        WHERE creation_date >= TIMESTAMP '2016-03-15 12:00:00Z' AND creation_date < TIMESTAMP '2016-07-01 00:00:00Z'
    """,
    "since": """
        SELECT creation_date, reputation FROM {trusted}.users WHERE creation_date >= TIMESTAMP '2022-06-01 00:00:00Z'
    """,
    "either": """
        SELECT creation_date, score FROM {trusted}.posts_questions
        WHERE creation_date < TIMESTAMP '2009-01-01 00:00:00Z'
            OR creation_date >= TIMESTAMP '2020-12-01 00:00:00Z' AND creation_date < TIMESTAMP '2021-01-01 00:00:00Z'
    """,
    "joined": """
        SELECT q.creation_date, a.score
        FROM {marts}.fact_questions q
        LEFT JOIN {trusted}.posts_answers a ON a.parent_id = q.question_id
            AND a.creation_date >= TIMESTAMP '2019-04-01 00:00:00Z'
            AND a.creation_date < TIMESTAMP '2020-07-01 00:00:00Z'
        WHERE q.creation_date >= TIMESTAMP '2019-01-01 00:00:00Z' AND q.creation_date < TIMESTAMP '2020-01-01 00:00:00Z'
    """,
    "mixed": """
        SELECT creation_date, score FROM {marts}.fact_answers
        WHERE creation_date >= TIMESTAMP '2015-01-01 00:00:00Z' AND creation_date < TIMESTAMP '2016-01-01 00:00:00Z'
            OR score < 0
    """,
}

# SQL statements that filter on date parts. Each reads a single fact table.
CALENDAR_STATEMENTS = {
    "year": "SELECT creation_date, score FROM fact_answers WHERE EXTRACT(YEAR FROM creation_date) = 2015",
    "decembers": "SELECT creation_date, score FROM fact_questions WHERE month(creation_date) = 12",
    "quarter": "SELECT creation_date, score FROM fact_answers WHERE date_trunc('QUARTER', creation_date) = '2019-04'",
    "leap_days": "SELECT creation_date, score FROM fact_answers WHERE date_format(creation_date, 'MM-dd') = '02-29'",
}


class PlannedStop(Exception):
    """Raised to deliberately interrupt a refresh when testing restart recovery."""


def full_refresh(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the full monthly refresh and return the control totals of its thirteen tables."""
    warehouse = Warehouse.scratch(spark)
    refresh.full_refresh(read_sources(spark, source_dir), warehouse, YEARS, run_date)
    return warehouse_totals(warehouse)


def full_refresh_restart(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Interrupt a refresh during landing and again during the mart build, then resume it to completion.

    Returns the control totals of the marts, which must equal those of an uninterrupted run.
    """
    warehouse = Warehouse.scratch(spark)
    sources = read_sources(spark, source_dir)
    run = partial(
        refresh.full_refresh, sources, warehouse, YEARS, run_date, years_per_step=8
    )
    for step_suffix in (f"_{YEARS[-1]}", f"build_{FACT_ANSWERS.name}"):
        with suppress(PlannedStop):
            run(before_step=_make_stop_hook(step_suffix))
    run()
    return mart_totals(warehouse)


def _make_stop_hook(step_suffix: str) -> Callable[[str], None]:
    def stop_on_match(step: str) -> None:
        if step.endswith(step_suffix):
            raise PlannedStop(step)

    return stop_on_match


def backfill_new_years(
    spark: SparkSession, source_dir: str, years: range = range(2007, 2025)
) -> DataFrame:
    """Refresh a warehouse, backfill additional years, and return each fact table's monthly totals before and after."""
    warehouse = Warehouse.scratch(spark)
    sources = read_sources(spark, source_dir)
    refresh.full_refresh(sources, warehouse, YEARS, RUN_DATE)

    def aggregate_facts_by_month(*measures: Column) -> DataFrame:
        month = month_bucket("creation_date").alias("creation_month")
        facts = (FACT_QUESTIONS, FACT_ANSWERS)
        return union_by_name(
            labelled(
                warehouse.read(fact).groupBy(month).agg(*measures), table_name=fact.name
            )
            for fact in facts
        )

    before_df = materialize(aggregate_facts_by_month(row_count().alias("rows_before")))
    backfill.backfill_years(sources, warehouse, years)
    after_df = aggregate_facts_by_month(
        row_count().alias("rows_after"), total("score").alias("score_sum")
    )
    return before_df.join(after_df, ["table_name", "creation_month"], "full").fillna(0)


def erase_deleted_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh a warehouse that includes archived user snapshots, then erase the accounts deleted since.

    Returns the erased row count and the remaining row and user reference counts for each landed source and post table.
    """
    warehouse = Warehouse.scratch(spark)
    warehouse.landing.export_archive(USERS, read_archive(spark, source_dir, USERS))
    refresh.full_refresh(read_sources(spark, source_dir), warehouse, YEARS, RUN_DATE)
    post_tables = {(table.layer, table.name): table for table in erasure.POST_TABLES}

    def summarize_erasure(layer: str, name: str, erased_count: int) -> DataFrame:
        df = (
            warehouse.landing.browse(name)
            if layer == erasure.LANDING
            else warehouse.read(post_tables[layer, name])
        )
        owned_count, edited_count = (
            count(column) if column in df.columns else lit(None).cast("long")
            for column in USER_LINK_COLUMNS
        )
        counts_df = df.agg(
            row_count().alias("row_count"),
            owned_count.alias("owned_rows"),
            edited_count.alias("edited_rows"),
        )
        return labelled(
            counts_df.select(lit(erased_count).cast("long").alias("erased_rows"), "*"),
            layer=layer,
            table_name=name,
        )

    return union_by_name(
        summarize_erasure(layer, name, erased_count)
        for (layer, name), erased_count in erasure.erase_deleted_users(
            warehouse
        ).items()
        if layer == erasure.LANDING or (layer, name) in post_tables
    )


def erasure_survives_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erase deleted accounts from the raw layer, then refresh from sources whose posts still reference them.

    Returns every row of both fact tables with its user foreign keys, none of which references an erased account.
    """
    warehouse = Warehouse.scratch(spark)
    sources = read_sources(spark, source_dir)
    warehouse.landing.export_archive(USERS, read_archive(spark, source_dir, USERS))
    refresh.ingest_raw(sources, warehouse, YEARS, RUN_DATE)
    erasure.erase_deleted_users(warehouse)
    refresh.full_refresh(sources, warehouse, YEARS, RUN_DATE)
    return union_by_name(
        labelled(
            warehouse.read(fact).select(col(key).alias("post_id"), *USER_LINK_COLUMNS),
            table_name=fact.name,
        )
        for fact, key in ((FACT_QUESTIONS, "question_id"), (FACT_ANSWERS, "answer_id"))
    )


def sql_time_range_report(
    spark: SparkSession,
    source_dir: str,
    start: datetime = datetime(2018, 11, 15, 6),
    end: datetime = datetime(2020, 1, 1),
) -> DataFrame:
    """Build the fact tables and user dimension, then run ``THREADS_REPORT_SQL`` on the posts in a time range."""
    warehouse = _build_scratch_warehouse(
        spark, source_dir, FACT_QUESTIONS, FACT_ANSWERS, DIM_USERS
    )
    return statements.run_sql(
        warehouse, _format_database_names(warehouse, THREADS_REPORT_SQL), (start, end)
    )


def plain_sql_month_pruning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the five month-partitioned tables, run ``TIME_FILTER_STATEMENTS``, and aggregate each result by month."""
    warehouse = _build_monthly_warehouse(spark, source_dir)
    return union_by_name(
        labelled(
            _aggregate_by_month(
                statements.run_sql(
                    warehouse, _format_database_names(warehouse, statement)
                )
            ),
            statement_name=name,
        )
        for name, statement in TIME_FILTER_STATEMENTS.items()
    )


def calendar_sql_pruning(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build both fact tables, run ``CALENDAR_STATEMENTS`` in UTC, and aggregate each result by month.

    ``months_opened`` is the number of partitions scanned by the whole statement.
    """
    warehouse = _build_scratch_warehouse(
        spark, source_dir, FACT_QUESTIONS, FACT_ANSWERS
    )
    totals_dfs, cost_dfs = [], []
    for name, statement in CALENDAR_STATEMENTS.items():
        result_df = statements.run_sql(warehouse, statement, time_zone="UTC")
        totals_dfs.append(labelled(_aggregate_by_month(result_df), statement_name=name))
        cost_dfs.append(
            labelled(
                statements.scan_costs(warehouse, statement, time_zone="UTC"),
                statement_name=name,
            )
        )
    partition_counts_df = union_by_name(cost_dfs).select(
        "statement_name", col("folders").alias("months_opened")
    )
    return union_by_name(totals_dfs).join(partition_counts_df, "statement_name")


def _aggregate_by_month(df: DataFrame) -> DataFrame:
    grouped = df.toDF("created", "measure").groupBy(
        month_bucket("created").alias("creation_month")
    )
    return grouped.agg(
        row_count().alias("row_count"), total("measure").alias("measure_sum")
    )


def sql_months_opened(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dry-run ``TIME_FILTER_STATEMENTS`` and return the number of month partitions each would scan per table."""
    warehouse = _build_monthly_warehouse(spark, source_dir)
    costs_df = union_by_name(
        labelled(
            statements.scan_costs(
                warehouse, _format_database_names(warehouse, statement)
            ),
            statement_name=name,
        )
        for name, statement in TIME_FILTER_STATEMENTS.items()
    )
    return costs_df.select(
        "statement_name", "layer", "table_name", col("folders").alias("months_opened")
    )


def _build_monthly_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    staging_tables = (STAGED[name] for name in (QUESTIONS, ANSWERS, USERS))
    return _build_scratch_warehouse(
        spark, source_dir, *staging_tables, FACT_QUESTIONS, FACT_ANSWERS
    )


def _format_database_names(warehouse: Warehouse, statement: str) -> str:
    return statement.format(
        trusted=warehouse.database("trusted"), marts=warehouse.database("marts")
    )


def ingest_raw(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Land the sources, load the raw layer, and return each raw column's position, type and populated row count."""
    warehouse = Warehouse.scratch(spark)
    refresh.ingest_raw(read_sources(spark, source_dir), warehouse, YEARS, run_date)
    return union_by_name(
        labelled(profile_completeness(warehouse.read(table)), table_name=name)
        for name, table in RAW.items()
    )


def load_raw_posts(
    spark: SparkSession, source_dir: str, years: range = YEARS
) -> DataFrame:
    """Load the given years twice, to exercise idempotency, from a landing area containing all years of posts."""
    warehouse = Warehouse.scratch(spark)

    def land_and_load(name: str) -> DataFrame:
        source_df = read_source(spark, source_dir, name)
        year_rows = (
            source_df.select(extract_year("creation_date"))
            .dropna()
            .distinct()
            .collect()
        )
        warehouse.landing.export_by_year(
            name, source_df, {*years, *(year for (year,) in year_rows)}
        )
        refresh.load_raw_posts(warehouse, name, years)
        refresh.load_raw_posts(warehouse, name, years)
        columns = (
            "id",
            "owner_user_id",
            "creation_date",
            "last_activity_date",
            "score",
        )
        return labelled(warehouse.read(RAW[name]).select(*columns), table_name=name)

    return union_by_name(
        run_concurrently(spark, [partial(land_and_load, name) for name in POST_SOURCES])
    )


def load_raw_snapshots(
    spark: SparkSession,
    source_dir: str,
    run_dates: tuple[date, ...] = (LAST_RUN_DATE, date(2024, 2, 1)),
) -> DataFrame:
    """Load the archived user and tag snapshots for each run date in turn; each load overwrites the previous one."""
    warehouse = Warehouse.scratch(spark)
    backfill_snapshots(warehouse.landing, source_dir, *run_dates)
    for run_date in run_dates:
        load = partial(refresh.load_raw_snapshot, warehouse, run_date=run_date)
        run_concurrently(spark, [partial(load, name) for name in SNAPSHOT_SOURCES])
    output_columns = {
        USERS: ("id", "display_name", "reputation"),
        TAGS: ("id", "tag_name", "count"),
    }
    return union_by_name(
        labelled(
            warehouse.read(RAW[name]).select(*columns).toDF("id", "label", "measure"),
            table_name=name,
        )
        for name, columns in output_columns.items()
    )


def build_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the four staging tables from persisted raw tables and return control totals by month."""
    warehouse = Warehouse.scratch(spark)
    warehouse.write_all(
        {RAW[name]: read_raw_layer_rows(spark, source_dir, name) for name in RAW}
    )
    refresh.build_staging(warehouse)

    def compute_monthly_totals(table: Table) -> DataFrame:
        month = month_bucket(table.time_column) if table.time_column else lit(None)
        month_label = coalesce(left(month.cast("string"), lit(7)), lit("none"))
        return control_totals(
            warehouse.read(table), table.name, month_label.alias("partition_month")
        )

    return union_by_name(compute_monthly_totals(table) for table in STAGED.values())


def build_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star schema from staging tables and return each table's row count, flagged count and measure sum."""
    warehouse = build_staged_warehouse(spark, source_dir)
    refresh.build_marts(warehouse)
    null_long = lit(None).cast("long")
    metrics_by_table = {
        FACT_QUESTIONS: (count_if("has_accepted_answer"), total("days_active")),
        FACT_ANSWERS: (count_if("is_community_owned"), total("score")),
        DIM_USERS: (null_long, total("reputation")),
        DIM_TAGS: (null_long, total("tag_count")),
        BRIDGE: (null_long, null_long),
    }
    return union_by_name(
        spark.table(warehouse.sql_name(table)).agg(
            lit(table.name).alias("table_name"),
            row_count().alias("row_count"),
            flagged_count.alias("flagged_count"),
            measure_sum.alias("measure_sum"),
        )
        for table, (flagged_count, measure_sum) in metrics_by_table.items()
    )


def build_staged_warehouse(
    spark: SparkSession, source_dir: str, names: Iterable[str] = SCHEMAS
) -> Warehouse:
    """Create a scratch warehouse with staging tables built directly from the sources."""
    return _build_scratch_warehouse(
        spark, source_dir, *(STAGED[name] for name in names)
    )


def stage_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and return the staging table with the latest version of each question."""
    return build_staged_warehouse(spark, source_dir, [QUESTIONS]).read(
        STAGED[QUESTIONS]
    )


def stage_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and return the staging table of all answer rows, clustered for joins to questions."""
    return build_staged_warehouse(spark, source_dir, [ANSWERS]).read(STAGED[ANSWERS])


def stage_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and return the staging table of all users, partitioned by sign-up month."""
    return build_staged_warehouse(spark, source_dir, [USERS]).read(STAGED[USERS])


def stage_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and return the staging table of all tags."""
    return build_staged_warehouse(spark, source_dir, [TAGS]).read(STAGED[TAGS])


def dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and return the user dimension."""
    return _build_scratch_warehouse(spark, source_dir, DIM_USERS).read(DIM_USERS)


def dim_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and return the tag dimension."""
    return _build_scratch_warehouse(spark, source_dir, DIM_TAGS).read(DIM_TAGS)


def fact_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and return the question fact table, including the accepted-answer flag and days active."""
    return _build_scratch_warehouse(spark, source_dir, FACT_QUESTIONS).read(
        FACT_QUESTIONS
    )


def fact_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and return the answer fact table, including the community-owned flag."""
    return _build_scratch_warehouse(spark, source_dir, FACT_ANSWERS).read(FACT_ANSWERS)


def bridge_question_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the bridge view linking the latest version of each question to the tag dimension."""
    return refresh.expose_bridge(
        _build_scratch_warehouse(spark, source_dir, STAGED[QUESTIONS], DIM_TAGS)
    )


def question_version_ranks(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Rank the raw question rows within each id, starting with the version that staging keeps."""
    return staging.rank_versions(StarSchema(spark, origin).raw(QUESTIONS))


def read_month_range(
    spark: SparkSession,
    source_dir: str,
    start: datetime = datetime(2015, 3, 15, 12),
    end: datetime = datetime(2016, 2, 10),
) -> DataFrame:
    """Build the question fact table and read a UTC time range, scanning only the matching month partitions."""
    questions_df = _build_scratch_warehouse(
        spark, source_dir, FACT_QUESTIONS
    ).read_range(FACT_QUESTIONS, start, end)
    return questions_df.select(
        "question_id", "owner_user_id", "title", "score", "creation_date"
    )


def lookup_clustered_answers(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Return the answers to the 100 most viewed questions from the table clustered by question."""
    warehouse = (
        origin
        if isinstance(origin, Warehouse)
        else build_staged_warehouse(spark, origin, [ANSWERS])
    )
    questions_df = StarSchema(spark, origin).questions("view_count")
    return lookups.most_viewed_threads(questions_df, warehouse.read(STAGED[ANSWERS]))


def user_snapshot_diff(
    spark: SparkSession, origin: DataOrigin, since: date | None = None
) -> DataFrame:
    """Return the users added, removed or changed since an earlier snapshot (by default, the previous run's)."""
    changes_df = _get_changes_since(spark, origin, USERS, since, "reputation")
    return changes_df.withColumnsRenamed(
        {"id": "user_id", "change": "reputation_change"}
    )


def tag_snapshot_diff(
    spark: SparkSession, origin: DataOrigin, since: date | None = None
) -> DataFrame:
    """Return the tags added, removed or changed since an earlier snapshot; renaming a tag breaks existing links."""
    changes_df = _get_changes_since(spark, origin, TAGS, since, "count")
    return changes_df.withColumnsRenamed({"id": "tag_id", "change": "count_change"})


def user_history_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the archived user snapshots in date order and return the history table."""
    return _build_archived_history(spark, source_dir, USERS)


def tag_history_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the archived tag snapshots in date order and return each tag's name history."""
    return _build_archived_history(spark, source_dir, TAGS)


def _build_archived_history(
    spark: SparkSession, source_dir: str, name: str
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    archive_df = read_archive(spark, source_dir, name)
    for snapshot_date in list_snapshot_dates(archive_df) or [RUN_DATE]:
        history.merge_snapshot(
            warehouse,
            name,
            get_archived_snapshot(archive_df, snapshot_date),
            snapshot_date,
        )
    return warehouse.read(history.HISTORY_DIMENSIONS[name].table)


def _get_changes_since(
    spark: SparkSession,
    origin: DataOrigin,
    name: str,
    since: date | None,
    measure_column: str,
) -> DataFrame:
    if isinstance(origin, Warehouse):
        previous_df = origin.landing.load_snapshot(
            name, since or _get_previous_run_date(origin, name)
        )
    else:
        previous_df = get_archived_snapshot(
            read_archive(spark, origin, name), since or LAST_RUN_DATE
        )
    columns = [column for column in SCHEMAS[name].names if column != "id"]
    return history.diff_snapshots(
        previous_df, StarSchema(spark, origin).raw(name), columns, measure_column
    )


def _get_previous_run_date(warehouse: Warehouse, name: str) -> date:
    latest_run_date = get_latest_run_date(warehouse) or date.min
    earlier_dates = sorted(
        day
        for day in set(warehouse.landing.snapshot_dates(name))
        - get_blocked_run_dates(warehouse)
        if day < latest_run_date
    )
    if not earlier_dates:
        raise ValueError(f"No snapshot of {name} was landed before the latest refresh.")
    return earlier_dates[-1]


def _build_scratch_warehouse(
    spark: SparkSession, source_dir: str, *tables: Table
) -> Warehouse:
    """Create a scratch warehouse with only the given staging, fact and dimension tables, each built from its source."""
    warehouse = Warehouse.scratch(spark)

    def build_table(table: Table) -> None:
        if table not in refresh.MART_MODELS:
            refresh.write_staged(
                warehouse,
                table.name,
                read_raw_layer_rows(spark, source_dir, table.name),
            )
            return
        name, model = refresh.MART_MODELS[table]
        raw_df = read_raw_layer_rows(spark, source_dir, name)
        if name == QUESTIONS:
            # The fact table has no body column, so exclude it from the deduplication.
            staged_df = staging.latest_questions(
                raw_df, [column for column in SCHEMAS[name].names if column != "body"]
            )
        else:
            staged_df = staging.STAGING_MODELS[name](raw_df)
        warehouse.write(table, model(staged_df), like=model(raw_df))

    run_concurrently(spark, [partial(build_table, table) for table in tables])
    return warehouse
