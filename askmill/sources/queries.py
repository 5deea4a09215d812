"""Landing and storage jobs. Each writes to a scratch warehouse and returns the data it reads back."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, length, lit

from askmill.functions.measures import null_to_zero, row_count, total
from askmill.operators.frames import labelled, union_by_name
from askmill.parallel import run_concurrently
from askmill.plans.tables import RAW, STAGED
from askmill.plans.totals import MEASURE_COLUMNS
from askmill.sources.folder import read_archive, read_source, read_sources
from askmill.sources.landing import SNAPSHOT_DATE, YEAR, Landing
from askmill.sources.layout import Table
from askmill.sources.schemas import (
    ANSWERS,
    POST_SOURCES,
    QUESTIONS,
    SNAPSHOT_SOURCES,
    USERS,
    YEARS,
)
from askmill.sources.warehouse import Warehouse, round_trip_table

# Default run date for the one-off jobs.
RUN_DATE = date(2024, 4, 1)

_POST_KEYS = ("id", "owner_user_id", "creation_date", "score")


def export_posts_by_year(
    spark: SparkSession, source_dir: str, years: range = YEARS
) -> DataFrame:
    """Export questions and answers by year twice, then summarize every partition, including empty ones."""
    landing = Warehouse.scratch(spark).landing
    posts = read_sources(spark, source_dir, POST_SOURCES)
    exports = [
        partial(landing.export_by_year, name, df, years) for name, df in posts.items()
    ]
    run_concurrently(spark, exports)
    run_concurrently(spark, exports)
    return union_by_name(
        labelled(describe_slices(landing, name, years), table_name=name)
        for name in posts
    )


def describe_slices(landing: Landing, table: str, years: range) -> DataFrame:
    """Return the row count, distinct ID count, time range and total body length of each year partition."""
    by_year = landing.browse(table).groupBy(col(YEAR).cast("long").alias("slice_year"))
    stats_df = by_year.agg(
        row_count().alias("row_count"),
        count_distinct("id").alias("distinct_ids"),
        F.min("creation_date").alias("first_created"),
        F.max("creation_date").alias("last_created"),
        F.sum(length("body")).alias("body_chars"),
    )
    years_df = landing.spark.range(years.start, years.stop, numPartitions=1).toDF(
        "slice_year"
    )
    zero_filled_counts = {
        name: null_to_zero(name) for name in ("row_count", "distinct_ids", "body_chars")
    }
    return years_df.join(stats_df, "slice_year", "left").withColumns(zero_filled_counts)


def export_dated_snapshots(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill historical user and tag snapshots, then export the run date's snapshots twice.

    Returns the row count and measure sum per table and snapshot date.
    """
    landing = Warehouse.scratch(spark).landing
    backfill_snapshots(landing, source_dir)
    tables = read_sources(spark, source_dir, SNAPSHOT_SOURCES)
    exports = [
        partial(landing.export_snapshot, *item, run_date) for item in tables.items()
    ]
    run_concurrently(spark, exports)
    run_concurrently(spark, exports)
    return union_by_name(
        landing.browse(name)
        .groupBy(lit(name).alias("table_name"), SNAPSHOT_DATE)
        .agg(
            row_count().alias("row_count"),
            total(MEASURE_COLUMNS[name]).alias("measure_sum"),
        )
        for name in tables
    )


def backfill_snapshots(landing: Landing, source_dir: str, *extra_dates: date) -> None:
    """Export the archived user and tag snapshots to the landing zone, partitioned by snapshot date.

    Partitions for ``extra_dates`` are written even if the archive has no rows for them.
    """
    archives = {
        name: read_archive(landing.spark, source_dir, name) for name in SNAPSHOT_SOURCES
    }
    run_concurrently(
        landing.spark,
        [
            partial(landing.export_archive, *item, extra_dates)
            for item in archives.items()
        ],
    )


def read_landed_answer_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export answers by year and read them back with each row's partition year."""
    landing = _land_source(spark, source_dir, ANSWERS)
    return landing.browse(ANSWERS).select(
        *_POST_KEYS, col(YEAR).cast("long").alias("slice_year")
    )


def read_landed_questions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export questions by year and read back all columns of the ``YEARS`` partitions."""
    return _land_source(spark, source_dir, QUESTIONS).load_years(QUESTIONS, YEARS)


def read_merged_answer_slices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export answers by year and read all partitions back in a single scan, keeping duplicates."""
    return (
        _land_source(spark, source_dir, ANSWERS)
        .load_years(ANSWERS, YEARS)
        .select(*_POST_KEYS)
    )


def read_landed_user_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export users for the run date and read them back with the ``snapshot_date`` partition column."""
    landing = Warehouse.scratch(spark).landing
    landing.export_snapshot(USERS, read_source(spark, source_dir, USERS), RUN_DATE)
    return landing.browse(USERS)


def read_current_user_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the run date's user snapshot from a landing zone that also holds other dates."""
    landing = Warehouse.scratch(spark).landing
    landing.export_archive(USERS, read_archive(spark, source_dir, USERS))
    landing.export_snapshot(USERS, read_source(spark, source_dir, USERS), RUN_DATE)
    return landing.load_snapshot(USERS, RUN_DATE)


def read_landed_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export answers and read them back with the schema inferred from the files."""
    return _land_source(spark, source_dir, ANSWERS).load_years(ANSWERS, YEARS)


def reload_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the user archive into the raw table, then overwrite both data and schema with the current users."""
    warehouse = Warehouse.scratch(spark)
    warehouse.write(RAW[USERS], read_archive(spark, source_dir, USERS))
    warehouse.write(RAW[USERS], read_source(spark, source_dir, USERS))
    return warehouse.read(RAW[USERS])


def read_questions_from_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the questions and read them back through the catalog by qualified table name."""
    warehouse = Warehouse.scratch(spark)
    warehouse.write(RAW[QUESTIONS], read_source(spark, source_dir, QUESTIONS))
    return spark.table(warehouse.sql_name(RAW[QUESTIONS]))


def store_reputations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write user reputations as an unpartitioned table."""
    users = read_source(spark, source_dir, USERS)
    return round_trip_table(
        Table("marts", "reputations"), users.select("id", "display_name", "reputation")
    )


def create_edited_answers_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expose the edited answers as a non-materialized catalog view."""
    warehouse = Warehouse.scratch(spark)
    warehouse.write(RAW[ANSWERS], read_source(spark, source_dir, ANSWERS))
    return warehouse.create_view(
        Table("marts", "edited_answers"),
        "SELECT id, last_editor_user_id FROM {answers} WHERE last_edit_date IS NOT NULL",
        answers=RAW[ANSWERS],
    )


def store_answers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all answers partitioned by creation month, including rows with a null ``creation_date``."""
    answers = read_source(spark, source_dir, ANSWERS).select(*_POST_KEYS)
    return round_trip_table(
        Table("trusted", "answer_scores", time_column="creation_date"), answers
    )


def store_answers_by_question(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all answers clustered by key, so that answers to the same question are co-located."""
    answers = read_source(spark, source_dir, ANSWERS).select("parent_id", *_POST_KEYS)
    return round_trip_table(
        Table("trusted", "threads", cluster_by=STAGED[ANSWERS].cluster_by), answers
    )


def _land_source(spark: SparkSession, source_dir: str, name: str) -> Landing:
    landing = Warehouse.scratch(spark).landing
    landing.export_by_year(name, read_source(spark, source_dir, name), YEARS)
    return landing
