"""Data quality checks and audits. They run on a source folder; those that take ``origin`` also accept a warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, input_file_name, regexp_extract

from askmill.functions.measures import null_to_zero, row_count
from askmill.operators.frames import labelled, union_by_name
from askmill.plans.queries import build_staged_warehouse
from askmill.plans.star import DataOrigin, StarSchema
from askmill.plans.tables import FACT_QUESTIONS, STAGED
from askmill.quality import audits, clustering, freshness, keys, profile, schemas
from askmill.quality.quarantine import QUARANTINE, quarantine_posts
from askmill.sources.folder import read_sources
from askmill.sources.landing import SNAPSHOT_DATE, YEAR
from askmill.sources.queries import RUN_DATE
from askmill.sources.schemas import ANSWERS, POST_SOURCES, QUESTIONS, SCHEMAS
from askmill.sources.warehouse import Warehouse


def declared_schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report missing, extra and type-mismatched columns across all source files, for review before a load."""
    return schemas.check_schemas(read_sources(spark, source_dir), SCHEMAS)


def drifted_source_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the source files with schema drift, and their missing, extra or type-mismatched columns."""
    return schemas.find_drifted_files(read_sources(spark, source_dir), SCHEMAS)


def drifted_landed_folders(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """List each landed year or snapshot partition that has schema drift, with its row count.

    This shows when a source's schema changed, and therefore which years to re-export.
    """
    landed_tables = {name: warehouse.landing.browse(name) for name in SCHEMAS}
    partition = regexp_extract(
        "path", rf".*/((?:{YEAR}|{SNAPSHOT_DATE})=[^/]+)/", 1
    ).alias("folder")
    findings = (
        schemas.find_drifted_files(landed_tables, SCHEMAS)
        .select(partition, "*")
        .drop("path")
        .distinct()
    )
    paths = union_by_name(
        labelled(df.select(input_file_name().alias("path")), table_name=name)
        for name, df in landed_tables.items()
    )
    row_counts = (
        paths.groupBy("table_name", "path")
        .agg(row_count().alias("rows"))
        .groupBy("table_name", partition)
        .sum("rows")
    )
    report = findings.join(
        row_counts.toDF("table_name", "folder", "row_count"),
        ["table_name", "folder"],
        "left",
    )
    return report.withColumn("row_count", null_to_zero("row_count"))


def answer_clustering(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Count rows and files with overlapping key ranges per month of staged answers. No files should overlap."""
    warehouse = (
        origin
        if isinstance(origin, Warehouse)
        else build_staged_warehouse(spark, origin, [ANSWERS])
    )
    monthly_stats = clustering.audit_clustering(warehouse, STAGED[ANSWERS])
    passed = col("overlapping_files") == 0
    return monthly_stats.select(
        "creation_month", "row_count", "overlapping_files", passed.alias("passed")
    )


def source_freshness(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report the age of each source's latest activity as of the run date, to detect stalled exports."""
    return freshness.check_freshness(
        read_sources(spark, source_dir, freshness.ACTIVITY_COLUMNS), run_date
    )


def key_tests(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Count nulls and duplicates in the raw layer's five keys."""
    star = StarSchema(spark, origin)
    return keys.check_raw_keys({name: star.raw(name) for name in SCHEMAS})


def relationship_tests(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Count fact rows whose foreign keys reference a missing user, question or answer."""
    star = StarSchema(spark, origin)
    questions = star.questions(
        "owner_user_id", "last_editor_user_id", "accepted_answer_id"
    )
    return keys.check_relationships(questions, star.answers, star.users)


def answer_count_drift(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Return questions whose stated answer count differs from the number of answers in the warehouse."""
    star = StarSchema(spark, origin)
    return audits.answer_count_drift(star.questions("answer_count"), star.answers)


def tag_count_drift(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Compare each tag's stated count with its actual question count, including unused tags."""
    star = StarSchema(spark, origin)
    return audits.tag_count_drift(star.tagged_questions(), star.tags)


def unmatched_tag_tokens(spark: SparkSession, origin: DataOrigin) -> DataFrame:
    """Return the tag tokens that are silently dropped from the bridge table."""
    star = StarSchema(spark, origin)
    return audits.unmatched_tag_tokens(star.questions("tags"), star.tags)


def layer_reconciliation(
    spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count source post rows per year as not landed, superseded, or loaded into the fact tables.

    With a ``warehouse``, fact rows are counted in its tables; otherwise the counts are what a refresh would produce.
    """
    sources = read_sources(spark, source_dir, POST_SOURCES)
    star = StarSchema(spark, warehouse or source_dir)
    questions = (
        warehouse.read(FACT_QUESTIONS) if warehouse else star.questions("creation_date")
    )
    return union_by_name(
        labelled(
            audits.reconcile_layers(sources[name], fact, star.years), table_name=name
        )
        for name, fact in {QUESTIONS: questions, ANSWERS: star.answers}.items()
    )


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile null counts, distinct counts and ranges for every column of the four sources."""
    return union_by_name(
        labelled(profile.profile_columns(df), table_name=name)
        for name, df in read_sources(spark, source_dir).items()
    )


def quarantine_bad_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write valid and invalid posts to separate tables, and return the invalid rows with their failure reasons."""
    warehouse = Warehouse.scratch(spark)
    quarantine_posts(read_sources(spark, source_dir, POST_SOURCES), warehouse)
    columns = ("id", "creation_date", "last_activity_date", "reasons")
    return union_by_name(
        labelled(warehouse.read(table).select(*columns), table_name=name)
        for name, table in QUARANTINE.items()
    )
