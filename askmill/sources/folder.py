"""Readers for a source directory, which has one Parquet file or directory per table, named ``<table>.parquet``."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from askmill.functions.time import in_years
from askmill.session import configure, with_tuned_shuffle_partitions
from askmill.sources.schemas import POST_SOURCES, SCHEMAS, SNAPSHOT_ARCHIVES, YEARS
from askmill.sources.widening import can_widen

# Source DataFrames keyed by table name. Jobs accept this mapping, so a source can also be a catalog table.
Sources = Mapping[str, DataFrame]


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a full source table, inferring the schema from its files."""
    return with_tuned_shuffle_partitions(
        configure(spark).read.parquet(f"{source_dir}/{name}.parquet")
    )


def read_sources(
    spark: SparkSession, source_dir: str, names: Iterable[str] = SCHEMAS
) -> Sources:
    """Read the named source tables; defaults to questions, answers, users and tags."""
    return {name: read_source(spark, source_dir, name) for name in names}


def read_with_declared_types(
    spark: SparkSession, source_dir: str, name: str
) -> DataFrame:
    """Read one of the four sources, widening any column stored in a narrower type to its declared type."""
    df = read_source(spark, source_dir, name)
    declared_fields = {field.name: field for field in SCHEMAS[name]}
    pairs = [(field, declared_fields.get(field.name, field)) for field in df.schema]
    schema = StructType(
        [
            target if can_widen(field.dataType, target.dataType) else field
            for field, target in pairs
        ]
    )
    return (
        df
        if schema == df.schema
        else spark.read.schema(schema).parquet(f"{source_dir}/{name}.parquet")
    )


def read_raw_layer_rows(
    spark: SparkSession, source_dir: str, name: str, years: Iterable[int] = YEARS
) -> DataFrame:
    """Read the source rows that a refresh would load into the raw layer."""
    df = read_source(spark, source_dir, name)
    return df.filter(in_years("creation_date", years)) if name in POST_SOURCES else df


def read_archive(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read all historical snapshots of users or tags, identified by ``snapshot_date``."""
    return read_source(spark, source_dir, SNAPSHOT_ARCHIVES[name])


def list_snapshot_dates(archive_df: DataFrame) -> list[date]:
    """List an archive's snapshot dates in ascending order. There is at most one per run."""
    return sorted(
        row.snapshot_date
        for row in archive_df.select("snapshot_date").distinct().collect()
    )


def get_archived_snapshot(archive_df: DataFrame, snapshot_date: date) -> DataFrame:
    """Return the table's snapshot for the given date."""
    return archive_df.filter(col("snapshot_date") == snapshot_date).drop(
        "snapshot_date"
    )
