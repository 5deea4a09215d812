"""Tests for the shuffle volume and storage footprint of writes."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, lit, raise_error, udf

from askmill.functions.time import year_start
from askmill.plans import refresh, staging
from askmill.plans.tables import STAGED
from askmill.quality.clustering import audit_clustering
from askmill.session import PARQUET_CODEC_SETTING
from askmill.sources.layout import Table
from askmill.sources.schemas import QUESTIONS
from askmill.sources.warehouse import Warehouse
from tests.comparison import to_sorted_rows
from tests.rows import make_dataframe, question

NOTES_TABLE = Table("trusted", "notes", "creation_date", ("id",))
NUM_ROWS = 1000


def notes(spark):
    return spark.range(NUM_ROWS).withColumns(
        {"creation_date": year_start(2020), "body": col("id").cast("string")}
    )


def codecs_in(folder: str) -> set[str]:
    footers = [
        pq.read_metadata(file)
        for file in Path(folder.removeprefix("file:")).rglob("part-*.parquet")
    ]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_write_retry_reuses_shuffle_output(spark, warehouse, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    visible_row_counts = []
    warehouse = Warehouse(spark, warehouse.root, warehouse.name, write_attempts=2)
    warehouse.write(NOTES_TABLE, notes(spark).limit(3))

    def count_read(body):
        rows_read.add(1)
        return body

    def fail_once(table, state, clustered_df, original_write=warehouse._fill_folder):
        visible_row_counts.append(warehouse.read(table).count())
        original_write(
            table,
            state,
            (
                clustered_df
                if len(visible_row_counts) > 1
                else clustered_df.filter(assert_true(col("id") != 700).isNull())
            ),
        )

    monkeypatch.setattr(warehouse, "_fill_folder", fail_once)
    warehouse.write(
        NOTES_TABLE, notes(spark).withColumn("body", udf(count_read)("body"))
    )
    assert visible_row_counts == [3, 3] and rows_read.value == NUM_ROWS
    assert to_sorted_rows(warehouse.read(NOTES_TABLE)) == to_sorted_rows(notes(spark))
    assert audit_clustering(warehouse, NOTES_TABLE).first().overlapping_files == 0


def test_write_raises_and_preserves_table_when_retries_are_exhausted(spark, warehouse):
    warehouse = Warehouse(spark, warehouse.root, warehouse.name, write_attempts=2)
    unpartitioned_table = Table("raw", "notes")
    warehouse.write(unpartitioned_table, notes(spark))
    with pytest.raises(Exception, match="unwritable"):
        warehouse.write(
            unpartitioned_table,
            notes(spark).withColumn("body", raise_error("unwritable").cast("string")),
        )
    assert to_sorted_rows(warehouse.read(unpartitioned_table)) == to_sorted_rows(
        notes(spark)
    )


def test_landing_files_and_tables_use_zstd_compression(spark, warehouse):
    warehouse.landing.export_by_year("sliced", notes(spark), [2020])
    warehouse.landing.export_snapshot("dated", notes(spark), date(2024, 4, 1))
    warehouse.write(NOTES_TABLE, notes(spark))
    output_dirs = [
        *map(warehouse.landing.table_folder, ("sliced", "dated")),
        warehouse.location(NOTES_TABLE),
    ]
    assert list(map(codecs_in, output_dirs)) == [{"ZSTD"}] * 3


def test_write_respects_user_configured_codec(spark, warehouse):
    spark.conf.set(PARQUET_CODEC_SETTING, "gzip")
    try:
        warehouse.write(NOTES_TABLE, notes(spark))
    finally:
        spark.conf.unset(PARQUET_CODEC_SETTING)
    assert codecs_in(warehouse.location(NOTES_TABLE)) == {"GZIP"}


def test_overwritten_partitions_use_zstd_compression(spark, warehouse):
    warehouse.write(NOTES_TABLE, notes(spark))
    warehouse.replace_periods(
        NOTES_TABLE,
        [date(2020, 1, 1)],
        warehouse.read(NOTES_TABLE).withColumn("body", lit("")),
    )
    warehouse.empty_spare_copies(NOTES_TABLE)
    assert codecs_in(warehouse.location(NOTES_TABLE)) == {"ZSTD"}


def generate_question_versions() -> list[dict]:
    """Generate synthetic questions, half with a second row: a duplicate, a tie, or a different owner or month."""
    base_fields = {
        "created": "2020-01-01",
        "active": "2021-01-01",
        "owner_user_id": 7,
        "body": "m",
    }
    overrides = [
        {},
        {"body": "z"},
        {"owner_user_id": 9, "body": "a"},
        {"owner_user_id": None, "active": "2022-01-01"},
        {"owner_user_id": None, "active": None},
        {"created": "2015-06-01", "active": "2022-01-01"},
        {"created": "2022-06-01", "active": "2020-01-01"},
        {"created": None, "active": "2022-01-01"},
    ]
    rows = [
        question(question_id, **base_fields) for question_id in (None, *range(NUM_ROWS))
    ]
    rows += [
        question(question_id, **base_fields | overrides[question_id % len(overrides)])
        for question_id in range(NUM_ROWS // 2)
    ]
    return [*rows, question(None, **base_fields | overrides[3])]


def stage_and_get_plan(warehouse, raw_df, monkeypatch) -> str:
    """Stage the questions, verify the written rows and their clustering, and return the write's physical plan."""
    plans, original_write = [], warehouse._fill_folder

    def capture_plan_and_write(table, state, clustered_df):
        plans.append(
            raw_df.sparkSession._jvm.PythonSQLUtils.explainString(
                clustered_df._jdf.queryExecution(), "formatted"
            )
        )
        original_write(table, state, clustered_df)

    monkeypatch.setattr(warehouse, "_fill_folder", capture_plan_and_write)
    refresh.write_staged(warehouse, QUESTIONS, raw_df)
    assert to_sorted_rows(warehouse.read(STAGED[QUESTIONS])) == to_sorted_rows(
        staging.stage_questions(raw_df)
    )
    assert (
        not audit_clustering(warehouse, STAGED[QUESTIONS])
        .filter("overlapping_files > 0")
        .count()
    )
    return plans[0]


def count_body_shuffles(plan: str) -> int:
    return len(re.findall(r"\) Exchange\nInput .*body#", plan))


@pytest.mark.parametrize("ranges", [1, 8])
def test_staging_shuffles_question_bodies_once(
    spark, warehouse, settings, monkeypatch, ranges
):
    settings({"spark.sql.shuffle.partitions": ranges})
    plan = stage_and_get_plan(
        warehouse,
        make_dataframe(spark, QUESTIONS, generate_question_versions()),
        monkeypatch,
    )
    assert count_body_shuffles(plan) == 1


@pytest.mark.parametrize(
    "bounds, copies",
    [({"MAX_MOVED_QUESTIONS": 10}, 0), ({"HOT_KEY_ROWS": 10}, 20), ({}, 2 * NUM_ROWS)],
)
def test_staging_deduplicates_first_with_many_moved_or_duplicate_questions(
    spark, warehouse, monkeypatch, bounds, copies
):
    for name, value in bounds.items():
        monkeypatch.setattr(staging, name, value)
    plan = stage_and_get_plan(
        warehouse,
        make_dataframe(
            spark, QUESTIONS, generate_question_versions() + [question(1)] * copies
        ),
        monkeypatch,
    )
    assert "Broadcast" not in plan and re.search(
        r"Exchange .*\n.*WindowGroupLimit", plan
    )


def test_latest_by_requires_cluster_keys(spark, warehouse):
    with pytest.raises(ValueError, match="no cluster keys"):
        warehouse.write(Table("raw", "notes"), notes(spark), latest_by=["body"])
