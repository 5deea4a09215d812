"""Tests that no load path reintroduces a deleted account. All accounts are synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from askmill.cli import main
from askmill.plans import backfill, deleted_accounts, incremental, refresh
from askmill.plans.deleted_accounts import DELETED_USERS, scrub_posts, scrub_sources
from askmill.plans.staging import stage_answers
from askmill.plans.tables import STAGED
from askmill.sources.folder import read_sources
from askmill.sources.schemas import ANSWERS, QUESTIONS, USERS
from tests.comparison import to_sorted_rows
from tests.rows import answer, make_dataframe, question, sources, user, write_sources

APRIL = date(2024, 4, 1)
OWNER_FIELDS = {"owner_user_id": 777, "owner_display_name": "gone"}
EDITOR_FIELDS = {
    "owner_user_id": 1,
    "last_editor_user_id": 777,
    "last_editor_display_name": "gone",
}


@pytest.fixture
def erased(spark, warehouse):
    warehouse.write(DELETED_USERS, spark.range(777, 778))
    return warehouse


def find_files_with_deleted_account(warehouse) -> list[Path]:
    return [
        file
        for file in Path(warehouse.root.removeprefix("file:")).rglob("*.parquet")
        if DELETED_USERS.layer not in file.parts
        and any(
            {777, "gone"} & set(row.values())
            for row in pq.ParquetFile(file).read().to_pylist()
        )
    ]


def test_loads_never_write_deleted_account_to_any_file(spark, erased, tmp_path):
    questions = [
        question(1, "2020-01-05", **OWNER_FIELDS),
        question(2, "2021-01-05", **EDITOR_FIELDS),
        question(3, None, **OWNER_FIELDS),
    ]
    users = [user(1), user(777, display_name="gone")]
    source_dir = write_sources(
        tmp_path / "site", questions, [answer(10, 1, **EDITOR_FIELDS)] * 2, users
    )
    source_tables = read_sources(spark, source_dir)
    cli_options = f"--run-date {APRIL} --years 2020 --quarantine --name {erased.name}"
    updated_questions_df = make_dataframe(
        spark,
        QUESTIONS,
        [question(1, "2020-01-05", "2020-02-02", score=4, **OWNER_FIELDS)],
    )
    late_answers_df = stage_answers(
        make_dataframe(spark, ANSWERS, [answer(11, 1, **OWNER_FIELDS)])
    )

    for load in (
        lambda: refresh.ingest_raw(source_tables, erased, [2020], APRIL),
        lambda: main(
            [
                "ingest",
                "--sources",
                source_dir,
                "--storage",
                erased.root,
                *cli_options.split(),
            ]
        ),
        lambda: refresh.full_refresh(
            source_tables, erased, [2020], APRIL, quarantine=True
        ),
        lambda: backfill.backfill_years(source_tables, erased, [2021]),
        lambda: incremental.merge_questions(erased, updated_questions_df),
        lambda: incremental.append_batch(
            erased, STAGED[ANSWERS], late_answers_df, "late"
        ),
    ):
        load()
        assert not find_files_with_deleted_account(erased)

    staged_df = erased.read(STAGED[QUESTIONS]).select("id", "owner_user_id", "score")
    assert to_sorted_rows(staged_df) == [(1, None, 4), (2, 1, None)]
    assert to_sorted_rows(
        erased.read(STAGED[ANSWERS]).select("id", "owner_user_id")
    ) == [(10, 1), (10, 1), (11, None)]
    assert to_sorted_rows(erased.read(STAGED[USERS]).select("id")) == [(1,)]


@pytest.mark.parametrize(("limit", "is_shuffled"), [(1, False), (0, True)])
def test_deleted_ids_are_broadcast_only_within_size_limit(
    spark, erased, monkeypatch, limit, is_shuffled
):
    monkeypatch.setattr(deleted_accounts, "MAX_BROADCAST_IDS", limit)
    posts_df = make_dataframe(
        spark,
        ANSWERS,
        [answer(1, **OWNER_FIELDS), answer(2, **EDITOR_FIELDS), answer(3)],
    )
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        scrubbed_df = scrub_posts(erased, posts_df).select(
            "id", "owner_user_id", "last_editor_user_id"
        )
        assert (
            "hashpartitioning"
            in scrubbed_df._jdf.queryExecution().executedPlan().toString()
        ) == is_shuffled
        assert to_sorted_rows(scrubbed_df) == [
            (1, None, None),
            (2, 1, None),
            (3, None, None),
        ]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", original_threshold)


def test_scrub_posts_preserves_input_schema(spark, erased):
    posts_df = make_dataframe(spark, ANSWERS, [answer(1, **OWNER_FIELDS)]).select(
        "owner_user_id", lit(5).alias("votes.up"), "id"
    )
    scrubbed_df = scrub_posts(erased, posts_df)
    assert scrubbed_df.dtypes == posts_df.dtypes and [
        tuple(row) for row in scrubbed_df.collect()
    ] == [(None, 5, 1)]


def test_scrub_sources_is_noop_without_deleted_accounts(spark, warehouse):
    source_tables = sources(spark, [question(1, **OWNER_FIELDS)])
    assert scrub_sources(warehouse, source_tables) is source_tables
    warehouse.write(DELETED_USERS, spark.range(0))
    assert scrub_sources(warehouse, source_tables) is source_tables
