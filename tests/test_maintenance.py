"""Tests for backfilling years, reloading years, and erasing deleted users from the warehouse."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import timestamp_seconds

from askmill.analytics import dashboard
from askmill.analytics.marts import USER_ENGAGEMENT
from askmill.cli import main
from askmill.plans import backfill, erasure, incremental, refresh
from askmill.plans.tables import FACT_QUESTIONS, RAW, STAGED
from askmill.quality.completeness import IncompleteExportError
from askmill.sources.schemas import ANSWERS, QUESTIONS, USERS
from askmill.sources.warehouse import Warehouse
from tests.comparison import to_sorted_rows
from tests.rows import (
    answer,
    list_data_files,
    make_dataframe,
    list_files_by_month,
    question,
    sources,
    tag,
    user,
    write_sources,
)
from tests.stops import SimulatedCrash, crash_at
from tests.test_refresh import read_all_tables

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)


def test_backfill_matches_full_refresh_after_crash(spark, warehouse, monkeypatch):
    question_versions = [
        question(1, "2020-01-05", "2020-01-06"),
        question(1, "2021-03-05", "2021-03-06", tags="go"),
    ]
    answers = [
        answer(10, 1, "2020-02-01"),
        *[answer(11, 1, "2021-03-06")] * 2,
        answer(12, 1, "2030-01-01"),
    ]
    source_dfs = sources(
        spark,
        [*question_versions, question(2, "2020-06-01")],
        answers,
        [user(1)],
        [tag(1, "go")],
    )
    refresh.full_refresh(source_dfs, warehouse, [2020], APRIL)
    june_files = list_files_by_month(warehouse, FACT_QUESTIONS)[
        "creation_month=2020-06-01"
    ]
    raw_files = [
        list_files_by_month(warehouse, RAW[name]) for name in (QUESTIONS, ANSWERS)
    ]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(incremental, "update_fact", lambda *args: 1 / 0)
        backfill.backfill_years(source_dfs, warehouse, range(2019, 2022))
    for crash_path in (
        "landing/posts_questions/_state",
        "raw/posts_answers/_state",
        "parameters.json",
    ):
        with crash_at(lambda path: crash_path in path), pytest.raises(SimulatedCrash):
            backfill.backfill_years(source_dfs, warehouse, range(2019, 2022))
    assert [
        backfill.backfill_years(source_dfs, warehouse, range(2019, 2022))
        for _ in range(2)
    ] == [[2019, 2021], []]

    rebuilt = Warehouse.scratch(spark)
    refresh.full_refresh(source_dfs, rebuilt, range(2019, 2022), APRIL)
    assert read_all_tables(warehouse) == read_all_tables(rebuilt)
    assert (
        list_files_by_month(warehouse, FACT_QUESTIONS)["creation_month=2020-06-01"]
        == june_files
    )
    for name, files in zip((QUESTIONS, ANSWERS), raw_files):
        assert (
            files and files.items() <= list_files_by_month(warehouse, RAW[name]).items()
        )


def test_reload_matches_full_refresh_and_restores_older_versions(spark, warehouse):
    unchanged = [
        question(1, "2019-01-05", "2019-01-06", tags="go"),
        question(2, "2021-02-05", "2021-02-06"),
        question(3, "2021-03-05", "2023-01-01"),
    ]
    removed = [question(1, "2020-03-05", "2020-03-06"), question(4, "2020-04-04")]
    corrected = [
        question(2, "2020-05-05", "2022-01-01"),
        question(3, "2020-06-06", "2020-06-07"),
    ]
    answers = [answer(10, 1, "2019-02-01"), answer(11, 1, "2020-07-01")]
    old_sources = sources(
        spark,
        unchanged + removed,
        [*answers, answer(12, 1, "2020-08-01")],
        [],
        [tag(1, "go")],
    )
    new_sources = sources(spark, unchanged + corrected, answers, [], [tag(1, "go")])
    refresh.full_refresh(old_sources, warehouse, range(2019, 2022), APRIL)
    raw_files = list_files_by_month(warehouse, RAW[QUESTIONS])
    fact_files = list_files_by_month(warehouse, FACT_QUESTIONS)

    with pytest.raises(ValueError, match="backfill"):
        backfill.reload_years(new_sources, warehouse, [2020, 2030])
    with pytest.raises(IncompleteExportError):
        backfill.reload_years(new_sources, warehouse, [2020], allowed_loss=10)
    assert list_files_by_month(warehouse, RAW[QUESTIONS]) == raw_files
    with crash_at(lambda path: "trusted/posts_questions/_state" in path), pytest.raises(
        SimulatedCrash
    ):
        backfill.reload_years(new_sources, warehouse, [2020])
    backfill.reload_years(new_sources, warehouse, [2020])

    rebuilt = Warehouse.scratch(spark)
    refresh.full_refresh(new_sources, rebuilt, range(2019, 2022), APRIL)
    assert read_all_tables(warehouse) == read_all_tables(rebuilt)
    rewritten = {
        year
        for year, files in list_files_by_month(warehouse, RAW[QUESTIONS]).items()
        if files != raw_files[year]
    }
    assert rewritten == {"creation_year=2020-01-01"}
    assert (
        list_files_by_month(warehouse, FACT_QUESTIONS)["creation_month=2021-03-01"]
        == fact_files["creation_month=2021-03-01"]
    )


def test_erased_user_is_removed_from_data_files_and_not_restored_by_refresh(
    spark, warehouse
):
    questions = [
        question(
            1,
            "2020-01-05",
            owner_user_id=7,
            owner_display_name="gone",
            last_editor_user_id=1,
        ),
        question(2, "2020-06-05", owner_user_id=99),
    ]
    answers = [
        answer(
            10,
            1,
            owner_user_id=1,
            last_editor_user_id=7,
            last_editor_display_name="gone",
        )
    ] * 2
    current_sources = sources(spark, questions, answers, [user(1)])
    refresh.full_refresh(
        sources(spark, questions, answers, [user(1), user(7, display_name="gone")]),
        warehouse,
        [2020],
        MARCH,
    )
    refresh.full_refresh(current_sources, warehouse, [2020], APRIL)
    june_files = list_files_by_month(warehouse, STAGED[QUESTIONS])[
        "creation_month=2020-06-01"
    ]

    counts = erasure.erase_deleted_users(warehouse)
    assert (
        counts["landing", "users"] == counts["marts", "fact_questions"] == 1
        and counts["raw", "posts_answers"] == 2
    )
    user_refs_df = warehouse.read(FACT_QUESTIONS).select(
        "question_id", "owner_user_id", "last_editor_user_id"
    )
    assert to_sorted_rows(user_refs_df) == [(1, None, 1), (2, 99, None)]
    assert (
        list_files_by_month(warehouse, STAGED[QUESTIONS])["creation_month=2020-06-01"]
        == june_files
    )
    for file in Path(warehouse.root.removeprefix("file:")).rglob("*.parquet"):
        values = {
            value
            for row in pq.ParquetFile(file).read().to_pylist()
            for value in row.values()
        }
        assert "erasure" in file.parts or not values & {7, "gone"}, file
    assert not any(erasure.erase_deleted_users(warehouse).values())

    refresh.full_refresh(current_sources, warehouse, [2020], APRIL)
    # The user is no longer in any snapshot, so only the erasure log can identify them in manually landed rows.
    warehouse.landing.export_by_year(ANSWERS, current_sources[ANSWERS], [2020])
    assert erasure.erase_deleted_users(warehouse) == dict.fromkeys(counts, 0) | {
        ("landing", ANSWERS): 2
    }


def test_erasure_removes_display_name_from_all_refresh_outputs_after_crash(
    spark, warehouse, tmp_path
):
    questions = [
        question(1, "2020-01-05", owner_user_id=7, score=5),
        question(2, "2021-01-05", owner_user_id=1),
    ]
    retained_user = user(1, display_name='stays, "whole" ')
    for run_date, users in (
        (MARCH, [retained_user, user(7, display_name="vanished")]),
        (APRIL, [retained_user]),
    ):
        source_dir = write_sources(tmp_path / str(run_date), questions, users=users)
        options = f"--run-date {run_date} --years 2020-2021 --allowed-loss 100 --history --name {warehouse.name}"
        assert (
            main(
                [
                    "refresh",
                    "--sources",
                    source_dir,
                    "--storage",
                    warehouse.root,
                    *options.split(),
                ]
            )
            == 0
        )
    raw_files = list_files_by_month(warehouse, RAW[QUESTIONS])[
        "creation_year=2021-01-01"
    ]
    landed_files = list_data_files(warehouse.landing.table_folder(QUESTIONS))[
        "year=2021"
    ]

    with crash_at(lambda path: "landing/users/_state" in path), pytest.raises(
        SimulatedCrash
    ):
        erasure.erase_deleted_users(warehouse)
    erasure.erase_deleted_users(warehouse)

    root = Path(warehouse.root.removeprefix("file:"))
    assert not [
        file
        for file in root.rglob("*.parquet")
        if "vanished" in str(pq.ParquetFile(file).read().to_pylist())
    ]
    assert not [file for file in root.rglob("*.csv") if "vanished" in file.read_text()]
    march_extract, april_extract = sorted(
        root.glob("extracts/*/top_contributors/*.csv")
    )
    assert (
        march_extract.read_text() == april_extract.read_text()
        and "stays" in march_extract.read_text()
    )
    assert to_sorted_rows(
        warehouse.landing.browse(USERS).select("id", "snapshot_date")
    ) == [(1, MARCH), (1, APRIL)]
    assert (
        list_files_by_month(warehouse, RAW[QUESTIONS])["creation_year=2021-01-01"]
        == raw_files
    )
    assert (
        list_data_files(warehouse.landing.table_folder(QUESTIONS))["year=2021"]
        == landed_files
    )


def test_published_extract_survives_failed_rewrite(spark, warehouse, monkeypatch):
    users_df = spark.createDataFrame([(1, 5), (7, 9)], "user_id long, total_score long")
    warehouse.write(
        USER_ENGAGEMENT,
        users_df.withColumn("first_post_at", timestamp_seconds("user_id")),
    )
    monkeypatch.setattr(
        dashboard,
        "EXTRACTS",
        {"top_contributors": dashboard.EXTRACTS["top_contributors"]},
    )
    dashboard.publish_extracts(warehouse, MARCH)

    def failing_write(df, folder, original_write=dashboard._write):
        return original_write(
            df.filter("raise_error('disk full') IS NULL") if "/top_" in folder else df,
            folder,
        )

    def delete_user() -> int:
        return dashboard.delete_from_extract(
            warehouse, "top_contributors", lambda df: df.filter("user_id != 7")
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(dashboard, "_write", failing_write)
        delete_user()
    delete_user()
    files = sorted(Path(warehouse.root.removeprefix("file:")).rglob("*.csv"))
    assert [file.read_text().splitlines()[1:] for file in files] == [
        [],
        ["1,5,1970-01-01T00:00:01.000000Z"],
    ]


def test_new_users_in_unloaded_snapshot_are_not_erased(spark, warehouse):
    refresh.ingest_raw(
        sources(spark, [question(1, owner_user_id=8)], users=[user(1)]),
        warehouse,
        [2020],
        MARCH,
    )
    warehouse.landing.export_snapshot(
        USERS, make_dataframe(spark, USERS, [user(8)]), APRIL
    )
    assert not any(erasure.erase_deleted_users(warehouse).values())
