"""Tests that a changes-only refresh matches a full refresh of the same sources."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from askmill.cli import main
from askmill.plans import incremental, refresh
from askmill.plans.changes import compare_years, refresh_changes
from askmill.plans.journal import require_finished_run
from askmill.plans.tables import FACT_ANSWERS, FACT_QUESTIONS, RAW, STAGED
from askmill.quality.completeness import IncompleteExportError
from askmill.sources.schemas import ANSWERS, QUESTIONS
from askmill.sources.warehouse import Warehouse
from tests.comparison import to_sorted_rows
from tests.rows import (
    answer,
    corrupt_files,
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
YEARS = [2018, 2019, 2020, 2021]

UNCHANGED_QUESTIONS = [
    question(9, "2018-09-09", tags="go"),
    question(1, "2019-01-05", "2019-01-06", tags="go"),
]
ANSWER_ROWS = [answer(10, 1, "2019-02-01"), answer(11, 1, "2020-07-01")]


@pytest.fixture
def march(spark):
    return sources(
        spark,
        [*UNCHANGED_QUESTIONS, question(1, "2020-03-05", "2020-03-06")],
        ANSWER_ROWS,
        [user(1)],
        [tag(1, "go")],
    )


@pytest.fixture
def april(spark):
    """Return sources with one question's latest row deleted, a new question and a duplicate answer."""
    return sources(
        spark,
        [*UNCHANGED_QUESTIONS, question(2, "2021-02-05")],
        [*ANSWER_ROWS, ANSWER_ROWS[1]],
        [user(2)],
        [tag(1, "go")],
    )


def assert_matches_full_rebuild(warehouse, source_dfs, years=YEARS):
    rebuilt = Warehouse.scratch(warehouse.spark)
    refresh.full_refresh(source_dfs, rebuilt, years, APRIL)
    assert read_all_tables(warehouse) == read_all_tables(rebuilt)
    for table_name in (QUESTIONS, ANSWERS):
        assert to_sorted_rows(
            warehouse.landing.load_years(table_name, years)
        ) == to_sorted_rows(rebuilt.landing.load_years(table_name, years))
    assert require_finished_run(warehouse) == (years, APRIL)


def test_compare_years_detects_changes_and_ignores_row_order(spark, warehouse):
    def make_answer(year, **columns):
        return answer(1, created=f"{year}-01-01", **columns)

    unchanged_rows = [make_answer(2010, score=1), make_answer(2010, score=2)]
    old_rows = [
        make_answer(2011, score=1),
        make_answer(2012, body=""),
        *[make_answer(2013, score=1)] * 2,
        make_answer(2014),
    ]
    new_rows = [
        make_answer(2011, comment_count=1),
        make_answer(2012),
        *[make_answer(2013, score=2)] * 2,
        make_answer(2015),
    ]
    warehouse.write(
        RAW[ANSWERS], make_dataframe(spark, ANSWERS, unchanged_rows + old_rows)
    )
    source_df = make_dataframe(
        spark,
        ANSWERS,
        [
            *new_rows,
            *reversed(unchanged_rows),
            make_answer(2030),
            answer(2, created=None),
        ],
    )
    diff = compare_years(warehouse, ANSWERS, source_df, range(2009, 2016))
    assert (diff.years, diff.is_whole) == ([2011, 2012, 2013, 2014, 2015], False)
    assert compare_years(
        warehouse, ANSWERS, source_df.withColumn("extra", lit(1)), [2010]
    ).is_whole


def test_unchanged_years_are_not_rewritten_or_rescanned_in_any_layer(
    warehouse, march, april
):
    assert refresh_changes(march, warehouse, YEARS, MARCH) == {
        QUESTIONS: YEARS,
        ANSWERS: YEARS,
    }
    tables = (
        RAW[QUESTIONS],
        STAGED[QUESTIONS],
        FACT_QUESTIONS,
        RAW[ANSWERS],
        STAGED[ANSWERS],
        FACT_ANSWERS,
    )
    oldest_partitions = [
        min(list_files_by_month(warehouse, table).items()) for table in tables
    ]
    landing_files = list_data_files(warehouse.landing.table_folder(QUESTIONS))[
        "year=2019"
    ]

    assert refresh_changes(april, warehouse, YEARS, APRIL) == {
        QUESTIONS: [2020, 2021],
        ANSWERS: [2020],
    }
    assert_matches_full_rebuild(warehouse, april)
    assert [
        min(list_files_by_month(warehouse, table).items()) for table in tables
    ] == oldest_partitions
    assert (
        list_data_files(warehouse.landing.table_folder(QUESTIONS))["year=2019"]
        == landing_files
    )

    rewrite_versions = [warehouse.state(table).rewritten_in for table in tables]
    corrupt_files(file for _, files in oldest_partitions for file in files)
    assert refresh_changes(april, warehouse, YEARS, APRIL) == {
        QUESTIONS: [],
        ANSWERS: [],
    }
    assert [warehouse.state(table).rewritten_in for table in tables] == rewrite_versions


def test_next_run_recovers_from_crash_in_any_layer(warehouse, march, april):
    refresh.full_refresh(march, warehouse, YEARS, MARCH)
    for table_path in (
        "landing/posts_answers",
        "raw/posts_questions",
        "trusted/posts_questions",
        "marts/fact_questions",
    ):
        with crash_at(lambda path: f"{table_path}/_state" in path), pytest.raises(
            SimulatedCrash
        ):
            refresh_changes(april, warehouse, YEARS, APRIL)
    refresh_changes(april, warehouse, YEARS, APRIL)
    assert_matches_full_rebuild(warehouse, april)


def test_incomplete_export_leaves_tables_unchanged_and_next_run_restores_landing(
    warehouse, march
):
    refresh.full_refresh(march, warehouse, YEARS, MARCH)
    state_before = warehouse.state(RAW[ANSWERS])
    with pytest.raises(IncompleteExportError):
        refresh_changes(
            march | {ANSWERS: march[ANSWERS].filter("id = 10")},
            warehouse,
            YEARS,
            APRIL,
            allowed_loss=10,
        )
    assert warehouse.state(RAW[ANSWERS]) == state_before
    assert refresh_changes(march, warehouse, YEARS, APRIL, allowed_loss=10) == {
        QUESTIONS: [],
        ANSWERS: [],
    }
    assert_matches_full_rebuild(warehouse, march)


def test_drops_batches_missing_from_sources_and_out_of_range_years(
    spark, warehouse, march
):
    refresh.full_refresh(march, warehouse, YEARS, MARCH)
    incremental.merge_questions(
        warehouse,
        make_dataframe(spark, QUESTIONS, [question(1, "2021-08-08", "2023-01-01")]),
    )
    incremental.append_batch(
        warehouse,
        STAGED[ANSWERS],
        make_dataframe(spark, ANSWERS, [answer(12, 1, "2019-11-11")]),
        "late",
    )
    years = [2019, 2020, 2021, 2022]
    assert refresh_changes(march, warehouse, years, APRIL) == {
        QUESTIONS: [2018],
        ANSWERS: [],
    }
    assert_matches_full_rebuild(warehouse, march, years)
    assert warehouse.state(STAGED[ANSWERS]).notes[incremental.BATCHES_KEY] == []


def test_changes_only_command_catches_up_after_standalone_ingest(
    warehouse, march, tmp_path
):
    refresh.full_refresh(march, warehouse, YEARS, MARCH)
    source_dir = write_sources(
        tmp_path / "site", UNCHANGED_QUESTIONS, ANSWER_ROWS, [user(1)], [tag(1, "go")]
    )
    options = f"--sources {source_dir} --run-date {APRIL} --years 2018-2021 --allowed-loss 100 --name {warehouse.name}"
    for command in (["ingest"], ["refresh", "--changes-only"]):
        assert main([*command, "--storage", warehouse.root, *options.split()]) == 0
    assert set(list_files_by_month(warehouse, FACT_QUESTIONS)) == {
        "creation_month=2018-09-01",
        "creation_month=2019-01-01",
    }
    assert warehouse.files.read_text(f"{warehouse.root}/extracts/latest") == str(APRIL)
