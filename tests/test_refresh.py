from datetime import date

import pytest
from pyspark.sql.functions import assert_true, col

from askmill.plans import marts, refresh
from askmill.plans.queries import PlannedStop, user_snapshot_diff
from askmill.plans.star import StarSchema
from askmill.plans.tables import BRIDGE, FACT_ANSWERS, FACT_QUESTIONS, RAW, STAGED
from askmill.sources.folder import read_sources
from askmill.sources.landing import Landing
from askmill.sources.schemas import ANSWERS, QUESTIONS, USERS
from askmill.sources.warehouse import IncompleteTableError, Warehouse
from tests.comparison import to_sorted_rows
from tests.rows import answer, question, sources, tag, user, write_sources

YEARS = range(2019, 2022)
MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)
TABLES = (*RAW.values(), *STAGED.values(), *refresh.MART_MODELS)


@pytest.fixture(scope="module")
def april_sources(spark):
    return sources(
        spark,
        questions=[
            question(1, "2019-05-05", "2019-06-01", tags="old"),
            question(1, "2020-05-05", "2020-06-01", tags="go|go"),
            question(1, "2025-01-01", "2025-01-02", tags="outside"),
            question(2, None),
        ],
        answers=[
            answer(10, 1, "2020-05-06"),
            answer(10, 1, "2020-05-06"),
            answer(11, 99, "2021-12-31"),
        ],
        users=[user(5, "2001-01-01"), user(6, None)],
        tags=[tag(1, "go"), tag(2, "old"), tag(3, "outside")],
    )


def read_all_tables(warehouse):
    tables = {table: to_sorted_rows(warehouse.read(table)) for table in TABLES}
    return tables | {
        BRIDGE: to_sorted_rows(warehouse.spark.table(warehouse.sql_name(BRIDGE)))
    }


@pytest.fixture(scope="module")
def refreshed(spark, april_sources):
    warehouse = Warehouse.scratch(spark)
    refresh.full_refresh(april_sources, warehouse, YEARS, APRIL)
    return warehouse


@pytest.fixture(scope="module")
def uninterrupted(refreshed):
    return read_all_tables(refreshed)


def make_failing_check(failing_step):
    def check(step):
        if step == failing_step:
            raise PlannedStop(step)

    return check


def test_year_filter_is_applied_before_deduplication(uninterrupted):
    assert len(uninterrupted[RAW[QUESTIONS]]) == 2
    assert len(uninterrupted[FACT_QUESTIONS]) == 1
    assert uninterrupted[BRIDGE] == [(1, 1, "go")] * 2
    assert len(uninterrupted[FACT_ANSWERS]) == 3
    assert len(uninterrupted[STAGED[USERS]]) == 2


def test_star_schema_reads_year_range_from_warehouse(spark, refreshed):
    assert StarSchema(spark, refreshed).years == YEARS


def test_later_refresh_overwrites_tables_and_retains_snapshots(
    spark, warehouse, april_sources, uninterrupted
):
    march_sources = sources(
        spark,
        [question(7, "2021-01-01")],
        [answer(70, 7, "2019-01-01")],
        [user(7)],
        [tag(7, "gone")],
    )
    refresh.full_refresh(march_sources, warehouse, YEARS, MARCH)
    refresh.full_refresh(april_sources, warehouse, YEARS, APRIL)
    assert read_all_tables(warehouse) == uninterrupted
    assert warehouse.landing.snapshot_dates(USERS) == [MARCH, APRIL]
    changes_df = user_snapshot_diff(spark, warehouse).select("user_id", "change_type")
    assert to_sorted_rows(changes_df) == [(5, "added"), (6, "added"), (7, "removed")]


def test_snapshot_diff_raises_without_previous_snapshot(spark, refreshed):
    with pytest.raises(ValueError, match="No snapshot"):
        user_snapshot_diff(spark, refreshed)


def test_full_refresh_is_idempotent(refreshed, april_sources, uninterrupted):
    assert len(refresh.full_refresh(april_sources, refreshed, YEARS, APRIL)) == 17
    assert read_all_tables(refreshed) == uninterrupted


def test_restart_reruns_only_incomplete_steps(
    spark, warehouse, april_sources, uninterrupted, monkeypatch
):
    def inject_failure(df, column):
        return df.filter(assert_true(col(column) != 11, "executor lost").isNull())

    def failing_export(landing, name, df, years):
        original_export(landing, name, inject_failure(df.repartition(2), "id"), years)

    original_export = Landing.export_by_year
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="executor lost"
    ):
        patch.setattr(Landing, "export_by_year", failing_export)
        refresh.full_refresh(april_sources, warehouse, YEARS, APRIL)
    assert not any(warehouse.exists(table) for table in TABLES)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="executor lost"
    ):
        model = ANSWERS, lambda staged_df: inject_failure(
            marts.fact_answers(staged_df), "answer_id"
        )
        patch.setitem(refresh.MART_MODELS, FACT_ANSWERS, model)
        refresh.full_refresh(april_sources, warehouse, YEARS, APRIL)
    with pytest.raises(IncompleteTableError):
        warehouse.read(FACT_ANSWERS)

    # A different warehouse name simulates a new session with none of the tables registered in its catalog.
    reopened = Warehouse(spark, warehouse.root, f"{warehouse.name}_again")
    executed_steps = refresh.full_refresh(april_sources, reopened, YEARS, APRIL)
    assert executed_steps == ["build_fact_answers", "expose_bridge_question_tags"]
    assert read_all_tables(reopened) == uninterrupted


def test_landing_resumes_with_missing_years(warehouse, april_sources):
    def run_until_stopped(run_date, before_step):
        with pytest.raises(PlannedStop):
            refresh.full_refresh(
                april_sources, warehouse, YEARS, run_date, 2, before_step
            )

    def run_landing_steps(run_date):
        started_steps = []

        def record_step(step):
            if not step.startswith("land_"):
                raise PlannedStop(step)
            started_steps.append(step)

        run_until_stopped(run_date, record_step)
        return started_steps

    run_until_stopped(APRIL, make_failing_check("land_posts_answers_2021_2021"))
    assert run_landing_steps(APRIL) == ["land_posts_answers_2021_2021"]
    assert len(run_landing_steps(MARCH)) == 6
    assert len(run_landing_steps(APRIL)) == 6


@pytest.mark.parametrize("change", ["nothing", "files", "quarantine"])
def test_refresh_resumes_only_when_inputs_are_unchanged(
    spark, warehouse, tmp_path, change
):
    # The second question is invalid: its last activity date precedes its creation date.
    source_dir = write_sources(
        tmp_path / "exports",
        [question(1), question(2, active="2001-01-01")],
        [answer(10, 1)],
    )
    with pytest.raises(PlannedStop):
        refresh.full_refresh(
            read_sources(spark, source_dir),
            warehouse,
            YEARS,
            APRIL,
            None,
            make_failing_check("land_users"),
        )
    if change == "files":
        write_sources(tmp_path / "exports", [question(3)], [answer(30, 3)])
    executed_steps = refresh.full_refresh(
        read_sources(spark, source_dir),
        warehouse,
        YEARS,
        APRIL,
        quarantine=change == "quarantine",
    )
    assert ("land_posts_questions_2019_2021" in executed_steps) == (change != "nothing")
    expected = {"nothing": [(1,), (2,)], "files": [(3,)], "quarantine": [(1,)]}[change]
    assert (
        to_sorted_rows(warehouse.read(FACT_QUESTIONS).select("question_id")) == expected
    )


def test_downstream_stage_failure_does_not_rerun_refresh(refreshed, april_sources):
    with pytest.raises(ZeroDivisionError):
        refresh.full_refresh(
            april_sources,
            refreshed,
            YEARS,
            APRIL,
            later_stages=[{"publish": lambda: 1 / 0}],
        )
    assert refresh.full_refresh(
        april_sources, refreshed, YEARS, APRIL, later_stages=[{"publish": list}]
    ) == ["publish"]
