"""Tests that incomplete exports are blocked by the completeness check."""

from datetime import date

import pytest

from askmill.plans import refresh
from askmill.plans.journal import require_finished_run, get_blocked_run_dates
from askmill.plans.tables import FACT_ANSWERS, RAW
from askmill.quality.completeness import EXPORT_COUNTS, IncompleteExportError
from askmill.sources.schemas import ANSWERS
from tests.comparison import to_sorted_rows
from tests.rows import answer, question, sources, tag, user
from tests.test_refresh import read_all_tables

MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)
YEARS = [2020, 2021]


def site(spark, answers=10, users=2, later_answers=0):
    answer_rows = [answer(1, 1, "2020-12-31 23:59:59")] * answers + [
        answer(2, 1, "2021-01-01")
    ] * later_answers
    return sources(
        spark,
        [question(1, tags="go")],
        answer_rows,
        map(user, range(users)),
        [tag(1, "go")],
    )


def test_blocked_refresh_leaves_tables_unchanged_and_retry_reexports(spark, warehouse):
    refresh.full_refresh(site(spark), warehouse, YEARS, MARCH, allowed_loss=10)
    tables_before = read_all_tables(warehouse)
    truncated_sources = site(spark, answers=8, users=1, later_answers=50)
    for _ in range(2):
        started_steps = []
        with pytest.raises(
            IncompleteExportError,
            match=r"posts_answers \(2020\) has 8 rows of 10; users \(all\) has 1 rows of 2",
        ):
            refresh.full_refresh(
                truncated_sources,
                warehouse,
                YEARS,
                APRIL,
                before_step=started_steps.append,
                allowed_loss=10,
            )
        assert (
            sum(step.startswith("land_") for step in started_steps) == 4
            and started_steps[-1] == "check_exports"
        )
    assert read_all_tables(warehouse) == tables_before
    assert require_finished_run(warehouse) == (YEARS, MARCH) and get_blocked_run_dates(
        warehouse
    ) == {APRIL}
    assert to_sorted_rows(
        warehouse.read(EXPORT_COUNTS)
        .filter("attempt_number = 2")
        .drop("attempt_number", "run_date")
    ) == [
        ("posts_answers", "2020", 10, 8, False, False),
        ("posts_answers", "2021", 0, 50, True, False),
        ("posts_questions", "2020", 1, 1, True, False),
        ("posts_questions", "2021", 0, 0, True, False),
        ("tags", "all", 1, 1, True, False),
        ("users", "all", 2, 1, False, False),
    ]

    refresh.full_refresh(
        site(spark, answers=9), warehouse, YEARS, APRIL, allowed_loss=10
    )
    assert warehouse.read(FACT_ANSWERS).count() == 9 and not get_blocked_run_dates(
        warehouse
    )
    attempts_df = (
        warehouse.read(EXPORT_COUNTS)
        .groupBy("attempt_number", "run_date", "accepted")
        .count()
    )
    assert to_sorted_rows(attempts_df) == [
        (1, MARCH, True, 6),
        (2, APRIL, False, 6),
        (3, APRIL, False, 6),
        (4, APRIL, True, 6),
    ]


def test_allowed_loss_is_configurable(spark, warehouse):
    refresh.ingest_raw(site(spark), warehouse, YEARS, MARCH)
    with pytest.raises(IncompleteExportError):
        refresh.ingest_raw(
            site(spark, answers=9), warehouse, YEARS, APRIL, allowed_loss=0
        )
    assert require_finished_run(warehouse) == (YEARS, MARCH)
    refresh.ingest_raw(
        site(spark, answers=0), warehouse, YEARS, APRIL, allowed_loss=100
    )
    assert warehouse.read(RAW[ANSWERS]).count() == 0
