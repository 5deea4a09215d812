from datetime import date

import pytest

from askmill.plans import history, incremental, marts, refresh, staging
from askmill.plans.tables import FACT_ANSWERS, FACT_QUESTIONS, STAGED, USER_HISTORY
from askmill.sources import warehouse as warehouse_module
from askmill.sources.schemas import ANSWERS, QUESTIONS, USERS
from tests.comparison import to_sorted_rows
from tests.rows import (
    answer,
    corrupt_files,
    make_dataframe,
    list_files_by_month,
    question,
    user,
)

BATCHES = {
    "first": [
        question(1, "2020-01-05", "2020-01-06", title="moves"),
        question(2, "2020-02-05", None, title="undated"),
        question(3, "2020-03-05", "2020-03-06", title="stays"),
    ],
    "second": [
        question(1, "2020-04-05", "2020-05-01", title="moved"),
        question(2, "2020-02-05", "2020-02-06", title="dated", score=1),
        question(4, "2020-02-07"),
        question(4, "2020-02-07"),
    ],
    "late": [
        question(1, "2019-12-01", "2019-12-02"),
        question(2, "2020-02-05", "2020-02-06", score=2),
    ],
    "empty": [],
}


def merge(spark, warehouse, *batch_names):
    for name in batch_names:
        incremental.merge_questions(
            warehouse, make_dataframe(spark, QUESTIONS, BATCHES[name])
        )


@pytest.mark.parametrize(
    "order", [("first", "second", "late"), ("empty", "late", "second", "first", "late")]
)
def test_merges_in_any_order_match_full_rebuild(spark, warehouse, order):
    merge(spark, warehouse, *order)
    all_questions_df = make_dataframe(
        spark, QUESTIONS, [row for batch in BATCHES.values() for row in batch]
    )
    assert to_sorted_rows(warehouse.read(STAGED[QUESTIONS])) == to_sorted_rows(
        staging.stage_questions(all_questions_df)
    )


def test_merge_rewrites_only_changed_partitions(spark, warehouse):
    merge(spark, warehouse, "first")
    files_before = list_files_by_month(warehouse, STAGED[QUESTIONS])
    merge(spark, warehouse, "second")
    files_after = list_files_by_month(warehouse, STAGED[QUESTIONS])
    assert [
        month for month in files_before if files_before[month] == files_after.get(month)
    ] == ["creation_month=2020-03-01"]
    merge(spark, warehouse, "second", "first")
    assert list_files_by_month(warehouse, STAGED[QUESTIONS]) == files_after


def test_merge_rejects_null_question_id(spark, warehouse):
    merge(spark, warehouse, "first")
    with pytest.raises(Exception, match="no id"):
        incremental.merge_questions(
            warehouse, make_dataframe(spark, QUESTIONS, [question(None)])
        )
    assert warehouse.read(STAGED[QUESTIONS]).count() == 3


def test_update_fact_rebuilds_only_changed_partitions(spark, warehouse):
    merge(spark, warehouse, "first")
    refresh.build_mart(warehouse, FACT_QUESTIONS)
    march_files = list_files_by_month(warehouse, FACT_QUESTIONS)[
        "creation_month=2020-03-01"
    ]
    merge(spark, warehouse, "second")
    assert incremental.update_fact(warehouse, FACT_QUESTIONS) == {
        date(2020, month, 1) for month in (1, 2, 4)
    }
    expected_df = marts.fact_questions(warehouse.read(STAGED[QUESTIONS]))
    assert to_sorted_rows(warehouse.read(FACT_QUESTIONS)) == to_sorted_rows(expected_df)
    assert (
        list_files_by_month(warehouse, FACT_QUESTIONS)["creation_month=2020-03-01"]
        == march_files
    )
    assert incremental.update_fact(warehouse, FACT_QUESTIONS) == set()


@pytest.mark.parametrize(
    "changed", [[answer(1, comment_count=5)] * 2, [answer(1, score=5)] * 4]
)
def test_update_fact_detects_value_moved_between_columns_and_added_duplicates(
    spark, warehouse, changed
):
    warehouse.write(
        FACT_ANSWERS,
        marts.fact_answers(make_dataframe(spark, ANSWERS, [answer(1, score=5)] * 2)),
    )
    warehouse.write(STAGED[ANSWERS], make_dataframe(spark, ANSWERS, changed))
    assert incremental.update_fact(warehouse, FACT_ANSWERS) == {date(2020, 1, 1)}


def test_merge_reads_wide_columns_only_from_partitions_with_matching_ids(
    spark, warehouse
):
    merge(spark, warehouse, "first")
    matching_df = incremental.read_matching_questions(
        warehouse, make_dataframe(spark, QUESTIONS, [question(3)])
    )
    files = list_files_by_month(warehouse, STAGED[QUESTIONS])
    corrupt_files(
        files["creation_month=2020-01-01"] | files["creation_month=2020-02-01"]
    )
    assert [row.title for row in matching_df.collect()] == ["stays"]


def test_update_fact_does_not_read_unchanged_partitions(spark, warehouse):
    merge(spark, warehouse, "first")
    refresh.build_mart(warehouse, FACT_QUESTIONS)
    merge(spark, warehouse, "second")
    for table in (STAGED[QUESTIONS], FACT_QUESTIONS):
        corrupt_files(
            list_files_by_month(warehouse, table)["creation_month=2020-03-01"]
        )
    changed_months = incremental.update_fact(warehouse, FACT_QUESTIONS)
    assert to_sorted_rows(
        warehouse.read_periods(FACT_QUESTIONS, changed_months).select("question_id")
    ) == [(1,), (2,), (4,)]


def test_append_batch_is_idempotent_even_after_crash(spark, warehouse, monkeypatch):
    batches = {
        "stored": [
            answer(1, created="2020-01-01"),
            answer(2, created="2020-02-01", active="2021-06-01"),
        ],
        "first": [answer(2, created="2020-02-01", active="2021-06-01")] * 2,
        "same month": [
            answer(3, created="2020-02-09", active="2021-07-01"),
            answer(4, created="2020-06-01"),
        ],
        "late": [answer(5, created="2020-02-02", active="2020-02-03")],
        "empty": [],
    }
    fact_dfs = {
        name: marts.fact_answers(make_dataframe(spark, ANSWERS, rows))
        for name, rows in batches.items()
    }
    warehouse.write(FACT_ANSWERS, fact_dfs["stored"])
    january_files = list_files_by_month(warehouse, FACT_ANSWERS)[
        "creation_month=2020-01-01"
    ]

    def append(name):
        return incremental.append_batch(warehouse, FACT_ANSWERS, fact_dfs[name], name)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse_module, "save_record", lambda *args: 1 / 0)
        append("same month")
    february = date(2020, 2, 1)
    june = date(2020, 6, 1)
    rewritten_months = [
        append(name)
        for name in ("first", "same month", "first", "late", "empty", "same month")
    ]
    assert rewritten_months == [
        {february},
        {february, june},
        set(),
        {february},
        set(),
        set(),
    ]
    expected_df = marts.fact_answers(
        make_dataframe(
            spark, ANSWERS, [row for rows in batches.values() for row in rows]
        )
    )
    assert to_sorted_rows(warehouse.read(FACT_ANSWERS)) == to_sorted_rows(expected_df)
    assert (
        list_files_by_month(warehouse, FACT_ANSWERS)["creation_month=2020-01-01"]
        == january_files
    )


def test_scd2_history_tracks_updated_deleted_and_reinserted_users(spark, warehouse):
    snapshot_dates = [date(2024, 1, 1), date(2024, 2, 1), date(2024, 2, 15)]

    def apply_snapshot(snapshot_date, **display_names):
        rows = [
            user(ord(letter), display_name=name, views=snapshot_date.day)
            for letter, name in display_names.items()
        ]
        history.merge_snapshot(
            warehouse, USERS, make_dataframe(spark, USERS, rows), snapshot_date
        )

    apply_snapshot(snapshot_dates[0], a=None, b="x", c="x")
    apply_snapshot(snapshot_dates[1], a=None, b="y")
    apply_snapshot(snapshot_dates[2], a="mistake", d="mistake")
    for _ in range(2):
        apply_snapshot(snapshot_dates[2], a=None, b="x", c="x")
        assert to_sorted_rows(
            warehouse.read(USER_HISTORY).drop("location", "reputation")
        ) == [
            (ord("a"), snapshot_dates[0], None, True, None),
            (ord("b"), snapshot_dates[0], snapshot_dates[1], False, "x"),
            (ord("b"), snapshot_dates[1], snapshot_dates[2], False, "y"),
            (ord("b"), snapshot_dates[2], None, True, "x"),
            (ord("c"), snapshot_dates[0], snapshot_dates[1], False, "x"),
            (ord("c"), snapshot_dates[2], None, True, "x"),
        ]
    with pytest.raises(ValueError, match="2024-02-15"):
        apply_snapshot(snapshot_dates[1], a=None)
