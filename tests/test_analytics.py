"""Tests for analytics reports and dashboard extracts, using datasets small enough to verify by hand."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from askmill.analytics import dashboard, marts
from askmill.analytics.posts import answerers
from askmill.analytics.posts.queries import answer_order_effect, unanswered_backlog
from askmill.analytics.queries import publish_dashboard_extracts
from askmill.analytics.tags.queries import tag_answer_health, tag_migration
from askmill.analytics.users import rhythm
from askmill.plans import refresh
from askmill.plans.marts import fact_answers
from askmill.plans.queries import lookup_clustered_answers
from askmill.sources.folder import read_sources
from askmill.sources.schemas import ANSWERS, YEARS
from askmill.sources.warehouse import Warehouse
from tests.comparison import to_sorted_rows
from tests.rows import (
    answer,
    at,
    make_dataframe,
    plain,
    question,
    tag,
    user,
    write_sources,
)


def make_fact_answers(spark, owner_timestamp_pairs):
    rows = [
        answer(answer_id, None, timestamp, owner_user_id=owner_id, score=answer_id)
        for answer_id, (owner_id, timestamp) in enumerate(owner_timestamp_pairs)
    ]
    return fact_answers(make_dataframe(spark, ANSWERS, rows))


def test_gap_of_exactly_thirty_minutes_does_not_split_session(spark):
    timestamps = [
        "2020-12-31 23:40",
        "2021-01-01 00:10",
        "2021-01-01 00:10",
        "2021-01-01 00:40:00.000001",
    ]
    posts_df = make_fact_answers(
        spark, [(1, timestamp) for timestamp in timestamps] + [(None, timestamps[0])]
    )
    assert to_sorted_rows(
        rhythm.sessionize_posts(posts_df.withColumn("is_question", lit(False)))
    ) == [
        (1, plain(timestamps[0]), plain(timestamps[1]), 0, 3),
        (1, plain(timestamps[3]), plain(timestamps[3]), 0, 1),
    ]


def test_longest_streak_breaks_ties_by_earliest_start(spark):
    days = [
        "2020-02-28",
        "2020-02-29 23:59",
        "2020-02-29",
        "2020-03-05",
        "2020-03-06",
        "2020-04-01",
    ]
    streaks_df = rhythm.compute_posting_streaks(
        make_fact_answers(spark, [(1, day) for day in days])
    )
    assert to_sorted_rows(streaks_df) == [(1, 5, 3, 2, date(2020, 2, 28))]


def test_author_history_counts_only_strictly_earlier_answers(spark):
    timestamps = [
        "2020-01-01",
        "2020-01-01",
        "2020-01-31",
        "2020-01-31 00:00:00.000001",
    ]
    history_df = answerers.with_author_history(
        make_fact_answers(spark, [(1, timestamp) for timestamp in timestamps])
    )
    assert to_sorted_rows(history_df.drop("user_id", "creation_date")) == [
        (0, 0, 0, 0, None),
        (1, 0, 0, 0, None),
        (2, 2, 1, 2, plain(timestamps[0])),
        (3, 3, 3, 1, plain(timestamps[2])),
    ]


def test_answer_concentration_handles_ties_at_top_percent_cutoff(spark):
    counts = [5] * 3 + [1] * 147
    owner_timestamp_pairs = [
        (owner_id, "2020-06-01")
        for owner_id, count in enumerate(counts)
        for _ in range(count)
    ]
    gini = sum(abs(a - b) for a in counts for b in counts) / (
        2 * len(counts) * sum(counts)
    )
    [actual] = to_sorted_rows(
        answerers.compute_answer_concentration(
            make_fact_answers(spark, owner_timestamp_pairs)
        )
    )
    assert actual == pytest.approx((2020, 150, 162, 5 / 162, 10 / 162, gini))


@pytest.fixture(scope="module")
def refreshed(spark, awkward_dir):
    warehouse = Warehouse.scratch(spark)
    refresh.full_refresh(
        read_sources(spark, awkward_dir), warehouse, YEARS, date(2024, 4, 1)
    )
    marts.build_analytics_marts(warehouse, YEARS)
    return warehouse


@pytest.mark.parametrize(
    "report",
    [
        tag_answer_health,
        tag_migration,
        unanswered_backlog,
        answer_order_effect,
        lookup_clustered_answers,
    ],
)
def test_report_from_warehouse_matches_report_from_sources(
    spark, refreshed, awkward_dir, report
):
    assert to_sorted_rows(report(spark, refreshed)) == to_sorted_rows(
        report(spark, awkward_dir)
    )


def test_published_extracts_round_trip(refreshed):
    published = dashboard.publish_extracts(refreshed, date(2024, 4, 1))
    for name, (mart, build_extract) in dashboard.EXTRACTS.items():
        assert to_sorted_rows(published[name]) == to_sorted_rows(
            build_extract(refreshed.read(mart))
        )
    question_count = refreshed.read(marts.ANSWER_PERFORMANCE).count()
    for name in ("answer_speed", "monthly_quality"):
        assert published[name].agg(F.sum("question_count")).first()[0] == question_count


@pytest.fixture(scope="module")
def small_site(tmp_path_factory):
    """Write sources with answer delays and post counts around the bucket boundaries, and known tag and score rankings."""
    asked_at = datetime(2020, 1, 1)
    answer_delays = {
        1: 599,
        2: 600,
        3: 3599,
        4: 3600,
        5: 86_399,
        6: 86_400,
        7: 604_799,
        8: 604_800,
        9: -1,
    }
    questions = [
        question(
            question_id,
            tags="go|sql" if question_id < 3 else "go",
            owner_user_id=1,
            score=1,
            answer_count=int(question_id < 10),
        )
        for question_id in range(1, 11)
    ]
    questions[0]["accepted_answer_id"] = 101
    questions.append(
        question(
            11, "2021-02-01", tags="sql", owner_user_id=3, score=10, answer_count=0
        )
    )
    answers = [
        answer(
            100 + question_id,
            question_id,
            at(str(asked_at + timedelta(seconds=delay))),
            owner_user_id=2,
            score=2,
        )
        for question_id, delay in answer_delays.items()
    ]
    users = [user(user_id) for user_id in (1, 2, 3, 4)]
    return write_sources(
        tmp_path_factory.mktemp("small"),
        questions,
        answers,
        users,
        [tag(1, "go"), tag(2, "sql")],
    )


def test_extracts_match_expected_rows(spark, warehouse, small_site, monkeypatch):
    monkeypatch.setattr(dashboard, "CONTRIBUTORS_LISTED", 2)
    refresh.full_refresh(
        read_sources(spark, small_site), warehouse, YEARS, date(2024, 4, 1)
    )
    marts.build_analytics_marts(warehouse, YEARS)
    published = dashboard.publish_extracts(warehouse, date(2024, 4, 1))
    assert to_sorted_rows(published["top_technologies"]) == [
        (2020, 1, "go", 10, 1.0, 10),
        (2020, 2, "sql", 2, 0.2, 2),
        (2021, 1, "sql", 1, 1.0, -1),
    ]
    assert to_sorted_rows(published["monthly_quality"].drop("median_days_active")) == [
        (date(2020, 1, 1), 10, 0.1, 0.1, 1.0),
        (date(2021, 2, 1), 1, 0.0, 1.0, 10.0),
    ]
    # Users 1 and 3 tie for second place; the lower user ID breaks the tie.
    assert to_sorted_rows(
        published["top_contributors"].select("user_id", "total_score")
    ) == [(1, 10), (2, 18)]
    assert to_sorted_rows(published["activity_bands"]) == [
        ("1 post", 1, 1, 0),
        ("10 to 99 posts", 1, 10, 0),
        ("2 to 9 posts", 1, 0, 9),
        ("no posts", 1, 0, 0),
    ]
    assert to_sorted_rows(published["answer_speed"]) == [
        ("1 to 24 hours", 2, 0),
        ("1 to 7 days", 2, 0),
        ("10 to 60 minutes", 2, 0),
        ("a week or more", 1, 0),
        ("before the question", 1, 0),
        ("unanswered", 2, 0),
        ("under 10 minutes", 1, 1),
    ]


def test_publish_reports_row_and_question_counts_per_extract(spark, small_site):
    assert to_sorted_rows(
        publish_dashboard_extracts(spark, small_site).select(
            "extract", "row_count", "question_count"
        )
    ) == [
        ("activity_bands", 4, 11),
        ("answer_speed", 7, 11),
        ("monthly_quality", 2, 11),
        ("top_contributors", 3, 11),
        ("top_technologies", 3, 13),
    ]


def test_backfill_does_not_update_latest_pointer(refreshed):
    for run_date in (date(2024, 4, 1), date(2024, 2, 1)):
        dashboard.publish_extracts(refreshed, run_date)
    extracts_dir = Path(refreshed.root.removeprefix("file:")) / "extracts"
    assert (extracts_dir / "latest").read_text() == "2024-04-01"
    assert len(list(extracts_dir.glob("run_date=2024-02-01/*/*.csv"))) == len(
        dashboard.EXTRACTS
    )


def test_backlog_is_zero_for_every_month_without_questions(spark, tmp_path):
    source_dir = write_sources(tmp_path, answers=[answer(1, 5)])
    assert [
        row[1:] for row in to_sorted_rows(unanswered_backlog(spark, source_dir))
    ] == [(0, 0, 0)] * 180
