"""Tests for the streaming jobs, which are restarted from their checkpoints after each batch of input files."""

import itertools
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from askmill.sources.schemas import ANSWERS, QUESTIONS, SCHEMAS, TAGS, YEARS
from askmill.streaming import ingest, monitors
from askmill.streaming.arrivals import output_folder, read_source_stream
from askmill.streaming.changelog import ChangeLog
from tests.comparison import to_sorted_rows
from tests.rows import (
    answer,
    arrow_table,
    at,
    corrupt_files,
    make_dataframe,
    plain,
    question,
    tag,
)


class StreamInputDirs:
    """Input directories for the question and answer file streams."""

    def __init__(self, spark, root: Path):
        self._root = root
        self._numbers = itertools.count()
        for table_name in (QUESTIONS, ANSWERS):
            (root / table_name).mkdir(parents=True)
        self.questions = read_source_stream(spark, str(root / QUESTIONS), QUESTIONS)
        self.answers = read_source_stream(spark, str(root / ANSWERS), ANSWERS)

    def deliver(self, questions=(), answers=()) -> None:
        for table_name, rows in {QUESTIONS: questions, ANSWERS: answers}.items():
            if rows:
                pq.write_table(
                    arrow_table(table_name, rows),
                    self._root / table_name / f"{next(self._numbers)}.parquet",
                )


@pytest.fixture
def inbox(spark, tmp_path, settings):
    settings({"spark.sql.shuffle.partitions": 2})
    return StreamInputDirs(spark, tmp_path / "inbox")


def delete_last_commit(warehouse) -> None:
    """Delete each checkpoint's last commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(warehouse.root.removeprefix("file:")).rglob("commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / filename).unlink(missing_ok=True)


def test_answers_are_ingested_exactly_once(warehouse, inbox):
    def run_ingestion():
        for query in ingest.land_answers(inbox.answers, warehouse, YEARS):
            query.awaitTermination()

    inbox.deliver(
        answers=[
            answer(1, created="2022-12-31 23:59:59"),
            answer(2, created="2023-01-01"),
        ]
        * 2
    )
    run_ingestion()
    delete_last_commit(warehouse)
    inbox.deliver(answers=[answer(3, created="2008-01-01"), answer(4, created=None)])
    run_ingestion()
    landed_df = ingest.read_landed_answers(warehouse)
    assert landed_df.drop("folder").schema == SCHEMAS[ANSWERS]
    assert to_sorted_rows(landed_df.select("id", "folder")) == [
        *[(1, "year=2022")] * 2,
        *[(2, "rejected")] * 2,
        (3, "year=2008"),
        (4, "rejected"),
    ]


def test_late_arriving_stale_record_does_not_overwrite_newer_version(warehouse, inbox):
    inbox.deliver(
        [question(1, active="2021-01-01", title="new"), question(2, title="old")]
    )
    ingest.upsert_latest_questions(inbox.questions, warehouse, YEARS).awaitTermination()
    delete_last_commit(warehouse)
    inbox.deliver(
        [
            question(1, active="2020-01-01", title="old"),
            question(2, "2019-01-01", "2019-02-01", title="new"),
            question(2, "2024-01-01", "2024-02-01", title="outside"),
        ]
    )
    ingest.upsert_latest_questions(inbox.questions, warehouse, YEARS).awaitTermination()
    changelog = ingest.get_question_changelog(warehouse)
    assert to_sorted_rows(changelog.current().select("id", "title")) == [
        (1, "new"),
        (2, "new"),
    ]
    assert changelog.current().schema == SCHEMAS[QUESTIONS]
    assert to_sorted_rows(changelog.changes().select("batch_id", "id", "title")) == [
        (0, 1, "new"),
        (0, 2, "old"),
        (1, 1, "new"),
        (1, 2, "new"),
    ]


def test_question_upsert_does_not_read_existing_output(warehouse, inbox):
    inbox.deliver([question(1), question(2)])
    ingest.upsert_latest_questions(inbox.questions, warehouse, YEARS).awaitTermination()
    corrupt_files(
        Path(
            output_folder(warehouse, ingest.LATEST_QUESTIONS).removeprefix("file:")
        ).rglob("*.parquet")
    )
    inbox.deliver([question(2, active="2021-01-01")])
    query = ingest.upsert_latest_questions(inbox.questions, warehouse, YEARS)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 1


def test_daily_tag_counts_deduplicate_questions(spark, warehouse, inbox):
    tags_df = make_dataframe(spark, TAGS, [tag(1, "go"), tag(2, "go"), tag(3, "sql")])
    day = date(2020, 1, 1)

    def run_and_get_counts(*questions):
        inbox.deliver(questions)
        monitors.count_daily_tags(
            inbox.questions, tags_df, warehouse, YEARS
        ).awaitTermination()
        return to_sorted_rows(monitors.get_tag_count_changelog(warehouse).current())

    assert run_and_get_counts(*[question(1, tags="go| go|Go")] * 3) == [(day, "go", 1)]
    delete_last_commit(warehouse)
    late_question = question(3, "2008-01-01", tags="go")
    assert run_and_get_counts(
        question(1, tags="go|sql"), question(2, tags="go"), late_question
    ) == [
        (date(2008, 1, 1), "go", 1),
        (day, "go", 2),
        (day, "sql", 1),
    ]


def test_fast_answers_match_regardless_of_arrival_order(warehouse, inbox):
    def run_and_get_matches(questions, answers):
        inbox.deliver(questions, answers)
        monitors.match_fast_answers(
            inbox.questions, inbox.answers, warehouse, YEARS
        ).awaitTermination()
        return to_sorted_rows(monitors.fast_answers(warehouse))

    timestamps = [
        f"2020-01-01 {time}"
        for time in ("10:29:59.999999", "10:30", "11:30", "11:30:00.000001")
    ]
    answers = [
        answer(answer_id, 1, timestamp)
        for answer_id, timestamp in enumerate(timestamps)
    ]
    assert run_and_get_matches([question(2, "2009-01-01")], answers * 2) == []
    assert run_and_get_matches(
        [question(1, timestamps[1])], [answer(9, 2, "2009-01-01 00:00:01.9")]
    ) == [
        (1, 1, 0),
        (1, 2, 3600),
        (2, 9, 1),
    ]
    assert (1, 2, 60) in run_and_get_matches([question(1, "2020-01-01 11:29")], [])


def test_alerts_are_raised_updated_and_withdrawn(warehouse, inbox):
    def run_batch(questions=(), answers=()):
        inbox.deliver(questions, answers)
        monitors.monitor_unanswered_questions(
            inbox.questions, inbox.answers, warehouse, YEARS
        ).awaitTermination()

    run_batch(
        [question(1), question(2), question(3, "2022-12-31")],
        [answer(40, 4, "2001-01-01")],
    )
    run_batch(
        [question(4)],
        [answer(10, 1, "2020-01-02"), answer(20, 2, "2020-01-02 00:00:00.000001")],
    )
    delete_last_commit(warehouse)
    run_batch([question(1, "2019-12-01"), question(3, "2022-12-31")])

    changes_df = (
        monitors.get_alert_changelog(warehouse)
        .changes()
        .select("batch_id", "question_id", "action")
    )
    assert to_sorted_rows(changes_df) == [
        *[(0, question_id, "raised") for question_id in (1, 2, 3)],
        (1, 1, "withdrawn"),
        (1, 2, "updated"),
        (2, 1, "raised"),
    ]
    assert to_sorted_rows(monitors.get_active_alerts(warehouse))[-1] == (
        3,
        plain("2022-12-31"),
        None,
    )
    due_alerts_df = monitors.get_active_alerts(
        warehouse, now=datetime(2022, 12, 31, 12)
    )
    assert [row[0] for row in to_sorted_rows(due_alerts_df)] == [1, 2]


def test_changelog_reads_snapshot_instead_of_compacted_batches(spark, tmp_path):
    schema = "key string, value long"
    changelog = ChangeLog(spark, str(tmp_path), ["key"], schema, summary_every=2)
    assert to_sorted_rows(changelog.current()) == []
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)]]
    for batch_id in (0, 1, 1, 2):
        changelog.append(spark.createDataFrame(batches[batch_id], schema), batch_id)
    assert to_sorted_rows(changelog.current()) == [("a", 2), ("b", 1), ("c", 3)]
    assert to_sorted_rows(changelog.current(before=1)) == [("a", 1), ("b", 1)]
    assert not any("changes/0" in file for file in changelog.current().inputFiles())


def test_changelog_retains_only_two_snapshots(spark, tmp_path):
    schema = "key long, value long"
    changelog = ChangeLog(spark, str(tmp_path), ["key"], schema, summary_every=1)
    for batch_id in (0, 1, 2, 3, 3):
        changelog.append(
            spark.createDataFrame([(batch_id % 3, batch_id)], schema), batch_id
        )
    assert len([path for path in tmp_path.iterdir() if path.name != "changes"]) == 2
    assert to_sorted_rows(changelog.current()) == [(0, 3), (1, 1), (2, 2)]
    assert to_sorted_rows(changelog.current(before=3)) == [(0, 0), (1, 1), (2, 2)]
    assert len(list((tmp_path / "changes").iterdir())) == 3
    assert to_sorted_rows(changelog.changes().select("batch_id")) == [(1,), (2,), (3,)]


def test_changelog_lookup_prunes_key_range_partitions(spark, tmp_path):
    changelog = ChangeLog(
        spark, str(tmp_path), ["id"], "id long", summary_every=2, range_width=100
    )
    for batch_id in range(3):
        changelog.append(spark.range(1000 * batch_id, 1000 * batch_id + 1000), batch_id)
    corrupt_files(
        file
        for file in tmp_path.rglob("*.parquet")
        if file.parent.name not in ("key_range=3", "key_range=25")
    )
    lookup_keys_df = spark.createDataFrame([(307,), (2500,), (9999,)], "id long")
    assert to_sorted_rows(changelog.current(of=lookup_keys_df)) == [(307,), (2500,)]


def test_salting_distributes_answers_in_skewed_hour(spark):
    answers_df = spark.range(1000).select(
        col("id").alias("answer_id"), lit(at("2020-01-01")).alias("creation_date")
    )
    bucket_sizes = [
        row["count"]
        for row in monitors.add_answer_join_keys(answers_df, 8)
        .groupBy("hour", "salt")
        .count()
        .collect()
    ]
    assert len(bucket_sizes) == 8 and max(bucket_sizes) < 200
