import shutil
import uuid

import pyarrow.parquet as pq
import pytest

from askmill.analytics.marts import ANSWER_PERFORMANCE
from askmill.cli import main
from askmill.plans.journal import get_latest_years
from askmill.plans.tables import (
    FACT_ANSWERS,
    FACT_QUESTIONS,
    RAW,
    STAGED,
    TAG_HISTORY,
    USER_HISTORY,
)
from askmill.sources.schemas import ANSWERS, QUESTIONS, TAGS
from askmill.sources.warehouse import Warehouse
from askmill.streaming import monitors
from tests.comparison import to_sorted_rows
from tests.rows import answer, arrow_table, question, tag, user, write_sources


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("site"),
        questions=[question(1, tags="go", owner_user_id=5), question(2, view_count=-1)],
        answers=[answer(10, 1, owner_user_id=5), answer(10, 1, owner_user_id=5)],
        users=[user(5)],
        tags=[tag(1, "go")],
    )


@pytest.fixture(scope="module")
def installed(spark, site, tmp_path_factory):
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("storage")), f"cli_{uuid.uuid4().hex[:8]}"
    )
    args = ["--sources", site, "--run-date", "2024-04-01", "--years", "2019-2020"]
    assert run(warehouse, "refresh", *args, "--quarantine", "--history") == 0
    return warehouse


def run(warehouse, *args):
    return main(
        [*map(str, args), "--storage", warehouse.root, "--name", warehouse.name]
    )


def test_refresh_builds_all_layers_and_extracts(installed):
    assert installed.read(RAW[QUESTIONS]).count() == 1
    assert installed.read(USER_HISTORY).count() == 1
    assert installed.read(TAG_HISTORY).count() == 1
    assert (
        installed.files.read_text(f"{installed.root}/extracts/latest") == "2024-04-01"
    )


def test_refresh_fails_fast_on_missing_source_column(warehouse, site, tmp_path):
    invalid_source_dir = shutil.copytree(site, tmp_path / "changed")
    pq.write_table(
        arrow_table(TAGS, []).drop_columns("count"),
        invalid_source_dir / f"{TAGS}.parquet",
    )
    assert (
        run(
            warehouse,
            "refresh",
            "--sources",
            invalid_source_dir,
            "--run-date",
            "2024-04-01",
        )
        == 1
    )
    assert warehouse.files.names(warehouse.root) == []


def test_layers_can_be_built_individually(warehouse, site, capsys):
    def run_and_count_tables(*args) -> int:
        assert run(warehouse, *args) == 0
        capsys.readouterr()
        run(warehouse, "sql")
        return len(capsys.readouterr().out.split())

    # Four raw tables plus the export counts table.
    assert (
        run_and_count_tables(
            "ingest", "--sources", site, "--run-date", "2024-04-01", "--years", "2020"
        )
        == 5
    )
    assert run_and_count_tables("build", "staging") == 9
    assert run_and_count_tables("build", "marts") == 14
    assert get_latest_years(warehouse) == range(2020, 2021)


def test_incomplete_export_is_rejected(installed, tmp_path):
    empty_source_dir = write_sources(tmp_path / "emptied")
    assert (
        run(
            installed,
            "refresh",
            "--sources",
            empty_source_dir,
            "--run-date",
            "2024-05-01",
            "--years",
            "2020",
        )
        == 1
    )
    assert (
        run(installed, "reload", "--sources", empty_source_dir, "--years", "2020") == 1
    )
    assert installed.read(FACT_ANSWERS).count() == 2 and get_latest_years(
        installed
    ) == range(2019, 2021)
    assert run(installed, "report", "drifted_landed_folders") == 0


def test_report_writes_all_rows_to_output(installed, tmp_path):
    assert (
        run(installed, "report", "tag_monthly_momentum", "--output", tmp_path / "out")
        == 0
    )
    assert pq.read_table(tmp_path / "out").num_rows == 12


def test_failed_data_test_returns_nonzero_exit_code(installed, site):
    assert run(installed, "report", "key_tests") == 1
    assert main(["report", "relationship_tests", "--sources", site]) == 0
    with pytest.raises(SystemExit, match="--sources"):
        run(installed, "report", "column_profile")


def test_reconcile_counts_stored_fact_rows(installed, site, capsys):
    run(installed, "reconcile", "--sources", site)
    assert f"|{QUESTIONS}|2020|2|0|1|1|" in capsys.readouterr().out.replace(" ", "")


def test_incremental_updates_between_refreshes(installed, tmp_path):
    questions = [question(3), question(4, "2001-01-01")]
    answers = [answer(11, 1, active="2024-05-01")]
    batch_dir = write_sources(tmp_path, questions, answers)
    run(installed, "merge-questions", f"{batch_dir}/{QUESTIONS}.parquet")
    for _ in range(2):
        run(installed, "add-answers", f"{batch_dir}/{ANSWERS}.parquet")
    assert run(installed, "repair") == 0
    assert to_sorted_rows(installed.read(STAGED[QUESTIONS]).select("id")) == [
        (1,),
        (3,),
    ]
    assert to_sorted_rows(installed.read(FACT_QUESTIONS).select("question_id")) == [
        (1,),
        (3,),
    ]
    assert (
        installed.read(STAGED[ANSWERS]).count()
        == installed.read(FACT_ANSWERS).count()
        == 3
    )
    run(installed, "build", "analytics")
    answer_counts_df = installed.read(ANSWER_PERFORMANCE).select(
        "question_id", "answer_rows"
    )
    assert to_sorted_rows(answer_counts_df) == [(1, 3), (3, 0)]


def test_stream_processes_inbox_files(installed, tmp_path, settings):
    settings({"spark.sql.shuffle.partitions": 2})
    (tmp_path / QUESTIONS).mkdir()
    pq.write_table(
        arrow_table(QUESTIONS, [question(8, tags="go")]),
        tmp_path / QUESTIONS / "0.parquet",
    )
    run(installed, "stream", "daily-tags", "--inbox", tmp_path)
    assert monitors.get_tag_count_changelog(installed).current().count() == 1
    run(installed, "stream", "latest-questions", "--inbox", tmp_path)
    run(installed, "merge-questions")
    assert (8,) in to_sorted_rows(installed.read(FACT_QUESTIONS).select("question_id"))
