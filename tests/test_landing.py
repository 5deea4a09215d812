from datetime import date
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, lit

from askmill.parallel import run_concurrently
from askmill.sources.landing import Landing, MissingExportError
from askmill.sources.schemas import ANSWERS, SCHEMAS, SNAPSHOT_ARCHIVES, USERS
from tests.comparison import to_sorted_rows
from tests.rows import answer, list_data_files, make_dataframe, user
from tests.stops import crashes_at_write


@pytest.fixture
def landing(warehouse):
    return warehouse.landing


def make_answers(spark, *timestamps):
    return make_dataframe(
        spark,
        ANSWERS,
        [
            answer(answer_id, created=timestamp)
            for answer_id, timestamp in enumerate(timestamps)
        ],
    )


def ids(df):
    return sorted(row.id for row in df.collect())


def test_export_writes_only_requested_years(spark, landing):
    boundary_timestamps = (
        "2007-12-31 23:59:59.999999",
        "2008-01-01",
        "2009-12-31 23:59:59.999999",
        "2010-01-01",
        None,
    )
    landing.export_by_year(
        ANSWERS, make_answers(spark, *boundary_timestamps), [2008, 2009]
    )
    assert set(list_data_files(landing.table_folder(ANSWERS))) == {
        "year=2008",
        "year=2009",
    }
    assert to_sorted_rows(landing.browse(ANSWERS).select("id", "year")) == [
        (1, 2008),
        (2, 2009),
    ]


def test_exported_files_and_loaded_data_match_source_schema(spark, landing):
    df = make_dataframe(spark, ANSWERS, [answer(1, 5, body=" x ", view_count="")] * 2)
    landing.export_by_year(ANSWERS, df, [2019, 2020])
    for file in Path(landing.root.removeprefix("file:")).rglob("*.parquet"):
        assert pq.read_schema(file).names == SCHEMAS[ANSWERS].names
    loaded_df = landing.load_years(ANSWERS, [2019, 2020])
    assert loaded_df.schema == SCHEMAS[ANSWERS]
    assert to_sorted_rows(loaded_df) == to_sorted_rows(df)


def test_export_overwrites_only_requested_years(spark, landing):
    df = make_answers(spark, "2008-05-05", "2009-05-05", "2010-05-05", "2010-06-06")
    landing.export_by_year(ANSWERS, df, range(2008, 2011))
    files_before = list_data_files(landing.table_folder(ANSWERS))
    landing.export_by_year(ANSWERS, df.filter("id = 3"), [2009, 2010])
    assert ids(landing.load_years(ANSWERS, range(2008, 2011))) == [0, 3]
    assert landing.load_years(ANSWERS, [2009]).count() == 0
    assert (
        list_data_files(landing.table_folder(ANSWERS))["year=2008"]
        == files_before["year=2008"]
        != set()
    )


@pytest.mark.parametrize(
    "emptied", [lambda df: df.limit(0), lambda df: df.distinct().filter("id < 0")]
)
def test_empty_source_clears_partitions(spark, landing, emptied):
    df = make_answers(spark, "2008-05-05")
    landing.export_by_year(ANSWERS, df, [2008])
    landing.export_by_year(ANSWERS, emptied(df), [2008])
    assert landing.load_years(ANSWERS, [2008]).count() == 0


def test_load_ignores_unrequested_years_and_raises_on_missing_years(spark, landing):
    landing.export_by_year(
        ANSWERS, make_answers(spark, "2008-05-05", "2030-05-05"), [2008, 2030]
    )
    assert ids(landing.load_years(ANSWERS, [2008])) == [0]
    with pytest.raises(MissingExportError, match="year=2009"):
        landing.load_years(ANSWERS, [2008, 2009])


def test_partitions_with_different_schemas_are_merged_by_column_name(spark, landing):
    df = make_answers(spark, "2008-05-05", "2009-05-05").select("id", "creation_date")
    landing.export_by_year(ANSWERS, df, [2008])
    landing.export_by_year(
        ANSWERS, df.select(lit("new").alias("note"), "creation_date", "id"), [2009]
    )
    assert to_sorted_rows(
        landing.load_years(ANSWERS, [2009, 2008]).select("id", "note")
    ) == [(0, None), (1, "new")]


def test_snapshots_are_stored_per_date(spark, landing):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    landing.export_snapshot(
        USERS, make_dataframe(spark, USERS, [user(1), user(2)]), january
    )
    landing.export_snapshot(USERS, make_dataframe(spark, USERS, [user(3)]), february)
    landing.export_snapshot(
        USERS, make_dataframe(spark, USERS, [user(1, created="2001-01-01")]), january
    )
    assert landing.snapshot_dates(USERS) == [january, february]
    assert ids(landing.load_snapshot(USERS, january)) == [1]
    assert landing.load_snapshot(USERS, february).schema == SCHEMAS[USERS]
    with pytest.raises(MissingExportError, match="2024-03-01"):
        landing.load_snapshot(USERS, date(2024, 3, 1))


def test_archive_export_is_partitioned_by_snapshot_date(spark, landing):
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    for day in (january, february, march):
        landing.export_snapshot(USERS, make_dataframe(spark, USERS, [user(9)]), day)
    archive_df = make_dataframe(
        spark, SNAPSHOT_ARCHIVES[USERS], [user(1, snapshot_date=january)]
    )
    landing.export_archive(USERS, archive_df, dates=[february])
    assert [
        ids(landing.load_snapshot(USERS, day)) for day in (january, february, march)
    ] == [[1], [], [9]]
    assert landing.load_snapshot(USERS, january).schema == SCHEMAS[USERS]
    assert landing.load_snapshot(USERS, february).schema == SCHEMAS[USERS]


def read_landed_ids(landing):
    files = Path(landing.root.removeprefix("file:")).rglob("*.parquet")
    return sorted(
        row_id
        for file in files
        for row_id in pq.ParquetFile(file).read(["id"])["id"].to_pylist()
    )


EXPORTS = {
    "years": (
        partial(Landing.export_by_year, years=[2008, 2009]),
        partial(Landing.load_years, years=[2008, 2009]),
    ),
    "snapshot": (
        partial(Landing.export_snapshot, snapshot_date=date(2024, 1, 1)),
        partial(Landing.load_snapshot, snapshot_date=date(2024, 1, 1)),
    ),
}


@pytest.mark.parametrize("kind", EXPORTS)
def test_export_is_atomic_on_crash_at_any_write(spark, tmp_path, kind):
    export, load = EXPORTS[kind]
    df = make_answers(spark, "2008-05-05", "2009-05-05", "2008-06-06")
    old_df = df.filter("id < 2")
    new_df = df.filter("id = 2")
    observed_states = []
    for write_index in count():
        landing = Landing(spark, str(tmp_path / str(write_index)))
        export(landing, ANSWERS, old_df)
        if not crashes_at_write(write_index, partial(export, landing, ANSWERS, new_df)):
            break
        observed_states.append(ids(load(landing, ANSWERS)))
        assert ids(landing.browse(ANSWERS)) == observed_states[-1]
        landing.empty_spare_copies(ANSWERS)
        assert read_landed_ids(landing) == observed_states[-1]
        export(landing, ANSWERS, new_df)
        assert ids(load(landing, ANSWERS)) == read_landed_ids(landing) == [2]
    assert observed_states == sorted(observed_states) and {
        tuple(state) for state in observed_states
    } == {(0, 1), (2,)}


@pytest.mark.parametrize("kind", EXPORTS)
def test_export_with_failed_task_is_not_visible_to_readers(spark, landing, kind):
    export, load = EXPORTS[kind]
    df = make_answers(spark, "2008-05-05", "2009-05-05").repartition(2, "id")
    failing_df = df.withColumn(
        "title", assert_true(col("id") == 0, "disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        export(landing, ANSWERS, failing_df)
    with pytest.raises(MissingExportError):
        load(landing, ANSWERS)
    export(landing, ANSWERS, df)
    with pytest.raises(Exception, match="disk full"):
        export(landing, ANSWERS, failing_df)
    assert ids(load(landing, ANSWERS)) == [0, 1]


def test_years_of_same_table_can_be_exported_concurrently(spark, landing):
    years = range(2008, 2016)
    df = make_answers(spark, *(f"{year}-05-05" for year in years))
    run_concurrently(
        spark, [partial(landing.export_by_year, ANSWERS, df, [year]) for year in years]
    )
    landing.export_by_year(
        ANSWERS, landing.load_years(ANSWERS, years).filter("id > 0"), years
    )
    assert (
        ids(landing.load_years(ANSWERS, years))
        == read_landed_ids(landing)
        == list(range(1, 8))
    )
