from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, lit, pmod, when, xxhash64

from askmill.sources import warehouse as warehouse_module
from askmill.sources.layout import Table
from askmill.sources.warehouse import IncompleteTableError, Warehouse
from tests.comparison import to_sorted_rows
from tests.rows import at, list_files_by_month

MONTHLY_TABLE = Table("trusted", "events", "creation_date", ("owner", "id"))
UNPARTITIONED_TABLE = Table("raw", "events")
YEARLY_TABLE = Table("raw", "events", "creation_date", period="year")
JANUARY, FEBRUARY, MARCH = (date(2020, month, 1) for month in (1, 2, 3))


@pytest.fixture
def events(spark):
    timestamps = [
        "2020-01-31 23:59:59.999999",
        "2020-02-01",
        "2020-02-20",
        "2020-03-01",
        None,
    ]
    rows = [
        (event_id, 10 - event_id, at(timestamp))
        for event_id, timestamp in enumerate(timestamps)
    ]
    return spark.createDataFrame(rows, "id long, owner long, creation_date timestamp")


def ids(df):
    return sorted(row.id for row in df.collect())


def test_write_round_trips_columns_and_rows(spark, warehouse, events):
    warehouse.write(MONTHLY_TABLE, events)
    for df in (
        warehouse.read(MONTHLY_TABLE),
        spark.table(warehouse.sql_name(MONTHLY_TABLE)),
    ):
        assert df.columns == events.columns
        assert to_sorted_rows(df) == to_sorted_rows(events)
    months = {
        partition_dir.partition("=")[2]
        for partition_dir in list_files_by_month(warehouse, MONTHLY_TABLE)
    }
    assert months == {
        "2020-01-01",
        "2020-02-01",
        "2020-03-01",
        "__HIVE_DEFAULT_PARTITION__",
    }


@pytest.mark.parametrize("table", [MONTHLY_TABLE, UNPARTITIONED_TABLE])
def test_write_overwrites_data_and_schema(warehouse, events, settings, table):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    warehouse.write(table, events)
    replacement_df = events.filter("id = 1").withColumn("note", lit("x"))
    warehouse.write(table, replacement_df)
    assert to_sorted_rows(warehouse.read(table)) == to_sorted_rows(replacement_df)
    assert len(list_files_by_month(warehouse, table)) <= 1


def test_files_have_sorted_non_overlapping_key_ranges(spark, warehouse, as_if_large):
    creation_date_col = when(col("id") % 10 == 0, at("2020-02-02")).otherwise(
        at("2020-01-02")
    )
    owner_col = when(col("id") % 3 == 0, 7).otherwise(pmod(xxhash64("id"), lit(500)))
    df = spark.range(20_000).select(
        "id", owner_col.alias("owner"), creation_date_col.alias("creation_date")
    )
    warehouse.write(MONTHLY_TABLE, df)
    january_files = list_files_by_month(warehouse, MONTHLY_TABLE)[
        "creation_month=2020-01-01"
    ]
    keys_per_file = sorted(
        list(zip(*pq.ParquetFile(file).read(["owner", "id"]).to_pydict().values()))
        for file in january_files
    )
    keys = [key for file_keys in keys_per_file for key in file_keys]
    assert keys == sorted(keys)
    assert max(map(len, keys_per_file)) < len(keys) / 4
    statistics = pq.read_metadata(min(january_files)).row_group(0).column(2).statistics
    assert statistics.has_min_max


@pytest.mark.parametrize("table", [MONTHLY_TABLE, UNPARTITIONED_TABLE])
@pytest.mark.parametrize("size", [0, 5])
def test_new_catalog_discovers_existing_tables(spark, warehouse, events, table, size):
    warehouse.write(table, events.limit(size))
    reopened = Warehouse(spark, warehouse.root, f"{warehouse.name}_again")
    assert to_sorted_rows(reopened.read(table)) == to_sorted_rows(events.limit(size))
    assert spark.table(reopened.sql_name(table)).columns == events.columns


@pytest.mark.parametrize("table", [MONTHLY_TABLE, UNPARTITIONED_TABLE])
def test_failed_writes_preserve_table_and_leave_no_orphan_data(
    spark, warehouse, events, table
):
    failing_df = events.withColumn(
        "note", assert_true(col("id") != 3, "disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.write(table, failing_df)
    with pytest.raises(IncompleteTableError):
        warehouse.read(table)

    warehouse.write(table, events)
    for _ in range(2):
        with pytest.raises(Exception, match="disk full"):
            warehouse.write(table, failing_df)
        assert (
            to_sorted_rows(warehouse.read(table))
            == to_sorted_rows(spark.table(warehouse.sql_name(table)))
            == to_sorted_rows(events)
        )
    for num_rows in (1, 2, 3):
        warehouse.write(table, events.filter(col("id") < num_rows))
    assert ids(spark.table(warehouse.sql_name(table))) == [0, 1, 2]
    data_files = Path(warehouse.location(table).removeprefix("file:")).rglob(
        "*.parquet"
    )
    assert sum(pq.read_metadata(file).num_rows for file in data_files) == 2 + 3


def test_truncated_state_file_is_ignored(warehouse, events):
    warehouse.write(UNPARTITIONED_TABLE, events)
    warehouse.files.write_text(
        f"{warehouse.location(UNPARTITIONED_TABLE)}/_state_0.json",
        '{"version": 2, "fol',
    )
    assert ids(warehouse.read(UNPARTITIONED_TABLE)) == [0, 1, 2, 3, 4]


def test_catalog_refreshes_after_external_write(spark, warehouse, events):
    warehouse.write(MONTHLY_TABLE, events)
    other_warehouse = Warehouse(spark, warehouse.root, f"{warehouse.name}_again")
    other_warehouse.replace_periods(MONTHLY_TABLE, {FEBRUARY}, events.filter("id = 2"))
    assert (
        ids(warehouse.read(MONTHLY_TABLE))
        == ids(spark.table(warehouse.sql_name(MONTHLY_TABLE)))
        == [0, 2, 3, 4]
    )


def test_partition_overwrite_preserves_other_partitions(warehouse, events):
    warehouse.write(MONTHLY_TABLE, events)
    files_before = list_files_by_month(warehouse, MONTHLY_TABLE)
    months = {FEBRUARY, MARCH, None}
    warehouse.replace_periods(
        MONTHLY_TABLE,
        months,
        warehouse.read_periods(MONTHLY_TABLE, months).filter("id = 2"),
    )
    assert ids(warehouse.read(MONTHLY_TABLE)) == [0, 2]
    january_partition = f"creation_month={JANUARY}"
    assert (
        list_files_by_month(warehouse, MONTHLY_TABLE)[january_partition]
        == files_before[january_partition]
    )


def test_partition_overwrite_is_atomic_and_can_be_rerun(warehouse, events, monkeypatch):
    warehouse.write(MONTHLY_TABLE, events)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse_module, "write_empty", lambda *args: 1 / 0)
        warehouse.replace_periods(
            MONTHLY_TABLE,
            {FEBRUARY, MARCH},
            warehouse.read(MONTHLY_TABLE).filter("id = 2"),
        )
    assert ids(warehouse.read(MONTHLY_TABLE)) == [0, 1, 2, 3, 4]
    for predicate, expected in (
        ("id = 1", [0, 1, 4]),
        ("false", [0, 4]),
        ("id > 1", [0, 2, 3, 4]),
    ):
        warehouse.replace_periods(
            MONTHLY_TABLE, {FEBRUARY, MARCH}, events.filter(predicate)
        )
        assert ids(warehouse.read(MONTHLY_TABLE)) == expected


def test_view_reflects_table_overwrite(spark, warehouse, events):
    view = Table("marts", "late_events")
    warehouse.write(UNPARTITIONED_TABLE, events)
    warehouse.create_view(
        view, "SELECT id FROM {events} WHERE id > 2", events=UNPARTITIONED_TABLE
    )
    warehouse.write(UNPARTITIONED_TABLE, events.filter("id != 4"))
    assert ids(spark.table(warehouse.sql_name(view))) == [3]


def test_rejects_duplicate_or_invalid_warehouse_name(
    spark, warehouse, events, tmp_path
):
    warehouse.write(UNPARTITIONED_TABLE, events)
    with pytest.raises(ValueError, match="another name"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.name).write(
            UNPARTITIONED_TABLE, events
        )
    with pytest.raises(ValueError, match="identifier"):
        Warehouse(spark, str(tmp_path), "a; b")


def test_root_path_supports_special_characters(spark, tmp_path, events):
    root = str(tmp_path / "the team's data")
    Warehouse(spark, root, "quoted").write(MONTHLY_TABLE, events)
    assert ids(Warehouse(spark, root, "quoted_again").read(MONTHLY_TABLE)) == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_schema_evolution_does_not_rewrite_existing_partitions(
    spark, warehouse, events
):
    warehouse.write(YEARLY_TABLE, events)
    assert (
        "Exchange"
        not in YEARLY_TABLE.arrange(events)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    files_before = list_files_by_month(warehouse, YEARLY_TABLE)
    new_periods = {date(2021, 1, 1)}
    evolved_df = spark.createDataFrame(
        [("new", at("2021-01-01"), 5)], "note string, creation_date timestamp, id long"
    )
    with pytest.raises(TypeError, match="id"):
        warehouse.replace_periods(
            YEARLY_TABLE,
            new_periods,
            evolved_df.withColumn("id", lit("five")),
            merge_columns=True,
        )
    warehouse.replace_periods(YEARLY_TABLE, new_periods, evolved_df, merge_columns=True)

    expected_df = events.unionByName(evolved_df, allowMissingColumns=True)
    reopened = Warehouse(spark, warehouse.root, f"{warehouse.name}_again")
    for df in (
        warehouse.read(YEARLY_TABLE),
        spark.table(warehouse.sql_name(YEARLY_TABLE)),
        reopened.read(YEARLY_TABLE),
    ):
        assert df.columns == expected_df.columns and to_sorted_rows(
            df
        ) == to_sorted_rows(expected_df)
    assert files_before.items() <= list_files_by_month(warehouse, YEARLY_TABLE).items()
