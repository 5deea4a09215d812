"""Tests for type widening across files and DataFrames whose column types have changed."""

from datetime import date, datetime
from decimal import Decimal
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType

from askmill.cli import main
from askmill.plans import refresh
from askmill.plans.statements import run_sql
from askmill.plans.tables import RAW
from askmill.sources.schemas import ANSWERS, TAGS
from askmill.sources.widening import (
    SchemaConflictError,
    common_schema,
    conform_to_schema,
    read_merged,
    wider_type,
)
from tests.comparison import to_sorted_rows
from tests.rows import answer, arrow_table, make_dataframe, sources, tag, write_sources

APRIL = date(2024, 4, 1)

# Column name -> (SQL value in old file, SQL value in new file, widened type, expected old value, expected new value).
TYPE_DRIFT_CASES = {
    "counter": ("-128Y", "9223372036854775807L", "bigint", -128, 2**63 - 1),
    "share": ("2147483647", "float(0.5)", "double", 2.0**31 - 1, 0.5),
    "price": ("123.4BD", "0.125BD", "decimal(6,3)", Decimal("123.4"), Decimal("0.125")),
    "amount": (
        "9223372036854775807L",
        "0.25BD",
        "decimal(22,2)",
        Decimal(2**63 - 1),
        Decimal("0.25"),
    ),
    "seen": (
        "DATE'2020-01-02'",
        "TIMESTAMP_NTZ'2021-01-02 03:00'",
        "timestamp_ntz",
        datetime(2020, 1, 2),
        datetime(2021, 1, 2, 3),
    ),
    "votes": ("array(1)", "array(4294967296L)", "array<bigint>", [1], [2**32]),
    "place": (
        "struct(1 AS a)",
        "struct(2 AS b, 3L AS a)",
        "struct<a:bigint,b:int>",
        (1, None),
        (3, 2),
    ),
}


def test_widening_preserves_values_in_files_and_dataframes(spark, tmp_path):
    old_df, new_df = (
        spark.range(version, version + 1).selectExpr(
            "id",
            *(f"{case[version]} AS {name}" for name, case in TYPE_DRIFT_CASES.items()),
        )
        for version in (0, 1)
    )
    new_df = new_df.select(
        *(col(name).alias(name.upper()) for name in reversed(new_df.columns)),
        lit(7).alias("late"),
    )
    old_df.write.parquet(f"{tmp_path}/0")
    new_df.write.parquet(f"{tmp_path}/1")

    merged_df = read_merged(spark.read, [f"{tmp_path}/0", f"{tmp_path}/1"])
    assert merged_df.dtypes == [
        ("id", "bigint"),
        *((name, case[2]) for name, case in TYPE_DRIFT_CASES.items()),
        ("late", "int"),
    ]
    expected = [
        (
            version,
            *(case[3 + version] for case in TYPE_DRIFT_CASES.values()),
            added_value,
        )
        for version, added_value in enumerate((None, 7))
    ]
    assert merged_df.orderBy("id").collect() == expected
    assert [
        conform_to_schema(df, merged_df.schema).first() for df in (old_df, new_df)
    ] == expected
    assert [row.id for row in merged_df.filter("counter > 4294967296").collect()] == [1]
    assert [
        row.id
        for row in merged_df.filter("counter < 4294967296 AND price > 100").collect()
    ] == [0]


@pytest.mark.parametrize(
    "pair",
    [
        "bigint double",
        "bigint string",
        "date timestamp",
        "decimal(38,0) decimal(2,1)",
        "array<int> int",
    ],
)
def test_lossy_or_incompatible_types_are_not_widened(spark, pair):
    assert [
        wider_type(*types)
        for types in permutations(map(DataType.fromDDL, pair.split()))
    ] == [None, None]


def test_common_schema_is_order_independent(spark):
    schemas = [
        (type_name, DataType.fromDDL(f"n {type_name}"))
        for type_name in ("tinyint", "decimal(3,2)", "bigint")
    ]
    assert {
        common_schema(dict(ordering)).simpleString()
        for ordering in permutations(schemas)
    } == {"struct<n:decimal(22,2)>"}


def test_schema_conflict_reports_column_and_partitions_and_leaves_table_unchanged(
    spark, warehouse
):
    answers_df = make_dataframe(
        spark,
        ANSWERS,
        [
            answer(1, created="2019-05-05", score=1),
            answer(2, created="2020-05-05", score=2),
        ],
    )
    warehouse.landing.export_by_year(ANSWERS, answers_df, [2019])
    warehouse.landing.export_by_year(
        ANSWERS, answers_df.withColumn("score", lit("high")), [2020]
    )
    refresh.load_raw_posts(warehouse, ANSWERS, [2019])
    state_before = warehouse.state(RAW[ANSWERS])
    with pytest.raises(
        SchemaConflictError,
        match="score is bigint in .*year=2019.* but string in .*year=2020",
    ):
        refresh.load_raw_posts(warehouse, ANSWERS, [2019, 2020])
    with pytest.raises(SchemaConflictError, match="score"):
        refresh.load_raw_years(warehouse, ANSWERS, [2020])
    assert warehouse.state(RAW[ANSWERS]) == state_before


@pytest.mark.parametrize(("kind", "status"), [(pa.int16(), 0), (pa.float64(), 1)])
def test_cli_upcasts_narrower_source_column_to_declared_type(
    warehouse, tmp_path, kind, status
):
    source_dir = write_sources(tmp_path / "site")
    tags_table = arrow_table(TAGS, [tag(1, "go", count=5)])
    pq.write_table(
        tags_table.set_column(2, "count", tags_table["count"].cast(kind)),
        f"{source_dir}/{TAGS}.parquet",
    )
    options = f"--run-date {APRIL} --years 2020 --name {warehouse.name}"
    assert (
        main(
            [
                "ingest",
                "--sources",
                source_dir,
                "--storage",
                warehouse.root,
                *options.split(),
            ]
        )
        == status
    )
    if status == 0:
        counts_df = warehouse.read(RAW[TAGS]).select("count")
        assert (counts_df.dtypes, to_sorted_rows(counts_df)) == (
            [("count", "bigint")],
            [(5,)],
        )
