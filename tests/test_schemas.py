"""Tests for per-file schema validation, including on storage that only Spark can access."""

import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from askmill.quality import schemas
from askmill.quality.queries import declared_schema_check, drifted_source_files
from askmill.sources.footers import read_file_schemas, parse_schema
from askmill.sources.schemas import SCHEMAS, TAGS
from tests.comparison import to_sorted_rows
from tests.rows import arrow_table, corrupt_files, make_dataframe, write_sources

BASE_TABLE = arrow_table(TAGS, [{"id": 1}])
RETYPED_TABLE = BASE_TABLE.set_column(2, "count", pa.array(["many"]))


def write_files(folder: Path, tables: list[pa.Table]) -> None:
    folder.mkdir(parents=True)
    for i, table in enumerate(tables):
        pq.write_table(table, folder / f"{i}.parquet")


def count_spark_jobs(spark, action) -> tuple[int, object]:
    """Run an action and return the number of Spark jobs it triggered, along with its result."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group)), result


def test_reports_missing_extra_and_mismatched_columns(spark):
    columns = "tag_name", col("id").cast("string"), "count", lit("").alias("note")
    actual_schema = make_dataframe(spark, TAGS, []).select(*columns).schema
    assert sorted(schemas.compare_columns(SCHEMAS[TAGS], [actual_schema])) == [
        ("count", "bigint", "bigint", "ok"),
        ("excerpt_post_id", "bigint", None, "missing"),
        ("id", "bigint", "string", "type_mismatch"),
        ("note", None, "string", "extra"),
        ("tag_name", "string", "string", "ok"),
        ("wiki_post_id", "bigint", None, "missing"),
    ]


def test_reports_schema_drift_in_single_file(spark, tmp_path):
    source_dir = write_sources(tmp_path / "the team's exports")
    users = arrow_table("users", [{"id": 1}])
    table_variants = {
        "users": (
            users,
            users.drop_columns(["reputation"]).append_column("note", pa.array(["x"])),
        ),
        "tags": (BASE_TABLE, RETYPED_TABLE),
    }
    for name, (valid_table, drifted_table) in table_variants.items():
        path = Path(source_dir) / f"{name}.parquet"
        path.unlink()
        write_files(path, [valid_table, drifted_table, valid_table])
    expected = [
        ("tags", "count", "bigint", "string", "type_mismatch"),
        ("users", "note", None, "string", "extra"),
        ("users", "reputation", "bigint", None, "missing"),
    ]
    assert (
        to_sorted_rows(
            declared_schema_check(spark, source_dir).filter("status != 'ok'")
        )
        == expected
    )
    drifted_df = drifted_source_files(spark, source_dir)
    assert (
        to_sorted_rows(
            drifted_df.filter(col("path").endswith("/1.parquet")).drop("path")
        )
        == expected
    )
    assert drifted_df.count() == len(expected)


def test_job_count_does_not_grow_with_file_count_on_spark_only_storage(spark, tmp_path):
    # A Hadoop ViewFS mount table simulates an object store: it exists only in the session config.
    mount = f"mount{uuid.uuid4().hex}"
    spark.conf.set(f"fs.viewfs.mounttable.{mount}.link./exports", tmp_path.as_uri())
    with pytest.raises((OSError, pa.ArrowException)):
        pyarrow.fs.FileSystem.from_uri(f"viewfs://{mount}/exports")

    def run_drift_check(name: str, tables: list[pa.Table]) -> tuple[int, list[tuple]]:
        write_files(tmp_path / name, tables)
        df = spark.read.parquet(f"viewfs://{mount}/exports/{name}")
        return count_spark_jobs(
            spark,
            lambda: to_sorted_rows(schemas.find_drifted_files({TAGS: df}, SCHEMAS)),
        )

    baseline_jobs, _ = run_drift_check("few", [BASE_TABLE, RETYPED_TABLE])
    many_files_jobs, drifted_rows = run_drift_check(
        "many", [*[BASE_TABLE] * 137, RETYPED_TABLE, *[BASE_TABLE] * 62]
    )
    assert drifted_rows == [
        (
            TAGS,
            f"viewfs://{mount}/exports/many/137.parquet",
            "count",
            "bigint",
            "string",
            "type_mismatch",
        )
    ]
    many_schemas_jobs, drifted_rows = run_drift_check(
        "varied", [BASE_TABLE.append_column(f"note_{i}", [[1]]) for i in range(50)]
    )
    assert len(drifted_rows) == 50
    assert max(many_files_jobs, many_schemas_jobs) <= baseline_jobs


def test_footer_schema_matches_spark_inferred_schema(spark, tmp_path, settings):
    columns = {
        "plain time": pa.array([0], pa.timestamp("us")),
        "bytes": [b"x"],
        "nested": [{"list": [1.5]}],
    }
    write_files(tmp_path / "types", [pa.table(columns)])
    for binary_as_string in ("false", "true"):
        settings({"spark.sql.parquet.binaryAsString": binary_as_string})
        df = spark.read.parquet(str(tmp_path / "types"))
        assert parse_schema(read_file_schemas(df).first()["schema"]) == df.schema


def test_reads_only_footers_and_names_corrupt_file_in_error(spark, tmp_path):
    write_files(tmp_path / "tags", [BASE_TABLE, BASE_TABLE])
    file = tmp_path / "tags" / "1.parquet"
    df = spark.read.parquet(str(tmp_path / "tags"))
    # Deliberately zero out every byte before the footer.
    content = file.read_bytes()
    footer_size = pq.read_metadata(file).serialized_size + 8
    file.write_bytes(bytes(len(content) - footer_size) + content[-footer_size:])
    assert schemas.find_drifted_files({TAGS: df}, SCHEMAS).count() == 0
    corrupt_files([file])
    with pytest.raises(Exception, match="1.parquet is not a Parquet file"):
        schemas.find_drifted_files({TAGS: df}, SCHEMAS)
