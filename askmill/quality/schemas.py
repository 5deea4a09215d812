"""Comparing every file of a table with its declared schema, in a number of jobs that the files do not change."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, sort_array
from pyspark.sql.types import StructType

from askmill.operators.frames import labelled, union_by_name
from askmill.scratch import materialize
from askmill.sources.footers import read_file_schemas, parse_schema

_FINDING_SCHEMA = (
    "column_name string, declared_type string, actual_type string, status string"
)

# A column, its declared and its actual type, and whether it is ok, missing, extra or a type_mismatch.
SchemaFinding = tuple[str, str | None, str | None, str]


def check_schemas(
    tables: Mapping[str, DataFrame], declared: Mapping[str, StructType]
) -> DataFrame:
    """One row per table and column on either side, with its types and status over all the table's files."""
    files = _files(tables)
    variants = _get_distinct_schemas(files)
    report = [
        (name, *finding)
        for name in tables
        for finding in compare_columns(
            declared[name], [parse_schema(text) for text in variants.get(name, ())]
        )
    ]
    return files.sparkSession.createDataFrame(
        report, f"table_name string, {_FINDING_SCHEMA}"
    )


def find_drifted_files(
    tables: Mapping[str, DataFrame], declared: Mapping[str, StructType]
) -> DataFrame:
    """One row per file and column that is missing, extra or of another type there: the files to mend."""
    files = materialize(_files(tables))
    faults = [
        (name, text, *finding)
        for name, texts in _get_distinct_schemas(files).items()
        for text in texts
        for finding in compare_columns(declared[name], [parse_schema(text)])
        if finding[-1] != "ok"
    ]
    by_variant = files.sparkSession.createDataFrame(
        faults, f"table_name string, schema string, {_FINDING_SCHEMA}"
    )
    return files.join(by_variant, ["table_name", "schema"]).drop("schema")


def compare_columns(
    declared: StructType, actual: Sequence[StructType]
) -> list[SchemaFinding]:
    """A finding for each column on either side. Order is ignored.

    Where the ``actual`` schemas differ, the worst is reported: a column that any of them has in
    another type, or else that any lacks.
    """
    expected = _get_column_types(declared)
    files = [_get_column_types(schema) for schema in actual]
    findings = []
    for column in dict.fromkeys(name for types in (expected, *files) for name in types):
        wanted = expected.get(column)
        found = {types.get(column) for types in files}
        worst = min(found - {wanted, None}, default=None if None in found else wanted)
        findings.append((column, wanted, worst, _get_type_status(wanted, worst)))
    return findings


def _files(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        labelled(read_file_schemas(rows), table_name=name)
        for name, rows in tables.items()
    )


def _get_distinct_schemas(files: DataFrame) -> dict[str, list[str]]:
    """Each table's distinct schemas. There is one for each version of the program that wrote its files."""
    return dict(
        files.groupBy("table_name").agg(sort_array(collect_set("schema"))).collect()
    )


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _get_type_status(declared_type: str | None, actual_type: str | None) -> str:
    if actual_type is None:
        return "missing"
    if declared_type is None:
        return "extra"
    return "ok" if declared_type == actual_type else "type_mismatch"
