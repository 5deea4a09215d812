"""Lossless schema merging and type widening for files or DataFrames with schema drift.

A column's type changes when an exporter outgrows 32 bits or adds a decimal place. Spark cannot merge
such schemas, but its Parquet reader can widen values on read. Older files are therefore left unchanged
and read with the narrowest type that can represent the values of all files.
"""

from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    StructField,
    StructType,
    TimestampNTZType,
)

from askmill.sources.footers import read_file_schemas, parse_schema

# Integer digits the Parquet reader requires to widen each type to a decimal. Ordered from narrowest to widest.
_INTEGER_DIGITS = {"byte": 10, "short": 10, "integer": 10, "long": 20}
_MAX_DIGITS = 38

# Types that convert to double without loss of precision, which excludes long.
_EXACT_AS_DOUBLE = {"byte", "short", "integer", "float", "double"}

_MERGE_ERROR_CLASS = "CANNOT_MERGE_SCHEMAS"


class SchemaConflictError(TypeError):
    """Raised when a column's types have no lossless common type."""


def read_merged(reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
    """Read all Parquet files under ``paths`` in a single scan, using their ``common_schema``.

    Per-file schemas are collected only if Spark's schema merge fails, using one job over the footers.
    """
    try:
        return reader.parquet(*paths, mergeSchema=True)
    except (Py4JJavaError, PySparkException) as error:
        if _MERGE_ERROR_CLASS not in str(error):
            raise
    file_schemas_df = read_file_schemas(reader.parquet(*paths, mergeSchema=False))
    # Safe to collect: there is only one schema variant per version of the program that wrote the files.
    variants = sorted(
        file_schemas_df.groupBy("schema")
        .agg(F.min("path").alias("path"))
        .select("path", "schema")
        .collect()
    )
    return reader.schema(
        common_schema({path: parse_schema(schema_str) for path, schema_str in variants})
    ).parquet(*paths)


def common_schema(schemas: Mapping[str, StructType]) -> StructType:
    """Merge the schemas, widening each column to a common type.

    Column names match case-insensitively and keep their first-seen spelling and order. The keys of
    ``schemas`` identify each schema's source in ``SchemaConflictError`` messages.
    """
    fields: dict[str, StructField] = {}
    type_sources: dict[str, str] = {}
    for source, schema in schemas.items():
        for field in schema.toNullable():
            key = field.name.lower()
            description = f"{field.dataType.simpleString()} in {source}"
            existing_field = fields.get(key, field)
            if (
                common_type := wider_type(existing_field.dataType, field.dataType)
            ) is None:
                raise SchemaConflictError(
                    f"The column {existing_field.name} is {type_sources[key]}, but {description}."
                )
            if key not in type_sources or common_type != existing_field.dataType:
                type_sources[key] = description
            fields[key] = StructField(
                existing_field.name, common_type, metadata=existing_field.metadata
            )
    return StructType(list(fields.values()))


def wider_type(first: DataType, second: DataType) -> DataType | None:
    """Return the narrowest type that reads Parquet columns of both types losslessly, or None if there is none."""
    type_names = {first.typeName(), second.typeName()}
    if first == second:
        return first
    if type_names <= _INTEGER_DIGITS.keys():
        return max(
            first,
            second,
            key=lambda dtype: list(_INTEGER_DIGITS).index(dtype.typeName()),
        )
    if type_names <= _EXACT_AS_DOUBLE:
        return DoubleType()
    if type_names <= {*_INTEGER_DIGITS, "decimal"}:
        int_digits, scale = map(
            max,
            zip(
                _integer_and_fraction_digits(first),
                _integer_and_fraction_digits(second),
            ),
        )
        return (
            DecimalType(int_digits + scale, scale)
            if int_digits + scale <= _MAX_DIGITS
            else None
        )
    if type_names == {"date", "timestamp_ntz"}:
        return TimestampNTZType()
    if type_names == {"array"}:
        element_type = wider_type(first.elementType, second.elementType)
        return None if element_type is None else ArrayType(element_type)
    if type_names == {"struct"}:
        try:
            return common_schema({"first": first, "second": second})
        except SchemaConflictError:
            return None
    return None


def can_widen(source_type: DataType, target_type: DataType) -> bool:
    """Return whether a Parquet column of ``source_type`` can be read losslessly as ``target_type``."""
    return wider_type(source_type, target_type) == target_type


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match a compatible wider schema, filling missing columns with nulls."""
    existing_names = {name.lower() for name in df.columns}
    missing_fields = [
        field for field in schema if field.name.lower() not in existing_names
    ]
    return df.select(
        "*",
        *(lit(None).cast(field.dataType).alias(field.name) for field in missing_fields),
    ).to(schema)


def _integer_and_fraction_digits(dtype: DataType) -> tuple[int, int]:
    """Return the number of digits before and after the decimal point."""
    if isinstance(dtype, DecimalType):
        return dtype.precision - dtype.scale, dtype.scale
    return _INTEGER_DIGITS[dtype.typeName()], 0
