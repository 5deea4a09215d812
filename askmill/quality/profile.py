"""Column-level data profiling. Each profile takes a single table scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnull,
    lit,
    posexplode,
    timestamp_micros,
    when,
)
from pyspark.sql.types import IntegralType, StructField, TimestampType

from askmill.functions.measures import null_to_zero, row_count, total

# Length of a SHA-256 hex digest. Only longer strings are worth hashing.
_DIGEST_LENGTH = 64


def profile_completeness(df: DataFrame) -> DataFrame:
    """Return each column's name, position, type and non-null count, along with the table's row count."""
    counts = df.agg(
        row_count().alias("row_count"), array(*map(count, df.columns)).alias("filled")
    )
    data_types = lit([field.dataType.simpleString() for field in df.schema])
    column_index = col("place")
    return counts.select(
        "row_count", posexplode("filled").alias("place", "filled_count")
    ).select(
        lit(df.columns)[column_index].alias("column_name"),
        (column_index + 1).cast("long").alias("column_position"),
        data_types[column_index].alias("data_type"),
        "row_count",
        "filled_count",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count, minimum and maximum.

    The minimum and maximum are values for integers and timestamps, and lengths for strings. All cells
    are unpivoted into one aggregation by column and value, so a skewed value is pre-aggregated before
    the shuffle and a column's distinct values are distributed across all tasks.
    """
    fields = df.schema.fields
    stack_args = ", ".join(
        _build_cell_sql(column_index, field)
        for column_index, field in enumerate(fields)
    )
    profile = (
        df.selectExpr(f"stack({len(fields)}, {stack_args}) AS (place, number, text)")
        .groupBy("place", "number", "text")
        .count()
        .groupBy("place")
        .agg(
            F.sum("count").alias("rows"),
            total(when(isnull("number"), col("count"))).alias("nulls"),
            count("number").alias("values"),
            F.min("number").alias("least"),
            F.max("number").alias("greatest"),
        )
    )
    column_names = lit([field.name for field in fields])
    columns_df = df.sparkSession.range(1, numPartitions=1).select(
        posexplode(column_names).alias("place", "column_name")
    )
    is_timestamp = col("column_name").isin(
        [field.name for field in fields if _is_timestamp(field)]
    )
    return columns_df.join(profile, "place", "left").select(
        "column_name",
        null_to_zero("rows").alias("row_count"),
        null_to_zero("nulls").alias("null_count"),
        null_to_zero("values").alias("distinct_count"),
        when(~is_timestamp, col("least")).alias("min_value"),
        when(~is_timestamp, col("greatest")).alias("max_value"),
        when(is_timestamp, timestamp_micros("least")).alias("earliest"),
        when(is_timestamp, timestamp_micros("greatest")).alias("latest"),
    )


def _is_timestamp(field: StructField) -> bool:
    return isinstance(field.dataType, TimestampType)


def _build_cell_sql(column_index: int, field: StructField) -> str:
    """Build SQL that normalizes a value of any type to its column index, a number for min/max, and a string."""
    quoted_name = "`" + field.name.replace("`", "``") + "`"
    if isinstance(field.dataType, IntegralType):
        return f"{column_index}, bigint({quoted_name}), string(NULL)"
    if _is_timestamp(field):
        return f"{column_index}, unix_micros({quoted_name}), string(NULL)"
    # Post bodies are most of the data. Hashing keeps them distinct at a fraction of the shuffle size.
    string_expr = f"string({quoted_name})"
    distinct_key = f"if(length({string_expr}) > {_DIGEST_LENGTH}, sha2({string_expr}, 256), {string_expr})"
    return f"{column_index}, bigint(length({string_expr})), {distinct_key}"
