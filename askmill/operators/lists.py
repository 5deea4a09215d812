"""Explode delimited string columns into rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, explode, expr

from askmill.functions.text import split_and_trim_sql


def explode_delimited(
    df: DataFrame, column: str, separator: str, output_col: str, distinct: bool = False
) -> DataFrame:
    """Replace ``column`` with ``output_col``, one row per trimmed element. A null list produces no rows.

    With ``distinct``, elements are deduplicated within each list, which needs no shuffle.
    """
    elements = expr(split_and_trim_sql(column, separator))
    if distinct:
        elements = array_distinct(elements)
    return df.withColumn(output_col, explode(elements)).drop(column)
