"""Checks that a table's files are clustered for efficient key lookups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, input_file_name, struct

from askmill.functions.measures import row_count
from askmill.sources.layout import Table
from askmill.sources.warehouse import Warehouse


def audit_clustering(warehouse: Warehouse, table: Table) -> DataFrame:
    """Count the rows, files and overlapping files in each partition of a clustered table.

    A file overlaps if its minimum key is below the maximum key of a preceding file, so a key lookup has to
    open both. Without overlaps, a lookup opens one file per partition. Only the key columns are read.
    """
    cluster_key = struct(*table.cluster_by)
    partition_columns = table.partition_columns
    keys = warehouse.browse(table).select(
        *partition_columns, cluster_key.alias("key"), input_file_name().alias("file")
    )
    file_stats = keys.groupBy(*partition_columns, "file").agg(
        row_count().alias("rows"),
        F.min("key").alias("least"),
        F.max("key").alias("greatest"),
    )
    preceding = (
        Window.partitionBy(*partition_columns)
        .orderBy("least", "greatest")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        file_stats.withColumn(
            "overlaps", col("least") < F.max("greatest").over(preceding)
        )
        .groupBy(*partition_columns)
        .agg(
            F.sum("rows").alias("row_count"),
            row_count().alias("file_count"),
            F.max("rows").alias("largest_file_rows"),
            count_if("overlaps").alias("overlapping_files"),
        )
    )
