"""Run user-supplied SQL against the warehouse with partition pruning."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, lit, regexp_replace

from askmill.catalog import register_tables
from askmill.functions.measures import row_count, total
from askmill.functions.time import in_range
from askmill.operators.frames import union_by_name
from askmill.plans.tables import FACT_ANSWERS, FACT_QUESTIONS
from askmill.sources.identity import list_files
from askmill.sources.scans import query_in_database
from askmill.sources.warehouse import Warehouse

FACTS = (FACT_QUESTIONS, FACT_ANSWERS)

# Half-open interval [start, end). Naive datetimes are interpreted as UTC.
TimeRange = tuple[datetime, datetime]

_SCAN_COST_SCHEMA = (
    "layer string, table_name string, folders long, files long, bytes long"
)


def run_sql(
    warehouse: Warehouse,
    statement: str,
    time_range: TimeRange | None = None,
    time_zone: str | None = None,
) -> DataFrame:
    """Run a SQL statement against the warehouse. Unqualified table names resolve to the marts database.

    Each table's month or year partitions are pruned using the query's predicates on its time column:
    comparisons with constants and filters on calendar fields. Calendar fields and timestamp literals are
    evaluated in ``time_zone``, which defaults to the session time zone. If ``time_range`` is given, both
    fact tables are filtered to rows created in that range, however the query references them. Session
    state is left unchanged, so statements do not affect one another.
    """
    query_df = _build_query(warehouse, statement, time_range, time_zone)
    return (
        warehouse.spark.sql(statement)
        if query_df is None
        else warehouse.prune(query_df)
    )


def scan_costs(
    warehouse: Warehouse,
    statement: str,
    time_range: TimeRange | None = None,
    time_zone: str | None = None,
) -> DataFrame:
    """Count the partitions, files and bytes that ``run_sql`` would scan per table, without running the query.

    Byte counts are full file sizes; the query itself reads only the columns it needs.
    """
    if (query_df := _build_query(warehouse, statement, time_range, time_zone)) is None:
        raise ValueError("Only a query has scan costs.")
    partition_dir = regexp_replace("path", "[^/]*$", "")
    cost_dfs = [
        list_files(warehouse.browse(table).filter(partition_filter)).agg(
            lit(table.layer).alias("layer"),
            lit(table.name).alias("table_name"),
            count_distinct(partition_dir).alias("folders"),
            row_count().alias("files"),
            total("length").alias("bytes"),
        )
        for table, partition_filter in warehouse.needed_periods(query_df).items()
    ]
    return (
        union_by_name(cost_dfs)
        if cost_dfs
        else warehouse.spark.createDataFrame([], _SCAN_COST_SCHEMA)
    )


def _build_query(
    warehouse: Warehouse,
    statement: str,
    time_range: TimeRange | None,
    time_zone: str | None,
) -> DataFrame | None:
    register_tables(warehouse)
    query_df = query_in_database(
        warehouse.spark, statement, warehouse.database(FACT_QUESTIONS.layer), time_zone
    )
    if time_range is None:
        return query_df
    if query_df is None:
        raise ValueError("A time range can limit only a query.")
    return warehouse.restrict(
        query_df, {fact: in_range(fact.time_column, *time_range) for fact in FACTS}
    )
