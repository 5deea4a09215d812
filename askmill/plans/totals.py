"""Control totals: row counts and sums used to validate a run's output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_distinct, lit

from askmill.functions.measures import row_count, total
from askmill.operators.frames import labelled, union_by_name
from askmill.plans.refresh import MART_MODELS, expose_bridge
from askmill.plans.tables import (
    BRIDGE,
    DIM_TAGS,
    DIM_USERS,
    FACT_ANSWERS,
    FACT_QUESTIONS,
    RAW,
    STAGED,
)
from askmill.sources.schemas import ANSWERS, QUESTIONS, TAGS, USERS
from askmill.sources.warehouse import Warehouse

# The column summed for each table's control total.
MEASURE_COLUMNS = {
    QUESTIONS: "score",
    ANSWERS: "score",
    USERS: "reputation",
    TAGS: "count",
    FACT_QUESTIONS.name: "score",
    FACT_ANSWERS.name: "score",
    DIM_USERS.name: "reputation",
    DIM_TAGS.name: "tag_count",
}


def control_totals(
    df: DataFrame, table_name: str, *group_by: Column | str
) -> DataFrame:
    """Compute the row count, distinct ID count (first column) and measure sum, overall or per group."""
    measure_sum = (
        total(MEASURE_COLUMNS[table_name])
        if table_name in MEASURE_COLUMNS
        else lit(None).cast("long")
    )
    totals = df.groupBy(*group_by).agg(
        row_count().alias("row_count"),
        count_distinct(df.columns[0]).alias("distinct_ids"),
        measure_sum.alias("measure_sum"),
    )
    return labelled(totals, table_name=table_name)


def mart_totals(warehouse: Warehouse) -> DataFrame:
    """Compute control totals for the two fact tables and the two dimension tables."""
    return union_by_name(
        control_totals(warehouse.read(table), table.name) for table in MART_MODELS
    )


def warehouse_totals(warehouse: Warehouse) -> DataFrame:
    """Compute control totals for every table built by a refresh, labelled by layer."""
    tables = {
        table: warehouse.read(table)
        for table in (*RAW.values(), *STAGED.values(), *MART_MODELS)
    }
    tables[BRIDGE] = expose_bridge(warehouse)
    return union_by_name(
        labelled(control_totals(df, table.name), layer=table.layer)
        for table, df in tables.items()
    )
