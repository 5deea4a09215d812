"""Row-level validation of posts: valid rows pass through, and invalid rows are quarantined with failure reasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, when

from askmill.sources.folder import Sources
from askmill.sources.layout import Table
from askmill.sources.schemas import ANSWERS, POST_SOURCES, QUESTIONS
from askmill.sources.warehouse import Warehouse

CLEAN = {name: Table("clean", name) for name in POST_SOURCES}
QUARANTINE = {name: Table("quarantine", name) for name in POST_SOURCES}

POST_TYPE_IDS = {QUESTIONS: 1, ANSWERS: 2}


def get_post_failure_conditions(table_name: str) -> dict[str, Column]:
    """Return a post table's failure conditions, keyed by reason. A null condition is not a failure."""
    conditions = {
        "activity_before_creation": col("last_activity_date") < col("creation_date"),
        "no_creation_date": isnull("creation_date"),
        "wrong_post_type": ~col("post_type_id").eqNullSafe(POST_TYPE_IDS[table_name]),
    }
    if table_name == QUESTIONS:
        return conditions | {"negative_views": col("view_count") < 0}
    return conditions | {"no_parent": isnull("parent_id")}


def split_valid_invalid(
    df: DataFrame, failure_conditions: dict[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows, and the invalid rows with their failure ``reasons`` in alphabetical order."""
    reasons = concat_ws(
        ",",
        *[
            when(failure_conditions[reason], reason)
            for reason in sorted(failure_conditions)
        ]
    )
    return df.filter(reasons == ""), df.filter(reasons != "").withColumn(
        "reasons", reasons
    )


def quarantine_posts(sources: Sources, warehouse: Warehouse) -> None:
    """Validate questions and answers, and overwrite their clean and quarantine tables."""
    tables = {}
    for name in POST_SOURCES:
        tables[CLEAN[name]], tables[QUARANTINE[name]] = split_valid_invalid(
            sources[name], get_post_failure_conditions(name)
        )
    warehouse.write_all(tables)


def clean_sources(sources: Sources, warehouse: Warehouse) -> Sources:
    """Return the sources with the post tables replaced by the clean tables from ``quarantine_posts``."""
    return {**sources, **{name: warehouse.read(table) for name, table in CLEAN.items()}}
