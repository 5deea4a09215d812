"""Primary key checks, and referential integrity checks for the fact and dimension tables."""

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from askmill.functions.measures import total
from askmill.operators.frames import labelled, union_by_name
from askmill.sources.schemas import ANSWERS, QUESTIONS, TAGS, USERS

RAW_KEYS = (
    (QUESTIONS, "id"),
    (ANSWERS, "id"),
    (USERS, "id"),
    (TAGS, "id"),
    (TAGS, "tag_name"),
)

_TARGET_MARKER = -1


class KeyColumn(NamedTuple):
    """A table's key column. If ``scope`` is set, the two columns form a composite key."""

    table: str
    column: str
    scope: str | None = None


class ForeignKey(NamedTuple):
    """A constraint that every value of ``source`` exists in ``target``."""

    source: KeyColumn
    target: KeyColumn


FACT_FOREIGN_KEYS = {
    "question_owner": ForeignKey(
        KeyColumn(QUESTIONS, "owner_user_id"), KeyColumn(USERS, "user_id")
    ),
    "question_editor": ForeignKey(
        KeyColumn(QUESTIONS, "last_editor_user_id"), KeyColumn(USERS, "user_id")
    ),
    "answer_owner": ForeignKey(
        KeyColumn(ANSWERS, "owner_user_id"), KeyColumn(USERS, "user_id")
    ),
    "answer_editor": ForeignKey(
        KeyColumn(ANSWERS, "last_editor_user_id"), KeyColumn(USERS, "user_id")
    ),
    "answer_question": ForeignKey(
        KeyColumn(ANSWERS, "question_id"), KeyColumn(QUESTIONS, "question_id")
    ),
    "accepted_answer": ForeignKey(
        KeyColumn(QUESTIONS, "accepted_answer_id"), KeyColumn(ANSWERS, "answer_id")
    ),
    "accepted_own_answer": ForeignKey(
        KeyColumn(QUESTIONS, "accepted_answer_id", scope="question_id"),
        KeyColumn(ANSWERS, "answer_id", scope="question_id"),
    ),
}


def check_primary_key(df: DataFrame, column: str) -> DataFrame:
    """Return one row with a key column's null and duplicate counts. The check passes if both are zero."""
    is_not_null = isnotnull("key")
    occurrences = col("count")
    counts = (
        df.groupBy(col(column).alias("key"))
        .count()
        .agg(
            total(occurrences).alias("row_count"),
            total(when(~is_not_null, occurrences)).alias("null_count"),
            count_if(is_not_null & (occurrences > 1)).alias("repeated_values"),
            total(when(is_not_null, occurrences - 1)).alias("surplus_rows"),
        )
    )
    return counts.withColumn(
        "passed", (counts.null_count == 0) & (counts.repeated_values == 0)
    )


def check_raw_keys(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check each raw table's ID, plus the tag name, which is the bridge table's join key."""
    return union_by_name(
        labelled(
            check_primary_key(raw_tables[table], column),
            table_name=table,
            column_name=column,
        )
        for table, column in RAW_KEYS
    )


def check_foreign_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Mapping[str, ForeignKey]
) -> DataFrame:
    """Return one row per foreign key, counting the orphan rows that have no match in the target.

    Rows with a null foreign key are skipped. Each table is scanned once, and source and target keys are
    aggregated by value in one shuffle, so neither hot keys nor duplicate target keys are a problem.
    """
    targets = list(dict.fromkeys(fk.target for fk in foreign_keys.values()))
    key_structs = defaultdict(list)
    for index, target in enumerate(targets):
        key_structs[target.table].append(_mark(target, index, _TARGET_MARKER))
    for index, fk in enumerate(foreign_keys.values()):
        key_structs[fk.source.table].append(
            _mark(fk.source, targets.index(fk.target), index)
        )

    role = col("role")
    reference_counts = [
        struct(lit(name).alias("relationship"), count_if(role == index).alias("rows"))
        for index, name in enumerate(foreign_keys)
    ]
    by_value = (
        union_by_name(
            tables[table].select(inline(array(*structs)))
            for table, structs in key_structs.items()
        )
        .filter(isnotnull("value"))
        .groupBy("target", "scope", "value")
        .agg(
            bool_or(role == _TARGET_MARKER).alias("known"),
            array(*reference_counts).alias("uses"),
        )
    )
    is_orphan = ~col("known") | isnull("scope")
    references = by_value.select(
        when(is_orphan, col("value")).alias("orphan"), inline("uses")
    ).filter("rows > 0")
    # Ensure that a foreign key with no referencing rows still appears in the output.
    placeholders = references.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(foreign_keys))).alias("relationship")
    )
    counts = (
        references.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("relationship")
        .agg(
            total("rows").alias("checked_rows"),
            total(when(isnotnull("orphan"), col("rows"))).alias("orphan_rows"),
            count_distinct("orphan").alias("orphan_values"),
        )
    )
    return counts.withColumn("passed", counts.orphan_rows == 0)


def check_relationships(
    questions: DataFrame, answers: DataFrame, users: DataFrame
) -> DataFrame:
    """Check every foreign key of the two fact tables."""
    return check_foreign_keys(
        {QUESTIONS: questions, ANSWERS: answers, USERS: users}, FACT_FOREIGN_KEYS
    )


def _mark(key: KeyColumn, target_index: int, role: int) -> Column:
    """Build a struct of ``key``'s value, tagged with ``role``: ``_TARGET_MARKER`` or a foreign key's index."""
    scope = col(key.scope) if key.scope else lit(0)
    return struct(
        lit(target_index).alias("target"),
        scope.alias("scope"),
        col(key.column).alias("value"),
        lit(role).alias("role"),
    )
