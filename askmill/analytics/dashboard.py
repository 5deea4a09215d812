"""Small CSV extracts of the analytic marts, for dashboards that should not query the warehouse.

    <root>/extracts/run_date=2024-04-01/<extract>/*.csv
    <root>/extracts/latest

``latest`` points to the most recent run date whose extracts are all written, so a dashboard that
follows it never reads a partially published run. An extract's size is bounded by the date range or
a fixed row limit, regardless of data volume, so each can be written as a single file.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, isnotnull, when

from askmill.analytics.marts import (
    ANSWER_PERFORMANCE,
    QUESTION_QUALITY,
    TECHNOLOGY_TRENDS,
    USER_ENGAGEMENT,
)
from askmill.functions.measures import row_count
from askmill.operators.ranking import top_n_per_group
from askmill.parallel import run_concurrently
from askmill.sources.layout import Table
from askmill.sources.warehouse import Warehouse

TECHNOLOGIES_PER_YEAR = 20
CONTRIBUTORS_LISTED = 100

# Bucket labels keyed by inclusive lower bound: seconds for wait time, post count for activity.
WAIT_TIME_BUCKETS = {
    0: "under 10 minutes",
    600: "10 to 60 minutes",
    3_600: "1 to 24 hours",
    86_400: "1 to 7 days",
    604_800: "a week or more",
}
ACTIVITY_BUCKETS = {
    0: "no posts",
    1: "1 post",
    2: "2 to 9 posts",
    10: "10 to 99 posts",
    100: "100 or more",
}

# Standard, lossless CSV. By default Spark trims whitespace and truncates timestamps to milliseconds.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def top_technologies(trends: DataFrame) -> DataFrame:
    """Return the top tags by question count for each year."""
    order_by = [desc("question_count"), "tag_name"]
    top_tags_df = top_n_per_group(
        trends, ["creation_year"], order_by, TECHNOLOGIES_PER_YEAR
    )
    return top_tags_df.select(
        "creation_year",
        "list_position",
        "tag_name",
        "question_count",
        "share",
        "yearly_change",
    )


def monthly_quality(quality: DataFrame) -> DataFrame:
    """Return the question quality mart unchanged, as it already has one row per month."""
    return quality


def top_contributors(engagement: DataFrame) -> DataFrame:
    """Return the users with the highest total score, among those who have posted."""
    contributors_df = engagement.filter(isnotnull("first_post_at"))
    return contributors_df.orderBy(desc("total_score"), "user_id").limit(
        CONTRIBUTORS_LISTED
    )


def activity_bands(engagement: DataFrame) -> DataFrame:
    """Count users, questions and answers per activity bucket."""
    post_count = col("question_count") + col("answer_count")
    return engagement.groupBy(_bucket_label(post_count, ACTIVITY_BUCKETS)).agg(
        row_count().alias("user_count"),
        F.sum("question_count").alias("question_count"),
        F.sum("answer_count").alias("answer_count"),
    )


def answer_speed(performance: DataFrame) -> DataFrame:
    """Count questions, and those with an accepted answer, bucketed by time to first answer."""
    wait_seconds = col("first_answer_seconds")
    bucket = when(wait_seconds.isNull(), "unanswered").when(
        wait_seconds < 0, "before the question"
    )
    return performance.groupBy(
        bucket.otherwise(_bucket_label(wait_seconds, WAIT_TIME_BUCKETS)).alias("band")
    ).agg(
        row_count().alias("question_count"),
        count("accepted_answer_seconds").alias("accepted_count"),
    )


# Maps each extract name to its source mart and transform function.
EXTRACTS: dict[str, tuple[Table, Callable[[DataFrame], DataFrame]]] = {
    "top_technologies": (TECHNOLOGY_TRENDS, top_technologies),
    "monthly_quality": (QUESTION_QUALITY, monthly_quality),
    "top_contributors": (USER_ENGAGEMENT, top_contributors),
    "activity_bands": (USER_ENGAGEMENT, activity_bands),
    "answer_speed": (ANSWER_PERFORMANCE, answer_speed),
}


def publish_extracts(warehouse: Warehouse, run_date: date) -> dict[str, DataFrame]:
    """Write a run's extracts from the stored marts and return them as read back from CSV."""
    root = _root(warehouse)

    def publish_extract(name: str) -> DataFrame:
        mart, transform = EXTRACTS[name]
        return _write(
            transform(warehouse.read(mart)), f"{root}/run_date={run_date}/{name}"
        )

    published_dfs = run_concurrently(
        warehouse.spark, [partial(publish_extract, name) for name in EXTRACTS]
    )
    if run_date.isoformat() >= warehouse.files.read_text(f"{root}/latest"):
        warehouse.files.write_text(f"{root}/latest", run_date.isoformat())
    return dict(zip(EXTRACTS, published_dfs))


def delete_from_extract(
    warehouse: Warehouse, name: str, filter_fn: Callable[[DataFrame], DataFrame]
) -> int:
    """Keep only the rows ``filter_fn`` returns in every run of an extract; return the deleted row count.

    Historical extracts cannot be regenerated, so the retained rows are backed up while the file is
    overwritten. If interrupted, rerunning the same call restores the extract from that backup.
    """
    files = warehouse.files
    root = _root(warehouse)
    total_deleted = 0
    mart, transform = EXTRACTS[name]

    def has_csv_file(folder: str) -> bool:
        return any(file_name.endswith(".csv") for file_name in files.names(folder))

    for partition in files.names(root):
        extract_dir = f"{root}/{partition}/{name}"
        backup_dir = f"{root}/{partition}/_{name}"
        if not (
            source_dir := next(filter(has_csv_file, (extract_dir, backup_dir)), None)
        ):
            continue
        extract_df = _read(source_dir, like=transform(warehouse.read(mart)))
        retained_df = filter_fn(extract_df)
        deleted_count = extract_df.count() - retained_df.count()
        if source_dir == backup_dir:
            _write(retained_df, extract_dir)
        elif deleted_count:
            _write(_write(retained_df, backup_dir), extract_dir)
        if files.exists(backup_dir):
            _write(_read(extract_dir, like=extract_df).limit(0), backup_dir)
        total_deleted += deleted_count
    return total_deleted


def _root(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/extracts"


def _write(rows: DataFrame, folder: str) -> DataFrame:
    single_partition_df = rows.repartition(1).sortWithinPartitions(*rows.columns[:2])
    single_partition_df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(folder)
    return _read(folder, like=rows)


def _read(folder: str, like: DataFrame) -> DataFrame:
    # A custom nullValue lets the reader distinguish a quoted empty string from an empty field.
    return like.sparkSession.read.options(
        **_CSV_OPTIONS, multiLine="true", nullValue="\0"
    ).csv(folder, like.schema)


def _bucket_label(value: Column, bands: dict[int, str]) -> Column:
    buckets_desc = sorted(bands.items(), reverse=True)
    return coalesce(
        *[when(value >= lower_bound, label) for lower_bound, label in buckets_desc]
    ).alias("band")
