"""Source freshness checks."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from askmill.functions.time import elapsed_days, timestamp_literal
from askmill.operators.frames import labelled, union_by_name
from askmill.sources.folder import Sources
from askmill.sources.schemas import ANSWERS, QUESTIONS, USERS

# The timestamp column that advances whenever a row changes. Tags have none.
ACTIVITY_COLUMNS = {
    QUESTIONS: "last_activity_date",
    ANSWERS: "last_activity_date",
    USERS: "last_access_date",
}

# A monthly export that is older than this has missed a month.
MAX_AGE_DAYS = 31


def check_freshness(
    sources: Sources, run_date: date, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Report each source's latest activity before the run date, its age, and whether it is fresh enough.

    Later timestamps are counted separately, so that one bad timestamp cannot make a stale export look fresh.
    """
    cutoff = timestamp_literal(datetime.combine(run_date, time.min))

    def check_source(name: str, column: str) -> DataFrame:
        latest_activity = F.max(when(col(column) < cutoff, col(column)))
        age_days = elapsed_days(cutoff, latest_activity)
        summary = sources[name].agg(
            latest_activity.alias("latest_at"),
            age_days.alias("age_days"),
            count_if(col(column) >= cutoff).alias("later_rows"),
            (age_days <= max_age_days).eqNullSafe(True).alias("passed"),
        )
        return labelled(summary, table_name=name, column_name=column)

    return union_by_name(
        check_source(name, column) for name, column in ACTIVITY_COLUMNS.items()
    )
