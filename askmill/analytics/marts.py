"""The analytic marts, which are stored alongside the star schema and overwritten on each run."""

from pyspark.sql import DataFrame

from askmill.analytics.posts.answers import answer_performance
from askmill.analytics.posts.questions import compute_monthly_quality
from askmill.analytics.tags.trends import technology_trends
from askmill.analytics.users.engagement import user_engagement
from askmill.plans.refresh import expose_bridge
from askmill.plans.tables import DIM_USERS, FACT_ANSWERS, FACT_QUESTIONS
from askmill.sources.layout import Table
from askmill.sources.warehouse import Warehouse

TECHNOLOGY_TRENDS = Table("marts", "technology_trends")
USER_ENGAGEMENT = Table("marts", "user_engagement")
QUESTION_QUALITY = Table("marts", "question_quality_monthly")
ANSWER_PERFORMANCE = Table("marts", "answer_performance")
WIDE_ANSWERS = Table("marts", "answers_wide")

# User dimension columns that are denormalized into the engagement mart.
USER_ATTRIBUTE_COLUMNS = ("user_id", "display_name", "reputation")


def build_marts(
    questions: DataFrame,
    tagged_questions: DataFrame,
    answers: DataFrame,
    users: DataFrame,
    years: range,
) -> dict[Table, DataFrame]:
    """Return the DataFrames for the four marts, keyed by target table."""
    return {
        TECHNOLOGY_TRENDS: technology_trends(questions, tagged_questions, years),
        USER_ENGAGEMENT: user_engagement(
            questions, answers, users.select(*USER_ATTRIBUTE_COLUMNS)
        ),
        QUESTION_QUALITY: compute_monthly_quality(questions),
        ANSWER_PERFORMANCE: answer_performance(questions, answers),
    }


def build_analytics_marts(warehouse: Warehouse, years: range) -> None:
    """Rebuild and overwrite the four marts from the stored fact, dimension and bridge tables."""
    questions_df = warehouse.read(FACT_QUESTIONS)
    # Repartition by question_id first so the deduplication and the join share one shuffle.
    bridge_df = (
        expose_bridge(warehouse)
        .select("question_id", "tag_name")
        .repartition("question_id")
    )
    tagged_df = bridge_df.distinct().join(
        questions_df.select("question_id", "creation_date"), "question_id"
    )
    answers_df = warehouse.read(FACT_ANSWERS)
    users_df = warehouse.read(DIM_USERS)
    warehouse.write_all(
        build_marts(questions_df, tagged_df, answers_df, users_df, years)
    )
