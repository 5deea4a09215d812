"""Warehouse table definitions, including partitioning and clustering."""

from askmill.sources.layout import Table
from askmill.sources.schemas import ANSWERS, QUESTIONS, TAGS, USERS

# Posts are partitioned by year, as in the landing area, so individual years can be added or overwritten.
RAW = {
    QUESTIONS: Table("raw", QUESTIONS, "creation_date", period="year"),
    ANSWERS: Table("raw", ANSWERS, "creation_date", period="year"),
    USERS: Table("raw", USERS),
    TAGS: Table("raw", TAGS),
}

STAGED = {
    QUESTIONS: Table("trusted", QUESTIONS, "creation_date", ("owner_user_id", "id")),
    ANSWERS: Table(
        "trusted", ANSWERS, "creation_date", ("parent_id", "owner_user_id", "id")
    ),
    USERS: Table("trusted", USERS, "creation_date", ("id",)),
    TAGS: Table("trusted", TAGS),
}

FACT_QUESTIONS = Table(
    "marts", "fact_questions", "creation_date", ("owner_user_id", "question_id")
)
FACT_ANSWERS = Table(
    "marts", "fact_answers", "creation_date", ("owner_user_id", "question_id")
)
DIM_USERS = Table("marts", "dim_users", cluster_by=("user_id",))
DIM_TAGS = Table("marts", "dim_tags", cluster_by=("tag_id",))
BRIDGE = Table("marts", "bridge_question_tags")

# Partitioned by the month of valid_to, so merging a new snapshot does not rewrite older versions' files.
USER_HISTORY = Table(
    "marts", "dim_users_history", "valid_to", ("user_id", "valid_from")
)
TAG_HISTORY = Table("marts", "dim_tags_history", "valid_to", ("tag_id", "valid_from"))
