"""Declared schemas of the four source tables, and the range of post years stored in the warehouse."""

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

QUESTIONS = "posts_questions"
ANSWERS = "posts_answers"
USERS = "users"
TAGS = "tags"

POST_SOURCES = (QUESTIONS, ANSWERS)
SNAPSHOT_SOURCES = (USERS, TAGS)

# Historical monthly snapshots of users and tags: the source columns followed by snapshot_date.
SNAPSHOT_ARCHIVES = {USERS: "user_snapshots", TAGS: "tag_snapshots"}

YEARS = range(2008, 2023)

_BIGINT = LongType()
_TEXT = StringType()
_TIME = TimestampType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _post_schema(question_only: DataType, answer_only: DataType) -> StructType:
    """Build a post schema. Both post types share columns, but numeric columns unused by a type are strings."""
    return _schema(
        id=_BIGINT,
        title=_TEXT,
        body=_TEXT,
        accepted_answer_id=question_only,
        answer_count=question_only,
        comment_count=_BIGINT,
        community_owned_date=_TIME,
        creation_date=_TIME,
        favorite_count=question_only,
        last_activity_date=_TIME,
        last_edit_date=_TIME,
        last_editor_display_name=_TEXT,
        last_editor_user_id=_BIGINT,
        owner_display_name=_TEXT,
        owner_user_id=_BIGINT,
        parent_id=answer_only,
        post_type_id=_BIGINT,
        score=_BIGINT,
        tags=_TEXT,
        view_count=question_only,
    )


SCHEMAS = {
    QUESTIONS: _post_schema(question_only=_BIGINT, answer_only=_TEXT),
    ANSWERS: _post_schema(question_only=_TEXT, answer_only=_BIGINT),
    USERS: _schema(
        id=_BIGINT,
        display_name=_TEXT,
        about_me=_TEXT,
        age=_TEXT,
        creation_date=_TIME,
        last_access_date=_TIME,
        location=_TEXT,
        reputation=_BIGINT,
        up_votes=_BIGINT,
        down_votes=_BIGINT,
        views=_BIGINT,
        profile_image_url=_TEXT,
        website_url=_TEXT,
    ),
    TAGS: _schema(
        id=_BIGINT,
        tag_name=_TEXT,
        count=_BIGINT,
        excerpt_post_id=_BIGINT,
        wiki_post_id=_BIGINT,
    ),
}
