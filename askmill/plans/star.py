"""Facts and dimensions for reports, read from a warehouse or computed directly from the sources."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from askmill.plans import marts
from askmill.plans.journal import get_latest_years
from askmill.plans.staging import latest_questions
from askmill.plans.tables import DIM_TAGS, DIM_USERS, FACT_ANSWERS, RAW, STAGED
from askmill.sources.folder import read_raw_layer_rows
from askmill.sources.schemas import ANSWERS, QUESTIONS, TAGS, USERS, YEARS
from askmill.sources.warehouse import Warehouse

# A source directory path or a refreshed warehouse.
DataOrigin = str | Warehouse


class StarSchema:
    """Lazy DataFrames of the site's current questions, answers, users and tags.

    Given a warehouse, this reads its stored tables. Given a source directory, it applies the same
    models on the fly, which persists nothing but repeats question deduplication for every report.
    """

    def __init__(self, spark: SparkSession, origin: DataOrigin):
        self._spark = spark
        self._origin = origin
        self._stored = isinstance(origin, Warehouse)
        self._opened: dict[str, DataFrame] = {}

    def questions(self, *columns: str, **derived_columns: Column) -> DataFrame:
        """Return one row per question with ``question_id`` and the given staging and derived columns."""
        if self._stored:
            staged_df = self._origin.read(STAGED[QUESTIONS])
            questions_df = staged_df.withColumns(derived_columns).select(
                "id", *columns, *derived_columns
            )
        else:
            questions_df = latest_questions(
                self.raw(QUESTIONS), ["id", *columns], **derived_columns
            )
        # Spark infers this filter for joins on the id. Applying it explicitly gives every use of the
        # DataFrame in a report the same plan, so Spark scans and shuffles the questions only once.
        return questions_df.filter(isnotnull("id")).withColumnRenamed(
            "id", "question_id"
        )

    def tagged_questions(self, *columns: str) -> DataFrame:
        """Return ``tag_name``, ``question_id`` and the given columns per question and distinct known tag."""
        return marts.explode_question_tags(self.questions("tags", *columns), self.tags)

    def posts(self, *columns: str) -> DataFrame:
        """Return the union of questions and answers with ``is_question`` and the given shared columns."""
        questions_df = self.questions(*columns).select(
            lit(True).alias("is_question"), *columns
        )
        return questions_df.union(self.answers.select(lit(False), *columns))

    @cached_property
    def years(self) -> range:
        """The post years covered by the warehouse's latest refresh, or the default range for a source directory."""
        return get_latest_years(self._origin) if self._stored else YEARS

    @cached_property
    def answers(self) -> DataFrame:
        """The answer fact table."""
        if self._stored:
            return self._origin.read(FACT_ANSWERS)
        return marts.fact_answers(self.staged_answers)

    @cached_property
    def staged_answers(self) -> DataFrame:
        """The answer rows with all their source columns."""
        return self._origin.read(STAGED[ANSWERS]) if self._stored else self.raw(ANSWERS)

    @cached_property
    def users(self) -> DataFrame:
        """The user dimension."""
        return (
            self._origin.read(DIM_USERS)
            if self._stored
            else marts.dim_users(self.raw(USERS))
        )

    @cached_property
    def tags(self) -> DataFrame:
        """The tag dimension."""
        return (
            self._origin.read(DIM_TAGS)
            if self._stored
            else marts.dim_tags(self.raw(TAGS))
        )

    def raw(self, name: str) -> DataFrame:
        """Return a raw-layer table: the landed rows before deduplication."""
        if self._stored:
            return self._origin.read(RAW[name])
        if name not in self._opened:
            self._opened[name] = read_raw_layer_rows(self._spark, self._origin, name)
        return self._opened[name]
