"""Streaming ingestion: append answers to yearly partitions and upsert the latest version of each question."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, isnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from askmill.functions.time import extract_year, in_years
from askmill.plans.staging import TIE_BREAKERS, VERSION_ORDER
from askmill.sources.landing import YEAR
from askmill.sources.schemas import ANSWERS, QUESTIONS, SCHEMAS
from askmill.sources.warehouse import Warehouse
from askmill.streaming.arrivals import output_folder, start
from askmill.streaming.changelog import ChangeLog

LANDED_ANSWERS_PATH = f"landing/{ANSWERS}"
REJECTED_PATH = "landing/rejected"
LATEST_QUESTIONS = "latest_questions"


def land_answers(
    answers: DataFrame,
    warehouse: Warehouse,
    years: Iterable[int],
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append answers to their year partition, routing null or out-of-range dates to the rejected directory.

    Spark's file sink records each committed batch's files in a metadata log, which
    ``read_landed_answers`` uses, so a restart neither loses nor duplicates rows.
    """
    year_filter = in_years("creation_date", years)
    valid_df = answers.filter(year_filter).withColumn(
        YEAR, extract_year("creation_date")
    )
    writers = {
        LANDED_ANSWERS_PATH: valid_df.writeStream.partitionBy(YEAR),
        REJECTED_PATH: answers.filter(
            ~year_filter | isnull("creation_date")
        ).writeStream,
    }
    return [
        start(
            writer.format("parquet").option("path", output_folder(warehouse, name)),
            warehouse,
            name,
            every,
        )
        for name, writer in writers.items()
    ]


def read_landed_answers(warehouse: Warehouse) -> DataFrame:
    """Read all landed and rejected answers, with a ``folder`` column naming each row's directory."""
    schema_ddl = SCHEMAS[ANSWERS].toDDL()
    partitioned_reader = warehouse.spark.read.schema(f"{schema_ddl}, {YEAR} string")
    landed_df = partitioned_reader.parquet(
        output_folder(warehouse, LANDED_ANSWERS_PATH)
    )
    rejected_df = warehouse.spark.read.schema(schema_ddl).parquet(
        output_folder(warehouse, REJECTED_PATH)
    )
    return (
        landed_df.withColumn("folder", concat(lit(f"{YEAR}="), YEAR))
        .drop(YEAR)
        .unionByName(rejected_df.withColumn("folder", lit("rejected")))
    )


def get_question_changelog(warehouse: Warehouse) -> ChangeLog:
    """Return the changelog written by ``upsert_latest_questions``; ``current()`` has one row per question."""
    output_path = output_folder(warehouse, LATEST_QUESTIONS)
    return ChangeLog(
        warehouse.spark, output_path, keys=["id"], schema=SCHEMAS[QUESTIONS].toDDL()
    )


def upsert_latest_questions(
    questions: DataFrame,
    warehouse: Warehouse,
    years: Iterable[int],
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of questions into the changelog, keeping the latest version of each.

    Late rows affect nearly every month, so merging each batch into staging would rewrite the whole table.
    The changelog stores only the questions in each batch; merge it into staging periodically.
    The latest row per question is held in Spark's state store, so upserts need no lookup in the stored table.
    """
    version_struct = struct(*VERSION_ORDER, *TIE_BREAKERS)
    latest_df = (
        questions.filter(in_years("creation_date", years))
        .groupBy("id")
        .agg(F.max(version_struct).alias("row"))
    )
    updates_df = latest_df.select("id", "row.*").select(*SCHEMAS[QUESTIONS].names)
    writer = updates_df.writeStream.outputMode("update").foreachBatch(
        get_question_changelog(warehouse).append
    )
    return start(writer, warehouse, LATEST_QUESTIONS, every)
