"""Small synthetic test corpora and the edge-case rows that every operator must handle."""

import random
import string
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from askmill.llm.execution import CHUNK_BYTES

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "words key id row hash position node site tile shard features raw vector margins calibrated toxicity "
    "label text_key variant positions result group word bits listed_key listed_id kept root noise "
    "score sheet bucket length count size phrase part carried matrix number values"
).split()


def generate_text(seed: int, length: int) -> str:
    """Generate ``length`` random words, so that texts from different seeds share no passage."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(length)
    )


def replace_words(text: str, positions: list[int], seed: int) -> str:
    """Replace the words at the given positions with random words."""
    words = text.split()
    for position, word in zip(positions, generate_text(seed, len(positions)).split()):
        words[position] = word
    return " ".join(words)


def generate_long_text(seed: int = 0) -> str:
    """Generate a text that exceeds the operators' chunk size."""
    rng = random.Random(seed)
    return " ".join(
        rng.choices(generate_text(seed + 7000, 5000).split(), k=CHUNK_BYTES // 6)
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and very long texts, null ids, a duplicate row, and an id with two texts."""
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\n "),
        (first_id + 3, generate_text(first_id, 30_000)),
        (None, generate_text(first_id + 4, 30)),
        (None, None),
        (first_id + 5, generate_text(first_id + 5, 30)),
        (first_id + 5, generate_text(first_id + 5, 30)),
        (first_id + 6, generate_text(first_id + 6, 30)),
        (first_id + 6, generate_text(first_id + 7, 30)),
        (first_id + 8, "Größe ÉTÉ 漢字 🙂 x y \x00z"),
    ]


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame coalesced to three partitions, with extra columns that conflict with operator column names."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    )


def measure_shuffle_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, object]:
    """Run an action and return its total shuffle write bytes and its result."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    return (
        sum(
            status_store.lastStageAttempt(stage_id).shuffleWriteBytes()
            for stage_id in tracked_stage_ids
        ),
        result,
    )


def bag(rows) -> list[tuple]:
    """Return the rows as tuples in a null-safe sort order, for order-insensitive comparison."""
    return sorted(map(tuple, rows), key=repr)
