"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing ``labels``
and ``benchmark``, and processes the full output of the previous stage. Every stage except the last
preserves its input columns, whatever their names. In all stages, null text is treated as an empty
string, text is evaluated without truncation, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from askmill.llm.decontamination import remove_contaminated
from askmill.llm.execution import store
from askmill.llm.near_duplicates import remove_near_duplicates
from askmill.llm.packing import pack_documents
from askmill.llm.secrets import redact_secrets
from askmill.llm.toxicity import fit_toxicity, remove_toxic
from askmill.scratch import new_scratch_folder, scratch_scope
from askmill.sources.folder import read_source


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it predicts as toxic."""
    return remove_toxic(docs, fit_toxicity(docs, read_source(spark, sf_dir, "labels")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% 5-word shingle overlap), keeping the lowest ID per group."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with a few edits."""
    return remove_contaminated(docs, read_source(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` if present. No documents are dropped."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    text_length = length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn("n_chars", coalesce(text_length, "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs, their checksum, and its position in a sequence."""
    return pack_documents(docs).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    Output alternates between two directories and each stage's temporary files are deleted when it
    finishes, so at most two copies of the corpus exist at a time.
    """
    docs = read_source(spark, sf_dir, "documents")
    scratch_dir = new_scratch_folder(spark, "corpus")
    for stage_index, (_, stage) in enumerate(STAGES):
        with scratch_scope():
            docs = store(
                stage(spark, docs, sf_dir), folder=f"{scratch_dir}/{stage_index % 2}"
            )
    return docs
