"""Queries that run the operators on the tables in a corpus directory and summarize the results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    get,
    length,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from askmill.llm import (
    collocations,
    decontamination,
    extraction,
    licenses,
    near_duplicates,
    neighbours,
    packing,
    quality,
    secrets,
    sentence_pieces,
    substrings,
    toxicity,
    whitening,
)
from askmill.llm.execution import store
from askmill.llm.license_templates import COMMON_NAME_TEMPLATES
from askmill.llm.minhash import SimilarityConfig
from askmill.llm.training import is_held_out
from askmill.sources.folder import read_source

# Embeddings are quantized to this many steps per unit before whitening, so that their sums are exact.
GRID_STEPS = 256


def license_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's detected licenses and the positions where it names the three most common ones.

    The ``base`` columns cover only those three names. ``score`` is the best match score, or 0 without a match.
    """
    scanned_df = licenses.scan_licenses(read_source(spark, corpus_dir, "documents"))
    base_matches = F.filter(
        "matches",
        lambda match: match["template"].isin(
            [template.name for template in COMMON_NAME_TEMPLATES]
        ),
    )

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    return scanned_df.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the five nearest neighbours found by cosine similarity for every 50th embedding, excluding itself."""
    embeddings = read_source(spark, corpus_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 50 == 0), k=5
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag, with the underlying evidence and priors.

    Documents have no URL, so the source is used as the host and the language as the path.
    """
    documents = read_source(spark, corpus_dir, "documents")
    model = quality.fit_quality_model(
        documents, read_source(spark, corpus_dir, "labels")
    )
    return quality.score_quality(documents, model, col("source"), col("lang")).select(
        "doc_id",
        (col("score") >= quality.QUALITY_THRESHOLD).alias("kept"),
        "score",
        "evidence",
        "host_posterior",
        "path_posterior",
        is_held_out().alias("held_out"),
    )


def packed_layout(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 2048-token sequences, with a checksum of its token ids."""
    documents = read_source(spark, corpus_dir, "documents")
    chunks_df = (
        packing.tokenize_and_split(documents)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    packed_df = packing.pack_pieces(chunks_df, packing.compute_shard_count(documents))
    return packed_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def secret_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a hash for the generic kinds.

    Spans cover the full match, so an assignment's span starts at the key name.
    """
    secrets_df = secrets.find_secrets(
        read_source(spark, corpus_dir, "documents"), with_context=True
    )
    generic_kinds = [rule.kind for rule in secrets.GENERIC_RULES]

    def filter_spans(kinds: list[str]) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secrets_df.select(
        "doc_id",
        *[
            size(filter_spans([kind])).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        sha2(format_spans(filter_spans(generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's contamination flag and its benchmark matches as ``item:start:end``.

    ``short_matches`` lists matched items that are only a few words long, too short to indicate contamination.
    """
    flagged_df = decontamination.flag_contaminated(
        read_source(spark, corpus_dir, "documents"),
        read_source(spark, corpus_dir, "benchmark"),
    )

    def format_passages(col_name: str) -> Column:
        spans = transform(
            col_name,
            lambda passage: concat_ws(":", passage.item_id, passage.start, passage.end),
        )
        return array_join(spans, ",").alias(col_name)

    n_items = size(array_distinct("passages.item_id")).cast("long")
    return flagged_df.select(
        "doc_id",
        "contaminated",
        n_items.alias("n_items"),
        format_passages("passages"),
        format_passages("short_matches"),
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's count of words in previously seen 13-grams, and a hash of the remaining text."""
    deduplicated_df = substrings.remove_repeats(
        read_source(spark, corpus_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score, the scorer used, and whether it was held out from training."""
    documents = read_source(spark, corpus_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(documents, read_source(spark, corpus_dir, "labels"))
    predicted = (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    return model.score(documents).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        lit(model.scorer).alias("scorer"),
    )


def near_duplicate_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate component (4-word shingles) and whether it is the canonical copy."""
    components_df = near_duplicates.near_duplicate_groups(
        read_source(spark, corpus_dir, "documents"), SimilarityConfig(words=4)
    )
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    return components_df.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each web page's main text and its length in code points."""
    extracted_df = extraction.extract_main_text(read_source(spark, corpus_dir, "pages"))
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def whitened_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each embedding's first four whitened components, fitted on the distinct quantized vectors.

    ``n`` is the number of distinct vectors. ``deviation`` is the exact squared distance from their mean,
    multiplied by n squared, or null on 64-bit overflow.
    """
    vector = col("embedding").cast("array<double>")
    quantized = transform(vector, lambda x: floor(x * GRID_STEPS)).alias("embedding")
    quantized_df = (
        read_source(spark, corpus_dir, "embeddings")
        .filter(whitening.is_finite(vector))
        .select("vec_id", quantized)
    )
    model = whitening.fit_whitening(
        store(quantized_df.select("embedding").distinct()), components=4
    )

    count = lit(model.count).cast("long")
    sums = lit(model.sums.tolist()).try_cast("array<long>")
    scaled_diffs = zip_with(
        "embedding", sums, lambda x, total: try_subtract(try_multiply(x, count), total)
    )
    sum_of_squares = aggregate(
        scaled_diffs,
        lit(0).cast("long"),
        lambda acc, x: try_add(acc, try_multiply(x, x)),
    )
    projected_df = model.transform(
        quantized_df.withColumn("deviation", sum_of_squares), output="embedding"
    )
    return projected_df.select(
        "vec_id", "deviation", posexplode("embedding").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        count.alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        lit(model.identity_error).alias("identity_error"),
    )


def piece_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with hashes of the token ids and the decoded text."""
    round_trip_df = sentence_pieces.encode_and_decode(
        read_source(spark, corpus_dir, "documents").select("doc_id", "text")
    )
    return round_trip_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def top_collocations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 2000 collocations per language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its left and right parts, and ``n`` is the word count.
    """
    collocations_df = collocations.find_collocations(
        read_source(spark, corpus_dir, "documents")
    )
    renamed_df = collocations_df.withColumnsRenamed(
        {"count": "a", "left": "l", "right": "r", "words": "n"}
    )
    return renamed_df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
