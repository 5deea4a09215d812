"""End-to-end tests for the corpus pipeline. The toxic text and the credential are synthetic test data."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from askmill.llm.execution import store
from askmill.llm.tokens import TOKEN_DTYPE
from askmill.scratch import get_shared_folder
from tests.llm.corpus import (
    bag,
    documents,
    replace_words,
    generate_long_text,
    edge_case_rows,
    generate_text,
)
from tests.llm.test_packing import ids_of

BENCHMARK_ITEM = generate_text(500, 40)
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(40)]
TOXIC_DOCS = [
    (doc_id, f"{generate_text(doc_id, 50)} you stupid idiot")
    for doc_id in range(100, 130)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1]),
    (201, replace_words(CLEAN_DOCS[1][1], [50], 201)),
]
CONTAMINATED_DOCS = [(300, f"{generate_text(300, 30)} {BENCHMARK_ITEM}")]
SECRET, MASKED = (
    (400, f"{generate_long_text()} password: {value}")
    for value in ("not-a-real-one", "[SECRET]")
)


def write_corpus(spark, corpus_dir, rows: list[tuple]) -> str:
    docs_df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(doc_id, 0) for doc_id, _ in CLEAN_DOCS] + [
        (doc_id, 1) for doc_id, _ in TOXIC_DOCS
    ]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_each_stage_produces_expected_rows(spark, tmp_path):
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [
            *CLEAN_DOCS,
            *TOXIC_DOCS,
            *DUPLICATE_DOCS,
            *CONTAMINATED_DOCS,
            SECRET,
            *edge_case_rows(),
        ],
    )
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    distinct_edge_cases = set(edge_case_rows())
    expected = [
        [*CLEAN_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS, SECRET, *edge_case_rows()],
        [*CLEAN_DOCS, *CONTAMINATED_DOCS, SECRET, *distinct_edge_cases],
        [*CLEAN_DOCS, SECRET, *distinct_edge_cases],
        [*CLEAN_DOCS, MASKED, *distinct_edge_cases],
    ]
    for (_, stage), expected_rows in zip(corpus_pipeline.STAGES, expected):
        result_df = store(stage(spark, docs_df, corpus_dir))
        assert result_df.dtypes == docs_df.dtypes
        assert bag(result_df.select("doc_id", "text").collect()) == bag(expected_rows)
        assert result_df.filter(~col("n_chars").eqNullSafe(length("text"))).isEmpty()
        docs_df = result_df

    pieces = corpus_pipeline.pack(spark, docs_df, corpus_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        len(ids_of(text)) for _, text in expected[-1]
    )
    masked_ids = b"".join(
        piece.ids for piece in sorted(piece for piece in pieces if piece.doc_id == 400)
    )
    assert np.frombuffer(masked_ids, TOKEN_DTYPE).tolist() == ids_of(MASKED[1])


@pytest.mark.parametrize(
    ("rows", "kept"), [([], set()), ([*CLEAN_DOCS[:2], *DUPLICATE_DOCS], {0, 1})]
)
def test_full_run_cleans_up_all_but_two_directories(spark, tmp_path, rows, kept):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    dirs_before = set(shared_dir.glob("askmill-step-*")), set(
        shared_dir.glob("askmill-corpus-*/*")
    )
    assert {
        piece.doc_id
        for piece in corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, rows)
        ).collect()
    } == kept
    assert set(shared_dir.glob("askmill-step-*")) == dirs_before[0]
    assert len(set(shared_dir.glob("askmill-corpus-*/*")) - dirs_before[1]) == 2
