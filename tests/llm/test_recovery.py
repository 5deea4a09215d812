"""Test that operators return the same result when recomputed after executor loss."""

import pytest

from askmill.llm.near_duplicates import near_duplicate_groups
from askmill.llm.packing import pack_documents
from askmill.llm.substrings import remove_repeats
from tests.llm.corpus import bag, documents, replace_words, generate_text
from tests.test_recovery import simulate_executor_loss


@pytest.mark.parametrize(
    "operator", [near_duplicate_groups, remove_repeats, pack_documents]
)
def test_result_is_unchanged_after_executor_loss(spark, as_if_large, operator):
    rows = [
        (doc_id, replace_words(generate_text(doc_id % 7, 120), [doc_id], doc_id))
        for doc_id in range(60)
    ]
    result_df = operator(documents(spark, rows))
    before = bag(result_df.collect())
    simulate_executor_loss(spark)
    assert len(before) == len(rows) and bag(result_df.collect()) == before
