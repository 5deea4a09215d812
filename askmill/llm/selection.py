"""Semi and anti joins of documents against a key list, with a Bloom filter to minimize shuffling.

The key list may be too large to broadcast, so a fixed-size bitmap of its hashed keys is broadcast as a
prefilter. As the bitmap fills up, more false positives reach the exact join, but the result is unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from askmill.llm.execution import row_key, unique_column_name

# Maximum number of 64-bit words in the broadcast bitmap, one per row.
BITMAP_WORDS = 2**20


def split_by_bloom_filter(
    df: DataFrame, key: Column, lookup_df: DataFrame, lookup_key: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches of ``lookup_df`` and definite non-matches. Both keys must have the same type."""
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")
    bitmap = lookup_df.groupBy(_bitmap_word_index(lookup_key).alias(word_col)).agg(
        bit_or(_bitmap_bit_mask(lookup_key)).alias(bits_col)
    )
    might_contain = (_bitmap_word_index(key) == col(word_col)) & (
        _bitmap_bit_mask(key).bitwiseAND(col(bits_col)) != 0
    )
    return df.join(broadcast(bitmap), might_contain, "left_semi"), df.join(
        broadcast(bitmap), might_contain, "left_anti"
    )


def drop_listed_documents(documents: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Drop the documents found in the materialized ``lookup_df(doc_id, text_key)``, preserving all columns."""
    candidates_df, unmatched_df = split_by_bloom_filter(
        documents, row_key(), lookup_df, col("text_key")
    )
    return unmatched_df.union(
        join_listed_documents(candidates_df, lookup_df, "left_anti")
    )


def join_listed_documents(
    documents: DataFrame, lookup_df: DataFrame, how: str
) -> DataFrame:
    """Semi or anti join with ``lookup_df(doc_id, text_key)``, using null-safe equality on ``doc_id``."""
    key_col = unique_column_name(documents, "listed_key")
    id_col = unique_column_name(documents, "listed_id")
    join_condition = (row_key() == col(key_col)) & col("doc_id").eqNullSafe(col(id_col))
    return documents.join(
        lookup_df.select(col("text_key").alias(key_col), col("doc_id").alias(id_col)),
        join_condition,
        how,
    )


def _bitmap_word_index(key: Column) -> Column:
    return pmod(shiftright(xxhash64(key), 6), lit(BITMAP_WORDS))


def _bitmap_bit_mask(key: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), pmod(xxhash64(key), lit(64)).cast("int")
    )
