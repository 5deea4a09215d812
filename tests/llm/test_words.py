"""Tests that word hashes are equal if and only if the words are equal, regardless of position."""

import re
from itertools import product

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from askmill.llm.words import flatten_words, hash_words

WHITESPACE = " \t\n\v\f\r"


def hashes(words: list[str]) -> list[int]:
    return hash_words(pa.array(words, pa.string()))[0].tolist()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(
            st.characters(codec="utf-8", exclude_characters=WHITESPACE),
            min_size=1,
            max_size=50,
        ),
        min_size=1,
    )
)
def test_hash_depends_only_on_the_word(words):
    batch_hashes = hashes(words)
    assert batch_hashes == [hashes([word])[0] for word in words]
    assert hash_words(pa.array(words)[1:])[0].tolist() == batch_hashes[1:]
    assert len(set(batch_hashes)) == len(set(words))


def test_hash_depends_on_every_byte_and_length():
    words = ["\0" * length for length in range(1, 70)]
    words += [
        "a" * index + "b" + "a" * (length - index - 1)
        for length in range(1, 70)
        for index in range(length)
    ]
    assert len(set(hashes(words))) == len(words)


def test_changes_in_two_chunks_of_a_word_do_not_collide():
    words = [
        f"aaaaaaa{x}aaa{y}aaa{z}"
        for x, y, z in product(map(chr, range(48, 112)), repeat=3)
    ]
    assert len(set(hashes(words))) == len(words)


def test_blank_or_empty_input_returns_no_hashes():
    assert [array.tolist() for array in hash_words(pa.array(["", " \n\t"]))] == [
        [],
        [0, 0, 0],
    ]
    assert [array.tolist() for array in hash_words(pa.array([], pa.string()))] == [
        [],
        [0],
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text(WHITESPACE + "ab\0\x08\x0e\x1f\x85\xa0", max_size=60), min_size=1),
    st.sampled_from([1, 1500]),
)
def test_splits_on_ascii_whitespace_only(texts, num_copies):
    words_per_text = [re.findall(f"[^{WHITESPACE}]+", text) for text in texts]
    column = pa.array(texts * num_copies, pa.string())
    actual_hashes, offsets = hash_words(column)
    assert (
        actual_hashes.tolist()
        == hashes([word for words in words_per_text for word in words]) * num_copies
    )
    assert offsets.tolist() == flatten_words(column)[1].tolist()
