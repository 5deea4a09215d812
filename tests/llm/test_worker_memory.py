"""Tests for worker-side caching across batches and tasks."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from askmill.llm.execution import get_worker_cached, release_memory
from askmill.llm.word_memory import WordCache

WORDS = st.builds(
    bytes.__mul__, st.sampled_from([b"a", b"\0", b"ab", b"a\0"]), st.integers(1, 25)
)


def doubled(words) -> list[bytes]:
    return [word + word[::-1] for word in words]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.lists(WORDS, unique=True, max_size=12), max_size=6))
def test_cache_returns_correct_ids_with_slot_collisions_and_long_words(batches):
    cache = WordCache(slot_bits=2)
    for words in batches:
        assert cache.ids_of(
            pa.array(words, pa.large_binary()), doubled
        ).to_pylist() == doubled(words)


def test_cached_word_is_not_reencoded():
    cache, encoded_words = WordCache(slot_bits=16), []
    for words in ([b"one", b"two"], [b"two", b"three", b"one"]):
        cache.ids_of(
            pa.array(words, pa.large_binary()),
            lambda misses: encoded_words.extend(misses) or doubled(misses),
        )
    assert encoded_words == [b"one", b"two", b"three"]


def test_worker_cache_evicts_replaced_and_unused_objects():
    first = get_worker_cached(list, "a")
    release_memory()
    assert get_worker_cached(list, "a") is first
    get_worker_cached(list, "b")
    assert (second := get_worker_cached(list, "a")) is not first
    release_memory()
    release_memory()
    assert get_worker_cached(list, "a") is not second
