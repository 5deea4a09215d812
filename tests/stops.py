"""Fault injection helpers that simulate a job crashing at any one of its writes."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partialmethod

import pytest
from pyspark.sql import DataFrameWriter

from askmill.files import HadoopFileSystem


class SimulatedCrash(Exception):
    """Raised to simulate the process terminating."""


@contextmanager
def crash_at(is_fatal: Callable[[str], bool]) -> Iterator[None]:
    """Crash on the first write whose path matches ``is_fatal``, and fail all later writes before they start.

    An interrupted ``write_bytes`` call leaves half of its content; an interrupted Spark write leaves nothing.
    """
    crashed_paths = []

    def should_crash(path: str) -> bool:
        if crashed_paths:
            raise SimulatedCrash(crashed_paths[0])
        if is_fatal(path):
            crashed_paths.append(path)
        return path in crashed_paths

    def patched_write_bytes(
        fs: HadoopFileSystem,
        path: str,
        content: bytes,
        original_write=HadoopFileSystem.write_bytes,
    ) -> None:
        if should_crash(path):
            original_write(fs, path, content[: len(content) // 2])
            raise SimulatedCrash(path)
        original_write(fs, path, content)

    def patched_write_parquet(
        writer: DataFrameWriter, original_write: Callable, path: str
    ) -> None:
        if should_crash(path):
            raise SimulatedCrash(path)
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopFileSystem, "write_bytes", patched_write_bytes)
        patch.setattr(
            DataFrameWriter,
            "parquet",
            partialmethod(patched_write_parquet, DataFrameWriter.parquet),
        )
        yield


def crashes_at_write(write_index: int, job: Callable[[], object]) -> bool:
    """Run ``job`` with a crash at the zero-based ``write_index``. Return False if it finishes before that write."""
    write_counter = itertools.count()
    try:
        with crash_at(lambda path: next(write_counter) == write_index):
            job()
    except SimulatedCrash:
        return True
    return False
