"""List a source's input files and fingerprint them for change detection."""

import hashlib
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, xxhash64

from askmill.functions.measures import row_count


def source_identity(rows: DataFrame) -> str:
    """Return a fingerprint that changes when an input file is added, removed or rewritten.

    Hashes file paths, sizes and modification times without reading any data. A DataFrame with no input
    files is hashed by content instead. Different filters over the same files yield the same fingerprint.
    """
    if rows.inputFiles():
        rows = list_files(rows)
    # xxhash64 skips nulls, so without the null flags a value moving to an adjacent null column would go undetected.
    row_hash = xxhash64(*rows.columns, *map(isnull, rows.columns)).cast("decimal(19)")
    return hashlib.sha256(
        repr(tuple(rows.agg(row_count(), F.sum(row_hash)).first())).encode()
    ).hexdigest()


def list_files(rows: DataFrame) -> DataFrame:
    """Return a ``(path, length, modificationTime)`` row per input file, without opening any of them."""
    files_df = rows.sparkSession.read.format("binaryFile").load(
        list(map(_path, rows.inputFiles()))
    )
    return files_df.select("path", "length", "modificationTime")


def _path(uri: str) -> str:
    """Convert a file URI to a reader path by URL-decoding it and escaping glob characters."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))
