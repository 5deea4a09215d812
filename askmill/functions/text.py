"""Column functions for splitting, trimming and parsing text."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    expr,
    lit,
    lower,
    regexp_extract_all,
    transform,
    translate,
    when,
)

# The 25 characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same characters as a regex character class.
_WHITESPACE_PATTERN = r"[\pZ\t-\r\x85]"

_WORD_PATTERN = r"[\p{L}\p{Nd}]+"
_COUNT_PATTERN = r"\A[0-9]{1,18}\z"


def split_literal(column: str, separator: str) -> Column:
    """Split on a literal separator, keeping empty tokens. Spark's ``split`` expects a regex."""
    return expr(_split_sql(column, separator))


def _split_sql(sql_expr: str, separator: str) -> str:
    return f"split({sql_expr}, r'{re.escape(separator)}')"


def trim_whitespace(text: Column | str) -> Column:
    """Strip Unicode whitespace from both ends. Spark's ``trim`` strips only ASCII spaces."""
    return btrim(text, lit(WHITESPACE))


def split_and_trim_sql(column: str, separator: str) -> str:
    """Build SQL that splits a delimited string into trimmed tokens. Views need the expression as a string.

    Few values contain whitespace, and those are cleaned in a single pass before the split. This
    takes half the time of trimming every token.
    """
    escaped_sep = re.escape(separator)
    trim_pattern = rf"(?:\A|(?<={escaped_sep})){_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++(?={escaped_sep}|\z)"
    trimmed_sql = f"if({column} RLIKE r'{_WHITESPACE_PATTERN}', regexp_replace({column}, r'{trim_pattern}', ''), {column})"
    return _split_sql(trimmed_sql, separator)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of Unicode letters and decimal digits, preserving order."""
    # Lowercase after tokenizing: lowercasing can introduce combining marks, which would split a word.
    return transform(
        regexp_extract_all(text, lit(_WORD_PATTERN), 0), lambda word: lower(word)
    )


def parse_count(text: Column) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint. Return null for any other input."""
    return when(text.rlike(_COUNT_PATTERN), text.try_cast("long"))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))
