"""Question tokenization for the text models."""

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, concat_ws, regexp_replace

from askmill.functions.text import words

_HTML_MARKUP_PATTERN = r"<[^<>]*>|&#?\w+;"


def question_words() -> Column:
    """Return the distinct words in the title and full body, after stripping the body's HTML tags and entities."""
    return array_distinct(
        words(
            concat_ws(" ", "title", regexp_replace("body", _HTML_MARKUP_PATTERN, " "))
        )
    )
