import sys
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, expr, struct

from askmill.functions import text, time
from askmill.functions.measures import safe_divide
from tests.rows import at


def evaluate(spark, expression, schema, *rows):
    return [
        row[0]
        for row in spark.createDataFrame(list(rows), schema)
        .select(expression)
        .collect()
    ]


def test_elapsed_days_truncates_toward_zero(spark):
    cases = {
        ("2020-01-01 23:00", "2020-01-02 01:00"): 0,
        ("2020-01-01 00:00", "2020-01-02 00:00"): 1,
        ("2020-01-01 00:00:00.5", "2020-01-02 00:00:00.4"): 0,
        ("2020-01-03 00:00", "2020-01-01 12:00"): -1,
        # Daylight saving time starts between these timestamps in the session time zone (New York).
        ("2020-03-07 17:00", "2020-03-08 16:30"): 0,
        ("2020-01-01 00:00", None): None,
    }
    rows = [(at(start), at(end)) for start, end in cases]
    days = evaluate(
        spark, time.elapsed_days("b", "a"), "a timestamp, b timestamp", *rows
    )
    assert days == list(cases.values())


def test_elapsed_seconds_truncates_toward_zero(spark):
    start = at("2020-01-01 00:00:02")
    rows = [(start, at("2020-01-01 00:00:03.9")), (start, at("2020-01-01 00:00:00.1"))]
    assert evaluate(
        spark, time.elapsed_seconds("b", "a"), "a timestamp, b timestamp", *rows
    ) == [1, -1]


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kathmandu"])
def test_calendar_fields_use_utc_in_any_session_time_zone(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    timestamps = [
        "1969-12-31 23:59:59.999999",
        "2008-01-01 00:00",
        "2022-12-31 23:59:59.999999",
    ]
    fields = struct(time.extract_year("t"), time.month_bucket("t"), time.utc_date("t"))
    actual = evaluate(
        spark,
        fields,
        "t timestamp",
        *[(at(timestamp),) for timestamp in timestamps],
        (None,),
    )
    assert [tuple(row) for row in actual] == [
        (1969, date(1969, 12, 1), date(1969, 12, 31)),
        (2008, date(2008, 1, 1), date(2008, 1, 1)),
        (2022, date(2022, 12, 1), date(2022, 12, 31)),
        (None, None, None),
    ]


def test_month_index_round_trips_to_month_start(spark):
    rows = [(date(2019, 12, 31),), (date(2020, 1, 1),)]
    assert evaluate(
        spark, time.month_start(time.month_index("d")), "d date", *rows
    ) == [
        date(2019, 12, 1),
        date(2020, 1, 1),
    ]
    [january_index] = evaluate(spark, time.month_index("d"), "d date", rows[1])
    assert january_index == time.month_index_range(range(2020, 2021))[0]


def test_in_years_accepts_any_set_of_years(spark):
    rows = [(at(f"{year}-01-01"),) for year in range(2008, 2014)]
    actual = evaluate(
        spark, time.in_years("t", [2012, 2009, 2010]), "t timestamp", *rows, (None,)
    )
    assert actual == [False, True, True, False, True, False, None]
    assert evaluate(spark, time.in_years("t", []), "t timestamp", rows[0]) == [False]


def test_naive_datetime_is_treated_as_utc():
    assert time.as_utc(datetime(2020, 1, 1)) == datetime.fromisoformat(
        "2020-01-01T05:00+05:00"
    )


def test_whitespace_matches_unicode_white_space_property():
    # Python also treats the four information separators as whitespace; Unicode does not.
    python_whitespace = {
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if chr(code_point).isspace()
    }
    assert set(text.WHITESPACE) == python_whitespace - set("\x1c\x1d\x1e\x1f")
    assert len(text.WHITESPACE) == 25


def test_trim_strips_only_leading_and_trailing_whitespace(spark):
    zero_width_space = "\N{ZERO WIDTH SPACE}"
    rows = [
        (f"{text.WHITESPACE}a b{text.WHITESPACE}",),
        (text.WHITESPACE,),
        (f"{zero_width_space}a",),
        (None,),
    ]
    assert evaluate(spark, text.trim_whitespace("s"), "s string", *rows) == [
        "a b",
        "",
        f"{zero_width_space}a",
        None,
    ]


def test_split_treats_separator_as_literal(spark):
    rows = [("a|b||",), ("",), (None,), ("a.b",)]
    actual = evaluate(spark, text.split_literal("s", "|"), "s string", *rows)
    assert actual == [["a", "b", "", ""], [""], None, ["a.b"]]


def test_split_and_trim_strips_exactly_the_whitespace_characters(spark):
    characters = [
        chr(code_point) for code_point in range(0x3100) if chr(code_point) != "|"
    ]
    inputs = [f"{c}a{c}b{c}|{c}{c}|\N{SNAKE}{c}" for c in characters] + [
        "",
        "|",
        " " * 50_000 + "x y",
    ]
    actual = evaluate(
        spark,
        expr(text.split_and_trim_sql("s", "|")),
        "s string",
        *zip(inputs),
        (None,),
    )
    assert actual == [
        [token.strip(text.WHITESPACE) for token in value.split("|")] for value in inputs
    ] + [None]


def test_words_extracts_alphanumeric_tokens(spark):
    rows = [("Größe_2x, C++ ½ ぬぽ",), ("?!",), (None,)]
    assert evaluate(spark, text.words("s"), "s string", *rows) == [
        ["größe", "2x", "c", "ぬぽ"],
        [],
        None,
    ]


def test_ascii_lower_preserves_non_ascii_letters(spark):
    assert evaluate(spark, text.ascii_lower("s"), "s string", ("GRÖSSE",)) == ["grÖsse"]


def test_parse_count_accepts_only_ascii_digits(spark):
    cases = {
        "007": 7,
        "9" * 18: 10**18 - 1,
        "9" * 19: None,
        "12\n": None,
        "-1": None,
        "": None,
        "٣": None,
    }
    rows = [(value,) for value in cases]
    assert evaluate(spark, text.parse_count(col("s")), "s string", *rows) == list(
        cases.values()
    )


def test_safe_divide_returns_null_for_zero_denominator(spark):
    assert evaluate(spark, safe_divide("a", "b"), "a long, b long", (1, 4), (0, 0)) == [
        0.25,
        None,
    ]
