"""Small synthetic source tables with deliberately dirty data for edge-case tests.

Values are sampled from short lists, so that ties, duplicates, nulls and exact boundary values are common.
The data is skewed: one user, one question and one tag each account for a large share of the rows.
"""

import random
from datetime import date, timedelta

from tests.rows import answer, at, question, tag, user

TIMESTAMPS = [
    at(text)
    for text in (
        "2007-12-31 23:59:59.999999",
        "2008-01-01 00:00:00",
        "2009-06-30 23:45:00",
        "2015-03-15 11:59:59.999999",
        "2015-03-15 12:00:00",
        "2016-02-09 23:59:59.999999",
        "2016-02-10 00:00:00",
        "2018-12-31 22:30:00",
        "2019-03-10 06:30:00",
        "2020-02-29 23:30:00",
        "2021-11-07 05:30:00",
        "2022-09-30 23:59:59.999999",
        "2022-12-31 23:59:59.999999",
        "2023-01-01 00:00:00",
    )
]
_MICROSECOND = timedelta(microseconds=1)
_BOUNDARY_DURATIONS = [
    timedelta(minutes=30),
    timedelta(hours=1),
    timedelta(days=1),
    timedelta(hours=720),
]
TIME_OFFSETS = [
    timedelta(0),
    -_MICROSECOND,
    timedelta(hours=-36),
    timedelta(seconds=1.5),
    timedelta(days=2),
    *(
        boundary + delta
        for boundary in _BOUNDARY_DURATIONS
        for delta in (-_MICROSECOND, timedelta(0), _MICROSECOND)
    ),
]

TAG_NAMES = [
    "python",
    "c++",
    "c#",
    ".net",
    "go",
    "größe",
    "\N{SNAKE}",
    "\N{FULLWIDTH TILDE}",
    "Zig",
    "sql",
]
PADDED_TAG_TOKENS = ["\tgo\n", "\N{NO-BREAK SPACE}c#\N{IDEOGRAPHIC SPACE}"]
EDGE_CASE_TAG_TOKENS = ["", "Python", "GRÖSSE", "nosuch", *PADDED_TAG_TOKENS, "<a><b>"]
NON_ASCII_TITLES = ["ÉTÉ été x_y", "\N{SNAKE}?", "\N{FULLWIDTH TILDE}"]
TITLES = [None, "", "Why?", "why? ", "How to sort 2 lists", *NON_ASCII_TITLES]
BODIES = [
    None,
    "",
    "<p>sort it</p><pre><code>x()</code></pre>",
    "<CODE>" + "y" * 193,
    "\N{SNAKE}" * 199,
    "z" * 200,
    "z" * 499 + "a",
    "z" * 499 + "b",
]
EDGE_CASE_NUMERIC_STRINGS = [
    "12\n",
    " 3",
    "-4",
    "9" * 18,
    "9" * 19,
    "\N{FULLWIDTH DIGIT ONE}",
]
COUNT_STRINGS = [None, None, "", "0", "007", "n/a", *EDGE_CASE_NUMERIC_STRINGS]
LOCATIONS = [None, "", " \t", "Köln", " KÖLN\N{EM SPACE}", "Oslo, Land", "(Unknown)"]
SNAPSHOT_DATES = [
    date(2023, 12, 1),
    date(2024, 2, 1),
    date(2024, 2, 15),
    date(2024, 3, 1),
]

QUESTION_IDS = [-5, 0, *range(2**40, 2**40 + 110)]
OWNER_IDS = [None, 999, *[1] * 12, *range(-1, 22)]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    questions = _generate_questions(rng)
    answers = _generate_answers(rng, questions)
    accepted_answer_ids = {
        question_id: rng.choice(
            [None, 0, rng.choice(answers)["id"], *answer_ids, *answer_ids]
        )
        for question_id in QUESTION_IDS
        for answer_ids in [
            [row["id"] for row in answers if row["parent_id"] == question_id][:2]
        ]
    }
    questions = [
        row | {"accepted_answer_id": accepted_answer_ids[row["id"]]}
        for row in questions
    ]
    tag_names = [*TAG_NAMES, "python", None, None, " go", "unused"]
    return {
        "questions": questions,
        "answers": answers,
        "users": [_generate_user(rng, user_id) for user_id in range(-1, 25)],
        "tags": [
            _generate_tag(rng, *id_and_name) for id_and_name in enumerate(tag_names)
        ],
        "user_snapshots": _generate_snapshots(
            rng, lambda user_id: _generate_user(rng, user_id), range(2, 28)
        ),
        "tag_snapshots": _generate_snapshots(
            rng,
            lambda tag_id: _generate_tag(rng, tag_id, rng.choice(tag_names)),
            range(18),
        ),
    }


def _random_offset_timestamp(rng: random.Random, timestamp):
    return (
        timestamp + rng.choice(TIME_OFFSETS)
        if timestamp and rng.random() > 0.1
        else None
    )


def _generate_post_columns(rng: random.Random, created_at) -> dict:
    return {
        "body": rng.choice(BODIES),
        "score": rng.choice([None, -3, 0, 0, 1, 2, 2**33]),
        "owner_user_id": rng.choice(OWNER_IDS),
        "last_editor_user_id": rng.choice([None, *OWNER_IDS]),
        "last_edit_date": rng.choice([None, _random_offset_timestamp(rng, created_at)]),
        "community_owned_date": rng.choice([None, None, created_at]),
    }


def _generate_questions(rng: random.Random) -> list[dict]:
    """Generate question rows with a well-defined latest version for each id.

    Rows that share an id are either exact duplicates or differ in a version-ordering column.
    """
    rows_by_version = {}
    for question_id in [
        *QUESTION_IDS,
        *rng.choices(QUESTION_IDS, k=50),
        *[QUESTION_IDS[5]] * 40,
    ]:
        created_at = rng.choice(
            [
                None,
                *TIMESTAMPS,
                *TIMESTAMPS,
                _random_offset_timestamp(rng, rng.choice(TIMESTAMPS)),
            ]
        )
        tag_tokens = rng.choices(
            ["python"] * 4 + TAG_NAMES + EDGE_CASE_TAG_TOKENS,
            k=rng.choice([0, 1, 2, 3, 4, 12]),
        )
        row = question(
            question_id,
            created_at,
            rng.choice(
                [
                    _random_offset_timestamp(rng, created_at),
                    at("2019-06-01"),
                    at("2024-03-15"),
                ]
            ),
            title=rng.choice(TITLES),
            tags=rng.choice([None, *["|".join(tag_tokens)] * 9]),
            view_count=rng.choice([None, -1, 5, 5, 80]),
            answer_count=rng.choice([None, 0, 1, 2]),
            post_type_id=rng.choice([None, 2, *[1] * 10]),
            **_generate_post_columns(rng, created_at),
        )
        version_columns = (
            "id",
            "last_activity_date",
            "last_edit_date",
            "score",
            "view_count",
            "title",
        )
        rows_by_version[tuple(row[column] for column in version_columns)] = row
    return _with_duplicates(rng, list(rows_by_version.values()))


def _generate_answers(rng: random.Random, questions: list[dict]) -> list[dict]:
    in_range_questions = [
        row for row in questions if row["creation_date"] in TIMESTAMPS[1:-1]
    ]
    rows = []
    for _ in range(300):
        parent_question = rng.choice(
            [in_range_questions[0], rng.choice(questions), rng.choice(questions)]
        )
        created_at = _random_offset_timestamp(rng, parent_question["creation_date"])
        rows.append(
            answer(
                rng.randrange(-3, 600),
                rng.choice([None, 12345, *[parent_question["id"]] * 20]),
                created_at,
                rng.choice(
                    [_random_offset_timestamp(rng, created_at), at("2022-10-01")]
                ),
                view_count=rng.choice(COUNT_STRINGS),
                post_type_id=rng.choice([None, 1, *[2] * 10]),
                **_generate_post_columns(rng, created_at),
            )
        )
    rescored_rows = [
        row | {"score": rng.choice([None, 1, 7])} for row in rng.choices(rows, k=25)
    ]
    return _with_duplicates(rng, rows + rescored_rows)


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=20) + [rows[3]] * 15
    rng.shuffle(rows)
    return rows


def _generate_user(rng: random.Random, user_id: int) -> dict:
    return user(
        user_id,
        (
            rng.choice([None, at("1969-12-31 23:59:59.5"), *TIMESTAMPS])
            if user_id % 2
            else TIMESTAMPS[2]
        ),
        display_name=rng.choice(["Ann", "Ann", "Ann", "ann ", "", None]),
        location=rng.choice(LOCATIONS) if user_id % 3 else "Köln",
        reputation=rng.choice([None, -2, 1, 1, 1, 1, 5000]),
        age=rng.choice([None, None, ""]),
    )


def _generate_tag(rng: random.Random, tag_id: int, name: str | None) -> dict:
    return tag(tag_id, name, count=rng.choice([None, 0, 3, 3]))


def _generate_snapshots(rng: random.Random, make_row, entity_ids: range) -> list[dict]:
    return [
        make_row(entity_id) | {"snapshot_date": snapshot_date}
        for snapshot_date in SNAPSHOT_DATES
        for entity_id in entity_ids
        if rng.random() > 0.2
    ]
