"""Small source tables, all made up for the tests, that are as dirty as the jobs must tolerate.

Values come from small pools, so that repeats, ties and boundary cases are frequent.
"""

from datetime import datetime, timedelta
from random import Random

LABELS = [
    *[
        None,
        "",
        " ",
        "null",
        "starts_at",
        "Art",
        "art",
        "Art ",
        "Shared",
        "Shared",
        "a.b`c",
    ],
    *[
        "café",
        "cafe\N{COMBINING ACUTE ACCENT}",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}rt",
    ],
    *["two\r\nlines", '100% "{room}" %s $1 \\', "\N{GRINNING FACE}"],
]
# The last two times sort one way by code point and the other way in UTF-16.
TIMES = [
    *[None, "", "09:30:00", "9:30", "10:00:00", "13:00:00.5", "14:00:00"],
    *["\N{HALFWIDTH WHITE CIRCLE}", "\N{CLOCK FACE THREE OCLOCK}"],
]
USERS = [None, -5, 0, 1, 2, 3, 4, 5, 6, 7_000_000_000_001, 2**63 - 1]
MINUTES = [None, -5, 0, 1, 30, 31, 60, 180, 1440, 1441, 2**62]
CELLS = [
    *[
        None,
        "",
        " ",
        "1",
        "01",
        " 2 ",
        "1d",
        "-0",
        "+15",
        "1234567890",
        "9223372036854775808",
    ],
    *[
        "-9223372036854775808",
        ".5",
        "2.",
        ".",
        "1e3",
        "1e999",
        "NaN",
        "3,5",
        "1_000",
        "３",
        "4\n",
    ],
    *[
        "\t4",
        "9:05",
        "09:05:07",
        " 23:59 ",
        "24:00",
        "9.30",
        "7:5",
        "10:00\n",
        'say "hi", go',
    ],
    *['""', "a\\b\\", "one\r\ntwo", "cr\ronly", "\N{BYTE ORDER MARK}mark"],
    *["'); DROP TABLE schedule; --", "x" * 40_000],
]
HEADERS = [
    ["День", "Время", "Ивент"],
    ["Ивент", "Note", "День", None, "Время", ""],
    ["День", "Время", "Ивент", 'a,"b"\nc', "#sheet_id"],
    ["День", "Время ", "Ивент"],
    ["День", "День", "Время", "Ивент"],
    ["день", "Время", "Время"],
    [""],
    [],
]

# These straddle refresh minutes, the 15 minutes of a response, a week, and a skipped clock hour.
_START = datetime(2025, 3, 9, 1, 57)
TIMESTAMPS = [
    _START + timedelta(days=days, minutes=minutes, microseconds=microseconds)
    for days in (0, 7, 8)
    for minutes in (0, 5, 15, 30)
    for microseconds in (-1, 0, 250_000)
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    random = Random(seed)
    ids = list(range(len(LABELS)))
    id_pool = [None, 99, *ids]
    slot_pool = [None, 0, 1, 2, 3, 4, 5, 77]
    operations = ["upsert", "upsert", "upsert", "delete", "delete", "UPSERT"]
    outcomes = [
        None,
        "sent",
        "sent",
        "Sent",
        "blocked",
        "blocked",
        "timeout",
        "rate_limited",
    ]

    def draw(count: int, *pools: list) -> list[tuple]:
        return [tuple(random.choice(pool) for pool in pools) for _ in range(count)]

    def with_copies(rows: list[tuple]) -> list[tuple]:
        rows = rows + random.choices(rows, k=len(rows) // 5)
        return random.sample(rows, len(rows))

    def logged(rows: list[tuple]) -> list[tuple]:
        return with_copies([(number - 3, *row) for number, row in enumerate(rows)])

    sheet_rows = [
        (sheet_id, row_no, random.choices(CELLS, k=random.randint(0, 7)))
        for sheet_id in range(-1, len(HEADERS))
        for row_no in random.sample(range(2, 60), 30 if sheet_id in (0, 1, 2) else 3)
    ]
    headers = [
        (sheet_id, 1, header) for sheet_id, header in enumerate([*HEADERS, HEADERS[0]])
    ]
    rooms = [None, "", "{seminar}"]
    latencies = [None, 0, 5, 80, 9000]
    return {
        "seminars": [
            (key, title, random.choice(rooms)) for key, title in zip(ids, LABELS)
        ],
        "seminar_numbers": with_copies([(1, None), *draw(12, slot_pool[:-1], TIMES)]),
        "seminar_enrollement": with_copies(
            draw(220, USERS, id_pool[:-1], slot_pool, [None, *TIMESTAMPS])
        ),
        "enrollment_changes": logged(
            draw(200, operations, USERS[:5], id_pool[:6], slot_pool, TIMESTAMPS[:4])
        ),
        "bot_users": with_copies(
            draw(30, [*USERS[2:], 40, 41, 42], [None, "Arts", "Shard", *LABELS])
        ),
        "send_log": logged(
            draw(90, ["a", "A", ""], USERS[1:], TIMESTAMPS, outcomes, latencies)
        ),
        "counselors": list(zip(ids, reversed(LABELS))),
        "counseling": with_copies(draw(120, id_pool[:-1], TIMES, [None] * 8 + USERS)),
        "counseling_changes": logged(
            draw(250, operations, id_pool[:6], TIMES[:5], USERS[:3], TIMESTAMPS[:9])
        ),
        "sheet_cells": _make_worksheet(random),
        "schedule_sheets": [*sheet_rows, *headers],
        "schedule_live": with_copies(
            draw(40, [-1, 0, 1, 3, 8, 50], CELLS[:5], CELLS[:3], CELLS)
        ),
        "room_seats": list(
            zip(range(12), *zip(*draw(12, [*rooms, "hall"], [None, -1, 0, 1, 2])))
        ),
        "seminar_durations": [(key, random.choice(MINUTES)) for key in id_pool[1:-3]],
        "counseling_durations": [
            (key, random.choice(MINUTES)) for key in id_pool[1:-3]
        ],
    }


def _make_worksheet(random: Random) -> list[tuple]:
    marks = ["True", "True", "False", "False", "", " TRUE ", "false\n", "falſe", "x"]

    def text(row_no: int, col_no: int) -> str:
        return random.choice(
            TIMES[1:] if row_no == 1 else LABELS[1:] if col_no == 1 else marks
        )

    return [
        (row_no, col_no, text(row_no, col_no))
        for row_no in [*range(1, 20), 31]
        for col_no in [*range(1, 12), 26, 27, 55, 56, 703]
        if random.random() < 0.8
    ]
