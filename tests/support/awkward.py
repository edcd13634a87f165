"""Generate random input tables from small pools of edge-case values.

All data, including the malformed JSON and CSV, is synthetic.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

from tallyhouse.sources import tables

HOT_USER = 5_000_000_000
CHANNELS = [
    None,
    "",
    "search",
    "Search",
    " search",
    "social",
    "café",
    "cafe\u0301",
    "뉴스",
    "😀",
    "ﬁ",
]
FEEDBACK = [
    None,
    "",
    " edge ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "crlf\r\n",
    "\r",
    "NULL",
    "\\N",
    "#tag\t😀",
    'long, "text" ' * 2_000,
]
BOUNDARY_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 45),
    datetime(1970, 1, 1),
    datetime(2023, 1, 1),
    datetime(2023, 2, 28, 23, 30),
    datetime(2023, 3, 12),
    datetime(2023, 11, 5),
    datetime(2023, 12, 2),
    datetime(2024, 1, 1),
    datetime(2024, 1, 31),
    datetime(2024, 2, 29, 23, 30),
    datetime(2024, 3, 9, 23, 30),
    datetime(2024, 3, 31, 23, 30),
]


def generate_edge_case_tables(seed):
    """Generate edge-case rows for every input table."""
    rng = random.Random(seed)
    rows = (
        _generate_session_tables(rng)
        | _generate_answer_tables(rng)
        | _generate_name_tables(rng)
        | _generate_forecast_tables(rng)
    )
    stale_payments = (
        rows[tables.PAYMENTS][20:] + _generate_session_tables(rng)[tables.PAYMENTS][:20]
    )
    entries = [
        (answer[0], _random_timestamp(rng))
        for answer in rng.choices(rows[tables.ANSWERS_COPY], k=300)
    ]
    return rows | {tables.PAYMENTS_COPY: stale_payments, tables.ANSWER_ENTRIES: entries}


def make_forecast_body(start_date, day_temps, **extra_fields):
    """Build a JSON body with one daily entry per temperature, at noon UTC from ``start_date``."""
    noon_epoch = (start_date - date(1970, 1, 1)).days * 86_400 + 43_200
    daily = [
        {
            "dt": noon_epoch + 86_400 * day_offset,
            "temp": {"day": temp, "min": temp - 5, "max": temp + 5},
        }
        for day_offset, temp in enumerate(day_temps)
    ]
    return json.dumps({**extra_fields, "daily": daily})


def _maybe_null(rng, value, null_rate=0.06):
    return None if rng.random() < null_rate else value


def _random_user_id(rng):
    return _maybe_null(
        rng, HOT_USER if rng.random() < 1 / 3 else HOT_USER + rng.randint(-40, 40)
    )


def _random_timestamp(rng):
    offset = timedelta(
        days=rng.choice([0, 0, 0, 0, 1, 6, 7, 29, 30]),
        minutes=rng.choice([0, 0, 15, 30, 60, 90]),
        microseconds=rng.choice([0, 0, 0, 1, -1]),
    )
    return _maybe_null(rng, rng.choice(BOUNDARY_TIMESTAMPS) + offset)


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_session_tables(rng):
    def sample_session_ids(fraction):
        sampled_ids = [f"s{n}" for n in range(400) if rng.random() < fraction]
        return [
            *sampled_ids,
            *rng.choices(sampled_ids, k=25),
            *["hot"] * 9,
            None,
            None,
            "",
            "S1",
            "s1 ",
        ]

    amounts = [None, 0, -30, 10, 10, 250, 3_000_000_000]
    rows = {
        tables.SESSIONS: [
            (_random_user_id(rng), key, rng.choice(CHANNELS))
            for key in sample_session_ids(0.92)
        ],
        tables.SESSION_TIMES: [
            (key, _random_timestamp(rng)) for key in sample_session_ids(0.92)
        ],
        tables.PAYMENTS: [
            (key, rng.choice([None, True, False, False]), rng.choice(amounts))
            for key in sample_session_ids(0.3)
        ],
    }
    return {
        table: _with_duplicates(rng, table_rows) for table, table_rows in rows.items()
    }


def _generate_answer_tables(rng):
    def make_answer(id_offset):
        score = _maybe_null(rng, rng.choice([-1, 11, 99, *range(11)]))
        return (
            8_000_000_000 + id_offset,
            _random_timestamp(rng),
            score,
            _random_user_id(rng),
            rng.choice(FEEDBACK),
        )

    def corrupt_row(row):
        col_index = rng.randint(1, 4)
        return *row[:col_index], make_answer(0)[col_index], *row[col_index + 1 :]

    source_rows = [make_answer(n) for n in range(200)]
    copy_rows = [
        corrupt_row(row) if rng.random() < 0.2 else row for row in source_rows[20:]
    ]
    copy_rows += [make_answer(n) for n in range(190, 215)]
    records = [
        _random_answer_record(rng, rng.choice([make_answer(-n), *source_rows[:3]]))
        for n in range(200)
    ]
    return {
        tables.ANSWERS: source_rows,
        tables.ANSWERS_COPY: _with_duplicates(rng, copy_rows),
        tables.ANSWER_RECORDS: [
            (n // 70, n % 70 + 1, text) for n, text in enumerate(records)
        ],
    }


def _random_answer_record(rng, answer):
    def format_field(value):
        text = "" if value is None else str(value)
        needs_quotes = (
            value == "" or any(char in text for char in ',"') or rng.random() < 0.05
        )
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    edge_case_fields = [
        *[
            "+1",
            " 1",
            "1\n",
            "1.0",
            "1e3",
            "-",
            "-0",
            "007",
            "٣",
            "2147483648",
            str(2**63),
        ],
        *[
            "2023-02-29 00:00:00",
            "2023-01-01 24:00:00",
            "2023-01-01 00:00:60",
            "2023-1-1 00:00:00",
        ],
        *[
            "2023-01-01T00:00:00",
            "2023-01-01 00:00:00.1234567",
            "2023-03-12 00:30:00.5",
        ],
        *['"open', 'a"b', '"a"b', '""', '"""', "a,b", ' "a"'],
    ]
    fields = [format_field(value) for value in answer]
    if rng.random() < 0.5:
        fields[rng.randrange(5)] = rng.choice(edge_case_fields)
    record_variants = [",".join(fields), ",".join(fields[:4]), ",,,,", " ", ""]
    return rng.choices(record_variants, [40, 1, 1, 1, 1])[0]


def _generate_name_tables(rng):
    valid_lines = [
        "Ada,F",
        "ada,F",
        "Ada,M",
        " Ada,F",
        "O'Neil,M",
        '"Q",F',
        "#x,\\",
        "Sam,",
        ",",
        "",
    ]
    malformed_lines = [" ", "no comma", "a,b,c", '"a,b",F']
    headers = ["name,gender", "\ufeffname,gender", "\ufeff", "", "one field"]
    line_rows = []
    for week in range(9):
        pool = rng.sample(valid_lines, 5) + (
            [rng.choice(malformed_lines)] if rng.random() < 0.35 else []
        )
        for file_id in (2 * week, 2 * week + 1):
            file_lines = [
                rng.choice(headers),
                *rng.choices(pool, k=rng.choice([0, 6, 12])),
            ]
            day = date(2024, 1, 1) + timedelta(weeks=week)
            line_rows += [
                (file_id, line_no, day, text)
                for line_no, text in enumerate(file_lines, 1)
            ]
    rng.shuffle(line_rows)
    existing_names = [
        ("Ada", "F"),
        ("Ada", "F"),
        ("Sam", ""),
        ("Sam", None),
        (None, None),
        ("", ""),
    ]
    return {tables.NAME_LINES: line_rows, tables.NAMES: existing_names}


def _generate_forecast_tables(rng):
    def random_fetch_time():
        return datetime(2024, 2, 26, 12) + timedelta(hours=12 * rng.randrange(24))

    def random_location_id():
        return rng.choice([1, 1, 1, 2, 3, 4, rng.randint(5, 30)])

    def random_temperature():
        return rng.choice([None, math.nan, math.inf, -3.5, 0.1, 1.0, 3.5])

    fetch_times = [random_fetch_time() for _ in range(150)]
    responses = [
        (n, random_location_id(), ts, _random_forecast_body(rng, ts.date()))
        for n, ts in enumerate(fetch_times)
    ]
    existing_forecasts = [
        (
            random_location_id(),
            date(2024, 2, 22) + timedelta(days=rng.choice([-40, *range(20)])),
            *(random_temperature() for _ in range(3)),
            _maybe_null(rng, random_fetch_time()),
        )
        for _ in range(200)
    ]
    return {
        tables.RESPONSES: _with_duplicates(rng, responses),
        tables.FORECASTS: _with_duplicates(rng, existing_forecasts),
    }


def _random_forecast_body(rng, start_date):
    temps = rng.choices([-3.5, 0.1, 1, 3.5], k=rng.choice([6, 7, 7, 8, 8, 8, 16]))
    offset = rng.choice([None, 3_600, -64_800, 64_800, 64_801, 3600.5, "3600"])
    payload = json.loads(make_forecast_body(start_date, temps, timezone_offset=offset))
    entry = rng.choice(payload["daily"])
    if rng.random() < 0.25:
        entry["dt"] = rng.choice(
            [
                payload["daily"][0]["dt"],
                -1,
                entry["dt"] * 1000,
                entry["dt"] + 0.5,
                "1",
                None,
            ]
        )
    elif rng.random() < 0.15:
        entry["temp"] = rng.choice(
            [None, 5, {"day": "1", "min": 1, "max": 1}, {"day": 1}]
        )
    body = json.dumps(payload, indent=rng.choice([None, 1]))
    malformed_bodies = [
        None,
        "",
        " ",
        "null",
        "<html>",
        body[:-1],
        body + "x",
        f"[{body}]",
        '{"daily":{}}',
    ]
    return rng.choice(malformed_bodies) if rng.random() < 0.15 else body
