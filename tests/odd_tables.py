"""Small edge-case tables with nulls, duplicates, ties, boundary values and one skewed key.

All data is synthetic, including the malformed CSV lines and payloads.
"""

import csv
import io
import random
from datetime import UTC, datetime, timedelta

from atalaya.schemas import THEFT_REPORT_SCHEMA
from tests.support import make_message

CAPITAL = ("CENTRO", "BOGOTÁ D.C.")
PLACES = [
    *[CAPITAL] * 6,
    *[("CENTRO", "PEÑÓN, EL"), ("COSTA", "PEÑÓN, EL"), ("COSTA", "SOL")] * 2,
    ("centro ", "Bogotá D.C."),
    ("CENTRO", "BOGOTA\N{COMBINING ACUTE ACCENT} DC"),
    ("COSTA", "SAL"),
    ("COSTA", ""),
    ("", " "),
    ("LLANO", "NINGUNO"),
    (None, "SOL"),
    ("COSTA", None),
]
DATES = [
    *["2024-11-20"] * 8,
    *[
        "2024-11-21",
        "2024-11-06",
        "2024-12-04",
        "2024-12-05",
        "2023-11-20",
        "2023-12-31",
    ],
    *["2024-01-01", "2024-02-29", "2021-03-14", "1969-12-31"],
    *["2023-02-29", "2023-3-5", "05/03/2023", "2024-11-20 ", "2024-11-20T", "", None],
]
TIMES = [
    *[
        "00:00",
        "05:59",
        "06:00",
        "11:59",
        "12:00",
        "17:59",
        "18:00",
        "21:59",
        "22:00",
        "23:59",
    ],
    *[
        "7:30",
        " 7:30",
        "0730",
        "24:00",
        "99:99",
        "-1:00",
        "12:00:00",
        "sin hora",
        "",
        None,
    ],
]
RISK_LEVELS = [
    *["BAJO", "MEDIO", "ALTO", "CRITICO"] * 4,
    "alto",
    "CRÍTICO",
    "ALTO ",
    "",
    None,
]
EVENT_TYPES = ["HUMO", "HUMO", "HUMO", "CAÍDA", "CAÍDA", "humo", "", None]
SENSOR_IDS = [1, 1, 1, 1, 2, 2, 3, 4, -5, None]
CSV_HEADER = ",".join(THEFT_REPORT_SCHEMA.names).upper()

# Local midnight on the date with the most theft reports.
MIDNIGHT_EPOCH_SECONDS = int(datetime(2024, 11, 20, 5, tzinfo=UTC).timestamp())


def make_all_tables() -> dict[str, list]:
    return {
        "theft_reports": theft_reports(500),
        "sensor_repairs": sensor_repairs(),
        "theft_csv_files": make_csv_files(),
        "theft_csv_lines": make_csv_lines(),
        "municipalities": make_municipalities(),
        "sensor_readings": sensor_readings(),
        "sensor_messages": sensor_messages(),
    }


def theft_reports(count: int, seed: int = 1) -> list[tuple]:
    choice = random.Random(seed).choice
    rows = [
        (
            *choice(PLACES),
            choice(DATES),
            choice(TIMES),
            choice(["HOMBRE", "HOMBRE", "MUJER", "MUJER", "mujer", "", None]),
            choice(["ADULTEZ", "niñez", None]),
            choice(
                [
                    "NINGUNA",
                    " ninguna",
                    "NAVAJA",
                    'tubo "hechizo", roto',
                    "\U0001f52a",
                    "",
                    None,
                ]
            ),
            choice(["URBANA", "URBANA", "RURAL", None]),
            choice([1, 1, 2, 10, 0, -1, 2**31 - 1, None]),
        )
        for _ in range(count)
    ]
    return rows + rows[:5] * 2 + [(None,) * 9] * 2


def make_csv_files() -> list[tuple]:
    early = datetime(2024, 1, 1)
    late = datetime(2024, 2, 1)
    return [
        (5, "a.csv", early),
        (1, "a.csv", late),
        (2, "b.csv", late),
        (3, "b.csv", late),
        (4, "c.csv", early),
        (6, "c.csv", late),
        (7, "A.csv", early),
        (8, "without_text.csv", early),
    ]


def csv_line(record: tuple, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(record)
    return buffer.getvalue()


def make_csv_lines() -> list[tuple]:
    valid_prefix = "COSTA,SOL,2024-02-29,23:59,MUJER,,,,"
    quantities = [
        "1",
        "+2",
        "-3",
        "dos",
        "1.5",
        " 1",
        "2147483648",
        "1,extra",
        "1,",
        '"4"',
    ]
    lines_by_file = {
        1: [
            CSV_HEADER,
            *map(csv_line, theft_reports(80, seed=2)),
            "",
            "  ",
            "COSTA",
            ",,",
        ],
        2: [
            "\N{BYTE ORDER MARK}" + CSV_HEADER,
            *(valid_prefix + quantity for quantity in quantities),
        ],
        3: [
            CSV_HEADER.lower(),
            *(csv_line(row, csv.QUOTE_ALL) for row in theft_reports(30, seed=3)),
        ],
        4: [
            CSV_HEADER.replace("GENERO", "SEXO"),
            valid_prefix + "99999999999",
            valid_prefix + "1",
        ],
        5: [CSV_HEADER + ",NOTA", valid_prefix + "1.5,#\\", valid_prefix + "9" * 30],
        6: [CSV_HEADER],
        7: ['"a,b",c', "1,2,3", "-2147483648"],
        9: [CSV_HEADER, valid_prefix + "1"],
    }
    return [
        (file_id, line_number, text)
        for file_id, lines in lines_by_file.items()
        for line_number, text in enumerate(lines, 1)
    ]


def make_municipalities() -> list[tuple]:
    return [
        (7, *CAPITAL, 8_000_000, 4.6, -74.1),
        (3, "CENTRO", "PEÑÓN, EL", 0, 4.6, -74.1),
        (4, "COSTA", "PEÑÓN, EL", None, 11.0, -75.0),
        (9, "COSTA", "SOL", 500, None, -70.0),
        (8, "COSTA", "SAN", 900, 1.2, -67.5),
        (6, "ISLAS", "LEJANA", 100, 12.6, -81.7),
    ]


def sensor_readings() -> list[tuple]:
    choice = random.Random(4).choice
    epochs = [
        MIDNIGHT_EPOCH_SECONDS + hours * 3600 + shift
        for hours in (-6, 0, 6, 19)
        for shift in (-1, 0, 1)
    ]
    epochs += [
        MIDNIGHT_EPOCH_SECONDS + 25 * 86_400,
        1_710_037_800,
        946_684_800,
        -1,
        None,
    ]
    coordinates = [
        (4.605 + step / 100, -74.105 + step % 2 / 100) for step in range(6)
    ] * 2
    coordinates += [
        (1.0, -79.0),
        (12.0, -67.0),
        (12.01, -70.0),
        (0.0, 0.0),
        (None, -74.0),
    ]
    rows = [
        (
            choice(SENSOR_IDS),
            choice(epochs),
            choice(["2024-11-20 00:00:00", None]),
            *choice(PLACES),
            choice([*EVENT_TYPES, 'a "b"\\\n']),
            choice(["URBANA", "RURAL", None]),
            *choice(coordinates),
            choice(RISK_LEVELS),
            choice([15.0, 20.1, 20.1, 21.3, 22.7, 23.0, 35.0, 74.3, -999.0, None]),
            choice([40.0, 55.5, 61.2, 90.0, 0.0, 255.0, None]),
        )
        for _ in range(400)
    ]
    return rows + rows[:5] + [(None,) * 12]


def sensor_repairs() -> list[tuple]:
    """Build fault intervals that overlap, are open-ended or inverted, or start or end on a reading."""
    midnight = datetime.fromtimestamp(MIDNIGHT_EPOCH_SECONDS, UTC).replace(tzinfo=None)

    def to_timestamp(seconds: float | None) -> datetime | None:
        return None if seconds is None else midnight + timedelta(seconds=seconds)

    intervals = [
        (1, 0, 21_600),
        (1, 0, 21_600),
        (1, 0.5, 1.5),
        (2, 0.5, None),
        (3, 21_601, -1),
    ]
    intervals += [
        (4, None, 0),
        (4, -21_600, -21_600),
        (-5, -2e9, 0.000001),
        (None, -2e9, None),
    ]
    return [
        (n, sensor_id, None, *map(to_timestamp, bounds))
        for n, (sensor_id, *bounds) in enumerate(intervals)
    ]


def sensor_messages() -> list[dict]:
    """Build messages with out-of-order timestamps, mostly on whole minutes to hit window boundaries."""
    choice = random.Random(5).choice
    minutes = [*range(0, 25), 30, 35, 155, 157, 280, 360, 361, 365, 490]

    def make_payload() -> dict:
        return {
            "sensor_id": choice([*SENSOR_IDS * 3, "1", 1.5, True, 2**31]),
            "timestamp": choice(
                [1_734_717_600, 1_734_717_720, 1_734_717_721, "0", None]
            ),
            **dict(zip(("departamento", "municipio"), choice(PLACES))),
            "tipo_evento": choice(EVENT_TYPES),
            "zona": choice(["URBANA", 7, False]),
            "latitud": choice([1, 4.6, 12.0, 12.01, None]),
            "nivel_riesgo": choice(RISK_LEVELS),
            "temperatura": choice([15, 20.1, 35.0, -999.0, "20.1", "NaN", [1], None]),
            "humedad": choice([40.0, 61.2, {"valor": 1}]),
            "Sensor_Id": 99,
        }

    invalid_payloads = [
        None,
        b"",
        b"PING",
        b"42",
        b"[]",
        b"null",
        b"{}",
        b"\x80\xfe",
        b'{"sensor_id": 1',
    ]
    seconds = [0, 0, 0, 30, 1e-6]
    rows = [
        make_message(0, choice(minutes) * 60 + choice(seconds), **make_payload())
        for _ in range(400)
    ]
    rows += [make_message(0, 60 * choice(minutes), value) for value in invalid_payloads]
    rows += [{**row, "msg_key": choice([None, b"OTRO"])} for row in rows[:30]]
    rows += [make_message(0, 492 * 60, b"PING")]
    offset = 99_900
    for row in rows:
        offset += choice([1, 1, 1, 1, 2, 5, 150_000])
        row.update(msg_partition=choice([0, 0, 0, 0, 0, 1, 2]), msg_offset=offset)
    return rows
