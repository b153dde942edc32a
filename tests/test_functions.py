from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from atalaya.functions import geo, labels, numeric, temporal, text
from tests.support import make_dataframe


def evaluate_expression(spark, data_type, inputs, expression):
    """Evaluate a column expression and return a mapping from each input to its result."""
    df = make_dataframe(spark, f"value {data_type}", [(value,) for value in inputs])
    return dict(df.select("value", expression("value")).collect())


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            temporal.iso_date,
            {"2024-02-29": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)}
            | dict.fromkeys(
                ["2023-02-29", "2023-3-5", "2023-03-05\n", "0000-01-01", "", None]
            ),
        ),
        (
            temporal.leading_hour,
            {"07:30": 7, " 7:30": 7, "7": 7, "99:99": 99, "-1:00": -1}
            | dict.fromkeys(["7:30", "7.30", "--:--", "", None]),
        ),
        (
            temporal.minute_of_day,
            {"00:00": 0, "23:59": 1439}
            | dict.fromkeys(["24:00", "12:60", " 7:30", "12:00:00"]),
        ),
        (
            text.whole_number,
            {"+7": 7, "007": 7, "-2147483648": -(2**31)}
            | dict.fromkeys(["2147483648", " 1", "1.0", "1e3", "٣", "", None]),
        ),
        (
            text.fold_name,
            {
                " Niñez ": "NINEZ",
                "a\N{COMBINING ACUTE ACCENT} b": "A B",
                "güß": "GUSS",
                None: None,
            },
        ),
        (
            lambda value: text.contains_ignore_case(value, "bogotá"),
            {
                "Nueva Bogotá": True,
                "BOGOTA": False,
                "BOGOTA\N{COMBINING ACUTE ACCENT}": False,
            },
        ),
        (
            lambda value: labels.label_to_index(value, ["BAJO", "ALTO"]),
            {"BAJO": 1, "ALTO": 2, "alto": None, None: None},
        ),
    ],
    ids=["date", "hour", "minute", "number", "fold", "contains", "position"],
)
def test_text_functions(spark, function, expected):
    assert evaluate_expression(spark, "string", expected, function) == expected


def test_floor_div_rounds_toward_negative_infinity(spark):
    numbers = [-(2**63), -8, -7, -1, 0, 6, 7, 2**63 - 1]
    actual = evaluate_expression(
        spark, "bigint", numbers, lambda value: numeric.floor_div(value, 7)
    )
    assert actual == {number: number // 7 for number in numbers}


def test_percent_rounds_half_up_exactly(spark):
    pairs = [(201, 20_000), (1, 3), (0, 5), (5, 5), (201 * 10**10 - 1, 2 * 10**14)]
    actual = make_dataframe(spark, "a bigint, b bigint", [*pairs, (0, 0)]).select(
        numeric.percent("a", "b")
    )
    expected = [
        (Decimal(100 * a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for a, b in pairs
    ]
    assert [row[0] for row in actual.collect()] == [*map(float, expected), None]


def test_timestamps_ignore_session_timezone_dst(spark):
    dst_gap = datetime(2024, 3, 10, 2, 30, 0, 1)
    dst_overlap = datetime(2024, 11, 3, 1, 30)
    timestamps = [
        dst_gap,
        dst_overlap,
        dst_overlap + timedelta(hours=5),
        datetime(1969, 12, 31, 23, 59, 1),
    ]

    def round_trip(value):
        instant = temporal.to_instant(value)
        minute = temporal.time_bucket_start(value, timedelta(minutes=1))
        return F.struct(F.unix_micros(instant), temporal.from_instant(instant), minute)

    for timestamp, actual in evaluate_expression(
        spark, "timestamp_ntz", timestamps, round_trip
    ).items():
        micros = (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        assert tuple(actual) == (
            micros,
            timestamp,
            timestamp.replace(second=0, microsecond=0),
        )


def test_great_circle_distance_along_equator(spark):
    def distance_from_origin(longitude):
        return geo.great_circle_km((F.lit(0.0), F.lit(0.0)), (F.lit(0.0), longitude))

    actual = evaluate_expression(
        spark, "double", [0.0, 1.0, 180.0], distance_from_origin
    )
    assert actual == pytest.approx({0.0: 0.0, 1.0: 111.194927, 180.0: 20015.086796})
