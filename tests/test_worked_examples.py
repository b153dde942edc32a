"""Test queries on small datasets against manually calculated expected results."""

from datetime import date, datetime
from typing import NamedTuple

import pytest

from atalaya.plans.catalogue import named_queries
from atalaya.plans.sensors.screening import screen_readings
from atalaya.schemas import SENSOR_READING_SCHEMA, SENSOR_REPAIR_SCHEMA
from tests.odd_tables import CSV_HEADER
from tests.support import (
    assert_same_rows,
    at,
    make_dataframe,
    make_message,
    get_selected_cases,
    side_by_side,
    write_tables,
)

HOUR, DAY = 3600, 86_400


class Example(NamedTuple):
    """Input tables and the rows expected from running the ``view`` SQL on the query's ``{result}``."""

    tables: dict
    expected: list[tuple]
    view: str = "SELECT * FROM {result}"


def make_theft_rows(
    num_rows=1, departamento="D", municipio="M", genero="G", **extra_fields
):
    location = {"departamento": departamento, "municipio": municipio}
    return [{**location, "genero": genero, **extra_fields}] * num_rows


def make_theft_tables(*row_lists, **tables):
    return {"theft_reports": sum(row_lists, []), **tables}


def readings(columns, *rows, **tables):
    return {
        "sensor_readings": [dict(zip(columns.split(), row)) for row in rows],
        **tables,
    }


def timestamp_at_hour(hour):
    return datetime(1970, 1, 1, hour)


# Six valid reports, plus one that is dropped for its null gender.
SIX_THEFT_TABLES = make_theft_tables(
    make_theft_rows(
        3,
        "A",
        "X",
        "F",
        arma_medio="NAVAJA",
        zona="URBANA",
        hora_hecho="07:30",
        cantidad=2,
    ),
    make_theft_rows(
        1, "A", "X", "H", grupo_etario="VEJEZ", hora_hecho="22:00", cantidad=-1
    ),
    make_theft_rows(2, "B", "X", "H", zona="RURAL", hora_hecho="7:30"),
    make_theft_rows(1, "B", "X", None, zona="RURAL"),
)
# Twelve distinct names: "L" ranks first and the other eleven tie for the remaining nine positions.
NAMES = [*"ABCDEFGHIJK", "L", "L"]
EXPECTED_TOP_TEN = [("L", 2), *((name, 1) for name in "ABCDEFGHI")]

EXAMPLES = {
    "count_by_department": Example(SIX_THEFT_TABLES, [("A", 4), ("B", 2)]),
    "top_departments": Example(
        make_theft_tables(*(make_theft_rows(departamento=n) for n in NAMES)),
        EXPECTED_TOP_TEN,
    ),
    "top_municipalities": Example(
        make_theft_tables(*(make_theft_rows(departamento=n) for n in NAMES)),
        [("M", *row) for row in EXPECTED_TOP_TEN],
    ),
    "top_gender_weapon": Example(
        make_theft_tables(*(make_theft_rows(arma_medio=n) for n in (None, *NAMES))),
        [("G", *row) for row in EXPECTED_TOP_TEN],
    ),
    "share_by_gender": Example(SIX_THEFT_TABLES, [("F", 3, 50.0), ("H", 3, 50.0)]),
    "share_by_age_group": Example(
        SIX_THEFT_TABLES, [(None, 5, 83.33), ("VEJEZ", 1, 16.67)]
    ),
    "share_by_weapon": Example(
        SIX_THEFT_TABLES, [("NAVAJA", 3, 50.0), (None, 3, 50.0)]
    ),
    "share_by_zone": Example(
        SIX_THEFT_TABLES, [("URBANA", 3, 50.0), ("RURAL", 2, 33.33), (None, 1, 16.67)]
    ),
    "share_by_time_band": Example(
        SIX_THEFT_TABLES, [("MAÑANA", 3, 50.0), ("MADRUGADA", 3, 50.0)]
    ),
    "series_time_band": Example(
        make_theft_tables(
            make_theft_rows(2, hora_hecho="21:59"),
            make_theft_rows(1, hora_hecho="06:00"),
        ),
        [("MAÑANA", 2, 1), ("NOCHE", 4, 2)],
        "SELECT franja_horaria, ordinal, total FROM {result}",
    ),
    "incident_top_municipalities_by_department": Example(
        make_theft_tables(
            *(make_theft_rows(municipio=n) for n in NAMES), make_theft_rows(1, "E", "K")
        ),
        [("D", "L", 1, 2, 15.38), ("E", "K", 1, 1, 100.0)]
        + [("D", name, rank, 1, 7.69) for rank, name in enumerate("ABCDEFGHI", 2)],
    ),
    # Department-by-gender contingency table: observed [[3, 1], [0, 2]], expected [[2, 2], [1, 1]].
    "incident_attribute_association": Example(
        SIX_THEFT_TABLES,
        [(1 / 2 + 1 / 2 + 1 + 1, 1, 0.5**0.5)],
        "SELECT chi_square, degrees_of_freedom, cramers_v FROM {result} "
        "WHERE attribute_a = 'departamento' AND attribute_b = 'genero'",
    ),
    "incident_gender_weapon_crosstab": Example(
        make_theft_tables(
            make_theft_rows(2, genero="F", arma_medio="N"),
            make_theft_rows(1, genero="F"),
            make_theft_rows(3, genero="H"),
        ),
        [
            ("F", "N", 2, 66.67, 100.0, 1.0),
            ("F", None, 1, 33.33, 25.0, 2.0),
            ("H", "N", 0, 0.0, 0.0, 1.0),
            ("H", None, 3, 100.0, 75.0, 2.0),
        ],
    ),
    "incident_victim_cube": Example(
        SIX_THEFT_TABLES,
        [
            ("", None, None, None, None, None, 6, 100.0),
            ("genero,zona", "F", None, None, "URBANA", None, 3, 50.0),
            ("genero,zona", "H", None, None, "RURAL", None, 2, 33.33),
            ("genero,zona", "H", None, None, None, None, 1, 16.67),
        ],
        "SELECT * FROM {result} WHERE grouped_by IN ('', 'genero,zona')",
    ),
    "incident_geography_rollup": Example(
        SIX_THEFT_TABLES,
        [
            (0, None, None, None, 6, 5, 100.0),
            (1, "A", None, None, 4, 5, 66.67),
            (1, "B", None, None, 2, None, 33.33),
            (2, "A", "X", None, 4, 5, 100.0),
            (2, "B", "X", None, 2, None, 100.0),
            (3, "A", "X", "URBANA", 3, 6, 75.0),
            (3, "A", "X", None, 1, -1, 25.0),
            (3, "B", "X", "RURAL", 2, None, 100.0),
        ],
    ),
    "incident_column_profile": Example(
        SIX_THEFT_TABLES,
        [
            ("fecha_hecho", 3, "string", 6, 6, 0, None, 0),
            ("genero", 5, "string", 6, 0, 2, "F", 3),
            ("cantidad", 9, "int", 6, 2, 2, "2", 3),
        ],
        "SELECT * FROM {result} WHERE ordinal IN (3, 5, 9)",
    ),
    "incident_department_profiles": Example(
        SIX_THEFT_TABLES,
        [
            ("A", "F", 3, 75.0, 50.0),
            ("A", "H", 1, 25.0, 50.0),
            ("B", "H", 2, 100.0, 50.0),
        ],
        "SELECT * EXCEPT (dimension) FROM {result} WHERE dimension = 'genero'",
    ),
    # 14 January 2024 was a Sunday.
    "incident_weekday_hour_heatmap": Example(
        make_theft_tables(
            make_theft_rows(2, fecha_hecho="2024-01-14", hora_hecho=" 0:10"),
            make_theft_rows(1, fecha_hecho="2024-01-20", hora_hecho="23:59"),
            make_theft_rows(5, fecha_hecho="2024-01-20", hora_hecho="24:00"),
        ),
        [("D", 1, 0, 2, 66.67), ("D", 7, 23, 1, 33.33)]
        + [("D", 1 + cell // 24, cell % 24, 0, 0.0) for cell in range(1, 167)],
    ),
    "incident_peak_hours": Example(
        make_theft_tables(
            *(
                make_theft_rows(2, hora_hecho=time)
                for time in ("23:00", "00:30", "01:15")
            ),
            make_theft_rows(5, hora_hecho="12:00"),
            make_theft_rows(1, municipio="N", hora_hecho="09:00"),
        ),
        [("D", "M", 11, 23, 6, 54.55), ("D", "N", 1, 7, 1, 100.0)],
    ),
    "incident_monthly_trend": Example(
        make_theft_tables(
            make_theft_rows(4, fecha_hecho="2023-03-01"),
            make_theft_rows(2, fecha_hecho="2023-12-31"),
            make_theft_rows(3, fecha_hecho="2024-01-01"),
            make_theft_rows(1, fecha_hecho="2024-03-31"),
        ),
        [
            ("D", 2023, 3, 4, 0, 0, None, None, 4),
            ("D", 2023, 12, 2, 0, 0, None, None, 6),
            ("D", 2024, 1, 3, 2, 0, 50.0, None, 3),
            ("D", 2024, 3, 1, 0, 4, None, -75.0, 4),
        ],
    ),
    # Five reports are exactly four times 35 / 28, and just short of four times 36 / 28.
    "incident_daily_spikes": Example(
        make_theft_tables(
            *(
                make_theft_rows(5, municipio=name, fecha_hecho="2024-01-15")
                for name in "MN"
            ),
            *(
                make_theft_rows(35, municipio=name, fecha_hecho="2024-01-01")
                for name in "MN"
            ),
            make_theft_rows(1, municipio="M", fecha_hecho="2024-01-30"),
            make_theft_rows(1, municipio="N", fecha_hecho="2024-01-29"),
        ),
        [("D", "M", date(2024, 1, 15), 5, 1.25)]
        + [("D", name, date(2024, 1, 1), 35, 5 / 28) for name in "MN"],
    ),
    "incident_rank_changes": Example(
        make_theft_tables(
            *(
                make_theft_rows(municipio=name, fecha_hecho="2021-05-05")
                for name in "XXYYZ"
            ),
            *(
                make_theft_rows(municipio=name, fecha_hecho="2022-05-05")
                for name in "XZZ"
            ),
            make_theft_rows(municipio="Y", fecha_hecho="2023-05-05"),
        ),
        [
            (2021, "D", "X", 2, 1, None, None),
            (2021, "D", "Y", 2, 1, None, None),
            (2021, "D", "Z", 1, 3, None, None),
            (2022, "D", "X", 1, 2, 1, -1),
            (2022, "D", "Z", 2, 1, 3, 2),
            (2023, "D", "Y", 1, 1, None, None),
        ],
    ),
    "incident_rates_per_capita": Example(
        make_theft_tables(
            *(
                make_theft_rows(municipio=name, fecha_hecho="2024-05-05")
                for name in "MMMNmZ"
            ),
            municipalities=[(1, "D", "M", 4000), (2, "D", "N", 0)],
        ),
        [(1, 2024, 3, 4000, 75.0), (2, 2024, 1, 0, None), (None, 2024, 2, None, None)],
    ),
    "incident_standardize_labels": Example(
        make_theft_tables(
            make_theft_rows(2, "VALLE", "CALÍ", "NIÑA"),
            make_theft_rows(1, "valle ", "kali", "niña"),
            make_theft_rows(1, "VALLE", "LEJANÍAS", "NIÑO"),
            municipalities=[(7, "VALLE", "CALI")],
        ),
        [("VALLE", "CALI", "NIÑA", 7)] * 3 + [("VALLE", "LEJANÍAS", "NIÑO", None)],
        "SELECT departamento, municipio, genero, municipio_id FROM {result}",
    ),
    "incident_repeated_rows": Example(
        make_theft_tables(
            make_theft_rows(2, genero=None),
            make_theft_rows(1, genero=""),
            make_theft_rows(1, "d", genero=None),
        ),
        [("D", "M", *[None] * 7, 2)],
    ),
    "incident_fill_defaults": Example(
        make_theft_tables(
            make_theft_rows(2, None, None, ""), make_theft_rows(1, " ", "M", None)
        ),
        [("NO ESPECIFICADO", None, "")] * 2 + [(" ", "M", "NO ESPECIFICADO")],
        "SELECT departamento, municipio, genero FROM {result}",
    ),
    "incident_normalize_case": Example(
        make_theft_tables(
            make_theft_rows(
                1, " d", "Bogotá", None, grupo_etario="niñez", hora_hecho="sin hora"
            )
        ),
        [(" D", "BOGOTÁ", None, "sin hora", None, "NIÑEZ", None, None, None)],
    ),
    "incident_delivery_changes": Example(
        {
            "theft_csv_files": [
                (9, "a", at(0)),
                (1, "a", at(5)),
                (2, "a", at(5)),
                (3, "b", at(0)),
            ],
            "theft_csv_lines": [
                (file_id, line_number, line)
                for file_id, records in {
                    9: "XXY",
                    1: ["Y,,", "X", "Z"],
                    3: "X",
                    4: "X",
                }.items()
                for line_number, line in enumerate([CSV_HEADER, *records], 1)
            ],
        },
        [(1, 9, "X", 2, 1), (1, 9, "Z", 0, 1), *((2, 1, name, 1, 0) for name in "XYZ")],
        "SELECT file_id, prev_file_id, departamento, copies_before, copies_after FROM {result}",
    ),
    "sensor_lost_offsets": Example(
        {
            "sensor_messages": [
                make_message(3, 0),
                make_message(4, 9),
                make_message(7, 2),
            ]
            + [make_message(5, 0) | {"msg_partition": 1}]
        },
        [(0, 5, 6, 2, at(9), at(2))],
    ),
    "sensor_risk_transitions": Example(
        readings(
            "sensor_id event_epoch nivel_riesgo",
            *[(1, 0, "BAJO"), (1, 10, "MEDIO"), (1, 10, "ALTO"), (1, 15, "alto")],
            *[(2, 0, "BAJO"), (2, 4, "BAJO"), (2, 34, "ALTO")],
        ),
        [("BAJO", "ALTO", 2, 2 / 3, 20.0), ("BAJO", "BAJO", 1, 1 / 3, 4.0)],
    ),
    "sensor_alert_grid": Example(
        readings(
            "sensor_id latitud longitud nivel_riesgo",
            *[
                (1, 4.01, -74.01, "ALTO"),
                (1, 4.02, -74.02, "BAJO"),
                (2, 0.0, 0.0, "ALTO"),
            ],
            *[(None, 4.06, -73.99, "CRITICO"), (3, 4.11, -73.99, "BAJO")],
        ),
        [(80, -1481, 2, 1, 1, 2), (81, -1480, 1, 1, 0, 2), (82, -1480, 1, 0, 1, 1)],
    ),
    "sensor_daily_summary": Example(
        readings(
            "sensor_id event_epoch nivel_riesgo temperatura humedad",
            *[
                (1, 0, "ALTO", 21.0, 50.0),
                (1, DAY - 1, "alto", -999.0),
                (1, -1),
                (None, None),
            ],
        ),
        [
            (1, date(1970, 1, 1), 2, 1, -999.0, 21.0, -489.0, 50.0),
            (1, date(1969, 12, 31), 1, 0, None, None, None, None),
            (None, None, 1, 0, None, None, None, None),
        ],
    ),
    "alerts_vs_thefts_daily": Example(
        readings(
            "departamento municipio event_epoch nivel_riesgo",
            *[
                ("D", "M", DAY + 5 * HOUR - 1, "ALTO"),
                ("D", "M", DAY + 5 * HOUR, "BAJO"),
            ],
            **make_theft_tables(
                make_theft_rows(2, fecha_hecho="1970-01-01"),
                make_theft_rows(1, fecha_hecho="1970-01-03"),
            ),
        ),
        [("D", "M", date(1970, 1, 1), 1, 1, 2), ("D", "M", date(1970, 1, 2), 1, 0, 0)],
    ),
    "sensor_hourly_series": Example(
        readings(
            "sensor_id event_epoch temperatura humedad",
            *[(1, 0, 19.0, 255.0), (1, HOUR - 1, 21.0, 50.0), (1, 6 * HOUR, 26.0)],
            (1, 7 * HOUR, -999.0, 60.0),
        ),
        [
            (
                1,
                "temperatura",
                timestamp_at_hour(hour),
                {0: 2, 6: 1}.get(hour, 0),
                20.0 + hour,
            )
            for hour in range(7)
        ]
        + [
            (1, "humedad", timestamp_at_hour(0), 1, 50.0),
            (1, "humedad", timestamp_at_hour(7), 1, 60.0),
        ],
    ),
    # A degree of latitude is 111.19 km.
    "sensor_coverage_gaps": Example(
        readings(
            "sensor_id latitud longitud",
            *[(1, 4.0, -74.0), (1, 4.01, -74.0), (2, 4.08, -74.0), (3, 4.1, -74.0)],
            (4, 0.9, -74.0),
            municipalities=[
                (1, "D", "UNO", 1, 4.0, -74.0),
                (2, "D", "SEGUNDO", 1, 0.0, -74.0),
                (3, "D", "TERCERO", 1, 11.1, -74.0),
                (4, "D", "CUARTO", 1, None, None),
            ],
            **make_theft_tables(
                make_theft_rows(2, municipio="tersero"),
                make_theft_rows(1, municipio="SEGUNDO"),
            ),
        ),
        [(1, 2, 0, 0, None), (2, 0, 444, 1, 2), (3, 0, 778, 2, 1)],
        "SELECT municipio_id, sensors, int(nearest_km), total_hurtos, gap_ordinal FROM {result}",
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("examples")

    def run_example(session, query_name):
        tables, _, view_sql = EXAMPLES[query_name]
        result_df = named_queries()[query_name](
            session, write_tables(root / query_name, **tables)
        )
        return session.sql(view_sql, result=result_df).toArrow()

    with side_by_side(spark, run_example, get_selected_cases(request)) as futures:
        yield futures


@pytest.mark.parametrize("case", EXAMPLES)
def test_query_returns_expected_rows(results, case):
    assert_same_rows(results[case].result(), EXAMPLES[case].expected)


def test_suspect_reading_is_quarantined_once_with_matching_repair_id(spark, tmp_path):
    repairs = [
        (7, 1, None, timestamp_at_hour(1), timestamp_at_hour(5)),
        (8, 1, None, timestamp_at_hour(2), timestamp_at_hour(3)),
    ]
    reading_rows = [
        (1, HOUR - 1),
        (1, HOUR),
        (1, 2 * HOUR),
        (1, 4 * HOUR),
        (1, 5 * HOUR),
        (None, HOUR),
    ]
    tables = make_dataframe(spark, SENSOR_READING_SCHEMA, reading_rows), make_dataframe(
        spark, SENSOR_REPAIR_SCHEMA, repairs
    )
    trusted_df, quarantine_df, _ = screen_readings(*tables, str(tmp_path))
    assert_same_rows(
        trusted_df.select("event_epoch"), [(HOUR - 1,), (5 * HOUR,), (HOUR,)]
    )
    suspect_df = quarantine_df.select("event_epoch", "repair_id")
    assert_same_rows(suspect_df, [(hours * HOUR, 7) for hours in (1, 2, 4)])
