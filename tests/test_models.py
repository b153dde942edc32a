"""Model tests using held-out data, brute-force references and injected anomalies."""

from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from atalaya.operators.classification import fit_classifier
from atalaya.plans.catalogue import named_queries
from atalaya.plans.incidents.models import SEGMENT_FEATURES, segment_municipalities
from atalaya.plans.incidents.outbreaks import find_outbreaks
from atalaya.plans.incidents.preparation import clean_reports
from atalaya.plans.incidents.trends import forecast_daily_counts
from atalaya.plans.sensors.faults import compute_fault_scores
from atalaya.schemas import (
    MUNICIPALITY_SCHEMA,
    SENSOR_READING_SCHEMA,
    THEFT_REPORT_SCHEMA,
)
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_dataframe,
    get_sample_data_dir,
)

QUERIES = named_queries()


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


def within_cluster_sum_of_squares(points, labels) -> float:
    clusters = (points[np.asarray(labels) == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def report(municipality, day=None, **fields) -> dict:
    return dict(
        departamento="D",
        municipio=municipality,
        genero="G",
        fecha_hecho=str(day),
        **fields,
    )


def test_alert_classifier_scores_all_held_out_readings(spark, data_dir):
    reference_sql = """
        SELECT sensor_id, event_epoch, tipo_evento, nivel_riesgo
        FROM sensor_readings WHERE event_epoch >= epoch(DATE '2024-12-09')
    """
    scored = QUERIES["sensor_alert_classifier"](spark, data_dir).toArrow()
    assert_same_rows(
        scored.drop_columns("p_alert"), run_reference_sql(data_dir, reference_sql)
    )
    assert scored["p_alert"].to_pandas().between(0, 1).all()
    if data_dir == get_sample_data_dir("sf0.01"):
        labelled = scored.to_pandas().query(
            "nivel_riesgo in ('BAJO', 'MEDIO', 'ALTO', 'CRITICO')"
        )
        is_alert = labelled.nivel_riesgo.isin(["ALTO", "CRITICO"])
        assert area_under_roc(labelled.p_alert, is_alert) >= 0.82
        assert labelled.p_alert.mean() == pytest.approx(is_alert.mean(), abs=0.03)


def test_classifier_recovers_true_probabilities_on_held_out_rows(spark):
    rng = np.random.default_rng(3)
    effects = {"low": -1.5, "high": 1.5, "": 0.5, None: -0.5}
    group_offsets = rng.normal(0, 0.7, 30)
    rows = []
    for category, group_id in [*product(effects, range(30))] * 100:
        probability = 1 / (1 + np.exp(-effects[category] - group_offsets[group_id]))
        label = None if rng.random() < 0.1 else bool(rng.random() < probability)
        rows.append((category, group_id, label, float(probability)))
    schema = "kind string, who int, outcome boolean, chance double"
    train_df = make_dataframe(spark, schema, rows[120:])
    label = F.col("outcome")
    classifier = fit_classifier(train_df, {"kind": F.col("kind")}, label)
    classifier = classifier.with_offsets(train_df, ["who"], label)
    unseen_rows = [("new", 99, None, 0.5), ("?", None, None, 0.5)]
    test_df = make_dataframe(spark, schema, rows[:120] + unseen_rows)
    errors = [
        abs(row.p - row.chance) for row in classifier.score(test_df, "p").collect()
    ]
    assert len(errors) == 122 and np.mean(errors) < 0.04 and max(errors) < 0.12


def test_classifier_trained_on_one_class_predicts_smoothed_constant(spark):
    df = spark.range(8)
    classifier = fit_classifier(df, {"id": F.col("id")}, F.lit(True))
    assert [row.p for row in classifier.score(df, "p").collect()] == pytest.approx(
        [0.9] * 8
    )


def test_forecast_does_not_leak_future_data(spark):
    forecast_start = date(2024, 12, 4)
    past = odd_tables.theft_reports(500)
    future = [("CENTRO", "M", "2024-12-06", None, "G")] * 50
    future += [("NUEVO", "M", "2024-12-04", "", "G")]
    baseline, with_future = (
        forecast_daily_counts(
            clean_reports(make_dataframe(spark, THEFT_REPORT_SCHEMA, rows)),
            forecast_start,
        ).toArrow()
        for rows in (past, past + future)
    )
    assert_same_rows(
        with_future.drop_columns("actual"), baseline.drop_columns("actual")
    )
    assert (
        sum(with_future["actual"].to_pylist())
        == sum(baseline["actual"].to_pylist()) + 50
    )
    assert min(with_future["forecast"].to_pylist()) >= 0


def test_humidity_imputation_matches_per_department_linear_regression(spark, data_dir):
    columns = "sensor_id, event_epoch, departamento, temperatura, humedad"
    readings = run_reference_sql(data_dir, f"SELECT {columns} FROM sensor_readings")
    training_pairs = {}
    for *_, department, temperature, humidity in readings:
        in_range = 15 <= (temperature or 0) <= 35 and 40 <= (humidity or 0) <= 90
        if in_range and department is not None:
            training_pairs.setdefault(department, []).append((temperature, humidity))
    models = {
        department: np.poly1d(np.polyfit(*zip(*pairs), 1))
        for department, pairs in training_pairs.items()
        if len(dict(pairs)) > 1
    }
    expected = [
        (
            *row[:4],
            (
                models[row[2]](row[3])
                if row[2] in models and 15 <= (row[3] or 0) <= 35
                else None
            ),
        )
        for row in readings
        if row[4] is None
    ]
    assert_same_rows(QUERIES["sensor_humidity_imputation"](spark, data_dir), expected)


@pytest.mark.parametrize("places", [2, 8])
def test_segmentation_cost_is_near_brute_force_optimum(spark, places):
    choice = np.random.default_rng(places).choice
    rows = [
        report(
            str(place),
            hora_hecho=choice(["03", "09", "15"]),
            zona=choice(["RURAL", "URBANA"]),
        )
        for place in range(places)
        for _ in range(20)
    ]
    segments = segment_municipalities(
        clean_reports(make_dataframe(spark, THEFT_REPORT_SCHEMA, rows))
    ).toPandas()
    points = segments[list(SEGMENT_FEATURES)].to_numpy()
    min_cost = min(
        within_cluster_sum_of_squares(points, (0, *rest))
        for rest in product(range(4), repeat=places - 1)
    )
    assert within_cluster_sum_of_squares(points, segments.segment) <= 1.2 * min_cost


def test_detects_local_outbreaks_and_ignores_national_surge(spark):
    rng = np.random.default_rng(8)
    start_date = date(2024, 1, 1)
    municipalities = [
        (n, "D", f"T{n}", 1000, 4 + n // 3, -74 + n % 3 / 10) for n in range(24)
    ]
    municipalities.append((24, "D", "T24", None, None, None))
    rates = np.outer(rng.uniform(0.5, 3, 25), np.ones(200))
    rates[:, 150:155] *= 4
    rates[3:6, 40:43] += 14
    rates[24, 100] += 40
    rows = [
        report(f"T{municipality_id}", start_date + timedelta(day))
        for (municipality_id, day), count in np.ndenumerate(rng.poisson(rates))
        for _ in range(count)
    ]
    rows += [report("unlisted", start_date)] * 99 + [report("T0", "sin fecha")] * 99
    cleaned_df = clean_reports(make_dataframe(spark, THEFT_REPORT_SCHEMA, rows))
    outbreaks = find_outbreaks(
        cleaned_df, make_dataframe(spark, MUNICIPALITY_SCHEMA, municipalities)
    ).collect()
    assert_same_rows(
        [
            (sorted(row.municipio_ids.split(",")), row.first_date, row.last_date)
            for row in outbreaks
        ],
        [
            (["3", "4", "5"], start_date + timedelta(40), start_date + timedelta(42)),
            (["24"], start_date + timedelta(100), start_date + timedelta(100)),
        ],
    )


def test_month_long_regional_outbreak_yields_one_row_counting_all_name_variants(spark):
    rng = np.random.default_rng(3)
    start_date = date(2024, 1, 1)
    names = [
        letter * 6 + suffix * 6 for letter in "BCDFGHJKLM" for suffix in "NPQRSTVW"
    ]
    municipalities = [
        (n, "D", name, 1000, 2.0 + n // 8, -74 + n % 8 / 10)
        for n, name in enumerate(names)
    ]
    rates = np.full((len(municipalities), 365), 0.5)
    rates[8:16, 100:128] = 8
    counts = rng.poisson(rates)
    name_variants = [(name, f" {name.lower()}", name[1:]) for name in names]
    rows = [
        report(name_variants[municipality_id][n % 3], start_date + timedelta(day))
        for (municipality_id, day), count in np.ndenumerate(counts)
        for n in range(count)
    ]
    rows += [report("unlisted", start_date + timedelta(day)) for day in (99, 100, 127)]
    cleaned_df = clean_reports(make_dataframe(spark, THEFT_REPORT_SCHEMA, rows))
    (outbreak,) = find_outbreaks(
        cleaned_df, make_dataframe(spark, MUNICIPALITY_SCHEMA, municipalities)
    ).collect()
    assert outbreak.municipio_ids == "8,9,10,11,12,13,14,15"
    assert (outbreak.first_date, outbreak.last_date) == (
        start_date + timedelta(100),
        start_date + timedelta(127),
    )
    assert (outbreak.observed, outbreak.unplaced_reports) == (
        counts[8:16, 100:128].sum(),
        2,
    )
    expected = counts[8:16].sum() * counts[:, 100:128].sum() / counts.sum()
    assert outbreak.expected == pytest.approx(expected)


def test_injected_faults_rank_highest_with_expected_symptoms(spark):
    rng = np.random.default_rng(9)
    month_seconds = 28 * 86_400

    def make_readings(sensor_id, count=80, seconds=month_seconds, **overrides):
        return [
            {
                "sensor_id": sensor_id,
                "event_epoch": 1_731_888_000 + int(rng.integers(seconds)),
                "latitud": rng.normal(4, 1e-4),
                "longitud": rng.normal(-74, 1e-4),
                "nivel_riesgo": rng.choice(["BAJO", "BAJO", "MEDIO", "ALTO"]),
                "temperatura": rng.normal(25, 2),
                "humedad": rng.normal(60, 5) if rng.random() > 0.03 else None,
            }
            | overrides
            for _ in range(count)
        ]

    faulty_readings = {
        "wild_temperature": make_readings(-1, temperatura=-999.0),
        "stuck_humidity": make_readings(-2, humedad=55.0),
        "off_the_map": make_readings(-3, latitud=0.0),
        "gone_silent": make_readings(-4, seconds=month_seconds // 4),
        "chattering": make_readings(-5, count=4000),
        "wrong_clock": make_readings(-6, event_epoch=946_684_800),
        "constant_alerts": make_readings(-7, nivel_riesgo="CRITICO"),
        "wandering_position": [
            r | {"latitud": rng.normal(4, 0.2)} for r in make_readings(-8)
        ],
    }
    rows = [
        row
        for sensor_id in range(120)
        for row in make_readings(sensor_id, rng.integers(60, 100))
    ]
    rows += make_readings(0, count=1, latitud=7.0)
    for row in rows:
        if (
            row["sensor_id"] == 1
            and row["event_epoch"] > 1_731_888_000 + month_seconds // 2
        ):
            row["latitud"] += 0.5
    rows += (
        [row for readings in faulty_readings.values() for row in readings]
        + make_readings(None)
        + [{}]
    )
    scores = sorted(
        compute_fault_scores(
            make_dataframe(spark, SENSOR_READING_SCHEMA, rows)
        ).collect()
    )
    assert [row.ordinal for row in scores] == list(range(1, 129))
    assert [row.needs_repair for row in scores] == [True] * 8 + [False] * 120
    assert [row.sensor_id for row in scores if row.was_moved] == [1]
    assert {row.main_symptom: row.sensor_id for row in scores[:8]} == {
        symptom: readings[0]["sensor_id"]
        for symptom, readings in faulty_readings.items()
    }
