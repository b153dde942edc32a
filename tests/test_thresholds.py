"""Boundary tests for threshold values, with manually calculated expected results."""

from atalaya.plans.incidents import breakdowns, places
from atalaya.plans.incidents.preparation import clean_reports
from atalaya.plans.monitoring import audit
from atalaya.plans.sensors import summaries, thefts
from atalaya.schemas import MESSAGE_SCHEMA, SENSOR_READING_SCHEMA, THEFT_REPORT_SCHEMA
from tests.odd_tables import MIDNIGHT_EPOCH_SECONDS
from tests.support import assert_same_rows, make_dataframe, make_message

SIX_HOURS = 6 * 3600


def make_cleaned_reports(spark, reports):
    defaults = {"departamento": "D", "municipio": "M", "genero": "G"}
    return clean_reports(
        make_dataframe(
            spark, THEFT_REPORT_SCHEMA, [defaults | report for report in reports]
        )
    )


def test_concentration_core_ends_at_exactly_eighty_percent(spark):
    result_df = places.compute_concentration(
        make_cleaned_reports(spark, [{"municipio": name} for name in "AAAAAAAABC"])
    )
    assert_same_rows(
        result_df.select("municipio", "running_pct", "in_core"),
        [("A", 80.0, True), ("B", 90.0, False), ("C", 100.0, False)],
    )


def test_rule_at_minimum_support_and_lift_is_included(spark):
    # 40% of the 1,000 reports involve a knife, including 2 of 4 for gender A and 1 of 1 for gender B.
    knife_counts = {"A": 2, "B": 1, "C": 397}
    no_weapon_counts = {"A": 2, "C": 598}
    reports = [
        {"genero": gender, "arma_medio": weapon}
        for weapon, counts in (("NAVAJA", knife_counts), ("NINGUNA", no_weapon_counts))
        for gender, count in counts.items()
        for _ in range(count)
    ]
    rules_df = breakdowns.mine_weapon_rules(make_cleaned_reports(spark, reports))
    result_df = rules_df.select("genero", "arma_medio", "support", "lift").distinct()
    assert_same_rows(result_df, [("A", "NAVAJA", 2, 1.25)])


def test_message_is_late_at_allowed_lateness_boundary(spark):
    seconds = [179.999, 59, 180, 59.999, 60]
    messages_df = make_dataframe(
        spark,
        MESSAGE_SCHEMA,
        [make_message(*arrival) for arrival in enumerate(seconds)],
    )
    late_df = audit.find_late_messages(messages_df).select(
        "msg_offset", "behind_seconds"
    )
    assert_same_rows(late_df, [(3, 120.001)])
    losses_df = audit.losses_by_allowed_lateness(messages_df).select(
        "allowance_minutes", "lost"
    )
    assert_same_rows(losses_df, [(0, 3), (2, 1), (3, 0)])


def test_clock_skew_of_exactly_two_minutes_is_not_flagged(spark):
    sent_at = 1_734_717_600
    lags = (-121, -120, 120, 121)
    messages = [
        make_message(0, 0.9, sensor_id=lag, timestamp=sent_at - lag) for lag in lags
    ]
    result_df = audit.compute_clock_lag(
        make_dataframe(spark, MESSAGE_SCHEMA, messages)
    ).select("min_lag", "clock_off")
    assert_same_rows(
        result_df, [(-121, True), (-120, False), (120, False), (121, True)]
    )


def test_sensor_with_zero_median_absolute_deviation_has_no_outliers(spark):
    temperatures = {1: [20, 20, 20, 99], 2: [19, 20, 21, 22, 99]}
    rows = [
        {"sensor_id": sensor_id, "temperatura": value}
        for sensor_id in temperatures
        for value in temperatures[sensor_id]
    ]
    outliers_df = summaries.find_temperature_outliers(
        make_dataframe(spark, SENSOR_READING_SCHEMA, rows)
    )
    assert_same_rows(outliers_df, [(2, None, 99.0, 21.0, 1.0, 0.6745 * 78)])


def test_alert_matches_theft_zero_to_six_hours_later_inclusive(spark):
    lead_times = (-1, 0, SIX_HOURS, SIX_HOURS + 1)
    midnight_fields = {"fecha_hecho": "2024-11-20", "hora_hecho": "00:00"}
    reports_df = make_cleaned_reports(
        spark, [{"municipio": str(lead), **midnight_fields} for lead in lead_times]
    )
    alert_fields = {"departamento": "D", "nivel_riesgo": "ALTO"}
    alerts = [
        {
            "municipio": str(lead),
            "event_epoch": MIDNIGHT_EPOCH_SECONDS - lead,
            **alert_fields,
        }
        for lead in lead_times
    ]
    readings_df = make_dataframe(spark, SENSOR_READING_SCHEMA, alerts)
    matched_thefts_df = thefts.thefts_after_alerts(reports_df, readings_df).select(
        "lead_seconds"
    )
    assert_same_rows(matched_thefts_df, [(0,), (SIX_HOURS,)])
    assert_same_rows(
        thefts.compute_hit_rates(readings_df, reports_df), [(None, "ALTO", 4, 2, 0.5)]
    )
