"""Tests for streaming feeds across micro-batches, restarts, crashes and out-of-order messages."""

from collections import Counter
from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from atalaya.cli import FEEDS
from atalaya.operators.joins import lookup_join
from atalaya.plans.incidents.deliveries import monthly_counts_feed
from atalaya.plans.incidents.preparation import kept
from atalaya.plans.incidents.queries import stream_incident_monthly_counts
from atalaya.plans.monitoring import alerts, events, fleet, statistics
from atalaya.plans.monitoring.backfill import DepartmentStatisticsTable
from atalaya.schemas import SENSOR_PAYLOAD_SCHEMA, THEFT_REPORT_SCHEMA
from atalaya.sources.csv_files import stream_csv
from atalaya.sources.tables import read_table
from atalaya.streaming.feeds import append_feed, run_feeds
from tests import odd_tables
from tests.streams import StreamTestHarness
from tests.support import (
    assert_same_rows,
    at,
    run_reference_sql,
    make_dataframe,
    make_message,
    get_selected_cases,
    side_by_side,
    write_csv_files,
)

pytestmark = pytest.mark.usefixtures("two_state_partitions")


@pytest.fixture
def rig(spark, tmp_path):
    return StreamTestHarness(spark, tmp_path)


def make_sensor_message(offset, seconds, risk_level="ALTO", sensor=1):
    location = {"departamento": "D", "municipio": "M"}
    return make_message(
        offset,
        seconds,
        sensor_id=sensor,
        nivel_riesgo=risk_level,
        tipo_evento="T",
        **location,
    )


@pytest.fixture(scope="module")
def feed_results(request, spark, tmp_path_factory, odd_folder):
    root = tmp_path_factory.mktemp("feeds")
    messages = odd_tables.sensor_messages()

    def run_incremental_and_single_batch(session, name):
        session.conf.set("spark.sql.shuffle.partitions", "2")
        build_feed = FEEDS[name]
        if name == "prioritised_alerts":
            thefts_df = kept(read_table(session, odd_folder, "theft_reports"))
            municipalities_df = read_table(session, odd_folder, "municipalities")
            build_feed = partial(
                build_feed,
                history=alerts.summarize_theft_history(thefts_df, municipalities_df),
            )
        incremental, single_batch = (
            StreamTestHarness(session, root / name / run) for run in ("cut", "whole")
        )
        incremental.deliver(build_feed, messages[:150], messages[150:380])
        incremental.forget_last_commit(name)
        return incremental.deliver(build_feed, messages[380:]), single_batch.deliver(
            build_feed, messages
        )

    with side_by_side(
        spark, run_incremental_and_single_batch, get_selected_cases(request)
    ) as futures:
        yield futures


@pytest.mark.parametrize(
    "case", sorted(FEEDS.keys() - {"window_finalized", "distinct_alerts"})
)
def test_incremental_run_with_crash_matches_single_batch(feed_results, case):
    incremental_rows, single_batch_rows = feed_results[case].result()
    assert single_batch_rows
    assert_same_rows(incremental_rows, single_batch_rows)


def test_validation_decodes_valid_messages_and_quarantines_invalid_raw_bytes(
    spark, rig
):
    valid = make_sensor_message(0, 0)
    unknown_risk = make_sensor_message(1, 1, "alto")
    truncated = make_message(2, 2, b'{"sensor')
    rig.deliver(events.validation_feed, [valid, unknown_risk], [truncated])
    output_df = spark.read.parquet(str(rig.output / "validation"))
    valid_df = events.get_valid_events(output_df).select(
        "msg_offset", "event_key", "nivel_riesgo"
    )
    assert_same_rows(valid_df, [(0, "T", "ALTO")])
    assert_same_rows(
        events.get_quarantined_messages(output_df),
        [(*unknown_risk.values(), "unknown_risk"), (*truncated.values(), "unreadable")],
    )


def test_alerts_are_deduplicated_after_restart(rig, odd_folder):
    messages = odd_tables.sensor_messages()
    payload_columns = ", ".join(SENSOR_PAYLOAD_SCHEMA.names)
    rig.deliver(alerts.distinct_alerts_feed, messages[:300])
    rig.forget_last_commit("distinct_alerts")
    actual = rig.deliver(alerts.distinct_alerts_feed, messages[300:], messages)
    query = f"""
        SELECT list(kafka_timestamp), {payload_columns} FROM decoded_messages
        WHERE nivel_riesgo IN ('ALTO', 'CRITICO') GROUP BY msg_value, {payload_columns}
    """
    expected = run_reference_sql(odd_folder, query)
    assert Counter(row[1:] for row in actual) == Counter(row[1:] for row in expected)
    assert set(actual) <= {
        (timestamp, *row[1:]) for row in expected for timestamp in row[0]
    }


def test_drops_duplicate_alerts_within_watermark(rig):
    build_feed = partial(alerts.distinct_alerts_feed, lateness="10 minutes")
    rig.deliver(build_feed, [make_sensor_message(0, 0), make_sensor_message(1, 5)])
    actual = rig.deliver(
        build_feed, [make_sensor_message(2, 60), make_sensor_message(3, 9, sensor=2)]
    )
    assert sorted(row[1] for row in actual) == [1, 2]


def test_finalized_window_is_emitted_once_and_drops_late_data(rig):
    def get_window_counts(*batches):
        rows = rig.deliver(statistics.finalized_feed, *batches)
        return sorted((start, total) for start, _, _, total, *_ in rows)

    assert (
        get_window_counts(
            [
                make_sensor_message(0, 10),
                make_sensor_message(1, 60),
                make_sensor_message(2, 179.999),
            ]
        )
        == []
    )
    assert get_window_counts(
        [make_sensor_message(3, 59.999), make_sensor_message(4, 180)]
    ) == [(at(0), 2)]
    rig.forget_last_commit("window_finalized")
    assert get_window_counts(
        [make_sensor_message(5, 20), make_sensor_message(6, 70)],
        [make_sensor_message(7, 240)],
    ) == [(at(0), 2), (at(60), 2)]


def test_windows_before_1970_are_emitted(rig):
    pre_epoch_timestamps = [datetime(1969, 12, 31, 23, 58), datetime(1, 1, 1)]
    messages = [
        make_sensor_message(0, 0) | {"kafka_timestamp": timestamp}
        for timestamp in pre_epoch_timestamps
    ] + [make_sensor_message(2, 0)]
    assert sorted(
        row[0] for row in rig.deliver(statistics.finalized_feed, messages)
    ) == sorted(pre_epoch_timestamps)


@pytest.mark.parametrize(
    "name", ["escalations", "corroborated", "silences", "window_by_sensor"]
)
def test_feed_reads_only_day_partitions_affected_by_late_messages(spark, rig, name):
    def make_daily_messages(day, readings):
        return [
            make_sensor_message(10 * day + n, day * 86_400 + n, risk_level, sensor)
            for n, (risk_level, sensor) in enumerate(readings)
        ]

    daily_readings = [("BAJO", 1), ("MEDIO", 1), ("CRITICO", 1), ("ALTO", 2)]
    messages_by_day = [make_daily_messages(day, daily_readings) for day in range(5)]
    late_messages = [messages_by_day[0].pop(2), messages_by_day[4].pop(2)]
    rig.deliver(FEEDS[name], sum(messages_by_day, []))
    start_epoch_day = (at(0) - datetime(1970, 1, 1)).days
    patterns = (f"*/*/epoch_day={start_epoch_day + day}/*.parquet" for day in (1, 2, 3))
    unaffected_files = {
        file: file.read_bytes()
        for pattern in patterns
        for file in rig.output.glob(pattern)
    }
    assert len(unaffected_files) >= 3

    # Temporarily corrupt the intervening day partitions so that reading them would fail.
    for file in unaffected_files:
        file.write_bytes(b"not Parquet")
    rig.send(late_messages)
    feed = FEEDS[name](rig.topic.subscribe(spark, str(rig.progress)), str(rig.output))
    run_feeds([feed], str(rig.progress))
    for file, content in unaffected_files.items():
        file.write_bytes(content)

    expected = StreamTestHarness(spark, rig.output / "whole").deliver(
        FEEDS[name], sum(messages_by_day, late_messages)
    )
    assert_same_rows(feed.read(), expected)
    assert not (rig.progress / name / "state").exists()


def test_stream_join_with_large_lookup_spreads_skewed_key_across_tasks(
    spark, rig, as_if_large
):
    def build_join_feed(messages, output):
        lookup_df = make_dataframe(
            spark, "msg_partition bigint, name string", [(0, "busy"), (1, "idle")]
        )
        joined_df = lookup_join(messages, lookup_df, ["msg_partition"])
        return append_feed(
            "joined", joined_df.selectExpr("name", "spark_partition_id() AS t"), output
        )

    partition_counts = Counter(
        rig.deliver(build_join_feed, [make_message(n, 0) for n in range(400)])
    )
    assert partition_counts.total() == 400
    assert set(partition_counts) == {("busy", 0), ("busy", 1)}


def test_state_store_defaults_to_rocksdb(spark, rig):
    rig.deliver(alerts.distinct_alerts_feed, [make_sensor_message(0, 0)])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    assert (
        "RocksDBStateStoreProvider"
        in (rig.progress / "distinct_alerts/offsets/0").read_text()
    )


@pytest.mark.parametrize(("lateness", "first_minute"), [(None, 2), ("2 minutes", 1)])
def test_watermark_controls_whether_late_data_updates_window(
    rig, lateness, first_minute
):
    build_feed = partial(statistics.by_type_feed, lateness=lateness)
    actual = rig.deliver(
        build_feed,
        *([make_sensor_message(0, seconds)] for seconds in (10, 600, 630, 20)),
    )
    assert {row[0]: row[3] for row in actual} == {at(0): first_minute, at(600): 2}


def test_upsert_writes_only_changed_windows(spark, rig):
    rig.deliver(
        statistics.by_type_feed,
        [make_sensor_message(n, 60 * n) for n in range(9)],
        [make_sensor_message(9, 61)],
    )
    latest_batch_dir = max((rig.output / "window_by_type").iterdir())
    assert_same_rows(
        spark.read.parquet(str(latest_batch_dir)).select("window_start"), [(at(60),)]
    )


def test_feed_rejects_output_inconsistent_with_checkpoint(rig, tmp_path):
    rig.deliver(
        statistics.by_type_feed,
        [make_sensor_message(0, 0)],
        [make_sensor_message(1, 1)],
    )
    rig.send([make_sensor_message(2, 2)])
    for mismatched_dirs in (
        (rig.output, tmp_path / "new"),
        (tmp_path / "empty", rig.progress),
    ):
        rig.output, rig.progress = mismatched_dirs
        with pytest.raises(
            StreamingQueryException, match="not written with this progress"
        ):
            rig.deliver(statistics.by_type_feed)


def test_late_alert_merges_two_episodes(rig):
    isolated_alerts = [
        make_sensor_message(0, 0),
        make_sensor_message(1, 600, "CRITICO"),
        make_sensor_message(2, 900.001),
    ]
    assert len(rig.deliver(alerts.episodes_feed, isolated_alerts)) == 3
    assert_same_rows(
        rig.deliver(
            alerts.episodes_feed,
            [make_sensor_message(3, 300, "BAJO")],
            [make_sensor_message(4, 300)],
        ),
        [(1, at(0), at(600), 3, 1), (1, at(900.001), at(900.001), 1, 0)],
    )


def test_late_alert_rewrites_only_affected_episodes(spark, rig):
    day_seconds = 86_400
    daily_alerts = [make_sensor_message(n, n * day_seconds) for n in range(5)]
    actual = rig.deliver(
        alerts.episodes_feed,
        daily_alerts,
        [make_sensor_message(5, -300), make_sensor_message(6, 4 * day_seconds + 300)],
    )
    extended_episodes = [
        (1, at(-300), at(0), 2, 0),
        (1, at(4 * day_seconds), at(4 * day_seconds + 300), 2, 0),
    ]
    assert_same_rows(
        actual,
        extended_episodes
        + [(1, at(n * day_seconds), at(n * day_seconds), 1, 0) for n in (1, 2, 3)],
    )
    latest_batch_df = spark.read.parquet(str(max((rig.output / "episodes").iterdir())))
    assert_same_rows(
        latest_batch_df.filter("NOT _deleted").drop("_instalment", "_deleted"),
        extended_episodes,
    )


def test_late_messages_create_and_retract_escalation(rig):
    def get_escalation_offsets(*batches):
        return [
            offset for _, offset, *_ in rig.deliver(fleet.escalations_feed, *batches)
        ]

    assert (
        get_escalation_offsets(
            [make_sensor_message(0, 400, "MEDIO"), make_sensor_message(1, 599, "ALTO")]
        )
        == []
    )
    assert get_escalation_offsets(
        [make_sensor_message(2, 299, "BAJO")], [make_sensor_message(3, 0, "unknown")]
    ) == [1]
    assert get_escalation_offsets([make_sensor_message(4, 299.5, "MEDIO")]) == []


def test_late_alert_from_another_sensor_corroborates_earlier_event(rig):
    uncorroborated_alerts = [
        make_sensor_message(0, 239, "CRITICO"),
        make_sensor_message(1, 240),
        make_sensor_message(2, 118.999, sensor=2),
    ]
    assert rig.deliver(alerts.corroboration_feed, uncorroborated_alerts) == []
    actual = rig.deliver(
        alerts.corroboration_feed, [make_sensor_message(3, 359, sensor=2)]
    )
    assert [offset for _, offset, *_ in actual] == [0]


def test_municipality_reenters_ranking_with_full_count(rig):
    def get_top_municipality(municipalities):
        messages = [
            make_message(0, 0, nivel_riesgo="ALTO", departamento="D", municipio=name)
            for name in municipalities
        ]
        return rig.deliver(partial(alerts.top_municipalities_feed, limit=1), messages)

    assert get_top_municipality("BBA") == [(at(0), 1, "B", "D", 2)]
    assert get_top_municipality("A") == [(at(0), 1, "A", "D", 2)]
    assert get_top_municipality("B") == [(at(0), 1, "B", "D", 3)]


def test_inactivity_gap_opens_closes_and_is_retracted_by_late_message(rig):
    heartbeat = make_message(1, 7200.5, b"PING")
    assert rig.deliver(fleet.silences_feed, [make_sensor_message(0, 0), heartbeat]) == [
        (1, at(0), None, 7200.5)
    ]
    assert rig.deliver(fleet.silences_feed, [make_sensor_message(2, 9000)]) == [
        (1, at(0), at(9000), 9000.0)
    ]
    assert rig.deliver(fleet.silences_feed, [make_sensor_message(3, 7200)]) == []


def test_backfill_is_idempotent_and_live_feed_resumes(spark, rig):
    def make_temperature_message(seconds, temperature):
        return make_message(0, seconds, departamento=None, temperatura=temperature)

    table = DepartmentStatisticsTable(
        spark, str(rig.output), start=datetime(2024, 12, 20, 18, 1, 30)
    )

    def build_live_feed(messages, _):
        return table.live_feed(messages)

    first_batch = [
        make_temperature_message(5, None),
        make_temperature_message(70, 10),
        make_temperature_message(89.9, 20),
        make_temperature_message(90, 60),
    ]
    assert rig.deliver(build_live_feed, first_batch) == [(at(60), None, 1, 0, 60.0)]
    for _ in range(2):
        table.backfill(rig.topic.read(spark))
        assert_same_rows(
            table.read(), [(at(0), None, 1, 1, None), (at(60), None, 3, 2, 30.0)]
        )
    rig.forget_last_commit("department_statistics")
    actual = rig.deliver(build_live_feed, [make_temperature_message(100, 10)])
    assert_same_rows(actual, [(at(0), None, 1, 1, None), (at(60), None, 4, 2, 25.0)])


def test_monthly_counts_update_as_csv_files_arrive(spark, rig, tmp_path, odd_folder):
    lines = odd_tables.make_csv_lines()
    for file_ids in ({1, 2}, {3, 4, 5, 6, 7, 9}):
        input_dir = write_csv_files(
            tmp_path / "inbox", [line for line in lines if line[0] in file_ids]
        )
        feed = monthly_counts_feed(
            stream_csv(spark, input_dir, THEFT_REPORT_SCHEMA), str(rig.output)
        )
        run_feeds([feed], str(rig.progress))
        rig.forget_last_commit(feed.name)
    assert_same_rows(feed.read(), stream_incident_monthly_counts(spark, odd_folder))
