"""Tests for the monitor and its topics. A fake data source replaces the Kafka connector."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from atalaya.plans.catalogue import equivalent_sql
from atalaya.plans.monitoring import monitor
from atalaya.plans.monitoring.audit import find_offset_gaps
from atalaya.plans.monitoring.events import events_feed
from atalaya.plans.monitoring.publisher import publish_readings, publishing_feed
from atalaya.schemas import MESSAGE_SCHEMA, SENSOR_READING_SCHEMA
from atalaya.sources import topics
from atalaya.sources.topics import FolderTopic, KafkaTopic, open_topic
from atalaya.streaming.feeds import append_feed, run_feeds
from tests import odd_tables
from tests.streams import StreamTestHarness, make_fake_kafka_source
from tests.support import at, make_dataframe, make_message, collect_rows

pytestmark = pytest.mark.usefixtures("two_state_partitions")


def three_feeds(harness):
    return monitor.build_monitor_feeds(
        harness.topic.subscribe(harness.spark, str(harness.progress)),
        str(harness.output),
    )


def failing_at_offset_zero(messages, output):
    return append_feed("failing", messages.selectExpr("1 div msg_offset AS n"), output)


def run(harness, **options):
    return monitor.run_monitor(
        harness.spark,
        harness.topic,
        str(harness.progress),
        str(harness.output),
        **options,
    )


def test_bounded_monitor_drops_late_messages_from_windows_but_not_from_alerts(
    spark, tmp_path
):
    harness = StreamTestHarness(spark, tmp_path)
    harness.send(
        *([make_message(0, seconds, nivel_riesgo="ALTO")] for seconds in (600, 630, 20))
    )
    feeds = run(harness, bounded=True)
    assert collect_rows(feeds[monitor.EVENT_TYPE_FEED].read()) == [
        (at(600), at(660), None, 2, None, None)
    ]
    assert feeds[monitor.ALERTS_FEED].read().count() == 3


def test_all_live_feeds_stop_when_one_terminates(spark, tmp_path):
    harness = StreamTestHarness(spark, tmp_path)
    feeds = [
        replace(feed, interval="200 milliseconds") for feed in three_feeds(harness)
    ]
    with ThreadPoolExecutor() as pool:
        future = pool.submit(run_feeds, feeds, str(harness.progress), live=True)
        deadline = time.time() + 120
        harness.send([make_message(0, 0, nivel_riesgo="ALTO")])
        while (
            len(list(harness.progress.glob("*/commits/0"))) < 3
            and time.time() < deadline
        ):
            time.sleep(0.2)
        active_queries = spark.streams.active
        active_queries[0].stop()
        future.result(timeout=120)
    assert {query.name.partition("-")[0] for query in active_queries} == {
        feed.name for feed in feeds
    }
    assert spark.streams.active == []
    assert [feed.read().count() for feed in feeds] == [1, 1, 1]


def test_feed_failure_stops_other_feeds_and_propagates(spark, tmp_path):
    harness = StreamTestHarness(spark, tmp_path)
    harness.send([make_message(0, 0)])
    messages = harness.topic.subscribe(spark, str(harness.progress))
    feeds = [
        *three_feeds(harness),
        failing_at_offset_zero(messages, str(harness.output)),
    ]
    with pytest.raises(StreamingQueryException, match="DIVIDE_BY_ZERO"):
        run_feeds(feeds, str(harness.progress), live=True)
    assert spark.streams.active == []


def test_keyboard_interrupt_stops_all_feeds(spark, tmp_path, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(StreamingQuery, "isActive", property(raise_interrupt))
    with pytest.raises(KeyboardInterrupt):
        run(StreamTestHarness(spark, tmp_path), live=True)
    assert spark.streams.active == []


def test_latest_starting_offsets_skip_backlog_only_on_first_run(spark, tmp_path):
    harness = StreamTestHarness(spark, tmp_path, starting_offsets="latest")
    assert harness.deliver(events_feed, [make_message(7, 0), make_message(8, 1)]) == []
    post_gap_message = make_message(500, 2)
    new_partition_message = {**make_message(3, 3), "msg_partition": 1}
    actual = harness.deliver(events_feed, [post_gap_message], [new_partition_message])
    assert sorted(row[:2] for row in actual) == [(0, 500), (1, 3)]


def test_feed_resumes_after_unread_messages_expire(spark, tmp_path):
    harness = StreamTestHarness(spark, tmp_path)
    harness.send([make_message(0, 0)])
    with pytest.raises(StreamingQueryException):
        harness.deliver(failing_at_offset_zero)
    (harness.folder / "1.parquet").unlink()
    assert harness.deliver(failing_at_offset_zero, [make_message(1, 1)]) == [(1,)]


def test_publishing_twice_appends_with_new_offsets(spark, tmp_path):
    readings = make_dataframe(
        spark, SENSOR_READING_SCHEMA, odd_tables.sensor_readings()
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    reading_count = readings.count()
    assert [publish_readings(readings, topic) for _ in range(2)] == [
        reading_count,
        reading_count,
    ]
    published = topic.read(spark)
    assert (
        published.select("msg_partition", "msg_offset").distinct().count()
        == 2 * reading_count
    )
    assert published.filter("kafka_timestamp IS NULL").isEmpty()


def test_publishing_skewed_partitions_keeps_offsets_contiguous_without_reading_old_messages(
    spark, tmp_path
):
    readings = make_dataframe(
        spark, SENSOR_READING_SCHEMA, odd_tables.sensor_readings()
    )
    topic = FolderTopic(str(tmp_path))
    published_count = publish_readings(readings.repartition(5, "sensor_id"), topic)
    # Temporarily corrupt the existing files so the next publish fails if it reads them.
    original_contents = {file: file.read_bytes() for file in tmp_path.glob("*.parquet")}
    for file in original_contents:
        file.write_bytes(b"not Parquet")
    published_count += publish_readings(readings.repartition(7, "zona"), topic)
    for file, content in original_contents.items():
        file.write_bytes(content)
    (tmp_path / "_end_offsets.json").unlink()
    published_count += publish_readings(readings.repartition(3), topic)
    assert find_offset_gaps(topic.read(spark)).isEmpty()
    assert (
        topic.read(spark).select("msg_partition", "msg_offset").distinct().count()
        == published_count
    )


def test_publish_returns_written_count_for_nondeterministic_input(spark, tmp_path):
    readings = make_dataframe(
        spark, SENSOR_READING_SCHEMA, odd_tables.sensor_readings() * 5
    )
    nondeterministic_df = readings.filter(
        "double(java_method('java.lang.Math', 'random')) < 0.5"
    )
    topic = FolderTopic(str(tmp_path))
    assert publish_readings(nondeterministic_df, topic) == topic.read(spark).count()


def test_replay_to_kafka_topic_is_rejected(spark):
    with pytest.raises(ValueError, match="record times"):
        publish_readings(
            make_dataframe(spark, SENSOR_READING_SCHEMA, []),
            KafkaTopic("a:9092", "t"),
            replay=True,
        )


def test_live_monitor_skips_backlog_and_counts_all_new_messages(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"), starting_offsets="latest")
    dirs = (str(tmp_path / name) for name in ("progress", "out"))
    topic.publish(
        make_dataframe(spark, MESSAGE_SCHEMA, [make_message(7, 0, nivel_riesgo="ALTO")])
    )
    with monitor.live_monitor(spark, topic, *dirs, interval="0.2 seconds") as feeds:
        for offset in (8, 900):
            topic.publish(
                make_dataframe(
                    spark,
                    MESSAGE_SCHEMA,
                    [make_message(offset, 60, nivel_riesgo="ALTO")],
                )
            )
            assert len(spark.streams.active) == 3
    window_counts = monitor.monitor_overview(feeds).select(
        "window_start", "total_eventos"
    )
    assert collect_rows(window_counts) == [(at(60), 2)] * 3
    assert spark.streams.active == []


def test_streaming_readings_are_published_incrementally(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    topic = FolderTopic(str(tmp_path / "topic"))
    for expected_count, event_type in enumerate(("HUMO", "CAÍDA"), 1):
        batch_df = make_dataframe(
            spark, SENSOR_READING_SCHEMA, [{"tipo_evento": event_type}]
        )
        batch_df.write.mode("append").parquet(input_dir)
        readings = spark.readStream.schema(SENSOR_READING_SCHEMA).parquet(input_dir)
        run_feeds([publishing_feed(readings, topic)], str(tmp_path / "progress"))
        assert topic.read(spark).count() == expected_count
    keys = topic.read(spark).orderBy("msg_offset").selectExpr("string(msg_key)")
    assert collect_rows(keys) == [("HUMO",), ("CAÍDA",)]


def test_kafka_topic_defaults_to_latest_offsets_and_tolerates_data_loss():
    topic = open_topic("kafka://a:9092,b:9092/sensors", options={"minPartitions": "64"})
    assert isinstance(topic, KafkaTopic)
    assert topic.source_options() == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "sensors",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "minPartitions": "64",
    }
    assert topic.sink_options()["topic"] == "sensors"
    with pytest.raises(ValueError):
        open_topic("kafka://a:9092")


def test_publisher_and_monitor_use_kafka_connector_schema(spark, tmp_path, monkeypatch):
    spark.dataSource.register(make_fake_kafka_source())
    monkeypatch.setattr(topics, "KAFKA_FORMAT", "stand_in")
    topic = KafkaTopic(servers=str(tmp_path), name="sensors")

    def publish(sensor_id):
        reading = {
            "sensor_id": sensor_id,
            "tipo_evento": "CAÍDA",
            "nivel_riesgo": "ALTO",
        }
        publish_readings(make_dataframe(spark, SENSOR_READING_SCHEMA, [reading]), topic)

    def consume():
        feed = events_feed(
            topic.subscribe(spark, f"{tmp_path}/progress"), str(tmp_path)
        )
        run_feeds([feed], f"{tmp_path}/progress")
        return [row[:5] for row in collect_rows(feed.read())]

    publish(1)
    assert topic.subscribe(spark, f"{tmp_path}/progress").schema == MESSAGE_SCHEMA
    assert consume() == []
    publish(2)
    assert consume() == [(3, 1, "CAÍDA", at(0), 2)]
