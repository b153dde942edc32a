"""Tests for CLI commands. All use the shared session except one, which runs a subprocess."""

import os
import signal
import subprocess
import sys
import time
from pathlib import Path

import pytest

import atalaya
from atalaya.cli import build_parser
from atalaya.plans.incidents.reports import REPORTS
from tests import odd_tables
from tests.streams import StreamTestHarness
from tests.support import make_message, write_csv_files

pytestmark = pytest.mark.usefixtures("two_state_partitions")


@pytest.fixture
def run(spark, capsys):
    def run_command(*argv) -> list[str]:
        args = build_parser().parse_args(list(map(str, argv)))
        args.run(spark, args)
        return capsys.readouterr().out.splitlines()

    return run_command


def test_commands_on_csv_files(run, tmp_path):
    weapon = "x" * 3000
    lines = [
        (1, 1, odd_tables.CSV_HEADER),
        (1, 2, f"D,M,2024-03-01,08:00,G,E,{weapon},Z,1"),
    ]
    input_dir = write_csv_files(tmp_path / "inbox", lines)
    output_lines = run("analyze", input_dir, tmp_path / "analysis")
    assert [line[2:] for line in output_lines if line.startswith("# ")] == [
        *REPORTS,
        "summary",
    ]
    assert f"{weapon}\t1\t100.0" in output_lines
    run("load", input_dir, tmp_path / "loaded", "--layout", "csv-inferred")
    assert run("show", tmp_path / "loaded")[1].startswith("D\tM\t2024-03-01\t8:00:00")
    run("count", input_dir, tmp_path, "--progress", tmp_path / "progress")
    assert run("show", tmp_path / "monthly_counts")[1:] == ["D\t2024\t3\t1"]


def test_validates_merges_and_loads_csv_files(run, tmp_path):
    for day, municipalities in ((1, ["OLD", "OLDER"]), (2, ["NEW", ""])):
        lines = [
            (1, 1, odd_tables.CSV_HEADER),
            *((1, 2, f"D,{municipality},,,G,,,,") for municipality in municipalities),
        ]
        os.utime(
            Path(write_csv_files(tmp_path / "inbox" / str(day), lines), "1.csv"),
            (day, day),
        )
    report = [
        line.split("\t")
        for line in run("validate", tmp_path / "inbox", tmp_path / "v")[1:]
    ]
    assert sorted((name, accepted) for _, name, *_, accepted in report) == [
        ("1.csv", "1"),
        ("1.csv", "2"),
    ]
    run("merge", tmp_path / "inbox", tmp_path / "merged")
    run("load", tmp_path / "merged", tmp_path / "loaded", "--layout", "merged")
    run("load", tmp_path / "loaded", tmp_path / "copy", "--layout", "loaded")
    municipalities = [
        line.split("\t")[1] for line in run("show", tmp_path / "copy")[1:]
    ]
    assert sorted(municipalities) == ["NEW", "NULL"]


def test_commands_on_data_directory(run, tmp_path, odd_folder):
    output_lines = run("validate", odd_folder, tmp_path / "validated", "--tables")
    assert len(output_lines) == 1 + len(odd_tables.make_csv_files())
    run("merge", odd_folder, tmp_path / "delivered", "--tables", "--compact")
    assert {line[0] for line in run("show", tmp_path / "delivered")[1:]} == set("13678")
    run("query", "top_departments", odd_folder, "--output", tmp_path / "top")
    assert run("show", tmp_path / "top") == run("query", "top_departments", odd_folder)


def test_commands_on_topic(spark, run, tmp_path, odd_folder):
    topic = tmp_path / "topic"
    progress_args = ("--progress", tmp_path / "progress")
    run("publish", f"{odd_folder}/sensor_readings.parquet", topic, "--replay")
    feed_names = ("latest_state", "alert_rate", "prioritised_alerts")
    run(
        "feed",
        topic,
        tmp_path,
        *feed_names,
        "--lateness",
        "1 day",
        "--history",
        odd_folder,
        *progress_args,
    )
    assert len(run("show", tmp_path / "latest_state")) == 1 + len(
        set(odd_tables.SENSOR_IDS) - {None}
    )
    assert len(run("show", tmp_path / "prioritised_alerts")) > 1
    run(
        "backfill",
        topic,
        tmp_path / "stats",
        "2024-11-20T05:00:01",
        "--archive",
        topic,
        *progress_args,
    )
    total_count = sum(
        int(line.split("\t")[2]) for line in run("show", tmp_path / "stats")[1:]
    )
    assert total_count == spark.read.parquet(str(topic)).count()


def test_live_monitor_prints_all_alerts_untruncated_and_exits_on_sigint(
    spark, tmp_path
):
    harness = StreamTestHarness(spark, tmp_path)
    municipality = "a municipality with a name of more than twenty characters"
    harness.send(
        [
            make_message(n, 0, nivel_riesgo="ALTO", municipio=municipality)
            for n in range(30)
        ]
    )
    command = [sys.executable, "-m", "atalaya", "--master", "local[2]"]
    command += ["monitor", harness.folder, "--progress", harness.progress, "--live"]
    root = Path(atalaya.__file__).parents[1]
    log_path = tmp_path / "log"
    deadline = time.time() + 300
    with log_path.open("w") as log_file:
        process = subprocess.Popen(command, cwd=root, stdout=log_file, stderr=log_file)
    while (
        len(list(harness.progress.glob("*/commits/0"))) < 3 and time.time() < deadline
    ):
        assert process.poll() is None, log_path.read_text()
        time.sleep(0.2)
    process.send_signal(signal.SIGINT)
    assert process.wait(120) == 130, log_path.read_text()
    assert log_path.read_text().count(municipality) == 30
    assert log_path.read_text().count("total_eventos") == 2
