"""Value tables for the column functions: packed values, elapsed text, commands."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobwatch.functions import (
    clean_description,
    corrected_elapsed_text,
    duration_seconds,
    elapsed_text,
    exec_date_text,
    failed_command_summary,
    recorded_text,
    retired_name,
    run_start,
    running_command_summary,
    seconds_between,
)

START_CASES = [
    (20240229, 5, dt.datetime(2024, 2, 29, 0, 0, 5)),
    (20240101, 0, dt.datetime(2024, 1, 1)),
    (20231231, 235959, dt.datetime(2023, 12, 31, 23, 59, 59)),
    (20230229, 0, None),
    (0, 0, None),
    (20240101, 240000, None),
]

DURATION_CASES = [
    # packed, decoded seconds, recorded text, corrected text of the decoded seconds
    (0, 0, "0", "0"),
    (59, 59, "59", "59"),
    (130, 90, "2:10", "1:30"),
    (10000, 3600, "2:46:40", "1:00:00"),
    (250000, 90000, "2:09:26:40", "1:01:00:00"),
    (1000000, 86400, "11:37:46:40", "1:00:00:00"),
    (None, None, None, None),
]

ELAPSED_CASES = [
    (0, "", "0"),
    (5, "5", "5"),
    (60, "1:00", "1:00"),
    (600, "10:00", "10:00"),
    (86399, "23:59:59", "23:59:59"),
    (86400, "1:24:00:00", "1:00:00:00"),
    (90000, "1:25:00:00", "1:01:00:00"),
    (216000, "2:00:00:00", "2:12:00:00"),
    (2073600, "36:00:00", "24:00:00:00"),
    (-5, "-5", None),
    (-15, "15", None),
    (None, None, None),
]

SAME = object()
COMMAND_CASES = [
    ("SSIS", '/ISSERVER "\\"\\cat\\proj\\Load.dtsx\\"" /SERVER host1', "Load.dtsx", "Load.dtsx (isserver)"),
    ("SSIS", '/FILE "\\"D:\\pkgs\\Clean.dtsx\\"" /REPORTING E', "Clean.dtsx", "Clean.dtsx (file)"),
    ("ssis", '/file "\\"D:\\pkgs\\Clean.DTSX\\""', "Clean.DTSX", "Clean.DTSX (file)"),
    ("SSIS", '/FILE "\\"D:\\dtsx\\Clean.dtsx\\""', "Clean.dtsx", "dtsx (file)"),
    ("SSIS", '/FILE "D:\\pkgs\\Clean.dtsx"', SAME, "Clean.dtsx (file)"),
    ("SSIS", "/FILE Clean.dtsx", SAME, SAME),
    ("SSIS", '/SQL "\\"\\folder\\Pkg\\""', "Pkg", SAME),
    ("SSIS", None, "", None),
    ("TSQL", "exec p1", SAME, SAME),
    ("TSQL", None, "", None),
    ("CmdExec", "run.cmd", SAME, ""),
    (None, "run.cmd", SAME, ""),
    ("ssis ", '/ISSERVER "\\"\\a\\B.dtsx\\""', "B.dtsx", "B.dtsx (isserver)"),
]


def test_run_start(spark):
    df = spark.createDataFrame([(d, t) for d, t, _ in START_CASES], "d int, t int")
    got = [r[0] for r in df.select(run_start("d", "t")).collect()]
    assert got == [want for _, _, want in START_CASES]


def test_run_start_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.createDataFrame([(20240310, 23000)], "d int, t int").select(run_start("d", "t")).first()
        assert row[0] == dt.datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_durations(spark):
    df = spark.createDataFrame([(c[0],) for c in DURATION_CASES], "d int")
    rows = df.select(
        duration_seconds("d"),
        recorded_text("d"),
        corrected_elapsed_text(duration_seconds("d")),
    ).collect()
    assert [tuple(r) for r in rows] == [c[1:] for c in DURATION_CASES]


def test_elapsed_text(spark):
    df = spark.createDataFrame([(c[0],) for c in ELAPSED_CASES], "s bigint")
    rows = df.select(elapsed_text("s"), corrected_elapsed_text("s")).collect()
    assert [tuple(r) for r in rows] == [c[1:] for c in ELAPSED_CASES]


def test_commands(spark):
    df = spark.createDataFrame([(s, c) for s, c, _, _ in COMMAND_CASES], "s string, c string")
    rows = df.select(running_command_summary("s", "c"), failed_command_summary("s", "c")).collect()
    for (sub, cmd, run_want, fail_want), row in zip(COMMAND_CASES, rows):
        assert row[0] == (cmd if run_want is SAME else run_want), (sub, cmd)
        assert row[1] == (cmd if fail_want is SAME else fail_want), (sub, cmd)


def test_seconds_between_counts_boundaries(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0, 0, 900000), dt.datetime(2024, 1, 1, 0, 0, 1, 100000))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert df.select(seconds_between("a", F.col("b"))).first()[0] == 1


@pytest.mark.parametrize(
    "description, want",
    [
        ("No description available.", ""),
        ("no description available. ", ""),
        (" No description available.", " No description available."),
        ("", ""),
        (None, None),
        ("nightly", "nightly"),
    ],
)
def test_clean_description(spark, description, want):
    df = spark.createDataFrame([(description,)], "d string")
    assert df.select(clean_description("d")).first()[0] == want


@pytest.mark.parametrize(
    "name, retired",
    [("ZZTop", True), ("zz1", True), ("ZZ_X", True), ("ZZ", False), ("Z_Z", False), ("load", False), (None, None)],
)
def test_retired_names(spark, name, retired):
    df = spark.createDataFrame([(name,)], "n string")
    assert df.select(retired_name("n")).first()[0] == retired


def test_exec_date_text(spark):
    df = spark.createDataFrame([(20240310, 23130), (0, 5)], "d int, t int")
    got = [r[0] for r in df.select(exec_date_text("d", "t")).collect()]
    assert got == ["03/10/2024 02:31:30", "//0 00:00:05"]
