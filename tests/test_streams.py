"""Landing, publishing and refreshing: idempotence, restarts and SQL access."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from jobwatch import schemas, tasks
from jobwatch.operators.sequence import with_previous
from jobwatch.sources.tables import JobTables
from jobwatch.streaming import captures
from tests.compare import duckdb_result, rows_of
from tests.conftest import data_dir


def test_with_previous_matches_a_plain_window(spark):
    base = dt.datetime(2026, 1, 1)
    # Made-up sequence: one key captured every 5 hours for ten days, others sparsely.
    rows = [("hot", base + dt.timedelta(hours=5 * i), i % 3) for i in range(48)]
    rows += [("cold", base + dt.timedelta(days=d), None if d % 2 else d) for d in (0, 3, 4, 9)]
    rows += [("once", base, 7)]
    df = spark.createDataFrame(rows, "k string, at timestamp, v int")
    got = with_previous(df, "k", "at", ["v"], F.to_date("at")).select("k", "at", "previous_at", "previous_v")
    w = Window.partitionBy("k").orderBy("at")
    want = df.select("k", "at", F.lag("at").over(w).alias("previous_at"), F.lag("v").over(w).alias("previous_v"))
    assert sorted(got.collect()) == sorted(want.collect())


def _distinct_captures(path: str):
    return duckdb_result(
        "SELECT count(*) AS n FROM (SELECT DISTINCT captured_at, lower(job_id) FROM state_snapshots)", path
    ).n[0]


def test_changes_between_captures(spark):
    """A job starts, fails and recovers; another goes on failing. All rows are made up."""
    at = lambda clock: dt.datetime.fromisoformat(f"2026-06-05 {clock}")
    jobs = spark.createDataFrame([("A", "a", None, 1, None, None, at("00:00"), at("00:00")), ("B", "b", None, 1, None, None, at("00:00"), at("00:00"))], schemas.JOBS)
    steps = spark.createDataFrame([(j, 1, "load", "TSQL", None, None, 1, 0, 2, 0, 0, 0, None) for j in "AB"], schemas.JOB_STEPS)
    log = [(1, "B", 1, 0, 20260603, 80000, 100), (2, "B", 0, 0, 20260603, 80000, 100), (3, "A", 1, 0, 20260605, 100500, 1500), (4, "A", 0, 0, 20260605, 100500, 1500), (5, "A", 1, 1, 20260605, 103500, 500), (6, "A", 0, 1, 20260605, 103500, 500)]
    history = spark.createDataFrame([(i, j, s, "load " if s else "(Job outcome)", 0, 0, None, status, day, time, lasted, 0, "made-up") for i, j, s, status, day, time, lasted in log], schemas.JOB_HISTORY)
    states = {"10:00": 4, "10:15": 1, "10:30": 4, "10:45": 4}
    rows = [(at(clock), job, 0, 0, 0, 0, 0, 0, 0, None, 0, int(state == 1), 0, state) for clock, state in states.items() for job, state in (("a", state), ("b", 4))]
    captured = spark.createDataFrame(rows, schemas.STATE_SNAPSHOTS)
    changes = captures.attention_changes(captured, JobTables(jobs, steps, history)).collect()
    got = sorted((r.captured_at.strftime("%H:%M"), r.job_id, r.change, r.previous_status, r.status) for r in changes)
    assert got == [("10:15", "a", "entered", None, "executing"), ("10:30", "a", "changed", "executing", "failed"), ("10:45", "a", "left", "failed", None)]


def test_a_second_capture_query_lands_nothing_again(spark, scratch):
    places = os.path.join(scratch, "landed"), os.path.join(scratch, "checkpoint")
    first = tasks.executing_timeline(spark, data_dir("odd"), *places).count()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(places[0]).count()
    assert tasks.snapshot_state_changes(spark, data_dir("odd"), *places).count() >= 0 and first
    assert spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(places[0]).count() == files


def test_views_and_table_functions_answer_like_the_reports(spark):
    path = data_dir("sf0.01")
    counts = {r.object_name: r.row_count for r in tasks.register_report_views(spark, path).collect()}
    executing = tasks.executing_jobs(spark, path)
    assert counts["executing_jobs"] == executing.count()
    assert rows_of(spark.sql("SELECT * FROM executing_jobs").toPandas()) == rows_of(executing.toPandas())
    assert rows_of(spark.sql("SELECT * FROM failed_jobs").toPandas()) == rows_of(
        tasks.failed_jobs(spark, path).toPandas()
    )
    tasks.register_report_table_functions(spark, path)
    attention = spark.sql("SELECT * FROM jobs_needing_attention()")
    assert rows_of(attention.toPandas()) == rows_of(tasks.jobs_needing_attention(spark, path).toPandas())
    live = spark.sql("SELECT count(*) AS n FROM live_state_now()").first().n
    assert live == tasks.load_live_state(spark, path).count()
