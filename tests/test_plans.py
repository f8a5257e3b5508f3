"""What the physical plans read, and what the jobs that write leave behind."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from jobwatch import tasks
from jobwatch.plans.health import validate_history
from jobwatch.plans.maintenance import merge_history_export
from tests.conftest import data_dir
from tests.golden import golden_tables


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_executing_report_computes_the_running_jobs_once_and_bounds_the_log(spark):
    plan = _plan(tasks.executing_jobs(spark, data_dir("sf0.01")))
    # The checkpointed running jobs stand for all tables but the log.
    assert set(re.findall(r"(\w+)\.parquet", plan)) == {"job_history"}
    assert re.search(r"run_date#\d+ >= 2026\d+\)+ AND \(run_date#\d+ <= 2026\d+", plan)


def test_narrow_queries_read_narrow_columns(spark):
    plan = _plan(tasks.latest_outcome_ids(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull" in plan and "message" not in plan


def test_validation_divides_the_log(spark, scratch):
    t = golden_tables(spark)
    first = t.history.where("instance_id = 1")
    bad = {
        90: {"run_time": F.lit(60)},
        91: {"job_id": F.lit("gone")},
        92: {"step_id": F.lit(9)},
        93: {"run_status": F.lit(5)},
        94: {"run_duration": F.lit(160)},
    }
    log = t.history.union(first)
    for instance, change in bad.items():
        log = log.union(first.withColumns(change | {"instance_id": F.lit(instance).cast("long")}))
    counts = {r.check_name: r.bad_rows for r in validate_history(log, t.jobs, t.steps, f"{scratch}/log").collect()}
    # j08's log keeps step 1, which is still defined; the unknown job's step is unknown too.
    assert counts == {"repeated_row": 1, "bad_start": 1, "unknown_job": 1, "unknown_step": 2, "bad_status": 1, "bad_duration": 1}
    ids = lambda outcome: sorted(r.instance_id for r in spark.read.parquet(f"{scratch}/log/outcome={outcome}").collect())
    assert ids("quarantine") == sorted(bad)
    assert ids("clean") == list(range(1, 24))
    assert ids("repeat") == [1]


def test_merging_a_small_export_writes_only_its_new_rows(spark, scratch):
    history = golden_tables(spark).history
    target = os.path.join(scratch, "log")
    merge_history_export(history.where("instance_id <= 20").coalesce(1), target)
    before = set(os.listdir(target))
    merged = merge_history_export(history.where("instance_id >= 19").union(history.where("instance_id = 23")), target)
    assert sorted(r.instance_id for r in merged.collect()) == list(range(1, 24))
    added = [f for f in set(os.listdir(target)) - before if f.endswith(".parquet")]
    assert before <= set(os.listdir(target)) | {"_SUCCESS", "._SUCCESS.crc"}
    assert spark.read.parquet(*(os.path.join(target, f) for f in added)).count() == 3
