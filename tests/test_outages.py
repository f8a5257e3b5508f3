"""Outages, missed schedules and the status stream, against plain loops and hand-worked rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from jobwatch import tasks
from jobwatch.plans.runs import failure_recovery_times, run_durations
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outages_equal_a_plain_loop(spark, folder):
    history = tasks.tables(spark, data_dir(folder), "job_history").history
    by_job = defaultdict(list)
    for r in sorted(run_durations(history).collect()):
        by_job[r.job_id.lower()].append(r)
    expected = set()
    for job, rows in by_job.items():
        failed = []
        for r in [*rows, None]:
            if r and r.run_status == 0:
                failed.append(r)
            elif failed and (r is None or r.run_status == 1):
                start, end = failed[0].run_end, r and r.run_end
                gap = int((end - start).total_seconds()) if start and end else None
                expected.add((failed[0].instance_id, job, start, len(failed), r and r.instance_id, end, gap))
                failed = []
    assert expected
    for width in (None, 50_000):
        assert {tuple(r) for r in failure_recovery_times(history, width).collect()} == expected


def at(clock: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2026-06-05 {clock}")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_status_stream_equals_the_log(spark, folder, scratch):
    path = data_dir(folder)
    table = f"status_{os.path.basename(scratch).replace('-', '_')}"
    first = tasks.job_status_from_log_stream(spark, path, table, f"{scratch}/one").collect()
    tasks.job_status_from_log_stream(spark, path, table, f"{scratch}/two")  # the whole log again
    again = spark.sql(f"SELECT * FROM {table}").collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    log = tasks.tables(spark, path, "job_history").history
    expected = log.groupBy(F.lower("job_id")).agg(F.max(F.expr("IF(step_id = 0, instance_id, NULL)")), F.max(F.expr("IF(step_id > 0 AND run_status = 0, instance_id, NULL)")))
    assert {(r.job_id, r.outcome_instance_id, r.failed_instance_id) for r in first} == {tuple(r) for r in expected.collect()}
