"""Queries without a single exact answer, checked against brute force.

Step reachability is compared with a breadth-first search in plain Python,
the sketched quantiles and distinct counts with exact values and their
stated error bounds, and the learned risk score with a constant base rate
on held-out runs.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from jobwatch import schemas, tasks
from jobwatch.plans.risk import remaining_forecast
from jobwatch.plans.runs import run_durations
from jobwatch.functions.sqltext import duration_sql, run_start_sql
from jobwatch.plans import risk
from tests.compare import duckdb_result
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def _bfs_hops(steps: list[tuple]) -> dict[tuple, int]:
    """Fewest moves from step 1 to every reachable step, job by job."""
    by_job: dict[str, dict[int, tuple]] = defaultdict(dict)
    for job_id, step_id, ok_action, ok_step, fail_action, fail_step in steps:
        by_job[job_id][step_id] = (ok_action, ok_step, fail_action, fail_step)
    hops: dict[tuple, int] = {}
    for job_id, defined in by_job.items():
        if 1 not in defined:
            continue
        seen = {1: 0}
        queue = deque([1])
        while queue:
            here = queue.popleft()
            ok_action, ok_step, fail_action, fail_step = defined[here]
            for action, named in ((ok_action, ok_step), (fail_action, fail_step)):
                to = here + 1 if action == 3 else named if action == 4 else None
                if to is not None and to in defined and to not in seen:
                    seen[to] = seen[here] + 1
                    queue.append(to)
        hops.update({(job_id, s): h for s, h in seen.items()})
    return hops


@pytest.mark.parametrize("folder", FOLDERS)
def test_reachability_matches_breadth_first_search(spark, folder):
    path = data_dir(folder)
    steps = duckdb_result(
        "SELECT DISTINCT job_id, step_id, on_success_action, on_success_step_id, "
        "on_fail_action, on_fail_step_id FROM job_steps",
        path,
    )
    want = _bfs_hops([tuple(r) for r in steps.itertuples(index=False, name=None)])
    got = tasks.step_flow_reachability(spark, path).collect()
    keys = {(r.job_id, r.step_id) for r in steps.itertuples(index=False)}
    assert {(r.job_id, r.step_id) for r in got} == keys
    assert len(got) == len(keys)
    for r in got:
        expected = want.get((r.job_id, r.step_id))
        assert r.reachable == (expected is not None)
        assert r.hops == expected


def _exact_durations(path: str) -> dict[tuple, list[int]]:
    sql = f"""
    SELECT job_id, step_id, {duration_sql('run_duration')} AS secs
    FROM (SELECT DISTINCT * FROM job_history) h
    WHERE step_id > 0 AND run_status = 1
    """
    groups: dict[tuple, list[int]] = defaultdict(list)
    for job_id, step_id, secs in duckdb_result(sql, path).itertuples(index=False, name=None):
        groups[(job_id, int(step_id))].append(int(secs))
    return {k: sorted(v) for k, v in groups.items()}


def _within_rank(sorted_values: list[int], value: int, q: float) -> bool:
    n = len(sorted_values)
    target = math.ceil(q * n)
    slack = max(1.0, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - target) <= slack for r in ranks)


@pytest.mark.parametrize("folder", FOLDERS)
def test_step_quantiles_within_rank_error(spark, folder):
    path = data_dir(folder)
    exact = _exact_durations(path)
    got = tasks.step_duration_quantiles_approx(spark, path).collect()
    assert {(r.job_id, r.step_id) for r in got} == set(exact)
    assert len(got) == len(exact)
    for r in got:
        values = exact[(r.job_id, r.step_id)]
        assert r.attempts == len(values)
        assert _within_rank(values, r.p50_seconds, 0.5), (r, values)
        assert _within_rank(values, r.p95_seconds, 0.95), (r, values)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_failing_jobs_within_five_percent(spark, folder):
    path = data_dir(folder)
    sql = f"""
    SELECT CAST({run_start_sql('run_date', 'run_time')} AS DATE) AS run_day,
           count(*) AS failed_runs, count(DISTINCT job_id) AS jobs
    FROM (SELECT DISTINCT * FROM job_history) h
    WHERE step_id = 0 AND run_status = 0
    GROUP BY 1
    """
    exact = {
        (None if r.run_day is None or str(r.run_day) == "NaT" else str(r.run_day)[:10]): (r.failed_runs, r.jobs)
        for r in duckdb_result(sql, path).itertuples(index=False)
    }
    got = tasks.distinct_failing_jobs_approx(spark, path).collect()
    assert len(got) == len(exact)
    for r in got:
        day = None if r.run_day is None else r.run_day.isoformat()
        runs, jobs = exact[day]
        assert r.failed_runs == runs
        assert abs(r.approx_failing_jobs - jobs) <= 0.05 * jobs


@pytest.mark.parametrize("folder", FOLDERS)
def test_failure_risk_is_a_probability_per_job(spark, folder):
    path = data_dir(folder)
    got = tasks.next_run_failure_risk(spark, path).collect()
    jobs = duckdb_result("SELECT count(*) AS n FROM jobs", path).n[0]
    assert len(got) == jobs
    assert all(0.0 <= r.failure_risk <= 1.0 for r in got)
    assert all(r.failed_runs <= r.runs for r in got)


def test_failure_risk_beats_the_base_rate_on_held_out_runs(spark):
    t = tasks.tables(spark, data_dir("sf0.01"))
    _, _, learned_loss = risk.choose_risk_settings(t.history)
    sql = f"""
    WITH o AS (
        SELECT DISTINCT instance_id, job_id, run_status,
               epoch({run_start_sql('run_date', 'run_time')}) AS t
        FROM job_history WHERE step_id = 0
    ), o2 AS (SELECT * FROM o WHERE t IS NOT NULL),
    c AS (SELECT max(t) - (max(t) - min(t)) * {risk.HOLDOUT_SHARE} AS cut FROM o2),
    p AS (SELECT avg(CASE WHEN run_status = 0 THEN 1.0 ELSE 0.0 END) AS p FROM o2, c WHERE t < cut)
    SELECT avg(CASE WHEN run_status = 0 THEN -ln(p) ELSE -ln(1 - p) END) AS loss
    FROM o2, c, p WHERE t >= cut
    """
    base_loss = float(duckdb_result(sql, data_dir("sf0.01")).loss[0])
    assert learned_loss <= base_loss + 1e-9


def _log(spark, durations: dict[str, list[int]]):
    """Made-up successful outcomes with durations of under a minute, in order."""
    rows = [(j, s) for j, lasted in durations.items() for s in lasted]
    full = [(k, j, 0, "(Job outcome)", 0, 0, None, 1, 20260601, 0, s, 0, "made-up") for k, (j, s) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.JOB_HISTORY)


def test_forecast_rests_on_runs_longer_than_the_time_gone(spark):
    running = spark.createDataFrame([("a", 5), ("b", 30), ("c", 50), ("new", 7)], "_job_key string, elapsed_seconds long")
    log = _log(spark, {"A": [1, 2, 3, 10, 20], "b": [10] * 18 + [40, 50], "c": [10, 20]})
    got = {r[0]: tuple(r)[1:] for r in remaining_forecast(running, log).collect()}
    assert got["a"] == (5, 5, 10, 20, pytest.approx(0.25))
    # Eighteen of twenty runs were over by now: this one will be among the longest.
    assert got["b"] == (30, 20, 40, 50, pytest.approx(1))
    assert got["c"] == (50, 2, 50, 50, 1)
    assert got["new"] == (7, 0, None, None, None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_no_forecast_is_below_the_time_gone(spark, folder):
    for r in tasks.run_duration_forecast(spark, data_dir(folder)).collect():
        assert r.past_runs == 0 or r.elapsed_seconds <= r.forecast_seconds <= r.upper_seconds


def test_forecast_beats_the_plain_median_on_held_out_runs(spark):
    """Each job's latest run is held out and forecast when two thirds of it are over."""
    path = data_dir("sf0.1")
    runs = run_durations(tasks.tables(spark, path, "job_history").history).where("run_status = 1 AND duration_seconds > 2")
    last = runs.groupBy(F.lower("job_id").alias("_job_key")).agg(F.max("instance_id").alias("held"), F.max_by("duration_seconds", "instance_id").alias("lasted"))
    running = last.withColumn("elapsed_seconds", F.floor(F.col("lasted") * 2 / 3))
    log = tasks.tables(spark, path, "job_history").history.join(last.select("held"), F.col("instance_id") == F.col("held"), "left_anti")
    plain = spark.createDataFrame([], running.schema) if running.isEmpty() else running.withColumn("elapsed_seconds", F.lit(-1).cast("long"))
    errors = [
        remaining_forecast(r, log).where("past_runs > 0").agg(F.avg(F.abs(F.col("forecast_seconds") - F.col("lasted")))).first()[0] for r in (running, plain)
    ]
    assert errors[0] < errors[1]
