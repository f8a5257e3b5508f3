"""Hand-built cases for the failure-message grouping and the duration drift.

All rows are invented for the tests; the messages imitate the scheduler's
wording but name no real account or server.
"""

from __future__ import annotations

from collections import Counter

import pytest

from jobwatch import schemas
from jobwatch.functions import message_pattern
from jobwatch.plans import stats

MESSAGE_CASES = [
    # raw message, expected pattern
    (
        "Executed as user: CORP\\svc_a. Started: 00:34:00  Finished: 00:36:54  Elapsed: 174.619 seconds. "
        "Transaction (Process ID 86347) was deadlocked.  The step failed.",
        "Transaction (Process ID #) was deadlocked. The step failed.",
    ),
    (
        "Executed as user: NT SERVICE\\Agent$ETL. (998278 rows affected). Login failed for user 'x'. "
        "[SQLSTATE 42000] (Error 18456).  The step failed.",
        "Login failed for user 'x'. [SQLSTATE #] (Error #). The step failed.",
    ),
    ("Error: code 0xC001541C source step 2", "Error: code # source step #"),
    ("  plain   text\twith\nspaces ", "plain text with spaces"),
    ("(1 row affected). done", "done"),
    ("", ""),
    (None, None),
]


def test_message_pattern_values(spark):
    rows = spark.createDataFrame([(m,) for m, _ in MESSAGE_CASES], "message string")
    got = [r[0] for r in rows.select(message_pattern("message")).collect()]
    assert got == [p for _, p in MESSAGE_CASES]


def _history(spark, rows):
    # (instance_id, job_id, step_id, message, run_status, run_date, run_time, run_duration)
    full = [
        (i, j, s, None, None, None, msg, st, d, t, dur, 0, "srv")
        for i, j, s, msg, st, d, t, dur in rows
    ]
    return spark.createDataFrame(full, schemas.JOB_HISTORY)


def test_failure_messages_count_attempts_once_per_pattern(spark):
    deadlock_a = "Transaction (Process ID 1) was deadlocked."
    deadlock_b = "Transaction (Process ID 2) was deadlocked."
    history = _history(
        spark,
        [
            (1, "A", 1, deadlock_a, 0, 20240101, 0, 5),
            (1, "A", 1, deadlock_a, 0, 20240101, 0, 5),  # the same row landed twice
            (2, "A", 1, deadlock_b, 0, 20240102, 0, 5),
            (3, "B", 2, deadlock_b, 0, 20240102, 0, 5),
            (4, "B", 2, deadlock_b, 1, 20240103, 0, 5),  # a success: not a failure
            (5, "B", 0, deadlock_b, 0, 20240103, 0, 5),  # an outcome row: not a step
            (6, "C", 1, None, 0, 20240103, 0, 5),
        ],
    )
    got = {
        (r.job_id, r.step_id, r.message_pattern): (
            r.failures,
            r.jobs_with_pattern,
            r.first_instance_id,
            r.last_instance_id,
            r.sample_message,
        )
        for r in stats.step_failure_messages(history).collect()
    }
    pattern = "Transaction (Process ID #) was deadlocked."
    assert got == {
        ("A", 1, pattern): (2, 2, 1, 2, deadlock_a),
        ("B", 2, pattern): (1, 2, 3, 3, deadlock_b),
        ("C", 1, None): (1, 1, 6, 6, None),
    }


AS_OF = "2024-03-15 12:00:00"


def test_duration_drift_periods_and_flag(spark):
    # Latest period: [03-08 12:00, 03-15 12:00); previous: [03-01 12:00, 03-08 12:00).
    rows = [
        # job S: three runs of 60 s before, three of 100 s after -> ratio 5/3, slowing
        (1, "S", 0, None, 1, 20240302, 0, 100),
        (2, "S", 0, None, 1, 20240303, 0, 100),
        (3, "S", 0, None, 1, 20240308, 115959, 100),
        (4, "S", 0, None, 1, 20240308, 120000, 140),
        (5, "S", 0, None, 1, 20240310, 0, 140),
        (6, "S", 0, None, 1, 20240315, 115959, 140),
        (7, "S", 0, None, 1, 20240315, 120000, 5000),  # at the report moment: outside
        (8, "S", 0, None, 1, 20240301, 115959, 5000),  # before the previous period
        (9, "S", 0, None, 0, 20240311, 0, 5000),  # a failure: not counted
        (10, "S", 3, None, 1, 20240311, 0, 5000),  # a step row: not a run
        (6, "S", 0, None, 1, 20240315, 115959, 140),  # the same outcome landed twice
        # job F: faster, two runs after only -> no previous mean
        (11, "F", 0, None, 1, 20240309, 0, 10),
        (12, "F", 0, None, 1, 20240309, 10000, 20),
        # job Z: previous runs of zero seconds -> no ratio
        (13, "Z", 0, None, 1, 20240305, 0, 0),
        (14, "Z", 0, None, 1, 20240312, 0, 30),
    ]
    history = _history(spark, rows)
    jobs = spark.createDataFrame(
        [("s", "slow job", None, 1, None, None, None, None)], schemas.JOBS
    )
    got = {r.job_id: r for r in stats.run_duration_drift(history, jobs, AS_OF).collect()}
    assert set(got) == {"S", "F", "Z"}
    s = got["S"]
    assert (s.job_name, s.recent_runs, s.previous_runs) == ("slow job", 3, 3)
    assert s.recent_mean_seconds == pytest.approx(100.0)
    assert s.previous_mean_seconds == pytest.approx(60.0)
    assert s.mean_change_ratio == pytest.approx(100 / 60)
    assert s.slowing is True
    f = got["F"]
    assert (f.job_name, f.recent_runs, f.previous_runs, f.previous_mean_seconds) == (None, 2, 0, None)
    assert f.recent_mean_seconds == pytest.approx(15.0)
    assert (f.mean_change_ratio, f.slowing) == (None, False)
    z = got["Z"]
    assert (z.previous_mean_seconds, z.mean_change_ratio, z.slowing) == (0.0, None, False)


def test_retry_effectiveness_counts_and_settings(spark):
    rows = [
        # (instance_id, job, step, message, status, date, time, duration) with retries set below
        (1, "R", 1, None, 1, 20240101, 0, 5),
        (2, "R", 1, None, 1, 20240102, 0, 5),
        (3, "R", 1, None, 1, 20240103, 0, 5),
        (3, "R", 1, None, 1, 20240103, 0, 5),  # the same row landed twice
        (4, "R", 1, None, 0, 20240104, 0, 5),
        (5, "R", 1, None, 0, 20240105, 0, 5),
        (6, "R", 1, None, 2, 20240105, 0, 5),  # a retry row: not a finished attempt
        (7, "R", 1, None, 3, 20240105, 0, 5),  # cancelled: not a finished attempt
        (8, "G", 4, None, 0, 20240105, 0, 5),  # step no longer defined
    ]
    retries = {1: 0, 2: 1, 3: 2, 4: 2, 5: 0, 6: 1, 7: 0, 8: 1}
    full = [
        (i, j, s, None, None, None, msg, st, d, t, dur, retries[i], "srv")
        for i, j, s, msg, st, d, t, dur in rows
    ]
    history = spark.createDataFrame(full, schemas.JOB_HISTORY)
    steps = spark.createDataFrame(
        [("r", 1, "load", "TSQL", None, "exec p", 1, 0, 2, 0, 2, 5, None)], schemas.JOB_STEPS
    )
    got = {(r.job_id, r.step_id): r for r in stats.retry_effectiveness(history, steps).collect()}
    assert set(got) == {("R", 1), ("G", 4)}
    r = got[("R", 1)]
    assert (r.step_name, r.retry_attempts, r.retry_interval) == ("load", 2, 5)
    assert (r.finished_attempts, r.retried_attempts, r.succeeded_after_retry) == (5, 3, 2)
    assert (r.failed_after_retry, r.exhausted_retries, r.failed_without_retry) == (1, 1, 1)
    assert r.retry_success_rate == pytest.approx(2 / 3)
    assert r.mean_retries_to_succeed == pytest.approx(1.5)
    g = got[("G", 4)]
    assert (g.step_name, g.retry_attempts, g.finished_attempts, g.exhausted_retries) == (None, None, 1, 0)
    assert (g.retried_attempts, g.failed_after_retry, g.retry_success_rate) == (1, 1, 0.0)


def test_category_failure_summary_per_category(spark):
    history = _history(
        spark,
        [
            (1, "A", 0, None, 0, 20240101, 0, 5),
            (2, "A", 0, None, 1, 20240102, 0, 5),  # A recovered: not failing now
            (3, "B", 0, None, 0, 20240101, 0, 5),
            (4, "B", 0, None, 3, 20240102, 0, 5),
            (5, "B", 0, None, 0, 20240103, 0, 5),  # B failing now
            (5, "B", 0, None, 0, 20240103, 0, 5),  # the same outcome landed twice
            (6, "B", 1, None, 0, 20240103, 0, 5),  # a step row: not a run
            (7, "U", 0, None, 0, 20240103, 0, 5),  # not in the catalog
        ],
    )
    jobs = spark.createDataFrame(
        [
            ("a", "job a", None, 1, "ETL", None, None, None),
            ("b", "job b", None, 1, "ETL", None, None, None),
            ("c", "job c", None, 1, "Maintenance", None, None, None),  # never ran
        ],
        schemas.JOBS,
    )
    got = {r.category_name: r for r in stats.category_failure_summary(history, jobs).collect()}
    assert set(got) == {"ETL", None}
    etl = got["ETL"]
    assert (etl.jobs_with_runs, etl.runs, etl.failed_runs, etl.cancelled_runs, etl.jobs_failing_now) == (2, 5, 3, 1, 1)
    assert etl.failure_rate == pytest.approx(3 / 5)
    unknown = got[None]
    assert (unknown.jobs_with_runs, unknown.runs, unknown.failed_runs, unknown.jobs_failing_now) == (1, 1, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_runs_do_not_depend_on_the_id_range_width(spark, folder):
    from jobwatch.plans import runs
    from jobwatch.tasks import tables
    from tests.conftest import data_dir

    history = tables(spark, data_dir(folder)).history
    expected = Counter(runs.history_runs(history).collect())
    assert expected
    for width in [1, 2, 7]:
        assert Counter(runs.history_runs(history, bucket_ids=width).collect()) == expected


def test_range_width_follows_the_id_span(spark):
    from jobwatch.plans.runs import range_width

    ids = [(i * 1000,) for i in range(1000)]
    for outliers in ([], [(10**15,)], [(-(10**15),)]):
        table = spark.createDataFrame(ids + outliers, "instance_id bigint")
        # A range holds about 100 rows, a thousand ids apart, whatever the outlier.
        assert 90_000 <= range_width(table, rows_per_range=100) <= 110_000
    assert range_width(table.limit(0), rows_per_range=10) == 1
