"""Ready-to-run jobs over a folder of scheduler tables.

Every function here takes a SparkSession and the folder holding the
scheduler's tables (``jobs``, ``job_steps``, ``job_history``,
``job_activity``, ``agent_sessions``, ``live_state`` and, for the streaming
jobs, ``state_snapshots``, each stored as ``<name>.parquet``), and returns a
DataFrame. Jobs that write (publishing, landing, merging, validating)
write under the session's shared folder (``spark.checkpoint.dir``) unless
given a target.

``REPORT_MOMENT`` is the clock reading reports use when none is given. It
is pinned, not read from the clock, so that a rerun over the same tables
gives the same answer; pass ``as_of`` to report on another moment.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jobwatch.operators import enrich, filters, joins, latest, ranking
from jobwatch.plans import catalog, health, maintenance, overlap, past, rerun, risk, runs, schedules, stats, twins
from jobwatch.plans.attention import jobs_needing_attention as _attention
from jobwatch.plans.attention import one_reading
from jobwatch.plans.audit import failed_step_audit as _audit
from jobwatch.plans.executing import executing_jobs as _executing
from jobwatch.plans.failed import failed_jobs as _failed
from jobwatch.plans.failed import unreported_failures as _unreported
from jobwatch.session import new_output_dir
from jobwatch.sources import publish
from jobwatch.streaming import captures, landing, refresh, status, stuck
from jobwatch.sources.tables import (
    FIELDS,
    JobTables,
    load_job_tables as _load_job_tables,
    load_live_state as _load_live_state,
    load_summary,
    table_path,
)

# Clock reading used when a report is run without one.
REPORT_MOMENT = "2026-06-05 12:00:00"
# Name that the failure audit gives the monitored scheduler by default.
DEFAULT_SOURCE_NAME = "scheduler"


def tables(spark: SparkSession, path: str, *names: str) -> JobTables:
    """The scheduler tables ``names`` (by default all) under ``path``, as they are stored."""
    return _load_job_tables(spark, path, names=names or FIELDS, stored=True)


# Reports -----------------------------------------------------------------


def executing_jobs(spark: SparkSession, path: str, as_of: str = REPORT_MOMENT) -> DataFrame:
    """Jobs running at ``as_of``, with current step and elapsed times."""
    return _executing(tables(spark, path), as_of)


def executing_jobs_corrected(spark: SparkSession, path: str, as_of: str = REPORT_MOMENT) -> DataFrame:
    """Running jobs with elapsed text that stays right past one day."""
    return _executing(tables(spark, path), as_of, corrected=True)


def failed_jobs(spark: SparkSession, path: str) -> DataFrame:
    """Idle jobs whose latest completed run failed."""
    return _failed(tables(spark, path))


def failed_jobs_corrected(spark: SparkSession, path: str) -> DataFrame:
    """Failed jobs with the failed step taken from the failed run itself."""
    return _failed(tables(spark, path), corrected=True)


def unreported_failures(spark: SparkSession, path: str) -> DataFrame:
    """Jobs whose latest run failed but which the failed report leaves out, and why."""
    return _unreported(tables(spark, path, "jobs", "job_steps", "job_history", "live_state"))


def rerun_plan(spark: SparkSession, path: str) -> DataFrame:
    """The steps that a rerun of each failed job would go through, with their usual durations."""
    t = tables(spark, path)
    return rerun.rerun_plan(_failed(t, corrected=True), t.steps, t.history)


def jobs_needing_attention(spark: SparkSession, path: str, as_of: str = REPORT_MOMENT) -> DataFrame:
    """Running and failed jobs in one table tagged by status."""
    return _attention(tables(spark, path), as_of)


def jobs_needing_attention_corrected(
    spark: SparkSession, path: str, as_of: str = REPORT_MOMENT
) -> DataFrame:
    """The attention report built from the corrected halves."""
    return _attention(tables(spark, path), as_of, corrected=True)


def failed_step_audit(
    spark: SparkSession, path: str, source_name: str = DEFAULT_SOURCE_NAME
) -> DataFrame:
    """Every step whose latest attempt failed, numbered by date text."""
    return _audit(tables(spark, path), source_name)


def failed_step_audit_corrected(
    spark: SparkSession, path: str, source_name: str = DEFAULT_SOURCE_NAME
) -> DataFrame:
    """The step audit numbered by real start time."""
    return _audit(tables(spark, path), source_name, corrected=True)


# Loading -----------------------------------------------------------------


def load_job_tables(spark: SparkSession, path: str) -> DataFrame:
    """What each scheduler table holds after loading: rows loaded and quarantined."""
    return load_summary(_load_job_tables(spark, path))


def load_live_state(spark: SparkSession, path: str) -> DataFrame:
    """The landed live state as its 13 named, typed columns."""
    return _load_live_state(spark.read.parquet(table_path(path, "live_state")))


# Operators on single tables ------------------------------------------------


def active_jobs(spark: SparkSession, path: str) -> DataFrame:
    """Live-state rows of jobs that are not idle."""
    return filters.active_jobs(tables(spark, path, "live_state").live_state)


def idle_jobs(spark: SparkSession, path: str) -> DataFrame:
    """Live-state rows of idle jobs."""
    return filters.idle_jobs(tables(spark, path, "live_state").live_state)


def open_runs(spark: SparkSession, path: str) -> DataFrame:
    """Activity rows of runs requested and not stopped."""
    return filters.open_runs(tables(spark, path, "job_activity").activity)


def job_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Whole-job outcome rows of the run log."""
    return filters.job_outcomes(tables(spark, path, "job_history").history)


def step_failures(spark: SparkSession, path: str) -> DataFrame:
    """Failed step rows of the run log."""
    return filters.step_failures(tables(spark, path, "job_history").history)


def clean_descriptions(spark: SparkSession, path: str) -> DataFrame:
    """Jobs with the placeholder description blanked."""
    return filters.clean_descriptions(tables(spark, path, "jobs").jobs)


def normalize_steps(spark: SparkSession, path: str) -> DataFrame:
    """Steps with lower-cased subsystem and database name."""
    return filters.normalize_steps(tables(spark, path, "job_steps").steps)


def with_request_message(spark: SparkSession, path: str) -> DataFrame:
    """Live state with the requester message."""
    return filters.with_request_message(tables(spark, path, "live_state").live_state)


def exclude_job_names(spark: SparkSession, path: str) -> DataFrame:
    """Jobs that are not retired."""
    return filters.exclude_job_names(tables(spark, path, "jobs").jobs)


def label_history(spark: SparkSession, path: str) -> DataFrame:
    """Run-log rows with status label and date text."""
    return enrich.label_history(tables(spark, path, "job_history").history)


def with_run_start(spark: SparkSession, path: str) -> DataFrame:
    """Run-log rows with their decoded start."""
    return enrich.with_run_start(tables(spark, path, "job_history").history)


def with_duration_seconds(spark: SparkSession, path: str) -> DataFrame:
    """Run-log rows with their decoded duration."""
    return enrich.with_duration_seconds(tables(spark, path, "job_history").history)


def with_elapsed_text(spark: SparkSession, path: str) -> DataFrame:
    """Elapsed text of each run-log row's decoded duration."""
    history = enrich.with_duration_seconds(tables(spark, path, "job_history").history)
    return enrich.with_elapsed_text(
        history.select("instance_id", history["duration_seconds"].alias("seconds")),
        "seconds",
        "elapsed_text",
    )


def with_recorded_elapsed(spark: SparkSession, path: str) -> DataFrame:
    """Each run-log row's recorded duration as the failed report reads it."""
    return enrich.with_recorded_elapsed(tables(spark, path, "job_history").history).select(
        "instance_id", "recorded_seconds", "recorded_text"
    )


def summarize_running_commands(spark: SparkSession, path: str) -> DataFrame:
    """Step commands as the executing report shows them."""
    return enrich.summarize_running_commands(tables(spark, path, "job_steps").steps)


def summarize_failed_commands(spark: SparkSession, path: str) -> DataFrame:
    """Step commands as the failed report shows them."""
    return enrich.summarize_failed_commands(tables(spark, path, "job_steps").steps)


# Reductions ----------------------------------------------------------------


def latest_session(spark: SparkSession, path: str) -> DataFrame:
    """The newest scheduler session(s) by start time."""
    return latest.latest_session(tables(spark, path, "agent_sessions").sessions)


def latest_outcome_ids(spark: SparkSession, path: str) -> DataFrame:
    """Each job's latest outcome-row id."""
    return latest.latest_outcome_ids(tables(spark, path, "job_history").history)


def latest_failed_step_ids(spark: SparkSession, path: str) -> DataFrame:
    """Each job's latest failed-step-row id."""
    return latest.latest_failed_step_ids(tables(spark, path, "job_history").history)


def last_failed_runs(spark: SparkSession, path: str) -> DataFrame:
    """Each job's latest outcome row, when it failed."""
    return latest.last_failed_runs(tables(spark, path, "job_history").history)


def last_failed_steps(spark: SparkSession, path: str) -> DataFrame:
    """Each job's latest failed step row."""
    return latest.last_failed_steps(tables(spark, path, "job_history").history)


def still_failing_steps(spark: SparkSession, path: str) -> DataFrame:
    """Latest row of every job step, when it failed."""
    return latest.still_failing_steps(tables(spark, path, "job_history").history)


def rank_failures(spark: SparkSession, path: str) -> DataFrame:
    """Still-failing steps numbered newest first by date text."""
    return ranking.rank_failures(latest.still_failing_steps(tables(spark, path, "job_history").history))


# Joins -----------------------------------------------------------------------


def current_activity(spark: SparkSession, path: str) -> DataFrame:
    """Activity rows of the newest scheduler session."""
    t = tables(spark, path, "job_activity", "agent_sessions")
    return joins.current_activity(t.activity, t.sessions)


def running_jobs(spark: SparkSession, path: str) -> DataFrame:
    """Jobs with newest-session activity and a non-idle live state."""
    t = tables(spark, path, "jobs", "job_activity", "agent_sessions", "live_state")
    return joins.running_jobs(t.jobs, t.activity, t.sessions, t.live_state)


def with_current_step(spark: SparkSession, path: str) -> DataFrame:
    """Running jobs with the step the live state names."""
    t = tables(spark, path, "jobs", "job_activity", "agent_sessions", "live_state", "job_steps")
    running = joins.running_jobs_keyed(t.jobs, t.activity, t.sessions, t.live_state)
    return joins.with_current_step(running, t.steps).drop(joins.KEY)


def with_previous_step(spark: SparkSession, path: str) -> DataFrame:
    """Running jobs with the log row of their last executed step."""
    t = tables(spark, path, "jobs", "job_activity", "agent_sessions", "live_state", "job_history")
    running = joins.running_jobs_keyed(t.jobs, t.activity, t.sessions, t.live_state)
    return joins.with_previous_step(running, t.history).drop(joins.KEY)


def with_step_start(spark: SparkSession, path: str) -> DataFrame:
    """Running jobs with the inferred start of their current step."""
    return enrich.with_step_start(with_previous_step(spark, path))


def with_step_elapsed(spark: SparkSession, path: str, as_of: str = REPORT_MOMENT) -> DataFrame:
    """Running jobs with the seconds their current step has been going."""
    return enrich.with_step_elapsed(with_step_start(spark, path), as_of)


def with_job_elapsed(spark: SparkSession, path: str, as_of: str = REPORT_MOMENT) -> DataFrame:
    """Newest-session activity with the seconds each run has been going."""
    return enrich.with_job_elapsed(current_activity(spark, path), as_of)


def failure_details(spark: SparkSession, path: str) -> DataFrame:
    """Failed latest runs paired with the job's latest failed step."""
    t = tables(spark, path, "jobs", "job_history")
    return joins.failure_details(t.jobs, t.history)


def only_idle(spark: SparkSession, path: str) -> DataFrame:
    """Failure pairs of jobs idle now."""
    t = tables(spark, path, "jobs", "job_history", "live_state")
    return joins.only_idle(joins.failure_details(t.jobs, t.history), t.live_state)


def with_step_definition(spark: SparkSession, path: str) -> DataFrame:
    """Idle failures with their step definition, by id and name."""
    t = tables(spark, path, "jobs", "job_history", "live_state", "job_steps")
    idle = joins.only_idle(joins.failure_details(t.jobs, t.history), t.live_state)
    return joins.with_step_definition(idle, t.steps)


def with_job_and_step(spark: SparkSession, path: str) -> DataFrame:
    """Still-failing steps with their job and step definition, by ids."""
    t = tables(spark, path, "job_history", "jobs", "job_steps")
    return joins.with_job_and_step(latest.still_failing_steps(t.history), t.jobs, t.steps)


def tagged_union(spark: SparkSession, path: str, as_of: str = REPORT_MOMENT) -> DataFrame:
    """Executing and failed reports tagged and merged."""
    t = one_reading(tables(spark, path))
    return ranking.tagged_union(_executing(t, as_of), _failed(t))


# SQL surface ----------------------------------------------------------------


def register_report_views(spark: SparkSession, path: str, as_of: str = REPORT_MOMENT) -> DataFrame:
    """Registers the executing and failed reports as SQL views; returns their row counts."""
    names = catalog.register_report_views(spark, tables(spark, path), as_of)
    return catalog.row_counts(spark, {n: n for n in names})


def register_report_table_functions(
    spark: SparkSession, path: str, as_of: str = REPORT_MOMENT
) -> DataFrame:
    """Registers the attention and live-state table functions; returns their row counts."""
    names = catalog.register_report_table_functions(spark, tables(spark, path), as_of)
    return catalog.row_counts(spark, {n: f"{n}()" for n in names})


# Publishing and streams -----------------------------------------------------


def captures_source(path: str) -> str:
    """File pattern of the landed live-state captures under ``path``.

    A stream needs a folder or a pattern; the one-character class makes the
    table's own file or folder a pattern that matches exactly it.
    """
    return f"{path.rstrip('/')}/state_snapshots.parque[t]"


def publish_attention_snapshot(
    spark: SparkSession, path: str, as_of: str = REPORT_MOMENT, target: str = "attention_snapshot"
) -> DataFrame:
    """Publishes the attention report for ``as_of`` to ``target``, a table name or folder; returns the rows written."""
    return publish.publish_snapshot(_attention(tables(spark, path), as_of), target, as_of)


def published_report_by_name(
    spark: SparkSession,
    path: str,
    table: str = "attention_report",
    moments: Sequence[str] = ("2026-06-05 13:00:00", REPORT_MOMENT),
) -> DataFrame:
    """Publishes the attention report for each of ``moments`` in turn; returns what plain SQL reads then."""
    for moment in moments:
        publish_attention_snapshot(spark, path, moment, table)
    return spark.sql(f"SELECT * FROM {table}")


def refresh_attention_stream(
    spark: SparkSession, path: str, target: str | None = None, checkpoint: str | None = None, landed: str | None = None
) -> DataFrame:
    """Runs the refresh stream over the captures until caught up; returns the published rows.

    To go on from an earlier run, pass its ``target``, ``checkpoint`` and ``landed`` captures.
    """
    made = new_output_dir(spark, "attention-live")
    return refresh.catch_up(
        spark,
        captures_source(path),
        lambda: tables(spark, path),
        target or f"{made}/report",
        checkpoint or f"{made}/checkpoint",
        landed or f"{made}/captures",
    )


def job_status_from_log_stream(
    spark: SparkSession, path: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Runs the run log through the status stream until caught up; returns the status table.

    It holds each job's latest outcome and failed step. To go on from an
    earlier run, pass its ``table`` name and ``checkpoint``.
    """
    table = table or f"job_status_{uuid.uuid4().hex[:12]}"
    checkpoint = checkpoint or new_output_dir(spark, "job-status")
    status.keep_status(spark, f"{path.rstrip('/')}/job_history.parque[t]", table, checkpoint).awaitTermination()
    return spark.table(table)


def land_state_snapshots(
    spark: SparkSession, path: str, target: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Lands the captures into a day-partitioned table; returns its rows."""
    target = target or new_output_dir(spark, "captures")
    checkpoint = checkpoint or f"{target}_checkpoint"
    landing.land_state_snapshots(spark, captures_source(path), target, checkpoint).awaitTermination()
    return landing.read_landed(spark, target).drop(landing.DAY)


def snapshot_state_changes(
    spark: SparkSession, path: str, target: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Each capture at which a job's state changed.

    Like the other capture jobs, it lands the captures first; given an
    earlier run's ``target`` and ``checkpoint`` it lands new ones only.
    """
    return captures.snapshot_state_changes(land_state_snapshots(spark, path, target, checkpoint))


def executing_timeline(
    spark: SparkSession, path: str, target: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Active, executing and idle job counts per capture."""
    return captures.executing_timeline(land_state_snapshots(spark, path, target, checkpoint))


def stuck_step_alerts(
    spark: SparkSession, path: str, table: str | None = None, checkpoint: str | None = None, landed: str | None = None, stuck_minutes: int = 120
) -> DataFrame:
    """Runs the captures through the alert stream until caught up; returns the alert table.

    To go on from an earlier run, pass its ``table`` name, ``checkpoint`` and ``landed`` captures.
    """
    table, made = table or f"stuck_steps_{uuid.uuid4().hex[:12]}", new_output_dir(spark, "stuck-steps")
    stuck.watch_stuck_steps(spark, captures_source(path), table, checkpoint or f"{made}/checkpoint", landed or f"{made}/captures", stuck_minutes).awaitTermination()
    return spark.table(table)


def attention_at_each_capture(
    spark: SparkSession, path: str, target: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """The attention report as of every capture."""
    landed = land_state_snapshots(spark, path, target, checkpoint)
    return past.attention_at_each_capture(landed, tables(spark, path, "jobs", "job_steps", "job_history", "job_activity", "agent_sessions"))


def attention_changes_stream(
    spark: SparkSession, path: str, target: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Jobs entering or leaving the attention report between captures."""
    landed = land_state_snapshots(spark, path, target, checkpoint)
    return captures.attention_changes(landed, tables(spark, path, "jobs", "job_steps", "job_history"))


# Runs and statistics --------------------------------------------------------


def history_runs(spark: SparkSession, path: str) -> DataFrame:
    """Runs rebuilt from the log."""
    return runs.history_runs(tables(spark, path, "job_history").history)


def run_durations(spark: SparkSession, path: str) -> DataFrame:
    """Completed runs with decoded start, duration and end."""
    return runs.run_durations(tables(spark, path, "job_history").history)


def failure_recovery_times(spark: SparkSession, path: str) -> DataFrame:
    """Every job's outages, with the time until the next success."""
    return runs.failure_recovery_times(tables(spark, path, "job_history").history)


def concurrency_profile(spark: SparkSession, path: str) -> DataFrame:
    """Runs in progress per clock hour."""
    return runs.concurrency_profile(tables(spark, path, "job_history").history)


def current_failure_streaks(spark: SparkSession, path: str) -> DataFrame:
    """Consecutive failed latest runs per failing job."""
    return runs.current_failure_streaks(tables(spark, path, "job_history").history)


def failures_hidden_by_restart(spark: SparkSession, path: str) -> DataFrame:
    """Failed latest runs from before the newest scheduler start."""
    t = tables(spark, path, "job_history", "jobs", "agent_sessions")
    return runs.failures_hidden_by_restart(t.history, t.jobs, t.sessions)


def long_running_now(spark: SparkSession, path: str, as_of: str = REPORT_MOMENT) -> DataFrame:
    """Running jobs already longer than any past successful run."""
    t = tables(spark, path)
    return runs.long_running_now(_executing(t, as_of), t.history)


def expected_finish_of_running_jobs(
    spark: SparkSession, path: str, as_of: str = REPORT_MOMENT
) -> DataFrame:
    """Expected finish of each running job from its median successful run."""
    t = tables(spark, path)
    return runs.expected_finish_of_running_jobs(_executing(t, as_of), t.history, as_of)


def step_duration_stats(spark: SparkSession, path: str) -> DataFrame:
    """Successful step durations per job step."""
    return stats.step_duration_stats(tables(spark, path, "job_history").history)


def job_failure_rates(spark: SparkSession, path: str) -> DataFrame:
    """Runs, failures and failure rate per job."""
    t = tables(spark, path, "job_history", "jobs")
    return stats.job_failure_rates(t.history, t.jobs)


def category_failure_summary(spark: SparkSession, path: str) -> DataFrame:
    """Runs, failures and jobs failing now per job category."""
    t = tables(spark, path, "job_history", "jobs")
    return stats.category_failure_summary(t.history, t.jobs)


def daily_outcome_summary(spark: SparkSession, path: str) -> DataFrame:
    """Completed runs per start day and status."""
    return stats.daily_outcome_summary(tables(spark, path, "job_history").history)


def retry_summary(spark: SparkSession, path: str) -> DataFrame:
    """Steps that needed retries and how they ended."""
    return stats.retry_summary(tables(spark, path, "job_history").history)


def step_duration_quantiles_approx(spark: SparkSession, path: str) -> DataFrame:
    """Sketched median and 95th percentile of successful step durations."""
    return stats.step_duration_quantiles_approx(tables(spark, path, "job_history").history)


def distinct_failing_jobs_approx(spark: SparkSession, path: str) -> DataFrame:
    """Sketched distinct failing jobs per day."""
    return stats.distinct_failing_jobs_approx(tables(spark, path, "job_history").history)


def top_failing_steps(spark: SparkSession, path: str, k: int = 20) -> DataFrame:
    """The k steps with the most failed attempts."""
    return stats.top_failing_steps(tables(spark, path, "job_history").history, k)


def retry_effectiveness(spark: SparkSession, path: str) -> DataFrame:
    """How each step's retries ended, beside its retry settings."""
    t = tables(spark, path, "job_history", "job_steps")
    return stats.retry_effectiveness(t.history, t.steps)


def step_failure_messages(spark: SparkSession, path: str) -> DataFrame:
    """Failed step attempts per job step and message pattern."""
    return stats.step_failure_messages(tables(spark, path, "job_history").history)


def run_duration_drift(spark: SparkSession, path: str, as_of: str = REPORT_MOMENT) -> DataFrame:
    """Successful run durations per job, latest week against the week before."""
    t = tables(spark, path, "job_history", "jobs")
    return stats.run_duration_drift(t.history, t.jobs, as_of)


# Consistency checks and estimates ---------------------------------------------


def missed_scheduled_runs(
    spark: SparkSession, path: str, as_of: str = REPORT_MOMENT, grace_seconds: int = 60
) -> DataFrame:
    """Schedules whose latest due moments passed without a run."""
    t = tables(spark, path, "jobs", "job_history", "job_activity", "live_state")
    due = spark.read.parquet(table_path(path, "job_schedules"))
    return schedules.missed_scheduled_runs(due, t.jobs, t.history, t.activity, t.live_state, as_of, grace_seconds)


def planned_load_next_day(spark: SparkSession, path: str, as_of: str = REPORT_MOMENT) -> DataFrame:
    """Runs that will start and be in progress in each of the next 24 clock hours."""
    t = tables(spark, path)
    expected = runs.expected_finish_of_running_jobs(_executing(t, as_of), t.history, as_of)
    return schedules.planned_load_next_day(spark.read.parquet(table_path(path, "job_schedules")), t.jobs, t.history, expected, as_of)


def inferred_schedules(spark: SparkSession, path: str, as_of: str = REPORT_MOMENT) -> DataFrame:
    """How often each job runs, judged by the log alone, and whether it is overdue."""
    t = tables(spark, path, "job_history", "job_activity", "jobs")
    return schedules.inferred_schedules(t.history, t.activity, spark.read.parquet(table_path(path, "job_schedules")), t.jobs, as_of)


def jobs_slowed_by_overlap(spark: SparkSession, path: str) -> DataFrame:
    """Jobs whose successful runs take longer when more other runs are in progress."""
    t = tables(spark, path, "job_history", "jobs")
    return overlap.jobs_slowed_by_overlap(t.history, t.jobs)


def failure_cascades(spark: SparkSession, path: str, window_minutes: int = 60, min_failures: int = 3) -> DataFrame:
    """Failing jobs and the other jobs after whose failures they fail more often than usual."""
    t = tables(spark, path, "job_history", "jobs")
    return overlap.failure_cascades(t.history, t.jobs, window_minutes, min_failures)


def jobs_repeating_work(spark: SparkSession, path: str, min_similarity: float = 0.8) -> DataFrame:
    """Jobs whose step commands are almost those of another job, with that job."""
    t = tables(spark, path, "job_steps", "jobs")
    return twins.jobs_repeating_work(t.steps, t.jobs, min_similarity)


def archive_run_log(
    spark: SparkSession, path: str, as_of: str = REPORT_MOMENT, keep_days: int = 14, archive: str | None = None, log: str | None = None
) -> DataFrame:
    """Moves old run-log rows to an archive folder; returns the log table of those that reports still need."""
    archive, log = archive or new_output_dir(spark, "archived-log"), log or f"run_log_{uuid.uuid4().hex[:12]}"
    return maintenance.archive_run_log(tables(spark, path), archive, log, as_of, keep_days)


def stale_open_runs(spark: SparkSession, path: str) -> DataFrame:
    """Runs a restart left open in older sessions."""
    t = tables(spark, path, "job_activity", "agent_sessions", "jobs")
    return health.stale_open_runs(t.activity, t.sessions, t.jobs)


def state_activity_mismatches(spark: SparkSession, path: str) -> DataFrame:
    """Live states that contradict the newest session's activity."""
    t = tables(spark, path, "live_state", "job_activity", "agent_sessions")
    return health.state_activity_mismatches(t.live_state, t.activity, t.sessions)


def validate_history(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Checks the run log, writing its quarantine and clean copy; returns the check counts."""
    t = tables(spark, path, "job_history", "jobs", "job_steps")
    out_dir = out_dir or new_output_dir(spark, "validated-history")
    return health.validate_history(t.history, t.jobs, t.steps, out_dir)


def step_flow_reachability(spark: SparkSession, path: str) -> DataFrame:
    """Steps reachable from step 1 and their distance."""
    return health.step_flow_reachability(tables(spark, path, "job_steps").steps)


def next_run_failure_risk(spark: SparkSession, path: str) -> DataFrame:
    """Learned chance that each job's next run fails."""
    t = tables(spark, path, "job_history", "jobs")
    return risk.next_run_failure_risk(t.history, t.jobs)


def run_duration_forecast(spark: SparkSession, path: str, as_of: str = REPORT_MOMENT) -> DataFrame:
    """Forecast total duration of each running job, with overrun flags."""
    t = tables(spark, path, "job_history", "job_activity", "agent_sessions", "live_state")
    return risk.run_duration_forecast(t.history, t.activity, t.sessions, t.live_state, as_of)
