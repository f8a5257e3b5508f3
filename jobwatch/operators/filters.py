"""Row filters and column cleanups over single scheduler tables.

Each is a narrow transformation (no shuffle). Filters are plain predicates on
stored columns, so Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.functions import (
    clean_description,
    lower_or_empty,
    request_message,
    retired_name,
)
from jobwatch.functions.sqltext import description_sql

IDLE = 4


def active_jobs(live_state: DataFrame) -> DataFrame:
    """Live-state rows of jobs that are not idle; a NULL state is neither."""
    return live_state.where(F.col("state").isNotNull() & (F.col("state") != IDLE))


def idle_jobs(live_state: DataFrame) -> DataFrame:
    """Live-state rows of idle jobs."""
    return live_state.where(F.col("state") == IDLE)


def open_runs(activity: DataFrame) -> DataFrame:
    """Activity rows of runs requested and not stopped, started or still queued."""
    return activity.where(
        F.col("run_requested_date").isNotNull() & F.col("stop_execution_date").isNull()
    )


def job_outcomes(history: DataFrame) -> DataFrame:
    """Whole-job outcome rows of the run log (step 0), of any status."""
    return history.where(F.col("step_id") == 0)


def step_failures(history: DataFrame) -> DataFrame:
    """Failed step rows of the run log; retries and cancellations do not count."""
    return history.where((F.col("step_id") > 0) & (F.col("run_status") == 0))


def clean_descriptions(jobs: DataFrame) -> DataFrame:
    """Jobs with the placeholder description replaced by ''."""
    return jobs.withColumn("description", clean_description("description"))


def normalize_steps(steps: DataFrame) -> DataFrame:
    """Steps with subsystem and database name lower-cased, NULL turned into ''."""
    return steps.withColumn("subsystem", lower_or_empty("subsystem")).withColumn(
        "database_name", lower_or_empty("database_name")
    )


def with_request_message(live_state: DataFrame) -> DataFrame:
    """Live state with a message naming who requested the run."""
    return live_state.withColumn("message", request_message("request_source_id"))


def exclude_job_names(jobs: DataFrame) -> DataFrame:
    """Jobs whose names are not retired (``ZZ_%``/``ZZZ_%``, ``_`` any character).

    A NULL name is dropped as well.
    """
    return jobs.where(~retired_name("name"))


# Reference SQL of each filter over the stored tables.
ACTIVE_JOBS_SQL = "SELECT * FROM live_state WHERE state IS NOT NULL AND state <> 4"
IDLE_JOBS_SQL = "SELECT * FROM live_state WHERE state = 4"
OPEN_RUNS_SQL = (
    "SELECT * FROM job_activity WHERE run_requested_date IS NOT NULL AND stop_execution_date IS NULL"
)
JOB_OUTCOMES_SQL = "SELECT * FROM job_history WHERE step_id = 0"
STEP_FAILURES_SQL = "SELECT * FROM job_history WHERE step_id > 0 AND run_status = 0"
CLEAN_DESCRIPTIONS_SQL = f"""
SELECT job_id, name, {description_sql('description')} AS description, enabled, category_name,
       owner_login, date_created, date_modified
FROM jobs
"""
NORMALIZE_STEPS_SQL = """
SELECT job_id, step_id, step_name, coalesce(lower(subsystem), '') AS subsystem,
       coalesce(lower(database_name), '') AS database_name, command, on_success_action,
       on_success_step_id, on_fail_action, on_fail_step_id, retry_attempts, retry_interval,
       output_file_name
FROM job_steps
"""
WITH_REQUEST_MESSAGE_SQL = (
    "SELECT *, '[requestSourceID]: ' || request_source_id AS message FROM live_state"
)
EXCLUDE_JOB_NAMES_SQL = (
    "SELECT * FROM jobs WHERE NOT (lower(name) LIKE 'zz_%' OR lower(name) LIKE 'zzz_%')"
)
