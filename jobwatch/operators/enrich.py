"""Whole-table enrichments: decoded times, elapsed seconds and display text.

These add columns with built-in expressions only, so they stay inside
whole-stage code generation and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobwatch.functions import (
    as_timestamp,
    duration_seconds,
    elapsed_text,
    exec_date_text,
    failed_command_summary,
    recorded_text,
    run_start,
    running_command_summary,
    seconds_between,
    status_label,
)
from jobwatch.functions.sqltext import (
    duration_sql,
    elapsed_text_sql,
    exec_date_sql,
    recorded_text_sql,
    run_start_sql,
)


def with_run_start(history: DataFrame) -> DataFrame:
    """Log rows with ``run_start``, the timestamp of the packed date and time."""
    return history.withColumn("run_start", run_start("run_date", "run_time"))


def with_duration_seconds(history: DataFrame) -> DataFrame:
    """Log rows with ``duration_seconds``, the packed duration decoded."""
    return history.withColumn("duration_seconds", duration_seconds("run_duration"))


def with_job_elapsed(activity: DataFrame, as_of: str | Column | None = None) -> DataFrame:
    """Activity rows with the whole seconds each run has been going at ``as_of``."""
    return activity.withColumn(
        "job_elapsed_seconds", seconds_between("start_execution_date", as_timestamp(as_of))
    )


def with_step_start(running: DataFrame) -> DataFrame:
    """Running jobs with the inferred start of their current step.

    The previous step's start plus its recorded duration when its log row
    was found, otherwise the job's start. Expects ``previous_instance_id``
    and ``previous_run_duration`` from :func:`with_previous_step`.
    """
    after_previous = F.timestamp_add(
        "SECOND", duration_seconds("previous_run_duration"), F.col("last_executed_step_date")
    )
    return running.withColumn(
        "step_start_date",
        F.when(F.col("previous_instance_id").isNotNull(), after_previous).otherwise(
            F.col("start_execution_date")
        ),
    )


def with_step_elapsed(running: DataFrame, as_of: str | Column | None = None) -> DataFrame:
    """Running jobs with the whole seconds their current step has been going."""
    return running.withColumn(
        "step_elapsed_seconds", seconds_between("step_start_date", as_timestamp(as_of))
    )


def with_elapsed_text(df: DataFrame, seconds_col: str, out_col: str) -> DataFrame:
    """Adds the reports' elapsed text of a seconds column."""
    return df.withColumn(out_col, elapsed_text(seconds_col))


def with_recorded_elapsed(history: DataFrame) -> DataFrame:
    """Log rows' recorded duration as the failed report reads it.

    ``recorded_seconds`` is the packed value taken as plain seconds and
    ``recorded_text`` its elapsed text, '0' for zero.
    """
    return history.withColumn("recorded_seconds", F.col("run_duration").cast("long")).withColumn(
        "recorded_text", recorded_text("run_duration")
    )


def label_history(history: DataFrame) -> DataFrame:
    """Log rows with a status label and the ``MM/dd/yyyy HH:mm:ss`` date text."""
    return history.withColumn("run_status_label", status_label("run_status")).withColumn(
        "exec_date", exec_date_text("run_date", "run_time")
    )


def summarize_running_commands(steps: DataFrame) -> DataFrame:
    """Each step's command as the executing report shows it."""
    return steps.select(
        "job_id",
        "step_id",
        running_command_summary("subsystem", "command").alias("command_summary"),
    )


def summarize_failed_commands(steps: DataFrame) -> DataFrame:
    """Each step's command as the failed report shows it."""
    return steps.select(
        "job_id",
        "step_id",
        failed_command_summary("subsystem", "command").alias("command_summary"),
    )


# Reference SQL of each enrichment over the stored tables.
WITH_RUN_START_SQL = f"SELECT *, {run_start_sql('run_date', 'run_time')} AS run_start FROM job_history"
WITH_DURATION_SECONDS_SQL = (
    f"SELECT *, {duration_sql('run_duration')} AS duration_seconds FROM job_history"
)
WITH_ELAPSED_TEXT_SQL = f"""
SELECT instance_id, seconds, {elapsed_text_sql('seconds')} AS elapsed_text
FROM (SELECT instance_id, {duration_sql('run_duration')} AS seconds FROM job_history)
"""
WITH_RECORDED_ELAPSED_SQL = f"""
SELECT instance_id, CAST(run_duration AS BIGINT) AS recorded_seconds,
       {recorded_text_sql('run_duration')} AS recorded_text
FROM job_history
"""
LABEL_HISTORY_SQL = f"""
SELECT *, CASE run_status WHEN 0 THEN 'Failed' WHEN 1 THEN 'Succeeded' WHEN 2 THEN 'Retry'
                          WHEN 3 THEN 'Canceled' WHEN 4 THEN 'In progress' END AS run_status_label,
       {exec_date_sql('run_date', 'run_time')} AS exec_date
FROM job_history
"""
