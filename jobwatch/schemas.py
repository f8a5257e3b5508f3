"""Declared schemas of the scheduler tables and of the reports.

Schemas are fixed: loading checks every declared column against the data
and fails on a missing column or a type that cannot be read as declared.
"""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _schema(columns: str) -> StructType:
    """A nullable schema from ``"name type, name type"`` text (four types only)."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)


JOBS = _schema(
    "job_id string, name string, description string, enabled int, category_name string, "
    "owner_login string, date_created timestamp_ntz, date_modified timestamp_ntz"
)

JOB_STEPS = _schema(
    "job_id string, step_id int, step_name string, subsystem string, database_name string, "
    "command string, on_success_action int, on_success_step_id int, on_fail_action int, "
    "on_fail_step_id int, retry_attempts int, retry_interval int, output_file_name string"
)

JOB_HISTORY = _schema(
    "instance_id bigint, job_id string, step_id int, step_name string, sql_message_id int, "
    "sql_severity int, message string, run_status int, run_date int, run_time int, "
    "run_duration int, retries_attempted int, server string"
)

JOB_ACTIVITY = _schema(
    "session_id int, job_id string, run_requested_date timestamp_ntz, run_requested_source string, "
    "queued_date timestamp_ntz, start_execution_date timestamp_ntz, last_executed_step_id int, "
    "last_executed_step_date timestamp_ntz, stop_execution_date timestamp_ntz, "
    "job_history_id bigint, next_scheduled_run_date timestamp_ntz"
)

AGENT_SESSIONS = _schema("session_id int, agent_start_date timestamp_ntz")

# The live state reported by the scheduler, in its column order.
LIVE_STATE = _schema(
    "job_id string, last_run_date int, last_run_time int, next_run_date int, next_run_time int, "
    "next_run_schedule_id int, requested_to_run int, request_source int, "
    "request_source_id string, running int, current_step int, current_retry_attempt int, "
    "state int"
)

# A landed copy of the live state: the capture moment, then the live columns.
STATE_SNAPSHOTS = StructType(
    [_schema("captured_at timestamp_ntz").fields[0], *LIVE_STATE.fields]
)

# Table name -> declared schema, for every table the loader reads.
TABLES = {
    "jobs": JOBS,
    "job_steps": JOB_STEPS,
    "job_history": JOB_HISTORY,
    "job_activity": JOB_ACTIVITY,
    "agent_sessions": AGENT_SESSIONS,
    "live_state": LIVE_STATE,
}

# Key columns per table: a row with any of them NULL cannot be placed and is
# quarantined by the loader.
KEY_COLUMNS = {
    "jobs": ["job_id"],
    "job_steps": ["job_id", "step_id"],
    "job_history": ["instance_id", "job_id", "step_id"],
    "job_activity": ["session_id", "job_id"],
    "agent_sessions": ["session_id"],
    "live_state": ["job_id"],
}

# Columns of the executing and failed reports, in order.
REPORT = _schema(
    "job_name string, description string, step_id int, step_name string, subsystem string, "
    "database_name string, command string, message string, job_start_date timestamp_ntz, "
    "job_elapsed_time string, job_elapsed_seconds bigint, step_start_date timestamp_ntz, "
    "step_elapsed_time string, step_elapsed_seconds bigint, job_id string"
)

# The attention report: the report columns behind a status tag.
ATTENTION = StructType([_schema("status string").fields[0], *REPORT.fields])

# A published attention report carries the moment it describes.
PUBLISHED = StructType([*ATTENTION.fields, _schema("refreshed_at timestamp_ntz").fields[0]])

REPORT_COLUMNS = [f.name for f in REPORT.fields]
ATTENTION_COLUMNS = [f.name for f in ATTENTION.fields]
HISTORY_COLUMNS = [f.name for f in JOB_HISTORY.fields]
LIVE_STATE_COLUMNS = [f.name for f in LIVE_STATE.fields]
