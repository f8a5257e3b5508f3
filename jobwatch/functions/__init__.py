"""Column-level building blocks shared by the operators and reports."""

from jobwatch.functions.elapsed import (
    as_timestamp,
    corrected_elapsed_text,
    elapsed_text,
    epoch_seconds,
    recorded_text,
    seconds_between,
)
from jobwatch.functions.packed import (
    RUN_STATUS_LABELS,
    duration_seconds,
    exec_date_text,
    idiv,
    run_start,
    status_label,
)
from jobwatch.functions.text import (
    clean_description,
    failed_command_summary,
    job_key,
    lower_or_empty,
    message_pattern,
    name_key,
    request_message,
    retired_name,
    running_command_summary,
)

__all__ = [
    "RUN_STATUS_LABELS",
    "as_timestamp",
    "clean_description",
    "corrected_elapsed_text",
    "duration_seconds",
    "elapsed_text",
    "epoch_seconds",
    "exec_date_text",
    "failed_command_summary",
    "idiv",
    "job_key",
    "lower_or_empty",
    "message_pattern",
    "name_key",
    "recorded_text",
    "request_message",
    "retired_name",
    "run_start",
    "running_command_summary",
    "seconds_between",
    "status_label",
]
