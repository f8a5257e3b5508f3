"""The per-step failure audit: every job step whose latest attempt failed.

This is the scheduler monitor's earlier failure view. It keeps listing old
failures of steps that no longer run, which is why the failed report
replaced it, but it remains a useful per-step audit. Rows are numbered
newest first; by default by the ``MM/dd/yyyy`` text of the start (so
December sorts ahead of the following January), or by the real start time
with ``corrected=True``. Retired jobs (names ``ZZ_%``/``ZZZ_%``, ``_`` any
character) are left out.

Plan shape: one reduction of the log's ids and statuses per (job, step) with a
map-side partial aggregate, a join that fetches the failed rows, two joins against the catalog, and the
distributed numbering of :func:`jobwatch.operators.ranking.number_rows`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.operators.filters import exclude_job_names
from jobwatch.operators.joins import with_job_and_step
from jobwatch.operators.latest import still_failing_steps
from jobwatch.operators.ranking import rank_failures
from jobwatch.sources.tables import JobTables

AUDIT_COLUMNS = [
    "sequence",
    "monitor_source_server",
    "job_name",
    "step_name",
    "run_status",
    "exec_date",
    "run_duration",
    "instance_id",
    "job_id",
    "sql_message_id",
    "sql_severity",
    "message",
    "server",
    "output_file_name",
]


def failed_step_audit(t: JobTables, source_name: str, corrected: bool = False) -> DataFrame:
    """Still-failing steps of active jobs, numbered newest first.

    ``source_name`` names the monitored scheduler in every row.
    """
    failing = still_failing_steps(t.history)
    rows = with_job_and_step(failing, exclude_job_names(t.jobs), t.steps)
    ranked = rank_failures(rows, corrected)
    return ranked.select(
        "sequence",
        F.lit(source_name).alias("monitor_source_server"),
        "job_name",
        F.col("steps_step_name").alias("step_name"),
        F.lit("Failed").alias("run_status"),
        "exec_date",
        "run_duration",
        "instance_id",
        "job_id",
        "sql_message_id",
        "sql_severity",
        "message",
        "server",
        "output_file_name",
    )
