"""Reductions to the latest row per group, over the run log and sessions.

"Latest" is always decided by the highest ``instance_id``, never by a
timestamp. The latest row of a group is fetched in the same aggregation
that finds it, so the log is scanned once; only :func:`last_failed_runs` and
:func:`still_failing_steps`, which look at a large part of the log for few
rows, fetch them afterwards. The aggregation runs a
partial step on every map task before the shuffle, so a job that owns a
third of the log still sends one row per task, not a third of the log to
one reducer. Identical copies of a row share their ``instance_id``, so they
never change which row wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DatetimeType, NumericType

from jobwatch.operators.filters import job_outcomes, step_failures


def latest_row(df: DataFrame, keys: list[Column | str], order: str = "instance_id") -> DataFrame:
    """The row with the highest ``order`` value in each ``keys`` group.

    Rows of numbers and moments are reduced column by column, which needs no
    sort; rows with texts are sorted, so filter or narrow them first.
    """
    values = [f for f in df.schema if f.name not in [k for k in keys if isinstance(k, str)]]
    if all(isinstance(k, str) for k in keys) and all(isinstance(f.dataType, (NumericType, DatetimeType)) for f in values):
        return df.groupBy(*keys).agg(*(F.max_by(f.name, order).alias(f.name) for f in values)).select(*df.columns)
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*[F.col(c) for c in df.columns]), F.col(order)).alias("_latest"))
        .select("_latest.*")
    )


def latest_session(sessions: DataFrame) -> DataFrame:
    """Sessions with the greatest scheduler start time; ties keep all.

    The newest start is an uncorrelated scalar subquery, evaluated once.
    """
    newest = sessions.agg(F.max("agent_start_date")).scalar()
    return sessions.where(F.col("agent_start_date") == newest)


def latest_outcome_ids(history: DataFrame) -> DataFrame:
    """Highest outcome-row ``instance_id`` per job, of any status."""
    return job_outcomes(history).groupBy("job_id").agg(F.max("instance_id").alias("instance_id"))


def latest_failed_step_ids(history: DataFrame) -> DataFrame:
    """Highest failed-step-row ``instance_id`` per job."""
    return step_failures(history).groupBy("job_id").agg(F.max("instance_id").alias("instance_id"))


def _narrowed(rows: DataFrame, columns: list[str] | None) -> DataFrame:
    return rows if columns is None else rows.select(*columns)


def last_failed_runs(history: DataFrame, columns: list[str] | None = None, key: Column | str = "job_id") -> DataFrame:
    """Each job's latest outcome row, kept only when that run failed.

    The reduction comes first and the status filter second: a later
    successful or cancelled outcome clears an earlier failure. It takes ids
    and statuses only; the failed rows are then fetched from the log.
    ``columns`` (which must include ``instance_id`` and ``job_id``) narrows
    them. ``key`` tells jobs apart; by default the id as it is stored.
    """
    outcomes = job_outcomes(history).withColumn("_key", F.col(key) if isinstance(key, str) else key)
    latest = latest_row(outcomes.select("_key", "instance_id", "run_status"), ["_key"]).where("run_status = 0")
    rows = outcomes.where("run_status = 0").select("_key", *(columns or history.columns))
    return rows.join(latest, ["_key", "instance_id"], "left_semi").dropDuplicates(["_key"]).select(*(columns or history.columns))


def last_failed_steps(history: DataFrame, columns: list[str] | None = None, key: Column | str = "job_id") -> DataFrame:
    """Each job's latest failed step row anywhere in its log.

    Here the status filter comes first, so the row may belong to an older
    run than the job's latest. ``columns`` (which must include
    ``instance_id`` and ``job_id``) narrows the rows before the reduction.
    ``key`` tells jobs apart; by default the id as it is stored.
    """
    return latest_row(_narrowed(step_failures(history), columns), [key])


def still_failing_steps(history: DataFrame) -> DataFrame:
    """Latest log row of every job step (job id as stored, step 0 included), kept if it failed.

    Finding them takes ids and statuses only, so no task sorts whole rows with
    their messages; the few rows found are then fetched from the log.
    """
    keys = ["job_id", "step_id"]
    latest = history.groupBy(*keys).agg(F.max("instance_id").alias("instance_id"), F.max_by("run_status", "instance_id").alias("_status"))
    failing = latest.where("_status = 0").drop("_status")
    rows = history.where("run_status = 0").join(failing, [*keys, "instance_id"], "left_semi")
    return rows.dropDuplicates(keys).select(*history.columns)


# Reference SQL of each reduction, written as aggregate-then-join-back.
LATEST_SESSION_SQL = (
    "SELECT * FROM agent_sessions WHERE agent_start_date = (SELECT max(agent_start_date) FROM agent_sessions)"
)
LATEST_OUTCOME_IDS_SQL = (
    "SELECT job_id, max(instance_id) AS instance_id FROM job_history WHERE step_id = 0 GROUP BY job_id"
)
LATEST_FAILED_STEP_IDS_SQL = (
    "SELECT job_id, max(instance_id) AS instance_id FROM job_history "
    "WHERE step_id > 0 AND run_status = 0 GROUP BY job_id"
)
