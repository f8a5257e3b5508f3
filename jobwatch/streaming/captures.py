"""Analyses over landed live-state captures.

The captures are landed by :mod:`jobwatch.streaming.landing` (a stream,
de-duplicated and idempotent) and analysed here as a table, so late
captures fall into place by ``captured_at`` rather than by arrival. Each
capture of a job is compared with the job's previous capture through
:func:`jobwatch.operators.sequence.with_previous`, which works per (job,
capture day), so a job captured far more often than others still spreads
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.functions import duration_seconds, name_key, run_start
from jobwatch.operators.filters import IDLE
from jobwatch.operators.joins import KEY, keyed
from jobwatch.operators.sequence import with_previous
from jobwatch.sources.tables import JobTables
from jobwatch.streaming.landing import normalize_captures


def snapshot_state_changes(captures: DataFrame) -> DataFrame:
    """Each capture at which a job's state differs from its previous capture.

    NULL compares as a value: NULL to 4 is a change, NULL to NULL is not.
    A job's first capture is not a change.
    """
    rows = normalize_captures(captures).select("job_id", "captured_at", "state")
    rows = with_previous(rows, "job_id", "captured_at", ["state"], F.to_date("captured_at")).select(
        "job_id", "captured_at", "previous_captured_at", "previous_state", "state"
    )
    return rows.where(
        F.col("previous_captured_at").isNotNull() & ~F.col("state").eqNullSafe(F.col("previous_state"))
    )


def executing_timeline(captures: DataFrame) -> DataFrame:
    """Per capture: jobs captured, and how many were active, executing and idle."""
    rows = normalize_captures(captures)
    state = F.col("state")
    return rows.groupBy("captured_at").agg(
        F.count(F.lit(1)).cast("long").alias("jobs_captured"),
        F.count(F.when(state.isNotNull() & (state != IDLE), F.lit(1))).cast("long").alias("active_jobs"),
        F.count(F.when(state == 1, F.lit(1))).cast("long").alias("executing_jobs"),
        F.count(F.when(state == IDLE, F.lit(1))).cast("long").alias("idle_jobs"),
    )


def failures_at(captures: DataFrame, history: DataFrame) -> DataFrame:
    """Each capture with its job's latest outcome and latest failed step known by then.

    A log row is known once it has ended. ``captures`` has the job key and
    ``captured_at``; added are ``outcome`` (instance_id, run_status) and
    ``failed_step`` (instance_id, step_id, step_name), NULL if there is none.
    Rows meet per job and day, and one summary row a day carries the latest
    ones on, so a job with a long log still spreads over its days.
    """
    log = keyed(history).where((F.col("step_id") == 0) | (F.col("run_status") == 0))
    ended = F.timestamp_add("SECOND", duration_seconds("run_duration"), run_start("run_date", "run_time"))
    outcome = F.when(F.col("step_id") == 0, F.struct("instance_id", "run_status"))
    failed_step = F.when(F.col("step_id") > 0, F.struct("instance_id", "step_id", "step_name"))
    latest = {"outcome": outcome, "failed_step": failed_step}
    log = log.select(KEY, ended.alias("at"), *(c.alias(n) for n, c in latest.items())).where(F.col("at").isNotNull())
    rows = captures.withColumn("at", F.col("captured_at")).unionByName(log, allowMissingColumns=True)
    # A day that can't be NULL spares the join a search for NULLs, which would decode every log row's packed start again.
    rows = rows.withColumn("_day", F.coalesce(F.to_date("at"), F.lit("1970-01-01").cast("date")))
    # The default frame takes in rows of the same moment: a run that ended just then is known.
    today, before = Window.partitionBy(KEY, "_day").orderBy("at"), Window.partitionBy(KEY).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(KEY, "_day").agg(*(F.max(n).alias(n) for n in latest))
    carried = days.select(KEY, "_day", *(F.max(n).over(before).alias(f"_{n}") for n in latest))
    rows = rows.select(*captures.columns, "_day", *(F.max(n).over(today).alias(n) for n in latest)).where("captured_at IS NOT NULL")
    return rows.join(carried, [KEY, "_day"]).select(*captures.columns, *(F.greatest(n, f"_{n}").alias(n) for n in latest))


def attention_membership(captures: DataFrame, t: JobTables) -> DataFrame:
    """Per capture and job: 'executing', 'failed' or NULL (not in the report).

    A job is executing if its captured state isn't idle and its captured step
    is defined. It is failed if it was idle and the latest run that had ended
    by then failed, with a failed step that is still defined under its name.
    Jobs and steps are taken as they are today.
    """
    rows = keyed(normalize_captures(captures)).select(KEY, "captured_at", "job_id", "state", "current_step")
    rows = failures_at(rows.join(keyed(t.jobs).select(KEY).distinct(), KEY, "left_semi"), t.history)
    steps = keyed(t.steps).select(KEY, F.col("step_id").alias("_step"), name_key("step_name").alias("_name")).distinct()
    running = steps.select(KEY, F.col("_step").alias("current_step"), F.lit(True).alias("_runs")).distinct()
    rows = rows.join(running, [KEY, "current_step"], "left")
    rows = rows.withColumn("_step", F.col("failed_step.step_id")).withColumn("_name", name_key("failed_step.step_name"))
    rows = rows.join(steps.withColumn("_defined", F.lit(True)), [KEY, "_step", "_name"], "left")
    failed = (F.col("state") == IDLE) & (F.col("outcome.run_status") == 0) & F.col("_defined")
    status = F.when((F.col("state") != IDLE) & F.col("_runs"), "executing").when(failed, "failed")
    return rows.select("captured_at", "job_id", status.alias("status"))


def attention_changes(captures: DataFrame, t: JobTables) -> DataFrame:
    """Jobs entering, leaving or changing status in the attention report.

    Compares each capture of a job with the job's previous capture:
    ``entered`` (not reported before, reported now), ``left`` (the reverse)
    or ``changed`` (executing to failed or back).
    """
    member = attention_membership(captures, t)
    rows = with_previous(member, "job_id", "captured_at", ["status"], F.to_date("captured_at")).where(F.col("previous_captured_at").isNotNull() & ~F.col("status").eqNullSafe(F.col("previous_status")))
    change = (
        F.when(F.col("previous_status").isNull(), F.lit("entered"))
        .when(F.col("status").isNull(), F.lit("left"))
        .otherwise(F.lit("changed"))
    )
    return rows.select(
        "job_id", "captured_at", "previous_captured_at", change.alias("change"), "previous_status", "status"
    )


# Capture-to-capture state changes per job.
SNAPSHOT_STATE_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT ON (captured_at, lower(job_id)) captured_at, lower(job_id) AS job_id, state
           FROM state_snapshots),
l AS (SELECT job_id, captured_at,
             lag(captured_at) OVER (PARTITION BY job_id ORDER BY captured_at) AS previous_captured_at,
             lag(state) OVER (PARTITION BY job_id ORDER BY captured_at) AS previous_state, state
      FROM c)
SELECT * FROM l WHERE previous_captured_at IS NOT NULL AND state IS DISTINCT FROM previous_state
"""

# Jobs captured, active, executing and idle per capture.
EXECUTING_TIMELINE_SQL = """
WITH c AS (SELECT DISTINCT ON (captured_at, lower(job_id)) captured_at, lower(job_id) AS job_id, state
           FROM state_snapshots)
SELECT captured_at, CAST(count(*) AS BIGINT) AS jobs_captured,
       CAST(count(*) FILTER (WHERE state IS NOT NULL AND state <> 4) AS BIGINT) AS active_jobs,
       CAST(count(*) FILTER (WHERE state = 1) AS BIGINT) AS executing_jobs,
       CAST(count(*) FILTER (WHERE state = 4) AS BIGINT) AS idle_jobs
FROM c GROUP BY captured_at
"""
