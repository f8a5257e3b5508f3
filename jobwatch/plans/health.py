"""Consistency checks: abandoned runs, state mismatches, log validation, step flow.

These look for disagreements between the scheduler's tables: runs that a
restart left open, live states that contradict the activity, log rows that
cannot be right, and steps that no path through a job can reach.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.functions import idiv, job_key, run_start
from jobwatch.functions.sqltext import run_start_sql
from jobwatch.operators.filters import IDLE, open_runs
from jobwatch.operators.joins import KEY, current_activity, keyed
from jobwatch.operators.latest import latest_session
from jobwatch.session import cut_lineage

CHECKS = ["repeated_row", "bad_start", "unknown_job", "unknown_step", "bad_status", "bad_duration"]


def stale_open_runs(activity: DataFrame, sessions: DataFrame, jobs: DataFrame) -> DataFrame:
    """Runs left open in older sessions: requested, never stopped, abandoned by a restart.

    Activity whose session is unknown is dropped.
    """
    newest = latest_session(sessions).agg(F.max("agent_start_date")).scalar()
    older = sessions.where(F.col("agent_start_date") < newest).select(
        F.col("session_id").alias("_sid"), "agent_start_date"
    )
    names = keyed(jobs).select(F.col(KEY).alias("_n_key"), F.col("name").alias("job_name"))
    return (
        open_runs(activity)
        .join(older, F.col("session_id") == F.col("_sid"))
        .join(names, job_key("job_id") == F.col("_n_key"), "left")
        .select("session_id", "job_id", "job_name", "start_execution_date", "agent_start_date")
    )


def state_activity_mismatches(
    live_state: DataFrame, activity: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Jobs whose live state and newest-session activity disagree.

    ``active_without_open_run``: not idle, but no open run in the newest
    session. ``idle_with_open_run``: idle, yet such a run is open. Jobs
    with a NULL state are not judged.
    """
    open_keys = (
        open_runs(current_activity(activity, sessions))
        .select(job_key("job_id").alias("_o_key"))
        .distinct()
        .withColumn("_open", F.lit(True))
    )
    live = live_state.where(F.col("state").isNotNull()).withColumn("_l_key", job_key("job_id"))
    joined = live.join(open_keys, F.col("_l_key") == F.col("_o_key"), "left")
    has_open = F.coalesce(F.col("_open"), F.lit(False))
    mismatch = F.when((F.col("state") != IDLE) & ~has_open, F.lit("active_without_open_run")).when(
        (F.col("state") == IDLE) & has_open, F.lit("idle_with_open_run")
    )
    return (
        joined.select(F.col("_l_key").alias("job_id"), mismatch.alias("mismatch"), "state")
        .where(F.col("mismatch").isNotNull())
    )


def flag_history(history: DataFrame, jobs: DataFrame, steps: DataFrame) -> DataFrame:
    """The log with one boolean column per check (except repeated rows).

    Job and step existence come from left joins against the catalog's keys,
    which adaptive execution broadcasts when the catalog is small.
    """
    job_keys = keyed(jobs).select(F.col(KEY).alias("_j_key")).distinct().withColumn("_job_ok", F.lit(True))
    step_keys = (
        keyed(steps)
        .select(F.col(KEY).alias("_s_key"), F.col("step_id").alias("_s_step"))
        .distinct()
        .withColumn("_step_ok", F.lit(True))
    )
    rows = history.withColumn("_key", job_key("job_id"))
    rows = rows.join(job_keys, F.col("_key") == F.col("_j_key"), "left").join(
        step_keys, (F.col("_key") == F.col("_s_key")) & (F.col("step_id") == F.col("_s_step")), "left"
    )
    d = F.col("run_duration")
    return rows.select(
        *history.columns,
        run_start("run_date", "run_time").isNull().alias("bad_start"),
        F.col("_job_ok").isNull().alias("unknown_job"),
        ((F.col("step_id") > 0) & F.col("_step_ok").isNull()).alias("unknown_step"),
        (~F.col("run_status").between(0, 4)).alias("bad_status"),
        ((d < 0) | (idiv(d, 100) % 100 > 59) | (d % 100 > 59)).alias("bad_duration"),
    )


def validate_history(
    history: DataFrame, jobs: DataFrame, steps: DataFrame, out_dir: str
) -> DataFrame:
    """Checks the run log and writes it to ``out_dir``, divided by ``outcome``.

    ``outcome=quarantine`` holds every row failing a check other than being a
    repeat, ``outcome=clean`` the log without repeats or failing rows, and
    ``outcome=repeat`` the further copies of clean rows; each row has its
    checks beside it. Returns one row per check with the number of log rows
    failing it (``repeated_row`` counts the copies beyond the first).
    """
    checks = [c for c in CHECKS if c != "repeated_row"]
    flagged = flag_history(history, jobs, steps).fillna(False, checks)
    copy = F.row_number().over(Window.partitionBy("instance_id").orderBy("instance_id"))
    flagged = flagged.withColumn("repeated_row", copy > 1)
    bad = reduce(or_, map(F.col, checks))
    outcome = F.when(bad, "quarantine").when(F.col("repeated_row"), "repeat").otherwise("clean")
    flagged.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(out_dir)
    written = history.sparkSession.read.schema(flagged.schema).parquet(out_dir)
    counts = written.agg(*(F.count_if(c).alias(c) for c in CHECKS))
    stacked = ", ".join(f"'{c}', `{c}`" for c in CHECKS)
    return counts.selectExpr(f"stack({len(CHECKS)}, {stacked}) AS (check_name, bad_rows)")


def step_flow_reachability(steps: DataFrame) -> DataFrame:
    """Which steps a job can reach from step 1, and in how few moves.

    A step's success and failure actions each lead on: 3 to the next step,
    4 to the named step (if it exists in the job); other codes end the run.
    The search is a breadth-first expansion, one join per level, over all
    jobs at once; it stops when a level adds no new step. Each level is
    materialized in the shared checkpoint folder so the plan stays short,
    and the number of levels is bounded by the longest shortest path of any
    job, which cannot exceed its step count.
    """
    defined = steps.select("job_id", "step_id").distinct()
    moves = steps.select(
        "job_id",
        F.col("step_id").alias("_from"),
        F.explode(
            F.array(
                F.when(F.col("on_success_action") == 3, F.col("step_id") + 1).when(
                    F.col("on_success_action") == 4, F.col("on_success_step_id")
                ),
                F.when(F.col("on_fail_action") == 3, F.col("step_id") + 1).when(
                    F.col("on_fail_action") == 4, F.col("on_fail_step_id")
                ),
            )
        ).alias("_to"),
    ).where(F.col("_to").isNotNull())
    edges = cut_lineage(
        moves.join(
            defined.select(F.col("job_id").alias("_d_job"), F.col("step_id").alias("_d_step")),
            (F.col("job_id") == F.col("_d_job")) & (F.col("_to") == F.col("_d_step")),
            "left_semi",
        ).distinct()
    )
    frontier = cut_lineage(
        defined.where(F.col("step_id") == 1).select("job_id", "step_id", F.lit(0).alias("hops"))
    )
    levels = [frontier]
    level = 0
    while not frontier.isEmpty():
        level += 1
        step_up = (
            frontier.join(edges, (frontier.job_id == edges.job_id) & (frontier.step_id == edges._from))
            .select(frontier.job_id, F.col("_to").alias("step_id"))
            .distinct()
        )
        reached = reduce(DataFrame.union, levels)
        new = step_up.join(reached, ["job_id", "step_id"], "left_anti").withColumn("hops", F.lit(level))
        frontier = cut_lineage(new)
        levels.append(frontier)
    return defined.join(reduce(DataFrame.union, levels), ["job_id", "step_id"], "left").select(
        "job_id",
        "step_id",
        F.col("hops").isNotNull().alias("reachable"),
        F.col("hops").cast("int").alias("hops"),
    )


# Runs left open in older scheduler sessions.
STALE_OPEN_RUNS_SQL = """
SELECT a.session_id, a.job_id, j.name AS job_name, a.start_execution_date, s.agent_start_date
FROM job_activity a
JOIN agent_sessions s ON s.session_id = a.session_id
LEFT JOIN jobs j ON lower(j.job_id) = lower(a.job_id)
WHERE s.agent_start_date < (SELECT max(agent_start_date) FROM agent_sessions)
  AND a.run_requested_date IS NOT NULL AND a.stop_execution_date IS NULL
"""

# Live states that contradict the newest session's open runs.
STATE_ACTIVITY_MISMATCHES_SQL = """
WITH open_jobs AS (
    SELECT DISTINCT lower(a.job_id) AS k FROM job_activity a
    WHERE a.session_id IN (SELECT session_id FROM agent_sessions
                           WHERE agent_start_date = (SELECT max(agent_start_date) FROM agent_sessions))
      AND a.run_requested_date IS NOT NULL AND a.stop_execution_date IS NULL
)
SELECT lower(l.job_id) AS job_id,
       CASE WHEN l.state <> 4 THEN 'active_without_open_run' ELSE 'idle_with_open_run' END AS mismatch,
       l.state
FROM live_state l
WHERE (l.state <> 4 AND lower(l.job_id) NOT IN (SELECT k FROM open_jobs))
   OR (l.state = 4 AND lower(l.job_id) IN (SELECT k FROM open_jobs))
"""

# Rows of the run log failing each check.
VALIDATE_HISTORY_SQL = f"""
WITH h AS (SELECT * FROM job_history),
f AS (
    SELECT h.*,
           {run_start_sql('h.run_date', 'h.run_time')} IS NULL AS bad_start,
           NOT EXISTS (SELECT 1 FROM jobs j WHERE lower(j.job_id) = lower(h.job_id)) AS unknown_job,
           h.step_id > 0 AND NOT EXISTS (SELECT 1 FROM job_steps s
               WHERE lower(s.job_id) = lower(h.job_id) AND s.step_id = h.step_id) AS unknown_step,
           h.run_status NOT BETWEEN 0 AND 4 AS bad_status,
           h.run_duration < 0 OR (h.run_duration // 100) % 100 > 59 OR h.run_duration % 100 > 59
               AS bad_duration
    FROM h
)
SELECT 'repeated_row' AS check_name,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM job_history)) AS BIGINT) AS bad_rows
FROM h
UNION ALL SELECT 'bad_start', CAST(count(*) FILTER (WHERE bad_start) AS BIGINT) FROM f
UNION ALL SELECT 'unknown_job', CAST(count(*) FILTER (WHERE unknown_job) AS BIGINT) FROM f
UNION ALL SELECT 'unknown_step', CAST(count(*) FILTER (WHERE unknown_step) AS BIGINT) FROM f
UNION ALL SELECT 'bad_status', CAST(count(*) FILTER (WHERE bad_status) AS BIGINT) FROM f
UNION ALL SELECT 'bad_duration', CAST(count(*) FILTER (WHERE bad_duration) AS BIGINT) FROM f
"""
