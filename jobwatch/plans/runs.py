"""Runs rebuilt from the log, their durations, and what is running long.

The run log is a flat list of rows; a *run* of a job is its outcome row
(step 0) together with the step rows written since the job's previous
outcome. Finding each step row's outcome is an as-of lookup ("the next
outcome of the same job"), which a window over each job's whole log would
answer, but one job may own a third of the log and that window would put a
third of the log into one task. :func:`history_runs` instead splits every
job's log into ranges of ``instance_id`` (``bucket_ids`` ids wide, by default
sized from the log so a range holds about ``ROWS_PER_RANGE`` rows of all jobs),
resolves the lookup inside each range, and carries the answer across
ranges with a window over one summary row per (job, range), which is tiny.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobwatch.functions import (
    as_timestamp,
    duration_seconds,
    epoch_seconds,
    idiv,
    job_key,
    run_start,
)
from jobwatch.functions.sqltext import duration_sql, run_start_sql
from jobwatch.operators.filters import job_outcomes
from jobwatch.operators.joins import KEY, keyed
from jobwatch.operators.latest import latest_row, latest_session
from jobwatch.operators.sequence import spread_join, with_next

# Rows of the whole log that one instance_id range should hold on average.
# Ids are sparse (they rise with the write moment, not by one per row), so the
# range width is derived from the observed id span and row count.
ROWS_PER_RANGE = 1 << 20
# Rows of the log that one task should hold on average while runs are rebuilt.
ROWS_PER_TASK = 1 << 19


def range_width(history: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> int:
    """Width of the instance_id ranges that hold about ``rows_per_range`` rows each at most.

    The width follows the densest hundredth of the log, found from the ids'
    approximate percentiles, so neither an outlying id nor uneven ids put
    more into one range. One row reaches the driver.
    """
    steps = [k / 100 for k in range(101)]
    ids, n = history.agg(F.percentile_approx("instance_id", steps, 10_000), F.count("instance_id")).first()
    if not n:
        return 1
    densest = min(b - a for a, b in zip(ids, ids[1:]))
    return max(1, -(-max(1, densest) * 100 * rows_per_range // n))


def distinct_outcomes(history: DataFrame) -> DataFrame:
    """Outcome rows with identical copies once (only the columns runs need)."""
    return (
        job_outcomes(history)
        .select("instance_id", "job_id", "run_status", "run_date", "run_time", "run_duration")
        .distinct()
    )


def history_runs(history: DataFrame, bucket_ids: int | None = None) -> DataFrame:
    """One row per run: outcome, start and counts of its step attempts.

    Step rows after a job's last outcome form one open run (NULL outcome).
    ``bucket_ids`` is the width of the id ranges; by default
    :func:`range_width` sizes it from the log.
    """
    if bucket_ids is None:
        bucket_ids = range_width(history)
    # One hash partitioning on (job, id range) serves the de-duplication, the
    # window inside each range and the join with the carried answers, so the
    # log crosses the network once; a hot job still spreads over its ranges.
    # The number of partitions follows the rows: log columns shrink so well when
    # compressed that partitions sized by bytes would hold many millions.
    usual = int(history.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = max(usual, -(-history.count() // ROWS_PER_TASK))
    rows = (
        history.select("instance_id", "job_id", "step_id", "run_status", "run_date", "run_time")
        .withColumn("_bucket", idiv(F.col("instance_id"), bucket_ids))
        .repartition(parts, "job_id", "_bucket")
        .distinct()
    )
    rows = with_next(rows, "job_id", F.when(F.col("step_id") == 0, F.col("instance_id"))).withColumnRenamed("_next", "_run")
    is_step = F.col("step_id") > 0
    start = run_start("run_date", "run_time")
    runs = rows.groupBy("job_id", "_run").agg(
        F.max(F.when(~is_step, F.col("run_status"))).alias("run_status"),
        F.max(F.when(~is_step, start)).alias("_outcome_start"),
        F.min_by(start, F.when(is_step, F.col("instance_id"))).alias("_first_step_start"),
        F.count(F.when(is_step, F.lit(1))).alias("step_attempts"),
        F.count(F.when(is_step & (F.col("run_status") == 0), F.lit(1))).alias("failed_attempts"),
        F.count(F.when(is_step & (F.col("run_status") == 2), F.lit(1))).alias("retry_attempts"),
        F.max_by(F.col("step_id"), F.when(is_step, F.col("instance_id"))).alias("last_step_id"),
    )
    return runs.select(
        "job_id",
        F.col("_run").alias("outcome_instance_id"),
        "run_status",
        F.when(F.col("_run").isNull(), F.col("_first_step_start"))
        .otherwise(F.col("_outcome_start"))
        .alias("run_start"),
        F.col("step_attempts").cast("long"),
        F.col("failed_attempts").cast("long"),
        F.col("retry_attempts").cast("long"),
        "last_step_id",
    )


def failure_recovery_times(history: DataFrame, bucket_ids: int | None = None) -> DataFrame:
    """Every outage of every job: from its first failed run to the next success.

    A failed run belongs to the outage that the job's next success ends, so
    grouping by that success gives the outages; those still going have none.
    """
    if bucket_ids is None:
        bucket_ids = range_width(history)
    runs = run_durations(history).where("run_status IN (0, 1)").withColumn("job_id", job_key("job_id"))
    runs = runs.withColumn("_bucket", idiv(F.col("instance_id"), bucket_ids))
    success, failure = (F.when(F.col("run_status") == s, F.col("instance_id")) for s in (1, 0))
    outages = with_next(runs, "job_id", success).groupBy("job_id", "_next").agg(
        F.min(failure).alias("first_failure_instance_id"),
        F.min_by("run_end", failure).alias("failed_at"),
        F.count(failure).alias("failed_runs"),
        F.max_by("run_end", success).alias("recovered_at"),
    )
    return outages.where("failed_runs > 0").select(
        "first_failure_instance_id",
        "job_id",
        "failed_at",
        "failed_runs",
        F.col("_next").alias("recovered_instance_id"),
        "recovered_at",
        (epoch_seconds("recovered_at") - epoch_seconds("failed_at")).cast("long").alias("seconds_to_recover"),
    )


def run_durations(history: DataFrame) -> DataFrame:
    """Every completed run with its decoded start, duration and end."""
    outcomes = distinct_outcomes(history)
    start = run_start("run_date", "run_time")
    secs = duration_seconds("run_duration")
    return outcomes.select(
        "instance_id",
        "job_id",
        "run_status",
        start.alias("run_start"),
        secs.alias("duration_seconds"),
        F.timestamp_add("SECOND", secs, start).alias("run_end"),
    )


def concurrency_profile(history: DataFrame) -> DataFrame:
    """Per clock hour, how many completed runs were in progress, and of how many jobs.

    A run occupies ``[start, end)``, at least one second; it counts in every
    hour it overlaps. Hours are wall-clock, without a zone.
    """
    runs = run_durations(history).where(F.col("run_start").isNotNull())
    start_s = epoch_seconds("run_start")
    end_s = F.greatest(epoch_seconds("run_end"), start_s + 1)
    hours = runs.select(
        "job_id",
        F.explode(
            F.sequence(F.floor(start_s / 3600).cast("long"), F.floor((end_s - 1) / 3600).cast("long"))
        ).alias("_hour"),
    )
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return hours.groupBy("_hour").agg(
        F.count(F.lit(1)).alias("runs_overlapping"), F.count_distinct("job_id").alias("distinct_jobs")
    ).select(
        F.timestamp_add("HOUR", F.col("_hour"), epoch).alias("hour_start"),
        F.col("runs_overlapping").cast("long"),
        F.col("distinct_jobs").cast("long"),
    )


def current_failure_streaks(history: DataFrame) -> DataFrame:
    """For jobs whose latest run failed: how many latest runs failed in a row.

    Two per-job aggregations, no window over a job's whole log: the first
    finds the latest status and the last outcome that was not a failure;
    the second counts the failures after it.
    """
    outcomes = distinct_outcomes(history)
    per_job = (
        outcomes.groupBy("job_id")
        .agg(
            F.max_by("run_status", "instance_id").alias("_latest_status"),
            F.max(F.when(F.col("run_status") != 0, F.col("instance_id"))).alias("_last_other"),
        )
        .where(F.col("_latest_status") == 0)
        .select("job_id", F.coalesce("_last_other", F.lit(-(2**63))).alias("_last_other"))
    )
    failures = outcomes.where(F.col("run_status") == 0)
    streak = spread_join(failures, per_job, "job_id", "instance_id").where("instance_id > _last_other")
    return streak.groupBy("job_id").agg(
        F.count(F.lit(1)).cast("long").alias("failed_runs_in_a_row"),
        F.min(F.struct("instance_id", run_start("run_date", "run_time").alias("s"))).alias("_first"),
        F.max("instance_id").alias("last_failure_instance_id"),
    ).select(
        "job_id",
        "failed_runs_in_a_row",
        F.col("_first.instance_id").alias("first_failure_instance_id"),
        F.col("_first.s").alias("first_failure_start"),
        "last_failure_instance_id",
    )


def failures_hidden_by_restart(history: DataFrame, jobs: DataFrame, sessions: DataFrame) -> DataFrame:
    """Jobs whose latest completed run failed before the newest scheduler start.

    Such a job has not completed a run since the restart, so monitoring
    that only looks at the current session would not show it.
    """
    newest = latest_session(sessions).agg(F.max("agent_start_date")).scalar()
    latest = latest_row(
        job_outcomes(history).select("instance_id", "job_id", "run_status", "run_date", "run_time"),
        ["job_id"],
    )
    failed = latest.where(F.col("run_status") == 0).withColumn(
        "failed_at", run_start("run_date", "run_time")
    ).where(F.col("failed_at") < newest)
    names = keyed(jobs).select(F.col(KEY).alias("_n_key"), F.col("name").alias("job_name"))
    return failed.join(names, job_key("job_id") == F.col("_n_key"), "left").select(
        "job_id", "job_name", F.col("instance_id").alias("outcome_instance_id"), "failed_at"
    )


def _running_once(executing: DataFrame, column: str) -> DataFrame:
    """One row per running job from the executing report (doubled rows agree)."""
    return executing.where(F.col(column).isNotNull()).select(
        "job_id", "job_name", "job_start_date", "job_elapsed_seconds"
    ).distinct()


def _successful_runs(history: DataFrame) -> DataFrame:
    return run_durations(history).where(F.col("run_status") == 1).withColumn(
        "_r_key", job_key("job_id")
    )


def usual_durations(history: DataFrame) -> DataFrame:
    """Each job's number of successful runs and their median duration (the lower middle one), by job key.

    ``percentile_disc`` is exact; its buffer holds one count per distinct duration of the job.
    """
    return _successful_runs(history).groupBy(F.col("_r_key").alias(KEY)).agg(
        F.count(F.lit(1)).cast("long").alias("successful_runs"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_seconds)")
        .cast("long")
        .alias("median_success_seconds"),
    )


def long_running_now(executing: DataFrame, history: DataFrame) -> DataFrame:
    """Running jobs that have already run longer than any past successful run."""
    running = _running_once(executing, "job_elapsed_seconds")
    past = _successful_runs(history).groupBy("_r_key").agg(
        F.max("duration_seconds").alias("longest_success_seconds"),
        F.count(F.lit(1)).cast("long").alias("successful_runs"),
    )
    return (
        running.join(past, job_key("job_id") == F.col("_r_key"))
        .where(F.col("job_elapsed_seconds") > F.col("longest_success_seconds"))
        .select("job_id", "job_name", "job_elapsed_seconds", "longest_success_seconds", "successful_runs")
    )


def expected_finish_of_running_jobs(
    executing: DataFrame, history: DataFrame, as_of: str | Column | None = None
) -> DataFrame:
    """When each running job should finish, from the median of its successful runs.

    Jobs without any successful run drop out.
    """
    running = keyed(_running_once(executing, "job_start_date"))
    finish = F.timestamp_add("SECOND", F.col("median_success_seconds"), F.col("job_start_date"))
    return running.join(usual_durations(history), KEY).select(
        "job_id",
        "job_start_date",
        "successful_runs",
        "median_success_seconds",
        finish.alias("expected_finish"),
        (as_timestamp(as_of) > finish).alias("overdue"),
    )


# Runs rebuilt from the log, by a window over each job's whole log.
HISTORY_RUNS_SQL = f"""
WITH log AS (SELECT DISTINCT instance_id, job_id, step_id, run_status, run_date, run_time FROM job_history),
tagged AS (
    SELECT *, min(CASE WHEN step_id = 0 THEN instance_id END) OVER (
        PARTITION BY job_id ORDER BY instance_id DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
    FROM log
)
SELECT job_id, run_id AS outcome_instance_id,
       max(CASE WHEN step_id = 0 THEN run_status END) AS run_status,
       CASE WHEN run_id IS NULL
            THEN arg_min(CASE WHEN step_id > 0 THEN {run_start_sql('run_date', 'run_time')} END,
                         CASE WHEN step_id > 0 THEN instance_id END)
            ELSE max(CASE WHEN step_id = 0 THEN {run_start_sql('run_date', 'run_time')} END) END AS run_start,
       CAST(count(CASE WHEN step_id > 0 THEN 1 END) AS BIGINT) AS step_attempts,
       CAST(count(CASE WHEN step_id > 0 AND run_status = 0 THEN 1 END) AS BIGINT) AS failed_attempts,
       CAST(count(CASE WHEN step_id > 0 AND run_status = 2 THEN 1 END) AS BIGINT) AS retry_attempts,
       arg_max(CASE WHEN step_id > 0 THEN step_id END, CASE WHEN step_id > 0 THEN instance_id END) AS last_step_id
FROM tagged GROUP BY job_id, run_id
"""

# Completed runs with decoded start, duration and end.
RUN_DURATIONS_SQL = f"""
WITH o AS (SELECT DISTINCT instance_id, job_id, run_status, run_date, run_time, run_duration
           FROM job_history WHERE step_id = 0)
SELECT instance_id, job_id, run_status, {run_start_sql('run_date', 'run_time')} AS run_start,
       {duration_sql('run_duration')} AS duration_seconds,
       {run_start_sql('run_date', 'run_time')} + to_seconds({duration_sql('run_duration')}) AS run_end
FROM o
"""

# Completed runs in progress per clock hour.
CONCURRENCY_PROFILE_SQL = f"""
WITH r AS ({RUN_DURATIONS_SQL}),
iv AS (SELECT job_id, run_start AS s, greatest(run_end, run_start + INTERVAL 1 SECOND) AS e
       FROM r WHERE run_start IS NOT NULL),
h AS (SELECT job_id, unnest(range(date_trunc('hour', s), e, INTERVAL 1 HOUR)) AS hour_start FROM iv)
SELECT CAST(hour_start AS TIMESTAMP) AS hour_start, CAST(count(*) AS BIGINT) AS runs_overlapping,
       CAST(count(DISTINCT job_id) AS BIGINT) AS distinct_jobs
FROM h GROUP BY hour_start
"""

# Current failure streaks, by numbering each job's outcomes newest first.
CURRENT_FAILURE_STREAKS_SQL = f"""
WITH o AS (SELECT DISTINCT instance_id, job_id, run_status, run_date, run_time FROM job_history WHERE step_id = 0),
n AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY instance_id DESC) AS k,
             sum(CASE WHEN run_status <> 0 THEN 1 ELSE 0 END) OVER (
                 PARTITION BY job_id ORDER BY instance_id DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS others_seen
      FROM o),
s AS (SELECT * FROM n WHERE others_seen = 0)
SELECT job_id, CAST(count(*) AS BIGINT) AS failed_runs_in_a_row,
       min(instance_id) AS first_failure_instance_id,
       arg_min({run_start_sql('run_date', 'run_time')}, instance_id) AS first_failure_start,
       max(instance_id) AS last_failure_instance_id
FROM s GROUP BY job_id
"""

# Failed latest outcomes older than the newest scheduler start.
FAILURES_HIDDEN_BY_RESTART_SQL = f"""
WITH o AS (SELECT DISTINCT instance_id, job_id, run_status, run_date, run_time FROM job_history WHERE step_id = 0),
l AS (SELECT o.* FROM o JOIN (SELECT job_id, max(instance_id) AS iid FROM o GROUP BY job_id) m
      ON o.instance_id = m.iid)
SELECT l.job_id, j.name AS job_name, l.instance_id AS outcome_instance_id,
       {run_start_sql('l.run_date', 'l.run_time')} AS failed_at
FROM l LEFT JOIN jobs j ON lower(j.job_id) = lower(l.job_id)
WHERE l.run_status = 0
  AND {run_start_sql('l.run_date', 'l.run_time')} < (SELECT max(agent_start_date) FROM agent_sessions)
"""
