"""Aggregate statistics over the whole run log.

Each statistic first reduces the log to the rows and columns it needs,
drops identical copies of a row with a grouping on those columns (a hash
aggregate keyed on ``instance_id`` among others, so it spreads evenly
however skewed the jobs are), and then aggregates with a map-side partial
step, so even a job owning a third of the log costs one row per task in the
shuffle. Approximate statistics use Spark's mergeable sketches
(``percentile_approx``, ``approx_count_distinct``), whose partial states are
a few kilobytes regardless of group size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.functions import duration_seconds, job_key, message_pattern, run_start
from jobwatch.functions.sqltext import REPORT_MOMENT_SQL, duration_sql, message_pattern_sql, run_start_sql
from jobwatch.operators.joins import KEY, keyed
from jobwatch.plans.runs import distinct_outcomes

# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def _distinct_steps(history: DataFrame, *cols: str) -> DataFrame:
    return (
        history.where(F.col("step_id") > 0)
        .select("instance_id", "job_id", "step_id", *cols)
        .distinct()
    )


def step_duration_stats(history: DataFrame) -> DataFrame:
    """How long each job step takes when it succeeds: count, min, max, total, mean."""
    rows = _distinct_steps(history, "run_status", "run_duration").where(F.col("run_status") == 1)
    secs = duration_seconds("run_duration")
    return rows.groupBy("job_id", "step_id").agg(
        F.count(F.lit(1)).cast("long").alias("attempts"),
        F.min(secs).alias("min_seconds"),
        F.max(secs).alias("max_seconds"),
        F.sum(secs).cast("long").alias("total_seconds"),
    ).withColumn("mean_seconds", F.col("total_seconds") / F.col("attempts"))


def job_failure_rates(history: DataFrame, jobs: DataFrame) -> DataFrame:
    """Completed runs, failures, cancellations and failure rate per job."""
    per_job = distinct_outcomes(history).groupBy("job_id").agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.count(F.when(F.col("run_status") == 0, F.lit(1))).cast("long").alias("failed_runs"),
        F.count(F.when(F.col("run_status") == 3, F.lit(1))).cast("long").alias("cancelled_runs"),
    )
    names = keyed(jobs).select(F.col(KEY).alias("_n_key"), F.col("name").alias("job_name"))
    return per_job.join(names, job_key("job_id") == F.col("_n_key"), "left").select(
        "job_id",
        "job_name",
        "runs",
        "failed_runs",
        "cancelled_runs",
        (F.col("failed_runs") / F.col("runs")).alias("failure_rate"),
    )



def category_failure_summary(history: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per job category: jobs that ran, completed runs, failures and jobs failing now.

    A job is *failing now* when its latest outcome failed. Each job first
    collapses to one row (a map-side partial aggregate, so a job owning a
    third of the log sends one row per task); only those rows meet the
    catalog. A job id listed more than once in the catalog takes its
    smallest category; jobs missing from the catalog and jobs without a
    category form the NULL category.
    """
    per_job = distinct_outcomes(history).groupBy("job_id").agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.count(F.when(F.col("run_status") == 0, F.lit(1))).cast("long").alias("failed_runs"),
        F.count(F.when(F.col("run_status") == 3, F.lit(1))).cast("long").alias("cancelled_runs"),
        F.max_by("run_status", "instance_id").alias("_latest_status"),
    )
    categories = (
        keyed(jobs)
        .groupBy(F.col(KEY).alias("_c_key"))
        .agg(F.min("category_name").alias("category_name"))
    )
    joined = per_job.join(categories, job_key("job_id") == F.col("_c_key"), "left")
    return joined.groupBy("category_name").agg(
        F.count(F.lit(1)).cast("long").alias("jobs_with_runs"),
        F.sum("runs").cast("long").alias("runs"),
        F.sum("failed_runs").cast("long").alias("failed_runs"),
        F.sum("cancelled_runs").cast("long").alias("cancelled_runs"),
        F.count(F.when(F.col("_latest_status") == 0, F.lit(1))).cast("long").alias("jobs_failing_now"),
    ).withColumn("failure_rate", F.col("failed_runs") / F.col("runs"))


def daily_outcome_summary(history: DataFrame) -> DataFrame:
    """Completed runs and distinct jobs per start day and outcome status."""
    outcomes = distinct_outcomes(history).withColumn(
        "run_day", F.to_date(run_start("run_date", "run_time"))
    )
    return outcomes.groupBy("run_day", "run_status").agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.count_distinct("job_id").cast("long").alias("distinct_jobs"),
    )


def retry_summary(history: DataFrame) -> DataFrame:
    """Job steps that needed retries, and how those retries ended."""
    rows = _distinct_steps(history, "run_status", "retries_attempted")
    retried = F.col("retries_attempted") > 0
    return (
        rows.groupBy("job_id", "step_id")
        .agg(
            F.count(F.when(F.col("run_status") == 2, F.lit(1))).cast("long").alias("retry_rows"),
            F.count(F.when((F.col("run_status") == 1) & retried, F.lit(1)))
            .cast("long")
            .alias("succeeded_after_retry"),
            F.count(F.when((F.col("run_status") == 0) & retried, F.lit(1)))
            .cast("long")
            .alias("failed_after_retry"),
            F.max("retries_attempted").alias("max_retries_attempted"),
        )
        .where(F.col("retry_rows") > 0)
    )


def step_duration_quantiles_approx(
    history: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Median and 95th percentile of each job step's successful durations.

    Each estimate is a duration that occurs in the group, with a rank error
    of at most ``n / accuracy``.
    """
    rows = _distinct_steps(history, "run_status", "run_duration").where(F.col("run_status") == 1)
    q = F.percentile_approx(duration_seconds("run_duration"), [0.5, 0.95], accuracy)
    return rows.groupBy("job_id", "step_id").agg(
        F.count(F.lit(1)).cast("long").alias("attempts"), q.alias("_q")
    ).select(
        "job_id",
        "step_id",
        "attempts",
        F.col("_q")[0].cast("long").alias("p50_seconds"),
        F.col("_q")[1].cast("long").alias("p95_seconds"),
    )


def distinct_failing_jobs_approx(history: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per start day: failed runs (exact) and distinct failing jobs (sketched)."""
    failed = distinct_outcomes(history).where(F.col("run_status") == 0).withColumn(
        "run_day", F.to_date(run_start("run_date", "run_time"))
    )
    return failed.groupBy("run_day").agg(
        F.count(F.lit(1)).cast("long").alias("failed_runs"),
        F.approx_count_distinct("job_id", rsd).cast("double").alias("approx_failing_jobs"),
    )


def top_failing_steps(history: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` job steps with the most failed attempts over the whole log.

    ``orderBy(...).limit(k)`` runs as a distributed top-k (each task keeps
    its best ``k``), so only ``k`` rows per task reach the final merge; the
    ranks are then numbered over those ``k`` rows.
    """
    failed = _distinct_steps(history, "run_status").where(F.col("run_status") == 0)
    counts = failed.groupBy("job_id", "step_id").agg(
        F.count(F.lit(1)).cast("long").alias("failures"),
        F.max("instance_id").alias("last_failed_instance_id"),
    )
    order = [F.col("failures").desc(), F.col("job_id").asc(), F.col("step_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "job_id",
        "step_id",
        "failures",
        "last_failed_instance_id",
    )



def step_failure_messages(history: DataFrame) -> DataFrame:
    """Failed step attempts grouped by job step and message pattern.

    Each attempt (one ``instance_id``) counts once per pattern, however
    often its row is repeated. ``jobs_with_pattern`` says in how many jobs
    the same pattern occurs, so errors that recur across jobs stand out.
    Both groupings aggregate map-side first, so a pattern that fills a third
    of the log still sends one partial row per task to the shuffle.
    """
    attempts = (
        history.where((F.col("step_id") > 0) & (F.col("run_status") == 0))
        .select("instance_id", "job_id", "step_id", "message", message_pattern("message").alias("message_pattern"))
        .groupBy("instance_id", "job_id", "step_id", "message_pattern")
        .agg(F.min("message").alias("message"))
    )
    per_step = attempts.groupBy("job_id", "step_id", "message_pattern").agg(
        F.count(F.lit(1)).cast("long").alias("failures"),
        F.min("instance_id").alias("first_instance_id"),
        F.max("instance_id").alias("last_instance_id"),
        F.min("message").alias("sample_message"),
    )
    spread = per_step.groupBy(F.col("message_pattern").alias("_p")).agg(
        F.count_distinct("job_id").cast("long").alias("jobs_with_pattern")
    )
    return per_step.join(spread, F.col("message_pattern").eqNullSafe(F.col("_p"))).select(
        "job_id",
        "step_id",
        "message_pattern",
        "failures",
        "jobs_with_pattern",
        "first_instance_id",
        "last_instance_id",
        "sample_message",
    )



def retry_effectiveness(history: DataFrame, steps: DataFrame) -> DataFrame:
    """Per job step: how its finished attempts used retries, against its retry settings.

    A finished attempt is a step row that succeeded or failed (retry rows
    and cancellations are left out); each ``instance_id`` counts once. An
    attempt *exhausted* its retries when it failed after as many retries as
    the step allows (and it allows some). The attempts are first reduced to
    one row per (job, step, status, retries), a handful per step, before the
    step settings are joined, so the join never sees the log itself. Steps
    whose definition is gone keep NULL settings; a step defined twice gets
    a row per definition.
    """
    finished = _distinct_steps(history, "run_status", "retries_attempted").where(
        F.col("run_status").isin(0, 1)
    )
    counted = finished.groupBy("job_id", "step_id", "run_status", "retries_attempted").agg(
        F.count(F.lit(1)).cast("long").alias("_n")
    )
    settings = keyed(steps).select(
        F.col(KEY).alias("_s_key"),
        F.col("step_id").alias("_s_step"),
        "step_name",
        "retry_attempts",
        "retry_interval",
    )
    joined = counted.join(
        settings,
        (job_key("job_id") == F.col("_s_key")) & (F.col("step_id") == F.col("_s_step")),
        "left",
    )
    n = F.col("_n")
    ok = F.col("run_status") == 1
    failed = F.col("run_status") == 0
    retried = F.col("retries_attempted") > 0
    exhausted = failed & (F.col("retry_attempts") > 0) & (F.col("retries_attempted") >= F.col("retry_attempts"))
    per_step = joined.groupBy("job_id", "step_id", "step_name", "retry_attempts", "retry_interval").agg(
        F.sum(n).cast("long").alias("finished_attempts"),
        F.sum(F.when(retried, n).otherwise(0)).cast("long").alias("retried_attempts"),
        F.sum(F.when(ok & retried, n).otherwise(0)).cast("long").alias("succeeded_after_retry"),
        F.sum(F.when(failed & retried, n).otherwise(0)).cast("long").alias("failed_after_retry"),
        F.sum(F.when(exhausted, n).otherwise(0)).cast("long").alias("exhausted_retries"),
        F.sum(F.when(failed & ~retried, n).otherwise(0)).cast("long").alias("failed_without_retry"),
        F.sum(F.when(ok & retried, n * F.col("retries_attempted"))).alias("_retries_to_succeed"),
    )
    return per_step.select(
        "job_id",
        "step_id",
        "step_name",
        "retry_attempts",
        "retry_interval",
        "finished_attempts",
        "retried_attempts",
        "succeeded_after_retry",
        "failed_after_retry",
        "exhausted_retries",
        "failed_without_retry",
        F.when(
            F.col("retried_attempts") > 0, F.col("succeeded_after_retry") / F.col("retried_attempts")
        ).alias("retry_success_rate"),
        F.when(
            F.col("succeeded_after_retry") > 0, F.col("_retries_to_succeed") / F.col("succeeded_after_retry")
        ).alias("mean_retries_to_succeed"),
    )


# Length of each of the two compared periods, in days.
DRIFT_PERIOD_DAYS = 7
# Successful runs each period needs before a job can be flagged as slowing.
DRIFT_MIN_RUNS = 3
# Ratio of mean durations (latest period over the one before) that flags a job.
DRIFT_SLOWING_RATIO = 1.5


def _packed_day(moment: dt.datetime) -> int:
    return moment.year * 10000 + moment.month * 100 + moment.day


def _moment(moment: dt.datetime) -> Column:
    return F.lit(moment).cast("timestamp_ntz")


def run_duration_drift(
    history: DataFrame,
    jobs: DataFrame,
    as_of: str,
    days: int = DRIFT_PERIOD_DAYS,
    min_runs: int = DRIFT_MIN_RUNS,
    ratio: float = DRIFT_SLOWING_RATIO,
) -> DataFrame:
    """Per job, successful run durations of the latest period against the one before.

    The latest period is the ``days`` before ``as_of``, the previous one the
    ``days`` before that; a run belongs to the period holding its start. A
    job is ``slowing`` when both periods have at least ``min_runs`` runs and
    the latest mean is at least ``ratio`` times the previous one. The packed
    start day is bounded first, so the Parquet scan skips row groups outside
    the two periods before any timestamp is decoded.
    """
    end = dt.datetime.fromisoformat(as_of)
    middle = end - dt.timedelta(days=days)
    begin = middle - dt.timedelta(days=days)
    outcomes = distinct_outcomes(
        history.where(
            (F.col("step_id") == 0)
            & (F.col("run_status") == 1)
            & (F.col("run_date") >= _packed_day(begin))
            & (F.col("run_date") <= _packed_day(end))
        )
    )
    start = run_start("run_date", "run_time")
    rows = outcomes.select(
        "job_id",
        duration_seconds("run_duration").alias("secs"),
        F.when((start >= _moment(middle)) & (start < _moment(end)), F.lit(True))
        .when((start >= _moment(begin)) & (start < _moment(middle)), F.lit(False))
        .alias("recent"),
    ).where(F.col("recent").isNotNull())
    per_job = rows.groupBy("job_id").agg(
        F.count(F.when(F.col("recent"), F.lit(1))).cast("long").alias("recent_runs"),
        F.avg(F.when(F.col("recent"), F.col("secs"))).alias("recent_mean_seconds"),
        F.count(F.when(~F.col("recent"), F.lit(1))).cast("long").alias("previous_runs"),
        F.avg(F.when(~F.col("recent"), F.col("secs"))).alias("previous_mean_seconds"),
    )
    change = F.when(
        F.col("previous_mean_seconds") > 0, F.col("recent_mean_seconds") / F.col("previous_mean_seconds")
    )
    names = keyed(jobs).select(F.col(KEY).alias("_n_key"), F.col("name").alias("job_name"))
    return per_job.join(names, job_key("job_id") == F.col("_n_key"), "left").select(
        "job_id",
        "job_name",
        "recent_runs",
        "recent_mean_seconds",
        "previous_runs",
        "previous_mean_seconds",
        change.alias("mean_change_ratio"),
        (
            (F.col("recent_runs") >= min_runs)
            & (F.col("previous_runs") >= min_runs)
            & F.coalesce(change >= ratio, F.lit(False))
        ).alias("slowing"),
    )


# How long each job step takes when it succeeds.
STEP_DURATION_STATS_SQL = f"""
WITH s AS (SELECT DISTINCT instance_id, job_id, step_id, {duration_sql('run_duration')} AS d
           FROM job_history WHERE step_id > 0 AND run_status = 1)
SELECT job_id, step_id, CAST(count(*) AS BIGINT) AS attempts, min(d) AS min_seconds,
       max(d) AS max_seconds, CAST(sum(d) AS BIGINT) AS total_seconds,
       CAST(sum(d) AS DOUBLE) / count(*) AS mean_seconds
FROM s GROUP BY job_id, step_id
"""

# Completed runs, failures, cancellations and failure rate per job.
JOB_FAILURE_RATES_SQL = """
WITH o AS (SELECT DISTINCT instance_id, job_id, run_status FROM job_history WHERE step_id = 0),
r AS (SELECT job_id, CAST(count(*) AS BIGINT) AS runs,
             CAST(sum(CASE WHEN run_status = 0 THEN 1 ELSE 0 END) AS BIGINT) AS failed_runs,
             CAST(sum(CASE WHEN run_status = 3 THEN 1 ELSE 0 END) AS BIGINT) AS cancelled_runs
      FROM o GROUP BY job_id)
SELECT r.job_id, j.name AS job_name, runs, failed_runs, cancelled_runs,
       CAST(failed_runs AS DOUBLE) / runs AS failure_rate
FROM r LEFT JOIN jobs j ON lower(j.job_id) = lower(r.job_id)
"""

# Completed runs and distinct jobs per start day and status.
DAILY_OUTCOME_SUMMARY_SQL = f"""
WITH o AS (SELECT DISTINCT instance_id, job_id, run_status, run_date, run_time
           FROM job_history WHERE step_id = 0)
SELECT CAST({run_start_sql('run_date', 'run_time')} AS DATE) AS run_day, run_status,
       CAST(count(*) AS BIGINT) AS runs, CAST(count(DISTINCT job_id) AS BIGINT) AS distinct_jobs
FROM o GROUP BY 1, 2
"""

# Job steps that needed retries and how the retries ended.
RETRY_SUMMARY_SQL = """
WITH s AS (SELECT DISTINCT instance_id, job_id, step_id, run_status, retries_attempted
           FROM job_history WHERE step_id > 0)
SELECT job_id, step_id,
       CAST(sum(CASE WHEN run_status = 2 THEN 1 ELSE 0 END) AS BIGINT) AS retry_rows,
       CAST(sum(CASE WHEN run_status = 1 AND retries_attempted > 0 THEN 1 ELSE 0 END) AS BIGINT)
           AS succeeded_after_retry,
       CAST(sum(CASE WHEN run_status = 0 AND retries_attempted > 0 THEN 1 ELSE 0 END) AS BIGINT)
           AS failed_after_retry,
       max(retries_attempted) AS max_retries_attempted
FROM s GROUP BY job_id, step_id
HAVING sum(CASE WHEN run_status = 2 THEN 1 ELSE 0 END) > 0
"""

# The k = 20 job steps with the most failed attempts.
TOP_FAILING_STEPS_SQL = """
WITH s AS (SELECT DISTINCT instance_id, job_id, step_id FROM job_history
           WHERE step_id > 0 AND run_status = 0),
c AS (SELECT job_id, step_id, CAST(count(*) AS BIGINT) AS failures,
             max(instance_id) AS last_failed_instance_id FROM s GROUP BY job_id, step_id)
SELECT CAST(row_number() OVER (ORDER BY failures DESC, job_id, step_id) AS INTEGER) AS rank,
       job_id, step_id, failures, last_failed_instance_id
FROM c ORDER BY rank LIMIT 20
"""

# Failed step attempts per job step and message pattern, with the pattern's spread over jobs.
STEP_FAILURE_MESSAGES_SQL = f"""
WITH a AS (SELECT instance_id, job_id, step_id, {message_pattern_sql('message')} AS message_pattern,
                  min(message) AS message
           FROM job_history WHERE step_id > 0 AND run_status = 0 GROUP BY 1, 2, 3, 4),
p AS (SELECT job_id, step_id, message_pattern, CAST(count(*) AS BIGINT) AS failures,
             min(instance_id) AS first_instance_id, max(instance_id) AS last_instance_id,
             min(message) AS sample_message
      FROM a GROUP BY 1, 2, 3)
SELECT job_id, step_id, message_pattern, failures,
       CAST((SELECT count(DISTINCT q.job_id) FROM p q
             WHERE q.message_pattern IS NOT DISTINCT FROM p.message_pattern) AS BIGINT)
           AS jobs_with_pattern,
       first_instance_id, last_instance_id, sample_message
FROM p
"""

# Successful run durations per job over the 7 days before the report moment and the 7 before those.
RUN_DURATION_DRIFT_SQL = f"""
WITH o AS (SELECT DISTINCT instance_id, job_id, run_status, run_date, run_time, run_duration
           FROM job_history WHERE step_id = 0 AND run_status = 1),
r AS (SELECT job_id, {duration_sql('run_duration')} AS secs,
             {run_start_sql('run_date', 'run_time')} AS st FROM o),
k AS (SELECT job_id, secs,
             CASE WHEN st >= {REPORT_MOMENT_SQL} - INTERVAL 7 DAY AND st < {REPORT_MOMENT_SQL} THEN 1
                  WHEN st >= {REPORT_MOMENT_SQL} - INTERVAL 14 DAY
                       AND st < {REPORT_MOMENT_SQL} - INTERVAL 7 DAY THEN 0 END AS recent
      FROM r),
j AS (SELECT job_id,
             CAST(count(*) FILTER (WHERE recent = 1) AS BIGINT) AS recent_runs,
             avg(secs) FILTER (WHERE recent = 1) AS recent_mean_seconds,
             CAST(count(*) FILTER (WHERE recent = 0) AS BIGINT) AS previous_runs,
             avg(secs) FILTER (WHERE recent = 0) AS previous_mean_seconds
      FROM k WHERE recent IS NOT NULL GROUP BY job_id)
SELECT j.job_id, b.name AS job_name, recent_runs, recent_mean_seconds, previous_runs,
       previous_mean_seconds,
       CASE WHEN previous_mean_seconds > 0 THEN recent_mean_seconds / previous_mean_seconds END
           AS mean_change_ratio,
       recent_runs >= 3 AND previous_runs >= 3
           AND coalesce(recent_mean_seconds / nullif(previous_mean_seconds, 0) >= 1.5, false)
           AS slowing
FROM j LEFT JOIN jobs b ON lower(b.job_id) = lower(j.job_id)
"""

# Finished step attempts per job step, how they used retries, and the step's retry settings.
RETRY_EFFECTIVENESS_SQL = """
WITH a AS (SELECT DISTINCT instance_id, job_id, step_id, run_status, retries_attempted
           FROM job_history WHERE step_id > 0 AND run_status IN (0, 1)),
j AS (SELECT a.*, s.step_name, s.retry_attempts, s.retry_interval
      FROM a LEFT JOIN job_steps s ON lower(s.job_id) = lower(a.job_id) AND s.step_id = a.step_id),
g AS (SELECT job_id, step_id, step_name, retry_attempts, retry_interval,
             CAST(count(*) AS BIGINT) AS finished_attempts,
             CAST(count(*) FILTER (WHERE retries_attempted > 0) AS BIGINT) AS retried_attempts,
             CAST(count(*) FILTER (WHERE run_status = 1 AND retries_attempted > 0) AS BIGINT)
                 AS succeeded_after_retry,
             CAST(count(*) FILTER (WHERE run_status = 0 AND retries_attempted > 0) AS BIGINT)
                 AS failed_after_retry,
             CAST(count(*) FILTER (WHERE run_status = 0 AND retry_attempts > 0
                                   AND retries_attempted >= retry_attempts) AS BIGINT)
                 AS exhausted_retries,
             CAST(count(*) FILTER (WHERE run_status = 0 AND NOT retries_attempted > 0) AS BIGINT)
                 AS failed_without_retry,
             avg(retries_attempted) FILTER (WHERE run_status = 1 AND retries_attempted > 0)
                 AS mean_retries_to_succeed
      FROM j GROUP BY job_id, step_id, step_name, retry_attempts, retry_interval)
SELECT job_id, step_id, step_name, retry_attempts, retry_interval, finished_attempts,
       retried_attempts, succeeded_after_retry, failed_after_retry, exhausted_retries,
       failed_without_retry,
       CASE WHEN retried_attempts > 0 THEN succeeded_after_retry / retried_attempts END
           AS retry_success_rate,
       mean_retries_to_succeed
FROM g
"""

# Completed runs, failures and jobs failing now per job category.
CATEGORY_FAILURE_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT instance_id, job_id, run_status FROM job_history WHERE step_id = 0),
latest AS (SELECT o.job_id, o.run_status FROM o
           JOIN (SELECT job_id, max(instance_id) AS iid FROM o GROUP BY job_id) m
             ON o.job_id = m.job_id AND o.instance_id = m.iid),
j AS (SELECT job_id, CAST(count(*) AS BIGINT) AS runs,
             CAST(count(*) FILTER (WHERE run_status = 0) AS BIGINT) AS failed_runs,
             CAST(count(*) FILTER (WHERE run_status = 3) AS BIGINT) AS cancelled_runs
      FROM o GROUP BY job_id),
c AS (SELECT lower(job_id) AS k, min(category_name) AS category_name FROM jobs
      WHERE job_id IS NOT NULL GROUP BY 1)
SELECT c.category_name, CAST(count(*) AS BIGINT) AS jobs_with_runs,
       CAST(sum(j.runs) AS BIGINT) AS runs, CAST(sum(j.failed_runs) AS BIGINT) AS failed_runs,
       CAST(sum(j.cancelled_runs) AS BIGINT) AS cancelled_runs,
       CAST(count(*) FILTER (WHERE l.run_status = 0) AS BIGINT) AS jobs_failing_now,
       CAST(sum(j.failed_runs) AS DOUBLE) / sum(j.runs) AS failure_rate
FROM j JOIN latest l ON l.job_id = j.job_id
LEFT JOIN c ON c.k = lower(j.job_id)
GROUP BY c.category_name
"""
