"""Learned estimates from the run log: failure risk and run-duration forecasts.

Both are small statistical models fitted with Spark aggregations, not
black boxes:

* :func:`next_run_failure_risk` scores each job's chance that its next run
  fails as a recency-weighted failure rate shrunk toward the scheduler-wide
  rate (an empirical-Bayes estimate). Its two settings, the half-life of the
  recency weight and the strength of the shrinkage, are learned: every
  candidate pair is scored in one aggregation over the older part of the
  log and judged by log loss on the newest part, and the best pair is
  refitted on the whole log.
* :func:`run_duration_forecast` forecasts each running job's total duration
  from those of its past successful runs that lasted longer than the time
  already gone, and warns before a run is likely to overrun.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobwatch.functions import as_timestamp, duration_seconds, epoch_seconds, job_key, run_start, seconds_between
from jobwatch.operators.filters import active_jobs, open_runs
from jobwatch.operators.joins import KEY, current_activity, keyed
from jobwatch.operators.sequence import spread_join
from jobwatch.plans.runs import distinct_outcomes

# Candidate half-lives of the recency weight, in days.
HALF_LIVES_DAYS = [3.0, 7.0, 30.0, 365.0]
# Candidate shrinkage strengths, in pseudo-runs at the scheduler-wide rate.
PRIOR_RUNS = [1.0, 5.0, 20.0]
# Share of the log's time span held out, newest first, to choose the settings.
HOLDOUT_SHARE = 0.2
_EPS = 1e-6


def _outcome_rows(history: DataFrame) -> DataFrame:
    rows = distinct_outcomes(history).withColumn("_start", run_start("run_date", "run_time"))
    return rows.where(F.col("_start").isNotNull()).select(
        "job_id",
        epoch_seconds("_start").alias("_t"),
        (F.col("run_status") == 0).cast("double").alias("_failed"),
        "run_status",
        "instance_id",
    )


def _weighted_sums(rows: DataFrame, reference: Column) -> DataFrame:
    """Per job, recency-weighted failures and runs for every candidate half-life."""
    age_days = (reference - F.col("_t")) / 86400.0
    aggs = []
    for i, h in enumerate(HALF_LIVES_DAYS):
        w = F.pow(F.lit(0.5), age_days / h)
        aggs.append(F.sum(w * F.col("_failed")).alias(f"_wf{i}"))
        aggs.append(F.sum(w).alias(f"_wn{i}"))
    return rows.groupBy("job_id").agg(*aggs)


def _score(i: int, k: float, prior: Column) -> Column:
    return (F.col(f"_wf{i}") + F.lit(k) * prior) / (F.col(f"_wn{i}") + F.lit(k))


def choose_risk_settings(history: DataFrame) -> tuple[float, float, float]:
    """Learn (half-life days, prior runs) on a time split; also returns the held-out log loss."""
    rows = _outcome_rows(history)
    span = rows.agg(F.min("_t").alias("lo"), F.max("_t").alias("hi"))
    cutoff = span.select((F.col("hi") - (F.col("hi") - F.col("lo")) * HOLDOUT_SHARE).alias("c")).scalar()
    train = rows.where(F.col("_t") < cutoff)
    test = rows.where(F.col("_t") >= cutoff)
    prior = train.agg(F.avg("_failed")).scalar()
    sums = _weighted_sums(train, cutoff)
    scored = test.join(sums, "job_id", "left")
    losses = []
    for i in range(len(HALF_LIVES_DAYS)):
        for k in PRIOR_RUNS:
            p = F.coalesce(_score(i, k, prior), prior)
            p = F.least(F.greatest(p, F.lit(_EPS)), F.lit(1 - _EPS))
            loss = -(F.col("_failed") * F.log(p) + (1 - F.col("_failed")) * F.log(1 - p))
            losses.append(F.avg(loss).alias(f"loss_{i}_{int(k * 1000)}"))
    row = scored.agg(*losses).first()
    best_name, best_loss = min(
        ((n, v) for n, v in row.asDict().items() if v is not None), key=lambda nv: nv[1],
        default=("loss_1_5000", math.nan),
    )
    _, i, k = best_name.split("_")
    return HALF_LIVES_DAYS[int(i)], int(k) / 1000.0, best_loss


def next_run_failure_risk(
    history: DataFrame, jobs: DataFrame, half_life_days: float | None = None, prior_runs: float | None = None
) -> DataFrame:
    """Each job's estimated chance that its next run fails.

    Without explicit settings they are learned from the log (see module
    docstring). Jobs without a completed run get the scheduler-wide rate.
    """
    if half_life_days is None or prior_runs is None:
        half_life_days, prior_runs, _ = choose_risk_settings(history)
    rows = _outcome_rows(history)
    reference = rows.agg(F.max("_t")).scalar()
    prior = rows.agg(F.avg("_failed")).scalar()
    age_days = (reference - F.col("_t")) / 86400.0
    w = F.pow(F.lit(0.5), age_days / F.lit(half_life_days))
    per_job = rows.groupBy("job_id").agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.sum("_failed").cast("long").alias("failed_runs"),
        F.max_by("run_status", "instance_id").alias("last_status"),
        F.sum(w * F.col("_failed")).alias("_wf"),
        F.sum(w).alias("_wn"),
    )
    catalog = keyed(jobs).select(KEY, "job_id", F.col("name").alias("job_name"))
    per_job = per_job.withColumn("_r_key", job_key("job_id")).drop("job_id")
    joined = catalog.join(per_job, F.col(KEY) == F.col("_r_key"), "left")
    score = F.coalesce(
        (F.col("_wf") + F.lit(prior_runs) * prior) / (F.col("_wn") + F.lit(prior_runs)), prior
    )
    return joined.select(
        "job_id",
        "job_name",
        F.coalesce("runs", F.lit(0)).cast("long").alias("runs"),
        F.coalesce("failed_runs", F.lit(0)).cast("long").alias("failed_runs"),
        "last_status",
        score.cast("double").alias("failure_risk"),
        F.lit(float(half_life_days)).alias("half_life_days"),
        F.lit(float(prior_runs)).alias("prior_runs"),
    )


def remaining_forecast(running: DataFrame, history: DataFrame, usual: float = 0.9, accuracy: int = 10_000) -> DataFrame:
    """``running`` (job key, elapsed_seconds) with a forecast of each run's total duration.

    Only successful runs that lasted longer than the time already gone tell
    how long this one will take: ``forecast_seconds`` is their median and
    ``upper_seconds`` their ``usual`` percentile. ``overrun_risk`` is the
    share of them beyond the ``usual`` percentile of all runs. A run longer
    than any before has risk one and its own time as forecast; a job without
    past runs has NULL for all three.
    """
    runs = keyed(distinct_outcomes(history)).where("run_status = 1").select(KEY, "instance_id", duration_seconds("run_duration").alias("_lasted"))
    past = spread_join(runs, running.select(KEY, "elapsed_seconds").distinct(), KEY, "instance_id")
    longer = F.when(F.col("_lasted") > F.col("elapsed_seconds"), F.col("_lasted"))
    told = past.groupBy(KEY, "elapsed_seconds").agg(
        F.count("*").alias("past_runs"), F.count(longer).alias("_longer"), F.percentile_approx(longer, [0.5, usual], accuracy).alias("_q")
    )
    unusual = F.least(F.lit(1.0), (1 - usual) * F.col("past_runs") / F.col("_longer"))
    seen = F.col("past_runs").isNotNull()
    return running.join(told, [KEY, "elapsed_seconds"], "left").select(
        *running.columns,
        F.coalesce("past_runs", F.lit(0)).alias("past_runs"),
        *(F.when(seen, F.coalesce(F.col("_q")[k], "elapsed_seconds")).cast("long").alias(n) for k, n in enumerate(("forecast_seconds", "upper_seconds"))),
        F.when(F.col("_longer") > 0, unusual).when(seen, 1.0).alias("overrun_risk"),
    )


def run_duration_forecast(
    history: DataFrame,
    activity: DataFrame,
    sessions: DataFrame,
    live_state: DataFrame,
    as_of: str | Column | None = None,
    warn_from: float = 0.5,
) -> DataFrame:
    """Forecast each running job's total duration and warn of likely overruns.

    ``warning`` turns true once a run is at least ``warn_from`` likely to
    last longer than nine of ten past runs, which is before it has.
    """
    running = (
        keyed(open_runs(current_activity(activity, sessions)))
        .where(F.col("start_execution_date").isNotNull())
        .join(keyed(active_jobs(live_state)).select(KEY), KEY, "left_semi")
        .select(KEY, "job_id", "start_execution_date", seconds_between("start_execution_date", as_timestamp(as_of)).alias("elapsed_seconds"))
    )
    end = lambda seconds: F.timestamp_add("SECOND", F.col(seconds), F.col("start_execution_date"))
    return remaining_forecast(running, history).select(
        "job_id",
        "start_execution_date",
        "elapsed_seconds",
        "past_runs",
        "forecast_seconds",
        "upper_seconds",
        end("forecast_seconds").alias("expected_end"),
        end("upper_seconds").alias("latest_usual_end"),
        "overrun_risk",
        (F.col("overrun_risk") >= warn_from).alias("warning"),
    )
