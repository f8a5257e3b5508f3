"""How jobs affect each other: slower among others, and failing after others.

How many runs are in progress at a moment is the number of starts up to then
less that of ends, a running total over all seconds with a start or an end.
It is taken within days and carried from day to day, so no run is compared
with any other. Runs that follow a failure meet it by time slot, for the jobs
and causes that the latest failures suggest only; a cause's failures in one
slot count as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.functions import epoch_seconds
from jobwatch.functions.sqltext import duration_sql, run_start_sql
from jobwatch.operators.joins import KEY, keyed
from jobwatch.operators.latest import latest_row
from jobwatch.operators.sequence import spread_join
from jobwatch.plans.runs import run_durations
from jobwatch.session import cut_lineage


#: Stands for the day of runs without a known end; no date is as early.
BEFORE_ALL_DAYS = -1_000_000


def runs_in_progress(runs: DataFrame) -> DataFrame:
    """For each second ``at`` in which a run started or ended, how many were in progress (``load``).

    ``runs`` has the seconds ``started`` and ``ended``; a run is in progress
    from its start until before its end.
    """
    steps = runs.select(F.inline(F.array(F.struct(F.col("started").alias("at"), F.lit(1).alias("step")), F.struct(F.col("ended").alias("at"), F.lit(-1).alias("step")))))
    # A day is never NULL, so the join by day needs no search for NULLs and both its sides share one sum by second.
    day = F.coalesce(F.floor(F.col("at") / 86400), F.lit(BEFORE_ALL_DAYS))
    steps = steps.groupBy("at").agg(F.sum("step").alias("step")).withColumn("_day", day)
    before = F.sum("_total").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))  # one row a day
    days = steps.groupBy("_day").agg(F.sum("step").alias("_total")).select("_day", F.coalesce(before, F.lit(0)).alias("_carried"))
    today = F.sum("step").over(Window.partitionBy("_day").orderBy("at"))
    return steps.select("at", "_day", today.alias("_here")).join(days, "_day").select("at", (F.col("_here") + F.col("_carried")).alias("load"))


def jobs_slowed_by_overlap(history: DataFrame, jobs: DataFrame) -> DataFrame:
    """Jobs whose successful runs take longer when more other runs are in progress at their start.

    A run is busy if more others are in progress than for the job's median
    run, otherwise quiet. Runs are counted per job and load before they are
    compared, so a job with a third of the log is no heavier than others.
    """
    runs = keyed(run_durations(history)).where("run_start IS NOT NULL")
    # Known starts and runs of any status in both places below let Spark read the log and drop its copies only once.
    started = F.coalesce(epoch_seconds("run_start"), F.lit(0))
    runs = runs.select(KEY, "run_status", started.alias("started"), epoch_seconds("run_end").alias("ended"), "duration_seconds")
    good = F.col("run_status") == 1
    starts = runs.groupBy(KEY, F.col("started").alias("at"), (F.col("ended") > F.col("started")).cast("int").alias("_itself"))
    starts = starts.agg(F.count_if(good).alias("n"), F.sum(F.when(good, F.col("duration_seconds"))).alias("seconds")).where("n > 0")
    loads = starts.join(runs_in_progress(runs), "at").groupBy(KEY, (F.col("load") - F.col("_itself")).alias("load")).agg(F.sum("n").alias("n"), F.sum("seconds").alias("seconds"))
    job = Window.partitionBy(KEY)
    ranked = loads.withColumn("_upto", F.sum("n").over(job.orderBy("load"))).withColumn("_all", F.sum("n").over(job))
    ranked = ranked.withColumn("typical_load", F.min(F.when(2 * F.col("_upto") >= F.col("_all"), F.col("load"))).over(job))
    busy = F.col("load") > F.col("typical_load")
    sums = {f"{name}_{what}": F.sum(F.when(kind, F.col(column))) for name, kind in (("quiet", ~busy), ("busy", busy)) for what, column in (("runs", "n"), ("seconds", "seconds"))}
    found = ranked.groupBy(KEY, "typical_load").agg(*(c.alias(n) for n, c in sums.items())).where("busy_runs > 0")
    means = found.withColumns({f"{n}_mean_seconds": F.col(f"{n}_seconds") / F.col(f"{n}_runs") for n in ("quiet", "busy")}).where("busy_mean_seconds > quiet_mean_seconds")
    named = means.join(keyed(jobs).select(KEY, F.col("name").alias("job_name")), KEY, "left")
    slower = F.when(F.col("quiet_mean_seconds") > 0, F.try_divide("busy_mean_seconds", "quiet_mean_seconds"))
    return named.select(F.col(KEY).alias("job_id"), "job_name", "typical_load", "quiet_runs", "busy_runs", "quiet_mean_seconds", "busy_mean_seconds", slower.alias("slowdown"))


def after_failures(failures: DataFrame, width: int) -> DataFrame:
    """When a run follows a failure, as one row per job and slot of ``width`` + 1 seconds, however many runs failed.

    ``failures`` has the job key and the second ``ended``. A run that starts
    in the slot follows one if it starts at ``since`` or later, or at
    ``until`` or earlier: failures of the same slot are never too old for it,
    and those of the slot before never too new.
    """
    slot = F.floor(F.col("ended") / F.lit(width + 1))
    here = F.struct(slot.alias("slot"), F.col("ended").alias("since"), F.lit(None).cast("long").alias("until"))
    later = F.struct((slot + 1).alias("slot"), F.lit(None).cast("long").alias("since"), (F.col("ended") + width).alias("until"))
    return failures.select(KEY, F.inline(F.array(here, later))).groupBy(KEY, "slot").agg(F.min("since").alias("since"), F.max("until").alias("until"))


def failure_cascades(history: DataFrame, jobs: DataFrame, window_minutes: int = 60, min_failures: int = 3) -> DataFrame:
    """For jobs whose latest run failed, the other jobs after whose failures they fail more often than usual.

    A run follows a failure if it starts when the failed run ends or up to
    ``window_minutes`` later. Only causes that the latest run follows count,
    with ``min_failures`` failures after them at least. Pairs of jobs are far
    more than jobs, so they hold short numbers in place of ids.
    """
    width = window_minutes * 60
    runs = keyed(run_durations(history)).select(KEY, "instance_id", "run_status", epoch_seconds("run_start").alias("started"), epoch_seconds("run_end").alias("ended"))
    latest = cut_lineage(latest_row(runs, [KEY]).select(KEY, "run_status", "started", F.monotonically_increasing_id().alias("job")))
    runs = runs.where("started IS NOT NULL").withColumn("slot", F.floor(F.col("started") / F.lit(width + 1)))
    windows = after_failures(runs.where("run_status = 0"), width).join(latest.select(KEY, F.col("job").alias("cause")), KEY).drop(KEY)
    follows = (F.col("started") >= F.col("since")) | (F.col("started") <= F.col("until"))

    failing = latest.where("run_status = 0 AND started IS NOT NULL").select(KEY, "job", F.col("started").alias("last_started"))
    failed = F.count_if(F.col("run_status") == 0)
    candidates = spread_join(runs, failing, KEY, "instance_id").select("job", "slot", "started", "last_started", "run_status")
    usual = candidates.groupBy("job", "last_started").agg(F.avg((F.col("run_status") == 0).cast("int")).alias("usual_rate"), failed.alias("failures"))
    usual = cut_lineage(usual.where(F.col("failures") >= min_failures))

    last = usual.select("job", F.col("last_started").alias("started"), F.floor(F.col("last_started") / F.lit(width + 1)).alias("slot"))
    suspects = last.join(windows, "slot").where(follows & (F.col("job") != F.col("cause"))).select("job", "cause")
    after = suspects.join(windows, "cause").join(candidates.drop("last_started"), ["job", "slot"]).where(follows)
    counts = after.groupBy("job", "cause").agg(F.count("*").alias("runs_after"), failed.alias("failed_after")).where(F.col("failed_after") >= min_failures)
    rated = counts.withColumn("rate_after", F.col("failed_after") / F.col("runs_after")).join(usual, "job").where("rate_after > usual_rate")
    rated = rated.join(latest.select("job", KEY), "job").join(latest.select(F.col("job").alias("cause"), F.col(KEY).alias("cause_job_id")), "cause")
    names = keyed(jobs).select(KEY, F.col("name").alias("job_name"))
    named = rated.join(names, KEY, "left").join(names.select(F.col(KEY).alias("cause_job_id"), F.col("job_name").alias("cause_job_name")), "cause_job_id", "left")
    return named.select(F.col(KEY).alias("job_id"), "cause_job_id", "job_name", "cause_job_name", "runs_after", "failed_after", "rate_after", "usual_rate")


_RUNS_SQL = f"""
SELECT instance_id, lower(job_id) AS k, run_status, {run_start_sql('run_date', 'run_time')} AS s, {duration_sql('run_duration')} AS d,
       {run_start_sql('run_date', 'run_time')} + to_seconds({duration_sql('run_duration')}) AS e
FROM (SELECT DISTINCT instance_id, job_id, run_status, run_date, run_time, run_duration FROM job_history WHERE step_id = 0)
"""

# Slower jobs, by counting the other runs in progress at each successful run's start.
JOBS_SLOWED_BY_OVERLAP_SQL = f"""
WITH r AS (SELECT * FROM ({_RUNS_SQL}) WHERE s IS NOT NULL),
l AS (SELECT a.k, a.d, (SELECT count(*) FROM r b WHERE b.s <= a.s AND b.e > a.s AND b.instance_id <> a.instance_id) AS load
      FROM r a WHERE a.run_status = 1),
t AS (SELECT k, quantile_disc(load, 0.5) AS typical FROM l GROUP BY k),
g AS (SELECT l.k, t.typical, count(*) FILTER (WHERE load <= typical) AS q, count(*) FILTER (WHERE load > typical) AS b,
             avg(d) FILTER (WHERE load <= typical) AS qm, avg(d) FILTER (WHERE load > typical) AS bm
      FROM l JOIN t USING (k) GROUP BY l.k, t.typical)
SELECT g.k AS job_id, j.name AS job_name, typical AS typical_load, q AS quiet_runs, b AS busy_runs, qm AS quiet_mean_seconds,
       bm AS busy_mean_seconds, CASE WHEN qm > 0 THEN bm / qm END AS slowdown
FROM g LEFT JOIN jobs j ON lower(j.job_id) = g.k WHERE b > 0 AND bm > qm
"""

# Jobs failing after others, by comparing runs with all failures of other jobs.
FAILURE_CASCADES_SQL = f"""
WITH o AS ({_RUNS_SQL}), r AS (SELECT * FROM o WHERE s IS NOT NULL),
p AS (SELECT DISTINCT a.k, f.k AS c, a.instance_id, a.run_status FROM r a JOIN r f
      ON f.run_status = 0 AND f.k <> a.k AND a.s >= f.e AND a.s <= f.e + INTERVAL 60 MINUTE),
l AS (SELECT k, max(instance_id) AS i FROM o GROUP BY k),
g AS (SELECT k, c, count(*) AS n, count(*) FILTER (WHERE run_status = 0) AS f FROM p GROUP BY k, c),
u AS (SELECT k, count(*) FILTER (WHERE run_status = 0) / count(*) AS rate FROM r GROUP BY k)
SELECT g.k AS job_id, g.c AS cause_job_id, a.name AS job_name, b.name AS cause_job_name, g.n AS runs_after, g.f AS failed_after,
       g.f / g.n AS rate_after, u.rate AS usual_rate
FROM g JOIN u USING (k) JOIN l USING (k) JOIN p ON p.k = g.k AND p.c = g.c AND p.instance_id = l.i AND p.run_status = 0
LEFT JOIN jobs a ON lower(a.job_id) = g.k LEFT JOIN jobs b ON lower(b.job_id) = g.c
WHERE g.f >= 3 AND g.f / g.n > u.rate
"""
