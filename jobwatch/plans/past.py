"""The attention report as it was at every capture of the live state.

A capture says which jobs were busy and in which step; what had failed by
then, and when the busy ones began, follows from the run log. A log row counts
for a capture if it had ended by then. Runs and captures of a job meet by
clock hour, so finding the run that was open at each of many moments is one
equi-join, and a job with a long log spreads over its hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.functions import duration_seconds, run_start
from jobwatch.operators.filters import active_jobs, idle_jobs, job_outcomes
from jobwatch.operators.joins import KEY, current_activity, keyed, with_current_step, with_step_definition
from jobwatch.plans.executing import executing_report
from jobwatch.plans.failed import failed_report
from jobwatch.schemas import ATTENTION_COLUMNS
from jobwatch.session import cut_lineage
from jobwatch.sources.tables import JobTables
from jobwatch.streaming.captures import failures_at, normalize_captures


def _hour(moment: Column) -> Column:
    """The clock hour of a moment, as a number that is never NULL.

    Else the join by hours would decode every log row's packed start once more for each use, to look for NULLs.
    """
    return F.coalesce(F.datediff(F.to_date(moment), F.lit("1970-01-01").cast("date")) * 24 + F.hour(moment), F.lit(-(2**31)))


def _hours(first: Column, last: Column, among: Column | None = None) -> Column:
    """One row for every clock hour from ``first`` to ``last``; one with NULL if ``among`` is false."""
    hours = F.sequence(_hour(first), _hour(last))
    return F.explode_outer(hours if among is None else F.when(among, hours))


def _timed(history: DataFrame) -> DataFrame:
    """Log rows with the job key, ``started`` and ``ended``, if they have a valid start."""
    started = run_start("run_date", "run_time")
    rows = keyed(history).withColumn("started", started).withColumn("ended", F.timestamp_add("SECOND", duration_seconds("run_duration"), F.col("started")))
    return rows.where("started IS NOT NULL")


def open_run_starts(moments: DataFrame, runs: DataFrame) -> DataFrame:
    """``moments`` (job key, captured_at) with ``job_start_date``: the latest start of the job's runs open then.

    ``runs`` has the job key, started and ended (NULL if still open). A run
    is open from its start until before its end.
    """
    first, last = moments.agg(F.min("captured_at"), F.max("captured_at")).first()
    if first is None:
        return moments.withColumn("job_start_date", F.lit(None).cast("timestamp_ntz"))
    first, last = F.lit(first), F.lit(last)
    seen = (F.col("started") <= last) & (F.col("ended").isNull() | (F.col("ended") > first))
    seen = runs.withColumn("_hour", _hours(F.greatest("started", first), F.least(F.coalesce("ended", last), last), seen))
    met = moments.withColumn("_hour", _hour(F.col("captured_at"))).join(seen, [KEY, "_hour"])
    met = met.where((F.col("started") <= F.col("captured_at")) & (F.col("ended").isNull() | (F.col("ended") > F.col("captured_at"))))
    return moments.join(met.groupBy(KEY, "captured_at").agg(F.max("started").alias("job_start_date")), [KEY, "captured_at"], "left")


def step_starts(running: DataFrame, history: DataFrame) -> DataFrame:
    """``running`` (job key, captured_at, job_start_date) with ``step_start_date``.

    That is when the last step that had ended by the capture ended, of those
    that started in the run, else the run's start. Only the log's days from
    the first of these runs to the last capture are read.
    """
    running = cut_lineage(running)
    day = lambda moment: F.date_format(moment, "yyyyMMdd").cast("int")
    first, last = running.agg(F.min(day("job_start_date")), F.max(day("captured_at"))).first()
    runs = running.groupBy(KEY, "job_start_date").agg(F.max("captured_at").alias("_last")).where("job_start_date IS NOT NULL")
    spans = runs.withColumn("_hour", _hours(F.col("job_start_date"), F.col("_last")))
    steps = _timed(history.where((F.col("step_id") > 0) & F.col("run_date").between(first, last))).select(KEY, "started", "ended").withColumn("_hour", _hour(F.col("started")))
    ended = spans.join(steps, [KEY, "_hour"]).where("started >= job_start_date AND ended <= _last").select(KEY, "job_start_date", "ended").distinct()
    moments = running.select(KEY, "job_start_date", "captured_at", F.col("captured_at").alias("_at"))
    both = moments.unionByName(ended.withColumn("_at", F.col("ended")), allowMissingColumns=True)
    # The default frame takes in rows of the same moment: a step that ended just then counts.
    latest = F.max("ended").over(Window.partitionBy(KEY, "job_start_date").orderBy("_at"))
    found = both.withColumn("step_start_date", F.coalesce(latest, "job_start_date")).where("captured_at IS NOT NULL")
    return running.join(found.select(KEY, "captured_at", "step_start_date"), [KEY, "captured_at"])


def _executing(captures: DataFrame, t: JobTables) -> DataFrame:
    jobs = keyed(t.jobs).select(KEY, "job_id", "name", "description")
    running = with_current_step(active_jobs(captures).join(jobs, KEY), t.steps)
    runs = _timed(job_outcomes(t.history)).select(KEY, "started", "ended")
    begun = keyed(current_activity(t.activity, t.sessions)).where("start_execution_date IS NOT NULL")
    runs = runs.union(begun.select(KEY, "start_execution_date", "stop_execution_date"))
    started = step_starts(open_run_starts(running.select(KEY, "captured_at"), runs), t.history)
    found = running.join(started.withColumnRenamed("job_start_date", "start_execution_date"), [KEY, "captured_at"])
    return executing_report(found, F.col("captured_at"), more=("captured_at",))


def _failed(captures: DataFrame, t: JobTables) -> DataFrame:
    jobs = keyed(t.jobs).select(KEY, "job_id", F.col("name").alias("job_name"), "description")
    known = failures_at(idle_jobs(captures).select(KEY, "captured_at").join(jobs.select(KEY), KEY, "left_semi"), t.history)
    known = known.where("outcome.run_status = 0 AND failed_step IS NOT NULL")
    known = known.select(KEY, "captured_at", F.col("outcome.instance_id").alias("run_instance_id"), F.col("failed_step.instance_id").alias("step_instance_id"))
    # The same failure shows in many captures; its log rows are fetched once.
    pairs = known.select(KEY, "run_instance_id", "step_instance_id").distinct()
    log = t.history.where("run_status = 0").dropDuplicates(["instance_id"])
    run = log.where("step_id = 0").select(F.col("instance_id").alias("run_instance_id"), "run_date", "run_time", "run_duration")
    step = log.where("step_id > 0").select(
        F.col("instance_id").alias("step_instance_id"), "step_id", "step_name", F.col("message").alias("step_message"),
        *(F.col(c).alias(f"step_{c}") for c in ("run_date", "run_time", "run_duration")),
    )
    failures = with_step_definition(pairs.join(run, "run_instance_id").join(step, "step_instance_id").join(jobs, KEY), t.steps)
    return failed_report(known.join(failures, [KEY, "run_instance_id", "step_instance_id"]), more=("captured_at",))


def attention_at_each_capture(captures: DataFrame, t: JobTables) -> DataFrame:
    """The attention report as of every capture: one row per ``captured_at`` and job that needed attention.

    Jobs and steps are taken as they are today. A busy job's start is the
    latest start of its runs open at the capture, from the log and the newest
    session's activity, and NULL if there is none.
    """
    # Both halves read the captures several times; repeated ones are dropped once.
    rows = cut_lineage(keyed(normalize_captures(captures)).select(KEY, "captured_at", "state", "current_step", "request_source_id"))
    halves = [half(rows, t).withColumn("status", F.lit(status)) for status, half in (("executing", _executing), ("failed", _failed))]
    return halves[0].unionByName(halves[1]).select("captured_at", *ATTENTION_COLUMNS)
