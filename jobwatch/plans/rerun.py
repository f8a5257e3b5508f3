"""Planning the repair of failed jobs: what a rerun from the failed step goes through.

A job's steps are a small graph, so each job's path is followed inside its
own row, by built-in array functions, and no join is repeated per step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.functions import duration_seconds
from jobwatch.operators.joins import KEY, keyed

#: What a step's success can lead to: the next step by number, or a named one. All else ends the job.
NEXT_STEP, NAMED_STEP = 3, 4


def rerun_plan(failed: DataFrame, steps: DataFrame, history: DataFrame) -> DataFrame:
    """The steps that each job of the failed report would run, if all succeed, with their usual durations.

    A rerun begins at the failed step, or at step 1 if the report names none
    or it is no longer defined, and follows the steps' actions on success
    until one ends the job, leads nowhere or comes round again. The usual
    duration is the median (the lower middle one) of the step's successes.
    """
    action = F.col("on_success_action")
    follows = F.when(action == NEXT_STEP, F.col("step_id") + 1).when(action == NAMED_STEP, F.col("on_success_step_id"))
    defined = keyed(steps).groupBy(KEY, "step_id").agg(F.min(F.struct(F.coalesce(follows, F.lit(-1)).alias("next"), "step_name")).alias("step"))
    flows = defined.groupBy(KEY).agg(F.map_from_entries(F.collect_list(F.struct("step_id", "step.next"))).alias("_flow"))
    has = lambda step: F.coalesce(F.map_contains_key("_flow", step), F.lit(False))
    first = F.when(has(F.coalesce("step_id", F.lit(-1))), F.col("step_id")).when(has(F.lit(1)), F.lit(1))

    def walk(path, _):
        following = F.element_at(F.col("_flow"), F.element_at(path, -1))
        return F.when(has(following) & ~F.array_contains(path, following), F.concat(path, F.array(following))).otherwise(path)

    begun = keyed(failed).select(KEY, "job_id", "job_name", "step_id").join(flows, KEY).withColumn("_first", first).where("_first IS NOT NULL")
    paths = begun.withColumn("_path", F.aggregate(F.sequence(F.lit(1), F.size("_flow")), F.array("_first"), walk))
    planned = paths.select(KEY, "job_id", "job_name", F.posexplode("_path").alias("_place", "step_id"))

    good = keyed(history.where("run_status = 1 AND step_id > 0")).join(paths.select(KEY), KEY, "left_semi")
    good = good.select(KEY, "instance_id", "step_id", duration_seconds("run_duration").alias("seconds")).distinct()
    usual = good.groupBy(KEY, "step_id").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)").cast("long").alias("usual_seconds"))
    found = planned.join(defined, [KEY, "step_id"]).join(usual, [KEY, "step_id"], "left")
    return found.select("job_id", "job_name", (F.col("_place") + 1).alias("run_order"), "step_id", "step.step_name", "usual_seconds")
