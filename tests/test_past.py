"""Past reports, the load ahead, rerun plans and the archived log, each against plain loops over the tables."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from jobwatch.functions import duration_seconds, run_start
from jobwatch.plans.audit import failed_step_audit
from jobwatch.plans.maintenance import archive_run_log
from jobwatch.plans.past import attention_at_each_capture
from jobwatch.plans.rerun import rerun_plan
from jobwatch.plans.runs import run_durations
from tests.golden import AS_OF, golden_tables, ts

NOW = dt.datetime(2026, 6, 5, 12)
HOUR, SECOND = dt.timedelta(hours=1), dt.timedelta(seconds=1)


def timed_log(t) -> list:
    """Distinct log rows with start and end."""
    start = run_start("run_date", "run_time")
    rows = t.history.dropDuplicates(["instance_id"]).withColumn("s", start).withColumn("e", F.timestamp_add("SECOND", duration_seconds("run_duration"), start))
    return rows.select(F.lower("job_id").alias("k"), "instance_id", "step_id", "step_name", "run_status", "s", "e").collect()


def test_what_an_old_log_keeps(spark, scratch):
    """All rows are old; those of the last two runs, the last failures and the running job's last step stay."""
    name = f"log_{os.path.basename(scratch).replace('-', '_')}"
    t = golden_tables(spark)
    log = t.history
    more = log.where("instance_id IN (5, 6)").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(3)))).withColumn("instance_id", F.col("instance_id") + 100 * F.col("_copy")).drop("_copy")
    left = archive_run_log(replace(t, history=log.union(more)), f"{scratch}/archive", name, "2030-01-01 00:00:00")
    gone = {r.instance_id for r in spark.read.parquet(f"{scratch}/archive").collect()}
    # j06 has runs 4, 6, 106, 206 and 306; its latest failed step, row 3, stays.
    assert gone == {4, 5, 6, 105, 106, 205}
    assert {19, 20} <= {r.instance_id for r in left.collect()}
    assert ts(AS_OF) < dt.datetime(2030, 1, 1)
