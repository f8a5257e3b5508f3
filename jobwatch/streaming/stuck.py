"""Alerts for jobs that stay in one step for too long, kept current as captures arrive.

Every micro-batch is landed first (without repeated rows; see
:mod:`jobwatch.streaming.landing`), then the alert table is made anew from
what has landed. A late capture can lengthen, join or split earlier stays, so
alerts are never only added to: arrival order, batches, replayed input and
restarts all leave the same table. Only six narrow columns are read for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobwatch.operators.filters import IDLE
from jobwatch.sources.publish import replace_table
from jobwatch.streaming.landing import capture_stream, land_batch, normalize_captures, read_landed


def stuck_steps(captures: DataFrame, stuck_minutes: int = 120) -> DataFrame:
    """Stays of a job in one step of one run that last ``stuck_minutes`` or more.

    A stay is an unbroken series of the job's captures that are busy in the
    same step of the same run; captures without a state are passed over. Every
    job has one row per capture, so no job is heavier than others.
    """
    rows = normalize_captures(captures.select("captured_at", "job_id", "state", "current_step", "last_run_date", "last_run_time"))
    rows = rows.where("state IS NOT NULL").withColumn("_in", F.when((F.col("state") != IDLE) & (F.col("current_step") > 0), F.struct("current_step", "last_run_date", "last_run_time")))
    job = Window.partitionBy("job_id").orderBy("captured_at")
    begins = F.when(~F.col("_in").eqNullSafe(F.lag("_in").over(job)), F.col("captured_at"))
    stays = rows.withColumn("_begins", begins).withColumn("stuck_since", F.max("_begins").over(job)).where("_in IS NOT NULL")
    late = F.timestamp_add("MINUTE", F.lit(stuck_minutes), F.col("stuck_since"))
    found = stays.groupBy("job_id", "stuck_since").agg(
        F.first("current_step").alias("step_id"), F.min(F.when(F.col("captured_at") >= late, F.col("captured_at"))).alias("alerted_at"), F.max("captured_at").alias("last_seen_at")
    )
    return found.where("alerted_at IS NOT NULL")


def watch_stuck_steps(
    spark: SparkSession, source: str, table: str, checkpoint: str, landing: str, stuck_minutes: int = 120, available_now: bool = True
) -> StreamingQuery:
    """Start keeping the alert table named ``table`` from the capture files matching ``source``."""

    def update(batch: DataFrame, _batch_id: int) -> None:
        land_batch(batch, landing)
        replace_table(stuck_steps(read_landed(batch.sparkSession, landing), stuck_minutes), table)

    writer = capture_stream(spark, source).writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


# Long stays, numbered by the difference between two row numbers.
STUCK_STEPS_SQL = """
WITH c AS (SELECT DISTINCT captured_at, lower(job_id) AS j, state, current_step AS s, last_run_date AS d, last_run_time AS t
           FROM state_snapshots WHERE state IS NOT NULL),
n AS (SELECT *, state <> 4 AND s > 0 AS busy, row_number() OVER (PARTITION BY j ORDER BY captured_at)
             - row_number() OVER (PARTITION BY j, state <> 4 AND s > 0, s, d, t ORDER BY captured_at) AS stay FROM c),
g AS (SELECT j, s, min(captured_at) AS since, max(captured_at) AS last, list(captured_at) AS moments
      FROM n WHERE busy GROUP BY j, s, d, t, stay)
SELECT j AS job_id, since AS stuck_since, s AS step_id,
       list_min(list_filter(moments, lambda m: m >= since + INTERVAL 120 MINUTE)) AS alerted_at, last AS last_seen_at
FROM g WHERE last >= since + INTERVAL 120 MINUTE
"""
