"""Each job's latest outcome and failed step, kept current as log rows arrive.

Every micro-batch is reduced to one row per job and merged with the status
table, which then stands for the merged rows: one per job, whoever reads it.
The highest ``instance_id`` wins, so late rows, repeated rows, replayed
batches and the division into batches change nothing. A batch costs work in
proportion to its rows and the number of jobs, not to the log so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobwatch.functions import job_key, run_start
from jobwatch.schemas import JOB_HISTORY
from jobwatch.sources.publish import replace_table

#: The status table's columns on each job's latest outcome and latest failed step, by what they are in a log row.
OUTCOME = {"outcome_instance_id": "instance_id", "run_status": "run_status", "run_start": "run_start"}
FAILED = {"failed_instance_id": "instance_id", "failed_step_id": "step_id", "failed_step_name": "step_name", "failed_message": "message"}


def latest_rows(history: DataFrame) -> DataFrame:
    """Per job the outcome row and the failed step row with the highest ``instance_id``."""
    rows = history.withColumn("run_start", run_start("run_date", "run_time"))
    of = lambda columns, wanted: [F.when(wanted, F.col(source)).alias(name) for name, source in columns.items()]
    outcome, failed = F.col("step_id") == 0, (F.col("step_id") > 0) & (F.col("run_status") == 0)
    return _reduced(rows.select(job_key("job_id").alias("job_id"), *of(OUTCOME, outcome), *of(FAILED, failed)))


def _reduced(status: DataFrame) -> DataFrame:
    """One status row per job from several."""
    halves = [F.max_by(F.struct(*half), F.col(next(iter(half)))).alias(name) for name, half in (("outcome", OUTCOME), ("failed", FAILED))]
    return status.groupBy("job_id").agg(*halves).select("job_id", "outcome.*", "failed.*")


def merge_status(batch: DataFrame, table: str) -> None:
    """Bring the status table up to date with a batch of log rows."""
    spark, found = batch.sparkSession, latest_rows(batch)
    if spark.catalog.tableExists(table):
        found = _reduced(spark.table(table).unionByName(found))
    replace_table(found, table)


def keep_status(spark: SparkSession, source: str, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping the status table named ``table`` from the run-log files matching ``source``."""
    stream = spark.readStream.schema(JOB_HISTORY).parquet(source).where("job_id IS NOT NULL")
    writer = stream.writeStream.foreachBatch(lambda batch, _: merge_status(batch, table)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
