"""Maintaining an accumulated copy of the run log, and archiving what reports no longer need.

Schedulers purge their run log; keeping history means merging each new
export into an accumulated table keyed by ``instance_id``. A row whose id is
already present is neither replaced nor added again (copies of a row are
identical), so merging the same export twice changes nothing.

A merge appends the export's new rows and leaves the table's files as they
are. It compares ids within the export's range only, so its cost follows the
export. Both steps are keyed on ``instance_id``, which spreads evenly however
skewed the jobs are.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobwatch.functions import as_timestamp, run_start
from jobwatch.operators.filters import job_outcomes, step_failures
from jobwatch.operators.ids import one_per_id, repeated_ids, split_by_ids
from jobwatch.operators.joins import KEY, keyed, running_jobs_keyed, with_previous_step
from jobwatch.operators.sequence import spread_join
from jobwatch.schemas import HISTORY_COLUMNS, JOB_HISTORY
from jobwatch.session import cut_lineage
from jobwatch.sources.publish import replace_table
from jobwatch.sources.tables import JobTables

#: Ids of the whole log that one task should hold on average while it looks for repeated ones.
IDS_PER_TASK = 1 << 17


def accumulated_log(spark: SparkSession, target: str) -> DataFrame:
    """The accumulated log in the folder ``target``; no rows if it is new."""
    try:
        return spark.read.schema(JOB_HISTORY).parquet(target)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], JOB_HISTORY)
        raise


def merge_history_export(export: DataFrame, target: str, unique: bool = False) -> DataFrame:
    """Append the rows of ``export`` that the log in ``target`` lacks, once each; returns the log.

    ``unique`` tells that no two rows of the export share an id.
    """
    spark = export.sparkSession
    ids, known = export.where("instance_id IS NOT NULL").select("instance_id"), accumulated_log(spark, target).select("instance_id")
    if known.isEmpty():  # there is nothing to compare ids with, so their range isn't looked up
        known, any_id = None, not ids.isEmpty()
    else:
        first, last = ids.agg(F.min("instance_id"), F.max("instance_id")).first()
        known, any_id = known.where(F.col("instance_id").between(first, last)), first is not None
    if any_id:
        one_per_id(export.select(*HISTORY_COLUMNS), known, unique=unique).write.mode("append").parquet(target)
    return accumulated_log(spark, target)


def _outcomes_but_last(history: DataFrame) -> DataFrame:
    """Each job's latest outcome row but one (``_since``); no row for jobs with fewer than two."""
    outcomes = keyed(job_outcomes(history)).select(KEY, "instance_id")
    place = F.dense_rank().over(Window.partitionBy(KEY).orderBy(F.desc("instance_id")))
    return outcomes.withColumn("_place", place).where("_place = 2").groupBy(KEY).agg(F.max("instance_id").alias("_since"))


def _still_needed(t: JobTables) -> DataFrame:
    """Ids of single log rows that the reports read, however old they are."""
    newest = F.max("instance_id").alias("instance_id")
    log = cut_lineage(t.history.groupBy("job_id", "step_id", "run_status").agg(newest))
    failed = keyed(step_failures(log)).groupBy(KEY).agg(newest).select("instance_id")
    latest = log.groupBy("job_id", "step_id").agg(newest).select("instance_id")
    running = with_previous_step(running_jobs_keyed(t.jobs, t.activity, t.sessions, t.live_state), t.history)
    return failed.union(latest).union(running.select("previous_instance_id").where("previous_instance_id IS NOT NULL"))


def needed_log(t: JobTables, as_of: str | Column | None = None, keep_days: int = 14) -> DataFrame:
    """The run log, one row per id, with ``needed``: whether a row is recent or the reports still read it.

    Recent rows start in the last ``keep_days`` days or have no valid start.
    The reports need every job's rows since its last outcome but one, and the
    single rows that :func:`_still_needed` lists. Few old rows are needed and
    few ids repeat, so these ids are found first; no other row is shuffled.
    """
    # The moment is fixed here, as the rows are read several times.
    first = F.timestamp_add("DAY", F.lit(-keep_days), as_timestamp(as_of))
    first, day = t.history.sparkSession.range(1).select(first.cast("string"), F.date_format(first, "yyyyMMdd").cast("int")).first()
    # No row of a later day is old, which lets scans for old rows skip the newer log.
    recent = (F.col("run_date") > day) | F.coalesce(run_start("run_date", "run_time") >= F.lit(first).cast("timestamp_ntz"), F.lit(True))
    old = keyed(t.history.where(~recent)).select(KEY, "instance_id")
    runs = spread_join(old, cut_lineage(_outcomes_but_last(t.history)), KEY, "instance_id", "left").where("_since IS NULL OR instance_id >= _since")
    ids = cut_lineage(runs.select("instance_id").union(_still_needed(t)).distinct())
    # Each task holds the ids it compares, so the number of tasks follows the log.
    parts = max(int(t.history.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-t.history.count() // IDS_PER_TASK))
    repeated = repeated_ids(t.history.select("instance_id").repartition(parts, "instance_id")).select("instance_id")
    others, compared = split_by_ids(t.history.select(*HISTORY_COLUMNS, recent.alias("needed")), ids.union(repeated))
    compared = compared.join(ids.withColumn("_found", F.lit(True)), "instance_id", "left")
    compared = compared.select(*HISTORY_COLUMNS, (F.col("needed") | F.col("_found").isNotNull()).alias("needed"))
    return others.union(cut_lineage(compared.dropDuplicates(["instance_id", "needed"])))


def archive_run_log(t: JobTables, archive: str, log: str, as_of: str | Column | None = None, keep_days: int = 14) -> DataFrame:
    """Move old log rows to the folder ``archive``; the table named ``log`` then holds the rest, which is returned.

    Rows are archived before the table is replaced, and a row already in the
    archive isn't added again, so an interrupted or repeated run loses and
    repeats none. The reports give the same from the remaining log.
    """
    rows = needed_log(t, as_of, keep_days)
    merge_history_export(rows.where("NOT needed"), archive, unique=True)
    replace_table(rows.where("needed").select(*HISTORY_COLUMNS), log)
    return t.history.sparkSession.table(log)
