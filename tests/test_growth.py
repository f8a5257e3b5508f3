"""Steps whose cost must not outgrow the log."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from jobwatch.operators import ids
from jobwatch.operators.latest import last_failed_runs, still_failing_steps
from jobwatch.plans import maintenance, overlap, runs
from jobwatch.schemas import JOB_HISTORY
from tests.golden import golden_tables


def _log(spark, rows):
    """Log rows of (instance_id, job_id, step_id, run_status), all else alike."""
    fixed = {"step_name": "s", "sql_message_id": 0, "sql_severity": 0, "message": "m", "run_date": 20260601, "run_time": 0, "run_duration": 1, "retries_attempted": 0, "server": "x"}
    names = ("instance_id", "job_id", "step_id", "run_status")
    return spark.createDataFrame([tuple((fixed | dict(zip(names, r)))[f.name] for f in JOB_HISTORY.fields) for r in rows], JOB_HISTORY)


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _overlapping(spark):
    """Runs of job a that last longer when job b runs too; some lack a duration, start or status, and all rows come twice."""
    rows = [(2 * i + 1, "A", 10000 * i, 5 + i % 3 * 20) for i in range(12)] + [(2 * i + 2, "b", 10000 * i, 30) for i in range(12) if i % 3 == 2]
    rows += [(50, "b", 30000, None), (51, "a", 40000, None), (52, "a", None, 10), (53, "c", 50000, 20)]
    log = _log(spark, [(i, job, 0, None if job == "c" else 1) for i, job, *_ in rows])
    times = spark.createDataFrame([(i, at, lasts) for i, _, at, lasts in rows], "instance_id long, run_time int, run_duration int")
    log = log.drop("run_time", "run_duration").join(times, "instance_id").select(*log.columns)
    return log.union(log)


def test_slowed_jobs_read_the_log_once(spark, scratch):
    _overlapping(spark).write.parquet(f"{scratch}/log")
    jobs = spark.createDataFrame([("a", "first")], "job_id string, name string")
    found = overlap.jobs_slowed_by_overlap(spark.read.parquet(f"{scratch}/log"), jobs)
    assert [tuple(r) for r in found.collect()] == [("a", "first", 0, 9, 3, 55 / 3, 45.0, 45 / (55 / 3))]
    assert _plan(found).partition("== Initial Plan ==")[0].count("Scan parquet") == 1


def test_failing_steps_are_found_without_sorting_whole_rows(spark):
    log = _log(spark, [(1, "a", 1, 0), (2, "a", 1, 1), (3, "a", 2, 1), (4, "a", 2, 0), (4, "a", 2, 0), (5, "b", 1, 0)])
    found = still_failing_steps(log)
    assert sorted(r.instance_id for r in found.collect()) == [4, 5]
    narrow = _plan(found.select("instance_id", "message"))
    assert "max_by(struct" not in narrow and "max_by(named_struct" not in narrow


def test_failed_runs_are_found_without_sorting_outcomes(spark):
    log = _log(spark, [(1, "a", 0, 0), (2, "a", 0, 1), (3, "b", 0, 1), (4, "b", 0, 0), (4, "b", 0, 0), (5, "b", 1, 1)])
    found = last_failed_runs(log)
    assert [(r.instance_id, r.job_id, r.message) for r in found.collect()] == [(4, "b", "m")]
    assert "struct(" not in _plan(found)


def test_tasks_that_rebuild_runs_follow_the_rows(spark, monkeypatch):
    monkeypatch.setattr(runs, "ROWS_PER_TASK", 2)
    log = _log(spark, [(i, "a", i % 2, 1) for i in range(1, 41)])
    found = runs.history_runs(log)
    assert "REPARTITION_BY_NUM" in _plan(found) and ", 20), REPARTITION" in _plan(found)
    assert found.count() == 20


@pytest.mark.parametrize("slots", [64, ids.SLOTS])
def test_ids_are_told_apart_exactly(spark, monkeypatch, slots):
    """With few slots nearly every row is marked in vain, which changes no result."""
    monkeypatch.setattr(ids, "SLOTS", slots)
    log = _log(spark, [(i, "a", 1, 1) for i in [*range(1000), 7, 7, 8]])
    known = spark.createDataFrame([(8,), (9,), (5000,), (5000,)], "instance_id long")
    assert sorted(r.instance_id for r in ids.one_per_id(log).collect()) == list(range(1000))
    assert sorted(r.instance_id for r in ids.one_per_id(log, known).collect()) == [i for i in range(1000) if i not in (8, 9)]
    others, maybe = (df.count() for df in ids.split_by_ids(log, known))
    assert others + maybe == 1003 and (maybe < 10) == (slots > 64)


def test_known_ids_are_read_once(spark, scratch):
    """They are compared when repeated ids are looked for; fetching the new rows needs no second look."""
    log = _log(spark, [(i, "a", 1, 1) for i in [*range(10), 3, 4, 4, None]])
    log.where("instance_id IN (4, 5)").select("instance_id").write.parquet(f"{scratch}/known")
    found = ids.one_per_id(log, spark.read.parquet(f"{scratch}/known"))
    assert {r.instance_id for r in found.collect()} == {0, 1, 2, 3, 6, 7, 8, 9, None} and found.count() == 9
    assert "parquet" not in _plan(found)


def test_an_export_without_ids_starts_no_log(spark, scratch):
    target = f"{scratch}/log"
    for export in (_log(spark, []), _log(spark, [(None, "a", 1, 1)])):
        assert maintenance.merge_history_export(export, target).count() == 0
    assert not os.path.exists(target)
    for _ in range(2):
        merged = maintenance.merge_history_export(_log(spark, [(1, "a", 1, 1), (2, "a", 1, 1), (2, "a", 1, 1)]), target)
        assert sorted(r.instance_id for r in merged.collect()) == [1, 2]


def test_archiving_scans_the_log_once_for_each_place_it_writes_to(spark, scratch):
    """Rows that need comparing are kept, so that neither the archive nor the remaining log fetches them again."""
    t = golden_tables(spark)
    t.history.union(t.history.where("instance_id < 9")).write.parquet(f"{scratch}/log")
    found = maintenance.needed_log(replace(t, history=spark.read.parquet(f"{scratch}/log")), "2030-01-01 00:00:00")
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    assert sorted(r.instance_id for r in found.collect()) == sorted(r.instance_id for r in t.history.collect())


def test_tasks_that_compare_log_ids_follow_the_rows(spark, monkeypatch):
    compared = []
    monkeypatch.setattr(maintenance, "IDS_PER_TASK", 1)
    monkeypatch.setattr(maintenance, "repeated_ids", lambda rows: compared.append(rows) or ids.repeated_ids(rows))
    maintenance.needed_log(golden_tables(spark), "2030-01-01 00:00:00")
    assert ", 23), REPARTITION_BY_NUM" in _plan(compared[0])


def test_odd_log_rows_are_archived_or_kept_once(spark, scratch):
    """Rows without a valid start stay; of rows that share an id but not a start, the old one goes."""
    old, new = F.lit(20200101), F.lit(20291231)
    rows = _log(spark, [(i, "a", i % 2, 1) for i in range(1, 9)]).withColumn("run_date", old)
    odd = rows.where("instance_id = 1").withColumn("run_date", F.lit(None).cast("int")).withColumn("instance_id", F.lit(0).cast("long"))
    twice = rows.where("instance_id IN (2, 3)").union(rows.where("instance_id = 3").withColumn("run_date", new))
    t = replace(golden_tables(spark), history=rows.union(odd).union(twice))
    left = maintenance.archive_run_log(t, f"{scratch}/archive", f"log_{os.path.basename(scratch).replace('-', '_')}", "2030-01-01 00:00:00")
    assert sorted((r.instance_id, r.run_date) for r in left.collect()) == [(0, None), (3, 20291231), (6, 20200101), (7, 20200101), (8, 20200101)]
    assert sorted(r.instance_id for r in spark.read.parquet(f"{scratch}/archive").collect()) == [1, 2, 3, 4, 5]
