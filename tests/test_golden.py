"""The reports over the hand-worked catalog, in two session time zones."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from jobwatch.operators import latest
from jobwatch.plans import runs
from jobwatch.plans.audit import failed_step_audit
from tests.golden import  EXPECTED_AUDIT, golden_tables


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", old)


def test_step_audit_numbering(spark):
    t = golden_tables(spark)
    rows = failed_step_audit(t, "srv1").orderBy("sequence").collect()
    got = [(r.sequence, r.job_id, r.step_name, r.exec_date, r.instance_id) for r in rows]
    assert got == EXPECTED_AUDIT
    assert {r.monitor_source_server for r in rows} == {"srv1"}
    assert {r.run_status for r in rows} == {"Failed"}


def test_corrected_audit_orders_by_start(spark):
    t = golden_tables(spark)
    rows = failed_step_audit(t, "srv1", corrected=True).orderBy("sequence").collect()
    assert [r.instance_id for r in rows] == [22, 11, 9, 7, 1]


def test_latest_rows_tell_ids_apart_as_stored(spark):
    log = golden_tables(spark).history
    other = log.where("instance_id IN (5, 6)").withColumns({"job_id": F.lit("J05"), "instance_id": F.col("instance_id") + 100})
    both = log.union(other)
    for latest_of in (latest.last_failed_runs, latest.last_failed_steps, latest.still_failing_steps):
        assert sorted(map(str, latest_of(both).collect())) == sorted(map(str, latest_of(log).collect()))
