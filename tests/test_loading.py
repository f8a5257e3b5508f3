"""Loading under declared schemas: errors, quarantine and live-state naming."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from jobwatch import schemas, tasks
from jobwatch.sources.tables import FIELDS, SchemaMismatch, conform, load_job_tables, load_live_state, load_summary
from tests.conftest import data_dir


def test_missing_column_is_an_error(spark):
    df = spark.createDataFrame([(1,)], "session_id int")
    with pytest.raises(SchemaMismatch):
        conform(df, schemas.AGENT_SESSIONS, "agent_sessions")


def test_unreadable_type_is_an_error(spark):
    df = spark.createDataFrame([("x", "2024-01-01")], "session_id string, agent_start_date string")
    with pytest.raises(SchemaMismatch):
        conform(df, schemas.AGENT_SESSIONS, "agent_sessions")


def test_integer_widening_is_accepted(spark):
    df = spark.createDataFrame([(1, 2)], "instance_id int, x int").select(
        "instance_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.JOB_HISTORY.fields[1:]]
    )
    out = conform(df, schemas.JOB_HISTORY, "job_history")
    assert out.schema["instance_id"].dataType.simpleString() == "bigint"


def test_live_state_column_count(spark):
    twelve = spark.createDataFrame([tuple(range(12))], ",".join(f"c{i} int" for i in range(12)))
    with pytest.raises(SchemaMismatch):
        load_live_state(twelve)


def test_live_state_by_position(spark):
    cols = [f"c{i}" for i in range(13)]
    # Made-up live-state row with a mixed-case id, for the test.
    row = ("ABC-Def", 1, 2, 3, 4, 5, 6, 7, "user 1", 0, 1, 0, None)
    df = spark.createDataFrame([row], ", ".join(f"{c} {'string' if i in (0, 8) else 'int'}" for i, c in enumerate(cols)))
    out = load_live_state(df).first()
    assert out.job_id == "abc-def" and out.request_source_id == "user 1" and out.state is None
    assert out.current_step == 1


def test_null_keys_are_quarantined(spark, scratch):
    src = data_dir("sf0.001")
    folder = os.path.join(scratch, "tables")
    for name in schemas.TABLES:
        df = spark.read.parquet(f"{src}/{name}.parquet")
        if name == "job_history":
            # Two made-up rows without a key, for the test.
            bad = df.limit(2).withColumn("job_id", F.lit(None).cast("string"))
            df = df.unionByName(bad)
        df.write.parquet(f"{folder}/{name}.parquet")
    t = load_job_tables(spark, folder)
    summary = {r.table_name: r for r in load_summary(t).collect()}
    distinct = spark.read.parquet(f"{src}/job_history.parquet").select("instance_id").distinct().count()
    assert summary["job_history"].rows_quarantined == 2
    assert summary["job_history"].rows_loaded == distinct
    assert t.quarantined["job_history"].count() == 2
    assert summary["jobs"].rows_quarantined == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loaded_rows_are_those_reported(spark, folder):
    t = load_job_tables(spark, data_dir(folder))
    reported = {r.table_name: r.rows_loaded for r in load_summary(t).collect()}
    assert reported == {name: getattr(t, field).count() for name, field in FIELDS.items()}
    live = t.live_state.select("job_key").join(t.jobs, "job_key", "left_semi")
    assert live.count() > 0


def test_a_query_opens_only_the_tables_it_reads(spark, scratch):
    spark.read.parquet(f"{data_dir('odd')}/live_state.parquet").write.parquet(f"{scratch}/live_state.parquet")
    assert tasks.active_jobs(spark, scratch).count() > 0
