"""Loading the scheduler tables under their declared schemas.

``load_job_tables`` reads the six tables a report needs and returns them as
one :class:`JobTables` value. Every declared column must be present with a
type that reads as declared; anything else is an error, never a silent
NULL. Rows whose key columns are NULL cannot be attached to a job, step or
session, so they are set aside in a quarantine instead of being loaded.

Job ids are GUID text whose case differs between tables (upper case in the
catalog and run log, lower case in the live state). The live state is
lower-cased on load, and every join between tables compares ids through
:func:`jobwatch.functions.job_key`, so ids match ignoring case while each
table keeps its own values for display.

The run log may hold identical copies of a row (same ``instance_id``).
Loading keeps one of them and adds a normalized job key to every table with
job ids. The reports are built so that copies never change an answer:
per-job reductions pick the latest row, and where rows are counted the log
is first reduced, then de-duplicated. They read the rows as stored
(``stored=True``), so the full log isn't shuffled only to drop copies.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

from jobwatch import schemas
from jobwatch.functions import job_key

_WIDENS_TO = {
    IntegerType(): {ByteType(), ShortType(), IntegerType()},
    LongType(): {ByteType(), ShortType(), IntegerType(), LongType()},
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column, or holds it under another type."""


def _readable_as(actual: DataType, declared: DataType) -> bool:
    if actual == declared:
        return True
    return actual in _WIDENS_TO.get(declared, set())


def conform(df: DataFrame, declared: StructType, table: str) -> DataFrame:
    """Select the declared columns in order, checking names and types.

    Only lossless integer widening is accepted; a missing column or any
    other type raises :class:`SchemaMismatch`. The check reads the schema
    only, never the data.
    """
    actual = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for want in declared.fields:
        have = actual.get(want.name.lower())
        if have is None:
            raise SchemaMismatch(f"{table}: missing column {want.name}")
        if not _readable_as(have.dataType, want.dataType):
            raise SchemaMismatch(
                f"{table}: column {want.name} is {have.dataType.simpleString()}, "
                f"declared {want.dataType.simpleString()}"
            )
        cols.append(F.col(have.name).cast(want.dataType).alias(want.name))
    return df.select(*cols)


def table_path(path: str, name: str, suffix: str = ".parquet") -> str:
    """Location of a table under a folder of tables."""
    return f"{path.rstrip('/')}/{name}{suffix}"


def read_table(
    spark: SparkSession, path: str, name: str, fmt: str = "parquet", suffix: str = ".parquet"
) -> DataFrame:
    """Read one scheduler table and conform it to its declared schema."""
    raw = spark.read.format(fmt).load(table_path(path, name, suffix))
    return conform(raw, schemas.TABLES[name], name)


def load_live_state(source: DataFrame) -> DataFrame:
    """Name and type a landed live-state result by column position.

    The scheduler reports its live state as 13 unnamed columns; they are
    named in order, ``job_id`` and ``request_source_id`` read as text and the
    others as integers. Job ids are lower-cased so they match the other
    tables ignoring case. Any other column count is an error.
    """
    fields = schemas.LIVE_STATE.fields
    if len(source.columns) != len(fields):
        raise SchemaMismatch(
            f"live state has {len(source.columns)} columns, expected {len(fields)}"
        )
    cols = []
    for src, want in zip(source.columns, fields):
        c = F.col(f"`{src}`").cast(want.dataType)
        if want.name == "job_id":
            c = F.lower(c)
        cols.append(c.alias(want.name))
    return source.select(*cols)


def _split_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    complete = None
    for k in keys:
        cond = F.col(k).isNotNull()
        complete = cond if complete is None else complete & cond
    return df.where(complete), df.where(~complete)


@dataclass(frozen=True)
class JobTables:
    """The tables one scheduler exposes, ready for the reports; those not loaded are None.

    All belong to one scheduler: sessions and ``instance_id`` are only
    meaningful within it, so tables of several schedulers must never be
    concatenated (see :func:`jobwatch.plans.attention.attention_across_schedulers`).
    """

    jobs: DataFrame | None = None
    steps: DataFrame | None = None
    history: DataFrame | None = None
    activity: DataFrame | None = None
    sessions: DataFrame | None = None
    live_state: DataFrame | None = None
    quarantined: dict[str, DataFrame] = field(default_factory=dict)

    def with_live_state(self, live_state: DataFrame) -> "JobTables":
        """The same tables with another reading of the live state."""
        return replace(self, live_state=live_state)


#: The name of each table in :class:`JobTables`.
FIELDS = {
    "jobs": "jobs",
    "job_steps": "steps",
    "job_history": "history",
    "job_activity": "activity",
    "agent_sessions": "sessions",
    "live_state": "live_state",
}
#: The column that holds a job's id in one case.
JOB_KEY = "job_key"


def load_job_tables(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    suffix: str = ".parquet",
    names: Iterable[str] = tuple(FIELDS),
    stored: bool = False,
) -> JobTables:
    """Read a scheduler's tables ``names`` from a folder under fixed schemas.

    Rows with a NULL key are quarantined and available in
    ``JobTables.quarantined`` by table name. Identical copies of a run-log
    row are kept once, and tables with job ids get the column ``job_key``;
    ``stored=True`` gives the rows and columns as they are stored.
    """
    loaded: dict[str, DataFrame] = {}
    quarantined: dict[str, DataFrame] = {}
    for name in names:
        if name == "live_state":
            df = load_live_state(spark.read.format(fmt).load(table_path(path, name, suffix)))
        else:
            df = read_table(spark, path, name, fmt, suffix)
        df, quarantined[name] = _split_keys(df, schemas.KEY_COLUMNS[name])
        if not stored:
            # The shuffle is keyed on instance_id, which spreads evenly however skewed the jobs are.
            df = df.dropDuplicates(["instance_id"]) if name == "job_history" else df
            df = df.withColumn(JOB_KEY, job_key("job_id")) if "job_id" in df.columns else df
        loaded[FIELDS[name]] = df
    return JobTables(**loaded, quarantined=quarantined)


def load_summary(tables: JobTables) -> DataFrame:
    """One row per loaded table: rows available to reports and rows quarantined."""
    parts = []
    for name, bad in tables.quarantined.items():
        rows = getattr(tables, FIELDS[name]).select(F.lit(False).alias("bad")).unionByName(bad.select(F.lit(True).alias("bad")))
        counts = (F.count_if(~F.col("bad")).alias("rows_loaded"), F.count_if("bad").alias("rows_quarantined"))
        parts.append(rows.agg(*counts).select(F.lit(name).alias("table_name"), "rows_loaded", "rows_quarantined"))
    return reduce(DataFrame.unionByName, parts)


# The landed live state named and typed, job ids lower-cased, in plain SQL.
LOAD_LIVE_STATE_SQL = """
SELECT lower(job_id) AS job_id, last_run_date, last_run_time, next_run_date, next_run_time,
       next_run_schedule_id, requested_to_run, request_source, request_source_id, running,
       current_step, current_retry_attempt, state
FROM live_state
"""

# Rows loaded and quarantined per table, in plain SQL.
LOAD_JOB_TABLES_SQL = """
SELECT 'jobs' AS table_name, CAST(count(*) FILTER (WHERE job_id IS NOT NULL) AS BIGINT) AS rows_loaded,
       CAST(count(*) FILTER (WHERE job_id IS NULL) AS BIGINT) AS rows_quarantined FROM jobs
UNION ALL
SELECT 'job_steps', CAST(count(*) FILTER (WHERE job_id IS NOT NULL AND step_id IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE job_id IS NULL OR step_id IS NULL) AS BIGINT) FROM job_steps
UNION ALL
SELECT 'job_history',
       CAST(count(DISTINCT instance_id) FILTER (WHERE job_id IS NOT NULL AND step_id IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE instance_id IS NULL OR job_id IS NULL OR step_id IS NULL) AS BIGINT)
FROM job_history
UNION ALL
SELECT 'job_activity', CAST(count(*) FILTER (WHERE session_id IS NOT NULL AND job_id IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE session_id IS NULL OR job_id IS NULL) AS BIGINT) FROM job_activity
UNION ALL
SELECT 'agent_sessions', CAST(count(*) FILTER (WHERE session_id IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE session_id IS NULL) AS BIGINT) FROM agent_sessions
UNION ALL
SELECT 'live_state', CAST(count(*) FILTER (WHERE job_id IS NOT NULL) AS BIGINT),
       CAST(count(*) FILTER (WHERE job_id IS NULL) AS BIGINT) FROM live_state
"""
