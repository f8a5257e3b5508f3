"""A small hand-written scheduler catalog whose reports were worked out by hand.

Fifteen jobs, each exercising one rule of the reports: a running job with no
previous step, a branching job over a day old with a doubled log row, a job
that just started, a run left open by an older session, failures that were
cleared, renamed steps, stale failed steps, retired names, NULL states and
queued runs. All rows are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from jobwatch import schemas
from jobwatch.sources.tables import JobTables

AS_OF = "2024-03-10 12:00:00"

CAT = '/ISSERVER "\\"\\cat\\proj\\Load.dtsx\\"" /SERVER host1'
FILE = '/FILE "\\"D:\\pkgs\\Clean.dtsx\\"" /REPORTING E'

JOB_NAMES = {
    "j01": ("first_step", "No description available."),
    "j02": ("branched", "nightly load"),
    "j03": ("just_started", None),
    "j04": ("old_session", "d"),
    "j05": ("failed_sql", "No description available."),
    "j06": ("recovered", "d"),
    "j07": ("rerunning", "d"),
    "j08": ("renamed", "d"),
    "j09": ("stale_step", "d"),
    "j10": ("no_failed_step", "d"),
    "j11": ("ZZTop", "d"),
    "j12": ("queued", "d"),
    "j13": ("unknown_state", "d"),
    "j14": ("stopped", "d"),
    "j15": ("unrequested", "d"),
}


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def _steps() -> list[tuple]:
    rows = []
    for j in ["j01", "j02", "j04", "j05", "j06", "j07", "j10", "j12", "j13", "j14", "j15"]:
        rows.append((j, 1, "extract", "TSQL", "Sales", "exec p1"))
    rows += [
        ("j02", 2, "skipped", "TSQL", "Sales", "exec p2"),
        ("j02", 3, "load", "SSIS", None, CAT),
        ("j03", 1, "shell", "CmdExec", None, "run.cmd"),
        ("j05", 2, "Publish", "TSQL", "Sales", "exec p2"),
        ("j08", 1, "extract_v2", "TSQL", "Sales", "exec p1"),
        ("j09", 1, "clean", "SSIS", None, FILE),
        ("j11", 1, "shell", "CmdExec", None, "run.cmd"),
    ]
    return [r + (3, 0, 2, 0, 0, 0, None) for r in rows]


ACTIVITY = [
    (1, "j01", "2024-03-10 11:58:30", "2024-03-10 11:58:30", None, None, None),
    (1, "j02", "2024-03-09 11:00:00", "2024-03-09 11:00:00", 1, "2024-03-09 11:00:00", None),
    (1, "j03", "2024-03-10 12:00:00", "2024-03-10 12:00:00", None, None, None),
    (2, "j04", "2024-03-02 08:00:00", "2024-03-02 08:00:00", None, None, None),
    (1, "j05", "2024-03-10 02:30:00", "2024-03-10 02:30:00", 2, "2024-03-10 02:31:30", "2024-03-10 02:31:30"),
    (1, "j07", "2024-03-10 02:30:00", "2024-03-10 02:30:00", None, None, None),
    (1, "j12", "2024-03-10 11:59:00", None, None, None, None),
    (1, "j14", "2024-03-10 11:00:00", "2024-03-10 11:00:00", 1, "2024-03-10 11:00:00", "2024-03-10 11:59:59"),
    (1, "j15", None, None, None, None, None),
]

LIVE = (
    [(j, 1, 1, "ops") for j in ["j01", "j04", "j07", "j14", "j15"]]
    + [("j02", 1, 3, "timer"), ("j03", 1, 1, None), ("j12", 2, 1, "ops")]
    + [(j, 4, 0, None) for j in ["j05", "j06", "j08", "j09", "j10", "j11"]]
    + [("j13", None, 0, None)]
)

HISTORY = [
    (1, "j09", 1, "clean", 0, 20240301, 5, 45, "old error"),
    (2, "j09", 0, "outcome", 0, 20240301, 5, 45, "failed"),
    (3, "j06", 1, "extract", 0, 20240302, 10000, 5, "timeout"),
    (4, "j06", 0, "outcome", 0, 20240302, 10000, 5, "failed"),
    (5, "j06", 1, "extract", 1, 20240303, 10000, 5, "ok"),
    (6, "j06", 0, "outcome", 1, 20240303, 10000, 5, "ok"),
    (7, "j07", 1, "extract", 0, 20240304, 10000, 5, "timeout"),
    (8, "j07", 0, "outcome", 0, 20240304, 10000, 5, "failed"),
    (9, "j08", 1, "extract", 0, 20240305, 10000, 5, "timeout"),
    (10, "j08", 0, "outcome", 0, 20240305, 10000, 5, "failed"),
    (11, "j13", 1, "extract", 0, 20240306, 10000, 5, "timeout"),
    (12, "j13", 0, "outcome", 0, 20240306, 10000, 5, "failed"),
    (13, "j10", 0, "outcome", 0, 20240307, 10000, 0, "not started"),
    (14, "j11", 1, "shell", 0, 20240307, 235959, 10000, "exit 1"),
    (15, "j11", 0, "outcome", 0, 20240307, 235959, 10000, "failed"),
    (16, "j09", 0, "outcome", 0, 20240308, 20000, 0, "not started"),
    (17, "j02", 1, "extract", 1, 20240308, 110000, 20, "ok"),
    (18, "j02", 0, "outcome", 1, 20240308, 110000, 20, "ok"),
    (19, "j02", 1, "extract", 2, 20240309, 110000, 13005, "retry"),
    (20, "j02", 1, "extract", 1, 20240309, 110000, 13005, "ok"),
    (21, "j05", 1, "extract", 1, 20240310, 23000, 130, "ok"),
    (22, "j05", 2, "publish", 0, 20240310, 23130, 0, "deadlock"),
    (23, "j05", 0, "outcome", 0, 20240310, 23000, 130, "failed"),
]


def golden_tables(spark: SparkSession) -> JobTables:
    d0 = dt.datetime(2024, 1, 1)
    jobs = spark.createDataFrame(
        [(j, n, d, 1, None, None, d0, d0) for j, (n, d) in JOB_NAMES.items()], schemas.JOBS
    )
    steps = spark.createDataFrame(_steps(), schemas.JOB_STEPS)
    history = spark.createDataFrame(
        [
            (i, j, s, n, None, None, m, st, rd, rt, du, 0, "srv")
            for (i, j, s, n, st, rd, rt, du, m) in HISTORY
        ],
        schemas.JOB_HISTORY,
    )
    activity = spark.createDataFrame(
        [
            (sid, j, ts(req), None, None, ts(start), last, ts(last_date), ts(stop), None, None)
            for (sid, j, req, start, last, last_date, stop) in ACTIVITY
        ],
        schemas.JOB_ACTIVITY,
    )
    # The newer session has the lower id on purpose.
    sessions = spark.createDataFrame(
        [(2, ts("2024-03-01 00:00:00")), (1, ts("2024-03-09 00:00:00"))], schemas.AGENT_SESSIONS
    )
    live = spark.createDataFrame(
        [(j, 0, 0, 0, 0, 0, 0, 0, rsid, 0, cur, 0, state) for (j, state, cur, rsid) in LIVE],
        schemas.LIVE_STATE,
    )
    return JobTables(jobs, steps, history, activity, sessions, live)


EXPECTED_ATTENTION = [
    ("executing", "first_step", "", 1, "extract", "tsql", "sales", "exec p1", "[requestSourceID]: ops",
     "2024-03-10 11:58:30", "1:30", 90, "2024-03-10 11:58:30", "1:30", 90, "j01"),
    ("executing", "branched", "nightly load", 3, "load", "ssis", "", "Load.dtsx", "[requestSourceID]: timer",
     "2024-03-09 11:00:00", "1:25:00:00", 90000, "2024-03-09 12:30:05", "23:29:55", 84595, "j02"),
    ("executing", "just_started", None, 1, "shell", "cmdexec", "", "run.cmd", None,
     "2024-03-10 12:00:00", "", 0, "2024-03-10 12:00:00", "", 0, "j03"),
    ("executing", "rerunning", "d", 1, "extract", "tsql", "sales", "exec p1", "[requestSourceID]: ops",
     "2024-03-10 02:30:00", "9:30:00", 34200, "2024-03-10 02:30:00", "9:30:00", 34200, "j07"),
    ("executing", "queued", "d", 1, "extract", "tsql", "sales", "exec p1", "[requestSourceID]: ops",
     None, None, None, None, None, None, "j12"),
    ("failed", "failed_sql", "", 2, "publish", "tsql", "sales", "exec p2", "deadlock",
     "2024-03-10 02:30:00", "2:10", 130, "2024-03-10 02:31:30", "0", 0, "j05"),
    ("failed", "stale_step", "d", 1, "clean", "ssis", "", "Clean.dtsx (file)", "old error",
     "2024-03-08 02:00:00", "0", 0, "2024-03-01 00:00:05", "45", 45, "j09"),
    ("failed", "ZZTop", "d", 1, "shell", "cmdexec", "", "", "exit 1",
     "2024-03-07 23:59:59", "2:46:40", 10000, "2024-03-07 23:59:59", "2:46:40", 10000, "j11"),
]

# (sequence, job_id, step_name, exec_date, instance_id) of the step audit.
EXPECTED_AUDIT = [
    (1, "j05", "Publish", "03/10/2024 02:31:30", 22),
    (2, "j13", "extract", "03/06/2024 01:00:00", 11),
    (3, "j08", "extract_v2", "03/05/2024 01:00:00", 9),
    (4, "j07", "extract", "03/04/2024 01:00:00", 7),
    (5, "j09", "clean", "03/01/2024 00:00:05", 1),
]


def expected_rows(rows: list[tuple]) -> list[tuple]:
    """Expected rows with their timestamp texts turned into datetimes."""
    out = []
    for r in rows:
        out.append(tuple(ts(v) if isinstance(v, str) and len(v) == 19 and v[4] == "-" else v for v in r))
    return out
