"""jobwatch: monitoring reports over a job scheduler's tables, on Spark.

From the scheduler's job catalog, step definitions, run log, sessions,
activity and live state, jobwatch reports which jobs are running now and
which failed on their last run, at which step, with the step's command and
message and how long the job and the step have taken. Reports are lazy
DataFrames built from Spark's own expressions; they are also available as
SQL views and table functions, and can be published and kept current by
Structured Streaming.
"""

from jobwatch.sources.tables import JobTables, load_job_tables, load_live_state

__all__ = ["JobTables", "load_job_tables", "load_live_state"]
