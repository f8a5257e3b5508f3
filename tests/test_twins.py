"""Jobs with similar commands against a comparison of every job with every other."""

from __future__ import annotations

import math
import random
import re

import pytest

from jobwatch import schemas, tasks
from jobwatch.plans import twins
from tests.conftest import data_dir


def _sets(steps):
    found = {}
    for job, command in steps:
        words = re.findall(r"[^\W]+", (command or "").lower())
        phrases = {tuple(words[k : k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()
        found.setdefault(job.lower(), set()).update(phrases)
    return {job: s for job, s in found.items() if s}


def _likeness(a, b):
    return len(a & b) / len(a | b)


def _check(rows, steps, least=0.8):
    """At most one job in twenty is missed; every twin is real and almost the best."""
    sets = _sets(steps)
    best = {job: max((_likeness(s, t) for other, t in sets.items() if other != job), default=0) for job, s in sets.items()}
    wanted = {job for job, likeness in best.items() if likeness >= least}
    got = {r.job_id: r for r in rows}
    assert len(got) == len(rows) and got.keys() <= wanted
    assert len(wanted - got.keys()) <= math.ceil(len(wanted) / 20)
    for job, r in got.items():
        assert r.twin_job_id != job
        assert r.similarity == pytest.approx(_likeness(sets[job], sets[r.twin_job_id]), abs=1e-12)
        assert r.similarity >= max(least, best[job] - 0.05)
    return len(got)


def _steps(spark, rows):
    names = [f.name for f in schemas.JOB_STEPS]
    full = [tuple({"job_id": job, "step_id": k, "command": command}.get(n) for n in names) for k, (job, command) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.JOB_STEPS)


def _jobs(spark, rows):
    names = [f.name for f in schemas.JOBS]
    return spark.createDataFrame([tuple({"job_id": job, "name": name}.get(n) for n in names) for job, name in rows], schemas.JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_tables(spark, folder):
    path = data_dir(folder)
    steps = [(r.job_id, r.command) for r in tasks.tables(spark, path, "job_steps").steps.select("job_id", "command").collect() if r.job_id]
    found = _check(tasks.jobs_repeating_work(spark, path).collect(), steps)
    assert found or folder != "sf0.1"
    assert _check(tasks.jobs_repeating_work(spark, path, 0.5).collect(), steps, 0.5)


def test_family_of_edited_copies(spark):
    """A large family of jobs that differ in a few words, among jobs that share only a common ending."""
    draw = random.Random(5)
    base = [f"word{k}" for k in range(120)]
    rows = []
    for k in range(400):
        words = list(base)
        for place in draw.sample(range(120), draw.randint(1, 3)):
            words[place] = f"edit{draw.randint(0, 9)}"
        rows.append((f"copy{k}", " ".join(words)))
    rows += [(f"other{k}", " ".join(f"own{k}x{i}" for i in range(20)) + " checkpointing off reporting e") for k in range(400)]
    assert _check(twins.jobs_repeating_work(_steps(spark, rows), _jobs(spark, [])).collect(), rows) >= 380


def test_words_and_odd_rows(spark):
    rows = [
        ("A", "EXEC dbo.Load_Übersicht 1"),
        ("b", "exec DBO . load_übersicht, 1"),  # the same words
        ("B", None),
        ("c", "run"),
        ("D", "RUN;"),  # one word is a phrase
        ("d", "run"),  # repeated under the id in lower case
        ("e", "  ;; "),  # no words
        ("f", ""),
        ("g", None),
        ("h", "run it"),
        (None, "run"),
    ]
    got = {r.job_id: tuple(r)[1:] for r in twins.jobs_repeating_work(_steps(spark, rows), _jobs(spark, [("a", "Load"), ("A", "Load"), ("C", None)])).collect()}
    assert got == {"a": ("Load", "b", 1.0), "b": (None, "a", 1.0), "c": (None, "d", 1.0), "d": (None, "c", 1.0)}


def test_no_steps(spark):
    assert not twins.jobs_repeating_work(_steps(spark, []), _jobs(spark, [("a", "Load")])).collect()


def test_no_side_of_a_join_is_sent_whole(spark):
    """Phrases outgrow the stored steps that Spark judges them by, so no join may broadcast them."""
    found = twins.jobs_repeating_work(_steps(spark, [("a", "run it now"), ("b", "run it now")]), _jobs(spark, [("a", "Load")]))
    assert {r.job_id for r in found.collect()} == {"a", "b"}
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
