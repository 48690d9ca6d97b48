"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes the job's result over views named like the
input tables. The test suite runs these files in DuckDB and compares them with
the Spark jobs; they are tests of the jobs, not part of any job's plan.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("tallyspark.jobs").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(job: str) -> str:
    return resources.files("tallyspark.jobs").joinpath("sql", f"{job}.sql").read_text()
