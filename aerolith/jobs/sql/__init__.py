"""Reference SQL, in DuckDB's dialect, stating what each job returns.

Each ``<name>.sql`` file computes the result of the job of the same name
directly from the stored tables, registered as views under their table
names. A marker ``{{other}}`` stands for the text of ``other.sql`` as a
subquery; files whose names start with ``_`` are such shared parts and
belong to no job. Tests run these statements with DuckDB and compare the results
with the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    """The reference statement of job ``name`` with its includes spliced in."""
    text = (resources.files(__package__) / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + reference_sql(m.group(1)) + ")", text)


def available() -> list[str]:
    """Names of all jobs that have a reference statement."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
