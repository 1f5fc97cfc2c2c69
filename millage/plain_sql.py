"""Reference implementations of the jobs in plain DuckDB SQL.

A ``<job>.sql`` file next to a job defines its expected output with default parameters, written for
clarity rather than scale. The tests compare each job against its SQL file. Within a file,
``{{name}}`` expands to the query in the file of that name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


def has_plain_sql(job_name: str) -> bool:
    """Return whether the job has a reference SQL file."""
    return job_name in _files()


def plain_sql(job_name: str) -> str:
    """Render a job's reference SQL as one self-contained statement over views named after the source tables."""
    template = _files()[job_name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{plain_sql(match[1])})", template
    )


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
