"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``<job>.sql`` file states in plain SQL what the job of the same name
returns, over views named after the landed tables (``catalog_pages``,
``api_responses``, ``observations``, ``town_requests``). Shared common table
expressions live in ``_<part>.sql`` files and are spliced in where a file says
``{{part}}``. The SQL is written for DuckDB.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(job: str) -> str:
    """The full SQL text of one job, with shared parts spliced in."""
    return _INCLUDE.sub(lambda m: _read(f"_{m.group(1)}").strip(), _read(job)).strip()


def jobs_with_sql() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
