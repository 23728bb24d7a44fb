"""Load the reference SQL that documents each job's result and that the job is tested against.

``<job>.sql`` is stored next to the job's module and is written for DuckDB over the input tables. A ``{{name}}``
placeholder expands to the shared fragment in ``fragments/<name>.sql``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_FRAGMENTS_DIR = Path(__file__).with_name("fragments")


def _expand_fragments(path: Path) -> str:
    text = path.read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: _expand_fragments(_FRAGMENTS_DIR / f"{match[1]}.sql"),
        text,
    )


def sql_path(job: Callable) -> Path:
    """Return the path of the reference SQL file for ``job``. The file may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def load_job_sql(job: Callable) -> str:
    """Return the reference SQL for ``job`` with all fragments expanded."""
    return _expand_fragments(sql_path(job))
