"""SQL equivalents of jobs, used as documentation and as reference implementations in tests."""

import inspect
from collections.abc import Callable
from pathlib import Path


def sql_path(job: Callable) -> Path:
    """Return the path of `sql/<job>.sql` next to the job's module. The file may not exist."""
    return Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"


def equivalent_sql(job: Callable) -> str:
    """Return a DuckDB query over the source tables equivalent to `job` with default arguments."""
    return sql_path(job).read_text(encoding="utf-8")
