"""Whole jobs over a folder of tables.

Each ``(spark, tables_dir)`` function reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns its result as a DataFrame.  Jobs
with outputs also have a ``run_*`` entry point that takes input DataFrames and
an output folder.  Reference SQL for a job, where a plain query can state its
result, sits beside it as ``<job>.sql`` and is loaded with :func:`reference_sql`.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
_FOLDERS = (_HERE, _HERE.parent / "streaming")


def reference_sql(name: str) -> str:
    """The reference SQL text for job ``name`` (tables are referred to by their names)."""
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)


def reference_sql_names() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))
