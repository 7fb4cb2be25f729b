"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file is one statement over the extract tables registered
as views under their table names. Tests run the job on Spark and the
statement on DuckDB and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def _read(folder) -> dict[str, str]:
    out = {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))


def statements() -> dict[str, str]:
    """Job name -> reference SQL text stating the job's whole result."""
    return _read(resources.files(__package__))


def runtime_statements() -> dict[str, str]:
    """Job name -> reference SQL for jobs whose result also carries the run time.

    These state every column except the run-time ones (load, insert or
    update time), which only the run itself knows.
    """
    return _read(resources.files(__package__).joinpath("runtime"))
