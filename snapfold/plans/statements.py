"""The SQL statements beside the jobs, which state what a job returns.

A statement may use the result of another job as a table: ``@name`` stands for
the statement of that name.
"""

from __future__ import annotations

import re
from pathlib import Path

FOLDER = Path(__file__).parent


def expand(sql: str) -> str:
    """``sql`` with the statements it uses put in place."""
    return re.sub(r"@(\w+)", lambda used: f"(\n{statement(used[1])}\n)", sql)


def statement(name: str) -> str:
    """The SQL of job ``name``, ready to run."""
    return expand((FOLDER / f"{name}.sql").read_text())


def statements() -> dict[str, str]:
    """Every job's statement by its name."""
    return {f.stem: statement(f.stem) for f in sorted(FOLDER.glob("*.sql"))}
