"""What the queries return, stated a second time in plain SQL.

The files in `sql/` are written for DuckDB, over views named like the captured tables. They favour
obviousness over speed and share no code with the jobs, which the tests compare with them.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files("meteolake.queries") / "sql"


def load_sql_definition(name: str) -> str:
    """The SQL of `name`. Where a file says `{{other}}`, that file stands in as a subquery."""
    text = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda include: f"(\n{load_sql_definition(include[1])})", text
    )


def has_sql_definition(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()
