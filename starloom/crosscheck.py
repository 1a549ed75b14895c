"""DuckDB SQL that states, plainly and without regard to scale, what the queries return.

Each statement lies in the ``sql`` folder beside its query, under the query's name. It sees the
datasets as views, and the relations of ``shared.sql``. The tests compare both answers.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_PATH = Path(__file__).with_name("shared.sql")


def load_expected_sql(query: Callable) -> str | None:
    """The complete statement for a query function, or None if SQL cannot state its result."""
    path = (
        Path(inspect.getfile(inspect.unwrap(query))).parent
        / "sql"
        / f"{query.__name__}.sql"
    )
    return prepend_shared_ctes(path.read_text("utf-8")) if path.exists() else None


def prepend_shared_ctes(statement: str) -> str:
    """A statement with the relations of ``shared.sql`` before it."""
    return f"{_SHARED_SQL_PATH.read_text('utf-8')}SELECT * FROM (\n{statement}\n)"
