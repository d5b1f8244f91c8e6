"""Reference implementations of the queries in plain DuckDB SQL, used by tests to verify results.

`NAME.sql` is stored next to the module that defines query NAME and may use the relations in `shared_relations.sql`.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_RELATIONS_PATH = Path(__file__).with_name("shared_relations.sql")


def statement_path(query: Callable) -> Path:
    """Return the path of the query's reference SQL. Approximate and model-based queries have no such file."""
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def load_statement(query: Callable) -> str:
    """Load the reference SQL as one self-contained statement over views named after the input tables."""
    shared_sql, query_sql = (
        path.read_text(encoding="utf-8")
        for path in (_SHARED_RELATIONS_PATH, statement_path(query))
    )
    return f"{shared_sql}SELECT * FROM (\n{query_sql})"
