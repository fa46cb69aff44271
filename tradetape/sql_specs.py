"""Reference DuckDB SQL that specifies each query's expected result.

Each spec is in the ``sql`` folder of its query's package. Specs favour obvious correctness over
performance, and the tests compare the Spark jobs' output against them.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def has_sql_spec(name: str) -> bool:
    """Return whether a SQL spec called ``name`` exists."""
    return any(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"))


def load_sql_spec(name: str) -> str:
    """Load ``name``.sql, recursively expanding each ``{{other}}`` include with that file's SQL."""
    (path,) = _PACKAGE_DIR.glob(f"*/sql/{name}.sql")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"\n{load_sql_spec(match[1])}", path.read_text(encoding="utf-8")
    )
