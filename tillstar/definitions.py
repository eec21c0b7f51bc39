"""Load the DuckDB reference SQL for each query from the ``sql`` directory next to its code.

The SQL favors readability over performance, and the tests validate the Spark jobs against it.
A ``{{name}}`` placeholder expands to the contents of ``name.sql``.
"""

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql(name: str, *extra_dirs: Path) -> str:
    """Load ``name.sql`` from this package or ``extra_dirs`` and expand its placeholders."""
    paths = [
        path for path in _find_sql_files(_PACKAGE_DIR, *extra_dirs) if path.stem == name
    ]
    if len(paths) != 1:
        raise LookupError(f"expected one {name}.sql but found {len(paths)}")
    sql = paths[0].read_text(encoding="utf-8").strip()
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_sql(match[1], *extra_dirs), sql)


@cache
def _find_sql_files(*directories: Path) -> list[Path]:
    return [path for directory in directories for path in directory.rglob("*.sql")]
