"""Independent DuckDB SQL reference implementations for cross-checking query results.

Each package stores one file per query in its ``sql`` directory, written for readability rather
than scale. They read an extract's tables as views, with the session time zone set to UTC. Shared
fragments live in ``matchlake/sql`` and are included with ``${name}``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_sql_statements(root: Path = _PACKAGE_DIR) -> dict[str, str]:
    """Load the reference SQL under ``root`` with includes expanded, keyed by query name."""
    return {
        path.stem: _expand_includes(path) for path in sorted(root.glob("*/sql/*.sql"))
    }


def _expand_includes(path: Path) -> str:
    sql = path.read_text(encoding="utf-8").strip()
    return _INCLUDE_PATTERN.sub(
        lambda match: _expand_includes(_PACKAGE_DIR / "sql" / f"{match[1]}.sql"), sql
    )
