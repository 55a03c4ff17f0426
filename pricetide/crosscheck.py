"""Independent statements of the queries in DuckDB SQL, for checking results on a sample.

The statement for ``query`` is ``sql/<query>.sql`` beside its module. It reads the dataset's
tables by name. A line ``-- uses: a, b`` names other SQL files that it builds on, which are put in
front of it as common table expressions. Files ``a.x.sql`` and ``a.y.sql`` are variants of ``a``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIRS = sorted(Path(__file__).parent.glob("*/sql"))


def load_crosscheck_sql(query: Callable) -> str | None:
    """One self-contained statement for a query function, or None if it has no SQL."""
    own_folder = Path(inspect.getfile(query)).parent / "sql"
    if not (own_folder / f"{query.__name__}.sql").exists():
        return None
    files = {
        path.stem: path
        for f in (*_SHARED_SQL_DIRS, own_folder)
        for path in f.glob("*.sql")
    }
    parts: dict[str, str] = {}

    def include(name: str) -> None:
        text = files[name].read_text(encoding="utf-8")
        for names in re.findall(r"^-- uses: (.+)$", text, re.MULTILINE):
            for used in names.split(", "):
                include(used)
        parts.setdefault(name, f"{name.partition('.')[0]} AS (\n{text})")

    include(query.__name__)
    return "WITH " + ",\n".join(parts.values()) + f"\nSELECT * FROM {query.__name__}"
