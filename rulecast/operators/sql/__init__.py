"""Reference SQL (DuckDB dialect) stating what several queries return.

Each `<name>.sql` file reads the stored tables by name and may refer to other
reference queries by name (`route_messages`, `scan_state`, ...);
`reference_sql(name)` inlines those as common table expressions so the text
runs on its own. The test suite compares the Spark queries with these.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def _raw(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def _deps(name: str, seen: list[str]) -> None:
    text = _raw(name)
    for other in available():
        if other != name and other not in seen and re.search(rf"\b{other}\b", text):
            _deps(other, seen)
            if other not in seen:
                seen.append(other)


def reference_sql(name: str) -> str:
    """Self-contained SQL for one query, with the queries it reads inlined."""
    deps: list[str] = []
    _deps(name, deps)
    body = _raw(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_raw(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
