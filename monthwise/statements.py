"""Reference SQL, in DuckDB's dialect, that defines each query's expected result.

Each statement is a ``.sql`` file next to the query's code, written for clarity rather than scale.
Tests validate the query against it. A ``{{name}}`` placeholder expands to the statement of that name.
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE_FOLDER = Path(__file__).parent


def find_statements(*folders: Path) -> dict[str, str]:
    """Return all statements under ``folders``, keyed by name, with placeholders expanded."""
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in folders
        for path in folder.rglob("*.sql")
    }

    def expand(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{expand(match[1])})", templates[name]
        )

    return {name: expand(name) for name in sorted(templates)}
