"""Reference SQL: an independent DuckDB statement of what some queries return.

Each ``.sql`` file lies beside the code of the query it checks and is named after it. A file
whose first line is ``-- after: <block>`` continues the common table expressions of
``<block>.sql`` (for instance the billing model) with its own final SELECT. Views carry the
feed and landing table names.
"""

from __future__ import annotations

import os

_ROOT = os.path.dirname(os.path.abspath(__file__))
_PREFIX = "-- after: "


def _sql_files() -> dict[str, str]:
    found = {}
    for folder, _, files in os.walk(_ROOT):
        for f in files:
            if f.endswith(".sql"):
                found[f[:-4]] = os.path.join(folder, f)
    return found


def _load(name: str, files: dict[str, str]) -> str:
    with open(files[name], encoding="utf-8") as fh:
        text = fh.read()
    first = text.splitlines()[0] if text else ""
    if first.startswith(_PREFIX):
        block = first[len(_PREFIX):].strip()
        return _load(block, files).rstrip() + ",\n" + text
    return text


def _blocks(files: dict[str, str]) -> set[str]:
    used = set()
    for path in files.values():
        with open(path, encoding="utf-8") as fh:
            first = fh.readline()
        if first.startswith(_PREFIX):
            used.add(first[len(_PREFIX):].strip())
    return used


def reference_sql() -> dict[str, str]:
    """Query name to its complete DuckDB statement."""
    files = _sql_files()
    blocks = _blocks(files)
    return {name: _load(name, files) for name in sorted(files) if name not in blocks}


REFERENCE_SQL = reference_sql()
