"""Reference SQL for DuckDB, one statement per query, over the raw tables as views.

Each statement states what its query returns in plain SQL, independently of the Spark plan;
the tests compare the two. The statements live in `sql/` beside this module.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("smogwatch") / "sql"
    if not folder.is_dir():
        return {}
    prelude = (folder / "_readings.sql").read_text(encoding="utf-8")
    out = {}
    for item in sorted(folder.iterdir()):
        name = item.name
        if not name.endswith(".sql") or name.startswith("_"):
            continue
        body = item.read_text(encoding="utf-8")
        out[name[:-4]] = body.replace("-- READINGS --", prelude)
    return out
