"""The jobs: extracts, reports, volunteers, sites, deliveries and metadata.

Each module exposes functions of the source tables
(``sightline.sources.SourceTables``) returning DataFrames;
``sightline.jobs`` wraps them as functions of a session and a folder.
"""

from pathlib import Path as _Path


import re as _re


def reference_sql() -> dict[str, str]:
    """Reference SQL (DuckDB dialect, tables as views by name) stating what a
    query returns, keyed by query name; the ``.sql`` files sit beside the
    modules that build each query.

    A file may use another query's result as a subquery by writing
    ``@name``; the text of ``name.sql`` is put in its place.  Files whose
    name starts with ``_`` are shared building blocks, not queries.
    """
    package = _Path(__file__).resolve().parents[1]
    raw = {p.stem: p.read_text() for p in sorted(package.rglob("*.sql"))}

    def expand(text: str, depth: int = 0) -> str:
        if depth > 5:
            raise ValueError("reference SQL nests too deep")
        return _re.sub(r"@([a-z_]+)", lambda m: "(\n" + expand(raw[m.group(1)], depth + 1) + "\n)", text)

    return {name: expand(text) for name, text in raw.items() if not name.startswith("_")}
