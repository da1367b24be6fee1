"""Reference SQL for the queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file is DuckDB SQL over the raw tables, registered
as views under their table names.  A file may start with a line
``-- uses: a, b`` naming other files whose results it reads as tables; the
loader puts those in front as common table expressions, so every returned
text is one self-contained query.  The tests run it next to the Spark query
and compare the results; it states each query's semantics independently of
the DataFrame code.
"""

from __future__ import annotations

from importlib import resources


def _files() -> dict[str, str]:
    folder = resources.files("civicmart.plans") / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _resolve(name: str, files: dict[str, str], order: list[str], seen: set[str]) -> None:
    if name in seen:
        return
    seen.add(name)
    for dep in _uses(files[name]):
        _resolve(dep, files, order, seen)
    order.append(name)


def compose(name: str, files: dict[str, str] | None = None) -> str:
    """The self-contained SQL text of one query."""
    files = files or _files()
    order: list[str] = []
    _resolve(name, files, order, set())
    deps = order[:-1]
    if not deps:
        return files[name]
    ctes = ",\n".join(f"{d} AS (\n{files[d]}\n)" for d in deps)
    return f"WITH {ctes},\n__result AS (\n{files[name]}\n)\nSELECT * FROM __result"


def reference_sql() -> dict[str, str]:
    """Query name -> self-contained SQL text, for every bundled query file.

    Files whose name starts with ``_`` are shared building blocks, not queries.
    """
    files = _files()
    return {name: compose(name, files) for name in files if not name.startswith("_")}
