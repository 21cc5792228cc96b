"""End-to-end jobs over a folder of input tables.

``sql/`` holds, for many jobs, an independent statement of the same result in plain SQL over
the input tables (registered as views under their table names). Tests run both and compare.
Shared steps live in ``sql/_{name}.sql`` as one ``name AS (...)`` CTE each; a statement that
starts with ``-- uses: a, b`` gets those CTEs (and what they use) prepended.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _fragment(name: str) -> str:
    return (SQL_DIR / f"_{name}.sql").read_text()


def _resolve(names: list[str], seen: list[str]) -> list[str]:
    for n in names:
        if n in seen:
            continue
        _resolve(_uses(_fragment(n)), seen)
        seen.append(n)
    return seen


def reference_sql(name: str) -> str:
    """The SQL statement of job ``name`` with its shared CTEs inlined."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    deps = _resolve(_uses(text), [])
    if not deps:
        return text
    ctes = ",\n".join("\n".join(l for l in _fragment(d).splitlines() if not l.startswith("-- uses:"))
                      for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{text}\n)"


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
