"""Reference SQL (DuckDB dialect) of the jobs whose result SQL can state.

Each ``<stage>.sql`` file holds one SELECT over the source tables and over other
stages, named by their file names.  :func:`reference_sql` expands every stage into a
standalone statement whose dependencies are common table expressions, so it runs
against the source tables alone (registered as views under their own names).  The
tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

import re
from functools import lru_cache
from importlib import resources

#: Stages that are not jobs of their own: building blocks of other statements, and the
#: published tables' rows without their surrogate row id (a Spark hash no SQL states).
HELPER_STAGES = frozenset({
    "metro_matches", "panel_month_end", "staging_rows", "core_mart_rows", "core_mart_legacy_rows",
    "national_months", "stock_cells",
})


@lru_cache(maxsize=1)
def _stage_texts() -> dict[str, str]:
    folder = resources.files(__name__)
    out = {}
    for entry in folder.iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8").strip()
    return out


def _uses(text: str, names: set[str]) -> set[str]:
    body = "\n".join(line.split("--", 1)[0] for line in text.splitlines())
    return {n for n in names if re.search(rf"\b{re.escape(n)}\b", body)}


def _ordered_dependencies(name: str, texts: dict[str, str]) -> list[str]:
    order: list[str] = []

    def visit(stage: str) -> None:
        for dep in sorted(_uses(texts[stage], set(texts) - {stage})):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    return order


def standalone(name: str) -> str:
    """The stage's statement with every stage it reads inlined as a CTE."""
    texts = _stage_texts()
    deps = _ordered_dependencies(name, texts)
    if not deps:
        return texts[name]
    ctes = ",\n".join(f"{d} AS (\n{texts[d]}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{texts[name]}\n) AS result"


def reference_sql() -> dict[str, str]:
    """Standalone reference statements keyed by job name."""
    return {name: standalone(name) for name in sorted(_stage_texts()) if name not in HELPER_STAGES}
