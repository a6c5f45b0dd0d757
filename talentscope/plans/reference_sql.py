"""Reference SQL for the jobs whose result SQL can state exactly.

Each statement runs in DuckDB over views named after the input tables (``ratings``,
``verdicts``, ``matches``, ``score_sheets``) and is used by the tests to check the
Spark jobs. Shared steps live in ``sql/*.sql`` files and are stitched together here
as common table expressions, so every statement is self-contained.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


@cache
def load(name: str) -> str:
    """The text of ``sql/<name>.sql`` without comment lines."""
    text = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def compose(body: str, *steps: str) -> str:
    """``WITH step AS (sql/step.sql), ... body``; later steps may use earlier ones."""
    if not steps:
        return body
    ctes = ",\n".join(f"{s} AS (\n{load(s)}\n)" for s in steps)
    if body.lstrip()[:4].upper() == "WITH":
        # The body's own CTEs follow the steps in the same WITH clause.
        return f"WITH {ctes},\n{body.lstrip()[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


# Steps other statements may use, in dependency order.
STEPS = (
    "table_shape",
    "null_counts",
    "column_quantiles",
    "clean_ratings",
    "current_verdicts",
    "labelled_ratings",
    "outfield_ratings",
    "feature_table",
    "wide_cells",
    "mean_scores",
    "correlation_matrix",
    "stratified_folds",
    "parsed_sheet_lines",
    "fold_features",
    "knn_cv_predictions",
    "knn_fold_metrics",
)


def _steps_used(text: str) -> set[str]:
    return {s for s in STEPS if re.search(rf"\b{s}\b", text)}


def statement(name: str) -> str:
    """The full statement for ``name``: its own file composed with every step it uses."""
    own = load(name)
    needed: set[str] = set()
    frontier = _steps_used(own) - {name}
    while frontier:
        step = frontier.pop()
        if step not in needed:
            needed.add(step)
            frontier |= _steps_used(load(step)) - {step}
    return compose(own, *[s for s in STEPS if s in needed])
