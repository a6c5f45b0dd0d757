"""Column expressions shared by the operators.

Everything here builds a ``pyspark.sql.Column`` from built-in functions, so the
expressions stay inside whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three verdicts a scout may give, in their canonical spelling.
VALID_LABELS = ("average", "highlighted", "below_average")

# Scores outside this closed range are impossible and are rejected.
MIN_SCORE = 1.0
MAX_SCORE = 100.0


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A double column where NaN becomes NULL, so both count as missing."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def canonical_label(c: str | Column) -> Column:
    """Trim spaces, lower-case and turn inner spaces into underscores."""
    return F.regexp_replace(F.lower(F.trim(col_of(c))), " ", "_")


def is_valid_label(c: str | Column) -> Column:
    """True when the canonical form of ``c`` is one of the known verdicts."""
    return canonical_label(c).isin(*VALID_LABELS)


def in_score_range(c: str | Column) -> Column:
    c = col_of(c)
    return (c >= F.lit(MIN_SCORE)) & (c <= F.lit(MAX_SCORE))


def not_equal_keep_null(c: str | Column, value) -> Column:
    """``c != value`` where a NULL ``c`` counts as different and is kept."""
    return ~col_of(c).eqNullSafe(F.lit(value))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, 0 when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(col_of(num).cast("double"), col_of(den).cast("double")), F.lit(0.0))


def round_half_up(c: str | Column, places: int) -> Column:
    """Round halves away from zero (``F.round`` uses HALF_UP on the decimal value)."""
    return F.round(col_of(c), places)


def count_where(cond: Column) -> Column:
    return F.count_if(cond)
