"""Column-expression helpers built from ``pyspark.sql.functions``."""

from talentscope.functions.columns import (
    MAX_SCORE,
    MIN_SCORE,
    VALID_LABELS,
    canonical_label,
    col_of,
    count_where,
    in_score_range,
    is_valid_label,
    nan_to_null,
    not_equal_keep_null,
    round_half_up,
    safe_ratio,
)

__all__ = [
    "MAX_SCORE",
    "MIN_SCORE",
    "VALID_LABELS",
    "canonical_label",
    "col_of",
    "count_where",
    "in_score_range",
    "is_valid_label",
    "nan_to_null",
    "not_equal_keep_null",
    "round_half_up",
    "safe_ratio",
]
