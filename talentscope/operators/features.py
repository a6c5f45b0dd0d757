"""From clean ratings to the wide feature table.

``attach_labels`` is the left join of every clean rating to its scout's current
verdict, ``exclude`` is the NULL-keeping not-equal filter used to drop goalkeepers
and the rare ``below_average`` verdict, and ``pivot_mean`` reshapes the long scores
into one row per (player, position, verdict) with one mean-score column per
attribute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentscope.functions import not_equal_keep_null
from talentscope.sources.tables import RATING_KEYS

WIDE_KEYS = ["player_id", "position_id", "potential_label"]
SCORING_KEYS = ["player_id", "position_id"]
GOALKEEPER = 1
RARE_LABEL = "below_average"
POSITIVE_LABEL = "highlighted"
NEGATIVE_LABEL = "average"

# The wide table never has more attribute columns than this; beyond it the
# attribute column is not a small catalogue and a long layout must be used.
MAX_ATTRIBUTE_COLUMNS = 2000


def attach_labels(clean: DataFrame, verdicts: DataFrame, on: list[str] = RATING_KEYS) -> DataFrame:
    """Left join of every rating to the verdict with the same keys.

    ``verdicts`` must be unique on ``on`` (for example ``current_verdicts``), so each
    rating appears exactly once. The verdict side grows with the ratings, so the join
    strategy is left to Catalyst and adaptive execution rather than forced.
    """
    return clean.join(verdicts.select(*on, "potential_label"), on, "left").select(
        *clean.columns, "potential_label"
    )


def exclude(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` differs from ``value``; NULL counts as different."""
    return df.filter(not_equal_keep_null(column, value))


def outfield(labelled: DataFrame) -> DataFrame:
    """Labelled ratings without goalkeepers and without the rare label."""
    return exclude(exclude(labelled, "position_id", GOALKEEPER), "potential_label", RARE_LABEL)


def attribute_ids(long_rows: DataFrame, column: str = "attribute_id") -> list[int]:
    """Sorted distinct attribute ids: the wide table's column list.

    Only the distinct ids (a catalogue of a few dozen) reach the driver; the check
    below refuses data whose attribute column is not such a catalogue.
    """
    ids = [
        r[0]
        for r in long_rows.select(column)
        .where(F.col(column).isNotNull())
        .distinct()
        .limit(MAX_ATTRIBUTE_COLUMNS + 1)
        .collect()
    ]
    if len(ids) > MAX_ATTRIBUTE_COLUMNS:
        raise ValueError(f"more than {MAX_ATTRIBUTE_COLUMNS} distinct {column} values")
    return sorted(int(i) for i in ids)


def pivot_mean(
    long_rows: DataFrame,
    keys: list[str],
    column: str,
    value: str,
    values: list[int] | None = None,
) -> DataFrame:
    """Long to wide: one row per ``keys``, one mean-``value`` column per ``column`` value.

    Rows with a NULL key, pivot value or score are left out, so no group or column is
    all-NULL and no column is called ``null``. Columns are named by the value's
    decimal digits, in ascending order. Without ``values``, the per-cell means are
    computed once and checkpointed (to the session's checkpoint folder), and both the
    column discovery and the pivot read them, so the input is not computed twice; a
    session without a checkpoint folder discovers the columns in a separate pass.
    """
    rows = long_rows.where(F.col(column).isNotNull() & F.col(value).isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    if values is None and rows.sparkSession.sparkContext.getCheckpointDir():
        cells = rows.groupBy(*keys, column).agg(F.avg(value).alias("_mean")).checkpoint(eager=True)
        values = attribute_ids(cells, column)
        wide = cells.groupBy(*keys).pivot(column, values).agg(F.first("_mean"))
    else:
        if values is None:
            values = attribute_ids(rows, column)
        wide = rows.groupBy(*keys).pivot(column, values).agg(F.avg(value))
    return wide.select(*keys, *[F.col(str(v)).cast("double").alias(str(v)) for v in values])


def feature_rows(outfield_rows: DataFrame) -> DataFrame:
    """Outfield ratings usable as features: keys, label and score all present."""
    return outfield_rows.where(
        F.col("player_id").isNotNull()
        & F.col("position_id").isNotNull()
        & F.col("potential_label").isNotNull()
        & F.col("attribute_value").isNotNull()
    )


def feature_table(outfield_rows: DataFrame, values: list[int] | None = None) -> DataFrame:
    """Mean score per attribute for each (player, position, verdict)."""
    return pivot_mean(feature_rows(outfield_rows), WIDE_KEYS, "attribute_id", "attribute_value", values)


def attribute_columns(wide: DataFrame, keys: list[str] = WIDE_KEYS) -> list[str]:
    """The attribute column names of a wide table, in ascending attribute id."""
    return sorted((c for c in wide.columns if c not in keys and c.isdigit()), key=int)
