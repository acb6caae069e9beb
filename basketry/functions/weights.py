"""Implicit-feedback weights of interaction events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event weights by interaction type, matched exactly as stored.
DEFAULT_WEIGHTS: dict[str, float] = {
    "view": 1.0,
    "like": 2.0,
    "add_to_cart": 3.0,
    "review": 4.0,
    "purchase": 5.0,
}
# Weight of any other type (case or space variants, unknown types, null).
OTHER_WEIGHT = 1.0


def interaction_weight(type_col: str | Column = "interaction_type",
                       weights: dict[str, float] | None = None,
                       other: float = OTHER_WEIGHT) -> Column:
    """A CASE expression mapping an interaction type to its weight."""
    weights = DEFAULT_WEIGHTS if weights is None else weights
    c = F.col(type_col) if isinstance(type_col, str) else type_col
    expr = None
    for name, w in weights.items():
        expr = (F.when(c == F.lit(name), F.lit(float(w))) if expr is None
                else expr.when(c == F.lit(name), F.lit(float(w))))
    if expr is None:
        return F.lit(float(other))
    return expr.otherwise(F.lit(float(other)))
