"""Label, tier and lookup expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bin_labels(col: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bins (lo, hi] like ``pandas.cut``.

    A value on the lowest edge, below it, above the top edge or NULL gives
    NULL.  ``edges`` may end with ``float('inf')``.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (col > F.lit(lo))
        if hi != float("inf"):
            cond = cond & (col <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def lookup(col: Column, table: dict, default) -> Column:
    """Map values through a fixed dictionary; other values and NULL get ``default``."""
    expr = None
    for key, value in table.items():
        cond = col == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default))


def writer_label(segment_col: str = "hcp_segment", positive: str = "Writer") -> Column:
    """1 when the segment is exactly ``positive``, else 0 (NULL gives 0)."""
    return F.when(F.col(segment_col) == F.lit(positive), F.lit(1)).otherwise(F.lit(0))


def risk_tier(p: Column) -> Column:
    """Batch risk tier of a probability: Very High > .7, High > .5, Medium > .3, else Low."""
    return (F.when(p > 0.7, "Very High").when(p > 0.5, "High")
            .when(p > 0.3, "Medium").otherwise("Low"))


def prediction_label(prediction: Column) -> Column:
    return F.when(prediction == 1, "High Enrollment Potential").otherwise("Low Enrollment Potential")


def three_level_tier(p: Column) -> Column:
    """Single-provider lookup tier: High >= .7, Medium >= .4, else Low (NULL is Low)."""
    return F.when(p >= 0.7, "High").when(p >= 0.4, "Medium").otherwise("Low")
