"""Plan-shape helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` computed exactly once per row.

    Catalyst inlines a projected expression into every later reference and
    into filters it pushes down; for an expensive value (a JSON parse, a
    UTF-8 repair) read by many columns that repeats the work per reference.
    A one-element ``explode`` is a generator, which the optimizer neither
    collapses nor pushes filters through, so the value is evaluated once.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
