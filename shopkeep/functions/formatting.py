"""Rendering figures for people: pounds and percentages with two decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pounds(col: Column) -> Column:
    """``£`` and the amount with two decimals, no grouping (e.g. £85502.80)."""
    return F.when(col.isNotNull(), F.format_string("£%.2f", col))


def percent(col: Column) -> Column:
    """The value with two decimals and a ``%`` sign (e.g. 24.87%)."""
    return F.when(col.isNotNull(), F.format_string("%.2f%%", col))
