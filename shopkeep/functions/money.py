"""Money expressions over invoice lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_total(quantity: str = "Quantity", unit_price: str = "UnitPrice") -> Column:
    """Quantity times unit price as DOUBLE; null when either factor is null.

    Negative values (returns, adjustments) are kept.
    """
    return F.col(quantity).cast("double") * F.col(unit_price).cast("double")


def sum_or_zero(col: Column) -> Column:
    """Sum that treats an all-null group as 0, as the shop's reports do."""
    return F.coalesce(F.sum(col), F.lit(0.0))


def is_cancellation(invoice_no: str = "InvoiceNo") -> Column:
    """Cancellation invoices carry a ``C`` prefix."""
    return F.col(invoice_no).startswith("C")
