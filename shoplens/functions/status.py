"""Order status spellings mapped to the canonical five."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions.text import normalized_key

# The canonical order statuses, in lifecycle order.
CANONICAL_STATUSES = ("Pending", "Processing", "Shipped", "Delivered", "Cancelled")


def canonical_status(col: Column | str = "status") -> Column:
    """The canonical status equal to the text ignoring case and surrounding space, else null."""
    key = normalized_key(col)
    expr = None
    for name in CANONICAL_STATUSES:
        expr = (F.when(key == name.lower(), F.lit(name)) if expr is None
                else expr.when(key == name.lower(), F.lit(name)))
    return expr


def is_cancelled(col: Column | str = "status") -> Column:
    """True for a cancelled status in any spelling; a null status is not cancelled."""
    return F.coalesce(normalized_key(col) == "cancelled", F.lit(False))
