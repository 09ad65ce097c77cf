"""Low-stock rules: reorder condition, shortfall and alert severity."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEVERITIES = ("WARNING", "CRITICAL", "STOCKOUT")


def needs_reorder(on_hand: str = "on_hand", min_stock: str = "min_stock") -> Column:
    """Check whether stock is at or below its reorder point. `min_stock` <= 0 disables the check."""
    return (F.col(min_stock) > 0) & (F.col(on_hand) <= F.col(min_stock))


def shortfall(on_hand: str = "on_hand", min_stock: str = "min_stock") -> Column:
    """Return the quantity needed to bring stock back up to its reorder point."""
    return F.col(min_stock).cast("long") - F.col(on_hand)


def severity(on_hand: str = "on_hand", min_stock: str = "min_stock") -> Column:
    """Classify stock as STOCKOUT (<= 0), CRITICAL (<= half the reorder point) or WARNING.

    Returns null if the stock does not need reordering.
    """
    balance = F.col(on_hand).cast("long")
    level = (
        F.when(balance <= 0, "STOCKOUT")
        .when(balance * 2 <= F.col(min_stock), "CRITICAL")
        .otherwise("WARNING")
    )
    return F.when(needs_reorder(on_hand, min_stock), level)
