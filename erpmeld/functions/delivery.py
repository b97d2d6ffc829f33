"""Delivery performance measures of production order items.

The deviation is planned minus actual finish in days, so a positive value
means the item finished before the planned date.  The default bucket labels
name a negative deviation ``EARLY DELIVERY`` and a positive one
``LATE DELIVERY``; that is the established labelling of this product and is
kept for compatibility, although it reads backwards.  ``corrected_labels``
gives the labels that match the sign.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARLY = "EARLY DELIVERY"
ON_TIME = "ON-TIME DELIVERY"
LATE = "LATE DELIVERY"
UNKNOWN = "UNKNOWN"
MAKE_TO_ORDER = "MTO"
MAKE_TO_STOCK = "MTS"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def delivery_deviation(planned: str | Column, actual: str | Column) -> Column:
    """Planned minus actual date in days (positive: finished before plan)."""
    return F.datediff(_col(planned), _col(actual))


def on_time_flag(deviation: str | Column) -> Column:
    """1 if finished on or before the planned date, 0 if after, null if unknown."""
    return (_col(deviation) >= 0).cast("int")


def delivery_bucket(deviation: str | Column, corrected_labels: bool = False) -> Column:
    """Bucket label of a deviation; see the module notes on the labels."""
    d = _col(deviation)
    negative, positive = (LATE, EARLY) if corrected_labels else (EARLY, LATE)
    return (
        F.when(d < 0, F.lit(negative))
        .when(d == 0, F.lit(ON_TIME))
        .when(d > 0, F.lit(positive))
        .otherwise(F.lit(UNKNOWN))
    )


def make_to_order_flag(sales_order: str | Column) -> Column:
    """``MTO`` when the item has a sales order (a blank one counts), else ``MTS``."""
    return F.when(_col(sales_order).isNotNull(), F.lit(MAKE_TO_ORDER)).otherwise(
        F.lit(MAKE_TO_STOCK)
    )
