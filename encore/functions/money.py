"""Money arithmetic.

Money columns are doubles.  A sum of doubles depends on the order in which
partitions are added, so the same report could differ in its last digits
from run to run.  :func:`money_sum` adds in fixed point (micro-units, far
below a cent) and returns a double, so results are the same however the
data is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-point type used while adding money: 12 integer and 6 fraction digits
# per value; the sum widens to 28 digits.
MONEY_DECIMAL = "decimal(18,6)"


def money_sum(col: Column | str) -> Column:
    """Sum of the non-NULL amounts, NULL when there are none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(MONEY_DECIMAL)).cast("double")


def line_amount(price: Column | str = "UnitPrice", quantity: Column | str = "Quantity") -> Column:
    """Price times quantity, unrounded; NULL when either is NULL."""
    p = F.col(price) if isinstance(price, str) else price
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    return p * q


def money_total(col: Column | str) -> Column:
    """Fixed-point sum of the non-NULL amounts, for sums that are summed again.

    Partial totals stay exact when they are later added up, e.g. revenue per
    customer and then per representative; wrap the last sum in
    :func:`as_money`.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(MONEY_DECIMAL))


def as_money(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")
