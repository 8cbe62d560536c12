"""Money arithmetic on exact decimals.

Prices and refund amounts arrive as doubles.  Spark's cast from double to decimal
goes through the shortest decimal text of the double and rounds half-up, so
``1.005`` becomes ``1.01`` at two places and ``0.0004`` stays ``0.000400`` at six.
Every sum is then exact; rounding to cents happens once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Unit price of a basket line, six places.
PRICE_TYPE = T.DecimalType(18, 6)
# qty (int) times price: exact product type.
LINE_AMOUNT_TYPE = T.DecimalType(29, 6)
# Basket total of one order.
TOTAL_TYPE = T.DecimalType(32, 6)
# One refund amount, in cents.
AMOUNT_TYPE = T.DecimalType(12, 2)
# Published money columns.
MONEY_TYPE = T.DecimalType(18, 2)


def price6(c: Column) -> Column:
    """A double price as decimal(18,6), half-up from its shortest decimal form.

    Values that do not fit become null instead of failing the job.
    """
    return c.try_cast(PRICE_TYPE)


def amount2(c: Column) -> Column:
    """A double refund amount as decimal(12,2), half-up from its shortest form."""
    return c.try_cast(AMOUNT_TYPE)


def round_money(c: Column, mode: str = "half_up", to: T.DecimalType = MONEY_TYPE) -> Column:
    """Round an exact decimal to cents.

    ``half_up`` rounds an exact half cent away from zero (the published rule);
    ``half_even`` rounds it to the even cent (the legacy single-machine rule).
    """
    if mode == "half_up":
        rounded = F.round(c, 2)
    elif mode == "half_even":
        rounded = F.bround(c, 2)
    else:
        raise ValueError(f"unknown rounding mode {mode!r}; use 'half_up' or 'half_even'")
    return rounded.cast(to)


def is_close(a: Column, b: Column, rtol: float = 0.0, atol: float = 0.01) -> Column:
    """``|a - b| <= atol + rtol * |b|``.

    The rule is asymmetric on purpose: the tolerance scales with the right-hand
    (expected) side.  Compared as decimals so that a one-cent tolerance is exact.
    """
    tol = F.lit(atol).cast("decimal(20,10)") + F.lit(rtol).cast("decimal(20,10)") * F.abs(b)
    return F.abs(a - b) <= tol
