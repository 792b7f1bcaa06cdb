"""Money columns: line amounts, discounts and exact sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount(quantity: Column | str, price: Column | str, scale: int) -> Column:
    """``quantity * price`` rounded half up to ``scale`` places; NULL if either is NULL.

    Spark rounds a double through its shortest decimal form, so a product that
    prints as ``7.6499999999999995`` still rounds to ``7.65``.  Invoices use 2
    places, order lines 3.
    """
    return F.round(_col(quantity) * _col(price), scale)


def exact_sum(amount: Column | str, scale: int) -> Column:
    """Sum of already-rounded amounts without floating-point drift.

    Each amount is taken as a decimal with ``scale`` places, summed exactly
    (38 digits leave 35 before the point) and returned as a double.  NULLs
    are skipped; a group without any value gives NULL.  Summing decimals
    keeps partial (map-side) aggregation, so hot keys cost nothing extra.
    """
    return F.sum(_col(amount).cast(f"decimal(38,{scale})")).cast("double")


def flat_discount(total_amount: Column | str, threshold: float = 20, discount: int = 3) -> Column:
    """Flat discount amount: 0 below ``threshold``, else ``discount``.

    Only a known amount below the threshold is spared: a NULL amount fails
    the comparison and gets the discount.
    """
    return F.when(_col(total_amount) < threshold, F.lit(0)).otherwise(F.lit(discount))


def tiered_discount(total_amount: Column | str, low: float = 15, high: float = 20) -> Column:
    """0 below ``low``, 3 from ``low`` to ``high`` inclusive, 4 above; NULL stays NULL."""
    c = _col(total_amount)
    return (F.when(c < low, F.lit(0))
            .when(c.between(low, high), F.lit(3))
            .when(c > high, F.lit(4)))


def net_income(total_amount: Column | str, reduction: Column | str) -> Column:
    """Amount minus the flat discount (the discount is an amount, not a rate)."""
    return _col(total_amount) - _col(reduction)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
