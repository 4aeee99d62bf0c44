"""Price-text rules of the listings export.

A *valid* price is a text made only of the ASCII digits 0-9 (at least one) with
nothing else around it; its value is that decimal integer as a double, so
``'007'`` is 7.  Everything else — null, empty, signs, points, thousands
separators, currency symbols, padding, full-width digits, the header word — is
invalid.  A price is *missing* when it is null or empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \A and \z anchor the whole text; ``$`` would also accept a trailing newline.
DIGITS_ONLY = r"\A[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_price(price: Column | str) -> Column:
    """True for a plain ASCII digit string, false otherwise (never null)."""
    p = _col(price)
    return F.coalesce(p.rlike(DIGITS_ONLY), F.lit(False))


def price_value(price: Column | str) -> Column:
    """The numeric value of a valid price text, null for anything else."""
    p = _col(price)
    return F.when(is_valid_price(p), p.try_cast("double"))


def price_is_missing(price: Column | str) -> Column:
    """True when the price is null or the empty string."""
    p = _col(price)
    return p.isNull() | (p == F.lit(""))
