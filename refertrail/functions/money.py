"""Money expressions in fixed-point decimals (never floating point)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 360000 centiseconds make one hour; stored times are offset by one.
CENTISECONDS_PER_HOUR = 360000
LINE_VALUE_LIMIT = "999999.99"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def billed_hours(aika: Column | str) -> Column:
    """Hours billed on a time-priced line, decimal(9,5) rounded half away from zero.

    Positive times are offset by +1 centisecond and credits by -1. NULL and 0
    mean the line is priced by quantity and give NULL.
    """
    a = F.coalesce(_col(aika), F.lit(0))
    per_hour = F.lit(CENTISECONDS_PER_HOUR).cast("decimal(6,0)")
    pos = ((a - 1).cast("decimal(11,0)") / per_hour).cast("decimal(9,5)")
    neg = ((a + 1).cast("decimal(11,0)") / per_hour).cast("decimal(9,5)")
    return F.when(a > 0, pos).when(a < 0, neg)


def each(euros: Column | str, items: Column | str) -> Column:
    """``euros`` divided by ``items``, decimal(32,2) rounded half away from zero.

    Whole-number arithmetic, as a rounded quotient must not be rounded again. No items give NULL.
    """
    e = _col(euros).cast("decimal(28,4)")
    n = F.nullif(_col(items).cast("decimal(19,0)"), F.lit(0).cast("decimal(19,0)")) * 100
    cents = F.call_function("div", 2 * (F.abs(e) * 10000).cast("decimal(32,0)") + n, 2 * n)
    return (F.signum(e).cast("decimal(1,0)") * cents.cast("decimal(19,0)") * F.lit("0.01").cast("decimal(3,2)")).cast("decimal(32,2)")


def line_value(aika: Column | str, lkm: Column | str, hinta: Column | str) -> Column:
    """Euro value of an invoice line, decimal(8,2): hours or quantity times unit price.

    Rounds half away from zero; a value that does not fit decimal(8,2) raises
    an error instead of being silently truncated.
    """
    qty = F.coalesce(billed_hours(aika), _col(lkm).cast("decimal(13,5)"))
    rounded = F.round(qty * _col(hinta), 2)
    limit = F.lit(LINE_VALUE_LIMIT).cast("decimal(8,2)")
    return F.when(
        F.abs(rounded) > limit,
        F.raise_error(F.concat(F.lit("line value out of decimal(8,2) range: "), rounded.cast("string"))),
    ).otherwise(rounded).cast("decimal(8,2)")
