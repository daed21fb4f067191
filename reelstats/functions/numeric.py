"""Numeric column helpers: pandas-style rounding, safe ratios, correlation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rnd(col: Column | str, digits: int) -> Column:
    """Round the way pandas does: scale by 10**digits, round half to even, unscale.

    ``round`` (half up) and ``bround`` (half even on the decimal value) both
    disagree with pandas on some binary doubles; scaling first and using
    ``rint`` reproduces it.  Null stays null.
    """
    scale = float(10**digits)
    c = F.col(col) if isinstance(col, str) else col
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale)


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as double; null when either side is null or ``den`` is 0."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n.cast("double"), d.cast("double"))


def pct_change(new: Column, old: Column, digits: int = 1) -> Column:
    """Percent change from ``old`` to ``new``, rounded; null when ``old`` is null or 0."""
    return rnd(ratio(new - old, old) * F.lit(100.0), digits)


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson r over rows where both are non-null.

    ``corr`` raises DIVIDE_BY_ZERO under ANSI mode when a side is constant;
    the ``regr_*`` moments give the same coefficient and a null instead.
    Fewer than two pairs also give null.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    sxy = F.regr_sxy(yc, xc)
    sxx = F.regr_sxx(yc, xc)
    syy = F.regr_syy(yc, xc)
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def sum_or_zero(col: Column | str) -> Column:
    """Sum of non-null values, 0 when there are none (pandas' empty sum)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0).cast("bigint"))


def _dec(c: Column) -> Column:
    return c.cast("decimal(38,0)")


def round_ratio_half_even(num: Column, den: Column) -> Column:
    """Integer nearest to ``num / den`` (both whole, ``den > 0``), ties to even, exactly.

    Uses floor division with a non-negative remainder, so no floating
    point enters and every engine gives the same answer at a tie.
    """
    n, d = _dec(num), _dec(den)
    r = F.pmod(n, d)
    q = _dec((n - r) / d)
    bump = (
        F.when(r * 2 > d, F.lit(1))
        .when(r * 2 < d, F.lit(0))
        .otherwise(F.pmod(q, F.lit(2)))
    )
    return q + bump


def _scaled(num: Column, den: Column, exponent: int) -> tuple[Column, Column]:
    if exponent >= 0:
        return _dec(num) * F.lit(10**exponent).cast("decimal(38,0)"), den
    return num, _dec(den) * F.lit(10 ** (-exponent)).cast("decimal(38,0)")


def exact_mean(col: Column | str, src_digits: int, out_digits: int, scale_pow: int = 0) -> Column:
    """``rnd(mean(col) * 10**scale_pow, out_digits)`` computed exactly (an aggregate).

    ``col`` holds values already rounded to ``src_digits`` decimals (rates,
    rounded ages, scores), so they are summed as whole numbers and the
    rational mean is rounded half to even without floating-point error.
    A float mean of such values can land a hair either side of an exact
    tie depending on summation order; this form cannot.  Null when no
    value is non-null.
    """
    c = F.col(col) if isinstance(col, str) else col
    whole = F.rint(c * F.lit(float(10**src_digits))).cast("decimal(38,0)")
    total = F.sum(whole)
    n = F.count(c)
    num, den = _scaled(total, n, out_digits + scale_pow - src_digits)
    q = round_ratio_half_even(num, den)
    return F.when(n > 0, q.cast("double") / F.lit(float(10**out_digits)))


def exact_ratio(num: Column, den: Column, out_digits: int, scale_pow: int = 0) -> Column:
    """``rnd(num / den * 10**scale_pow, out_digits)`` for whole numbers, exactly; null at 0."""
    n, d = _scaled(num, den, out_digits + scale_pow)
    q = round_ratio_half_even(n, d)
    return F.when(den > 0, q.cast("double") / F.lit(float(10**out_digits)))


def exact_median(col: Column | str, src_digits: int, out_digits: int, scale_pow: int = 0) -> Column:
    """``rnd(median(col) * 10**scale_pow, out_digits)`` exactly, for values rounded to ``src_digits``.

    The exact median is the middle value or the mean of the two middle
    values; twice it is a whole number of ``10**-src_digits`` units, which
    is recovered from Spark's exact ``median`` and rounded as a ratio.
    """
    c = F.col(col) if isinstance(col, str) else col
    twice = F.rint(F.median(c) * F.lit(2.0 * 10**src_digits)).cast("decimal(38,0)")
    num, den = _scaled(twice, F.lit(2), out_digits + scale_pow - src_digits)
    return round_ratio_half_even(num, den).cast("double") / F.lit(float(10**out_digits))
