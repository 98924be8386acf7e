"""Scalar and aggregate column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Divisions use ``try_divide`` so that a zero divisor gives NULL
under ANSI mode instead of failing the query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lenient_int(c: Column | str, to: str = "int") -> Column:
    """Read a value as an integer the forgiving way.

    Text is parsed as a decimal number and truncated toward zero, so ``'4'``,
    ``'4.0'`` and ``'4.7'`` give 4 and ``'-4.7'`` gives -4. Empty text, ``'NA'``,
    unreadable text and values outside the range of ``to`` (``int`` or
    ``bigint``) give NULL instead of an error. Parsing goes through an exact
    decimal, so large ``bigint`` keys keep every digit. Further decimals are cut
    off first, as the decimal type would round them up.
    """
    col = F.col(c) if isinstance(c, str) else c
    text = F.regexp_replace(col.cast("string"), r"^(\s*[+-]?\d*\.\d{9})\d+(\s*)$", "$1$2")
    return text.try_cast("decimal(38,9)").try_cast(to)


def count_where(pred: Column) -> Column:
    """Number of rows where ``pred`` is true; a NULL predicate does not count.

    Always 0 rather than NULL when nothing matches.
    """
    return F.count_if(F.coalesce(pred, F.lit(False)))


def sum_or_null(c: Column | str) -> Column:
    """Plain SQL ``sum``: skips NULLs, NULL when every input is NULL."""
    return F.sum(c)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0 or either side is NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def half_up(c: Column, places: int) -> Column:
    """Round half up to ``places`` decimals on the value's shortest decimal form.

    Spark's ``round`` on a double rounds the decimal text of the value, so
    ``17727 / 60`` (295.45) becomes 295.5.
    """
    return F.round(c, places)


def strike_rate(runs: Column, balls: Column) -> Column:
    """Runs per 100 legal balls, computed as ``runs / balls * 100`` in that order."""
    return F.try_multiply(ratio(runs, balls), F.lit(100.0))


def economy(runs: Column, balls: Column) -> Column:
    """Runs conceded per six legal balls, computed as ``runs / (balls / 6)``."""
    return ratio(runs, F.try_divide(balls.cast("double"), F.lit(6.0)))


def per_match(runs: Column, matches: Column) -> Column:
    """Runs per match, ``runs / matches`` in double."""
    return ratio(runs, matches)


def python_round_1(x: Column) -> Column:
    """Round a double to one decimal as Python's ``round(x, 1)`` does.

    Python rounds the exact binary value with ties to even: 7.25 gives 7.2 and
    320.15 (stored just below) gives 320.1, where Spark's ``bround`` would give
    320.2. With ``f = floor(10x)`` the decision is the sign of ``20x - (2f+1)``;
    it is computed as ``(16x - (2f+1)) + 4x``. Scaling by 16 and 4 is exact and
    the subtraction is exact because both terms lie within a factor of two, so
    the single rounding of the final sum cannot change its sign.
    """
    f = F.floor(x * F.lit(10.0)).cast("double")
    e = (x * F.lit(16.0) - (f * F.lit(2.0) + F.lit(1.0))) + x * F.lit(4.0)
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(e > 0, (f + F.lit(1.0)) / F.lit(10.0))
        .when(e < 0, f / F.lit(10.0))
        .otherwise((f + F.pmod(f, F.lit(2.0))) / F.lit(10.0))
    )
