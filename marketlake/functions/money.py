"""Sums, ratios and rounding whose results do not depend on how rows are partitioned."""

from __future__ import annotations

# Digits beyond this many decimal places are treated as floating-point error.
_SIGNIFICANT_PLACES = 9
_RELATIVE_EPSILON = "1e-15D"
_LARGEST_IN_CENTS = "9e13D"


def exact_sum(amount: str) -> str:
    """Sum a double column with decimal accuracy, returning null if there are no non-null values.

    A plain `sum` depends on the order of addition, so equal revenues may not compare equal. Whole cents sum
    exactly in a double up to 2**53 and cannot overflow, at half the cost of Spark's high-precision decimals.
    Fractional cents and amounts too large for cent precision are summed separately. The combined result is
    rounded only if the change is within floating-point tolerance, so no significant digits are lost.
    """
    cents = f"if(abs({amount}) < {_LARGEST_IN_CENTS}, rint(({amount}) * 100), ({amount}) * 0)"
    base_sum = f"sum({cents}) / 100"
    residual_sum = f"sum(({amount}) - {cents} / 100)"
    combined = f"({base_sum} + {residual_sum})"
    rounded = f"round({combined}, {_SIGNIFICANT_PLACES})"
    return f"if({residual_sum} != 0 AND abs({rounded} - {combined}) <= {_RELATIVE_EPSILON} * abs({combined}), {rounded}, {combined})"


def total(amount: str) -> str:
    """Like `exact_sum`, but return 0 if there are no non-null values."""
    return f"coalesce({exact_sum(amount)}, 0)"


def mean(amount: str) -> str:
    """Return the mean of the non-null amounts, or null if there are none."""
    return safe_divide(exact_sum(amount), f"count({amount})")


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two values, returning null if the denominator is 0."""
    return f"try_divide({numerator}, {denominator})"


def percentage(numerator: str, denominator: str) -> str:
    """Return the ratio as a percentage, rounded to two decimal places."""
    return round_half_even(safe_divide(f"100 * ({numerator})", denominator))


def round_half_up(value: str) -> str:
    """Round to two decimal places, with ties away from zero. Floating-point results like x.xx4999... count as ties."""
    return f"round(round({value}, {_SIGNIFICANT_PLACES}), 2)"


def round_half_even(value: str) -> str:
    """Round to two decimal places, with ties to even (banker's rounding)."""
    return f"bround(round({value}, {_SIGNIFICANT_PLACES}), 2)"
