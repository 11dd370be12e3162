"""Arithmetic on quantities (doubles) and money (decimals), with consistent null handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TOTAL_TYPE = "decimal(28,2)"
_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark would otherwise sort it above every number."""
    return F.nanvl(value, F.lit(None))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0 of the same type."""
    return F.coalesce(value, F.lit(0))


def at_least_zero(value: Column | str) -> Column:
    """Clip negative values to 0. Null also becomes 0."""
    return F.greatest(value, F.lit(0))


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return zero_if_null(F.sum(value))


def money_total(value: Column | str) -> Column:
    """Sum the values like `total` and cast the result to `MONEY_TOTAL_TYPE`."""
    return total(value).cast(MONEY_TOTAL_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision; null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def divide_if_positive(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision; null unless the denominator is positive."""
    return F.when(denominator > 0, safe_divide(numerator, denominator))


def unit_cost(cogs: Column, quantity: Column) -> Column:
    """Return the cost per unit; null unless both COGS and quantity are positive."""
    return F.when(cogs > 0, divide_if_positive(cogs, quantity))


def normalize_negative_zero(value: Column) -> Column:
    """Convert -0.0 to 0.0, since they print and hash differently. Other values are unchanged."""
    return value + 0.0


def round_half_even(value: Column, digits: int = 0) -> Column:
    """Round a double half to even (banker's rounding): 46.5 rounds to 46."""
    scale = 10.0**digits
    return normalize_negative_zero(
        F.rint(value * scale) / scale if digits else F.rint(value)
    )


def to_cents(amount: Column) -> Column:
    """Convert a monetary amount to integer cents."""
    return (amount.cast(MONEY_TOTAL_TYPE) * 100).cast(_INTEGER_DECIMAL_TYPE)


def divide_half_even(numerator: Column, denominator: Column) -> Column:
    """Divide two integer-valued decimals with exact half-even rounding; null when dividing by 0.

    Plain decimal division keeps as few as six decimal places, which can turn a near tie into a tie.
    """
    dividend = F.abs(numerator)
    divisor = F.abs(denominator)
    remainder = F.try_mod(dividend, divisor)
    quotient = F.try_divide(dividend - remainder, divisor).cast(_INTEGER_DECIMAL_TYPE)
    should_round_up = remainder * 2 + quotient % 2 > divisor
    sign = F.when((numerator < 0) == (denominator < 0), 1).otherwise(-1)
    return (quotient + should_round_up.cast("int")) * sign


def prorate(amount: Column, partial_qty: Column, total_qty: Column) -> Column:
    """Prorate `amount` by `partial_qty / total_qty`, rounding half to even to the nearest cent.

    Exact for quantities with up to nine decimal places.
    """

    def to_fixed_point(quantity: Column) -> Column:
        return (quantity.cast("decimal(27,9)") * 10**9).cast(_INTEGER_DECIMAL_TYPE)

    cents = divide_half_even(
        to_cents(amount) * to_fixed_point(partial_qty), to_fixed_point(total_qty)
    )
    return (cents / 100).cast(MONEY_TOTAL_TYPE)
