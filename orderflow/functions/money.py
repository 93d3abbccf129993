"""Money arithmetic.

Tables store amounts as doubles, but floating-point sums depend on row order and lose cent precision as they grow.
Calculations therefore use an exact amount, a struct of two fields that sum to the value: ``fits``, a decimal with
scale 6, and ``outsize``, a double for overflow values of more than 21 digits, which have no cent precision to lose.
NaN and infinite values are treated as missing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, when

from orderflow.functions.basic import as_column, is_finite

# This precision allows multiplication by any 32-bit quantity without overflow.
_DECIMAL, _OUTSIZE_FROM = "decimal(27,6)", 1e21


def from_parts(decimal_part: Column | str, overflow_part: Column | str) -> Column:
    """Build an exact amount from its decimal and overflow parts."""
    return struct(
        as_column(decimal_part).alias("fits"), as_column(overflow_part).alias("outsize")
    )


def to_exact_amount(value: Column | str) -> Column:
    """Convert a double to an exact amount. Both fields are null if the value is missing."""
    value = as_column(value)
    in_range = F.abs(value) < _OUTSIZE_FROM
    finite = is_finite(value)
    return from_parts(
        when(in_range, value.try_cast(_DECIMAL)).when(finite, 0),
        when(in_range, 0.0).when(finite, value),
    )


def multiply_amount(amount: Column | str, multiplier: Column | str) -> Column:
    """Multiply an exact amount by an integer."""
    amount = as_column(amount)
    multiplier = as_column(multiplier)
    return from_parts(amount["fits"] * multiplier, amount["outsize"] * multiplier)


def exact_product(quantity: Column | str, price: Column | str) -> Column:
    """Multiply quantity by the price at six decimal places, without rounding the result."""
    return multiply_amount(to_exact_amount(price), quantity)


def subtract_amounts(amount: Column | str, other: Column | str) -> Column:
    """Subtract one exact amount from another."""
    amount = as_column(amount)
    other = as_column(other)
    return from_parts(
        amount["fits"] - other["fits"], amount["outsize"] - other["outsize"]
    )


def total(amount: Column | str) -> Column:
    """Sum the exact amounts in a group. Both fields are null if there are no values."""
    amount = as_column(amount)
    return from_parts(F.sum(amount["fits"]), F.sum(amount["outsize"]))


def round_amount(amount: Column | str) -> Column:
    """Round an exact amount to cents, with ties rounded away from zero."""
    amount = as_column(amount)
    return from_parts(F.round(amount["fits"], 2), amount["outsize"])


def to_double(amount: Column | str) -> Column:
    """Convert an exact amount to a double."""
    amount = as_column(amount)
    return amount["fits"].cast("double") + amount["outsize"]


def to_cents(amount: Column | str) -> Column:
    """Round an exact amount to cents and convert it to a double."""
    amount = as_column(amount)
    return F.round(amount["fits"], 2).cast("double") + amount["outsize"]


def cents_or_zero(amount: Column | str) -> Column:
    """Apply ``to_cents``, returning 0 for a missing amount."""
    return coalesce(to_cents(amount), lit(0.0))


def money_total(value: Column | str) -> Column:
    """Sum the doubles in a group exactly, then round once to cents; null if there are no values."""
    return to_cents(total(to_exact_amount(value)))


def line_amount(quantity: Column | str, price: Column | str) -> Column:
    """Return quantity times price, rounded to cents; null if either is null or not finite."""
    quantity = as_column(quantity)
    price = as_column(price)
    rounded_amount = F.round(quantity * price.try_cast(_DECIMAL), 2).cast("double")
    return coalesce(rounded_amount, when(is_finite(price), quantity * price))
