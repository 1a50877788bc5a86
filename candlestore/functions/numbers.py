"""SQL expressions for parsing, dividing, rounding and formatting numbers."""

from __future__ import annotations

from collections.abc import Iterable

# Allows only decimal notation characters and requires a digit. Spark's cast validates their order,
# but on its own it would also accept 1d and hexadecimal, and throw internally on every blank field.
NUMBER_PATTERN = r"^[-+.\s]*\d[-+.\deE\s]*$"
# Doubles below this magnitude have an integer part that fits in a bigint.
BIGINT_RANGE = "9e18"


def is_finite(value: str) -> str:
    """Check whether a value is finite: false for NaN and infinity, null for null."""
    return f"(abs({value}) < double('inf'))"


def all_finite(values: Iterable[str]) -> str:
    return "(" + " AND ".join(is_finite(value) for value in values) + ")"


def finite_or_null(value: str) -> str:
    return f"if({is_finite(value)}, {value}, NULL)"


def parse_number(text: str) -> str:
    """Parse a string as a double, returning null if it is blank, malformed or out of range."""
    return finite_or_null(
        f"if({text} RLIKE r'{NUMBER_PATTERN}', try_cast({text} AS double), NULL)"
    )


def parse_amount(text: str) -> str:
    """Parse a string like `parse_number`, but treat a blank string as zero."""
    return rf"coalesce({parse_number(text)}, if({text} RLIKE r'^\s*+$', 0D, NULL))"


def safe_divide(dividend: str, divisor: str) -> str:
    """Return the quotient, or null if the divisor is zero or null."""
    return f"try_divide({dividend}, {divisor})"


def _fraction_units(value: str, decimals: int) -> str:
    """Return the fractional part of |value| in units of 10^-decimals, rounded half up from its exact binary value.

    Multiplying by the scale can create a false tie: 2.675 is stored as 2.67499..., but multiplying by 100
    gives 267.5. To avoid this, the fraction is split into its leading 24 bits and the remainder. Both
    products are exact, so their sum shows whether the true value is above or below the midpoint.
    """
    if not 1 <= decimals <= 9:
        raise ValueError("decimals must be between 1 and 9")
    scale = f"1e{decimals}"
    magnitude = f"least(abs({value}), {BIGINT_RANGE})"
    fraction = f"({magnitude} - floor({magnitude}))"
    high_bits = f"double(float({fraction}))"
    floor_units = f"floor({fraction} * {scale})"
    midpoint_diff = f"({high_bits} * {scale} - ({floor_units} + 0.5D)) + ({fraction} - {high_bits}) * {scale}"
    return f"({floor_units} + double({midpoint_diff} >= 0))"


def round_fixed(value: str, decimals: int) -> str:
    """Round the exact binary value half away from zero: at two decimals, 1.005 gives 1.0 and 0.125 gives 0.13."""
    scale = f"1e{decimals}"
    rounded = f"signum({value}) * (floor(abs({value})) * {scale} + {_fraction_units(value, decimals)}) / {scale}"
    return f"if(abs({value}) * {scale} < {2**53}, {rounded}, {value})"


def format_fixed(value: str, decimals: int) -> str:
    """Format a value in fixed-point notation, never scientific, with the same rounding as `round_fixed`."""
    # Adding the scale zero-pads the fractional digits after a leading 1, which becomes 2 if rounding carries.
    padded_fraction = f"({_fraction_units(value, decimals)} + 1e{decimals})"
    abs_with_carry = f"(abs({value}) + double({padded_fraction} = 2e{decimals}))"
    integer_part = f"if({abs_with_carry} < {BIGINT_RANGE}, string(floor({abs_with_carry})), format_number({abs_with_carry}, '0'))"
    return f"concat(if({value} < 0, '-', ''), {integer_part}, '.', substring(string(floor({padded_fraction})), 2))"
