"""Arbitrary-precision arithmetic on plain decimal strings. Spark's decimal type is limited to 38 digits.

Numbers are encoded as strings that preserve numeric order and equality. A *digit string* encodes a number in
[0, 1000) as its integer part padded to three digits, followed by its fractional part, with all trailing zeros removed.
For example, ``"0985"`` is 98.5, ``"22"`` is 220, and the empty string is 0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from prospectra.functions.expressions import ColumnOrName, as_column, let

_INTEGER_DIGITS = 3

# Subtraction runs in chunks of this many digits, so that each chunk fits in a 64-bit integer.
_DIGITS_PER_CHUNK = 18


def order_key(number: ColumnOrName) -> Column:
    """Return a string sort key that preserves numeric order for any sign and magnitude."""
    integer_part, fraction = _split_significant_digits(number)
    magnitude_key = F.concat(
        F.lpad(F.length(integer_part), 10, "0"), integer_part, fraction
    )
    # The tilde sorts after every digit, so a negative number with extra decimal places sorts before its prefix.
    negative_key = F.concat(
        F.lit("-"), F.translate(magnitude_key, "0123456789", "9876543210"), F.lit("~")
    )
    return F.when(_is_negative(number), negative_key).otherwise(magnitude_key)


def to_digits(number: ColumnOrName) -> Column:
    """Encode a number as a digit string, or return null if it is outside [0, 1000)."""
    integer_part, fraction = _split_significant_digits(number)
    digits = F.rtrim(
        F.concat(F.lpad(integer_part, _INTEGER_DIGITS, "0"), fraction), F.lit("0")
    )
    return F.when(
        (F.length(integer_part) <= _INTEGER_DIGITS) & ~_is_negative(number), digits
    )


def literal_digits(number: int) -> Column:
    """Encode an integer constant as a digit string literal."""
    return F.lit(str(number).zfill(_INTEGER_DIGITS).rstrip("0"))


def digits_to_double(digits: ColumnOrName) -> Column:
    """Convert a digit string to the nearest double."""
    return F.concat(F.lit("0."), digits, F.lit(f"0e{_INTEGER_DIGITS}")).cast("double")


def distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the absolute difference of two non-null digit strings, as a digit string."""
    high = F.greatest(left, right)
    low = F.least(left, right)

    def subtract_chunk(start: Column) -> Column:
        minuend, subtrahend = (
            F.rpad(
                F.substring(operand, start, _DIGITS_PER_CHUNK), _DIGITS_PER_CHUNK, "0"
            ).cast("long")
            for operand in (high, low)
        )
        borrow = (
            F.substr(high, start + _DIGITS_PER_CHUNK)
            < F.substr(low, start + _DIGITS_PER_CHUNK)
        ).cast("long")
        return F.lpad(
            F.pmod(minuend - subtrahend - borrow, F.lit(10**_DIGITS_PER_CHUNK)),
            _DIGITS_PER_CHUNK,
            "0",
        )

    chunk_starts = F.sequence(
        F.lit(1),
        F.greatest(F.length(left), F.length(right), F.lit(1)),
        F.lit(_DIGITS_PER_CHUNK),
    )
    return F.rtrim(
        F.array_join(F.transform(chunk_starts, subtract_chunk), ""), F.lit("0")
    )


def add_decimals(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Add two digit strings. The sum must not exceed 999."""
    sum_complement = let(
        distance(literal_digits(999), left),
        lambda complement: distance(complement, right),
    )
    return let(
        sum_complement, lambda complement: distance(literal_digits(999), complement)
    )


def _split_significant_digits(number: ColumnOrName) -> tuple[Column, Column]:
    """Return the integer part without leading zeros and the fractional part without trailing zeros."""
    integer_part, fraction = (
        F.split_part(F.ltrim(number, F.lit("+-0")), F.lit("."), F.lit(part))
        for part in (1, 2)
    )
    return integer_part, F.rtrim(fraction, F.lit("0"))


def _is_negative(number: ColumnOrName) -> Column:
    return as_column(number).startswith("-") & (F.ltrim(number, F.lit("-0.")) != "")
