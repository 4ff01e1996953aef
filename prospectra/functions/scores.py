"""Parsing and validation of numeric strings, admission scores and score histories."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from prospectra.functions.decimals import literal_digits, to_digits
from prospectra.functions.expressions import ColumnOrName, as_column, let
from prospectra.functions.text import SPACES, strip, extract_full_match
from prospectra.layout import STANDARD_RULES

MIN_SCORE, MAX_SCORE = 0, 220
CUTOFF_FIELD = "last_oriented_score_2024"

_NUMBER = r"[+-]?[0-9]+(?:\.[0-9]+)?"

# Detects out-of-range values that pass the range check only because casting to double rounds them to a boundary.
_ROUNDED_INTO_RANGE = rf"(?:-[0.]*+|{MAX_SCORE}\.0*+)[1-9]"


def extract_number_text(text: ColumnOrName) -> Column:
    """Return the stripped text if it is a plain decimal number in ASCII digits, otherwise null."""
    return _extract_number_before(text, "")


def number(text: ColumnOrName) -> Column:
    """Parse the text as a double. Decimal commas, exponents, ``NaN`` and non-ASCII digits yield null."""
    return extract_number_text(text).cast("double")


def rate(text: ColumnOrName) -> Column:
    """Parse a number with an optional percent sign as a double, e.g. ``87 %`` yields 87."""
    return _extract_number_before(text, f"{SPACES}%?").cast("double")


def _extract_number_before(text: ColumnOrName, suffix: str) -> Column:
    return F.nullif(
        F.regexp_extract(text, rf"\A{SPACES}({_NUMBER}){suffix}{SPACES}\z", 1),
        F.lit(""),
    )


def parse_capacity(capacity: ColumnOrName = "capacity_2025") -> Column:
    """Parse the capacity as a number of seats. Return null unless the stripped value is one to nine ASCII digits."""
    return extract_full_match(strip(capacity), "[0-9]{1,9}").cast("long")


def in_score_range(score: ColumnOrName) -> Column:
    """Check whether a number is within the valid admission score range."""
    return as_column(score).between(MIN_SCORE, MAX_SCORE)


def is_valid_score_text(
    text: ColumnOrName, parsed_value: ColumnOrName | None = None
) -> Column:
    """Check whether the text is a valid score at full precision. ``parsed_value`` is its precomputed :func:`number`."""
    is_valid = in_score_range(
        number(text) if parsed_value is None else parsed_value
    ) & ~as_column(text).rlike(_ROUNDED_INTO_RANGE)
    return F.coalesce(is_valid, F.lit(False))


def is_score_year(year: ColumnOrName, years: range = STANDARD_RULES.years) -> Column:
    """Check whether the text exactly matches one of the years covered by the catalogue."""
    return as_column(year).rlike(rf"\A(?:{'|'.join(map(str, years))})\z")


def exact_score(text: ColumnOrName) -> Column:
    """Parse a score as an exact digit string (see :mod:`prospectra.functions.decimals`), or null if it is invalid."""
    return let(
        let(extract_number_text(text), to_digits),
        lambda digits: F.when(digits <= literal_digits(MAX_SCORE), digits),
    )


def is_valid_entry(
    year: ColumnOrName, score: ColumnOrName, years: range = STANDARD_RULES.years
) -> Column:
    """Check whether a history entry has a valid score and a year in ``years``."""
    return F.coalesce(
        is_score_year(year, years) & is_valid_score_text(score), F.lit(False)
    )


def parse_valid_history(
    history: ColumnOrName, years: range = STANDARD_RULES.years
) -> Column:
    """Parse the valid entries of a year-to-score map into an array of numeric (``year``, ``score``), oldest first."""
    valid_entries = F.filter(
        F.map_entries(history),
        lambda entry: is_valid_entry(entry["key"], entry["value"], years),
    )
    parsed_entries = F.transform(
        valid_entries,
        lambda entry: F.struct(
            entry["key"].try_cast("int").alias("year"),
            number(entry["value"]).alias("score"),
        ),
    )
    return F.sort_array(F.coalesce(parsed_entries, F.array()))


def format_history(history: ColumnOrName) -> Column:
    """Format a year-to-score map as ``year=score;year=score`` in ascending year order. A null map yields null."""
    entries = F.transform(
        F.sort_array(F.map_entries(history)),
        lambda entry: F.concat_ws("", entry["key"], F.lit("="), entry["value"]),
    )
    return F.array_join(entries, ";")
