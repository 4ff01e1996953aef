"""Whitespace handling, missing-value detection and Arabic name normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from prospectra.functions.expressions import ColumnOrName, as_column

# Every character with the Unicode White_Space property.
_UNICODE_SPACE_CODE_POINTS = (
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(map(chr, _UNICODE_SPACE_CODE_POINTS))

# Regex equivalents: exactly one whitespace character, and zero or more.
SPACE = r"\p{IsWhite_Space}"
SPACES = f"{SPACE}*+"

# Normalize letters that are used interchangeably: three alef variants to bare alef, and alef maqsura to ya.
LETTER_NORMALIZATION_MAP = {"آ": "ا", "أ": "ا", "إ": "ا", "ى": "ي"}
TATWEEL = "\N{ARABIC TATWEEL}"

UNKNOWN = "Unknown"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def squeeze(text: ColumnOrName) -> Column:
    """Strip the text and collapse each run of whitespace to a single space."""
    return F.trim(F.regexp_replace(text, f"{SPACE}+", " "))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return F.coalesce(F.ltrim(text, F.lit(WHITE_SPACE)), F.lit("")) == ""


def is_filled(text: ColumnOrName) -> Column:
    """Check that the text is not null, empty or a single dash. Whitespace counts as a value."""
    return F.isnotnull(F.nullif(F.nullif(text, F.lit("")), F.lit("-")))


def is_stated(text: ColumnOrName) -> Column:
    """Check that the stripped text is not null, empty or a single dash."""
    return F.regexp_like(
        F.coalesce(text, F.lit("")), F.lit(rf"\A(?!{SPACES}-?{SPACES}\z)")
    )


def null_if_blank(text: ColumnOrName) -> Column:
    """Replace blank or dash-only text with null, leaving other values unchanged."""
    return F.when(is_stated(text), as_column(text))


def unknown_if_blank(text: ColumnOrName) -> Column:
    """Replace null, blank or dash-only text with ``Unknown``, leaving other values unchanged."""
    return F.coalesce(null_if_blank(text), F.lit(UNKNOWN))


def name_key(name: ColumnOrName) -> Column:
    """Build a matching key for a name by removing whitespace and tatweel and normalizing alef and ya variants."""
    return F.translate(
        name,
        "".join(LETTER_NORMALIZATION_MAP) + TATWEEL + WHITE_SPACE,
        "".join(LETTER_NORMALIZATION_MAP.values()),
    )


def truncate_text(text: ColumnOrName, width: int) -> Column:
    """Truncate the text for display, replacing anything beyond ``width`` characters with ``...``."""
    truncated = F.concat(F.substring(text, 1, width), F.lit("..."))
    return F.when(F.length(text) > width, truncated).otherwise(as_column(text))


def extract_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Return the text if it fully matches the pattern, otherwise null."""
    return F.regexp_substr(text, F.lit(rf"\A(?:{pattern})\z"))
