"""String trimming, case conversion and search helpers."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    ifnull,
    initcap,
    lit,
    lower,
    nullif,
    regexp_replace,
)

from martwright.functions.columns import ColumnOrName, any_of

# Code points with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))
NOT_AVAILABLE = "N/A"

_NON_LETTER = r"([^\p{L}\p{M}])"


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def trimmed_or_null(text: ColumnOrName) -> Column:
    """Trim the text, returning null if the result is empty."""
    return empty_as_null(trimmed(text))


def empty_as_null(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def null_as_empty(text: ColumnOrName) -> Column:
    return ifnull(text, lit(""))


def title_case(text: ColumnOrName) -> Column:
    """Every run of letters capitalised, so that 'silver/BLACK' becomes 'Silver/Black'.

    ``initcap`` only starts a word after a space, so one is lent to every non-letter and taken
    back afterwards.
    """
    spaced = regexp_replace(text, _NON_LETTER, "$1 ")
    return regexp_replace(initcap(spaced), f"{_NON_LETTER} ", "$1")


def standard_color(text: ColumnOrName) -> Column:
    """Trim and title-case a color, normalizing null, blank and 'na' to 'N/A'."""
    return regexp_replace(
        title_case(trimmed(null_as_empty(text))), r"^(Na)?\z", NOT_AVAILABLE
    )


def contains_term(column_names: Iterable[str], term: str) -> Column:
    """Return true where any column contains the trimmed term as a case-insensitive substring."""
    substring = lower(lit(term.strip(WHITESPACE)))
    return any_of(
        lower(col(name).cast("string")).contains(substring) for name in column_names
    )
