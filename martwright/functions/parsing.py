"""Strict parsers for amounts, integers, timestamps and JSON objects in string columns.

Every parser returns null for invalid input and never fails a job. Spark's casts are more lenient
than the export format (they accept '2024-1-5' and non-ASCII digits) and are slow on invalid
values, so the format is validated with a regex first.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    length,
    lit,
    md5,
    regexp_extract,
    size,
    timestamp_add,
    unix_micros,
    when,
)

from martwright.functions.columns import ColumnOrName, as_column
from martwright.functions.dates import timestamp_ntz_literal
from martwright.functions.text import trimmed

AMOUNT_TYPE = "decimal(18,4)"

_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_EXPONENT = r"[eE][+-]?([0-9]++)"
_INTEGER = r"[+-]?[0-9]++"
_TIME = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{3})?)?"
)
_PADDING = r"\p{IsWhite_Space}*+"
_ZONE_SUFFIX = r"(Z|UTC|[+-][0-9]{2}:[0-9]{2})\z"


def _read(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    """Cast text that matches the pattern, trying the common case that needs no trimming first."""
    text = as_column(text)
    is_exact_match = text.rlike(rf"^{pattern}\z")
    is_padded_match = text.rlike(rf"^{_PADDING}{pattern}{_PADDING}\z")
    return (
        when(is_exact_match, text)
        .when(is_padded_match, trimmed(text))
        .try_cast(data_type)
    )


def amount(text: ColumnOrName) -> Column:
    """Parse a decimal number, rounding half up to four places.

    Rescaling 1e-999999999 would exhaust executor resources, so exponents far larger than the digit
    count are short-circuited: a negative one yields 0, and a positive one overflows to null.
    """
    text = as_column(text)
    exponent = regexp_extract(text, _EXPONENT, 1).try_cast("double")
    normalized = (
        when(text.rlike("^[^1-9]*[eE]"), "0")
        .when(exponent > length(text) + 20, when(text.rlike("[eE]-"), "0"))
        .otherwise(trimmed(text))
    )
    is_plain_decimal = text.rlike(rf"^{_DECIMAL}\z")
    is_parseable = text.rlike(rf"^{_PADDING}{_DECIMAL}(?:{_EXPONENT})?{_PADDING}\z")
    return (
        when(is_plain_decimal, text)
        .when(is_parseable, normalized)
        .try_cast(AMOUNT_TYPE)
    )


def integer(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer."""
    return _read(text, _INTEGER, "bigint")


def timestamp(text: ColumnOrName) -> Column:
    """Parse a valid 'yyyy-MM-dd[ HH:mm:ss[.SSS]]' string as ``timestamp_ntz``."""
    return _read(text, _TIME, "timestamp_ntz")


def is_time_after(text: ColumnOrName, cutoff: datetime) -> Column:
    """Return true where the text is a valid timestamp strictly after the cutoff.

    Timestamps sort lexicographically, so strings from '0' up to the cutoff date are excluded
    without parsing. That predicate is pushed down to Parquet to skip row groups with only old rows.
    """
    text = as_column(text)
    is_candidate = (text >= cutoff.date().isoformat()) | (text < "0")
    return is_candidate & (timestamp(text) > timestamp_ntz_literal(cutoff))


def utc_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp as ``timestamp_ntz`` in UTC, assuming UTC if it has no time zone."""
    text = as_column(text)
    micros = unix_micros(text.try_cast("timestamp"))
    utc_time = timestamp_add(
        "MICROSECOND", micros, timestamp_ntz_literal(datetime(1970, 1, 1))
    )
    return when(text.rlike(_ZONE_SUFFIX), utc_time).otherwise(
        text.try_cast("timestamp_ntz")
    )


def json_object(text: ColumnOrName) -> Column:
    """Parse exactly one complete JSON object into a map of strings.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped
    in a two-element array ending in a sentinel: the text's own hash, which the input cannot forge.
    """
    digest = md5(text)
    wrapped = concat(lit("["), text, lit(',{"end":"'), digest, lit('"}]'))
    parsed = from_json(
        wrapped, "array<map<string,string>>", {"allowSingleQuotes": "false"}
    )

    def is_single_object(elements: Column) -> Column:
        return (size(elements) == 2) & (get(elements, 1)["end"] == digest)

    return get(get(F.filter(array(parsed), is_single_object), 0), 0)
