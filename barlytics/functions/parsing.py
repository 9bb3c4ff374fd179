"""Strict parsing of strings into typed values. Invalid input returns null instead of raising.

Spark's built-in casts are too permissive for raw data: they accept `2024` as a date and `1d` or
`inf` as numbers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from barlytics import schemas

_DATE_FRAGMENT = r"(?!0000)\d{4}-\d\d-\d\d"
_DATE_PATTERN = rf"\A{_DATE_FRAGMENT}\z"
_TIMESTAMP_PATTERN = rf"\A{_DATE_FRAGMENT} \d\d:\d\d:\d\d\z"
_FRACTIONAL_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_FRAGMENT}[ T]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?\z"
)
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
# With these characters excluded, the cast accepts only decimal numbers.
_NON_DECIMAL_PATTERN = r"[^-+.0-9eE]"

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_UNCLOSED_QUOTE_PATTERN = r'"[^",]*+(?:""[^",]*+)*+,'
_FIELD_PATTERN = rf"{_QUOTED_FIELD_PATTERN}(?=,)|(?!{_UNCLOSED_QUOTE_PATTERN})[^,]*+"


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast(schemas.DATE))


def parse_timestamp(text: Column) -> Column:
    """Parse a yyyy-MM-dd HH:mm:ss timestamp without a time zone."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(schemas.TIMESTAMP))


def parse_fine_timestamp(text: Column) -> Column:
    """Parse a timestamp with up to six fractional-second digits and a space or T separator."""
    return F.when(
        text.rlike(_FRACTIONAL_TIMESTAMP_PATTERN), text.try_cast(schemas.TIMESTAMP)
    )


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent."""
    number = F.when(~text.rlike(_NON_DECIMAL_PATTERN), text.try_cast(schemas.NUMBER))
    # The modulo only changes infinite values, to NaN. An explicit check would parse the text twice.
    return nan_to_null(number % float("inf"))


def parse_count(text: Column) -> Column:
    """Parse a number as an integer, truncating any fractional part, so `12.0` becomes 12."""
    integer = text.try_cast(schemas.COUNT)
    return F.when(text.rlike(_INTEGER_PATTERN), integer).otherwise(
        parse_number(text).try_cast(schemas.COUNT)
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as one of the bar schema's data types. Empty strings always become null."""
    if data_type == schemas.TEXT:
        return F.when(text != "", text)
    parsers = {
        schemas.DATE: parse_date,
        schemas.TIMESTAMP: parse_timestamp,
        schemas.NUMBER: parse_number,
        schemas.COUNT: parse_count,
    }
    return parsers[data_type](text)


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than every number."""
    return F.nanvl(number, F.lit(None).cast(schemas.NUMBER))


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, or return null if it has an unclosed quote.

    Double quotes may enclose a whole field, with inner quotes doubled. Other quotes are literal,
    unless one opens a field and is not closed within it. `from_csv` is unsuitable: it needs the
    field count in advance, and it repairs unclosed quotes.
    """
    terminated = F.concat(line, F.lit(","))
    well_formed = terminated.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)*+\z")
    fields = F.transform(
        F.regexp_extract_all(terminated, F.lit(f"({_FIELD_PATTERN}),")), _unquote
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(well_formed, fields)


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z")
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
