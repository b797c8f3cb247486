"""Strict parsing of CSV fields and values.

Spark's CSV reader and casts are permissive: they accept ``1,234.50`` as a number and round off
excess decimal places. Financial controls must not silently coerce data, so these expressions
return null instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from tieout.schemas import DATE, TEXT, TIMESTAMP, LONG

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"\A(?:(?:{_FIELD_PATTERN}),)++\z"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    LONG: r"-?\d+",
    DATE: _DATE_PATTERN,
    TIMESTAMP: rf"{_DATE_PATTERN} \d\d:\d\d:\d\d",
}

# Formatting added by spreadsheets and word processors: currency symbols, bullets, commas, spaces.
_AMOUNT_FORMATTING_CHARS = "$€£•, "


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted, untrimmed fields, or return null if its quoting is malformed."""
    terminated_line = F.concat(line, F.lit(","))
    fields = F.regexp_extract_all(terminated_line, F.lit(f"({_FIELD_PATTERN}),"), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated_line.rlike(_VALID_LINE_PATTERN), F.transform(fields, _unquote)
    )


def join_fields(fields: Column) -> Column:
    """Join fields into a CSV line, quoting where needed. This is the inverse of ``split_fields``."""

    def quote_if_needed(field: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(field.rlike('[",\r\n]'), quoted).otherwise(field)

    return F.array_join(F.transform(fields, quote_if_needed), ",")


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_value(
    text: Column, data_type: DataType, *, subseconds: bool = False
) -> Column:
    """Parse a string as ``data_type``, returning null unless the entire string is a valid value.

    Set ``subseconds`` to allow fractional seconds in timestamps.
    """
    if data_type == TEXT:
        return text
    if isinstance(data_type, DecimalType):
        pattern = rf"-?\d+(?:\.\d{{1,{data_type.scale}}})?"
    else:
        pattern = _TYPE_PATTERNS[data_type]
    if subseconds and data_type == TIMESTAMP:
        pattern += r"(?:\.\d{1,6})?"
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def plain_amount(text: Column) -> Column:
    """Strip formatting characters from an amount and convert accounting parentheses to a minus sign."""
    return F.regexp_replace(
        F.translate(text, _AMOUNT_FORMATTING_CHARS, ""), r"(?s)\A\((.*)\)\z", "-$1"
    )
