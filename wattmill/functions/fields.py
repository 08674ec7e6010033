"""Parsers for timestamps, numbers and labels in raw text fields.

A field is *missing* (null, empty or a marker such as ``NA``), *valid*, or *unparseable*. The ``read_*``
functions return null for both missing and unparseable fields; ``is_unparseable`` distinguishes them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattmill.functions import clock, text

# Null markers written by spreadsheets and DataFrame libraries.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Fast path: a lookup gives the same result as full normalization and skips the regexes for nearly all rows.
_COMMON_LABELS = (
    "Weekday",
    "Weekend",
    "Light_Load",
    "Medium_Load",
    "Maximum_Load",
    *clock.ENGLISH_DAY_NAMES,
)

_TIMESTAMP_PATTERN = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d?)\z"
_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def is_missing(field: Column) -> Column:
    return F.array_contains(
        text.string_array_literal(MISSING_MARKERS), F.coalesce(field, F.lit(""))
    )


def is_unparseable(field: Column, parsed_value: Column) -> Column:
    """Check whether ``parsed_value`` is null even though ``field`` is not missing."""
    return parsed_value.isNull() & ~is_missing(field)


def read_time(field: Column) -> Column:
    """Parse ``day/month/year hour:minute`` as ``timestamp_ntz``. Leading zeros are optional."""
    year_first = F.regexp_replace(field, _TIMESTAMP_PATTERN, "$3-$2-$1 $4")
    return F.when(field.rlike(_TIMESTAMP_PATTERN), year_first.try_cast("timestamp_ntz"))


def read_number(field: Column) -> Column:
    """Parse a finite decimal number. A plain cast would also accept ``Infinity``, ``5d`` and hexadecimal."""
    parsed_value = field.try_cast("double")
    return F.when(
        field.rlike(_NUMBER_PATTERN) & (F.abs(parsed_value) < float("inf")),
        parsed_value,
    )


def parse_integer(field: Column) -> Column:
    """Parse a 64-bit integer, rejecting decimal points and exponents."""
    return F.when(field.rlike(_INTEGER_PATTERN), field.try_cast("long"))


def read_text(field: Column) -> Column:
    return F.when(~is_missing(field), field)


def read_label(field: Column) -> Column:
    """Normalize a category label to its canonical form: ``' LIGHT_load'`` becomes ``'Light_Load'``."""
    map_entries = ", ".join(f"'{label.lower()}', '{label}'" for label in _COMMON_LABELS)
    common_label = F.try_element_at(
        F.expr(f"map({map_entries})"), F.lower(F.trim(field))
    )
    return F.coalesce(common_label, text.title_case(text.strip(read_text(field))))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )
