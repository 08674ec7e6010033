"""Normalization of labels and column names."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex replacements, applied in order, that turn a stripped, lowercase header into a column name.
NAME_CLEANING_RULES = (("[ .]", "_"), ("[^a-z0-9_]", ""), ("_+", "_"))

# Maps normalized column names to their business names.
RENAMED_COLUMNS = {"weekstatus": "week_status"}


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def title_case(text: Column | str) -> Column:
    """Convert to title case, treating any non-letter as a word boundary.

    ``initcap`` alone only splits words on spaces, and would return ``Light_load``.
    """
    return F.array_join(F.transform(F.split(text, r"(?<=\P{L})"), F.initcap), "")


def relabel(value: Column, labels: Mapping[str, str]) -> Column:
    """Map values to their labels, leaving unmapped values and nulls unchanged."""
    return F.coalesce(
        *[F.when(value == key, label) for key, label in labels.items()], value
    )


def clean_name(header: Column) -> Column:
    """Normalize a column of headers to standard column names: ``CO2(tCO2)`` becomes ``co2tco2``."""
    name = F.lower(strip(header))
    for pattern, replacement in (
        *NAME_CLEANING_RULES,
        *((f"^{old}$", new) for old, new in RENAMED_COLUMNS.items()),
    ):
        name = F.regexp_replace(name, pattern, replacement)
    return name


def clean_schema_name(header: str) -> str:
    """Normalize a schema field name like ``clean_name``, but without applying ``RENAMED_COLUMNS``."""
    name = header.strip().lower()
    for pattern, replacement in NAME_CLEANING_RULES:
        name = re.sub(pattern, replacement, name)
    return name


def sql_literal(value: str) -> str:
    """Escape and quote a string as a Spark SQL literal for view definitions, which cannot be parameterized."""
    return (
        "'" + re.sub(r"['\\{}]", lambda match: f"\\u{ord(match[0]):04x}", value) + "'"
    )


def to_sql_list(values: Iterable[str]) -> str:
    return ", ".join(map(sql_literal, values))


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal with a single JVM call rather than one per element."""
    return F.expr(f"array({to_sql_list(values)})")
