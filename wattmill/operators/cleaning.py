"""Standardize column names, parse raw feed records into typed readings, and encode labels."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmill.distributed.ordering import with_row_number
from wattmill.distributed.skew import fits_broadcast, join_lookup
from wattmill.functions import fields, text
from wattmill.operators.selection import filter_not_null
from wattmill.sources.tables import LABEL_COLUMNS, SOURCE_COLUMNS

# Raw feed column -> (typed column name, parser).
_FEED_FIELDS = {
    "date_text": ("reading_ts", fields.read_time),
    "usage_text": ("usage_kwh", fields.read_number),
    "power_factor_text": ("lagging_current_power_factor", fields.read_number),
    "co2_text": ("co2tco2", fields.read_number),
}


def standardize_columns(
    df: DataFrame, renames: Mapping[str, str] = text.RENAMED_COLUMNS
) -> DataFrame:
    """Normalize column names, then apply ``renames``. Raise ``ValueError`` on empty or duplicate names."""
    normalized_names = [text.clean_schema_name(column) for column in df.columns]
    names = [renames.get(name, name) for name in normalized_names]
    name_counts = Counter(names)
    invalid_cols = [
        column
        for column, name in zip(df.columns, names)
        if not name or name_counts[name] > 1
    ]
    if invalid_cols:
        raise ValueError(
            f"these columns have empty or colliding clean names: {invalid_cols}"
        )
    return df.toDF(*names)


def parse_timestamps(df: DataFrame, column: str = "date") -> DataFrame:
    """Parse day-first timestamps into ``reading_ts``. Missing values become null; malformed ones fail the job."""
    raw_value = F.col(column)
    parse_error = F.when(
        ~fields.is_missing(raw_value),
        F.raise_error(F.format_string("unreadable time '%s'", raw_value)),
    )
    return df.withColumn(
        column, F.coalesce(fields.read_time(raw_value), parse_error)
    ).withColumnRenamed(column, "reading_ts")


def normalize_labels(
    df: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    return df.withColumns(
        {column: fields.read_label(F.col(column)) for column in columns}
    )


def count_label_spellings(
    df: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Return each raw label value changed by normalization, with its normalized value and row count."""
    label_counts = df.groupBy(*columns).count()
    return (
        label_counts.unpivot("count", list(columns), "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(
            fields.read_label(F.col("raw_value")).alias("clean_value"),
            F.sum("count").alias("records"),
        )
        .filter("raw_value IS DISTINCT FROM clean_value")
    )


def clean_records(feed: DataFrame, strict: bool = False) -> DataFrame:
    """Return typed readings for records whose timestamp and numeric fields are all parseable or missing.

    With ``strict``, an unparseable timestamp fails the job instead of leaving the record for quarantine.
    """
    record = F.struct(
        "record_id", "meter_id", "plant_id", *SOURCE_COLUMNS, "arrived_at"
    )
    # Filter with a generator, because predicate pushdown would make Spark parse every field again.
    return normalize_labels(
        _parse_feed_fields(feed, strict).select(
            F.inline(F.when(F.col("readable"), F.array(record)))
        )
    )


def rejected_records(
    feed: DataFrame, need_time: bool = False, strict: bool = False
) -> DataFrame:
    """Return the distinct raw records dropped by ``clean_records``, with an ``unreadable`` map of invalid fields.

    With ``need_time``, records with a missing timestamp are also rejected; their map may be empty.
    """
    error_map = F.create_map(
        *[
            part
            for raw_col in _FEED_FIELDS
            for part in (F.lit(raw_col), f"unreadable_{raw_col}")
        ]
    )
    return (
        _parse_feed_fields(feed, strict)
        .filter("NOT readable OR reading_ts IS NULL" if need_time else "NOT readable")
        .distinct()
        .select(
            *feed.columns,
            F.map_filter(error_map, lambda _, raw_value: raw_value.isNotNull()).alias(
                "unreadable"
            ),
        )
    )


def _parse_feed_fields(feed: DataFrame, strict: bool) -> DataFrame:
    """Add typed columns, the raw text of each unparseable field, and a row-level ``readable`` flag."""
    parsed_df = feed.withColumns(
        {
            typed_col: parse(F.col(raw_col))
            for raw_col, (typed_col, parse) in _FEED_FIELDS.items()
        }
    )
    error_exprs = {raw_col: F.col(raw_col) for raw_col in _FEED_FIELDS}
    if strict:
        message = F.format_string(
            "record %d has the unreadable time '%s'", "record_id", "date_text"
        )
        error_exprs["date_text"] = F.raise_error(message).cast("string")
    error_cols = {
        f"unreadable_{raw_col}": F.when(
            fields.is_unparseable(F.col(raw_col), F.col(typed_col)),
            error_exprs[raw_col],
        )
        for raw_col, (typed_col, _) in _FEED_FIELDS.items()
    }
    return parsed_df.withColumns(error_cols).withColumn(
        "readable", F.isnull(F.coalesce(*error_cols))
    )


def build_category_codes(
    df: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Assign a zero-based ``code`` to each ``label_value`` per ``column_name``, in code point order."""
    labels = (
        df.select(*columns)
        .distinct()
        .unpivot([], list(columns), "column_name", "label_value")
    )
    numbered = with_row_number(
        filter_not_null(labels, "label_value").distinct(),
        ["column_name"],
        ["label_value"],
        "code",
    )
    return numbered.withColumn("code", F.col("code") - 1)


def encode_labels(
    df: DataFrame, codes: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Replace each label column with ``<column>_code`` from a stored code table. Unmatched labels get -1."""
    can_broadcast = fits_broadcast(codes)
    for column in columns:
        lookup = codes.filter(F.col("column_name") == column).select(
            F.col("label_value").alias(column), "code"
        )
        df = join_lookup(df, lookup, [column], "left", can_broadcast)
        df = df.withColumn(f"{column}_code", F.coalesce("code", F.lit(-1))).drop(
            column, "code"
        )
    return df


def decode_labels(
    df: DataFrame, codes: DataFrame, columns: Sequence[str] = LABEL_COLUMNS
) -> DataFrame:
    """Restore label columns from their codes, reversing ``encode_labels``."""
    can_broadcast = fits_broadcast(codes)
    for column in columns:
        join_key = f"{column}_code"
        lookup = codes.filter(F.col("column_name") == column).select(
            F.col("code").alias(join_key), F.col("label_value").alias(column)
        )
        df = join_lookup(df, lookup, [join_key], "left", can_broadcast).drop(join_key)
    return df
