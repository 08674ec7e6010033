"""Parse CSV export lines into readings, validation results and per-file reports.

A file is *valid* if its normalized column names are unique, non-empty and include the seven required
columns, no line has more fields than the header, and every timestamp and number is parseable or missing.
Otherwise the whole file is rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.config import DEFAULT_RULES, Rules
from wattmill.distributed.sequences import compute_time_gaps
from wattmill.distributed.skew import join_lookup
from wattmill.functions import clock, fields, text
from wattmill.functions.numbers import TOLERANCE
from wattmill.operators.quality import is_weekday_mismatch
from wattmill.operators.selection import filter_not_null
from wattmill.operators.summaries import TIME_ATTRIBUTES
from wattmill.session import run_in_parallel
from wattmill.sources.csv_files import FILE_COLUMNS, read_lines
from wattmill.sources.tables import LABEL_COLUMNS, NUMBER_COLUMNS, SOURCE_COLUMNS
from wattmill.workspace import materialize

REQUIRED_NAMES = ("date", *NUMBER_COLUMNS, *LABEL_COLUMNS)

# Columns that the fact view, the measures and the load preview add to stored readings.
_RESERVED_NAMES = (*TIME_ATTRIBUTES, "shift_period", "side", "place")


def parse_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse each line into typed ``SOURCE_COLUMNS``, an ``extra_columns`` map and any validation error (``problem``).

    Aggregate or materialize the result before filtering it. Otherwise predicate pushdown makes Spark split
    the line again for each field that the filter references.
    """
    return _build_line_parser(keep)(lines)


def parse_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all files in a folder like ``parse_lines``, building the parser's many expressions while headers are read."""
    lines, parse = run_in_parallel(
        spark, lambda: read_lines(spark, folder), _build_line_parser
    )
    return parse(lines)


def _build_line_parser(keep: Sequence[str] = ()) -> Callable[[DataFrame], DataFrame]:
    header_names = F.col("names")
    raw_columns = {f"raw_{name}": _get_field(name) for name in REQUIRED_NAMES}
    columns_to_validate = {"date": "reading_ts"} | {
        name: name for name in NUMBER_COLUMNS
    }
    typed_columns = (
        {"reading_ts": fields.read_time(F.col("raw_date"))}
        | {name: fields.read_number(F.col(f"raw_{name}")) for name in NUMBER_COLUMNS}
        | {name: fields.read_label(F.col(f"raw_{name}")) for name in LABEL_COLUMNS}
    )
    line_error = F.when(
        F.size("fields") > F.size(header_names), "more fields than the header has"
    )
    for name, column in columns_to_validate.items():
        field = F.col(f"raw_{name}")
        line_error = line_error.when(
            fields.is_unparseable(field, F.col(column)),
            F.concat(F.lit(f"unreadable {name}: "), field),
        )
    error = F.coalesce(
        F.when(F.col("line_number") == 1, _header_problem(header_names)),
        F.concat(
            F.lit("line "), F.col("line_number").cast("string"), F.lit(": "), line_error
        ),
    )
    output_columns = [
        *FILE_COLUMNS,
        "line_number",
        F.isnotnull("fields").alias("is_data"),
        *SOURCE_COLUMNS,
        _extra_columns(header_names).alias("extra_columns"),
        error.alias("problem"),
        *keep,
    ]
    return (
        lambda lines: lines.withColumns(raw_columns)
        .withColumns(typed_columns)
        .select(output_columns)
    )


def defect_kind() -> Column:
    """Classify a line's ``problem`` as empty, header, surplus_fields, unreadable_time or unreadable_number."""
    error = F.col("problem")
    return (
        F.when(error == "no header", "empty")
        .when(~error.startswith("line "), "header")
        .when(error.rlike(r"^line \d+: more fields"), "surplus_fields")
        .when(error.rlike(r"^line \d+: unreadable date"), "unreadable_time")
        .otherwise("unreadable_number")
    )


def _get_field(name: Column | str) -> Column:
    return F.get("fields", F.array_position("names", name).cast("int") - 1)


def _header_problem(header_names: Column) -> Column:
    missing_names = F.array_except(
        text.string_array_literal(REQUIRED_NAMES), header_names
    )
    return (
        F.when(header_names.isNull(), "no header")
        .when(F.array_contains(header_names, ""), "a column has no usable name")
        .when(
            F.size(F.array_distinct(header_names)) < F.size(header_names),
            "two columns have the same clean name",
        )
        .when(
            F.size(missing_names) > 0,
            F.concat(F.lit("missing columns: "), F.array_join(missing_names, ", ")),
        )
    )


def _extra_columns(header_names: Column) -> Column:
    extra_names = F.array_except(
        header_names, text.string_array_literal(REQUIRED_NAMES)
    )
    values = F.transform(extra_names, lambda name: fields.read_text(_get_field(name)))
    return F.when(
        F.size(header_names) > len(REQUIRED_NAMES),
        F.map_from_arrays(extra_names, values),
    )


def find_rejected_files(parsed: DataFrame) -> DataFrame:
    """Return each invalid file with its first validation error as the ``reason``."""
    return (
        filter_not_null(parsed, "problem")
        .groupBy(*FILE_COLUMNS)
        .agg(F.min_by("problem", "line_number").alias("reason"))
    )


def get_data_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("is_data").drop("file_name", "is_data", "problem")


def get_valid_readings(parsed: DataFrame, rejected_files: DataFrame) -> DataFrame:
    """Return the data lines of all files that are not in the stored output of ``find_rejected_files``."""
    return join_lookup(
        get_data_lines(parsed),
        rejected_files.select("file_id"),
        ["file_id"],
        "left_anti",
    )


def fingerprint_files(lines: DataFrame) -> DataFrame:
    """Compute a ``fingerprint`` of each file's exact text, independent of its input splits.

    The fingerprint sums a 120-bit cryptographic hash of each numbered line, so no task needs a whole file.
    """
    digest = F.sha2(F.concat_ws(":", "file_bytes", "line_number", "line"), 256)
    hash_sums = [
        F.sum(F.conv(F.substring("digest", start, 15), 16, 10).cast("decimal(28,0)"))
        for start in (1, 16)
    ]
    return (
        lines.withColumn("digest", digest)
        .groupBy("file_id")
        .agg(F.concat_ws("-", *hash_sums).alias("fingerprint"))
    )


def inferred_type(field: Column, condition: Column) -> Column:
    """Aggregate to the narrowest of bigint, double and string that holds ``field`` on all rows matching ``condition``.

    An integer column with a missing value is inferred as double, as DataFrame libraries would read it.
    """
    type_rank = (
        F.when(fields.parse_integer(field).isNotNull(), 0)
        .when(fields.is_missing(field) | fields.read_number(field).isNotNull(), 1)
        .otherwise(2)
    )
    return F.lit(["bigint", "double", "string"])[
        F.coalesce(F.max(F.when(condition, type_rank)), F.lit(2))
    ]


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer the type and count the missing values of each column in each valid file."""
    field, is_data = F.col("field"), F.col("is_data")
    return (
        parse_lines(lines, keep=["names", "fields"])
        .select(
            "file_id",
            "is_data",
            "problem",
            "fields",
            F.posexplode("names").alias("place", "column_name"),
        )
        .withColumn("field", F.get("fields", "place"))
        .groupBy(
            "file_id", (F.col("place") + 1).alias("column_position"), "column_name"
        )
        .agg(
            inferred_type(field, is_data).alias("inferred_type"),
            F.count_if(is_data & fields.is_missing(field)).alias("missing_fields"),
            F.count("problem").alias("problems"),
        )
        .filter("problems = 0")
        .drop("problems")
    )


def infer_extra_column_types(parsed: DataFrame) -> dict[str, str]:
    """Infer the narrowest type of each extra column across valid files, without waiting for ``find_rejected_files``."""
    extra_fields = parsed.selectExpr(
        "file_id", "is_data", "problem", "explode(extra_columns) AS (name, field)"
    )
    data_type = F.when(
        F.bool_or("is_data"), inferred_type(F.col("field"), F.col("is_data"))
    )
    types_by_file = extra_fields.groupBy("file_id", "name").agg(
        data_type.alias("kind"), F.count("problem").alias("problems")
    )
    # The type names sort alphabetically from narrowest to widest, so max picks the widest.
    return dict(
        types_by_file.filter("problems = 0")
        .groupBy("name")
        .agg(F.max("kind"))
        .dropna()
        .collect()
    )


def promote_extra_columns(
    readings: DataFrame, column_types: Mapping[str, str]
) -> DataFrame:
    """Flatten the ``extra_columns`` map into any number of columns, typed as given by ``infer_extra_column_types``.

    A name already used by the readings, the fact view or a report becomes ``extra__<name>``. Normalized names never
    contain a double underscore, so the prefixed name cannot collide.
    """
    used_names = {*readings.columns, *_RESERVED_NAMES}
    promoted_columns = [
        f"CAST(try_element_at(extra_columns, '{name}') AS {column_types[name]}) AS `{'extra__' * (name in used_names)}{name}`"
        for name in sorted(column_types)
    ]
    return readings.selectExpr("* EXCEPT (extra_columns)", *promoted_columns)


def summarize_file_quality(
    parsed: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report each valid file's time range and counts of rows, nulls, duplicates, weekday mismatches and irregular gaps."""
    null_count = sum(F.isnull(column).cast("int") for column in SOURCE_COLUMNS)
    line_count = F.col("lines")
    file_metrics = (
        parsed.groupBy("file_id", *SOURCE_COLUMNS)
        .agg(F.count_if("is_data").alias("lines"), F.count("problem").alias("problems"))
        .groupBy("file_id")
        .agg(
            F.sum(line_count).alias("row_count"),
            F.sum(line_count * null_count).alias("null_fields"),
            F.sum(F.greatest(line_count - 1, F.lit(0))).alias("duplicate_rows"),
            F.sum(line_count * is_weekday_mismatch().cast("int")).alias(
                "weekday_mismatches"
            ),
            F.min("reading_ts").alias("first_ts"),
            F.max("reading_ts").alias("last_ts"),
            F.sum("problems").alias("problems"),
        )
        .filter("problems = 0")
    )
    irregular_gaps = (
        compute_time_gaps(parsed, ["file_id"], "reading_ts", rules.interval_minutes)
        .filter(F.col("gap") != clock.minutes_interval(rules.interval_minutes))
        .groupBy("file_id")
        .agg(F.sum("occurrences").alias("irregular_gaps"))
    )
    count_columns = [
        "row_count",
        "null_fields",
        "duplicate_rows",
        "weekday_mismatches",
        "irregular_gaps",
    ]
    report = file_metrics.join(irregular_gaps, "file_id", "left").fillna(
        0, "irregular_gaps"
    )
    return report.select("file_id", *count_columns, "first_ts", "last_ts")


def reconcile(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the lines of each valid file that have no timestamp, are missing from ``stored``, match it or differ.

    To avoid a many-to-many join on meter and timestamp, stored usage is aggregated to a min and max
    per bin, with bins twice as wide as the tolerance. Each line joins only to its own bin and the two
    adjacent ones. Null usage maps to the NaN bin, since Spark joins treat NaN as equal to itself.
    """
    join_key = ["meter_id", "reading_ts"]
    usage = F.col("usage_kwh")
    usage_bin = F.coalesce(F.rint(usage / (2 * TOLERANCE)), F.lit(float("nan")))
    line_counts = materialize(
        parsed.groupBy("file_id", *join_key, "usage_kwh").agg(
            F.count_if("is_data").alias("lines"), F.count("problem").alias("problems")
        )
    )
    meter_day = ["meter_id", F.to_date("reading_ts").alias("day")]
    exported_days = line_counts.select(*meter_day).distinct()
    stored_bins = (
        join_lookup(
            stored.select(*meter_day, "reading_ts", usage),
            exported_days,
            ["meter_id", "day"],
            "left_semi",
        )
        .groupBy(*join_key, usage_bin.alias("cell"))
        .agg(
            F.min(usage).alias("low"),
            F.max(usage).alias("high"),
            F.lit(True).alias("found"),
        )
    )
    within_tolerance = (
        F.least(F.abs(usage - F.col("low")), F.abs(usage - F.col("high"))) <= TOLERANCE
    )
    compared = (
        line_counts.join(
            stored_bins.select(*join_key, F.lit(True).alias("stored")).distinct(),
            join_key,
            "left",
        )
        .withColumn("cell", F.explode(F.array(usage_bin - 1, usage_bin, usage_bin + 1)))
        .join(stored_bins, [*join_key, "cell"], "left")
        .groupBy(*line_counts.columns, F.isnotnull("stored").alias("stored"))
        .agg(
            (
                F.count_if(F.col("found") & (usage.isNull() | within_tolerance)) > 0
            ).alias("matches")
        )
    )
    count_conditions = {
        "line_count": F.lit(True),
        "untimed_lines": F.isnull("reading_ts"),
        "absent_lines": F.isnotnull("reading_ts") & ~F.col("stored"),
        "matching_lines": F.col("matches"),
        "differing_lines": F.col("stored") & ~F.col("matches"),
    }
    counts = [
        F.sum(F.col("lines") * condition.cast("int")).alias(name)
        for name, condition in count_conditions.items()
    ]
    file_counts = compared.groupBy("file_id", "meter_id").agg(
        *counts, F.sum("problems").alias("problems")
    )
    return file_counts.filter("problems = 0").drop("problems")
