"""Read CSV exports as numbered lines, each paired with its own file's header.

Spark's CSV reader applies one header to a whole folder by position, but exports differ in column
spelling, order and count. Files are therefore read as text, and columns are resolved by name per file.
The same reader handles files of any size, compressed or not, in batch or streaming mode:
files are split like any other input, and their lines are joined to their header.

File metadata is parsed from ``key=value`` segments anywhere in the path, for example
``plant_id=7/meter_id=50001,file_id=12,delivered_at=20180301T060000.csv``. All keys are optional: meter and
plant default to 0, and ``file_id`` to a hash of the path. A file with no lines, such as a
zero-byte file, is detected from the file listing and read as one empty line.

Functions that return *lines* produce one row per line, including empty lines, with the
``FILE_COLUMNS``, ``file_bytes``, the normalized header ``names``, ``line_number``, the raw ``line``,
and its parsed ``fields``, which are null unless it is a data line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wattmill.distributed.skew import BROADCAST_BYTES_KEY, join_lookup, get_int_config
from wattmill.functions import fields, text
from wattmill.session import small_splits
from wattmill.workspace import materialize

FILE_COLUMNS = ("file_id", "meter_id", "plant_id", "delivered_at", "file_name")

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_NO_SPLIT = -1


class ExportFolder:
    """A single export file or all files under a folder, listed recursively once at construction."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._scan = scan_splits(spark.read, folder)

    def files(self) -> DataFrame:
        """Return the ``FILE_COLUMNS`` of each file, using only the file listing."""
        return _with_file_columns(_get_input_paths(self._scan)).select(*FILE_COLUMNS)

    def lines(self, only: Column | None = None) -> DataFrame:
        """Read the files' lines. ``only`` is a predicate on the ``FILE_COLUMNS``; non-matching files are not opened."""
        scan, paths = self._scan, _get_input_paths(self._scan)
        if only is not None:
            scan, paths = (
                _with_file_columns(df).filter(only).select(df.columns)
                for df in (scan, paths)
            )
        return read_split_lines(_with_fixed_splits(scan), paths)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ExportFolder(spark, folder).lines()


def scan_splits(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read a folder as text in batch or streaming mode, tagging each line with its source file and ``split``."""
    return (
        reader.options(lineSep="\n", recursiveFileLookup=True)
        .text(folder)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_size").alias("file_bytes"),
            F.col("_metadata.file_block_start").alias("split"),
        )
    )


def read_split_lines(scan: DataFrame, paths: DataFrame) -> DataFrame:
    """Return the lines of a ``scan_splits`` result, given each file's ``path``.

    Split boundaries must be fixed, as they are in a micro-batch. A first pass finds each split's line
    count and first non-empty line, which determine each file's header and each split's starting line
    number. Lines are joined to this metadata by split rather than by file, so a huge file does not cause skew.
    """
    spark = scan.sparkSession
    scan = scan.withColumn("serial", F.monotonically_increasing_id())
    splits = materialize(_build_split_metadata(scan, paths))
    row_bytes = F.octet_length(
        F.concat_ws(",", "path", "file_name", "names")
    ) + 16 * len(splits.columns)
    lookup_bytes = splits.agg(F.sum(row_bytes)).first()[0] or 0
    can_broadcast = lookup_bytes <= get_int_config(spark, BROADCAST_BYTES_KEY)
    empty_lines = splits.filter(F.col("split") == _NO_SPLIT).select(
        "path", "split", F.lit("").alias("line")
    )
    lines = scan.unionByName(empty_lines, allowMissingColumns=True)
    lines = join_lookup(
        lines, splits, ["path", "split"], small=can_broadcast, counted_in="lines"
    )
    return _with_fields(
        lines.withColumn("line_number", F.expr("coalesce(serial + to_line_number, 1)"))
    )


def _build_split_metadata(scan: DataFrame, paths: DataFrame) -> DataFrame:
    """Return each split's file metadata, header and line offset. A file with no lines gets one ``_NO_SPLIT`` row."""
    non_empty_line = F.when(
        _strip_carriage_returns(F.col("line")) != "", F.struct("serial", "line")
    )
    window = Window.partitionBy(_normalize_path("path"))
    line_offset = (
        F.sum("lines").over(window.orderBy("split"))
        - F.col("lines")
        - F.col("first_serial")
        + 1
    )
    header_candidate = F.struct(
        (F.col("opening.serial") + F.col("to_line_number")).alias("number"),
        "opening.line",
    )
    splits = (
        scan.groupBy("path", "split")
        .agg(
            F.count("*").alias("lines"),
            F.min("serial").alias("first_serial"),
            F.min(non_empty_line).alias("opening"),
        )
        .unionByName(paths, allowMissingColumns=True)
        .withColumns(
            {
                "to_line_number": line_offset,
                "splits": F.count("split").over(window),
                "uri": F.col("path"),
            }
        )
        .withColumn(
            "header",
            F.min(F.when(F.isnotnull("opening"), header_candidate)).over(window),
        )
        .filter("split IS NOT NULL OR splits = 0")
        .fillna(_NO_SPLIT, "split")
    )
    return _with_file_columns(splits).select(
        F.col("uri").alias("path"),
        *("split", *FILE_COLUMNS, "lines", "to_line_number"),
        F.col("header.number").alias("header_number"),
        _clean_names(_strip_carriage_returns(F.col("header.line"))).alias("names"),
    )


def read_archive_lines(exports: DataFrame) -> DataFrame:
    """Return the lines of archived files whose full contents are stored in ``csv_text``."""
    exports_with_size = exports.withColumn(
        "file_bytes", F.octet_length("csv_text").cast("long")
    )
    return _explode_lines(exports_with_size, F.coalesce("csv_text", F.lit("")))


def read_archive_headers(exports: DataFrame) -> DataFrame:
    """Return each archived file's header fields with normalized names, flagging empty or colliding names."""
    raw_headers = exports.select(
        "file_id",
        fields.split_csv_line(_extract_header(F.col("csv_text"))).alias("raw"),
    )
    headers = raw_headers.select(
        "file_id", F.posexplode("raw").alias("place", "raw_name")
    ).select(
        "file_id",
        (F.col("place") + 1).alias("column_position"),
        "raw_name",
        text.clean_name(F.col("raw_name")).alias("clean_name"),
    )
    name_count = F.count("*").over(Window.partitionBy("file_id", "clean_name"))
    return headers.withColumn(
        "problem",
        F.when(F.col("clean_name") == "", "empty").when(name_count > 1, "collision"),
    )


def _normalize_path(uri_col: str) -> Column:
    """Normalize URIs without a host, which Spark reports with either one slash or three."""
    return F.replace(uri_col, F.lit(":///"), F.lit(":/")).alias("path")


def _get_input_paths(scan: DataFrame) -> DataFrame:
    """Return the ``path`` of each file in the scan's existing listing, keeping the data in the JVM."""
    spark = scan.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    paths_dataset = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).toDF("path")


def _with_fixed_splits(scan: DataFrame) -> DataFrame:
    """Plan the scan once to pin its splits. Spark sizes splits by available cores, which can change between passes."""
    spark = scan.sparkSession
    with small_splits(spark):
        return DataFrame(
            spark._jsparkSession.createDataFrame(scan._jdf.rdd(), scan._jdf.schema()),
            spark,
        )


def _with_file_columns(paths: DataFrame) -> DataFrame:
    return paths.withColumn("path", _normalize_path("path")).select(
        "*", *_parse_file_columns()
    )


def _parse_file_columns() -> list[Column]:
    """Parse the ``FILE_COLUMNS`` from the ``path`` column."""

    def extract_value(key: str, pattern: str = r"-?\d+") -> Column:
        return F.regexp_extract("path", rf"[/,]{key}=({pattern})", 1)

    raw_timestamp = extract_value("delivered_at", r"\d{8}T\d{6}(?:\.\d+)?")
    delivered_at = F.regexp_replace(
        raw_timestamp, "(....)(..)(..)T(..)(..)", "$1-$2-$3 $4:$5:"
    )
    return [
        F.coalesce(extract_value("file_id").try_cast("long"), F.xxhash64("path")).alias(
            "file_id"
        ),
        F.coalesce(extract_value("meter_id").try_cast("long"), F.lit(0)).alias(
            "meter_id"
        ),
        F.coalesce(extract_value("plant_id").try_cast("long"), F.lit(0)).alias(
            "plant_id"
        ),
        delivered_at.try_cast("timestamp_ntz").alias("delivered_at"),
        F.substring_index("path", "/", -1).alias("file_name"),
    ]


def _explode_lines(files: DataFrame, csv_text: Column) -> DataFrame:
    leading_blanks = F.regexp_extract(
        csv_text, rf"\A{_BYTE_ORDER_MARK}?+((?:\r?\n)*+)", 1
    )
    files_with_headers = files.select(
        *FILE_COLUMNS,
        "file_bytes",
        (F.regexp_count(leading_blanks, F.lit("\n")) + 1).alias("header_number"),
        _clean_names(_extract_header(csv_text)).alias("names"),
        F.regexp_replace(csv_text, rf"\A{_BYTE_ORDER_MARK}", "").alias("text"),
    )
    exploded = files_with_headers.select(
        "*", F.posexplode(F.split("text", "\n")).alias("place", "line")
    )
    return _with_fields(
        exploded.withColumn("line_number", F.col("place").cast("long") + 1)
    )


def _extract_header(csv_text: Column) -> Column:
    first_line = F.regexp_extract(
        csv_text, rf"\A{_BYTE_ORDER_MARK}?+(?:\r?\n)*+([^\r\n]*+)", 1
    )
    return F.nullif(first_line, F.lit(""))


def _strip_carriage_returns(line: Column) -> Column:
    return F.replace(line, F.lit("\r"))


def _clean_names(header: Column) -> Column:
    return F.transform(fields.split_csv_line(header), text.clean_name)


def _with_fields(lines: DataFrame) -> DataFrame:
    content = F.col("content")
    is_data = (F.col("line_number") > F.col("header_number")) & (content != "")
    return lines.withColumn("content", _strip_carriage_returns(F.col("line"))).select(
        *FILE_COLUMNS,
        "file_bytes",
        "names",
        "line_number",
        "line",
        F.when(is_data, fields.split_csv_line(content)).alias("fields"),
    )
