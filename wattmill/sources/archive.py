"""Restore CSV exports archived as table rows to files in a landing folder."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmill.sources.folders import Folder

_FILE_NAME_FORMAT = "%.6s/file_id=%d,meter_id=%d,plant_id=%d,delivered_at=%s.csv"


def restore_exports(exports: DataFrame, folder: str) -> str:
    """Write each row's ``csv_text`` to a file named as ``csv_files`` expects, and return the folder.

    Executors write each file to a temporary path and then move it to a deterministic name, so task retries
    are idempotent. Files are grouped into one subfolder per delivery month. Null text produces an empty file.
    """
    spark = exports.sparkSession
    target_uri = re.sub(r"^s3[an]:", "s3:", Folder(spark, folder).create())

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(target_uri)
        for batch in batches:
            names = batch["name"].to_pylist()
            for month in {name.partition("/")[0] for name in names}:
                filesystem.create_dir(f"{root}/{month}")
            for name, content in zip(names, batch["content"]):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, f"{root}/{name}")
            yield batch.select(["name"])

    delivered_at = F.regexp_replace(
        F.translate(F.col("delivered_at").cast("string"), " ", "T"), "[-:]", ""
    )
    name = F.format_string(
        _FILE_NAME_FORMAT, delivered_at, "file_id", "meter_id", "plant_id", delivered_at
    )
    files = exports.select(
        name.alias("name"), F.coalesce("csv_text", F.lit("")).alias("content")
    )
    files.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()
    return folder
