"""Replay historical data through a streaming job to simulate live ingestion."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattmill.streaming.job import StreamJob, read_parquet_stream


def split_backlog_and_last_day(
    df: DataFrame, arrival_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the backlog and the rows from the latest date in ``arrival_col``."""
    last_day = df.agg(F.to_date(F.max(arrival_col))).first()[0]
    is_last_day = F.to_date(arrival_col) >= F.lit(last_day).cast("date")
    return df.filter(~is_last_day | F.isnull(arrival_col)), df.filter(is_last_day)


def replay(
    spark: SparkSession,
    job_factory: Callable[[SparkSession, str], StreamJob],
    base_dir: str,
    inputs: Mapping[str, tuple[DataFrame, str]],
) -> DataFrame:
    """Stream tables through a job in two batches, restarting it in between, and return its result.

    ``inputs`` maps each table name to its DataFrame and arrival time column, in the order the job expects.
    """
    for batch_dfs in zip(
        *[
            split_backlog_and_last_day(df, arrival_col)
            for df, arrival_col in inputs.values()
        ]
    ):
        for table, df in zip(inputs, batch_dfs):
            df.write.mode("append").parquet(f"{base_dir}/inbox/{table}")
        job = job_factory(spark, base_dir)
        job.catch_up(
            *[
                read_parquet_stream(spark, f"{base_dir}/inbox/{table}", table)
                for table in inputs
            ]
        )
    return job.result()
