"""Runnable streaming jobs of (spark, folder): the raw table is read in place as
a stream of files, whatever has arrived is processed, and the query stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from albaran.session import scratch_path
from albaran.sources.tables import load_inputs
from albaran.streaming import staging_stream as SS


def _streamed(spark: SparkSession, folder: str) -> str:
    root = scratch_path(spark, "stream")
    # as a pattern, the table may be one file or a folder of files
    source = f"{folder}/invoice_lines[.]parquet"
    query = SS.start_line_stream(spark, source, load_inputs(spark, folder).sheets, f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return f"{root}/out"


def stream_staging_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Staged lines kept current by the stream."""
    return SS.staging_view(spark, _streamed(spark, folder))


def stream_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue kept current by the stream."""
    return SS.monthly_revenue_view(spark, _streamed(spark, folder))
