"""Write a stream to a ``Table`` with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tenderlake import schemas
from tenderlake.sources.table import Table


@dataclass(frozen=True)
class StreamConfig:
    """The checkpoint location, on shared storage, and trigger interval of a stream.

    ``every`` is a processing-time interval such as ``"1 minute"``. If it is omitted, the stream
    processes all available input and then stops.
    """

    checkpoint: str
    every: str | None = None


def read_input_stream(
    spark: SparkSession, path: str, table_name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream the Parquet files under ``path`` using the schema of the named input table."""
    reader = spark.readStream.schema(schemas.TABLES[table_name])
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(
        path, recursiveFileLookup=True
    )


def start(
    stream_df: DataFrame,
    target: Table,
    config: StreamConfig,
    write_batch: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, label)`` for each micro-batch.

    ``write_batch`` must commit to ``target`` under that label. After a crash Spark replays the last
    batch, which may already be committed. If its label is found in the table, the write is skipped.
    """

    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        label = f"{query_id}-{batch_id}"
        if target.find(label) is None:
            write_batch(batch_df, label)
        else:
            # Aggregation state is only updated when the batch is computed, so force evaluation.
            batch_df.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(write_idempotently)
        .outputMode(output_mode)
        .option("checkpointLocation", config.checkpoint)
        .trigger(**trigger)
        .start()
    )
