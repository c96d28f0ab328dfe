"""Shared helpers for starting streaming jobs and storing their micro-batches."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from factorloom.columns import MONTH_KEYS
from factorloom.frames import create_empty_df
from factorloom.sources.months import (
    month_partition_path,
    collect_months,
    read_months,
    write_months,
)


@dataclass(frozen=True)
class StreamJob:
    """Named stream writers, checkpointed under `output`, and a function that reads their result."""

    output: str
    writers: Mapping[str, DataStreamWriter]
    result: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> list[StreamingQuery]:
        """Start or resume with a Spark trigger, such as `processingTime="10 minutes"`."""
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.output}/progress/{name}"
            )
            for name, writer in self.writers.items()
        ]

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the queries, and return the stored result."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()


def append_to(
    df: DataFrame, location: str, partition_cols: Sequence[str] = ()
) -> DataStreamWriter:
    """Append to Parquet through the file sink, whose metadata log gives exactly-once semantics."""
    return (
        df.writeStream.format("parquet")
        .partitionBy(*partition_cols)
        .option("path", location)
    )


def write_running_totals(totals: DataFrame, output: str) -> StreamJob:
    """Overwrite the `totals` table with the complete streaming aggregate on every batch.

    The aggregate's size must be bounded by the number of calendar periods.
    """
    location = f"{output}/totals"
    writer = totals.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: batch_df.write.parquet(location, mode="overwrite")
    )
    return StreamJob(
        output,
        {"totals": writer},
        lambda: read_months(totals.sparkSession, location, totals.schema),
    )


def store_batch_and_read_months(
    batch_df: DataFrame, batch_id: int, location: str, keys: Sequence[str] = MONTH_KEYS
) -> tuple[DataFrame, list[int]]:
    """Store a batch and return all stored rows for the affected months, along with those months.

    Ranks and quantiles need every row of a month, which is too much for a state store. Rows are
    partitioned by year, month and `batch_id`, so a replay overwrites only its own partitions, and
    partitions of unaffected months are never read or listed.
    """
    spark = batch_df.sparkSession
    tagged_df = batch_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    if not (affected_months := collect_months(batch_df, keys)):
        return create_empty_df(spark, tagged_df.schema), affected_months
    write_months(tagged_df, location, [*keys, "batch_id"])
    reader = spark.read.schema(tagged_df.schema).option("basePath", location)
    return (
        reader.parquet(
            *(month_partition_path(location, month, keys) for month in affected_months)
        ),
        affected_months,
    )
