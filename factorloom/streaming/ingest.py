"""Streaming ingestion of CSV lines."""

from pyspark.sql import DataFrame

from factorloom.columns import CORE_SCHEMA, MONTH_KEYS
from factorloom.operators.records import parse_valid_records, get_rejected_lines
from factorloom.sources.months import read_months
from factorloom.streaming.runner import StreamJob, append_to


def ingest_stream(lines: DataFrame, output: str) -> StreamJob:
    """Parse numbered lines into `panel`, partitioned by month; append rejects to `quarantine`."""
    panel_path = f"{output}/panel"
    writers = {
        "panel": append_to(parse_valid_records(lines), panel_path, MONTH_KEYS),
        "quarantine": append_to(get_rejected_lines(lines), f"{output}/quarantine"),
    }
    return StreamJob(
        output,
        writers,
        lambda: read_months(lines.sparkSession, panel_path, CORE_SCHEMA),
    )
