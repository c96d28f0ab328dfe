"""Read input tables by name from a data directory (`<name>.parquet`), or from any path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, LongType, StructType

from factorloom.columns import panel_schema
from factorloom.frames import require_columns
from factorloom.functions.values import quoted
from factorloom.sources.csv_files import scan_csv
from factorloom.sources.storage import checkpoint, exists


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a named table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a named table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw security-month panel from a data directory."""
    return read_table(spark, data_dir, "stock_panel")


def _is_csv(spark: SparkSession, path: str) -> bool:
    return ".csv" in path.rpartition("/")[2] or exists(spark, f"{path}/*.csv*")


def read_input(
    spark: SparkSession, path: str, schema: StructType, parse_once: bool = False
) -> DataFrame:
    """Read the `schema` columns from Parquet or a CSV with a header; fail if one is missing.

    With `parse_once`, parsed CSV rows are checkpointed for jobs that scan them more than once.
    """
    if _is_csv(spark, path):
        parsed_df = scan_csv(spark, path, schema)
        return checkpoint(parsed_df) if parse_once else parsed_df
    df = spark.read.parquet(path)
    require_columns(df.columns, schema.names, path)
    return df.selectExpr(*map(quoted, schema.names))


def read_any_panel(
    spark: SparkSession, path: str, id_type: DataType = LongType()
) -> DataFrame:
    """Read a panel with any factor columns from Parquet, or CSV with a header and `id_type` IDs."""
    if not _is_csv(spark, path):
        return spark.read.parquet(path)
    columns = spark.read.csv(path, header=True).columns
    return scan_csv(spark, path, panel_schema(columns, id_type))


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive in a directory, or read a single file as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a plain path to a single file but accepts a glob that matches it.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")
