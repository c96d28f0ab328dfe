"""CSV files with headers: lossless round trips, and permissive parsing of external files."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from factorloom.columns import ROW_KEYS
from factorloom.frames import broadcast_if_small, require_columns
from factorloom.functions.parsing import parse_as
from factorloom.functions.values import quoted, text
from factorloom.sources.storage import checkpoint

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Nulls are written as empty fields and empty strings as "". Spark's reader distinguishes them only
# with a non-empty `nullValue`, so use two Unicode noncharacters that are never written to a file.
_NULL_MARKER = "\ufdd0\ufdd1"

_SPLIT_ENTRY_BYTES = 1024


def write_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str | Column] = (),
    folders: Sequence[str] = (),
    compression: str | None = None,
) -> None:
    """Write CSV with headers, partitioned by the `folders` columns and optionally sorted across files."""
    if order_by:
        # The final sort key lets many rows with equal keys be spread across several files.
        tagged_df = df.withColumn("source_partition", F.spark_partition_id())
        df = tagged_df.orderBy(*folders, *order_by, "source_partition").drop(
            "source_partition"
        )
    writer = df.write.partitionBy(*folders).options(**_CSV_OPTIONS)
    writer.csv(path, mode="overwrite", compression=compression)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv` losslessly.

    Only strings can contain line breaks, so files without string columns remain splittable.
    """
    has_strings = any(isinstance(field.dataType, StringType) for field in schema)
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=has_strings, nullValue=_NULL_MARKER
    )
    return reader.csv(path, schema).selectExpr(*map(quoted, schema.names))


def _cast_field_sql(field: StructField, is_key: bool) -> str:
    trimmed_sql = f"trim({quoted(field.name)})"
    parsed_sql = parse_as(trimmed_sql, field.dataType)
    error_sql = f"raise_error(concat({text(f'Unreadable {field.name} in CSV: ')}, {trimmed_sql}))"
    return (
        f"coalesce({parsed_sql}, if({trimmed_sql} != '', {error_sql}, NULL))"
        if is_key
        else parsed_sql
    )


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Collection[str] = ROW_KEYS,
    exact_text: bool = False,
) -> DataFrame:
    """Read the `schema` columns by name from any CSV with a header; fail if one is missing.

    Fields are read as strings and then parsed, since schema inference would turn the issue code
    `01` and the date `20150131` into integers. Malformed values become null, except in `keys`,
    where they fail the job. With `exact_text`, strings keep their whitespace and line breaks and
    `""` is distinct from null, but files are no longer splittable.
    """
    reader = spark.read.options(
        multiLine=exact_text, nullValue=_NULL_MARKER if exact_text else ""
    )
    raw_df = reader.csv(path, header=True, escape='"', enforceSchema=False)
    require_columns(raw_df.columns, schema.names, path)
    return raw_df.selectExpr(
        *(
            (
                quoted(field.name)
                if exact_text and isinstance(field.dataType, StringType)
                else f"{_cast_field_sql(field, field.name in keys)} AS {quoted(field.name)}"
            )
            for field in schema
        )
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as (`file_id`, `line_no`, `line`) rows, where `file_id` is the file path.

    Large files are read in multiple splits. The first pass counts the lines per split, and the
    second offsets line numbers by the total of earlier splits, so no task has to read a whole file.
    """
    split_keys = ["file_id", "split_start"]
    lines_df = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS read_order",
        "value AS line",
    )
    cumulative_window = Window.partitionBy("file_id").orderBy("split_start")
    first_line_no = F.sum("lines").over(cumulative_window) - F.col("lines") + 1
    offsets_df = checkpoint(
        lines_df.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.min("read_order").alias("first_read"))
        .select(*split_keys, (first_line_no - F.col("first_read")).alias("shift"))
    )
    offsets_df = broadcast_if_small(offsets_df, offsets_df.count() * _SPLIT_ENTRY_BYTES)
    return lines_df.join(offsets_df, split_keys).selectExpr(
        "file_id", "read_order + shift AS line_no", "line"
    )


def write_report(df: DataFrame, path: str, *order_by: str | Column) -> None:
    """Write a small table (bounded by feature, model or month count) as one sorted CSV file."""
    write_csv(df.repartition(1).sortWithinPartitions(*order_by), path)
