"""Parquet datasets partitioned as `year=Y/month=M`."""

from collections.abc import Callable, Iterable, Sequence
from itertools import groupby

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factorloom.columns import EXPORT_COL, PARTITION_KEYS, MONTH_KEYS
from factorloom.frames import create_empty_df, union_by_name
from factorloom.functions.calendar import month_key
from factorloom.functions.values import quoted
from factorloom.session import setting
from factorloom.sources.storage import exists, has_pending_swap, rewrite_in_place

_NO_FILES = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def collect_months(rows: DataFrame, keys: Sequence[str] = MONTH_KEYS) -> list[int]:
    """Collect the distinct months as sorted yyyyMM integers; one entry per month keeps this small."""
    return sorted(
        row[0] for row in rows.selectExpr(month_key(*keys)).distinct().collect()
    )


def month_partition_filter(
    months: Iterable[int], keys: Sequence[str] = MONTH_KEYS
) -> str:
    """Build a SQL predicate for the given yyyyMM months that allows partition pruning."""
    year_predicates = (
        f"{keys[0]} = {year} AND {keys[1]} IN ({', '.join(str(month % 100) for month in group)})"
        for year, group in groupby(sorted(months), lambda month: month // 100)
    )
    return f"({' OR '.join(year_predicates) or 'false'})"


def month_partition_path(
    root: str, month: int, keys: Sequence[str] = MONTH_KEYS
) -> str:
    """Return the partition path for a yyyyMM month."""
    return f"{root}/{keys[0]}={month // 100}/{keys[1]}={month % 100}"


def read_months(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Read a dataset in schema column order, or return an empty DataFrame if it does not exist."""
    if not exists(spark, root):
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema).parquet(root).selectExpr(*map(quoted, schema.names))
    )


def read_raw_folders(spark: SparkSession, root: str) -> DataFrame | None:
    """Read all files under `root`, deriving `folder_year` and `folder_month` from paths if missing.

    Partition discovery is disabled because it would shadow month keys stored in the files.
    `year` and `month` are null for files that lack them. Returns None when there are no files.
    """
    try:
        raw_df = spark.read.options(recursiveFileLookup=True, mergeSchema=True).parquet(
            root
        )
    except AnalysisException as error:
        if error.getCondition() in _NO_FILES:
            return None
        raise
    path_columns = {
        partition_col: F.expr(
            f"try_cast(regexp_extract(_metadata.file_path, '.*/{key}=([0-9]+)/') AS int)"
        )
        for partition_col, key in zip(PARTITION_KEYS, MONTH_KEYS)
        if partition_col not in raw_df.columns
    }
    missing_columns = {
        key: F.lit(None).cast("string")
        for key in MONTH_KEYS
        if key not in raw_df.columns
    }
    return raw_df.withColumns(path_columns | missing_columns)


def write_months(
    rows: DataFrame,
    root: str,
    keys: Sequence[str] = MONTH_KEYS,
    grouped: bool = False,
    mode: str = "overwrite",
) -> None:
    """Overwrite or append to (depending on `mode`) only the month partitions present in `rows`.

    Unless the rows are already `grouped` by month, rebalancing writes a small month as one file and
    splits a large one across tasks. Per-file overhead dominates the cost of small months, so they
    are not coalesced into fewer tasks than there are cores.
    """
    writer = (rows if grouped else rows.hint("rebalance", *keys)).write.partitionBy(
        *keys
    )
    with setting(
        rows.sparkSession, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1"
    ):
        writer.option("partitionOverwriteMode", "dynamic").parquet(root, mode=mode)


def store_months(rows: DataFrame, root: str, grouped: bool = False) -> DataFrame:
    """Write the month partitions in `rows` and read back the full dataset."""
    write_months(rows, root, grouped=grouped)
    return read_months(rows.sparkSession, root, rows.schema)


def write_empty_months(
    template_df: DataFrame,
    root: str,
    months: Iterable[int],
    keys: Sequence[str] = MONTH_KEYS,
) -> None:
    """Overwrite existing month partitions with an empty file, which `write_months` cannot do."""
    for month in months:
        partition_path = month_partition_path(root, month, keys)
        if exists(template_df.sparkSession, partition_path):
            template_df.drop(*keys).limit(0).write.parquet(
                partition_path, mode="overwrite"
            )


def update_months(
    spark: SparkSession,
    root: str,
    schema: StructType,
    months: Iterable[int],
    change: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite month partitions by applying `change`, which must be idempotent, to their rows."""
    rewrite_in_place(
        spark,
        f"{root}/_update",
        lambda: change(
            read_months(spark, root, schema).filter(month_partition_filter(months))
        ),
        lambda staged_df: write_months(staged_df, root),
    )


def replace_exports(rows: DataFrame, root: str, exports_df: DataFrame) -> None:
    """Replace all stored rows of the exports listed in `exports_df` with `rows`.

    Both DataFrames have an `export_name` column. Rows from other exports are preserved with all
    their columns, and only months with old or new rows of the listed exports are written. New
    exports are appended; if that is interrupted, the next run finds and replaces the partial rows.
    """
    spark = rows.sparkSession
    affected_months = set()
    staging_dir = f"{root}/_update"

    def read_rows_to_replace() -> DataFrame:
        return read_months(spark, root, rows.schema).join(
            exports_df, EXPORT_COL, "left_semi"
        )

    def can_append() -> bool:
        if has_pending_swap(spark, staging_dir) or not exists(
            spark, f"{root}/{MONTH_KEYS[0]}=*/*/*.parquet"
        ):
            return False
        existing_df = spark.read.options(mergeSchema=True).parquet(root)
        return (
            set(existing_df.dtypes) == set(rows.dtypes)
            and read_rows_to_replace().isEmpty()
        )

    def merge_with_existing() -> DataFrame:
        affected_months.update(
            collect_months(read_rows_to_replace()), collect_months(rows)
        )
        partition_paths = [
            month_partition_path(root, month) for month in affected_months
        ]
        if not (
            partition_paths := [path for path in partition_paths if exists(spark, path)]
        ):
            return rows
        existing_df = spark.read.options(basePath=root, mergeSchema=True).parquet(
            *partition_paths
        )
        other_exports_df = union_by_name([rows.limit(0), existing_df]).join(
            exports_df, EXPORT_COL, "left_anti"
        )
        return union_by_name([rows, other_exports_df])

    def overwrite_partitions(staged_df: DataFrame) -> None:
        write_months(staged_df, root)
        write_empty_months(
            staged_df, root, affected_months.difference(collect_months(staged_df))
        )

    if not exists(spark, root):
        write_months(rows, root)
    elif can_append():
        write_months(rows, root, mode="append")
    else:
        rewrite_in_place(spark, staging_dir, merge_with_existing, overwrite_partitions)
