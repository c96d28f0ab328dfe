"""DataFrame utilities shared by all layers."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_BYTES = 64 << 20


def require_columns(
    available: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Fail fast with a `ValueError` that lists all missing columns."""
    present = set(available)
    missing = [name for name in required if name not in present]
    if missing:
        raise ValueError(f"Columns missing from {source_name}: {', '.join(missing)}")


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if `size_bytes` is within the threshold; larger inputs are shuffled."""
    return F.broadcast(df) if size_bytes <= BROADCAST_BYTES else df


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], agg_exprs: Sequence[str]
) -> DataFrame:
    """Aggregate by `keys` to build the lookup side of a join whose other side may be skewed.

    AQE splits a skewed partition only if both join sides read directly from a shuffle. The
    `coalesce` moves no data, but prevents the join from reusing the aggregate's partitioning.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.groupBy(*keys).agg(*map(F.expr, agg_exprs)).coalesce(num_partitions)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if the input has fewer partitions than cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame for results that scale with features, folds or trials, not data volume."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def constant(value: list, data_type: str) -> Column:
    """Encode a nested list as one literal, which is much cheaper to plan than many literals."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
