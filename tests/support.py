"""Helpers for building test DataFrames and comparing results."""

from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorloom.columns import BASE_COLUMN_TYPES, double_types, build_schema

NAN, INF = float("nan"), float("inf")


def make_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def panel_row(security_id: int, month_key: int, **values: object) -> dict:
    """Build a panel row for a synthetic security, with consistent keys and dates."""
    year, month = divmod(month_key, 100)
    month_start = date(year, month, 1)
    return {
        "id": security_id,
        "date": month_start,
        "ret_eom": (month_start + timedelta(days=31)).replace(day=1)
        - timedelta(days=1),
        "gvkey": security_id,
        "iid": "01",
        "excntry": "XAA",
        "year": year,
        "month": month,
        "char_date": month_start - timedelta(days=1),
        "char_eom": month_start - timedelta(days=1),
    } | values


def make_panel(
    spark: SparkSession, rows: Iterable[Mapping], *factors: str
) -> DataFrame:
    """Create a panel DataFrame with the base columns and the given factor columns."""
    return make_dataframe(
        spark, rows, build_schema(**BASE_COLUMN_TYPES, **double_types(factors))
    )


def month_keys(
    first_year: int, last_year: int, months: Iterable[int] = range(1, 13)
) -> list[int]:
    """Return yyyyMM keys for the given months of each year in an inclusive range."""
    return [
        year * 100 + month
        for year in range(first_year, last_year + 1)
        for month in months
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*(columns or df.columns))
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _as_arrow(table: DataFrame | pd.DataFrame | pa.Table) -> pa.Table:
    if isinstance(table, DataFrame):
        return table.toArrow()
    return (
        pa.Table.from_pandas(table, preserve_index=False)
        if isinstance(table, pd.DataFrame)
        else table
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pd.DataFrame | pa.Table,
    atol: float = 1e-12,
) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order.

    Floats are compared within a tolerance, and null is treated as distinct from NaN.
    """
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].equals(expected[name].cast(actual[name].type)), name
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        rtol = 1e-6 if pa.types.is_float32(actual[name].type) else 1e-9
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), rtol, atol, err_msg=name
        )


def final_plan(df: DataFrame) -> str:
    """Run the query and return its physical plan, including adaptive query execution changes."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
