"""Check that each query with a DuckDB reference query returns the same rows as that reference."""

import importlib
import pkgutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from factorloom import plans
from factorloom.session import BLOCK_CELLS_SETTING
from tests.support import INF, NAN, assert_same_rows, run_sql

# Input tables, grouped by whether they allow exact duplicate rows.
TABLES_ALLOWING_DUPLICATES = (
    "stock_panel",
    "forecasts",
    "raw_scores",
    "firm_links",
    "ratio_list",
)
UNIQUE_ROW_TABLES = (
    "panel_lines",
    "panel_deliveries",
    "market_months",
    "requested_columns",
)


def discover_queries():
    for module in pkgutil.iter_modules(plans.__path__, "factorloom.plans."):
        if importlib.util.find_spec(f"{module.name}_sql"):
            sql_definitions = vars(importlib.import_module(f"{module.name}_sql"))
            for name, query in vars(importlib.import_module(module.name)).items():
                if callable(query) and name.upper() in sql_definitions:
                    yield pytest.param(query, sql_definitions[name.upper()], id=name)


QUERIES = [entry for entry in discover_queries() if not entry.id.startswith("_")]


@pytest.fixture(scope="module")
def damaged_data(tiny_data, tmp_path_factory):
    """Copy the tiny tables, injecting null/NaN/inf/zero values, duplicates and a skewed month."""
    output_dir = tmp_path_factory.mktemp("damaged")
    rng = np.random.default_rng(7)
    for name in TABLES_ALLOWING_DUPLICATES + UNIQUE_ROW_TABLES:
        table = pq.read_table(Path(tiny_data, f"{name}.parquet"))
        indices = np.arange(len(table))
        if name in TABLES_ALLOWING_DUPLICATES:
            indices = np.append(indices, rng.choice(indices, len(indices) // 10))
            if "year" in table.column_names:
                month_keys = table["year"].to_numpy() * 100 + table["month"].to_numpy()
                indices = np.append(
                    indices,
                    rng.choice(np.flatnonzero(month_keys == 201512), len(indices) // 2),
                )
        table = table.take(rng.permutation(indices))
        for column_index, field in enumerate(table.schema):
            if pa.types.is_floating(field.type):
                edge_values = pa.array(
                    rng.choice([None, NAN, INF, -INF, 0.0], len(table)).tolist(),
                    field.type,
                )
                column = pc.if_else(
                    rng.random(len(table)) < 0.004, edge_values, table[column_index]
                )
                table = table.set_column(column_index, field, column)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_query_matches_sql_on_sample_data(spark, small_data, query, sql):
    assert_same_rows(query(spark, small_data), run_sql(sql, small_data))


@pytest.mark.parametrize(("query", "sql"), QUERIES)
def test_query_matches_sql_on_dirty_data_with_oversized_month(
    spark, configure, damaged_data, query, sql
):
    is_narrow = "forecasts" in sql and "stock_panel" not in sql
    configure(BLOCK_CELLS_SETTING, 1_500 if is_narrow else 12_000)
    assert_same_rows(query(spark, damaged_data), run_sql(sql, damaged_data))
