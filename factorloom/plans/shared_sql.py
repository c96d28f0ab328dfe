"""DuckDB SQL fragments shared by the query definitions."""

from collections.abc import Iterable

from factorloom.columns import CORE_FACTORS, FORECAST_MODELS, BASE_COLUMNS, RETURN_COL

HAS_IDENTIFIERS = "gvkey IS NOT NULL AND iid IS NOT NULL AND excntry IS NOT NULL"
SELECTION_ROWS = "(FROM stock_panel WHERE year * 100 + month BETWEEN 200502 AND 201512)"
ROWS_WITH_RETURN = "(FROM stock_panel WHERE isfinite(stock_ret))"
RETURN_COLUMN_PATTERN = "^(stock_ret|ret_|rvol_|rskew_|ivol_|iskew_|coskew_|betadown_)"
RATIO_COLUMN_PATTERN = "_me|_bev|_sale|_at|_be|_ev|_turnover|_var|_ratio|_gr|_chg"


def comma_join(exprs: Iterable[str]) -> str:
    """Join SQL expressions with commas."""
    return ", ".join(exprs)


def finite_or_null(name: str) -> str:
    """Build SQL that replaces a column's non-finite values with null."""
    return f"CASE WHEN isfinite({name}) THEN {name} END"


def cells(table: str, columns: Iterable[str], id_cols: str) -> str:
    """Build SQL that unpivots `columns` to `id_cols`, `feature`, `raw` and `x` (finite or null)."""
    return f"""(
        SELECT {id_cols}, feature, raw, {finite_or_null("raw")} AS x
        FROM (SELECT {id_cols}, unnest({list(columns)}) AS feature, unnest([{comma_join(columns)}]) AS raw
              FROM {table}))"""


def average_rank(value: str, partition: str) -> str:
    """Build SQL that ranks non-null values in ascending order, giving ties their average rank."""
    return f"""CASE WHEN {value} IS NOT NULL THEN
        rank() OVER (PARTITION BY {partition} ORDER BY {value} NULLS LAST)
        + (count(*) OVER (PARTITION BY {partition}, {value}) - 1) / 2 END"""


def winsorized(value: str, partition: str) -> str:
    """Build SQL that clips a value to the 1% and 99% quantiles of its partition."""
    low, high = (
        f"quantile_cont({value}, {p}) OVER (PARTITION BY {partition})"
        for p in (0.01, 0.99)
    )
    return f"CASE WHEN {value} IS NOT NULL THEN least(greatest({value}, {low}), {high}) END"


def whole(field: str, low: int = 0, high: int = 2**63 - 1) -> str:
    """Build SQL that parses a non-negative integer, returning null if invalid or out of range."""
    parsed = rf"try_cast(regexp_extract(trim({field}, ' '), '^([0-9]+)(\.0)?$', 1) AS BIGINT)"
    return f"CASE WHEN {parsed} BETWEEN {low} AND {high} THEN {parsed} END"


def with_forward_label(table: str, horizon: int = 1) -> str:
    """Build SQL that adds `label`, the security's return `horizon` months ahead.

    The label is null unless the security has exactly one row in that month.
    """
    return f"""(
        SELECT p.*, later.label FROM {table} p LEFT JOIN (
            SELECT gvkey, iid, excntry, year * 12 + month AS t, any_value({finite_or_null(RETURN_COL)}) AS label
            FROM {table} GROUP BY ALL HAVING count(*) = 1) later
        ON p.gvkey = later.gvkey AND p.iid = later.iid AND p.excntry = later.excntry
            AND p.year * 12 + p.month + {horizon} = later.t)"""


FINITE_CORE = comma_join(
    f"{finite_or_null(name)} AS {name}" if name in (RETURN_COL, *CORE_FACTORS) else name
    for name in BASE_COLUMNS + CORE_FACTORS
)

UNPIVOTED_FORECASTS = f"""(
    SELECT feature AS model, year, month, id, {finite_or_null(RETURN_COL)} AS stock_ret, x AS forecast
    FROM {cells("forecasts", FORECAST_MODELS, "year, month, id, stock_ret")})"""
