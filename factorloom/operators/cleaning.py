"""Panel cleaning rules and data quality reports."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from factorloom.columns import (
    BASE_COLUMN_TYPES,
    MONTH_KEYS,
    RETURN_COL,
    SECURITY_KEYS,
    SECURITY_MONTH_KEYS,
)
from factorloom.frames import create_small_df
from factorloom.functions.parsing import parse_month, parse_year
from factorloom.functions.values import (
    all_not_null,
    array,
    clip,
    finite_or_null,
    is_finite,
    double,
    quoted,
)
from factorloom.operators.scaling import WINSOR_LEVELS, winsorize
from factorloom.operators.summaries import value_counts
from factorloom.sections.arrays import Block
from factorloom.sections.panel import CrossSections, Results

# Name prefixes that identify return-like columns, and substrings for ratios and growth rates.
RETURN_PREFIXES = (
    "stock_ret",
    "ret_",
    "rvol_",
    "rskew_",
    "ivol_",
    "iskew_",
    "coskew_",
    "betadown_",
)
RATIO_MARKERS = (
    "_me",
    "_bev",
    "_sale",
    "_at",
    "_be",
    "_ev",
    "_turnover",
    "_var",
    "_ratio",
    "_gr",
    "_chg",
)

# Plausible range for a monthly return: -100% to +300%.
RETURN_LIMITS = (-1.0, 3.0)

_AUDIT_TOLERANCE = 1e-9


def get_cleaning_rule(col_name: str) -> str:
    """Return the cleaning rule for a column name: `winsorize_clip`, `winsorize` or `none`."""
    if col_name.startswith(RETURN_PREFIXES):
        return "winsorize_clip"
    return (
        "winsorize" if any(marker in col_name for marker in RATIO_MARKERS) else "none"
    )


def drop_missing_identifiers(panel: DataFrame) -> DataFrame:
    """Drop rows where any of the three security identifiers is null."""
    return panel.filter(all_not_null(SECURITY_KEYS))


def filter_finite(panel: DataFrame, col_name: str = RETURN_COL) -> DataFrame:
    """Keep rows where `col_name` (the return column by default) is finite."""
    return panel.filter(is_finite(quoted(col_name)))


def nullify_nonfinite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_cols = (
        f.name for f in df.schema if isinstance(f.dataType, FloatType | DoubleType)
    )
    return df.withColumns(
        {name: F.expr(finite_or_null(quoted(name))) for name in float_cols}
    )


def coerce_month_keys(df: DataFrame) -> DataFrame:
    """Parse `year` and `month` as integers, falling back to the partition values if invalid.

    Adds the flags `year_from_folder`, `month_from_folder` and `misfiled` (the row's year or month
    does not match its partition folder).
    """
    parsed_sql = {
        "year": parse_year("trim(string(year))"),
        "month": parse_month("trim(string(month))"),
    }
    key_cols = {
        key: F.expr(f"coalesce({parsed_sql[key]}, folder_{key})") for key in MONTH_KEYS
    }
    fallback_flags = {
        f"{key}_from_folder": F.expr(f"{parsed_sql[key]} IS NULL") for key in MONTH_KEYS
    }
    is_misfiled = F.expr("year != folder_year OR month != folder_month")
    return df.withColumns(key_cols | fallback_flags).withColumn("misfiled", is_misfiled)


def clean(
    panel: DataFrame,
    factors: Sequence[str],
    keys: Sequence[str] = MONTH_KEYS,
    levels: tuple[float, float] = WINSOR_LEVELS,
    return_limits: tuple[float, float] = RETURN_LIMITS,
) -> DataFrame:
    """Drop rows with missing identifiers, winsorize and clip outliers, and cast to storage types.

    Quantiles are computed per cross-section. Rows with a null return are dropped last so that they
    still contribute to the factor quantiles. The return and `factors` are cast to 32-bit floats;
    all other columns keep their values and order.
    """
    has_return = RETURN_COL in panel.columns
    value_cols = [RETURN_COL, *factors] if has_return else list(factors)
    passthrough_cols = [
        name for name in panel.columns if name not in (*keys, *value_cols)
    ]
    sections = CrossSections.of(
        drop_missing_identifiers(panel), value_cols, keys, passthrough_cols
    )
    cols_to_winsorize = {
        name for name in value_cols if get_cleaning_rule(name) != "none"
    }

    def build_output_sql(col_name: str) -> str:
        quoted_col = quoted(col_name)
        if col_name in SECURITY_MONTH_KEYS:
            return f"CAST({quoted_col} AS {BASE_COLUMN_TYPES[col_name].simpleString()}) AS {quoted_col}"
        if col_name not in value_cols:
            return quoted_col
        if get_cleaning_rule(col_name) == "winsorize_clip":
            return f"float({clip(quoted_col, *map(double, return_limits))}) AS {quoted_col}"
        return f"float({quoted_col}) AS {quoted_col}"

    cleaned_df = (
        winsorize(sections, levels, cols_to_winsorize)
        .wide()
        .selectExpr(*map(build_output_sql, panel.columns))
    )
    return cleaned_df.filter(f"{RETURN_COL} IS NOT NULL") if has_return else cleaned_df


def cleaning_funnel(panel: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Count the rows dropped, rows kept and non-finite values nullified by cleaning, per month."""
    has_identifiers = all_not_null(SECURITY_KEYS)
    has_return = f"{is_finite(RETURN_COL)} IS TRUE"
    nonfinite_count = f"size(filter({array(map(quoted, [RETURN_COL, *factors]))}, x -> NOT {is_finite('x')}))"
    return panel.groupBy(*MONTH_KEYS).agg(
        F.expr("count(*) AS input_rows"),
        F.expr(f"count_if(NOT {has_identifiers}) AS no_identifier"),
        F.expr(f"count_if({has_identifiers} AND NOT {has_return}) AS no_return"),
        F.expr(f"count_if({has_identifiers} AND {has_return}) AS kept_rows"),
        F.expr(f"sum(if({has_identifiers}, {nonfinite_count}, 0)) AS nonfinite_cells"),
    )


def clip_audit(panel: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Report each column's cleaning rule (`treatment`) and how many values each step changes."""
    num_cols = len(columns)
    hard_clip_mask = np.array(
        [get_cleaning_rule(name) == "winsorize_clip" for name in columns]
    )
    metrics = ("value_count", "raised", "lowered", "hard_clipped")

    def count_changes(block: Block) -> np.ndarray:
        after = block.values[:, :num_cols]
        before = block.values[:, num_cols:]
        excess = np.abs(after - np.clip(after, *RETURN_LIMITS)) * hard_clip_mask
        deltas = (after - before, before - after, excess)
        return np.ravel(
            [
                value_counts(before),
                *((delta > _AUDIT_TOLERANCE).sum(0) for delta in deltas),
            ]
        )

    def unpack_counts(totals: np.ndarray) -> Results:
        return {
            "column_name": columns,
            **dict(zip(metrics, totals.astype(np.int64).reshape(-1, num_cols))),
        }

    with_originals = CrossSections.of(
        drop_missing_identifiers(panel), columns, growth=2
    ).map_rows(
        lambda block: np.tile(block.values, 2),
        [*columns, *(f"original {name}" for name in columns)],
    )
    winsorized = winsorize(
        with_originals,
        only={name for name in columns if get_cleaning_rule(name) != "none"},
    )
    ddl = ", ".join(["column_name string", *(f"{metric} long" for metric in metrics)])
    monthly_df = winsorized.aggregate(count_changes, unpack_counts, ddl)
    totals_df = monthly_df.groupBy("column_name").agg(
        *(F.expr(f"sum({metric}) AS {metric}") for metric in metrics)
    )
    rules = [(name, get_cleaning_rule(name)) for name in columns]
    rules_df = create_small_df(
        panel.sparkSession, rules, "column_name string, treatment string"
    )
    return rules_df.join(totals_df, "column_name", "left").fillna(0)
