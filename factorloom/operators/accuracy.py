"""Forecast accuracy and dispersion metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.columns import (
    MONTH_KEYS,
    PREDICTION_COL,
    RETURN_COL,
    SECURITY_MONTH_KEYS,
)
from factorloom.frames import create_small_df
from factorloom.functions.values import array, finite_or_null, is_finite, quoted, text


def by_model(
    forecasts: DataFrame, models: Sequence[str], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Unpivot model columns into `model` and `forecast`, setting non-finite forecasts to null."""
    entries = array(
        f"struct({text(name)} AS model, {finite_or_null(f'double({quoted(name)})')} AS forecast)"
        for name in models
    )
    return forecasts.selectExpr(*passthrough_cols, f"inline({entries})")


def add_missing_models(results: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return the results for `models`, with a row of nulls for each model that has none."""
    models_df = create_small_df(
        results.sparkSession, [(name,) for name in models], "model string"
    )
    return models_df.join(results, "model", "left")


def error_sums(
    forecasts: DataFrame,
    models: Sequence[str],
    group_cols: Sequence[str] = (),
    actual_col: str = RETURN_COL,
) -> DataFrame:
    """Aggregate `row_count`, `error_squares` and `actual_squares` by model and `group_cols`.

    Only rows where both the forecast and the actual value are finite are included.
    """
    return (
        by_model(forecasts, models, [*group_cols, actual_col])
        .filter(f"forecast IS NOT NULL AND {is_finite(actual_col)}")
        .groupBy("model", *group_cols)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"sum(pow({actual_col} - forecast, 2)) AS error_squares"),
            F.expr(f"sum(pow({actual_col}, 2)) AS actual_squares"),
        )
    )


def pooled_r2(forecasts: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute each model's `mse` and out-of-sample R2 against a baseline of zero, not the mean."""
    return add_missing_models(error_sums(forecasts, models), models).selectExpr(
        "model",
        "coalesce(row_count, 0) AS row_count",
        "error_squares / row_count AS mse",
        "1 - try_divide(error_squares, actual_squares) AS oos_r2",
    )


def cumulative_r2(yearly_sums: DataFrame) -> DataFrame:
    """Compute yearly and cumulative R2 from `error_sums` grouped by year."""
    window = "OVER (PARTITION BY model ORDER BY year)"
    return yearly_sums.selectExpr(
        "model",
        "year",
        "row_count",
        "1 - try_divide(error_squares, actual_squares) AS year_r2",
        f"1 - try_divide(sum(error_squares) {window}, sum(actual_squares) {window}) AS to_date_r2",
    )


def best_model_by_year(
    forecasts: DataFrame, models: Sequence[str], lookback_years: int = 2
) -> DataFrame:
    """Select each year's model by lowest MSE over the lookback window, and report its test MSE.

    All models are evaluated on the same rows: those where every model has a finite forecast.
    """
    complete_forecasts = forecasts.filter(
        " AND ".join(is_finite(quoted(name)) for name in models)
    )
    frame = f"RANGE BETWEEN {lookback_years} PRECEDING AND 1 PRECEDING"
    window = f"OVER (PARTITION BY model ORDER BY year {frame})"
    sort_keys = f"validation_mse, array_position({array(map(text, models))}, model)"
    return (
        error_sums(complete_forecasts, models, ["year"])
        .selectExpr(
            "year AS test_year",
            "model",
            f"sum(row_count) {window} AS validation_rows",
            f"sum(error_squares) {window} / sum(row_count) {window} AS validation_mse",
            "row_count AS test_rows",
            "error_squares / row_count AS test_mse",
        )
        .filter("validation_rows IS NOT NULL")
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY test_year ORDER BY {sort_keys}) AS place",
        )
        .filter("place = 1")
        .drop("place")
    )


def mean_scores(scores: DataFrame, score_col: str) -> DataFrame:
    """Return the row count (`copies`) and mean finite score for each security-month."""
    return scores.groupBy(*SECURITY_MONTH_KEYS).agg(
        F.expr("count(*) AS copies"),
        F.expr(f"avg({finite_or_null(score_col)}) AS {score_col}"),
    )


def dedupe_predictions(scores: DataFrame, score_col: str) -> DataFrame:
    """Deduplicate with `mean_scores` and cast to the storage format, the float32 `pred_ret_t1`."""
    return mean_scores(scores, score_col).selectExpr(
        *SECURITY_MONTH_KEYS, "copies", f"float({score_col}) AS {PREDICTION_COL}"
    )


def monthly_dispersion(predictions: DataFrame, score_col: str) -> DataFrame:
    """Compute the count, mean and sample standard deviation of each month's predictions.

    A standard deviation of 0 indicates that the model has collapsed to a constant prediction.
    """
    return predictions.groupBy(*MONTH_KEYS).agg(
        F.expr(f"count({score_col}) AS securities"),
        F.expr(f"avg({score_col}) AS mean_pred"),
        F.expr(f"stddev_samp({score_col}) AS sigma_pred"),
    )
