"""Tests for factor screening, cross-validation folds and bootstrap resampling."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from factorloom.columns import FACTORS
from factorloom.operators import splits
from factorloom.plans import screening
from factorloom.sources.tables import read_panel
from tests.support import INF, NAN, make_panel, panel_row, collect_sorted_tuples


def test_redundancy_filter_drops_highly_correlated_factors(spark, small_data):
    window_pdf = splits.SELECTION_WINDOW.rows(read_panel(spark, small_data)).toPandas()
    by_month = (
        window_pdf[list(FACTORS)]
        .replace([INF, -INF], NAN)
        .groupby([window_pdf.year, window_pdf.month])
    )
    monthly_abs_corr = [
        m.clip(m.quantile(0.01), m.quantile(0.99), axis=1).corr().abs()
        for _, m in by_month
    ]
    mean_abs_corr = pd.concat(monthly_abs_corr).groupby(level=0).mean()
    results = screening.redundancy_filter(spark, small_data).collect()
    selected_factors = [row.feature for row in results if row.kept]
    assert len(selected_factors) < len(results) == len(FACTORS)
    assert not any(
        mean_abs_corr.at[pair] >= 0.9 for pair in combinations(selected_factors, 2)
    )
    for row in results:
        if not row.kept:
            assert (
                0.9
                <= row.strength
                == pytest.approx(mean_abs_corr.at[row.feature, row.dropped_for])
            )


def test_expanding_folds_reduce_fold_count_for_short_history():
    assert [fold.validation for fold in splits.expanding_folds(range(14))] == [
        (s, s + 1) for s in (4, 6, 8, 10, 12)
    ]
    assert splits.expanding_folds([3, 1, 2]) == [((1,), (2,)), ((1, 2), (3,))]
    with pytest.raises(ValueError, match="three months"):
        splits.expanding_folds([1, 2])


def test_required_rows_raises_on_empty_window(spark):
    with pytest.raises(ValueError, match="no months from 200502 to 201512"):
        splits.SELECTION_WINDOW.required_rows(
            make_panel(spark, [panel_row(1, 200501), panel_row(1, 201601)])
        )


def test_resampling_draws_with_replacement_independent_of_partitioning(
    spark, small_data
):
    window_df = splits.SELECTION_WINDOW.rows(read_panel(spark, small_data))
    resampled_df = splits.resample_months(window_df)
    draws_pdf = resampled_df.toPandas()
    num_months = len(draws_pdf) // 20
    assert (draws_pdf.groupby("replicate").draws.sum() == num_months).all()
    assert (
        draws_pdf.kept_rows == np.where(draws_pdf.draws > 0, draws_pdf.month_rows, 0)
    ).all()
    assert 0.6 < (draws_pdf.draws > 0).mean() < 0.67
    assert (
        len(
            draws_pdf.pivot(
                index="replicate", columns=["year", "month"], values="draws"
            ).drop_duplicates()
        )
        == 20
    )
    assert collect_sorted_tuples(
        splits.resample_months(window_df.repartition(5))
    ) == collect_sorted_tuples(resampled_df)
