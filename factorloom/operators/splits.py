"""Time-based panel splits: month windows, expanding folds, walk-forward and bootstrap samples."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorloom.columns import MONTH_KEYS, RETURN_COL
from factorloom.frames import create_small_df
from factorloom.functions.calendar import month_key
from factorloom.operators.cleaning import filter_finite

NUM_FOLDS = 5
MIN_FOLD_MONTHS = 3
NUM_RESAMPLES = 20
SELECTION_SEED = 2025


@dataclass(frozen=True)
class MonthWindow:
    """An inclusive range of months, expressed as yyyyMM integers."""

    first: int = 200502
    last: int = 201512

    def rows(self, panel: DataFrame) -> DataFrame:
        """Filter the panel to this window.

        The separate year predicate enables row group skipping in unpartitioned Parquet files.
        """
        year_filter = f"year BETWEEN {self.first // 100} AND {self.last // 100}"
        return panel.filter(
            f"{year_filter} AND {month_key()} BETWEEN {self.first} AND {self.last}"
        )

    def required_rows(self, panel: DataFrame) -> DataFrame:
        """Filter the panel to this window; raise ValueError if the result is empty."""
        filtered_df = self.rows(panel)
        if filtered_df.isEmpty():
            raise ValueError(
                f"The panel has no months from {self.first} to {self.last}"
            )
        return filtered_df


SELECTION_WINDOW = MonthWindow()


class Fold(NamedTuple):
    """The training and validation months (yyyyMM) of a single fold."""

    train: tuple[int, ...]
    validation: tuple[int, ...]


def expanding_folds(months: Collection[int], num_folds: int = NUM_FOLDS) -> list[Fold]:
    """Build expanding-window folds with equal-sized validation periods ending at the last month.

    Each fold trains on all earlier months. Returns fewer folds if there are not enough months for
    one validation month per fold plus an initial training month.
    """
    sorted_months = tuple(sorted(months))
    if len(sorted_months) < MIN_FOLD_MONTHS:
        raise ValueError(
            f"Time-ordered folds need three months or more, not {len(sorted_months)}"
        )
    num_folds = min(num_folds, len(sorted_months) - 1)
    validation_size = len(sorted_months) // (num_folds + 1)
    validation_starts = range(
        len(sorted_months) - num_folds * validation_size,
        len(sorted_months),
        validation_size,
    )
    return [
        Fold(sorted_months[:start], sorted_months[start : start + validation_size])
        for start in validation_starts
    ]


def describe_folds(panel: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Report the month range and size of each expanding fold's training and validation sets."""
    monthly_counts = dict(panel.groupBy(F.expr(month_key())).count().collect())
    summary_rows = (
        (
            fold_index,
            role,
            months[0],
            months[-1],
            len(months),
            sum(monthly_counts[month] for month in months),
        )
        for fold_index, fold in enumerate(expanding_folds(monthly_counts, num_folds))
        for role, months in fold._asdict().items()
    )
    ddl = "fold int, role string, first_month int, last_month int, months int, row_count long"
    return create_small_df(panel.sparkSession, summary_rows, ddl)


def resample_months(
    panel: DataFrame, num_resamples: int = NUM_RESAMPLES, seed: int = SELECTION_SEED
) -> DataFrame:
    """Bootstrap whole months: each `replicate` samples n of the panel's n months with replacement.

    Returns one row per replicate and month. A sampled month is kept once regardless of its `draws`.
    Sampling hashes the seed, replicate and draw index, so it is independent of input partitioning
    and row order.
    """
    month_window = Window.orderBy(*MONTH_KEYS)
    unbounded_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidates_df = (
        panel.groupBy(*MONTH_KEYS)
        .agg(F.expr("count(*) AS month_rows"))
        .withColumn("place", F.row_number().over(month_window))
        .withColumn("months", F.count("*").over(unbounded_window))
        .withColumn("replicate", F.expr(f"explode(sequence(0, {num_resamples - 1}))"))
    )
    sampled_position = F.expr(
        f"int(pmod(xxhash64({seed}, replicate, place), months)) + 1 AS place"
    )
    draw_counts_df = (
        candidates_df.select("replicate", sampled_position)
        .groupBy("replicate", "place")
        .count()
    )
    return candidates_df.join(
        draw_counts_df, ["replicate", "place"], "left"
    ).selectExpr(
        "replicate",
        *MONTH_KEYS,
        "month_rows",
        "int(coalesce(count, 0)) AS draws",
        "if(count > 0, month_rows, 0) AS kept_rows",
    )


def get_bootstrap_months(
    panel: DataFrame, num_resamples: int = NUM_RESAMPLES
) -> list[list[int]]:
    """Return the distinct months (yyyyMM) sampled in each replicate of `resample_months`."""
    if not num_resamples:
        return []
    by_replicate = (
        resample_months(panel, num_resamples).filter("draws > 0").groupBy("replicate")
    )
    return [
        months
        for _, months in sorted(
            by_replicate.agg(F.collect_list(F.expr(month_key()))).collect()
        )
    ]


@dataclass(frozen=True)
class WalkForward:
    """An expanding-window schedule of consecutive training, validation and test years."""

    first_train_year: int = 2005
    first_test_year: int = 2015
    last_test_year: int = 2025
    validation_years: int = 2

    @property
    def test_years(self) -> range:
        """The years to predict."""
        return range(self.first_test_year, self.last_test_year + 1)

    def roles(self, test_year: int) -> dict[str, range]:
        """Return the `train`, `validation` and `test` year ranges for `test_year`."""
        validation_start = test_year - self.validation_years
        return {
            "train": range(self.first_train_year, validation_start),
            "validation": range(validation_start, test_year),
            "test": range(test_year, test_year + 1),
        }

    def fold(self, test_year: int, months: Collection[int]) -> Fold:
        """Select the training and validation months for `test_year` from `months` (yyyyMM)."""
        years_by_role = self.roles(test_year)
        return Fold(
            *(
                tuple(sorted(m for m in months if m // 100 in years_by_role[role]))
                for role in Fold._fields
            )
        )

    def year_roles(self, spark: SparkSession) -> DataFrame:
        """Build a broadcast lookup of (`test_year`, `role`, `sample_year`), a few hundred rows."""
        rows = (
            (test_year, role, year)
            for test_year in self.test_years
            for role, years in self.roles(test_year).items()
            for year in years
        )
        return F.broadcast(
            create_small_df(spark, rows, "test_year int, role string, sample_year int")
        )

    def with_role(self, panel: DataFrame, test_year: int) -> DataFrame:
        """Filter the panel by `date` to the window for `test_year` and add each row's `role`."""
        roles_df = self.year_roles(panel.sparkSession).filter(
            f"test_year = {test_year}"
        )
        with_year_df = panel.withColumn("sample_year", F.year("date"))
        return with_year_df.join(roles_df, "sample_year").drop(
            "sample_year", "test_year"
        )


def describe_schedule(panel: DataFrame, schedule: WalkForward) -> DataFrame:
    """Report the half-open date range, size and mean return for each test year and role."""
    spark = panel.sparkSession
    stats_df = (
        filter_finite(panel)
        .groupBy("id", F.expr("year(date) AS sample_year"))
        .agg(F.expr("count(*) AS row_count"), F.expr(f"sum({RETURN_COL}) AS total"))
        .join(schedule.year_roles(spark), "sample_year")
        .groupBy("test_year", "role")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("count(DISTINCT id) AS securities"),
            F.expr("sum(total) / sum(row_count) AS mean_return"),
        )
    )
    date_ranges = (
        (test_year, role, date(years.start, 1, 1), date(years.stop, 1, 1))
        for test_year in schedule.test_years
        for role, years in schedule.roles(test_year).items()
    )
    windows_df = create_small_df(
        spark, date_ranges, "test_year int, role string, start_date date, end_date date"
    )
    return windows_df.join(stats_df, ["test_year", "role"], "left").fillna(
        0, ["row_count", "securities"]
    )
