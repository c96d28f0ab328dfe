"""Tests for cross-sectional transforms and summary statistics, with and without salting."""

import re
import tracemalloc
import weakref
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from factorloom.columns import MONTH_KEYS
from factorloom.operators import ranking, scaling, summaries
from factorloom.sections import parcels, salting
from factorloom.sections.arrays import Block, to_column, to_matrix
from factorloom.sections.grouping import (
    map_groups,
    repartition_by_load,
    with_memory_release,
)
from factorloom.sections.panel import CrossSections
from factorloom.sections.salting import SaltedGroups
from factorloom.session import BLOCK_CELLS_SETTING
from tests.support import INF, NAN, assert_same_rows, final_plan, make_panel, panel_row

FEATURE_NAMES = ["smooth", "tied", "sparse", "constant", "empty"]
BLOCK_ROWS = 25

matrices = arrays(
    float,
    st.tuples(st.integers(1, 30), st.integers(1, 4)),
    elements=st.sampled_from([NAN, 0.0, -0.0, 1.0])
    | st.floats(-1e6, 1e6, allow_subnormal=False),
)


def apply_operator(spark, operator, values):
    panel_df = make_panel(
        spark, [panel_row(i, 202001, x=value) for i, value in enumerate(values)], "x"
    )
    result_df = operator(CrossSections.of(panel_df, ["x"], carry=["id"])).wide()
    return [row.x for row in result_df.orderBy("id").collect()]


@pytest.mark.parametrize(
    ("operator", "values", "expected"),
    [
        (scaling.winsorize, [1, 2, 3, 4, 100, None], [1.04, 2, 3, 4, 96.16, None]),
        (scaling.standardize, [1, 2, 3, INF], [-1.224745, 0, 1.224745, None]),
        (scaling.standardize, [0.1, 0.1, 0.1], [None, None, None]),
        (scaling.fill_with_median, [10, 20, NAN], [10, 20, 15]),
        (ranking.average_ranks, [10, 20, 20, 40, None], [1, 2.5, 2.5, 4, None]),
        (ranking.rank_scale, [10, 20, 40, 50, None], [-1, -0.5, 0.5, 1, 0]),
        (ranking.rank_scale, [None, -INF], [0, 0]),
        (ranking.rank_buckets, range(12), [0, 1, 2, 3, 3, 4, 5, 6, 6, 7, 8, 9]),
    ],
)
def test_operators_return_expected_values(spark, operator, values, expected):
    assert apply_operator(spark, operator, values) == pytest.approx(expected, abs=1e-6)


@given(matrices, st.booleans())
def test_matrix_ranks_agree_with_pandas(values, dense):
    ranks, counts = ranking.matrix_ranks(values, dense)
    pdf = pd.DataFrame(values)
    np.testing.assert_array_equal(
        ranks, pdf.rank(method="dense" if dense else "average")
    )
    np.testing.assert_array_equal(counts, pdf.nunique() if dense else pdf.count())


@given(matrices, st.floats(0, 1))
def test_matrix_quantiles_agree_with_pandas(values, level):
    expected = pd.DataFrame(values).quantile([level])
    np.testing.assert_allclose(
        summaries.matrix_quantiles(values, [level]), expected, atol=1e-7
    )


@pytest.fixture(scope="module")
def lopsided():
    """Build a skewed panel with two large months and two small ones.

    A third of the rows in the largest month have identical feature values.
    """
    rng = np.random.default_rng(3)
    month = np.repeat([1, 2, 3, 4], [300, 60, 12, 1])
    pdf = pd.DataFrame(
        {
            "year": 2020,
            "month": month,
            "id": np.arange(len(month)),
            "smooth": rng.standard_cauchy(len(month)),
            "tied": rng.choice([-0.0, 0.0, 1.0, 2.0, NAN], len(month)),
            "sparse": np.where(
                rng.random(len(month)) < 0.05, rng.normal(size=len(month)), NAN
            ),
            "constant": 0.3,
            "empty": NAN,
        }
    )
    pdf.loc[:99, FEATURE_NAMES] = pdf.loc[0, FEATURE_NAMES].to_numpy()
    return pdf


@pytest.fixture
def salted(spark, configure, lopsided):
    configure(BLOCK_CELLS_SETTING, BLOCK_ROWS * (len(FEATURE_NAMES) + 4))
    return CrossSections.of(
        spark.createDataFrame(lopsided), FEATURE_NAMES, carry=["id"]
    )


def test_large_months_and_duplicates_are_salted_into_bounded_blocks(salted):
    block_sizes = [
        row["count"]
        for row in salted.salted.rows().groupBy("section", "block").count().collect()
    ]
    assert (salted.salted.section_count, sum(block_sizes), salted.whole.count()) == (
        2,
        360,
        13,
    )
    assert max(block_sizes) <= BLOCK_ROWS


@pytest.mark.parametrize("tasks", [1, 40])
def test_sorted_input_yields_balanced_blocks_and_representative_first_block(
    spark, configure, tasks
):
    configure(BLOCK_CELLS_SETTING, 20_000)
    sorted_df = spark.range(0, 40_000, 1, tasks).selectExpr(
        "2020 AS year", "1 AS month", "id AS x"
    )
    salted_df = CrossSections.of(sorted_df, ["x"]).salted.rows()
    pdf = salted_df.selectExpr("block", "packed[0] AS x").toPandas()
    assert pdf.block.value_counts().between(1_500, 3_500).all()
    decile_counts = np.bincount(
        (pdf.x[pdf.block == 0] // 4_000).astype(int), minlength=10
    )
    assert decile_counts.min() > 0.75 * decile_counts.mean()


def clip_to_quantiles(column):
    return column.clip(*column.quantile([0.01, 0.99]))


def standardize(column):
    clipped = clip_to_quantiles(column)
    return (clipped - clipped.mean()) / (
        clipped.std(ddof=0) if clipped.nunique() > 1 else NAN
    )


def rank_scale(column):
    dense_ranks = column.fillna(column.quantile(0.5)).rank(method="dense") - 1
    return (2 * dense_ranks / dense_ranks.max() - 1).fillna(0)


@pytest.mark.parametrize(
    ("operator", "brute_force"),
    [
        (scaling.standardize, standardize),
        (ranking.average_ranks, pd.Series.rank),
        (ranking.rank_scale, rank_scale),
    ],
)
def test_transforms_across_blocks_are_exact(salted, lopsided, operator, brute_force):
    by_month = lopsided.groupby("month")
    expected = lopsided.assign(
        **{name: by_month[name].transform(brute_force) for name in FEATURE_NAMES}
    )
    assert_same_rows(operator(salted).wide(), expected)


def test_winsorize_changes_only_selected_columns(salted, lopsided):
    expected = lopsided.assign(
        sparse=lopsided.groupby("month")["sparse"].transform(clip_to_quantiles)
    )
    assert_same_rows(scaling.winsorize(salted, only={"sparse"}).wide(), expected)


def test_quantiles_across_blocks_are_exact_at_every_level(salted, lopsided):
    levels = np.linspace(0, 1, 41)
    quantile_rows = summaries.column_quantiles(salted, levels).collect()
    assert len(quantile_rows) == 4 * len(FEATURE_NAMES)
    for row in quantile_rows:
        column = lopsided.loc[lopsided.month == row.month, row.column_name]
        assert row.value_count == column.count()
        np.testing.assert_allclose(
            np.array(row.quantiles, float), column.quantile(levels), atol=1e-12
        )


def test_null_group_key_forms_a_valid_cross_section(spark, configure):
    configure(BLOCK_CELLS_SETTING, 50)
    rows = [panel_row(i, 202001, x=i, year=None) for i in range(30)]
    sections = CrossSections.of(make_panel(spark, rows, "x"), ["x"], MONTH_KEYS, ["id"])
    ranks = ranking.average_ranks(sections).wide().collect()
    assert sorted((row.id + 1, row.x) for row in ranks) == [
        (i, i) for i in range(1, 31)
    ]


def test_quantile_shuffle_records_scale_linearly_with_row_count(
    spark, configure, monkeypatch
):
    configure(BLOCK_CELLS_SETTING, 8_000)
    original_map_blocks = SaltedGroups.map_blocks
    output_dfs = []
    record_counts = []

    def spy_map_blocks(*args):
        output_dfs.append(original_map_blocks(*args))
        return output_dfs[-1]

    monkeypatch.setattr(SaltedGroups, "map_blocks", spy_map_blocks)
    for size in (10_000, 20_000):
        df = spark.range(size).selectExpr("2020 AS year", "1 AS month", "tan(id) AS x")
        (row,) = summaries.column_quantiles(
            CrossSections.of(df, ["x"]), [0.01, 0.99]
        ).collect()
        assert row.quantiles == pytest.approx(
            np.quantile(np.tan(np.arange(size)), [0.01, 0.99])
        )
        record_counts.append(sum(output_df.count() for output_df in output_dfs))
        output_dfs.clear()
    assert record_counts[1] < 2.2 * record_counts[0]


def test_months_are_balanced_across_partitions(spark, configure):
    configure(BLOCK_CELLS_SETTING, 40)
    df = spark.range(600).selectExpr("id % 5 AS year", "id % 12 AS month", "id AS x")
    sections = CrossSections.of(df, ["x"])
    by_partition = repartition_by_load(
        sections.whole, MONTH_KEYS, sections.whole_cells
    ).groupBy(F.spark_partition_id())
    assert sorted(size for _, size in by_partition.count().collect())[-2] == 10


def test_partitions_do_not_exceed_block_size(spark, configure):
    configure(BLOCK_CELLS_SETTING, 60)
    df = spark.range(600).selectExpr("id % 5 AS year", "id % 12 AS month", "id AS x")
    sections = CrossSections.of(df, ["x"])
    by_partition = repartition_by_load(
        sections.whole, MONTH_KEYS, sections.whole_cells
    ).groupBy(F.spark_partition_id())
    assert max(size for _, size in by_partition.count().collect()) == 10


@pytest.mark.parametrize(
    "operator",
    [
        ranking.rank_scale,
        scaling.standardize,
        summaries.column_moments,
        summaries.column_deviations,
    ],
)
def test_operators_do_not_copy_a_large_month(spark, monkeypatch, operator):
    columns, block_funcs = [f"x{i}" for i in range(150)], []
    sections = CrossSections.of(
        make_panel(spark, [panel_row(1, 202001)], *columns), columns
    )
    original_summarize = CrossSections.summarize

    def spy_summarize(self, summary_func, *args):
        block_funcs.append(summary_func)
        return original_summarize(self, summary_func, *args)

    monkeypatch.setattr(CrossSections, "summarize", spy_summarize)
    block_funcs += getattr(operator(sections), "steps", ())
    block = Block(
        pa.table({}), np.random.default_rng(0).normal(size=(30_000, len(columns)))
    )
    tracemalloc.start()
    for func in block_funcs:
        func(block)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert block_funcs and peak_bytes < block.values.nbytes / 2


@pytest.mark.parametrize("cells", [8_000_000, 600_000])
def test_winsorize_respects_selection_across_column_chunks(spark, configure, cells):
    configure(BLOCK_CELLS_SETTING, cells)
    columns = [f"x{i}" for i in range(30)]
    values = pd.DataFrame(
        np.random.default_rng(1).normal(size=(20_000, 30)), columns=columns
    )
    pdf = pd.DataFrame({"year": 2020, "month": 1, "id": values.index}).join(values)
    sections = CrossSections.of(
        spark.createDataFrame(pa.table(pdf)), columns, carry=["id"]
    )
    expected = pdf.assign(
        **{name: clip_to_quantiles(pdf[name]) for name in columns[::7]}
    )
    assert_same_rows(scaling.winsorize(sections, only=columns[::7]).wide(), expected)


def test_interleaved_months_are_salted_evenly_without_sorting_rows(
    spark, configure, monkeypatch
):
    configure(BLOCK_CELLS_SETTING, 4_000)
    original_checkpoint = salting.checkpoint
    plans = []

    def spy_checkpoint(df):
        plans.append(final_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(salting, "checkpoint", spy_checkpoint)
    input_df = spark.range(0, 8_000, 1, 2).selectExpr(
        "2020 AS year", "id % 4 AS month", "id AS x"
    )
    block_sizes = (
        CrossSections.of(input_df, ["x"])
        .salted.rows()
        .groupBy("block")
        .count()
        .toPandas()["count"]
    )
    assert (
        len(block_sizes) == 16
        and block_sizes.sum() == 8_000
        and block_sizes.between(400, 600).all()
    )
    assert plans and not re.search(r"Sort \[.*packed", "".join(plans))


def test_many_months_are_shuffled_as_compressed_payloads(spark, configure):
    df = spark.range(0, 3_000, 1, 3).selectExpr(
        "nullif(id % 2, 0) AS year",
        "id % 5 AS month",
        "id",
        "nullif(tan(id % 701), 0) AS x",
    )
    expected = (
        scaling.standardize(CrossSections.of(df, ["x"], carry=["id"])).wide().toArrow()
    )
    configure(BLOCK_CELLS_SETTING, 2_000)
    sections = CrossSections.of(df, ["x"], carry=["id"])
    scaled_df = scaling.standardize(sections).wide()
    assert not sections.salted and "payload" in final_plan(scaled_df)
    assert_same_rows(scaled_df, expected, atol=0)


def test_task_releases_memory_after_last_batch(monkeypatch):
    events = []
    pool = SimpleNamespace(release_unused=lambda: events.append("released"))
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    for batch in with_memory_release(iter)(
        [pa.record_batch({"x": [n]}) for n in (1, 2)]
    ):
        events += batch["x"].to_pylist()
    assert events == [1, 2, "released"]


def test_payloads_are_deserialized_one_at_a_time(monkeypatch):
    values = np.arange(400_000.0).reshape(-1, 100) % 7
    allocated_bytes = []
    table = pa.table({"month": np.ones(len(values), int), "packed": to_column(values)})
    offsets = range(0, len(table), 200)
    serialized = pa.concat_tables(
        parcels.seal(table.slice(offset, 200), ["month"]) for offset in offsets
    )

    def spy_to_matrix(list_array):
        allocated_bytes.append(pa.total_allocated_bytes())
        return to_matrix(list_array)

    monkeypatch.setattr("factorloom.sections.arrays.to_matrix", spy_to_matrix)
    baseline_bytes = pa.total_allocated_bytes()
    np.testing.assert_array_equal(salting._load_block(serialized, []).values, values)
    assert max(allocated_bytes) - baseline_bytes < values.nbytes / 4


def test_serialization_does_not_copy_all_buffered_rows(spark, monkeypatch):
    df = spark.range(1).selectExpr("id AS month", "array(0D) AS packed")
    map_funcs = []
    monkeypatch.setattr(
        type(df), "mapInArrow", lambda _, func, schema: map_funcs.append(func)
    )
    parcels.serialize_by_key(df, ["month"])
    values = np.arange(1_100_000.0).reshape(10_000, -1) % 7
    batch = pa.record_batch(
        {"month": np.arange(len(values)) % 2, "packed": to_column(values)}
    )
    original_seal = parcels.seal
    allocated_bytes = []
    baseline_bytes = pa.total_allocated_bytes()

    def spy_seal(*args):
        allocated_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
        return original_seal(*args)

    monkeypatch.setattr(parcels, "seal", spy_seal)
    serialized = pa.Table.from_batches(map_funcs[0](iter([batch] * 6)))
    assert serialized["month"].to_pylist() == [0, 1, 0, 1]
    odd_rows_block = parcels.deserialize_block(serialized.take([1, 3]))
    np.testing.assert_array_equal(odd_rows_block.values, np.tile(values[1::2], (6, 1)))
    assert max(allocated_bytes) < 4.5 * batch.nbytes


def test_large_payload_is_deserialized_in_small_batches(monkeypatch):
    values = np.arange(1_500_000.0).reshape(-1, 150) % 7
    allocated_bytes = []
    table = pa.table({"month": np.ones(len(values), int), "packed": to_column(values)})
    serialized = parcels.seal(table, ["month"])

    def spy_to_matrix(list_array):
        allocated_bytes.append(pa.total_allocated_bytes())
        return to_matrix(list_array)

    monkeypatch.setattr("factorloom.sections.arrays.to_matrix", spy_to_matrix)
    baseline_bytes = pa.total_allocated_bytes()
    np.testing.assert_array_equal(parcels.deserialize_block(serialized).values, values)
    assert max(allocated_bytes) - baseline_bytes < values.nbytes / 2


def test_map_groups_emits_wide_month_in_small_batches():
    values = np.arange(1_500_000.0).reshape(-1, 150)
    table = pa.table({"month": np.ones(len(values), int), "packed": to_column(values)})
    stub_df = SimpleNamespace(
        mapInArrow=lambda func, _: list(func(iter(table.to_batches())))
    )
    batches = map_groups(stub_df, ["month"], lambda group: group, "")
    assert pa.Table.from_batches(batches) == table
    assert max(batch.nbytes for batch in batches) < values.nbytes / 10


def test_group_matrix_is_freed_while_last_batch_is_still_referenced():
    matrix_refs = []

    def add_packed_column(group):
        values = np.ones((len(group), 3))
        matrix_refs.append(weakref.ref(values))
        return group.append_column("packed", to_column(values))

    input_batch = pa.record_batch({"month": [1, 2, 1]})
    stub_df = SimpleNamespace(
        mapInArrow=lambda func, _: list(func(iter([input_batch])))
    )
    batches = map_groups(stub_df, ["month"], add_packed_column, "")
    assert [batch["packed"].to_pylist() for batch in batches] == [
        [[1, 1, 1]] * 2,
        [[1, 1, 1]],
    ]
    assert [ref() is None for ref in matrix_refs] == [True, True]


def test_serialized_payloads_are_emitted_in_small_batches(spark, monkeypatch):
    df = spark.range(1).selectExpr("id AS month", "array(0D) AS packed")
    map_funcs = []
    monkeypatch.setattr(
        type(df), "mapInArrow", lambda _, func, schema: map_funcs.append(func)
    )
    parcels.serialize_by_key(df, ["month"])
    values = np.random.default_rng(0).normal(size=(10_000, 100))
    batch = pa.record_batch(
        {"month": np.arange(len(values)) // 500, "packed": to_column(values)}
    )
    serialized = list(map_funcs[0](iter([batch])))
    deserialized = parcels.deserialize_block(pa.Table.from_batches(serialized))
    np.testing.assert_array_equal(deserialized.values, values)
    assert max(output_batch.nbytes for output_batch in serialized) < values.nbytes / 4


def test_ranking_across_blocks_does_not_copy_blocks(spark, configure, monkeypatch):
    configure(BLOCK_CELLS_SETTING, 600_000)
    monkeypatch.setattr("factorloom.sections.arrays._STRIP_CELLS", 4_000)
    columns = [f"x{i}" for i in range(100)]
    original_combine = SaltedGroups.combine

    def spy_combine(salted, extras, step):
        def measure_peak_memory_ratio(block, block_extras):
            tracemalloc.start()
            step(block, block_extras)
            _, peak_bytes = tracemalloc.get_traced_memory()
            tracemalloc.stop()
            return np.full(block.values.shape, peak_bytes / block.values.nbytes)

        return original_combine(salted, extras, measure_peak_memory_ratio)

    monkeypatch.setattr(SaltedGroups, "combine", spy_combine)
    column_exprs = (f"tan(id + {i}) AS {name}" for i, name in enumerate(columns))
    df = spark.range(8_000).selectExpr("2020 AS year", "1 AS month", *column_exprs)
    memory_ratios_df = ranking.average_ranks(
        CrossSections.of(df, columns)
    ).salted.rows()
    assert memory_ratios_df.selectExpr("max(packed[0])").first()[0] < 0.5


def test_block_is_read_and_ranked_in_a_single_arrow_udf(salted):
    last_stage, _, _ = final_plan(ranking.rank_scale(salted).salted.rows()).partition(
        "Exchange"
    )
    assert last_stage.count("InArrow") == 1


def test_ranks_across_blocks_can_be_imputed_and_reranked(salted, lopsided):
    by_month = (
        lopsided.groupby("month")[FEATURE_NAMES].rank().groupby(lopsided["month"])
    )
    expected = lopsided.assign(
        **{name: by_month[name].transform(rank_scale) for name in FEATURE_NAMES}
    )
    assert_same_rows(ranking.rank_scale(ranking.average_ranks(salted)).wide(), expected)
