"""Check that streams match batch results regardless of arrival order, batch size or restarts."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from factorloom.columns import (
    DELIVERY_SCHEMA,
    FORECAST_MODELS,
    LINE_SCHEMA,
    PANEL_SCHEMA,
    SCORE_SCHEMA,
    forecast_schema,
)
from factorloom.plans import ingest_sql, streams_sql
from factorloom.sources.tables import read_table, stream_parquet
from factorloom.streaming import deliveries, forecasts, ingest
from factorloom.streaming.runner import store_batch_and_read_months
from tests.support import (
    assert_same_rows,
    make_panel,
    panel_row,
    make_dataframe,
    run_sql,
    collect_sorted_tuples,
)

SCHEMAS = {
    "panel_lines": LINE_SCHEMA,
    "panel_deliveries": DELIVERY_SCHEMA,
    "forecasts": forecast_schema(),
    "raw_scores": SCORE_SCHEMA,
    "stock_panel": PANEL_SCHEMA,
}


def delete_last_commit(output_dir: Path) -> None:
    """Simulate a crash after a micro-batch writes its output but before Spark commits it."""
    for commits_dir in output_dir.glob("progress/*/commits"):
        last_batch_id = max(int(entry.name) for entry in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def feed(spark, data_dir, work_dir, table_names, build_job):
    """Stream each table in three random chunks, simulating a crash and restart before the last."""
    rng = np.random.default_rng(8)
    output_dir = work_dir / "out"
    chunks = {}
    for name in table_names:
        table = pq.read_table(Path(data_dir, f"{name}.parquet"))
        chunks[name] = [
            table.take(indices)
            for indices in np.array_split(rng.permutation(len(table)), 3)
        ]
        (work_dir / name).mkdir()

    def process_chunks(*chunk_ids):
        for name in table_names:
            for chunk_id in chunk_ids:
                pq.write_table(
                    chunks[name][chunk_id], work_dir / name / f"{chunk_id}.parquet"
                )
        streams = (
            stream_parquet(spark, str(work_dir / name), SCHEMAS[name], 1)
            for name in table_names
        )
        return build_job(*streams, str(output_dir)).catch_up()

    process_chunks(0, 1)
    delete_last_commit(output_dir)
    return process_chunks(2)


def for_all_models(build_job):
    return lambda stream, output_dir: build_job(stream, FORECAST_MODELS, output_dir)


@pytest.mark.parametrize(
    ("tables", "build", "sql"),
    [
        (
            ["panel_deliveries"],
            deliveries.monitor_stream,
            streams_sql.STREAM_DELIVERY_MONITOR,
        ),
        (
            ["panel_deliveries"],
            deliveries.cleaning_stream,
            streams_sql.STREAM_CLEAN_MONTHS,
        ),
        (
            ["panel_deliveries"],
            deliveries.latest_revision_stream,
            streams_sql.STREAM_LATEST_REVISION,
        ),
        (["forecasts"], for_all_models(forecasts.r2_stream), streams_sql.STREAM_OOS_R2),
        (
            ["forecasts"],
            for_all_models(forecasts.long_short_stream),
            streams_sql.STREAM_LONG_SHORT,
        ),
        (
            ["raw_scores", "stock_panel"],
            forecasts.outcome_stream,
            streams_sql.STREAM_SCORE_OUTCOMES,
        ),
    ],
    ids=["monitor", "cleaning", "revisions", "r2", "long_short", "outcomes"],
)
def test_restarted_streams_match_batch_result(
    spark, tiny_data, tmp_path, tables, build, sql
):
    assert_same_rows(
        feed(spark, tiny_data, tmp_path, tables, build), run_sql(sql, tiny_data)
    )


def test_each_line_is_stored_or_quarantined_exactly_once(spark, small_data, tmp_path):
    stored_df = feed(spark, small_data, tmp_path, ["panel_lines"], ingest.ingest_stream)
    assert_same_rows(stored_df, run_sql(ingest_sql.CSV_TO_PARQUET, small_data))
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert_same_rows(quarantine_df, run_sql(ingest_sql.CSV_REJECT_REPORT, small_data))


def append_and_read_stream(spark, work_dir, rows, schema):
    make_dataframe(spark, rows, schema).write.parquet(
        str(work_dir / "in"), mode="append"
    )
    return stream_parquet(spark, str(work_dir / "in"), schema)


def test_late_row_with_null_return_retracts_only_its_month(spark, tmp_path):
    def process_forecasts(rows):
        stream = append_and_read_stream(spark, tmp_path, rows, forecast_schema(["m"]))
        return collect_sorted_tuples(
            forecasts.long_short_stream(stream, ["m"], str(tmp_path)).catch_up(),
            "month",
            "spread",
        )

    assert process_forecasts(
        [panel_row(i, m, m=i, stock_ret=i) for i in range(10) for m in (202001, 202002)]
    ) == [(1, 9), (2, 9)]
    january_files = set(tmp_path.glob("spreads/year=2020/month=1/*"))
    assert process_forecasts([panel_row(10, 202002, m=4.5)]) == [(1, 9)]
    assert set(tmp_path.glob("spreads/year=2020/month=1/*")) == january_files


def test_delivery_without_valid_rows_clears_its_month_partition(spark, tmp_path):
    def process_delivery(delivery_no, **values):
        row = panel_row(
            1,
            202001,
            year=None,
            month=None,
            row_id=delivery_no,
            delivery_no=delivery_no,
            **values,
        )
        stream = append_and_read_stream(
            spark,
            tmp_path,
            [row | {"folder_year": 2020, "folder_month": 1}],
            DELIVERY_SCHEMA,
        )
        return collect_sorted_tuples(
            deliveries.cleaning_stream(stream, str(tmp_path)).catch_up(), "row_id"
        )

    assert process_delivery(1, stock_ret=0.1) == [(1,)]
    assert process_delivery(2, stock_ret=None) == []


def test_micro_batch_reads_only_affected_month_partitions(spark, tmp_path):
    for batch_id in [*range(12), 11]:
        batch_df = make_panel(spark, [panel_row(batch_id, 202001 + batch_id % 6)])
        stored_df, affected_months = store_batch_and_read_months(
            batch_df, batch_id, str(tmp_path)
        )
    assert affected_months == [202006] and collect_sorted_tuples(
        stored_df, "id", "batch_id"
    ) == [(5, 5), (11, 11)]
    assert ["/month=6/" in file for file in stored_df.inputFiles()] == [True, True]
