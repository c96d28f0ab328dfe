"""Tests for CSV I/O, month-partitioned storage and run directories."""

from datetime import date

import pytest
from pyspark.sql.types import StructType

from factorloom.frames import create_small_df
from factorloom.sources import csv_files, months, storage
from factorloom.sources.tables import read_any_panel, read_input
from tests.support import INF, collect_sorted_tuples

MONTHLY = "id long, year int, month int"


def test_csv_round_trip_is_lossless(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        " a ",
        "01",
        'say "x", y',
        '""',
        "back\\slash",
        "#x",
        "ñłü",
        "a\nb",
        "a\r\nb",
        "a\r",
    ]
    numbers = [None, 0.1 + 0.2, 5e-324, -1.7976931348623157e308, INF, -INF]
    rows = [
        (text, i, numbers[i % 6], date(1500 + i, 2, 28), text)
        for i, text in enumerate(texts)
    ]
    df = create_small_df(
        spark, rows, "first string, id long, x double, day date, last string"
    )
    csv_files.write_csv(df, str(tmp_path / "out"))
    assert collect_sorted_tuples(
        csv_files.read_csv(spark, str(tmp_path / "out"), df.schema)
    ) == collect_sorted_tuples(df)


def test_csv_is_sorted_across_files_within_each_partition(spark, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(0, 900, 1, 6).selectExpr(
        "id % 2 AS kind", "if(id % 3 = 0, 5, id * 37 % 101) AS x"
    )
    csv_files.write_csv(df, str(tmp_path / "out"), order_by=["x"], folders=["kind"])
    for kind in (0, 1):
        files = sorted((tmp_path / "out" / f"kind={kind}").glob("*.csv"))
        values = [
            int(line) for file in files for line in file.read_text().splitlines()[1:]
        ]
        assert len(files) > 1 and len(values) == 450 and values == sorted(values)


def test_external_csv_is_read_by_column_name(spark, tmp_path):
    csv_path = tmp_path / "panel.csv"
    csv_path.write_text(
        'be_me,iid,date,id\n inf ,01,20150131,7.0\n#N/A,"0,2",2015-02-30,8\n'
    )
    assert collect_sorted_tuples(
        read_any_panel(spark, str(csv_path)), "id", "iid", "date", "be_me"
    ) == [
        (7, "01", date(2015, 1, 31), INF),
        (8, "0,2", None, None),
    ]
    with pytest.raises(ValueError, match="mkt_rf"):
        read_input(spark, str(csv_path), StructType.fromDDL("id long, mkt_rf double"))


def test_line_numbers_are_continuous_across_file_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 400)
    configure("spark.sql.files.openCostInBytes", 1)
    for name, count in {"a": 300, "b": 7, "c": 90}.items():
        (tmp_path / name).write_text(
            "".join(f"{name}{line_no}\n" for line_no in range(1, count + 1))
        )
    lines_df = csv_files.read_numbered_lines(spark, str(tmp_path))
    assert lines_df.count() == 397
    filtered_rows = lines_df.filter("line_no > 1 AND line NOT LIKE '%5'").collect()
    assert filtered_rows and all(
        row.line == f"{row.file_id[-1]}{row.line_no}" for row in filtered_rows
    )


def test_writing_months_overwrites_only_affected_partitions(spark, tmp_path):
    root = str(tmp_path / "panel")
    months.write_months(
        create_small_df(spark, [(1, 2020, 1), (2, 2020, 2), (3, 2020, 3)], MONTHLY),
        root,
    )
    restated_df = create_small_df(spark, [(9, 2020, 2)], MONTHLY)
    months.write_empty_months(restated_df, root, [202003, 202004])
    assert collect_sorted_tuples(months.store_months(restated_df, root)) == [
        (1, 2020, 1),
        (9, 2020, 2),
    ]


def test_update_recovers_from_interrupted_partition_swap(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "panel")
    df = create_small_df(spark, [(1, 2020, 1), (2, 2020, 2)], MONTHLY)
    months.write_months(df, root)

    def truncate_partition_and_fail(*_):
        months.write_empty_months(df, root, [202001])
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(months, "write_months", truncate_partition_and_fail)
        months.update_months(
            spark,
            root,
            df.schema,
            [202001],
            lambda stored_df: stored_df.replace(1, 5, "id"),
        )
    months.update_months(
        spark,
        root,
        df.schema,
        [202002],
        lambda stored_df: stored_df.replace(2, 6, "id"),
    )
    assert collect_sorted_tuples(months.read_months(spark, root, df.schema)) == [
        (5, 2020, 1),
        (6, 2020, 2),
    ]


def test_run_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir, second_dir = (storage.new_run_dir(spark, "job") for _ in range(2))
    assert first_dir != second_dir and first_dir.startswith(
        storage.ensure_checkpoint_dir(spark)
    )
    assert not storage.exists(spark, first_dir)
