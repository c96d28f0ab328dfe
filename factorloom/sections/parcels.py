"""Serialize rows into compressed payloads that Spark shuffles without per-row conversion or sorting."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from factorloom.sections.arrays import Block, block_from_tables, keyed_table
from factorloom.sections.grouping import (
    chunks,
    iter_buffered_groups,
    with_memory_release,
)

PAYLOAD = "payload"

_HELD_BYTES = 32 << 20
_SEALED_BYTES = 1 << 20
_ROW_GROUP_ROWS = 10_000
_PIECE_CELLS = 2**17

Preprocessor = Callable[[Iterator[pa.Table]], Iterable[pa.Table]]


def _serialize_tables(tables: Iterator[pa.Table], keys: Sequence[str]) -> pa.Table:
    sink = pa.BufferOutputStream()
    table = next(tables)
    with pq.ParquetWriter(
        sink, table.schema, compression="zstd", write_statistics=False
    ) as writer:
        writer.write_table(table, _ROW_GROUP_ROWS)
        for table in tables:
            writer.write_table(table, _ROW_GROUP_ROWS)
    buffer = sink.getvalue()
    offsets = pa.py_buffer(np.array([0, buffer.size], np.int32))
    payload = pa.Array.from_buffers(pa.binary(), 1, [None, offsets, buffer])
    return keyed_table(table, keys, {PAYLOAD: payload})


def seal(rows: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Serialize rows that share the same `keys` into one row of those keys and a `payload`."""
    return _serialize_tables(iter([rows]), keys)


def _open_payloads(payloads: pa.Table | pa.RecordBatch) -> Iterator[pq.ParquetFile]:
    return (
        pq.ParquetFile(payload.as_buffer(), pre_buffer=False)
        for payload in payloads[PAYLOAD]
    )


def _iter_payload_tables(payloads: pa.Table | pa.RecordBatch) -> Iterator[pa.Table]:
    """Deserialize payloads in small batches, as decoding needs several times the rows' memory."""
    for parquet_file in _open_payloads(payloads):
        row_group = parquet_file.metadata.row_group(0)
        cell_count = sum(
            row_group.column(i).num_values for i in range(row_group.num_columns)
        )
        batch_size = max(1, _PIECE_CELLS * row_group.num_rows // cell_count)
        for batch in parquet_file.iter_batches(batch_size, use_threads=False):
            yield pa.Table.from_batches([batch])


def merge_payloads(
    payload_batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> pa.Table:
    """Merge payloads that share the same `keys` into one, decoding one chunk of rows at a time."""
    tables = (
        table
        for payloads in payload_batches
        for table in _iter_payload_tables(payloads)
    )
    return _serialize_tables(
        chunks(batch for table in tables for batch in table.to_batches()), keys
    )


def deserialize_block(payloads: pa.Table | pa.RecordBatch) -> Block:
    """Deserialize payloads into a block without materializing a second copy of the rows."""
    return block_from_tables(
        _iter_payload_tables(payloads),
        sum(file.metadata.num_rows for file in _open_payloads(payloads)),
    )


def serialize_by_key(
    rows: DataFrame, keys: Sequence[str], preprocess: Preprocessor = iter
) -> DataFrame:
    """Serialize each partition's rows by `keys`, a few chunks at a time, after applying `preprocess`.

    Payloads are spilled to a temporary file until the input is exhausted, because sending data in
    both directions on a worker's socket at once can stall.
    """

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with tempfile.TemporaryFile() as spill_file:
            sizes = []
            for groups in iter_buffered_groups(
                preprocess(chunks(batches)), keys, _HELD_BYTES
            ):
                serialized = (
                    batch
                    for group in groups
                    for batch in seal(group, keys).to_batches()
                )
                for payloads in chunks(serialized, _SEALED_BYTES):
                    sizes += [
                        spill_file.write(batch.serialize())
                        for batch in payloads.to_batches()
                    ]
            spill_file.seek(0)
            for size in sizes:
                yield pa.ipc.read_record_batch(spill_file.read(size), payloads.schema)

    schema = StructType(
        [*(rows.schema[key] for key in keys), StructField(PAYLOAD, BinaryType())]
    )
    return rows.mapInArrow(with_memory_release(serialize_partition), schema)
