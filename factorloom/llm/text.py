"""Vectorised tokenisation and hashing of text batches, without a Python object per token."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts are processed in chunks of about this size, which bounds intermediate arrays and keeps them
# in the CPU cache. A longer text gets its own chunk and is never split.
CHUNK_BYTES = 1 << 19

GAP, LETTER, SYMBOL = 0, 1, 2
_WHITE_SPACE = b" \t\n\v\f\r"
_ALPHANUMERIC = bytes(code for code in range(256) if code > 127 or chr(code).isalnum())

# Lookup tables from byte to class. A token is a maximal run of one class other than GAP.
WHITESPACE_DELIMITED = bytes(
    GAP if code in _WHITE_SPACE else LETTER for code in range(256)
)
WORDS = bytes(LETTER if code in _ALPHANUMERIC else GAP for code in range(256))
WORDS_AND_SYMBOLS = bytes(
    LETTER if code in _ALPHANUMERIC else GAP if code in _WHITE_SPACE else SYMBOL
    for code in range(256)
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`, returning zero for empty segments."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], axis=0)
    return sums


def iter_chunks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`; a larger item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def get_utf8_buffers(texts: pa.Array) -> tuple[memoryview, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of `texts`, treating nulls as empty."""
    _, offsets, data = (binary := texts.fill_null("").cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return memoryview(data or b"")[offsets[0] : offsets[-1]], offsets - offsets[0]


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices that split a batch of texts into chunks of about `chunk_bytes` bytes."""
    return iter_chunks(np.diff(get_utf8_buffers(texts)[1]), chunk_bytes)


def to_list_array(
    values: np.ndarray, offsets: np.ndarray, null_mask: pa.Array | None = None
) -> pa.Array:
    """Convert segments of `values` to an Arrow list array."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(values), mask=null_mask
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of `data`, reading it in eight-byte blocks."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    hashes = (
        mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.view(np.uint64) * GOLDEN_RATIO_64
    )
    long_spans = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_spans] - 1) // 8
    tail_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    remaining_bytes = np.repeat(sizes[long_spans], tail_counts) - tail_offsets
    tail_blocks = (
        blocks[np.repeat(starts[long_spans], tail_counts) + tail_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    hashes[long_spans] += segment_sums(
        mix64(mix64(tail_blocks) + tail_offsets.view(np.uint64)),
        sizes_to_offsets(tail_counts),
    )
    return hashes


@dataclass(frozen=True)
class Hashes:
    """A sequence of 64-bit hashes for each text: text i has `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_tokens(
        cls, texts: pa.Array, class_table: bytes, fold_case: bool = True
    ) -> "Hashes":
        """Tokenise by byte class and hash each token. `fold_case` lowercases ASCII letters only."""
        view, offsets = get_utf8_buffers(texts)
        data = bytes(view).lower() if fold_case else bytes(view)
        byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        token_indices = np.flatnonzero(byte_classes[boundaries[:-1]] != GAP)
        starts = boundaries[token_indices]
        hashes = _hash_spans(data, starts, boundaries[token_indices + 1] - starts)
        return cls(hashes, np.searchsorted(starts, offsets))

    @property
    def sizes(self) -> np.ndarray:
        """The number of hashes per text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def ngrams(self, n: int, keep_short: bool = False) -> "Hashes":
        """Hash each token n-gram. With `keep_short`, a shorter non-empty text yields one hash."""
        sizes = self.sizes
        ngram_counts = np.maximum(sizes - n + 1, np.minimum(sizes, int(keep_short)))
        starts = concat_ranges(self.offsets[:-1], ngram_counts)
        token_counts = np.repeat(sizes, ngram_counts)
        hashes = self.values[starts]
        for i in range(1, n):
            hashes = mix64(hashes) + self.values.take(starts + i, mode="clip") * (
                token_counts > i
            )
        return Hashes(mix64(hashes), sizes_to_offsets(ngram_counts))

    def distinct(self) -> "Hashes":
        """Sort and deduplicate the hashes within each text."""
        values = self.values.copy()
        for segment in np.split(values, self.offsets[1:-1]):
            segment.sort()
        is_first = np.ones(len(values) + 1, bool)
        np.not_equal(values[1:], values[:-1], out=is_first[1:-1])
        is_first[self.offsets] = True
        first_indices = np.flatnonzero(is_first[:-1])
        return Hashes(
            values[first_indices], np.searchsorted(first_indices, self.offsets)
        )

    def buckets(self, num_buckets: int) -> "Hashes":
        """Map each hash to a bucket index in [0, `num_buckets`)."""
        return Hashes(
            (((self.values >> 32) * np.uint64(num_buckets)) >> 32).view(np.int64),
            self.offsets,
        )

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum the bucket weights for each text."""
        return segment_sums(weights.take(self.values, axis=0), self.offsets)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to texts in chunks of about `chunk_bytes` bytes."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_text_chunks(texts, chunk_bytes)]
        )

    # Marked nondeterministic only to stop the optimizer from duplicating the call at each use.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def sum_batches(
    df: DataFrame,
    aggregate_batch: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-shape arrays that `aggregate_batch` returns for the Arrow batches of `df`.

    Each task shuffles one partial sum as (cell, value) rows, and only the total is collected.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(aggregate_batch, batches), np.zeros(shape)).ravel()
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "value": total[cells]})

    sums = (
        df.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[sums.column(0).to_numpy()] = sums.column(1).to_numpy()
    return total


def bucket_counts(
    df: DataFrame,
    extract_features: Callable[[pa.Array], list[Hashes]],
    num_classes: int,
    buckets: int,
) -> np.ndarray:
    """Count bucket occurrences per class over rows of (text, zero-based class index)."""

    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(num_classes * buckets, np.int64)
        texts = batch.column(0)
        class_offsets = batch.column(1).to_numpy() * buckets
        for chunk in iter_text_chunks(texts):
            for features in extract_features(texts[chunk]):
                np.add.at(
                    counts,
                    np.repeat(class_offsets[chunk], features.sizes) + features.values,
                    1,
                )
        return counts.reshape(num_classes, buckets)

    return sum_batches(df, count_batch, (num_classes, buckets))
