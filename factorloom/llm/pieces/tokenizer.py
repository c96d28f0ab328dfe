"""Encode text columns to subword token IDs and decode them back, without a shuffle."""

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from factorloom.llm.pieces.trie import DoubleArrayTrie
from factorloom.llm.pieces.viterbi import Segmenter
from factorloom.llm.text import (
    CHUNK_BYTES,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    iter_chunks,
    iter_text_chunks,
    get_utf8_buffers,
)

# SentencePiece conventions for spaces in pieces, byte fallback pieces and decoded unknown IDs.
SPACE_MARKER = "▁"
BYTE_PIECES = tuple(f"<0x{byte:02X}>" for byte in range(256))
UNKNOWN_TEXT = " ⁇ "
# Subtracted from the lowest piece score to score an out-of-vocabulary character.
FALLBACK_PENALTY = 10.0

DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE = ord(" ")
# Each distinct word is segmented once per chunk, so larger chunks are more efficient.
_ENCODING_CHUNK_BYTES = 4 * CHUNK_BYTES


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class PieceTokenizer:
    """Subword tokenizer with byte fallback. Text is not normalised, so encoding is lossless.

    Pieces are stored as raw bytes, with the space marker replaced by a space. A literal marker
    character in the input therefore matches no piece and is preserved through byte fallback.
    """

    segmenter: Segmenter
    surfaces: np.ndarray
    surface_offsets: np.ndarray
    pieces_span_words: bool

    @classmethod
    def of(
        cls, pieces: Sequence[str], scores: Sequence[float | None]
    ) -> "PieceTokenizer":
        """Build a tokenizer from each ID's piece and log score. Unscored pieces are decode-only."""
        piece_to_id = {piece: index for index, piece in enumerate(pieces)}
        if not piece_to_id.keys() >= set(BYTE_PIECES):
            raise ValueError("The vocabulary has no byte fallback")
        byte_ids = np.array([piece_to_id.pop(piece) for piece in BYTE_PIECES], np.int32)
        surfaces = [
            piece.replace(SPACE_MARKER, " ").encode()
            for piece in [*pieces, UNKNOWN_TEXT]
        ]
        entries = {
            surfaces[index]: index
            for index in piece_to_id.values()
            if scores[index] is not None
        }
        log_scores = np.array([score or 0.0 for score in scores])
        fallback_score = (
            log_scores[list(entries.values())].min(initial=0.0) - FALLBACK_PENALTY
        )
        for byte, index in enumerate(byte_ids):
            is_continuation_byte = 0x80 <= byte < 0xC0
            surfaces[index] = bytes([byte])
            log_scores[index] = 0 if is_continuation_byte else fallback_score
        lengths = np.array([len(surface) for surface in surfaces])
        return cls(
            Segmenter(DoubleArrayTrie.of(entries), log_scores, lengths, byte_ids),
            np.frombuffer(b"".join(surfaces), np.uint8),
            sizes_to_offsets(lengths),
            any(b" " in entry.lstrip(b" ") for entry in entries),
        )

    @classmethod
    def load(cls, path: str | None = None) -> "PieceTokenizer":
        """Load a `.model` file, defaulting to the 32,000-piece model in TOKENIZER_DIR.

        Only the pieces and scores are used. Scores are treated as unigram log scores regardless of
        model type, so a BPE model segments text differently here than in SentencePiece.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = SentencePieceProcessor(path)
        ids = list(range(len(model)))
        pieces = model.id_to_piece(ids)
        scores = model.get_score(ids)
        for index in ids:
            if model.is_control(index) or model.is_unused(index):
                pieces[index], scores[index] = "", None
        pieces[model.unk_id()], scores[model.unk_id()] = UNKNOWN_TEXT, None
        return cls.of(pieces, scores)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text to token IDs, adding the usual prefix space to non-empty texts."""
        view, offsets = get_utf8_buffers(texts)
        is_non_empty = np.diff(offsets) > 0
        data = np.insert(
            np.frombuffer(view, np.uint8), offsets[:-1][is_non_empty], _SPACE
        )
        offsets = offsets + sizes_to_offsets(is_non_empty)

        # Words can be segmented independently when no piece crosses a word boundary.
        is_start = np.zeros(len(data) + 1, bool)
        if not self.pieces_span_words:
            is_start[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        words = _to_binary_array(data, starts).dictionary_encode()
        ids, id_offsets = self._split_words(words.dictionary)

        codes = words.indices.to_numpy()
        counts = np.diff(id_offsets)[codes]
        return to_list_array(
            ids[concat_ranges(id_offsets[codes], counts)],
            sizes_to_offsets(counts)[np.searchsorted(starts, offsets)],
            texts.is_null(),
        )

    def _split_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        view, offsets = get_utf8_buffers(words)
        ids = [np.empty(0, np.int32)]
        counts = [np.empty(0, np.int64)]
        for chunk in iter_chunks(np.diff(offsets), CHUNK_BYTES):
            bounds = offsets[chunk.start : chunk.stop + 1]
            data = np.frombuffer(view[bounds[0] : bounds[-1]], np.uint8)
            chunk_ids, chunk_offsets = self.segmenter.split(data, bounds - bounds[0])
            ids.append(chunk_ids)
            counts.append(np.diff(chunk_offsets))
        return np.concatenate(ids), sizes_to_offsets(np.concatenate(counts))

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode each list of token IDs, stripping the prefix space added by `encode`."""
        counts = encoded.value_lengths().fill_null(0).to_numpy()
        unknown_id, texts = len(self.segmenter.scores), []
        for chunk in iter_chunks(counts, CHUNK_BYTES // 4):
            ids = encoded[chunk].flatten().fill_null(unknown_id).to_numpy()
            ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            lengths = self.segmenter.lengths[ids]
            data = self.surfaces[concat_ranges(self.surface_offsets[ids], lengths)]
            byte_strings = _to_binary_array(
                data, sizes_to_offsets(lengths)[sizes_to_offsets(counts[chunk])]
            ).to_pylist()
            texts += (
                text.removeprefix(b" ").decode(errors="replace")
                for text in byte_strings
            )
        return pa.array(
            texts, pa.string(), mask=encoded.is_null().to_numpy(zero_copy_only=False)
        )


def encode_pieces(
    docs: DataFrame,
    tokenizer: PieceTokenizer,
    text_col: str = "text",
    output_col: str = "token_ids",
    verify: bool = False,
) -> DataFrame:
    """Add the token IDs of each text's highest-scoring segmentation, without truncation.

    With `verify`, also decode the IDs and add `round_trips`, which is true if the text matches.

    Out-of-vocabulary characters fall back to UTF-8 bytes, and special token names are treated as
    plain text. Ties go to the segmentation with longer trailing pieces. Null text yields null and
    empty text yields an empty array. Rows are encoded independently, so duplicate rows and empty
    inputs are supported. Existing columns with the output names are overwritten; all others are
    preserved.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Token IDs use more memory than the text, so yield each chunk before encoding the next.
        for batch in batches:
            for texts in (
                batch[chunk] for chunk in iter_text_chunks(batch, _ENCODING_CHUNK_BYTES)
            ):
                ids = tokenizer.encode(texts)
                round_trips = pa.nulls(len(texts), pa.bool_())
                if verify:
                    round_trips = pc.equal(tokenizer.decode(ids), texts).fill_null(True)
                yield pa.StructArray.from_arrays([ids, round_trips], ["ids", "same"])

    encode_udf = F.arrow_udf(
        encode, "ids array<int>, same boolean"
    ).asNondeterministic()
    encoded = docs.withColumn(output_col, encode_udf(text_col))
    if verify:
        encoded = encoded.withColumn("round_trips", F.col(output_col).same)
    return encoded.withColumn(output_col, F.col(output_col).ids)


def decode_pieces(
    df: DataFrame,
    tokenizer: PieceTokenizer,
    ids_col: str = "token_ids",
    output_col: str = "text",
) -> DataFrame:
    """Add the decoded text for each list of token IDs; the exact inverse of `encode_pieces`.

    A null list yields null and an empty list yields an empty string. Control IDs are skipped, null
    and unknown IDs decode to UNKNOWN_TEXT, and invalid UTF-8 decodes to the replacement character.
    An existing `output_col` is overwritten; all other columns are preserved.
    """

    def decode(encoded: pa.Array) -> pa.Array:
        return tokenizer.decode(encoded)

    return df.withColumn(output_col, F.arrow_udf(decode, "string")(ids_col))
