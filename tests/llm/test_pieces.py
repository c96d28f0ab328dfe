"""Tests for unigram encoding using exhaustive search, the SentencePiece library and round trips."""

import os
import struct
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from factorloom.frames import create_small_df
from factorloom.llm.pieces import PieceTokenizer, decode_pieces, encode_pieces
from factorloom.llm.pieces.tokenizer import BYTE_PIECES, DEFAULT_MODEL
from factorloom.llm.pieces.trie import ABSENT, ROOT, DoubleArrayTrie
from tests.llm.support import (
    documents,
    prose,
    preserves_columns,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

# Appending these bytes to a serialised model sets its type to unigram.
UNIGRAM_MODEL_TYPE_BYTES = bytes([0x12, 2, 0x18, 1])


@pytest.fixture(scope="module")
def tokenizer():
    return PieceTokenizer.load()


@given(st.lists(st.binary(max_size=4), unique=True), st.lists(st.binary(max_size=4)))
def test_trie_contains_exactly_the_inserted_keys(keys, probe_keys):
    entries = {key: value for value, key in enumerate(keys)}
    trie = DoubleArrayTrie.of(entries)

    def look_up(key, state=ROOT):
        if not key:
            return trie.value[state]
        child = trie.base[state] + key[0]
        return look_up(key[1:], child) if trie.check[child] == state else ABSENT

    assert all(look_up(key) == entries.get(key, ABSENT) for key in keys + probe_keys)


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("ab▁", min_size=2, max_size=4), st.integers(-9, -1), max_size=12
    ),
    st.lists(st.text("ab ", min_size=1, max_size=9), min_size=1, max_size=60),
)
def test_encoding_finds_highest_scoring_segmentation(scores, texts):
    scores = scores | dict.fromkeys("ab▁", -4)

    def get_best_score(suffix):
        prefixes = (piece for piece in scores if suffix.startswith(piece))
        return max(
            (
                scores[piece] + get_best_score(suffix[len(piece) :])
                for piece in prefixes
            ),
            default=0,
        )

    pieces = list(scores)
    small_tokenizer = PieceTokenizer.of(
        [*pieces, *BYTE_PIECES], [*scores.values(), *[0] * 256]
    )
    for text, ids in zip(texts, small_tokenizer.encode(pa.array(texts)).to_pylist()):
        escaped_text = f" {text}".replace(" ", "▁")
        assert "".join(pieces[index] for index in ids) == escaped_text
        assert sum(scores[pieces[index]] for index in ids) == get_best_score(
            escaped_text
        )


def test_token_ids_match_sentencepiece_in_unigram_mode(tmp_path):
    model = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
        + UNIGRAM_MODEL_TYPE_BYTES
    )
    # SentencePiece sums in float32, so adding the whitespace pieces' score rounds away all others.
    model = model.replace(struct.pack("<f", -1e9), struct.pack("<f", -40_000))
    (tmp_path / "unigram.model").write_bytes(model)
    tokenizer = PieceTokenizer.load(str(tmp_path / "unigram.model"))
    rng = Random(7)
    syllables = "the ing é ß , tion a 你 🦩 Q 7 \n re <s>".split(" ") + ["  "]
    texts = [prose(rng, 6, syllables) for _ in range(300)] + ["ab" * 100]
    expected = SentencePieceProcessor(model_proto=model).encode(texts, num_threads=1)
    assert tokenizer.encode(pa.array(texts)).to_pylist() == expected
    assert [
        tokenizer.encode(pa.array([text])).to_pylist()[0] for text in texts
    ] == expected


@settings(deadline=None)
@given(st.lists(st.none() | st.text() | st.text(" ▁\0\na")))
def test_arbitrary_text_round_trips(tokenizer, texts):
    assert (
        tokenizer.decode(tokenizer.encode(pa.array(texts, pa.string()))).to_pylist()
        == texts
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, tokenizer):
    texts = [
        None,
        "",
        " ",
        "copy",
        "copy",
        prose(Random(8), 400_000),
        "a" * 200_000,
        "<s></s>",
    ]
    input_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "token_ids", "back"
    )
    encoded_df = encode_pieces(input_df, tokenizer, verify=True).filter("round_trips")
    decoded_df = decode_pieces(encoded_df, tokenizer, output_col="back")
    stat_exprs = "array_size(token_ids)", "array_min(token_ids)"
    rows = decoded_df.selectExpr("text", "back", *stat_exprs).collect()
    assert [row.text for row in rows] == [row.back for row in rows] == texts
    assert [row[2] for row in rows[:3]] == [None, 0, 1] and rows[-1][3] > 2
    assert preserves_columns(decoded_df, input_df, "token_ids", "back")
    assert encode_pieces(input_df.limit(0), tokenizer).count() == 0


def test_decodes_special_and_invalid_token_ids(spark, tokenizer):
    token_ids = [[1, 2], [0], [-1, None, 10**6], [3 + 0xFF]]
    encoded_df = create_small_df(
        spark, enumerate(token_ids), "n int, token_ids array<int>"
    )
    assert collect_sorted_tuples(
        decode_pieces(encoded_df, tokenizer), "n", "text"
    ) == list(enumerate(["", "⁇ ", "⁇  ⁇  ⁇ ", "�"]))
    with pytest.raises(ValueError, match="byte fallback"):
        PieceTokenizer.of(["a"], [-1.0])
