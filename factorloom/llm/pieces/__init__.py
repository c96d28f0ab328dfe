"""Encoding and decoding with the vocabulary of a SentencePiece model."""

from factorloom.llm.pieces.tokenizer import PieceTokenizer, decode_pieces, encode_pieces

__all__ = ["PieceTokenizer", "decode_pieces", "encode_pieces"]
