"""Viterbi segmentation of words into subword pieces under a unigram model (Kudo, 2018)."""

from dataclasses import dataclass

import numpy as np

from factorloom.llm.pieces.trie import ABSENT, ROOT, DoubleArrayTrie

# Use vectorized operations while at least this many words are unfinished. The remaining longer
# words go through a scalar version of the same algorithm.
_MIN_VECTORIZED_BATCH_SIZE = 24


@dataclass(frozen=True)
class Segmenter:
    """Viterbi segmenter with a piece trie, per-ID log scores and byte lengths, and fallback IDs.

    Every byte has a fallback ID, penalised relative to regular pieces, so any word can be segmented.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    lengths: np.ndarray
    byte_ids: np.ndarray

    def split(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and offsets of the best segmentation of each non-empty word in `data`.

        Ties go to the segmentation with the longer final piece.
        """
        longest_first = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[longest_first]
        ends = offsets[longest_first + 1]
        sizes = ends - starts
        vectorized_steps = (
            int(sizes[_MIN_VECTORIZED_BATCH_SIZE - 1])
            if len(sizes) >= _MIN_VECTORIZED_BATCH_SIZE
            else 0
        )
        long_words = np.flatnonzero(sizes > vectorized_steps)

        # For each end position, track the best score of the word prefix and its final piece ID.
        best_scores = np.full(len(data) + 1, -np.inf)
        last_ids = np.zeros(len(data) + 1, np.int32)
        for step, num_active in enumerate(
            np.searchsorted(-sizes, -np.arange(vectorized_steps))
        ):
            positions = starts[:num_active] + step
            self._extend_all(
                data,
                positions,
                ends[:num_active],
                best_scores[positions] if step else 0.0 * positions,
                best_scores,
                last_ids,
            )
        for start, end in zip(
            starts[long_words].tolist(), ends[long_words].tolist(), strict=True
        ):
            self._extend_one(
                data, start, start + vectorized_steps, end, best_scores, last_ids
            )

        piece_ends = self._trace_back(starts, ends, self.lengths[last_ids])
        return last_ids[piece_ends], np.searchsorted(piece_ends, offsets, "right")

    def _extend_all(
        self,
        data: np.ndarray,
        positions: np.ndarray,
        ends: np.ndarray,
        prefix_scores: np.ndarray,
        best_scores: np.ndarray,
        last_ids: np.ndarray,
    ) -> None:
        """Score every piece that starts at the given position in each word of a batch."""

        def update_best(
            piece_ends: np.ndarray, prev_scores: np.ndarray, ids: np.ndarray
        ) -> None:
            scores = prev_scores + self.scores[ids]
            improved = np.flatnonzero(scores > best_scores[piece_ends])
            best_scores[piece_ends[improved]], last_ids[piece_ends[improved]] = (
                scores[improved],
                ids[improved],
            )

        update_best(positions + 1, prefix_scores, self.byte_ids[data[positions]])
        state = np.full(len(positions), ROOT)
        while len(positions):
            child = self.trie.base[state] + data[positions].astype(np.int64)
            has_transition, ids, positions = (
                self.trie.check[child] == state,
                self.trie.value[child],
                positions + 1,
            )
            matched = np.flatnonzero(has_transition & (ids != ABSENT))
            update_best(positions[matched], prefix_scores[matched], ids[matched])
            active = np.flatnonzero(has_transition & (positions < ends))
            state = child[active]
            positions = positions[active]
            ends = ends[active]
            prefix_scores = prefix_scores[active]

    def _extend_one(
        self,
        data: np.ndarray,
        start: int,
        resume_pos: int,
        end: int,
        best_scores: np.ndarray,
        last_ids: np.ndarray,
    ) -> None:
        """Score every piece that starts at or after `resume_pos` in a single word."""
        base = self.trie.base.data
        check = self.trie.check.data
        value = self.trie.value.data
        scores = self.scores.data
        byte_ids = self.byte_ids.data
        data = data.data
        best_scores = best_scores.data
        last_ids = last_ids.data
        for piece_start in range(resume_pos, end):
            prefix_score = best_scores[piece_start] if piece_start > start else 0.0
            piece_id = byte_ids[data[piece_start]]
            state, pos = ROOT, piece_start
            if prefix_score + scores[piece_id] > best_scores[pos + 1]:
                best_scores[pos + 1], last_ids[pos + 1] = (
                    prefix_score + scores[piece_id],
                    piece_id,
                )
            while pos < end and check[child := base[state] + data[pos]] == state:
                state = child
                pos = pos + 1
                piece_id = value[child]
                if (
                    piece_id != ABSENT
                    and prefix_score + scores[piece_id] > best_scores[pos]
                ):
                    best_scores[pos], last_ids[pos] = (
                        prefix_score + scores[piece_id],
                        piece_id,
                    )

    @staticmethod
    def _trace_back(
        starts: np.ndarray, positions: np.ndarray, last_lengths: np.ndarray
    ) -> np.ndarray:
        """Backtrack to find where selected pieces end, given the last piece length per position."""
        is_piece_end = np.zeros(len(last_lengths), bool)
        while len(positions) >= _MIN_VECTORIZED_BATCH_SIZE:
            is_piece_end[positions] = True
            positions = positions - last_lengths[positions]
            starts, positions = (
                starts[positions > starts],
                positions[positions > starts],
            )
        lengths_view = last_lengths.data
        is_piece_end_view = is_piece_end.data
        for start, pos in zip(starts.tolist(), positions.tolist(), strict=True):
            while pos > start:
                is_piece_end_view[pos] = True
                pos -= lengths_view[pos]
        return np.flatnonzero(is_piece_end)
