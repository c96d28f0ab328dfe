"""Tests for MinHash near-deduplication against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from factorloom.llm.near_dedup import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
    search,
    tiles,
)
from tests.llm.support import (
    documents,
    prose,
    smallest_reachable,
    preserves_columns,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_tuples


def numbered(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def make_near_duplicate_corpus():
    """Generate edited copies around the threshold, sliding windows, and texts sharing a passage."""
    rng, texts = Random(5), []
    for num_copies in (90, 12, 3):
        original = words(rng, 80)
        for _ in range(num_copies):
            edited = list(original)
            for _ in range(rng.randrange(9)):
                edited[rng.randrange(80)] = f"new{rng.randrange(30)}"
            texts.append(" ".join(edited))
    texts += [numbered(start, start + 60) for start in range(0, 60, 4)]
    passage = prose(rng, 70)
    texts += [f"{passage} {prose(rng, rng.randrange(4, 25))}" for _ in range(40)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "leaders"), [(2, 3), (5, 0)])
def test_components_match_brute_force_comparison(spark, monkeypatch, width, leaders):
    monkeypatch.setattr(tiles, "TILE_SKETCHES", 16)
    monkeypatch.setattr(tiles, "TILE_SHINGLES", 700)
    monkeypatch.setattr(search, "LEADERS_TRIED", leaders)
    texts = make_near_duplicate_corpus()
    shingle_sets = [
        set(zip(*(text.split()[offset:] for offset in range(width)))) for text in texts
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = smallest_reachable(range(len(shingle_sets)), edges)
    assert 20 < len(set(component_ids.values())) < len(shingle_sets) - 20
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), Similarity(words=width)
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == [
        (i, len(shingles), component_ids[i], component_ids[i] == i)
        for i, shingles in enumerate(shingle_sets)
    ]


@pytest.mark.parametrize(("shift", "passing"), [(5, 300), (20, 300), (60, 0)])
def test_odd_sketches_estimate_jaccard_and_accept_all_pairs_at_threshold(
    shift, passing
):
    similarity = Similarity(words=1)
    jaccard = (180 - shift) / (180 + shift)
    starts = [1000 * pair + offset for pair in range(300) for offset in (0, shift)]
    sketches = similarity.sketch_texts(
        pa.array([numbered(start, start + 180) for start in starts])
    )
    parity, bands = (
        np.array(sketches.field(name).to_pylist()) for name in ("parity", "bands")
    )
    distance = np.bitwise_count((parity[::2] ^ parity[1::2]).view(np.uint64)).sum(
        axis=1
    )
    estimates = 1 + 512 / (4 * 256) * np.log1p(-2.0 * distance / 512)
    assert estimates.mean() == pytest.approx(jaccard, abs=0.01)
    is_candidate = (bands[::2] == bands[1::2]).any(axis=1)
    assert (is_candidate & (distance <= similarity.max_distance)).sum() == passing


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = numbered(0, 200_000)
    rows = [
        *[
            (1, None),
            (2, None),
            (3, ""),
            (4, " \t\n"),
            (5, "Two words"),
            (6, "two\nWORDS "),
        ],
        *[
            (7, "É"),
            (8, "é"),
            (9, numbered(0, 13)),
            (10, numbered(1, 14)),
            (11, numbered(3, 16)),
        ],
        *[
            (12, long_text),
            (13, f"{long_text} end"),
            (14, f"{long_text} {numbered(300_000, 400_000)}"),
        ],
        *[
            (15, "same row"),
            (15, "same row"),
            (None, "same row"),
            (15, "same id"),
            (None, "no id"),
        ],
    ]
    input_df = with_conflicting_columns(
        documents(spark, rows), "node", "row_key", "kept", "stays", "count"
    )
    assignments = collect_sorted_tuples(
        find_near_duplicates(input_df), "doc_id", "component_id"
    )
    assert [pair for pair in assignments if pair[0] != pair[1]] == [
        (None, 15),
        (6, 5),
        (10, 9),
        (13, 12),
    ]
    assert len(assignments) == len(rows)
    deduplicated_df = drop_near_duplicates(input_df)
    expected_ids = [None, 1, 2, 3, 4, 5, 7, 8, 9, 11, 12, 14, 15, 15]
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in expected_ids
    ]
    assert (
        preserves_columns(deduplicated_df, input_df)
        and deduplicated_df.columns == input_df.columns
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
