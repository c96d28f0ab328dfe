"""Tests for shared helpers: token hashing, sampling, connected components and the optimizer."""

import re
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from factorloom.frames import create_small_df
from factorloom.llm.components import connected_components
from factorloom.llm.optimize import minimize
from factorloom.llm.tables import bounded_sample
from factorloom.llm.text import WHITESPACE_DELIMITED, Hashes, iter_chunks
from tests.llm.support import smallest_reachable
from tests.support import collect_sorted_tuples

texts = st.lists(
    st.none() | st.text("aA é\t\0\x1f", max_size=40) | st.text("ab", max_size=30)
)


@given(texts, st.integers(1, 5))
def test_shingle_hashes_are_equal_iff_shingles_are_equal(batch, shingle_size):
    def get_shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("A", "a"))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        return [tuple(words[start : start + shingle_size]) for start in starts]

    sliced = pa.array(["before", *batch], pa.string())[1:]
    hashes = Hashes.of_tokens(sliced, WHITESPACE_DELIMITED).ngrams(
        shingle_size, keep_short=True
    )
    expected = [shingle for text in batch for shingle in get_shingles(text)]
    pairs = set(zip(hashes.values.tolist(), expected, strict=True))
    assert len(pairs) == len(set(expected)) == len(set(hashes.values))
    assert hashes.distinct().sizes.tolist() == [
        len(set(get_shingles(text))) for text in batch
    ]


def test_chunks_are_bounded_but_never_split_an_item():
    chunks = iter_chunks(np.array([3, 0, 2, 9, 1, 4, 1]), 5)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


def test_bounded_sample_has_exact_size_and_is_partition_independent(spark):
    sample_a, sample_b = (
        collect_sorted_tuples(bounded_sample(spark.range(0, 5000, 1, n), "id", 100))
        for n in (1, 7)
    )
    assert (
        sample_a == sample_b
        and len(sample_a) == 100
        and 2000 < np.mean(sample_a) < 3000
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(1)
    shuffled_nodes = rng.sample(range(100, 160), 60)
    edges = [(n, n + 1) for n in range(40)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(599, n) for n in range(200, 400)] + [(7, 7), (3, 2)]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(70)]
    components_df = connected_components(
        create_small_df(spark, edges, "one long, other long")
    )
    expected = smallest_reachable(range(600), edges)
    assert dict(components_df.collect()) == {
        node: root for node, root in expected.items() if root != node
    }


def test_minimize_solves_ill_conditioned_problem():
    curvature = np.logspace(0, 3, 10)
    optimum = np.arange(10.0)

    def compute_loss_and_gradient(point):
        return 1 + curvature @ (point - optimum) ** 2, 2 * curvature * (point - optimum)

    np.testing.assert_allclose(
        minimize(compute_loss_and_gradient, 10, 500, 1e-14), optimum, atol=1e-4
    )
