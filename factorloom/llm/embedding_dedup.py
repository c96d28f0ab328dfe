"""Near-duplicate embedding detection by query-aware LSH collision counting (Huang et al., 2015).

Unit vectors are projected onto many random lines, and each projection is sorted. Two vectors
collide on a projection if one lies in the window centred on the other. Pairs with enough collisions
are verified by cosine similarity. The minimum count is chosen so that pairs at the similarity
threshold meet the target recall.

A window contains a fixed fraction of all vectors, so counting over the full table would be
quadratic. Vectors are therefore first hashed, by the signs of additional random projections, into
buckets (`cell`) of about one block, and collisions are counted within each bucket. The number of
hashing repetitions (`deal`) is chosen to meet the same recall.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.frames import union_by_name
from factorloom.llm.components import connected_components, with_component_id
from factorloom.llm.tables import shuffle_cleanup_scope, materialize_join_side
from factorloom.llm.text import matrix_to_list_array
from factorloom.sources.storage import checkpoint

# Number of copies of the vectors per shuffle. Each shuffle is cleaned up before the next starts.
REPETITIONS_PER_PASS = 4
_CELL_KEYS = ["length", "deal", "cell"]


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64, scaling each losslessly to a safe magnitude."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _build_window_bitmaps(
    line: np.ndarray, centres: np.ndarray, reach: float
) -> np.ndarray:
    """Build one bitmap per centre, marking the points of `line` within `reach` of it.

    A window is a contiguous range of the sorted projection, so it is the XOR of two prefix bitmaps.
    """
    order = line.argsort()
    word, bit = np.divmod(order, 64)
    prefixes = np.zeros((len(line) + 1, -(-len(line) // 64)), "<u8")
    prefixes[np.arange(1, len(prefixes)), word] = np.uint64(1) << bit.astype(np.uint64)
    np.bitwise_or.accumulate(prefixes, out=prefixes)
    # `searchsorted` is several times faster when the centres are in ascending order.
    centre_order = centres.argsort()
    bounds = np.empty((2, len(centres)), np.intp)
    bounds[:, centre_order] = line[order].searchsorted(
        centres[centre_order] + [[-reach], [reach]]
    )
    start, end = bounds
    return prefixes.take(end, axis=0) ^ prefixes.take(start, axis=0)


def _positional_popcount(bitmaps: Iterable[np.ndarray], width: int) -> np.ndarray:
    """Count set bits per position across up to 255 bitmaps, using 64-bit bit-sliced addition."""
    bit_planes = []
    for num_added, carry in enumerate(bitmaps, 1):
        for index, plane in enumerate(bit_planes):
            bit_planes[index], carry = plane ^ carry, plane & carry
        if num_added.bit_length() > len(bit_planes):
            bit_planes.append(carry)
    counts = np.zeros((len(bit_planes[0]), width), np.uint8)
    for plane in reversed(bit_planes):
        counts += counts
        counts += np.unpackbits(
            plane.view(np.uint8), axis=1, count=width, bitorder="little"
        )
    return counts


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest row index in each row's component, given edges from `src` to `dst`."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


@dataclass(frozen=True)
class CollisionSearch:
    """LSH search that finds a pair at `threshold` with probability `recall`.

    More similar pairs have higher recall. The false negative budget is split evenly between
    bucketing and collision counting.
    """

    threshold: float = 0.9
    recall: float = 0.998
    projections: int = 40
    block_size: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("Threshold and recall must lie between 0 and 1")
        if not (0 < self.projections < 256 and 0 < self.block_size <= 8192):
            raise ValueError(
                "Use up to 255 projections and blocks of up to 8,192 vectors"
            )

    @property
    def radius(self) -> float:
        """The Euclidean distance between unit vectors at the similarity threshold."""
        return math.sqrt(2 - 2 * self.threshold)

    @property
    def half_window(self) -> float:
        """The window half-width that best separates pairs at `radius` from unrelated pairs."""
        ratio = 2 / self.radius**2
        return self.radius * math.sqrt(ratio * math.log(ratio) / (ratio - 1))

    @property
    def min_collisions(self) -> int:
        """The highest collision cutoff that meets the target recall for pairs at the threshold."""
        collision_prob = math.erf(self.half_window / self.radius / math.sqrt(2))
        num_projections = self.projections
        pmf = (
            math.comb(num_projections, n)
            * collision_prob**n
            * (1 - collision_prob) ** (num_projections - n)
            for n in range(num_projections)
        )
        return sum(cdf <= (1 - self.recall) / 2 for cdf in accumulate(pmf))

    def dealing(self, num_vectors: int) -> tuple[int, int]:
        """Return the number of hash bits and repetitions needed to bucket `num_vectors` vectors."""
        num_bits = (max(num_vectors - 1, 0) // self.block_size).bit_length()
        miss_prob = 1 - (1 - math.acos(self.threshold) / math.pi) ** num_bits
        return num_bits, (
            math.ceil(math.log((1 - self.recall) / 2, miss_prob)) if num_bits else 1
        )

    def _project(
        self, matrix: np.ndarray, stream_id: int, num_projections: int
    ) -> np.ndarray:
        rng = np.random.default_rng([self.seed, stream_id])
        return matrix @ rng.standard_normal((num_projections, matrix.shape[1])).T

    def cells(
        self, matrix: np.ndarray, num_bits: int, num_repetitions: int
    ) -> np.ndarray:
        """Return each vector's bucket id in each of the first `num_repetitions` repetitions."""
        sign_bits = self._project(matrix, 0, num_repetitions * num_bits) > 0
        return sign_bits.reshape(len(matrix), num_repetitions, num_bits) @ (
            1 << np.arange(num_bits)
        )

    def collisions(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count the projections on which each candidate unit vector lies in each query's window."""
        lines, centres = (
            self._project(vectors, 1, self.projections).T
            for vectors in (candidates, queries)
        )
        bitmaps = map(
            partial(_build_window_bitmaps, reach=self.half_window), lines, centres
        )
        return _positional_popcount(bitmaps, len(candidates))

    def links(self, tile: pa.Table, num_bits: int) -> pa.Table:
        """Return the link count and local component root of each linked vector in a tile.

        A pair is counted only in the first repetition where it shares a bucket.
        """
        node, copies, block = (
            tile[name].to_numpy() for name in ("node", "copies", "block")
        )
        repetition, low_block, high_block = (
            tile[name][0].as_py() for name in ("deal", "low", "high")
        )
        matrix = _as_matrix(tile["vector"].combine_chunks())
        squared_norms = np.square(matrix).sum(axis=1)
        unit_vectors = matrix / np.sqrt(squared_norms)[:, None]
        left = np.flatnonzero(block == low_block)
        right = np.flatnonzero(block == high_block)

        is_candidate = (
            self.collisions(unit_vectors[left], unit_vectors[right])
            >= self.min_collisions
        )
        if low_block == high_block:
            is_candidate &= ~np.tri(len(left), dtype=bool)
        row_mask = is_candidate.any(axis=1)
        col_mask = is_candidate.any(axis=0)
        left = left[row_mask]
        right = right[col_mask]
        is_candidate = is_candidate[row_mask][:, col_mask]
        similarities = (
            matrix[left]
            @ matrix[right].T
            / np.sqrt(squared_norms[left, None] * squared_norms[right])
        )
        src, dst = np.nonzero(is_candidate & (similarities >= self.threshold))
        src, dst = left[src], right[dst]
        for prev_buckets in self.cells(matrix, num_bits, repetition).T:
            is_new_pair = prev_buckets[src] != prev_buckets[dst]
            src, dst = src[is_new_pair], dst[is_new_pair]

        degree = np.zeros(len(node), np.int64)
        np.add.at(degree, src, copies[dst])
        np.add.at(degree, dst, copies[src])
        result = {
            "node": node,
            "root": node[_find_component_roots(len(node), src, dst)],
            "links": degree,
        }
        return pa.table(result).filter(degree > 0)


def _is_valid_vector(vector: Column) -> Column:
    all_finite = F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )
    return all_finite & F.exists(vector, lambda x: x != 0)


def _find_links_for_repetitions(
    nodes_df: DataFrame,
    search: CollisionSearch,
    num_bits: int,
    repetitions: tuple[int, ...],
) -> DataFrame:
    """Run `CollisionSearch.links` on every tile of the given repetitions."""

    def assign_buckets(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        bucket_ids = np.empty((len(vectors), len(repetitions)), np.int64)
        for length in np.unique(lengths):
            matrix = _as_matrix(vectors.filter(lengths == length))
            bucket_ids[lengths == length] = search.cells(
                matrix, num_bits, repetitions[-1] + 1
            )[:, repetitions]
        return matrix_to_list_array(bucket_ids)

    def search_tile(tile: pa.Table) -> pa.Table:
        return search.links(tile, num_bits)

    bucketed_df = (
        nodes_df.withColumn(
            "cells", F.arrow_udf(assign_buckets, "array<long>")("vector")
        )
        .select(
            "node",
            "copies",
            "vector",
            F.posexplode_outer("cells").alias("deal", "cell"),
        )
        .withColumns(
            {"deal": F.col("deal") + repetitions[0], "length": F.size("vector")}
        )
    )
    num_blocks = F.round(F.count("*") / search.block_size).cast("int").alias("blocks")
    oversized_buckets_df = materialize_join_side(
        bucketed_df.groupBy(*_CELL_KEYS).agg(num_blocks).filter("blocks > 1")
    )
    return (
        bucketed_df.join(oversized_buckets_df, _CELL_KEYS, "left")
        .fillna({"blocks": 1})
        .withColumn("block", F.pmod(F.hash("node"), "blocks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .groupBy(*_CELL_KEYS, "low", "high")
        .applyInArrow(search_tile, "node long, root long, links long")
    )


def _compute_link_counts_and_components(
    nodes_df: DataFrame, search: CollisionSearch
) -> DataFrame:
    """Compute `n_links` and `component_id` for each distinct vector, keyed by `node`."""
    num_bits, num_repetitions = search.dealing(nodes_df.count())
    links_df = union_by_name(
        checkpoint(_find_links_for_repetitions(nodes_df, search, num_bits, batch))
        for batch in batched(range(num_repetitions), REPETITIONS_PER_PASS)
    )
    components_df = connected_components(links_df.select("node", "root"))
    return (
        with_component_id(nodes_df.drop("vector"), components_df)
        .join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .selectExpr(
            "node", "component_id", "coalesce(links, 0) + copies - 1 as n_links"
        )
    )


def _map_rows_to_nodes(vectors_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Return the `id` and `node` of every valid row. Only duplicate vectors require a join."""
    digest = F.xxhash64("vector").alias("digest")
    duplicate_nodes_df = nodes_df.filter("copies > 1").select(digest, "vector", "node")
    duplicate_rows_df = (
        vectors_df.filter("vector is not null")
        .select("id", digest, "vector")
        .join(
            materialize_join_side(duplicate_nodes_df.select("digest")), "digest", "semi"
        )
        .join(duplicate_nodes_df, ["digest", "vector"])
    )
    return (
        nodes_df.filter("copies = 1")
        .select("id", "node")
        .union(duplicate_rows_df.select("id", "node"))
    )


def find_similar_vectors(
    embeddings: DataFrame,
    search: CollisionSearch = CollisionSearch(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Cluster vectors transitively, linking pairs whose cosine similarity meets the threshold.

    Returns one row per input row with its id, `n_links` (other rows directly linked to it),
    `component_id` (the smallest id in its cluster) and `kept` (whether it has that id). Every link
    is verified in double precision. Identical vectors are searched once, oversized buckets are
    split into tiles of two blocks, and each tile emits one row per vector rather than per pair.

    Vectors that are null, empty, all zero, or contain a null or non-finite element are never
    linked, nor are vectors of different lengths. Duplicate rows are linked to each other. Null ids
    rank last. Empty input returns no rows, and other columns are ignored.
    """
    vector = F.col(vector_col)
    vectors_df = embeddings.select(
        F.col(id_col).alias("id"),
        F.when(_is_valid_vector(vector), vector).alias("vector"),
    )
    with shuffle_cleanup_scope(embeddings.sparkSession):
        nodes_df = checkpoint(
            vectors_df.filter("vector is not null")
            .groupBy("vector")
            .agg(F.count("*").alias("copies"), F.min("id").alias("id"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        components_df = checkpoint(
            _compute_link_counts_and_components(nodes_df, search)
        )
    invalid_df = vectors_df.filter("vector is null").selectExpr(
        "id", "0L as n_links", "id as component_id"
    )
    return (
        _map_rows_to_nodes(vectors_df, nodes_df)
        .join(components_df, "node")
        .select(invalid_df.columns)
        .union(invalid_df)
        .withColumn("kept", F.expr("id <=> component_id"))
        .toDF(id_col, "n_links", "component_id", "kept")
    )
