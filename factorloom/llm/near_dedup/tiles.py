"""Compare candidates in tiles of bounded size, first by odd sketch and then by full shingle set.

Both steps split components into *blocks* of bounded size. A request compares one query document
with one target block, so the pairs of a cluster are never materialized, however large it is.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.llm.near_dedup.sketches import Similarity
from factorloom.llm.tables import materialize_join_side, prepare_for_skew_join
from factorloom.llm.text import sizes_to_offsets, iter_text_chunks

# Size of each side of a tile: in documents for sketches, and in shingles for full sets.
TILE_SKETCHES = 1024
TILE_SHINGLES = 1 << 18
# Approximate limit on requests per tile, since each scans its whole block even for a short text.
TILE_REQUESTS = 256

BLOCK = ["component", "block"]
_REQUEST = pa.schema([(name, pa.int64()) for name in ("node", *BLOCK)])
_LINK = pa.schema([("node", pa.int64()), ("component", pa.int64())])


def assign_partition(n_partitions: Column | str, salt: str) -> Column:
    """Assign each node to one of `n_partitions` partitions using a salted hash."""
    return F.pmod(F.xxhash64(F.lit(salt), "node"), n_partitions)


def _explode_partitions(n_partitions_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n_partitions_col) - 1))


def _compare_sketches(
    batches: Iterator[pa.RecordBatch], percent: int, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = batch.column("members")
        members = tiles.flatten()
        is_query, node, n_shingles, weight, component, block = (
            members.field(name).to_numpy(zero_copy_only=False)
            for name in ("asks", "node", "n_shingles", "weight", *BLOCK)
        )
        parity = (
            members.field("parity")
            .flatten()
            .to_numpy()
            .view(np.uint64)
            .reshape(len(node), -1)
        )
        rank = np.unique(
            np.stack([weight, component], axis=1), axis=0, return_inverse=True
        )[1]
        requests = []
        for rows in np.split(
            np.arange(len(node)), tiles.value_lengths().to_numpy().cumsum()[:-1]
        ):
            queries, targets = rows[is_query[rows]], rows[~is_query[rows]]
            distance = np.zeros((len(queries), len(targets)), np.uint16)
            for query_bits, target_bits in zip(
                parity[queries].T, parity[targets].T, strict=True
            ):
                distance += np.bitwise_count(query_bits[:, None] ^ target_bits)
            is_candidate = (distance <= max_distance) & (
                rank[queries, None] < rank[targets]
            )
            query_idx, target_idx = (
                side[idx]
                for side, idx in zip(
                    (queries, targets), is_candidate.nonzero(), strict=True
                )
            )
            sizes = np.sort([n_shingles[query_idx], n_shingles[target_idx]], axis=0)
            candidates = np.stack(
                [node[query_idx], component[target_idx], block[target_idx]], axis=1
            )
            requests.append(
                np.unique(candidates[100 * sizes[0] >= percent * sizes[1]], axis=0)
            )
        yield pa.record_batch(list(np.concatenate(requests).T), _REQUEST)


def find_cross_component_candidates(
    buckets: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return (`node`, block) pairs where a block member shares a bucket and has a similar sketch.

    `nodes` holds each node's odd sketch, block and component `weight`. Components only query those
    ranked higher by weight, so the bulk of a hot bucket, already one component, issues no requests.
    """
    rank_key = F.struct("weight", "component").alias("standing")
    bucket_components = buckets.join(nodes.select("node", rank_key), "node").groupBy(
        "bucket", "standing"
    )
    grids = (
        bucket_components.count()
        .groupBy("bucket")
        .agg(
            F.ceil(
                (F.sum("count") - F.max_by("count", "standing")) / TILE_SKETCHES
            ).alias("rows"),
            F.ceil(F.sum("count") / TILE_SKETCHES).alias("columns"),
            F.max("standing").component.alias("heaviest"),
        )
    )
    mixed_buckets = buckets.join(
        materialize_join_side(grids.filter("rows > 0")), "bucket"
    ).join(nodes, "node")
    queries = (
        mixed_buckets.filter("component != heaviest")
        .withColumn("column", _explode_partitions("columns"))
        .withColumns({"row": assign_partition("rows", "row"), "asks": F.lit(True)})
    )
    targets = mixed_buckets.withColumn("row", _explode_partitions("rows")).withColumns(
        {"column": assign_partition("columns", "column"), "asks": F.lit(False)}
    )
    member = F.struct("asks", "node", "n_shingles", "weight", *BLOCK, "parity")
    tiles = queries.unionByName(targets).groupBy("bucket", "row", "column")
    compare = partial(
        _compare_sketches,
        percent=similarity.percent,
        max_distance=similarity.max_distance,
    )
    return (
        tiles.agg(F.collect_list(member).alias("members"))
        .mapInArrow(compare, "node long, component long, block long")
        .distinct()
    )


def _with_shingle_sets(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[dict]:
    for batch in batches:
        texts = batch.column("text")
        for chunk in iter_text_chunks(texts):
            shingle_sets = similarity.shingles(texts[chunk])
            rows = batch[chunk].drop_columns("text").to_pylist()
            for row, shingles in zip(
                rows,
                np.split(shingle_sets.values, shingle_sets.offsets[1:-1]),
                strict=True,
            ):
                yield row | {"shingles": shingles}


def _compare_sets(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    edges = []
    for _, rows in groupby(
        _with_shingle_sets(batches, similarity), itemgetter(*BLOCK, "part")
    ):
        tile = list(rows)
        target_sets = [row["shingles"] for row in tile if not row["asks"]]
        sizes = np.array([len(shingles) for shingles in target_sets])
        vocabulary, codes = np.unique(np.concatenate(target_sets), return_inverse=True)
        starts = sizes_to_offsets(sizes)[:-1]
        for row in filter(itemgetter("asks"), tile):
            shingles = row["shingles"]
            positions = np.searchsorted(vocabulary, shingles).clip(
                max=len(vocabulary) - 1
            )
            in_query = np.zeros(len(vocabulary), np.int32)
            in_query[positions[vocabulary[positions] == shingles]] = 1
            n_shared = np.add.reduceat(in_query[codes], starts, dtype=np.int64)
            if (
                100 * n_shared
                >= similarity.percent * (sizes + len(shingles) - n_shared)
            ).any():
                edges.append((row["node"], row["component"]))
    yield pa.record_batch(list(np.array(edges, np.int64).reshape(-1, 2).T), _LINK)


def verify_candidates(
    requests: DataFrame, blocks: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return (`node`, `component`) for requests where a block member meets the Jaccard threshold.

    `requests` must include each node's `n_shingles`. `blocks` maps nodes to blocks, and `texts`
    maps nodes to texts. A hot block is replicated across as many tiles as its requests need.
    """
    tile_load = F.greatest(
        F.sum("n_shingles") / TILE_SHINGLES, F.count("*") / TILE_REQUESTS
    )
    n_tiles = F.ceil(tile_load).alias("parts")
    tile_counts = prepare_for_skew_join(requests.groupBy(*BLOCK).agg(n_tiles))
    queries = requests.join(tile_counts, BLOCK).select(
        *BLOCK,
        assign_partition("parts", "part").alias("part"),
        "node",
        F.lit(True).alias("asks")
    )
    targets = blocks.join(tile_counts, BLOCK).select(
        *BLOCK,
        _explode_partitions("parts").alias("part"),
        "node",
        F.lit(False).alias("asks")
    )
    return (
        queries.unionByName(targets)
        .join(texts, "node")
        .repartition(*BLOCK, "part")
        .sortWithinPartitions(*BLOCK, "part")
        .mapInArrow(
            partial(_compare_sets, similarity=similarity), "node long, component long"
        )
    )
