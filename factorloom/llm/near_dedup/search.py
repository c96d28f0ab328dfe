"""Distributed near-duplicate detection with MinHash LSH.

1. Sketch every text in one scan and deduplicate identical shingle sets to a single node.
2. Bucket nodes by band key and compare each node with the leaders (smallest node ids) of a few of
   its buckets. This connects most of each duplicate cluster in linear time.
3. Exhaustively search buckets that still span several components to find edges missed in step 2.

Steps 2 and 3 both filter candidates by odd sketch distance before joining the full texts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.llm.components import (
    connected_components,
    with_component,
    with_component_id,
)
from factorloom.llm.near_dedup import tiles
from factorloom.llm.near_dedup.sketches import Similarity
from factorloom.llm.tables import (
    materialize_join_side,
    row_hash,
    row_key,
    unique_column_names,
    prepare_for_skew_join,
)
from factorloom.sources.storage import checkpoint

# Maximum number of bucket leaders verified per node in step 2. Affects performance, not results.
LEADERS_TRIED = 3


def _link_identical_sets(sketches: DataFrame) -> DataFrame:
    """Return edges from each duplicate node to the smallest node with the same shingle set."""
    nodes = sketches.select("node", "fingerprint")
    representatives = nodes.groupBy("fingerprint").agg(
        F.min("node").alias("component"), F.count("*").alias("n")
    )
    duplicates = nodes.join(
        prepare_for_skew_join(representatives.filter("n > 1")), "fingerprint"
    )
    return duplicates.filter("node != component").select("node", "component")


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return `bucket`, `node` and `leader` (smallest node) for buckets with at least two nodes."""
    entries = sketches.select("node", F.explode("bands").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    return entries.join(
        materialize_join_side(buckets.filter("n > 1").drop("n")), "bucket"
    )


def _find_leader_candidates(
    buckets: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each node's nearest bucket leaders by sketch distance, as single-node blocks."""
    leaders = nodes.selectExpr("node as leader", "parity as theirs")
    word_indices = range(similarity.sketch_bits // 64)
    distance = F.expr(
        " + ".join(f"bit_count(parity[{i}] ^ theirs[{i}])" for i in word_indices)
    )
    distance_window = Window.partitionBy("node").orderBy("distance", "leader")
    pairs = buckets.filter("node != leader").select("node", "leader").distinct()
    return (
        pairs.join(nodes, "node")
        .join(leaders, "leader")
        .select("node", "n_shingles", "leader", distance.alias("distance"))
        .filter(F.col("distance") <= similarity.max_distance)
        .withColumn("choice", F.row_number().over(distance_window))
        .filter(F.col("choice") <= LEADERS_TRIED)
        .selectExpr("node", "n_shingles", "leader as component", "0L as block")
    )


def _assign_blocks(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's `component`, the component's `weight` in shingles, and the node's `block`."""
    members = with_component(nodes, components)
    weights = members.groupBy("component").agg(F.sum("n_shingles").alias("weight"))
    block = tiles.assign_partition(
        F.ceil(F.col("weight") / tiles.TILE_SHINGLES), "block"
    )
    return members.join(prepare_for_skew_join(weights), "component").withColumn(
        "block", block
    )


def _link_similar_sets(
    sketches: DataFrame, rows: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges that give the same components as linking every similar pair in each bucket."""
    buckets = checkpoint(_find_shared_buckets(sketches))
    candidates = sketches.join(
        materialize_join_side(buckets.select("node").distinct()), "node", "semi"
    )
    candidates = checkpoint(
        candidates.select("node", "row_key", "n_shingles", "parity")
    )
    nodes = candidates.drop("row_key")
    texts = rows.join(
        materialize_join_side(candidates.select("node", "row_key")), "row_key"
    ).drop("row_key")
    texts = checkpoint(texts.distinct())

    requests = checkpoint(_find_leader_candidates(buckets, nodes, similarity))
    singletons = nodes.selectExpr("node", "node as component", "0L as block")
    components = connected_components(
        tiles.verify_candidates(requests, singletons, texts, similarity)
    )

    blocks = checkpoint(_assign_blocks(nodes, components))
    block_members = blocks.select("node", *tiles.BLOCK)
    requests = tiles.find_cross_component_candidates(buckets, blocks, similarity)
    requests = checkpoint(requests.join(nodes.select("node", "n_shingles"), "node"))
    return components.unionByName(
        tiles.verify_candidates(requests, block_members, texts, similarity)
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents that are connected, directly or transitively, by full-text similarity.

    Returns one row per input row with its id, `n_shingles`, `component_id` (the smallest id in its
    cluster), `kept` (whether it has that id), `component` (a numeric cluster label) and `row_key`.
    Every edge is verified on the full shingle sets, and no bucket or candidate list is truncated.

    Words are split on ASCII whitespace. A text shorter than the shingle size yields one shingle;
    a null or blank text yields none and never matches. The similarity threshold is inclusive.
    Clustering uses only the text, so null and duplicate ids do not affect it; null ids sort last.
    Empty input returns no rows, and other columns are ignored.
    """
    rows = docs.select(
        row_key(id_col, text_col).alias("row_key"), F.col(text_col).alias("text")
    )
    sketched = rows.select("row_key", similarity.sketch("text").alias("sketch"))
    sketches = checkpoint(
        sketched.select(
            F.monotonically_increasing_id().alias("node"), "row_key", "sketch.*"
        )
    )
    non_empty = sketches.filter("n_shingles > 0")
    exact_edges = checkpoint(_link_identical_sets(non_empty))
    distinct = non_empty.join(
        materialize_join_side(exact_edges.select("node")), "node", "anti"
    )
    components = connected_components(
        exact_edges.unionByName(_link_similar_sets(distinct, rows, similarity))
    )
    nodes = sketches.select("node", "row_key", "row_key.id", "n_shingles")
    return with_component_id(nodes, components).select(
        F.col("id").alias(id_col),
        "n_shingles",
        "component_id",
        F.expr("id <=> component_id").alias("kept"),
        "component",
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per near-duplicate cluster: the row with the smallest id.

    See `find_near_duplicates` for clustering and edge cases. Ties on the smallest id are broken by
    a hash of the row's columns. Rows with null or blank text are always kept.
    """
    key_col, keep_col, rank_col = unique_column_names(docs, "row_key", "stays", "order")
    clusters = find_near_duplicates(docs, similarity, id_col, text_col).filter(
        "n_shingles > 0"
    )
    representatives = clusters.groupBy("component").agg(
        F.min(F.when(F.col("kept"), F.col("row_key"))).alias("winner"),
        F.count("*").alias("n"),
    )
    decisions = (
        clusters.join(
            prepare_for_skew_join(representatives.filter("n > 1")), "component"
        )
        .groupBy(
            F.col("row_key").alias(key_col), F.expr("row_key = winner").alias(keep_col)
        )
        .count()
    )
    # Only dropped keys and duplicated kept keys need a decision, so other rows can avoid a shuffle.
    decisions = checkpoint(
        decisions.filter(~F.col(keep_col) | (F.col("count") > 1)).drop("count")
    )
    keyed_docs = docs.withColumn(key_col, row_key(id_col, text_col))
    deduplicated = (
        keyed_docs.join(
            materialize_join_side(decisions.filter(keep_col)), key_col, "semi"
        )
        .withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(row_hash(docs))),
        )
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )
    return (
        keyed_docs.join(materialize_join_side(decisions), key_col, "anti")
        .unionByName(deduplicated)
        .drop(key_col)
    )
