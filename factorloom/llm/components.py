"""Connected components of an edge list, computed with joins and aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.llm.tables import repeat_until, prepare_for_skew_join


def _orient_edges(links: DataFrame, src: Column | str, dst: Column | str) -> DataFrame:
    """Return distinct edges directed from the larger `node` to the smaller `component`."""
    oriented_df = links.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("component")
    )
    return oriented_df.filter("node != component").distinct()


def _contract(links: DataFrame) -> DataFrame:
    """Run one round of hooking and pointer jumping (Liu and Tarjan, 2019).

    A node's parent is its smallest neighbour. The edge to the parent is redirected to the
    grandparent, and every other edge is replaced by one between the parents of its endpoints.
    The edge count never increases.
    """
    parents_df = prepare_for_skew_join(
        links.groupBy("node").agg(F.min("component").alias("parent"))
    )
    endpoints_df = links.join(parents_df, "node").join(
        parents_df.toDF("component", "next"), "component", "left"
    )
    src = F.when(F.col("component") == F.col("parent"), F.col("node")).otherwise(
        F.col("parent")
    )
    return _orient_edges(endpoints_df, src, F.coalesce("next", "component"))


def _is_star_forest(links: DataFrame) -> bool:
    """Check whether every node with an outgoing edge has degree 1."""
    endpoints_df = links.selectExpr(
        "stack(2, node, true, component, false) as (node, points)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("links"), F.max("points").alias("points")
    )
    return degrees_df.filter("points and links > 1").count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to the smallest node in its component.

    The smallest node itself is omitted. The iteration count is logarithmic in the longest path.
    Skew from high-degree nodes is handled by partial aggregation and skew join splitting.
    """
    return repeat_until(
        _orient_edges(links, *links.columns), _contract, _is_star_forest
    )


def with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add `component` by joining on `node`; an isolated node is its own component."""
    joined_df = nodes.join(components, "node", "left")
    return joined_df.withColumn("component", F.coalesce("component", "node"))


def with_component_id(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add `component` and `component_id` (its smallest `id`) to rows with `node` and `id`."""
    members_df = with_component(nodes, components)
    min_ids_df = members_df.groupBy("component").agg(F.min("id").alias("component_id"))
    return members_df.join(prepare_for_skew_join(min_ids_df), "component")
