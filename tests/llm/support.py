"""Helpers for building small test corpora. All text is generated from random syllables."""

from collections.abc import Hashable, Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.frames import create_small_df

SYLLABLES = "ka lo mi nu pe ra si tu ve zo an el".split()


def words(rng: Random, count: int, syllables: list[str] = SYLLABLES) -> list[str]:
    """Generate `count` random words of one to four syllables."""
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def prose(rng: Random, count: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate a random text of `count` words."""
    return " ".join(words(rng, count, syllables))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (`doc_id`, `text`) rows."""
    return create_small_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add sentinel columns: each name, its `_NAME` variant, and one name that needs quoting."""
    extra_cols = [*names, *(f"_{name.upper()}" for name in names), "odd `name`.x"]
    return df.withColumns({name: F.lit("mine") for name in extra_cols})


def preserves_columns(
    result_df: DataFrame, input_df: DataFrame, *replaced_cols: str
) -> bool:
    """Check that all columns from `with_conflicting_columns` except `replaced_cols` are intact."""
    sentinel_cols = {
        name for name, value in input_df.first().asDict().items() if value == "mine"
    }
    return {
        name for name, value in result_df.first().asDict().items() if value == "mine"
    } == (sentinel_cols - set(replaced_cols))


def smallest_reachable(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {node: min(component) for node, component in components.items()}
