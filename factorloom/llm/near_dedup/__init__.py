"""Near-duplicate text detection using MinHash LSH, odd sketches and exact shingle verification."""

from factorloom.llm.near_dedup.search import drop_near_duplicates, find_near_duplicates
from factorloom.llm.near_dedup.sketches import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "find_near_duplicates"]
