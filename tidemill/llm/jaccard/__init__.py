"""Exact Jaccard self-join on word shingles, indexed with count-vector R-trees."""

from tidemill.llm.jaccard.join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)

__all__ = ["drop_near_duplicates", "near_duplicate_groups", "similar_pairs"]
