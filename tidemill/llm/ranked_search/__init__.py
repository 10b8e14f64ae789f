"""Exact BM25 search of a whole corpus for a set of query texts, in integer arithmetic."""

from tidemill.llm.ranked_search.search import Scoring, rank_documents

__all__ = ["Scoring", "rank_documents"]
