"""Exact BPE token counts, with merges vectorized across all pre-tokens in a batch."""

from tidemill.llm.tokens.counting import count_tokens
from tidemill.llm.tokens.vocabulary import Vocabulary, load_vocabulary

__all__ = ["Vocabulary", "count_tokens", "load_vocabulary"]
