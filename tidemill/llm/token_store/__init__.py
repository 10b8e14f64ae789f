"""Stores token ids in raw binary shards, with an index for constant-time document lookup."""

from tidemill.llm.token_store.encoding import load_tokenizer
from tidemill.llm.token_store.reading import TokenReader, fetch_tokens
from tidemill.llm.token_store.writing import write_tokens

__all__ = ["TokenReader", "fetch_tokens", "load_tokenizer", "write_tokens"]
