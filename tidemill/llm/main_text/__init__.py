"""Main text extraction from web pages, using a conditional random field over text blocks."""

from tidemill.llm.main_text.extraction import extract_main_text, train_extractor
from tidemill.llm.main_text.starter_pages import starter_pages

__all__ = ["extract_main_text", "starter_pages", "train_extractor"]
