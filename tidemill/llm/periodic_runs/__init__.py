"""Detects and collapses periodic runs (consecutively repeated word sequences) in text."""

from tidemill.llm.periodic_runs.detection import find_runs

__all__ = ["find_runs"]
