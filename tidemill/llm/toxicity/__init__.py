"""Toxicity detection by multiple-instance learning: sentence scores from document-level labels."""

from tidemill.llm.toxicity.model import NoisyOrModel
from tidemill.llm.toxicity.scoring import score_documents
from tidemill.llm.toxicity.training import Training, train_model

__all__ = ["NoisyOrModel", "Training", "score_documents", "train_model"]
