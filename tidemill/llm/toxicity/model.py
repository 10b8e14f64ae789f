"""Noisy-or toxicity model: a document is toxic if any of its sentences is toxic.

A sentence's toxicity probability is the sigmoid of a bias plus the weights of its features (cues),
which are its words and their stems. Weights are non-negative, so padding an insult with polite
words does not lower its score. The combined probability of all sentences without features is
capped, so length alone cannot make a text toxic.
"""

import hashlib
import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tidemill.llm.fitting import descend

SENTENCE_TERMINATORS = ".!?。！？"
SENTENCE = re.compile(
    rf"[^\s{SENTENCE_TERMINATORS}][^{SENTENCE_TERMINATORS}\n]*[{SENTENCE_TERMINATORS}]*"
)

_WORD = re.compile(r"[^\W_]+")
_STEM_LENGTHS = (4, 5, 6, 7)
_SPELT_LENGTH = 64
_START_BIAS, _START_WEIGHT = -6.0, 0.5
_STEPS, _RATE = 400, 0.3


def distinct_words(text: str) -> set[str]:
    """Return the distinct lower-cased alphanumeric words in ``text``."""
    return set(_WORD.findall(text.lower()))


def cues_of(word: str) -> list[str]:
    """Return a word's features: the word (hashed if very long) and its hyphen-suffixed stems."""
    term = (
        word
        if len(word) <= _SPELT_LENGTH
        else hashlib.sha256(word.encode()).hexdigest()
    )
    return [
        term,
        *(f"{word[:length]}-" for length in _STEM_LENGTHS if length <= len(word)),
    ]


def hazard(logits: np.ndarray) -> np.ndarray:
    """Return ``-log P(non-toxic)`` for each sentence. Hazards are additive under noisy-or."""
    return np.logaddexp(0, logits)


def probability(hazards: np.ndarray) -> np.ndarray:
    """Convert sentence hazards, or their per-document sums, to toxicity probabilities."""
    return -np.expm1(-hazards)


@dataclass(frozen=True)
class NoisyOrModel:
    """Model parameters: the bias (logit of a sentence without features) and feature weights."""

    bias: float
    weights: Mapping[str, float]

    def word_weight(self, word: str) -> float:
        """Return the word's contribution to the sentence logit."""
        return sum(self.weights.get(feature, 0.0) for feature in cues_of(word))


class Bags(NamedTuple):
    """Labelled documents as flat arrays. Sentences without features are stored only as counts."""

    labels: np.ndarray
    importance: np.ndarray
    plain_sentences: np.ndarray
    document_of_sentence: np.ndarray
    sentence_of_mention: np.ndarray
    cue_of_mention: np.ndarray


def fit(bags: Bags, features: list[str], penalty: float) -> NoisyOrModel:
    """Maximise the log-likelihood of the document labels with an L1 ``penalty`` on the weights.

    The penalty leaves weight only on features that explain labels no other feature does.
    """
    n_documents = len(bags.labels)
    n_sentences = len(bags.document_of_sentence)

    def gradient(parameters: np.ndarray) -> np.ndarray:
        bias, weights = parameters[0], parameters[1:]
        mention_weights = weights[bags.cue_of_mention]
        hazards = hazard(
            bias + np.bincount(bags.sentence_of_mention, mention_weights, n_sentences)
        )
        totals = np.bincount(bags.document_of_sentence, hazards, n_documents)
        totals = np.clip(totals + bags.plain_sentences * hazard(bias), 1e-9, 50)
        d_total = bags.importance * np.where(bags.labels, -1 / np.expm1(totals), 1)
        d_logit = d_total[bags.document_of_sentence] * probability(hazards)
        d_bias = d_logit.sum() + d_total @ bags.plain_sentences * probability(
            hazard(bias)
        )
        d_weight = np.bincount(
            bags.cue_of_mention, d_logit[bags.sentence_of_mention], len(features)
        )
        return np.append(d_bias, d_weight + penalty)

    x0 = np.append(_START_BIAS, np.full(len(features), _START_WEIGHT))
    bias, *weights = descend(
        gradient, x0, _STEPS, _RATE, np.append(-np.inf, [0] * len(features))
    )
    nonzero = {
        name: float(value)
        for name, value in zip(features, weights, strict=True)
        if value
    }
    return NoisyOrModel(float(bias), nonzero)
