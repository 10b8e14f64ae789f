"""A byte-level BPE vocabulary, loaded from a ``tokenizers`` JSON file.

Text is split with the file's own normaliser and pre-tokeniser, so the Unicode tables match those
the vocabulary is normally used with. The BPE merges are applied by this package.
"""

import json
import os
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tidemill.llm.tokens.merging import MergeTable

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# A supported pre-tokeniser splits these segments the same way, separately or concatenated.
_PROBE = ["It's", " 12", " 345", "  words.", "\n\nÉ", "\t?!", " "]


def load_vocabulary(name: str, folder: str | None = None) -> "Vocabulary":
    """Load the file ``name`` from a local ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    path = Path(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, ".")) / name
    return Vocabulary(Tokenizer.from_str(path.read_text(encoding="utf-8")))


class Vocabulary:
    """Counts tokens in text segments. Small enough to serialise and send to executors."""

    def __init__(self, tokenizer: Tokenizer):
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        added_tokens = config["added_tokens"]
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._require_support(model, added_tokens)

        contents = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._added = re.compile("|".join(map(re.escape, contents)) or "(?!)")
        ids = model["vocab"]
        merges = [
            (ids[left], ids[right], ids[left + right])
            for left, right in model["merges"]
        ]
        self._merges = MergeTable(merges, max(ids.values()) + 1)
        self._inner_ids = _ids_by_code_point(ids, "")
        self._final_ids = _ids_by_code_point(ids, model["end_of_word_suffix"] or "")

    def count(self, segments: Sequence[str]) -> np.ndarray:
        """Return the token count of each segment. An added special token counts as one."""
        pre_tokens, offsets, special_counts = [], [0], []
        for segment in segments:
            parts = self._added.split(segment)
            for part in parts:
                pre_tokens += self._pre_tokens(part)
            offsets.append(len(pre_tokens))
            special_counts.append(len(parts) - 1)
        totals = np.append(
            0, np.cumsum(self._merges.count_survivors(*self._ragged(pre_tokens)))
        )
        return np.diff(totals[offsets]) + np.array(special_counts, np.int64)

    def _pre_tokens(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        return [
            token for token, _ in self._pre_tokenizer.pre_tokenize_str(text) if token
        ]

    def _ragged(self, pre_tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-tokens as a flat symbol array and lengths, ending each with a stop symbol."""
        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens)) + 1
        code_points = np.frombuffer(
            "\0".join([*pre_tokens, ""]).encode("utf-16-le"), "<u2"
        )
        stop_positions = np.cumsum(lengths) - 1
        symbols = self._inner_ids[code_points]
        symbols[stop_positions - 1] = self._final_ids[code_points[stop_positions - 1]]
        symbols[stop_positions] = self._merges.stop
        return symbols, lengths

    def _require_support(self, model: dict, added_tokens: list[dict]) -> None:
        if model["type"] != "BPE" or any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS)):
            raise ValueError(
                f"Only BPE without {', '.join(_UNSUPPORTED_MODEL_OPTIONS)} is supported."
            )
        for token in added_tokens:
            content = token["content"]
            if any(map(token.get, _UNSUPPORTED_TOKEN_OPTIONS)) or re.search(
                r"\s", content
            ):
                raise ValueError(
                    f"The added token {content!r} must match as one plain word."
                )
        pre_tokens = (
            self._pre_tokens("".join(_PROBE))
            if self._pre_tokenizer is not None
            else [" "]
        )
        if not set("".join(pre_tokens)) <= set(ByteLevel.alphabet()):
            raise ValueError("Only byte-level vocabularies are supported.")
        if pre_tokens != [
            token for segment in _PROBE for token in self._pre_tokens(segment)
        ]:
            raise ValueError(
                "The pre-tokeniser must always cut where white space begins."
            )


def _ids_by_code_point(ids: dict[str, int], suffix: str) -> np.ndarray:
    """Map the code points of the 256 byte-level characters to the id of ``char + suffix``."""
    alphabet = ByteLevel.alphabet()
    table = np.zeros(max(map(ord, alphabet)) + 1, np.int32)
    table[[ord(char) for char in alphabet]] = [ids[char + suffix] for char in alphabet]
    return table
