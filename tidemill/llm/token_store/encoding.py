"""Encodes text as token ids with the ``tokenizers`` library, caching the result for each word."""

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tidemill.llm.batches import split_by_bytes
from tidemill.llm.tokens.counting import split_at_whitespace
from tidemill.llm.tokens.vocabulary import TOKENIZER_DIR_ENV_VAR

_IDS = pa.list_(pa.uint32())
# Size limits for each batch of text sent to the tokenizer and for each worker's cache.
_ENCODE_BATCH_BYTES = 2**14
_REMEMBERED_BYTES = 96 * 2**20
# Trailing punctuation is split off, so a word has the same cache key with or without it.
_PUNCTUATION = ".,"
# Letters allowed in plain words: Latin and Cyrillic letters that never compose with each other.
# The dotted capital I is excluded because it lowercases to a letter plus a combining mark.
_LETTERS = "".join(
    char
    for char in map(chr, [*range(0x180), *range(0x400, 0x460)])
    if char.lower().isalpha()
)
# Segments that a supported tokenizer pre-tokenizes identically, whether separate or concatenated.
_PROBE = [
    "It's",
    " 12",
    " 345",
    "  words",
    ".",
    "\n\nÉ",
    "\t?!",
    " e",
    ".g",
    ".,x",
    ",1",
    " ",
]


def load_tokenizer(name: str, folder: str | None = None) -> Tokenizer:
    """Load the tokenizer file ``name`` from a local ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return Tokenizer.from_file(
        str(Path(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, ".")) / name)
    )


def _pre_tokens(tokenizer: Tokenizer, text: str) -> list[str]:
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is None:
        return [text]
    return [
        pre_token
        for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        if pre_token
    ]


def _validate_token_boundaries(tokenizer: Tokenizer) -> None:
    """Raise if a token could extend into following whitespace, or from a word into punctuation."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    boundary = re.compile(rf"\s|[a-z][{_PUNCTUATION}]")
    spans_boundary = any(
        token.rstrip or token.single_word or boundary.search(token.content)
        for token in added_tokens
    )
    segment_pre_tokens = [
        pre_token for segment in _PROBE for pre_token in _pre_tokens(tokenizer, segment)
    ]
    if spans_boundary or segment_pre_tokens != _pre_tokens(tokenizer, "".join(_PROBE)):
        raise ValueError(
            "The tokenizer must cut before white space and a word's point or comma."
        )


def _build_char_translation(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Map the space character and each plain letter to its pre-tokenized form.

    Returns None unless a plain word translates to a single pre-token.
    """

    def pre_tokenize(text: str) -> str:
        return "".join(_pre_tokens(tokenizer, text))

    translation = {
        ord(letter): pre_tokenize(f" a{letter}").removeprefix(pre_tokenize(" a"))
        for letter in _LETTERS
    }
    translation[ord(" ")] = pre_tokenize(" a").removesuffix("a")
    probe_word = f" {_LETTERS}{_LETTERS[::-1]}"
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_single_pre_token = _pre_tokens(tokenizer, probe_word) == [
        probe_word.translate(translation)
    ]
    return (
        translation
        if is_single_pre_token
        and not any(token.content.isalpha() for token in added_tokens)
        else None
    )


class Encoder:
    """Encodes texts without truncation or padding, and appends ``end_id`` to each."""

    def __init__(self, tokenizer: Tokenizer, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer.to_str())
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = _build_char_translation(tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        segments, text_offsets = split_at_whitespace(texts, _PUNCTUATION)
        dict_encoded = segments.dictionary_encode()
        segment_tokens = self._ids_of(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        token_offsets = segment_tokens.offsets.to_numpy()[text_offsets]
        ids = np.insert(
            segment_tokens.flatten().to_numpy(), token_offsets[1:], self._end_id
        )
        return pa.ListArray.from_arrays(
            token_offsets + np.arange(len(token_offsets)), ids
        )

    def _ids_of(self, segments: pa.Array) -> pa.ListArray:
        if self._known.nbytes + self._known_ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        cache_indices = (
            pc.index_in(segments, self._known).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            segments.take(misses), rf"^ [{_LETTERS}]+\z"
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False) & bool(self._spelling)

        cache_keys = [self._known]
        cache_values = [self._known_ids]
        for rows, encode_fn in (
            (misses[is_plain], self._ask_model),
            (misses[~is_plain], self._ask_tokenizer),
        ):
            cache_indices[rows] = sum(map(len, cache_keys)) + np.arange(len(rows))
            cache_keys.append(segments.take(rows))
            for batch in split_by_bytes(
                [pa.record_batch({"text": cache_keys[-1]})], "text", _ENCODE_BATCH_BYTES
            ):
                cache_values.append(
                    pa.array(
                        encode_fn(batch["text"].to_numpy(zero_copy_only=False)), _IDS
                    )
                )
        self._known, self._known_ids = pa.concat_arrays(cache_keys), pa.concat_arrays(
            cache_values
        )
        return self._known_ids.take(cache_indices)

    def _ask_tokenizer(self, segments: np.ndarray) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            segments.tolist(), add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]

    def _ask_model(self, words: np.ndarray) -> list[list[int]]:
        """Call the model directly, since pre-tokenizing short text costs far more than merging."""
        tokenize = self._tokenizer.model.tokenize
        translation = self._spelling
        return [
            [token.id for token in tokenize(word.translate(translation))]
            for word in words
        ]

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.large_string()), pa.array(
            [], _IDS
        )


class WorkerEncoderCache:
    """Holds one :class:`Encoder` per worker, so its word cache is reused across tasks."""

    def __init__(self, spark: SparkSession, tokenizer: Tokenizer, end_id: int):
        _validate_token_boundaries(tokenizer)
        # A broadcast persists across tasks, but can only contain classes installed on the worker.
        self._shared = spark.sparkContext.broadcast({"arguments": (tokenizer, end_id)})

    def own(self) -> Encoder:
        """Return the current worker's encoder, creating it on first use."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(*worker_state["arguments"])
        return worker_state["encoder"]

    def release(self) -> None:
        """Destroy the broadcast so workers can free their encoders."""
        self._shared.destroy()
