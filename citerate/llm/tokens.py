"""Encode texts as token IDs using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from citerate.llm.arrays import lengths_to_offsets
from citerate.llm.text import split_words

_IDS = pa.list_(pa.uint32())
_MEMORY_BYTES = 96 * 2**20
_TEXTS_PER_CALL = 512
_WORDS_PER_LINE = 64
_PLAIN_WORD = r"^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,;:!?]?$"
# A split pattern that drops whitespace and never matches across it.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = [
    *(
        {"type": kind}
        for kind in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
    ),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORDWISE_SPLITTERS = [
    *({"type": kind} for kind in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")),
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ.get("TOKENIZER_DIR", ""), name).read_text("utf-8")


class TokenEncoder:
    """Encoder whose output matches tokenizing each full text without adding special tokens.

    If the tokenizer encodes words independently, each word is encoded on first use and cached,
    which is several times faster. Otherwise, full texts are passed to the tokenizer.
    When broadcast, one encoder is reused by all of a job's tasks in a worker and then released.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = _encodes_words_independently(json.loads(definition))
        self._closes_word = _end_of_word_mask(self._tokenizer)
        self._memory = pa.array([], pa.string()), pa.array([], _IDS)

    def __reduce__(self) -> tuple:
        return TokenEncoder, (self._definition,)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and the token count per text (0 for null texts)."""
        if not self._wordwise:
            ids = self._encode_each(texts.fill_null(""))
            return ids.flatten().to_numpy(), np.diff(ids.offsets.to_numpy())
        words, n_words = split_words(texts)
        words = words.cast(pa.string()).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return ids.flatten().to_numpy(), np.diff(
            ids.offsets.to_numpy()[lengths_to_offsets(n_words)]
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        cached_words, ids = self._memory
        if cached_words.nbytes + ids.nbytes > _MEMORY_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be cached first.
            cached_words, ids = (
                cached_words[: len(cached_words) // 2],
                ids[: len(cached_words) // 2],
            )
        matches = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))
        ids = pa.concat_arrays([ids, self._encode_words(new_words)])
        self._memory = pa.concat_arrays([cached_words, new_words]), ids
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words. For speed, join plain words into lines and split at end-of-word tokens."""
        if not self._closes_word.any():
            return self._encode_each(words)
        is_plain = np.asarray(pc.match_substring_regex(words, _PLAIN_WORD))
        plain_words = words.filter(is_plain)
        line_offsets = np.append(
            np.arange(0, len(plain_words), _WORDS_PER_LINE), len(plain_words)
        )
        lines = pc.binary_join(pa.ListArray.from_arrays(line_offsets, plain_words), " ")
        ids = self._encode_each(lines).flatten().to_numpy()
        ends = np.append(0, np.flatnonzero(self._closes_word[ids]) + 1)
        # Expect one end-of-word token per word, plus one for any trailing punctuation mark.
        end_offsets = lengths_to_offsets(2 - np.asarray(pc.utf8_is_alpha(plain_words)))
        if end_offsets[-1] != len(ends) - 1:
            return self._encode_each(words)
        other_ids = self._encode_each(words.filter(~is_plain))
        all_ids = pa.concat_arrays(
            [other_ids, pa.ListArray.from_arrays(ends[end_offsets], ids)]
        )
        return all_ids.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], _IDS)]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL].cast(pa.binary()).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                [text.decode(errors="replace") for text in batch],
                add_special_tokens=False,
            )
            chunks.append(pa.array([encoding.ids for encoding in encodings], _IDS))
        return pa.concat_arrays(chunks)


def _end_of_word_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask, indexed by token ID, of tokens with the model's end-of-word suffix, if any."""
    vocabulary = tokenizer.get_vocab()
    mask = np.zeros(max(vocabulary.values()) + 1, bool)
    if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
        mask[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
    return mask


def _encodes_words_independently(definition: dict) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the full text."""

    def get_steps(component: dict | None, key: str) -> list[dict]:
        return component.get(key, [component]) if component else []

    normalizers = get_steps(definition.get("normalizer"), "normalizers")
    first, *rest = get_steps(definition.get("pre_tokenizer"), "pretokenizers") or [None]
    added_tokens = [token["content"] for token in definition["added_tokens"]]
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and first in _WORDWISE_SPLITTERS
        and all(step["type"] in ("ByteLevel", "Digits", "Punctuation") for step in rest)
        and all(token.split() == [token] for token in added_tokens)
        and not definition["model"].get("dropout")
    )
