"""Tokenize the same bytes with two tokenizers and find their shared token boundaries.

Each tokenizer reports token spans as character offsets. These are exact unless a token ends inside
a multi-byte character: a byte-level token's span then covers the whole character, while a
byte-fallback token's span covers none of it. Those offsets are corrected using the decoded bytes.

If neither tokenizer can merge a word with the following space, texts are split at those spaces and
each distinct segment is aligned once and cached, which is several times faster.
"""

import json
import os
from collections.abc import Iterable
from itertools import batched, chain
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from citerate.llm.arrays import lengths_to_offsets

_TOKENS = pa.list_(pa.uint32())
_SPACE_MARK = "▁"
_MEMORY_BYTES = 64 * 2**20
_SEGMENTS_PER_LINE = 16
_LINES_PER_CALL = 1024


class _ByteLevelTokenizer:
    """A byte-level BPE tokenizer from ``tokenizers``. ``entries`` maps each id to its bytes."""

    def __init__(self, config_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Disable the post-processor: it adds no ids here, but could trim spaces from the spans.
        config = json.loads(config_json) | dict.fromkeys(
            ["post_processor", "truncation", "padding"]
        )
        self._tokenizer = Tokenizer.from_str(json.dumps(config))
        self._tokenizer.encode_special_tokens = True
        # Printable Latin-1 bytes map to themselves; the rest map to code points starting at U+0100.
        remapped_bytes = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        to_latin = dict(enumerate(remapped_bytes, 256))
        vocab = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self.entries = pa.array(
            [token.translate(to_latin).encode("latin-1", "replace") for token in vocab]
        )
        pre_tokenizer = config["pre_tokenizer"] or {}
        self.parts_words = (
            (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
            == ("ByteLevel", True)
            and not (config["normalizer"] or config["model"].get("dropout"))
            and all(token["special"] for token in config["added_tokens"])
        )

    def spans(self, lines: Iterable[str]) -> list[tuple[list, list]]:
        encodings = self._tokenizer.encode_batch(list(lines), add_special_tokens=False)
        return [(encoding.ids, encoding.offsets) for encoding in encodings]


class _SentencePieceTokenizer:
    """A SentencePiece model that adds a prefix space. ``entries`` maps each id to its bytes."""

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        pieces = [
            processor.id_to_piece(piece_id)
            for piece_id in range(processor.get_piece_size())
        ]
        self.entries = pa.array(
            (
                bytes([int(piece[1:-1], 16)])
                if processor.is_byte(piece_id)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for piece_id, piece in enumerate(pieces)
        )
        self.parts_words = all(
            _SPACE_MARK not in piece.lstrip(_SPACE_MARK) for piece in pieces
        )

    def spans(self, lines: Iterable[str]) -> list[tuple[list, list]]:
        """Return ids and offsets for space-prefixed lines. Offsets exclude the prefix space."""
        encodings = self._processor.encode_as_offset_mapping(
            [line[1:] for line in lines], num_threads=1
        )
        return list(map(itemgetter("ids", "offsets"), encodings))


class _SegmentTokens(NamedTuple):
    """One tokenizer's tokens for concatenated segments, with each token's end byte offset."""

    ids: np.ndarray
    ends: np.ndarray
    first_of_segment: np.ndarray
    spells_segment: np.ndarray


class TokenizerPair:
    """A byte-level ``tokenizers`` tokenizer (side A) and a SentencePiece model (side B).

    Both encode the text with a prefix space and treat special token strings as plain text. When
    broadcast, one instance is reused by all of a job's tasks in a worker and then freed.
    """

    def __init__(self, config_json_a: str, model_b: bytes):
        self._files = config_json_a, model_b
        self._sides = _ByteLevelTokenizer(config_json_a), _SentencePieceTokenizer(
            model_b
        )
        self.entries = [tokenizer.entries for tokenizer in self._sides]
        self._parts_words = all(tokenizer.parts_words for tokenizer in self._sides)
        self._memory = [
            pa.array([], dtype) for dtype in (pa.large_binary(), _TOKENS, _TOKENS)
        ]

    @classmethod
    def read(
        cls, file_a: str, file_b: str, directory: str | None = None
    ) -> "TokenizerPair":
        """Load both tokenizer files from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""))
        return cls((path / file_a).read_text("utf-8"), (path / file_b).read_bytes())

    def __reduce__(self) -> tuple:
        return TokenizerPair, self._files

    def align(self, texts: pa.Array) -> list[pa.ListArray]:
        """Return each side's tokens per text, packed as ``id << 1 | ends_at_shared_boundary``.

        A text has no tokens if it is null, empty, or fails to round-trip on either side.
        """
        segments, text_offsets = self._take_apart(texts)
        dict_encoded = segments.dictionary_encode()
        indices = self._recall(dict_encoded.dictionary)[dict_encoded.indices.to_numpy()]
        is_valid_segment = self._memory[1].value_lengths().to_numpy()[indices] > 0
        is_valid_text = (
            np.diff(lengths_to_offsets(~is_valid_segment)[text_offsets]) == 0
        )
        n_segments = np.diff(text_offsets)
        indices, offsets = indices[
            np.repeat(is_valid_text, n_segments)
        ], lengths_to_offsets(n_segments * is_valid_text)
        sides = (tokens.take(indices) for tokens in self._memory[1:])
        return [
            pa.ListArray.from_arrays(side.offsets.take(offsets), side.values)
            for side in sides
        ]

    def _take_apart(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into space-prefixed segments and return them with per-text segment offsets."""
        prefixed = [
            b" " + text if text else b""
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        text_offsets = lengths_to_offsets(list(map(len, prefixed)))
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._parts_words:
            spaces = np.flatnonzero(data == ord(" "))
            is_boundary[spaces] = ~_follows_whitespace(data, spaces)
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        return _split_bytes(data, segment_offsets), np.searchsorted(
            segment_offsets, text_offsets
        )

    def _recall(self, segments: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct segments, aligning and caching any misses."""
        if sum(column.nbytes for column in self._memory) > _MEMORY_BYTES:
            # Frequent segments tend to be cached first, so evict the newer half.
            self._memory = [column[: len(column) // 2] for column in self._memory]
        matches = pc.index_in(self._memory[0], segments).fill_null(-1).to_numpy()
        indices = np.full(len(segments), -1)
        indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        if len(misses := segments.filter(indices < 0)):
            indices[indices < 0] = len(matches) + np.arange(len(misses))
            new_entries = [misses, *self._cut_new(misses)]
            self._memory = [
                pa.concat_arrays(chunks) for chunks in zip(self._memory, new_entries)
            ]
        return indices

    def _cut_new(self, segments: pa.Array) -> list[pa.ListArray]:
        """Return each side's tokens per segment, empty where either side fails to round-trip."""
        segment_offsets = lengths_to_offsets(pc.binary_length(segments).to_numpy())
        data = np.frombuffer(b"".join(segments.to_pylist()), np.uint8)
        # Batch segments into lines for speed. Break after trailing whitespace so that it cannot
        # merge with the next segment's prefix space.
        segments_per_line = _SEGMENTS_PER_LINE if self._parts_words else 1
        is_break = (
            np.arange(len(segment_offsets)) % segments_per_line == 0
        ) | _follows_whitespace(data, segment_offsets)
        line_offsets = np.union1d(segment_offsets[is_break], segment_offsets[-1:])
        a, b = (
            _tokenize_segments(tokenizer, data, line_offsets, segment_offsets)
            for tokenizer in self._sides
        )
        valid_indices = pa.array(
            np.arange(len(segments)), mask=~(a.spells_segment & b.spells_segment)
        )
        return [
            pa.ListArray.from_arrays(
                side.first_of_segment,
                side.ids << 1 | np.isin(side.ends, other.ends, kind="table"),
            )
            .take(valid_indices)
            .fill_null([])
            for side, other in ((a, b), (b, a))
        ]


def _tokenize_segments(
    tokenizer: _ByteLevelTokenizer | _SentencePieceTokenizer,
    data: np.ndarray,
    line_offsets: np.ndarray,
    segment_offsets: np.ndarray,
) -> _SegmentTokens:
    """Encode the lines and assign each token to the segment in which it ends."""
    ids, coarse_ends = _encode_with_offsets(tokenizer, data, line_offsets)
    token_bytes = tokenizer.entries.take(ids)
    decoded = np.frombuffer(token_bytes.buffers()[2], np.uint8)
    token_offsets = lengths_to_offsets(pc.binary_length(token_bytes).to_numpy())

    # For a token that ends mid-character, count bytes back from the next exact token boundary.
    exact_indices = np.flatnonzero(
        np.append(_is_char_start(decoded[token_offsets[1:-1]]), True)
    )
    anchors = np.repeat(exact_indices, np.diff(exact_indices, prepend=-1))
    ends = coarse_ends[anchors] - (token_offsets[anchors + 1] - token_offsets[1:])

    first_tokens = np.searchsorted(ends, segment_offsets, "right")
    round_trips = pc.equal(
        _split_bytes(decoded, token_offsets[first_tokens]),
        _split_bytes(data, segment_offsets),
    )
    return _SegmentTokens(ids, ends, first_tokens, np.asarray(round_trips))


def _encode_with_offsets(
    tokenizer: _ByteLevelTokenizer | _SentencePieceTokenizer,
    data: np.ndarray,
    line_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids for all lines and their span ends as byte offsets into ``data``."""
    ids, ends, counts = [], [], []
    for lines in batched(_split_bytes(data, line_offsets).to_pylist(), _LINES_PER_CALL):
        line_ids, line_spans = zip(*tokenizer.spans(map(bytes.decode, lines)))
        ids.append(np.fromiter(chain.from_iterable(line_ids), np.uint32))
        ends.append(
            np.fromiter(map(itemgetter(1), chain.from_iterable(line_spans)), np.int64)
        )
        counts += map(len, line_ids)
    char_to_byte = np.append(np.flatnonzero(_is_char_start(data)), len(data))
    line_starts = np.searchsorted(char_to_byte, line_offsets[:-1]) + isinstance(
        tokenizer, _SentencePieceTokenizer
    )
    return (
        np.concatenate(ids),
        char_to_byte[np.repeat(line_starts, counts) + np.concatenate(ends)],
    )


def _is_char_start(utf8: np.ndarray) -> np.ndarray:
    return utf8 & 0xC0 != 0x80


def _split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of two-byte suffixes that may be whitespace to either tokenizer."""
    table = np.zeros((256, 256), bool)
    for char in [*filter(str.isspace, map(chr, range(0x3001))), _SPACE_MARK]:
        *leading_bytes, last_byte = char.encode()
        table[leading_bytes[-1:] or slice(None), last_byte] = True
    return table


_WHITESPACE_SUFFIX_TABLE = _build_whitespace_suffix_table()


def _follows_whitespace(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _WHITESPACE_SUFFIX_TABLE[data[offsets - 2], data[offsets - 1]]
