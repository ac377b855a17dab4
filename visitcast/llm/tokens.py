"""Encode text as token ids using a ``tokenizers`` definition file.

Ids are packed as little-endian integers into binary values that are opaque to Spark. Operators return 32-bit
integers (``numpy.frombuffer(ids, "<u4")``), but use 16 bits for intermediate data if the vocabulary fits.
"""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from visitcast.llm.batches import (
    Batches,
    lengths_to_offsets,
    chunks,
    pack_binary,
    unpack_binary,
)
from visitcast.llm.documents import TEXT

WIDE_ID_DTYPE = "<u4"

# Cache lookups are batched per _LOOKUP_BYTES of text. The cache is cleared once it exceeds _CACHE_BYTES.
_LOOKUP_BYTES = 16 << 20
_CACHE_BYTES = 24 << 20
_WORD_BATCH_SIZE = 256
# Code points up to the end of Cyrillic. No two letters in this range compose under Unicode normalization.
_ALPHABET_CODE_POINTS = range(0x530)

# Split pattern for BPE with end-of-word markers. Like byte-level BPE, it splits at every ``_piece_bounds`` boundary.
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_END_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_CONTEXT_FREE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, which is serialized with Spark tasks, and its end-of-document token id."""

    definition: str
    end_id: int
    size: int

    @classmethod
    def load(
        cls, filename: str, end_id: int, folder: str | None = None
    ) -> "Vocabulary":
        """Load ``filename`` from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], filename).read_text(
            encoding="utf-8"
        )
        return cls(definition, end_id, max(end_id, *token_ids(definition).values()) + 1)

    @property
    def dtype(self) -> np.dtype:
        """The narrowest dtype that fits every token id."""
        return np.dtype("<u2" if self.size <= 1 << 16 else WIDE_ID_DTYPE)

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that treats special tokens as ordinary text, with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def token_ids(definition: str) -> dict[str, int]:
    """Parse the token-to-id mapping from JSON. This avoids loading a tokenizer, whose memory is never released."""
    config = json.loads(definition)
    vocab = config["model"]["vocab"]
    ids = (
        vocab
        if isinstance(vocab, dict)
        else {token: token_id for token_id, (token, _) in enumerate(vocab)}
    )
    return {token["content"]: token["id"] for token in config["added_tokens"]} | ids


def encode_chunks(
    batches: Batches, vocabulary: Vocabulary
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Tokenize non-null texts within a task, yielding each chunk's other columns, flat ids and per-text offsets."""
    encoder = None
    for batch in chunks(batches, limit=_LOOKUP_BYTES):
        encoder = encoder or _CachingEncoder(vocabulary)
        batch_chunks = list(chunks([batch]))
        for chunk, (ids, offsets) in zip(
            batch_chunks, encoder.encode([chunk[TEXT] for chunk in batch_chunks])
        ):
            terminated_ids = np.insert(ids, offsets[1:], vocabulary.end_id)
            yield chunk.drop_columns(TEXT), terminated_ids, offsets + np.arange(
                len(offsets)
            )


class _CachingEncoder:
    """Encodes full texts, caching token ids per word if the tokenizer supports per-word encoding."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = vocabulary.tokenizer()
        self.dtype = vocabulary.dtype
        self.wordwise = _supports_per_word_encoding(json.loads(vocabulary.definition))
        self.spellings = _build_char_map(self.tokenizer) if self.wordwise else {}
        self.known = self.known_ids = pa.array([], pa.binary())

    def encode(
        self, text_arrays: list[pa.Array]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flat token ids and per-text offsets for each array of texts."""
        if self.known.nbytes + self.known_ids.nbytes > _CACHE_BYTES:
            self.known = self.known_ids = pa.array([], pa.binary())
        pieces, text_offsets = zip(*map(self._cut, text_arrays))
        # Dictionary indices follow first occurrence, so cached pieces keep their indices and new ones are appended.
        dict_encoded = (
            pa.chunked_array([self.known, *pieces]).dictionary_encode().combine_chunks()
        )
        starts = len(self.known) + lengths_to_offsets(list(map(len, pieces)))
        self.known_ids = pa.concat_arrays(
            [self.known_ids, self._ids(dict_encoded.dictionary[len(self.known) :])]
        )
        self.known = dict_encoded.dictionary
        for start, stop, offsets in zip(starts, starts[1:], text_offsets):
            ids, piece_offsets = unpack_binary(
                self.known_ids.take(dict_encoded.indices[start:stop]), self.dtype
            )
            yield ids, piece_offsets[offsets]

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, text_offsets = unpack_binary(texts)
        piece_offsets = (
            _piece_bounds(data, text_offsets)
            if self.wordwise
            else np.unique(text_offsets)
        )
        return pack_binary(data, piece_offsets), np.searchsorted(
            piece_offsets, text_offsets
        )

    def _ids(self, pieces: pa.Array) -> pa.Array:
        texts, is_plain = pieces.view(pa.string()), np.zeros(len(pieces), bool)
        if self.wordwise:
            letters = "".join(map(chr, self.spellings)).strip()
            is_plain = pc.match_substring_regex(texts, f"^ ?[{letters}]+$").to_numpy(
                zero_copy_only=False
            )
        encodings = (
            self.tokenizer.encode(text, add_special_tokens=False)
            for text in texts.filter(~is_plain).to_pylist()
        )
        fallback_ids = pa.array(
            [np.array(encoding.ids, self.dtype).tobytes() for encoding in encodings],
            pa.binary(),
        )
        all_ids = pa.concat_arrays(
            [fallback_ids, self._ids_of_plain_words(texts.filter(is_plain))]
        )
        return all_ids.take(
            np.where(
                is_plain, len(fallback_ids) + np.cumsum(is_plain), np.cumsum(~is_plain)
            )
            - 1
        )

    def _ids_of_plain_words(self, words: pa.Array) -> pa.Array:
        """Encode plain words by calling the tokenizer's model directly.

        Normalization and pre-tokenization cost three times as much, and their output is already known for these words.
        """
        tokenize = self.tokenizer.model.tokenize
        lengths = []
        ids = [np.zeros(0, self.dtype)]
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            joined = "\n".join(
                words.slice(start, _WORD_BATCH_SIZE).to_numpy(zero_copy_only=False)
            )
            tokens = list(map(tokenize, joined.translate(self.spellings).split("\n")))
            lengths.extend(map(len, tokens))
            ids.append(
                np.fromiter(
                    map(attrgetter("id"), chain.from_iterable(tokens)), self.dtype
                )
            )
        return pack_binary(np.concatenate(ids), lengths_to_offsets(lengths))


def _build_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map a leading space, and each letter that does not split a word, to its normalized, pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    splits = {
        code: pre_tokenize(f"a{chr(code)}a")
        for code in _ALPHABET_CODE_POINTS
        if chr(code).isalpha()
    }
    letters = {
        code: words[0][1:-1] for code, words in splits.items() if len(words) == 1
    }
    return {ord(" "): pre_tokenize(" a")[0][:-1], **letters}


def _supports_per_word_encoding(definition: dict) -> bool:
    """Return whether all preprocessing steps are known not to use context across :func:`_piece_bounds` boundaries."""
    steps = []
    for stage, steps_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if definition.get(stage):
            steps += definition[stage].get(steps_key, [definition[stage]])

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    return (
        any(matches_any(step, _WORD_LEVEL_PRE_TOKENIZERS) for step in steps)
        and all(
            matches_any(step, _WORD_LEVEL_PRE_TOKENIZERS + _CONTEXT_FREE_NORMALIZERS)
            for step in steps
        )
        and all(token["special"] for token in definition["added_tokens"])
    )


def _piece_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where both pre-tokenizer patterns are guaranteed to split, plus the text boundaries.

    Splits occur before a space or line feed that follows a visible character, between a Latin letter and a non-letter
    ASCII character, and after a single line feed.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_letter = (data | 0x20) - ord("a") < 26
    is_visible = (data > 0x20) & (data < 0x7F)
    # All two-byte characters from U+00C0 onward are visible. Up to U+00FF they are letters, except U+00D7 and U+00F7.
    is_visible_lead_byte = (data >= 0xC3) & (data <= 0xDF)
    ends_visible = is_visible.copy()
    ends_letter = is_letter.copy()
    ends_visible[1:] |= is_visible_lead_byte[:-1]
    ends_letter[1:] |= (
        (prev_bytes == 0xC3) & (next_bytes != 0x97) & (next_bytes != 0xB7)
    )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_line_end = ends_visible[:-1] & (next_bytes == ord("\n"))
    is_boundary[1:-1] = is_line_end | (ends_visible[:-1] & (next_bytes == ord(" ")))
    is_boundary[1:-1] |= ends_letter[:-1] & (next_bytes < 0x80) & ~is_letter[1:]
    is_boundary[2:-1] |= is_line_end[:-1] & (is_visible | is_visible_lead_byte)[2:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
