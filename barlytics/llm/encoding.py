"""Encode batches of texts into token ids and character offsets using a `tokenizers` vocabulary."""

import json
import os
import re
import zlib
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from barlytics.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    concat_ranges,
    get_byte_buffers,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Each task caches token ids for this many words (about 100 MB) before clearing its cache.
REMEMBERED_WORDS = 650_000
MAX_CACHED_WORD_BYTES = 64
WORDS_PER_CALL = 256

PUNCTUATION = ".,;:!?"
_SPACE, _MAY_BE_SPACE, _LETTER, _PUNCTUATION, _OTHER = range(5)
_BYTE_KINDS = np.full(256, _OTHER, np.uint8)
# The leading UTF-8 bytes of all whitespace characters.
_BYTE_KINDS[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = _MAY_BE_SPACE
_BYTE_KINDS[list(b" \n")] = _SPACE
_BYTE_KINDS[list(ascii_letters.encode())] = _LETTER
_BYTE_KINDS[list(PUNCTUATION.encode())] = _PUNCTUATION


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer shipped with tasks, so its file need not exist on the executors."""

    compressed: bytes
    special_as_text: bool

    @classmethod
    def read(
        cls,
        path: str | None = None,
        extra_special_tokens: tuple[str, ...] = (),
        special_as_text: bool = False,
    ) -> "Vocabulary":
        """Read a vocabulary file, defaulting to the byte-level one in `$TOKENIZER_DIR`.

        With `special_as_text`, special token strings in the input are encoded as ordinary text.
        Any truncation or padding configured in the file is disabled.
        """
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        tokenizer = Tokenizer.from_file(str(file))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.add_special_tokens(list(extra_special_tokens))
        return cls(zlib.compress(tokenizer.to_str().encode(), 1), special_as_text)

    def settings(self) -> str:
        """Return the tokenizer configuration as JSON."""
        return zlib.decompress(self.compressed).decode()

    def tokenizer(self) -> Tokenizer:
        """Build a new tokenizer instance."""
        tokenizer = Tokenizer.from_str(self.settings())
        tokenizer.encode_special_tokens = self.special_as_text
        return tokenizer


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch of texts. `starts` and `ends` are per-text code point offsets."""

    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Encoder:
    """Encodes whole texts exactly as `Tokenizer.encode(text, add_special_tokens=False)` does.

    Byte-level BPE never merges across word boundaries. For such a vocabulary, a task tokenizes
    each distinct word once and caches the result, which is several times faster.
    """

    def __init__(self, vocabulary: Vocabulary):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = vocabulary.tokenizer()
        self._token_bytes = _token_bytes(json.loads(vocabulary.settings()))
        self._known: dict[bytes, bytes] = {}

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's bounds within them."""
        if self._token_bytes is None:
            return self._encode(texts.to_pylist())
        data, text_bounds = get_byte_buffers(texts)
        is_boundary = _flag_word_boundaries(data, text_bounds)
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = to_binary_array(word_bounds, data).dictionary_encode()
        ids, bounds = self._word_ids(words.dictionary)
        word_indices = words.indices.to_numpy()
        sizes = np.diff(bounds)[word_indices]
        first_words = np.searchsorted(word_bounds, text_bounds)
        return (
            ids[concat_ranges(bounds[word_indices], sizes)],
            sizes_to_bounds(sizes)[first_words],
        )

    def with_offsets(self, texts: pa.Array) -> Tokens:
        """Return token ids and character spans. Tokens that split a character each span it."""
        if self._token_bytes is None:
            encodings = self._tokenizer.encode_batch(
                texts.to_pylist(), add_special_tokens=False
            )
            spans = np.array(
                [span for enc in encodings for span in enc.offsets], np.int64
            )
            return Tokens(*_flatten_token_ids(encodings), *spans.reshape(-1, 2).T)
        ids, bounds = self.ids(texts)
        data, text_bounds = get_byte_buffers(texts)
        char_pos = sizes_to_bounds((data & 0xC0) != 0x80)
        byte_pos = sizes_to_bounds(self._token_bytes[ids])
        base = np.repeat(char_pos[text_bounds[:-1]], np.diff(bounds))
        return Tokens(
            ids,
            bounds,
            char_pos[byte_pos[:-1] + 1] - 1 - base,
            char_pos[byte_pos[1:]] - base,
        )

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_token_ids(
            self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        )

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        keys = words.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._known.get, keys))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for index, ids in zip(
            cache_misses, self._encode_words([keys[i] for i in cache_misses])
        ):
            packed[index] = ids
            if len(keys[index]) <= MAX_CACHED_WORD_BYTES:
                self._known[keys[index]] = ids
        sizes = np.fromiter(map(len, packed), np.int64, len(packed))
        return np.frombuffer(b"".join(packed), "<u4"), sizes_to_bounds(sizes // 4)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words in batches, concatenating them only where the word boundary is preserved."""
        joined = b"".join(words)
        bounds = sizes_to_bounds(np.fromiter(map(len, words), np.int64, len(words)))
        splits = ~_flag_word_boundaries(np.frombuffer(joined, np.uint8), bounds)[bounds]
        splits[::WORDS_PER_CALL] = True
        ids, _ = self._encode(
            [joined[a:b].decode() for a, b in pairwise(bounds[splits].tolist())]
        )
        packed_bounds = 4 * np.searchsorted(
            sizes_to_bounds(self._token_bytes[ids]), bounds
        )
        packed = ids.tobytes()
        return [packed[start:end] for start, end in pairwise(packed_bounds.tolist())]


def _flatten_token_ids(encodings: list) -> tuple[np.ndarray, np.ndarray]:
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
    )
    return ids, sizes_to_bounds([len(encoding) for encoding in encodings])


def _flag_word_boundaries(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Flag the last whitespace before a word in the same text, and punctuation after a letter."""
    kinds = _BYTE_KINDS.take(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (kinds[:-1] == _SPACE) & (kinds[1:] > _MAY_BE_SPACE)
    is_boundary[bounds - 1] = False
    is_boundary[1:-1] |= (kinds[:-1] == _LETTER) & (kinds[1:] == _PUNCTUATION)
    return is_boundary


def _token_bytes(settings: dict) -> np.ndarray | None:
    """Return token byte lengths indexed by id, or None if this is not plain byte-level BPE."""
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    added = settings["added_tokens"]
    is_plain_bpe = (
        model["type"] == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not (settings["normalizer"] or settings["post_processor"])
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
        and not any(
            re.search(rf"[\s{PUNCTUATION}]", token["content"]) for token in added
        )
    )
    if not is_plain_bpe:
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added}
    table = np.zeros(max(sizes) + 1, np.int64)
    table[list(sizes)] = list(sizes.values())
    return table
