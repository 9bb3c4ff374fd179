"""Vectorised text processing on arrays of code points and word spans, avoiding per-word loops."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from barlytics.llm.arrays import (
    RangeHasher,
    sizes_to_bounds,
    get_byte_buffers,
    bounds_to_row_indices,
)

NUM_CODE_POINTS = 0x110000


class CharacterClasses:
    """Map each code point to the 1-based index of the last matching pattern, or 0 if none match."""

    def __init__(self, *patterns: str):
        utf32_bytes = np.arange(NUM_CODE_POINTS, dtype="<u4").tobytes()
        characters = utf32_bytes.decode("utf-32-le", "surrogatepass")
        table = np.zeros(NUM_CODE_POINTS, np.uint8)
        for class_id, pattern in enumerate(patterns, 1):
            for match in regex.finditer(f"{pattern}+", characters, regex.V1):
                table[match.start() : match.end()] = class_id
        # Run-length encode the table so that tasks receive a few KB instead of a megabyte.
        starts = np.r_[0, np.flatnonzero(table[1:] != table[:-1]) + 1]
        self._classes = table[starts]
        self._sizes = np.diff(starts, append=NUM_CODE_POINTS)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        return np.repeat(self._classes, self._sizes).take(code_points)


# Scripts that are written without spaces. Each of their characters counts as a word.
_UNSPACED_SCRIPT_PATTERN = (
    r"[[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]&&\p{L}]"
)
_WORD_CHARACTERS = CharacterClasses(r"[\p{L}\p{M}\p{N}]", _UNSPACED_SCRIPT_PATTERN)


@dataclass(frozen=True)
class WordSpans:
    """Character spans of a batch's words. Text `i` has the words `bounds[i]` to `bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return bounds_to_row_indices(self.bounds)


def find_class_runs(
    classes: np.ndarray, bounds: np.ndarray, breaks: np.ndarray | None = None
) -> WordSpans:
    """Find maximal runs of the same non-zero class within each text. A break starts a new run."""
    is_boundary = np.ones(len(classes) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[bounds] = True
    if breaks is not None:
        is_boundary[:-1] |= breaks
    run_bounds = np.flatnonzero(is_boundary)
    nonzero_runs = np.flatnonzero(classes[run_bounds[:-1]])
    starts = run_bounds[nonzero_runs]
    return WordSpans(
        starts, run_bounds[nonzero_runs + 1], np.searchsorted(starts, bounds)
    )


class TextBatch:
    """The concatenated code points of a batch of texts, with each text's offsets in `bounds`."""

    def __init__(self, texts: pa.Array):
        data, _ = get_byte_buffers(texts)
        self.points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        self.bounds = sizes_to_bounds(pc.utf8_length(texts).to_numpy())

    def words(self) -> WordSpans:
        """Split the texts into words, defined as runs of letters, marks and digits."""
        classes = _WORD_CHARACTERS(self.points)
        return find_class_runs(classes, self.bounds, breaks=classes == 2)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all lower-cased words and each text's bounds in that array."""
    batch = TextBatch(pc.utf8_lower(texts))
    words = batch.words()
    return RangeHasher(batch.points)(words.starts, words.ends), words.bounds


def replace_spans(text: str, spans: list[tuple[int, int, str]]) -> str:
    """Apply each `(start, end, replacement)` to the text. Spans must be sorted by start.

    Overlapping spans are merged and use the first span's replacement.
    """
    parts, cursor = [], 0
    for start, end, replacement in spans:
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
