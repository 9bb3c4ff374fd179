"""Count tokens per field or section from a single encoding of the whole document.

Encoding sections separately would change the tokens at their boundaries, so the counts would not
add up to what a model sees. Instead, the whole text is encoded and the tokens' character spans are
joined to the section spans.
"""

import re
from collections.abc import Iterator
from enum import Enum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.arrays import (
    sizes_to_bounds,
    to_list_array,
    concat_ranges,
    bounds_to_row_indices,
    flag_run_starts,
    to_struct_array,
)
from barlytics.llm.encoding import Encoder, Vocabulary
from barlytics.llm.frames import iter_slices, sanitize_text, with_struct_fields

SECTIONS_SCHEMA = "array<struct<name: string, start: long, end: long>>"
COUNTS_SCHEMA = (
    "n_tokens long, n_crossing long, n_outside long, "
    "sections array<struct<name: string, start: long, end: long, n_tokens: double>>"
)

# Matches sentence-ending punctuation with its trailing whitespace, or line breaks.
SENTENCE_END_PATTERN = r"[.!?]\s+|\n+"


class CrossingPolicy(Enum):
    """How to allocate a token that overlaps multiple sections."""

    FIRST = "the first section that it overlaps"
    LAST = "the last section that it overlaps"
    LARGEST = "the section with most of its characters, or the first of several such"
    SHARED = "every section that it overlaps, in proportion to the characters"


def concat_fields(
    fields: dict[str, Column], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated text and one section per field. Null fields are treated as empty."""
    texts = {name: sanitize_text(field) for name, field in fields.items()}
    sections, start = [], F.lit(0)
    for name, text in texts.items():
        end = start + F.length(text)
        sections.append(F.struct(F.lit(name), start, end))
        start = end + len(separator)
    return F.concat_ws(separator, *texts.values()), F.array(*sections).cast(
        SECTIONS_SCHEMA
    )


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sections: Column | re.Pattern = re.compile(SENTENCE_END_PATTERN),
    crossing_policy: CrossingPolicy = CrossingPolicy.LARGEST,
    text: Column | str = "text",
) -> DataFrame:
    """Add `n_tokens`, `n_crossing`, `n_outside` and `sections` (with per-section `n_tokens`).

    `sections` is either a column of `(name, start, end)` spans in code points, or a regex that
    starts a new section after each match. Regex sections are named by index. `n_crossing` counts
    tokens that overlap multiple sections, which are allocated by `crossing_policy`. `n_outside`
    counts tokens that overlap none. `n_outside` and the per-section counts sum to `n_tokens`.

    Sections are returned sorted by start, clipped to the text and trimmed so they do not overlap
    earlier ones. A null start or end defaults to the start or end of the text, and a null list has
    no sections. A null or empty text has no tokens. Rows are processed independently, and the four
    output columns overwrite existing columns of the same name.
    """

    def count_batch_tokens(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts, explicit_sections in batches:
            for rows in iter_slices(texts):
                spans = (
                    _split_sections(texts[rows], pattern)
                    if pattern
                    else explicit_sections[rows]
                )
                yield _assign_tokens_to_sections(
                    texts[rows], spans, encoder, crossing_policy
                )

    pattern = sections if isinstance(sections, re.Pattern) else None
    explicit_sections = F.array_compact(
        (F.lit(None) if pattern else sections).cast(SECTIONS_SCHEMA)
    )
    count_udf = F.arrow_udf(count_batch_tokens, COUNTS_SCHEMA).asNondeterministic()
    return with_struct_fields(docs, count_udf(sanitize_text(text), explicit_sections))


def _split_sections(texts: pa.Array, pattern: re.Pattern) -> pa.ListArray:
    ends_per_text = [
        sorted({len(text), *map(re.Match.end, pattern.finditer(text))} - {0})
        for text in texts.to_pylist()
    ]
    bounds = sizes_to_bounds([len(ends) for ends in ends_per_text])
    ends = np.array([end for ends in ends_per_text for end in ends], np.int64)
    section_indices = concat_ranges(
        np.zeros(len(ends_per_text), np.int64), np.diff(bounds)
    )
    starts = np.where(section_indices == 0, 0, np.roll(ends, 1))
    return to_list_array(
        bounds,
        to_struct_array(
            name=pa.array(section_indices).cast(pa.string()), start=starts, end=ends
        ),
    )


def _assign_tokens_to_sections(
    texts: pa.Array,
    sections: pa.ListArray,
    encoder: Encoder,
    crossing_policy: CrossingPolicy,
) -> pa.StructArray:
    """Count tokens per section with an interval join on offsets into the concatenated texts."""
    text_offsets = sizes_to_bounds(pc.utf8_length(texts).to_numpy())
    bounds = sizes_to_bounds(sections.value_lengths().fill_null(0).to_numpy())
    rows = bounds_to_row_indices(bounds)
    names, starts, ends = _resolve_section_overlaps(
        sections.flatten(), rows, text_offsets
    )

    tokens = encoder.with_offsets(texts)
    base_offsets = np.repeat(text_offsets[:-1], np.diff(tokens.bounds))
    token_starts = tokens.starts + base_offsets
    token_ends = tokens.ends + base_offsets
    nonempty_sections = np.flatnonzero(ends > starts)
    first_section = np.searchsorted(ends[nonempty_sections], token_starts, "right")
    n_overlaps = (
        np.searchsorted(starts[nonempty_sections], token_ends, "left") - first_section
    )
    counts = np.bincount(
        nonempty_sections[first_section[n_overlaps == 1]], minlength=len(rows)
    ).astype(float)

    crossing_tokens = np.flatnonzero(n_overlaps > 1)
    token_indices = np.repeat(crossing_tokens, n_overlaps[crossing_tokens])
    section_indices = nonempty_sections[
        concat_ranges(first_section[crossing_tokens], n_overlaps[crossing_tokens])
    ]
    overlap = np.minimum(token_ends[token_indices], ends[section_indices])
    overlap -= np.maximum(token_starts[token_indices], starts[section_indices])
    weights = _compute_section_weights(
        overlap, sizes_to_bounds(n_overlaps[crossing_tokens]), crossing_policy
    )
    counts += np.bincount(section_indices, weights, len(rows))

    sections_with_counts = to_struct_array(
        name=names,
        start=starts - text_offsets[rows],
        end=ends - text_offsets[rows],
        n_tokens=counts,
    )
    return to_struct_array(
        n_tokens=np.diff(tokens.bounds),
        n_crossing=np.diff(np.searchsorted(crossing_tokens, tokens.bounds)),
        n_outside=np.diff(
            np.searchsorted(np.flatnonzero(n_overlaps < 1), tokens.bounds)
        ),
        sections=to_list_array(bounds, sections_with_counts),
    )


def _resolve_section_overlaps(
    sections: pa.StructArray, rows: np.ndarray, text_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return section names and batch-level start and end offsets, sorted and non-overlapping."""
    text_lengths = np.diff(text_offsets)[rows]
    starts = np.clip(sections.field("start").fill_null(0).to_numpy(), 0, text_lengths)
    ends = np.clip(
        sections.field("end").fill_null(int(text_offsets[-1])).to_numpy(),
        starts,
        text_lengths,
    )
    order = np.lexsort((starts, rows))
    starts = starts[order] + text_offsets[rows]
    ends = np.maximum.accumulate(ends[order] + text_offsets[rows])
    starts[1:] = np.maximum(starts[1:], ends[:-1])
    return sections.field("name").take(order), starts, ends


def _compute_section_weights(
    overlap: np.ndarray, bounds: np.ndarray, crossing_policy: CrossingPolicy
) -> np.ndarray:
    """Return the fraction of a token allocated to each section. `bounds` groups overlaps by token."""
    token_indices = bounds_to_row_indices(bounds)
    if crossing_policy is CrossingPolicy.SHARED:
        return overlap / np.bincount(token_indices, overlap)[token_indices]
    if crossing_policy is CrossingPolicy.LARGEST:
        selected_indices = np.lexsort((-overlap, token_indices))[
            flag_run_starts(token_indices)
        ]
    else:
        selected_indices = (
            bounds[:-1] if crossing_policy is CrossingPolicy.FIRST else bounds[1:] - 1
        )
    return np.bincount(selected_indices, minlength=len(overlap)).astype(float)
