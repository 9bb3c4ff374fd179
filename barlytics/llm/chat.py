"""Tokenize conversations and build loss masks for supervised fine-tuning.

A conversation is rendered in full and encoded once, with offsets. The mask comes from intersecting
the turns' character spans with the token spans, so it aligns with the exact tokens the model sees.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.llm.arrays import (
    sizes_to_bounds,
    to_list_array,
    concat_ranges,
    to_struct_array,
)
from barlytics.llm.encoding import Encoder, Vocabulary
from barlytics.llm.frames import iter_slices, sanitize_text, with_struct_fields
from barlytics.operators.scaling import broadcast_if_small

MAX_PART_CHARS = 1 << 20
FORMATTED_SCHEMA = (
    "conv_id long, part long, whole boolean, formatted string, "
    "input_ids array<int>, loss_mask array<boolean>"
)
TURN_TYPE = pa.struct({"role": pa.string(), "text": pa.string()})


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as `before_role + role + after_role + text + after_text`.

    The three markers are special tokens, so no token crosses a marker boundary. Roles and texts
    are escaped by inserting a backslash after the first character of every marker or `reserved`
    string, and by doubling backslashes. This prevents a text from injecting a turn.
    """

    before_role: str = "[INST]"
    after_role: str = "[/INST]"
    after_text: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<|endoftext|>")

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two characters or more, and no backslash."
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The delimiters emitted by the template."""
        return self.before_role, self.after_role, self.after_text

    @property
    def controls(self) -> tuple[str, ...]:
        """The control strings, which never appear inside a rendered role or text."""
        return self.markers + self.reserved

    @cached_property
    def _needs_backslash(self) -> re.Pattern:
        patterns = (
            f"{re.escape(text[0])}(?={re.escape(text[1:])})" for text in self.controls
        )
        return re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: str) -> str:
        """Escape all control strings and backslashes. Reversible with `unescape`."""
        return self._needs_backslash.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Restore the original text. Inverse of `escape`."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def render(self, turns: list[dict[str, str]]) -> tuple[str, list[tuple[int, int]]]:
        """Return the formatted conversation and the character span of each turn's text."""
        parts, spans, offset = [], [], 0
        for turn in turns:
            header = self.before_role + self.escape(turn["role"]) + self.after_role
            body = self.escape(turn["text"])
            parts += [header, body, self.after_text]
            spans.append((offset + len(header), offset + len(header) + len(body)))
            offset = spans[-1][1] + len(self.after_text)
        return "".join(parts), spans

    def parse(self, formatted: str) -> list[dict[str, str]]:
        """Parse a formatted conversation into turns. Inverse of `render`."""
        pattern = "(?s)" + "(.*?)".join(map(re.escape, self.markers))
        return [
            {"role": self.unescape(role), "text": self.unescape(text)}
            for role, text in re.findall(pattern, formatted)
        ]


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: tuple[str, ...] = ("assistant",),
    loss_on_end: bool = False,
    part_chars: int = MAX_PART_CHARS,
) -> DataFrame:
    """Convert `conv_id`, `turn`, `role`, `text` rows to `formatted`, `input_ids` and `loss_mask`.

    The mask is true for the texts of `loss_roles` and, with `loss_on_end`, for their end markers.
    `vocabulary` must have the template's markers as special tokens.

    A conversation normally yields one row with `part` 0 and `whole` true. One longer than about
    `part_chars` characters is distributed across tasks and split into parts at turn boundaries.
    Concatenating the parts in `part` order reproduces the single-row result exactly.

    Turns are ordered by `turn` with nulls last, then by role and text; duplicate rows are kept as
    separate turns. A null role or text is treated as empty, rows with a null `conv_id` form one
    conversation, and other columns are ignored.
    """
    added_tokens = vocabulary.tokenizer().get_added_tokens_decoder()
    special = {token.content for token in added_tokens.values()}
    if vocabulary.special_as_text or not set(template.markers) <= special <= set(
        template.controls
    ):
        raise ValueError(
            "The markers must be special tokens, and all others must be reserved."
        )
    suffix_len = len(template.after_text) if loss_on_end else 0

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            texts, spans = [], []
            for row in batch["turns"]:
                conversation = row.as_py()
                text, turn_spans = template.render(conversation)
                roles = (turn["role"] for turn in conversation)
                texts.append(text)
                spans.append(
                    [
                        span
                        for role, span in zip(roles, turn_spans)
                        if role in loss_roles
                    ]
                )
            formatted = pa.array(texts, pa.string())
            for rows in iter_slices(formatted):
                ids, mask = _encode_with_loss_mask(
                    formatted[rows], spans[rows], suffix_len, encoder
                )
                keys = {
                    name: batch[name][rows] for name in ("conv_id", "part", "whole")
                }
                yield pa.record_batch(
                    {
                        **keys,
                        "formatted": formatted[rows],
                        "input_ids": ids,
                        "loss_mask": mask,
                    }
                )

    marker_chars = len("".join(template.markers))
    return _chunk_conversations(turns, marker_chars, part_chars).mapInArrow(
        encode, FORMATTED_SCHEMA
    )


def decode_conversations(
    formatted: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Add unescaped `turns` and `loss_text`, decoded from `input_ids` and `loss_mask` alone."""

    @F.arrow_udf("turns array<struct<role: string, text: string>>, loss_text string")
    def decode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tokenizer = vocabulary.tokenizer()
        for input_ids, masks in batches:
            turns, targets = [], []
            for row, mask in zip(input_ids, masks):
                ids = row.values.to_numpy()
                target_ids = ids[mask.values.to_numpy(zero_copy_only=False)]
                turns.append(template.parse(tokenizer.decode(ids.tolist(), False)))
                targets.append(
                    template.unescape(tokenizer.decode(target_ids.tolist(), False))
                )
            yield to_struct_array(
                turns=pa.array(turns, pa.list_(TURN_TYPE)),
                loss_text=pa.array(targets, pa.string()),
            )

    return with_struct_fields(
        formatted, decode.asNondeterministic()("input_ids", "loss_mask")
    )


def _chunk_conversations(
    turns: DataFrame, marker_chars: int, part_chars: int
) -> DataFrame:
    """Group turns into parts of bounded size. Only oversized conversations are split."""
    sized_turns = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    ).withColumn("chars", F.length("role") + F.length("text") + marker_chars)
    oversized = (
        sized_turns.groupBy(F.col("conv_id").alias("large_id"))
        .agg(
            F.ceil(F.sum("chars") / part_chars).alias("stretches"),
            F.min("turn").cast("double").alias("lowest"),
            F.max("turn").cast("double").alias("highest"),
        )
        .filter(F.col("stretches") > 1)
    )
    # Bucket oversized conversations by turn range to distribute them across tasks.
    turn_fraction = (F.col("turn") - F.col("lowest")) / (
        F.col("highest") - F.col("lowest") + 1
    )
    bucket = F.coalesce(
        F.floor(turn_fraction * F.col("stretches")), "stretches", F.lit(0)
    )
    bucketed = sized_turns.join(
        broadcast_if_small(oversized),
        F.col("conv_id").eqNullSafe(F.col("large_id")),
        "left",
    ).withColumns({"stretch": bucket, "whole": F.col("stretches").isNull()})

    turn_window = (
        Window.partitionBy("conv_id", "stretch")
        .orderBy(F.col("turn").asc_nulls_last(), "role", "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_offsets = bucketed.withColumn(
        "before", F.sum("chars").over(turn_window) - F.col("chars")
    )
    parts = with_offsets.groupBy(
        "conv_id",
        "stretch",
        "whole",
        F.floor(F.col("before") / part_chars).alias("cut"),
    ).agg(
        F.sort_array(F.collect_list(F.struct("before", "role", "text"))).alias("turns")
    )
    part_id = F.shiftleft("stretch", 32) + F.col("cut")
    return parts.select("conv_id", part_id.alias("part"), "whole", "turns")


def _encode_with_loss_mask(
    texts: pa.Array,
    spans: list[list[tuple[int, int]]],
    suffix_len: int,
    encoder: Encoder,
) -> tuple[pa.Array, pa.Array]:
    """Return token ids and a mask that is true within `spans`, each extended by `suffix_len`."""
    tokens = encoder.with_offsets(texts)
    text_offsets = sizes_to_bounds(pc.utf8_length(texts).to_numpy())[:-1]
    flat_spans = np.array([span for row in spans for span in row], np.int64).reshape(
        -1, 2
    )
    flat_spans += np.repeat(text_offsets, [len(row) for row in spans])[:, None]
    base_offsets = np.repeat(text_offsets, np.diff(tokens.bounds))
    starts = np.searchsorted(tokens.starts + base_offsets, flat_spans[:, 0], "left")
    ends = np.searchsorted(
        tokens.ends + base_offsets, flat_spans[:, 1] + suffix_len, "right"
    )
    mask = np.zeros(len(tokens.ids), bool)
    mask[concat_ranges(starts, np.maximum(ends - starts, 0))] = True
    return to_list_array(tokens.bounds, tokens.ids.astype(np.int32)), to_list_array(
        tokens.bounds, mask
    )
