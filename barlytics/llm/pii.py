"""Detect and redact personally identifiable information (PII).

Patterns match email addresses, IP addresses, card numbers and phone numbers. A skip-chain
conditional random field (CRF) adds context-dependent entities: a `name`, or a personal `number` in
any format. One unambiguous mention lets it detect the others in the document, such as "Doe" long
after `jane.doe@example.org`, or the last four digits of a card.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.arrays import to_list_array, to_struct_array
from barlytics.llm.frames import map_texts, replace_text
from barlytics.llm.pii_examples import Example, generate_synthetic_examples
from barlytics.llm.pii_graph import (
    N_FEATURES,
    N_SHARED_FEATURES,
    CueType,
    EdgeType,
    TokenShape,
    TokenGraph,
)
from barlytics.llm.pii_patterns import PATTERNS, find_patterns
from barlytics.llm.sampling import sample_texts
from barlytics.llm.skip_chain import SkipChainCrf
from barlytics.llm.text import replace_spans, find_class_runs

LABELS = (None, "name", "number")
PII_KINDS = (*PATTERNS, *LABELS[1:])
SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"

NUM_EXAMPLES = 600
MAX_EXAMPLE_CHARS = 1000


def fit_annotated(examples: list[Example]) -> SkipChainCrf:
    """Train the CRF on annotated names and numbers. Pattern matches are labelled automatically."""
    texts = pa.array([text for text, _ in examples], pa.string())
    tokens = TokenGraph(texts, find_patterns(texts))
    labels = np.zeros(len(tokens.rows), np.int64)
    bounds = np.searchsorted(tokens.rows, np.arange(len(examples) + 1))
    for (_, spans), doc_start, doc_end in zip(examples, bounds, bounds[1:]):
        for start, end, label in spans:
            token_start, token_end = doc_start + np.searchsorted(
                tokens.starts[doc_start:doc_end], [start, end]
            )
            labels[token_start:token_end] = LABELS.index(label)
    is_name_candidate = (tokens.shapes != TokenShape.NUMBER) & ~tokens.no_name
    labels[(tokens.cues == CueType.MAILBOX) & is_name_candidate] = LABELS.index("name")
    labels[tokens.cues == CueType.DIGITS] = LABELS.index("number")

    max_weights = np.full((len(LABELS), N_FEATURES), np.inf)
    max_weights[:, :N_SHARED_FEATURES] = 0
    return SkipChainCrf.fit(tokens.graph, labels, max_weights, len(EdgeType))


def fit_pii_model(
    docs: DataFrame,
    num_examples: int = NUM_EXAMPLES,
    max_example_chars: int = MAX_EXAMPLE_CHARS,
) -> SkipChainCrf:
    """Train the CRF without annotations by injecting synthetic PII into corpus texts.

    Collects a hash-based sample of up to `num_examples` texts with at most `max_example_chars`
    characters. If no text qualifies, the examples contain only the synthetic sentences.
    """
    sampled_rows = sample_texts(
        docs.filter(F.length("text") <= max_example_chars), num_examples
    ).collect()
    return fit_annotated(
        generate_synthetic_examples(
            sorted(row.text for row in sampled_rows), num_examples
        )
    )


def find_personal_data(docs: DataFrame, model: SkipChainCrf) -> DataFrame:
    """Add `spans` of `(kind, start, end)` in code points, sorted by start, then `PII_KINDS` order.

    All pattern matches are included, even when different kinds overlap. CRF spans never overlap
    pattern matches. A null or empty text has no spans. Rows are processed independently, and an
    existing `spans` column is overwritten.
    """
    return docs.withColumn(
        "spans",
        map_texts("text", lambda texts: _detect_spans(texts, model), SPANS_SCHEMA),
    )


def redact_personal_data(docs: DataFrame, model: SkipChainCrf) -> DataFrame:
    """Return all rows of `docs` with each PII span replaced by a placeholder such as `[EMAIL]`.

    Texts without PII, including nulls, are unchanged. `n_chars` is updated if present.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        redacted_texts = [
            (
                replace_spans(
                    text.as_py(),
                    [(s["start"], s["end"], _placeholder(s)) for s in spans],
                )
                if spans
                else None
            )
            for text, spans in zip(texts, _detect_spans(texts, model).to_pylist())
        ]
        return pa.array(redacted_texts, pa.string())

    return replace_text(docs, map_texts("text", redact_batch, "string"))


def _placeholder(span: dict) -> str:
    return f"[{span['kind'].upper()}]"


def _detect_spans(texts: pa.Array, model: SkipChainCrf) -> pa.ListArray:
    matches = find_patterns(texts)
    tokens = TokenGraph(texts, matches)
    labels = np.where(
        tokens.matched, 0, model.marginals(tokens.graph)[0].argmax(axis=0)
    )
    entities = find_class_runs(
        labels, np.array([0, len(labels)]), breaks=~tokens.chained
    )
    first, last = entities.starts, entities.ends - 1
    kinds = labels[first] + len(PATTERNS) - 1
    crf_spans = np.stack(
        [tokens.rows[first], tokens.starts[first], tokens.ends[last], kinds], axis=1
    )

    all_spans = np.vstack([matches, crf_spans])
    rows, starts, ends, kinds = all_spans[np.lexsort(all_spans.T[[3, 1, 0]])].T
    spans = to_struct_array(
        kind=pa.array(PII_KINDS).take(kinds), start=starts, end=ends
    )
    return to_list_array(np.searchsorted(rows, np.arange(len(texts) + 1)), spans)
