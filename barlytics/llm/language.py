"""Language identification for monolingual and mixed-language text.

Each word is scored per language from its character n-grams, excluding languages that do not use
the word's script. Viterbi decoding then finds the highest-scoring language sequence, with a penalty
for each language switch, to label the spans of a mixed-language text.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.arrays import (
    RangeHasher,
    sizes_to_bounds,
    distinct,
    to_list_array,
    concat_ranges,
    to_struct_array,
)
from barlytics.llm.frames import (
    map_texts,
    iter_text_batches,
    sanitize_text,
    with_struct_fields,
)
from barlytics.llm.text import CharacterClasses, TextBatch, find_class_runs

UNDETERMINED = "und"
# Recognised Unicode scripts. Letters from any other script share a single fallback class.
SCRIPTS = (
    "Arabic Armenian Bengali Cyrillic Devanagari Ethiopic Georgian Greek Gujarati Gurmukhi Han "
    "Hangul Hebrew Hiragana Kannada Katakana Khmer Lao Latin Malayalam Myanmar Sinhala Tamil "
    "Telugu Thai Tibetan"
).split()
# A language is a candidate for a script if at least this fraction of its words use that script.
MIN_SCRIPT_SHARE = 0.02

NGRAM_SIZES = (1, 2, 3, 4)
NUM_HASH_BUCKETS = 1 << 17
MAX_MODEL_BYTES = 256 << 20
# Interpolation weight of the background distribution. Limits the influence of any single n-gram.
SMOOTHING = 0.02
SWITCH_PENALTY = 12.0
# Longer runs of letters, e.g. in scripts without spaces, are scored in chunks of this length.
MAX_WORD_LETTERS = 32

PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"
_COMBINING_MARK_CLASS = len(SCRIPTS) + 2
_EXCLUDED_LOG_PROB = -1e6


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram log-probabilities and allowed scripts for each language."""

    languages: list[str]
    log_probabilities: np.ndarray
    candidates: np.ndarray
    scripts: CharacterClasses


def fit_language_model(
    docs: DataFrame, num_slots: int = NUM_HASH_BUCKETS
) -> LanguageModel:
    """Fit a model by counting the n-grams and scripts of all labelled rows in a single pass.

    Counts are pre-aggregated per task, and at most `num_slots` n-gram counts per language are
    collected to the driver. Rows with a null `lang` and languages with no letters are ignored.
    """
    scripts = _build_script_classes()
    num_features = num_slots + _COMBINING_MARK_CLASS

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals_by_lang: dict[str, np.ndarray] = defaultdict(
            lambda: np.zeros(num_features)
        )
        for batch in iter_text_batches(batches, 2 << 20):
            for lang in pc.unique(batch["lang"]):
                words = _ScriptWords(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), scripts
                )
                word_counts = np.bincount(words.numbers)
                totals = totals_by_lang[lang.as_py()]
                totals[num_slots:] += np.bincount(
                    words.scripts, word_counts, _COMBINING_MARK_CLASS
                )
                for word_ids, slots in words.ngrams(num_slots):
                    totals[:num_slots] += np.bincount(
                        slots, word_counts[word_ids], num_slots
                    )
        for lang, totals in totals_by_lang.items():
            slots = np.flatnonzero(totals)
            lang_column = pa.repeat(pa.scalar(lang, pa.string()), len(slots))
            yield pa.record_batch(
                {"lang": lang_column, "slot": slots, "uses": totals[slots]}
            )

    labelled = docs.filter(F.col("lang").isNotNull())
    labelled = labelled.select(
        F.col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    if (
        labelled.agg(F.count_distinct("lang")).first()[0] * num_features * 8
        > MAX_MODEL_BYTES
    ):
        raise ValueError(
            "There are too many languages for this many slots; ask for fewer slots."
        )
    partial_counts = labelled.mapInArrow(
        count_features, "lang string, slot long, uses double"
    )
    table = (
        partial_counts.groupBy("lang", "slot")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )

    languages = sorted(pc.unique(table["lang"]).to_pylist())
    lang_indices = pc.index_in(
        table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts = np.zeros((len(languages), num_features))
    counts[lang_indices, table["slot"].to_numpy()] = table["uses"].to_numpy()
    ngram_probs, script_shares = (
        part / part.sum(1, keepdims=True) for part in np.split(counts, [num_slots], 1)
    )
    background_probs = (ngram_probs.sum(0) + 1 / num_slots) / (len(languages) + 1)
    candidates = script_shares >= MIN_SCRIPT_SHARE
    candidates |= ~candidates.any(0)
    log_probabilities = np.log(
        (1 - SMOOTHING) * ngram_probs + SMOOTHING * background_probs
    ).astype(np.float32)
    return LanguageModel(languages, log_probabilities, candidates, scripts)


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` columns, using only each row's full `text`.

    `spans` lists the single-language segments as code point offsets. `lang_pred` is the language
    that covers the most letters, with ties broken alphabetically. `score` is its fraction of the
    letters times the probability that those words are in that language, so mixed-language and
    short texts score low.

    Returns `und`, 0 and no spans if the text is null or has no letters, or if the model has no
    languages. A script unseen in training excludes no language. Existing columns with the same
    names are overwritten.
    """
    batch_limit = (16 << 20) // max(8, len(model.languages))
    predictions = map_texts(
        "text",
        lambda texts: _predict(texts, model, switch_penalty),
        PREDICTION_SCHEMA,
        batch_limit,
    )
    return with_struct_fields(docs, predictions)


def viterbi(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """Return the best label per word, given `scores[label, word]` and a label switch penalty.

    Texts are sorted by descending length and decoded together, so each step is vectorised.
    """
    sizes = np.diff(bounds)
    longest_first = np.argsort(-sizes, kind="stable")
    active_counts = np.searchsorted(
        -sizes[longest_first], -np.arange(sizes.max(initial=0))
    )
    steps = list(pairwise(sizes_to_bounds(active_counts).tolist()))
    order = bounds[longest_first][
        concat_ranges(np.zeros_like(active_counts), active_counts)
    ]
    order += np.repeat(np.arange(len(active_counts)), active_counts)

    # Score of the best path ending in each label, relative to the best path overall.
    path_scores = scores.take(order, axis=1)
    prev_scores = np.zeros((len(scores), len(sizes)), scores.dtype)
    for start, end in steps:
        step_scores = path_scores[:, start:end]
        step_scores += prev_scores[:, : end - start]
        step_scores -= step_scores.max(axis=0)
        prev_scores = np.maximum(step_scores, -penalty)

    path = path_scores.argmax(axis=0)
    keep_label = path_scores >= -penalty
    positions = np.arange(len(order))
    for (start, end), (prev_start, _) in pairwise(reversed(steps)):
        step_labels = path[start:end]
        prev_step = slice(prev_start, prev_start + end - start)
        np.copyto(
            path[prev_step],
            step_labels,
            where=keep_label[step_labels, positions[prev_step]],
        )
    labels = np.empty_like(path)
    labels[order] = path
    return labels


@cache
def _build_script_classes() -> CharacterClasses:
    letter_patterns = (rf"[\p{{{script}}}&&\p{{L}}]" for script in SCRIPTS)
    return CharacterClasses(r"\p{L}", *letter_patterns, r"\p{M}")


class _ScriptWords:
    """Tokenises texts into single-script words and extracts n-grams from the distinct words."""

    def __init__(self, texts: pa.Array, scripts: CharacterClasses):
        self.texts = TextBatch(pc.utf8_lower(texts))
        classes = scripts(self.texts.points)
        # Combining marks inherit the class of the preceding letter.
        marks = find_class_runs(classes == _COMBINING_MARK_CLASS, self.texts.bounds)
        base_classes = np.where(
            np.isin(marks.starts, self.texts.bounds), 0, classes[marks.starts - 1]
        )
        classes[classes == _COMBINING_MARK_CLASS] = np.repeat(
            base_classes, marks.ends - marks.starts
        )

        self.words = find_class_runs(classes, self.texts.bounds)
        if (
            split_counts := (self.words.ends - self.words.starts - 1)
            // MAX_WORD_LETTERS
        ).any():
            breaks = np.zeros(len(classes), bool)
            chunk_indices = concat_ranges(np.ones_like(split_counts), split_counts)
            breaks[
                np.repeat(self.words.starts, split_counts)
                + chunk_indices * MAX_WORD_LETTERS
            ] = True
            self.words = find_class_runs(classes, self.texts.bounds, breaks)

        hashes = RangeHasher(self.texts.points)(self.words.starts, self.words.ends)
        unique_indices, self.numbers = distinct(hashes)
        starts = self.words.starts[unique_indices]
        self.scripts = classes[starts]
        self._sizes = self.words.ends[unique_indices] - starts
        self._letters = self.texts.points[concat_ranges(starts, self._sizes)]

    def ngrams(self, num_slots: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word ids and hash slots for the n-grams of the space-padded words, per size."""
        bounds = sizes_to_bounds(self._sizes)
        hasher = RangeHasher(np.insert(self._letters, bounds, ord(" ")))
        padded_starts = bounds[:-1] + np.arange(len(self._sizes))
        for size in NGRAM_SIZES:
            counts = np.maximum(self._sizes + 3 - size, 0)
            starts = concat_ranges(padded_starts, counts)
            slots = (hasher(starts, starts + size) % np.uint64(num_slots)).astype(
                np.int64
            )
            yield np.repeat(np.arange(len(counts)), counts), slots

    def scores(self, model: LanguageModel) -> np.ndarray:
        """Return `scores[language, word]`, relative to each word's highest-scoring language."""
        scores = np.zeros((len(model.languages), len(self._sizes)))
        for word_ids, slots in self.ngrams(model.log_probabilities.shape[1]):
            for lang_scores, log_probs in zip(scores, model.log_probabilities):
                lang_scores += np.bincount(word_ids, log_probs[slots], len(lang_scores))
        scores = np.where(
            model.candidates[:, self.scripts],
            scores / len(NGRAM_SIZES),
            _EXCLUDED_LOG_PROB,
        )
        return (
            (scores - scores.max(axis=0)).astype(np.float32).take(self.numbers, axis=1)
        )


def _predict(texts: pa.Array, model: LanguageModel, penalty: float) -> pa.StructArray:
    if not model.languages:
        default_prediction = {"lang_pred": UNDETERMINED, "score": 0.0, "spans": []}
        span_type = pa.struct(
            {"start": pa.int64(), "end": pa.int64(), "lang": pa.string()}
        )
        fields = {
            "lang_pred": pa.string(),
            "score": pa.float64(),
            "spans": pa.list_(span_type),
        }
        return pa.array([default_prediction] * len(texts), pa.struct(fields))
    script_words = _ScriptWords(texts, model.scripts)
    words = script_words.words
    rows = script_words.words.rows()
    scores = script_words.scores(model)
    labels = viterbi(scores, words.bounds, penalty)

    shape = (len(texts), len(model.languages))
    flat_indices = rows * shape[1] + labels
    letter_counts = np.bincount(
        flat_indices, words.ends - words.starts, shape[0] * shape[1]
    ).reshape(shape)
    top_langs = letter_counts.argmax(axis=1)
    is_top_lang = labels == top_langs[rows]
    logits = np.stack(
        [
            np.bincount(rows, lang_scores * is_top_lang, len(texts))
            for lang_scores in scores
        ],
        axis=1,
    )
    likelihoods = np.exp(logits - logits.max(axis=1, keepdims=True))
    confidence = likelihoods[np.arange(len(texts)), top_langs] / likelihoods.sum(axis=1)

    lang_codes = pa.array([*model.languages, UNDETERMINED])
    spans = find_class_runs(labels + 1, words.bounds)
    text_offsets = script_words.texts.bounds[spans.rows()]
    labelled_spans = to_struct_array(
        start=words.starts[spans.starts] - text_offsets,
        end=words.ends[spans.ends - 1] - text_offsets,
        lang=lang_codes.take(labels[spans.starts]),
    )
    return to_struct_array(
        lang_pred=lang_codes.take(
            np.where(letter_counts.any(axis=1), top_langs, len(model.languages))
        ),
        score=confidence
        * letter_counts.max(axis=1)
        / np.maximum(letter_counts.sum(axis=1), 1),
        spans=to_list_array(spans.bounds, labelled_spans),
    )
