"""Toxicity scoring trained on confirmed toxic documents and unlabelled text.

Moderators confirm toxic documents but rarely label clean ones, so the classifier is trained without
negative labels. It contrasts the confirmed positives with the whole corpus and corrects for the
class prior, the fraction of that corpus that is toxic (see `positive_unlabelled`).

Features are binary indicators for words and word prefixes (stems), so an insult has the same weight
regardless of document length, and inflected forms share features. A stem shared by two distinct
words in a text is an additional feature, which separates a recurring topic from a spurious match.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.llm.arrays import (
    RangeHasher,
    distinct,
    find_in_sorted,
    to_list_array,
    mix,
    flag_run_starts,
    sorted_unique,
)
from barlytics.llm.frames import map_texts, iter_text_batches
from barlytics.llm.positive_unlabelled import (
    SparseExamples,
    fit_positive_unlabelled,
    sigmoid,
)
from barlytics.llm.sampling import sampling_hash, sample_texts
from barlytics.llm.text import TextBatch
from barlytics.operators.scaling import broadcast_if_small

THRESHOLD = 0.3
STEM_SIZES = (3, 4, 5, 6, 7, 8)

MAX_TOXIC_EXAMPLES = 10_000
MAX_UNLABELLED_EXAMPLES = 50_000
MAX_FEATURES = 4096
# Feature selection thresholds: the minimum log-likelihood ratio against chance, and the minimum
# estimated fraction of toxic documents among those containing the feature.
MIN_EVIDENCE = 5.0
MIN_PRECISION = 0.5
# L1 penalty, as a fraction of the loss from one false negative.
L1_PENALTY = 0.01

_NO_FEATURE = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: sorted hashes of the selected features, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity_model(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_toxic: int = MAX_TOXIC_EXAMPLES,
    max_unlabelled: int = MAX_UNLABELLED_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Fit a model on the `text` of both inputs. `prior` is the toxic fraction of `unlabelled`.

    Training uses a uniform sample of at most `max_toxic` and `max_unlabelled` distinct texts, so
    duplicates count once. Feature selection runs in Spark, and only each example's indices into
    the top `max_features` features are collected to the driver. If no features are selected, all
    scores are 0.
    """
    if not 0 < prior < 1:
        raise ValueError("The prior must lie strictly between 0 and 1.")
    toxic_sample = sample_texts(toxic, max_toxic).withColumn("toxic", F.lit(True))
    unlabelled_sample = sample_texts(unlabelled, max_unlabelled).withColumn(
        "toxic", F.lit(False)
    )
    sample = toxic_sample.union(unlabelled_sample)
    features = _select_features(sample, prior, max_features)
    if not len(features):
        return ToxicityModel(features, np.zeros(0), -np.inf)

    def get_feature_indices(texts: pa.Array) -> pa.Array:
        rows, columns = _StemFeatures(texts).occurrences(features)
        return to_list_array(
            np.searchsorted(rows, np.arange(len(texts) + 1)), columns.astype(np.int32)
        )

    feature_indices = map_texts("text", get_feature_indices, "array<int>").alias(
        "known"
    )
    table = sample.select(
        "toxic", sampling_hash().alias("draw"), feature_indices
    ).toArrow()
    table = table.sort_by([("toxic", "ascending"), ("draw", "ascending")])
    examples = SparseExamples(
        pc.list_parent_indices(table["known"]).to_numpy(),
        pc.list_flatten(table["known"]).to_numpy().astype(np.int64),
        table["toxic"].to_numpy(),
        len(features),
    )
    penalty = L1_PENALTY * prior / examples.is_positive.sum()
    weights, bias = fit_positive_unlabelled(examples, prior, penalty)
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def fit_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model from a corpus and `labels` (`doc_id`, `toxic`) for a random sample of it.

    Documents with at least one label of 1 are the positives, and all of `docs` is the unlabelled
    set. Labels of 0 are only used to estimate the prior. Labels with a null id or value are
    ignored.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.bool_or(F.col("toxic") == 1).alias("toxic"))
        .dropna()
    )
    labelled = docs.select("doc_id", "text").join(
        broadcast_if_small(doc_labels), "doc_id"
    )
    text_labels = labelled.groupBy(sampling_hash()).agg(
        F.bool_or("toxic").alias("toxic")
    )
    num_toxic, num_texts = text_labels.agg(F.count_if("toxic"), F.count("*")).first()
    return fit_toxicity_model(
        labelled.filter("toxic"), docs, (num_toxic + 0.5) / (num_texts + 1)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if `score >= threshold`). Only `text` is read.

    Null or empty text gets the lowest score. Existing columns with these names are overwritten.
    """
    scored = docs.withColumn("score", _score(model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter `docs` to rows that score below the threshold, leaving columns unchanged."""
    return docs.filter(_score(model) < threshold)


class _StemFeatures:
    """Hashed features for the distinct lowercased words in a batch of texts and their stems.

    The bitwise complement of a stem's hash indicates that multiple words in a text share the stem.
    """

    def __init__(self, texts: pa.Array):
        batch = TextBatch(pc.utf8_lower(texts))
        words = batch.words()
        hasher = RangeHasher(batch.points)
        word_hashes = hasher(words.starts, words.ends)
        unique_indices, word_ids = distinct(word_hashes)
        row_word_pairs = sorted_unique(words.rows() << 32 | word_ids)
        self._rows = row_word_pairs >> 32
        self._numbers = row_word_pairs & 0xFFFFFFFF
        starts = words.starts[unique_indices]
        ends = words.ends[unique_indices]
        stem_hashes = (
            np.where(
                starts + size <= ends,
                hasher(starts, np.minimum(starts + size, ends)),
                0,
            )
            for size in STEM_SIZES
        )
        self._keys = np.stack([mix(word_hashes[unique_indices]), *stem_hashes]).view(
            np.int64
        )

    def features(self) -> np.ndarray:
        """Return the sorted hashes of all candidate features."""
        word_hashes = self._keys[0]
        stem_hashes = self._keys[1:]
        stem_hashes = sorted_unique(stem_hashes[stem_hashes != _NO_FEATURE])
        return sorted_unique(np.r_[word_hashes, stem_hashes, ~stem_hashes])

    def occurrences(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and feature indices of each match in the sorted `features`, in order."""
        presence_pairs = [self._pairs(keys, features) for keys in self._keys]
        stem_pairs = (np.sort(self._pairs(~keys, features)) for keys in self._keys[1:])
        shared_stem_pairs = [pairs[~flag_run_starts(pairs)] for pairs in stem_pairs]
        pairs = sorted_unique(np.concatenate(presence_pairs + shared_stem_pairs))
        return pairs >> 32, pairs & 0xFFFFFFFF

    def _pairs(self, keys: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return a bit-packed (text, feature) index pair per distinct matching word in a text."""
        matched, feature_indices = find_in_sorted(keys, features)
        columns = np.full(len(keys), -1)
        columns[matched] = feature_indices
        columns = columns[self._numbers]
        matched_words = np.flatnonzero(columns >= 0)
        return self._rows[matched_words] << 32 | columns[matched_words]


def _score(model: ToxicityModel) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        rows, columns = _StemFeatures(texts).occurrences(model.features)
        return pa.array(
            sigmoid(model.bias + np.bincount(rows, model.weights[columns], len(texts)))
        )

    return map_texts("text", score_batch, "double")


def _select_features(sample: DataFrame, prior: float, max_features: int) -> np.ndarray:
    """Select the features most significantly overrepresented in toxic examples."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            stems = _StemFeatures(batch["text"])
            features = stems.features()
            rows, columns = stems.occurrences(features)
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
            counts = np.bincount(2 * columns + is_toxic, minlength=2 * len(features))
            unlabelled_counts = counts[::2]
            toxic_counts = counts[1::2]
            count_batch = pa.record_batch(
                {"feature": features, "seen": toxic_counts, "usual": unlabelled_counts}
            )
            yield count_batch.filter(toxic_counts + unlabelled_counts > 0)

    class_sizes = dict(sample.groupBy("toxic").count().collect())
    if len(class_sizes) < 2:
        return np.zeros(0, np.int64)
    by_feature = sample.mapInArrow(
        count_features, "feature long, seen long, usual long"
    ).groupBy("feature")
    observed = F.sum("seen")
    expected = (F.sum("usual") + 1) * class_sizes[True] / class_sizes[False]
    feature_stats = by_feature.agg(
        (observed * F.log(observed / expected) - observed + expected).alias("evidence"),
        (prior * observed / expected).alias("precision"),
    )
    is_candidate = (F.col("evidence") >= MIN_EVIDENCE) & (
        F.col("precision") >= max(MIN_PRECISION, prior)
    )
    top_features = (
        feature_stats.filter(is_candidate)
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy())
