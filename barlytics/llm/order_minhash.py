"""Order MinHash sketching and candidate verification for bounded groups. Runs on executors.

See Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Each k-mer is
labelled with its occurrence index. A sketch selects the labelled k-mers with the smallest hashes
and lists them in text order. Unlike plain MinHash, this gives different sketches for texts that
contain the same k-mers in a different order or with different frequencies.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from barlytics.llm.alignment import is_within_edit_distance
from barlytics.llm.arrays import (
    RangeHasher,
    to_binary_array,
    sizes_to_bounds,
    distinct,
    to_list_array,
    mix,
    concat_ranges,
    get_byte_buffers,
    bounds_to_row_indices,
    flag_run_starts,
    to_struct_array,
)
from barlytics.llm.text import hash_words

CELLS_PER_STEP = 1 << 22


@dataclass(frozen=True)
class OrderMinHash:
    """Defines the similarity measure and candidate generation for near-duplicate detection.

    A text is represented as a sequence of k-mers: `kmer_words` consecutive lower-cased words, or
    all words if there are fewer. Similarity is `1 - edit distance / length of the longer sequence`.
    Texts are candidates if any of their `sketches`, each of `minima` k-mers, match. With the
    defaults, the false negative rate is about one in a thousand for a pair exactly at the
    threshold, and about one in twenty million for a pair with 80% of its k-mers in common.
    """

    kmer_words: int = 5
    threshold: float = 0.8
    minima: int = 4
    sketches: int = 32

    def edits_allowed(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance for a match when the longer text has `size` k-mers."""
        return np.floor((1 - self.threshold) * size + 1e-6).astype(np.int64)

    def kmers(
        self, word_hashes: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute k-mer hashes from word hashes and return them with their per-text bounds."""
        sizes = np.diff(bounds)
        widths = np.clip(sizes, 1, self.kmer_words)
        counts = sizes - widths + 1
        starts = concat_ranges(bounds[:-1], counts)
        return RangeHasher(word_hashes)(
            starts, starts + np.repeat(widths, counts)
        ), sizes_to_bounds(counts)

    def keys(self, kmers: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return `keys[text, sketch]`, a hash of the sketch index and its k-mers in text order."""
        labelled_hashes = (
            mix(kmers + _occurrence_numbers(kmers, bounds)) >> 32
        ).astype(np.uint32)
        seeds = mix(np.arange(self.sketches))
        multipliers = seeds.astype(np.uint32) | 1
        selected_kmers = np.zeros(
            (len(bounds) - 1, self.sketches, self.minima), np.uint64
        )
        for text_idx, (start, end) in enumerate(pairwise(bounds.tolist())):
            step = max(1, CELLS_PER_STEP // (end - start + 1))
            for offset in range(0, self.sketches, step):
                ranks = (
                    multipliers[offset : offset + step, None]
                    * labelled_hashes[start:end]
                )
                positions = _smallest_k_positions(ranks, min(self.minima, end - start))
                selected_kmers[
                    text_idx, offset : offset + step, : positions.shape[1]
                ] = kmers[start + positions]
        keys = np.broadcast_to(seeds, selected_kmers.shape[:2])
        for position in range(self.minima):
            keys = mix(keys + selected_kmers[:, :, position])
        return keys.view(np.int64)

    def sketch(self, texts: pa.Array, with_words: bool) -> pa.StructArray:
        """Return each text's k-mer count, sketch keys and, optionally, 4-byte word hashes."""
        hashes, word_bounds = hash_words(texts)
        word_hashes = hashes.astype("<u4")
        kmers, bounds = self.kmers(word_hashes, word_bounds)
        keys = to_list_array(
            np.arange(len(bounds)) * self.sketches, self.keys(kmers, bounds).ravel()
        )
        extra_fields = (
            {"words": to_binary_array(word_bounds, word_hashes)} if with_words else {}
        )
        return to_struct_array(size=np.diff(bounds), keys=keys, **extra_fields)

    def stored_kmers(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Rebuild the k-mers and their bounds from the `words` field returned by `sketch`."""
        data, bounds = get_byte_buffers(words)
        return self.kmers(data.view("<u4"), bounds // 4)

    def link(self, group: pa.Table) -> pa.Table:
        """Return `(node, root)` links connecting the labels of a group's verified candidates.

        Already connected pairs are skipped, so n duplicates cost n alignments. Pairs are also
        skipped when too many k-mers of one text are missing from the other.
        """
        kmers, bounds = self.stored_kmers(group["words"].combine_chunks())
        unique_indices, kmer_ids = distinct(kmers)
        sequences = np.split(kmer_ids, bounds[1:-1])
        sizes = np.diff(bounds)
        keys = (
            group["keys"].combine_chunks().flatten().to_numpy().reshape(len(group), -1)
        )
        initial_labels = group["label"].to_numpy()
        labels = initial_labels.copy()
        has_kmer = np.zeros(len(unique_indices), bool)
        for i in range(1, len(group)):
            match_counts = (keys[:i] == keys[i]).sum(axis=1)
            max_sizes = np.maximum(sizes[:i], sizes[i])
            edit_limits = self.edits_allowed(max_sizes)
            candidates = np.flatnonzero(
                (match_counts > 0) & (abs(sizes[:i] - sizes[i]) <= edit_limits)
            )
            has_kmer[sequences[i]] = True
            while len(candidates := candidates[labels[candidates] != labels[i]]):
                j = candidates[match_counts[candidates].argmax()]
                candidates = candidates[candidates != j]
                max_edits = int(edit_limits[j])
                num_unmatched = max_sizes[j] - np.count_nonzero(has_kmer[sequences[j]])
                if num_unmatched <= max_edits and is_within_edit_distance(
                    sequences[i], sequences[j], max_edits
                ):
                    min_label, max_label = sorted(labels[[i, j]])
                    labels[labels == max_label] = min_label
            has_kmer[sequences[i]] = False
        changed = labels != initial_labels
        return pa.table({"node": initial_labels[changed], "root": labels[changed]})


def _occurrence_numbers(kmers: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each k-mer within its text."""
    _, kmer_ids = distinct(kmers + bounds_to_row_indices(bounds).astype(np.uint64))
    repeated = np.flatnonzero(np.bincount(kmer_ids)[kmer_ids] > 1)
    repeated = repeated[np.argsort(kmer_ids[repeated], kind="stable")]
    positions = np.arange(len(repeated))
    prior_counts = np.zeros(len(kmers), np.uint64)
    prior_counts[repeated] = positions - np.maximum.accumulate(
        positions * flag_run_starts(kmer_ids[repeated])
    )
    return prior_counts


def _smallest_k_positions(ranks: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted positions of each row's `k` smallest values. Modifies `ranks` in place."""
    rows = np.arange(len(ranks))
    positions = np.empty((len(ranks), k), np.int64)
    for i in range(k):
        positions[:, i] = min_positions = ranks.argmin(axis=1)
        ranks[rows, min_positions] = 0xFFFFFFFF
    positions.sort(axis=1)
    return positions
