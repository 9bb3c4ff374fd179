"""Build the skip-chain CRF input graph (tokens, features and edges) from documents.

Only capitalised words, numbers and words in an e-mail local part can be PII, so only those tokens
become nodes. There are two kinds of feature:

- Word-shape features are normalised by phrase length and by the number of mentions in the document.
  Their weights can only lower the PII score, so repetition alone never produces a detection.
- Context cues, such as a preceding title or a position inside an e-mail address, apply per mention.
  Edges propagate them to the rest of the name and to every other mention.
"""

from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barlytics.llm.arrays import RangeHasher, distinct, find_in_sorted, concat_ranges
from barlytics.llm.pii_patterns import PATTERNS
from barlytics.llm.skip_chain import Graph
from barlytics.llm.text import CharacterClasses, TextBatch, hash_words

TokenShape = IntEnum("Shape", "LOWER TITLE UPPER INITIAL NUMBER LONG_NUMBER", start=0)
GapType = IntEnum("Gap", "OTHER SPACE JOINER STOP COLON COMMA LINE", start=0)
CueType = IntEnum(
    "Cue", "NONE TITLE ADDRESS FIELD CLOSING NUMBER MAILBOX DIGITS", start=0
)
EdgeType = IntEnum("Edge", "SKIP WORDS AFTER_OPENER JOINED DIGITS", start=0)

# Phrases that precede a name or a personal number, in English, German, French and Spanish.
CUE_PHRASES = {
    CueType.TITLE: "mr, mrs, ms, miss, dr, prof, herr, herrn, frau, monsieur, madame, mme, mlle, "
    "señor, señora, sr, sra",
    CueType.ADDRESS: "dear, hello, name is, signed by, written by, hallo, liebe, lieber, name ist, "
    "ich heiße, bonjour, je m'appelle, hola, estimado, estimada, me llamo, nombre es",
    CueType.FIELD: "name, surname, author, patient, contact, vorname, nachname, nom, prénom, nombre, "
    "apellido",
    CueType.CLOSING: "regards, sincerely, grüßen, cordialement, atentamente",
    CueType.NUMBER: "phone, telephone, tel, mobile, fax, call me at, phone number, phone number is, "
    "ssn, security number, security number is, passport, passport number, account number, iban, "
    "telefon, kontonummer, téléphone, passeport, teléfono, pasaporte, dni",
}
# Generic words that can appear in place of a name in a greeting or an e-mail local part.
NAME_STOPWORDS = (
    "admin, all, billing, colleagues, customer, everyone, friends, help, info, madam, mail, "
    "noreply, office, reader, sales, service, sir, support, team, the, user, webmaster, world"
)
# Recognised separators between two tokens. Anything else maps to `GapType.OTHER`.
GAP_TEXTS = {
    GapType.SPACE: (" ", " (", ") ", " +", " #"),
    GapType.JOINER: ("-", "'", "’", ".", "_", "/"),
    GapType.STOP: (". ", "! ", "? ", ". (", ". +"),
    GapType.COLON: (":", ": ", ".: ", ": (", ": +"),
    GapType.COMMA: (", ", ",\n", ",\n\n"),
    GapType.LINE: ("\n", "\n\n", ".\n", ".\n\n"),
}

# Numbers with the same trailing digits count as mentions of one entity, regardless of formatting.
SUFFIX_DIGITS = 4
# Minimum total digits, across all of its groups, for a number to count as long.
LONG_NUMBER_DIGITS = 7

_N_TRAITS = 4
N_SHARED_FEATURES = _N_TRAITS * len(TokenShape)
N_FEATURES = N_SHARED_FEATURES + len(CueType) * len(GapType) * len(TokenShape)

_CAPITAL, _DIGIT = 1, 2
_CASE_CLASSES = CharacterClasses(r"[\p{Lu}\p{Lt}]", r"[0-9]")


class _Lexicon:
    """Lookup table from hash to value that returns 0 for unknown hashes."""

    def __init__(self, hashes: np.ndarray, values: list[int]):
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._values = np.array(values)[order]

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        found, indices = find_in_sorted(hashes, self._hashes)
        values = np.zeros(len(hashes), np.int64)
        values[found] = self._values[indices]
        return values


def _build_phrase_lexicon(phrases_by_value: dict[int, str]) -> _Lexicon:
    entries = [
        (text, value)
        for value, texts in phrases_by_value.items()
        for text in texts.split(", ")
    ]
    word_hashes, bounds = hash_words(pa.array([text for text, _ in entries]))
    return _Lexicon(
        RangeHasher(word_hashes)(bounds[:-1], bounds[1:]),
        [value for _, value in entries],
    )


def _build_gap_lexicon() -> _Lexicon:
    entries = [(text, gap) for gap, texts in GAP_TEXTS.items() for text in texts]
    batch = TextBatch(pa.array([text for text, _ in entries]))
    hashes = RangeHasher(batch.points)(batch.bounds[:-1], batch.bounds[1:])
    return _Lexicon(hashes, [gap for _, gap in entries])


_CUES = _build_phrase_lexicon(CUE_PHRASES)
_NO_NAMES = _build_phrase_lexicon({1: NAME_STOPWORDS})
_GAPS = _build_gap_lexicon()
_MAX_CUE_WORDS = 3


class TokenGraph:
    """Candidate PII tokens and their CRF `graph`, built from texts and their pattern matches.

    Each node has a text index (`rows`) and a span in that text (`starts`, `ends`). `matched` flags
    nodes that overlap a pattern match, and `chained` flags nodes linked to the previous node.
    """

    def __init__(self, texts: pa.Array, matches: np.ndarray):
        batch = TextBatch(texts)
        words = batch.words()
        hash_span = RangeHasher(TextBatch(pc.utf8_lower(texts)).points)
        rows = words.rows()
        hashes = hash_span(words.starts, words.ends)
        shapes = _classify_token_shapes(batch.points, words.starts, words.ends)
        matched, match_cues = _find_match_overlaps(
            batch, words.starts, words.ends, matches
        )

        _, term_ids = distinct(hashes + rows.astype(np.uint64))
        nodes = np.flatnonzero(
            (match_cues > 0) | ~matched & (shapes != TokenShape.LOWER)
        )
        seen_lowercase = (
            np.bincount(term_ids, ~matched & (shapes == TokenShape.LOWER))[
                term_ids[nodes]
            ]
            > 0
        )

        starts = words.starts[nodes]
        ends = words.ends[nodes]
        self.rows = rows[nodes]
        self.starts, self.ends = (
            offsets - batch.bounds[self.rows] for offsets in (starts, ends)
        )
        self.shapes = shapes[nodes]
        self.matched = matched[nodes]
        word_positions = nodes - words.bounds[self.rows]
        gaps = _GAPS(
            hash_span(
                np.where(word_positions > 0, words.ends[nodes - 1], starts), starts
            )
        )
        gaps[word_positions == 0] = GapType.LINE

        hash_phrase = RangeHasher(hashes)
        unigram_hashes = hash_phrase(nodes, nodes + 1)
        self.cues = match_cues[nodes]
        self.no_name = (_CUES(unigram_hashes) > 0) | (_NO_NAMES(unigram_hashes) > 0)
        # A word in an e-mail local part is not a name if it also occurs in lower case in the prose.
        self.no_name |= seen_lowercase & (self.cues == CueType.MAILBOX)
        for ngram_size in range(_MAX_CUE_WORDS, 0, -1):
            preceding_cues = _CUES(
                hash_phrase(nodes - np.minimum(word_positions, ngram_size), nodes)
            )
            self.cues = np.where(self.cues > 0, self.cues, preceding_cues)

        is_number = self.shapes == TokenShape.NUMBER
        mention_keys = hash_span(
            np.where(is_number, np.maximum(starts, ends - SUFFIX_DIGITS), starts), ends
        )
        is_linkable = (
            ends - starts >= np.where(is_number, SUFFIX_DIGITS, 2)
        ) & ~self.no_name
        first_mentions = _find_first_mentions(
            mention_keys + self.rows.astype(np.uint64), is_linkable
        )
        is_sentence_start, chain_kinds = self._chain(
            (np.diff(nodes, prepend=-2) == 1) & (word_positions > 0), gaps
        )
        self.chained = chain_kinds >= 0
        traits = np.stack(
            [np.ones(len(nodes)), is_sentence_start, seen_lowercase, self.no_name]
        )
        self.graph = self._graph(traits, gaps, chain_kinds, first_mentions)

    def _chain(
        self, adjacent: np.ndarray, gaps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a sentence-start mask and each node's edge type to its predecessor (-1 if none)."""
        is_number = self.shapes == TokenShape.NUMBER
        after_initial = (
            adjacent
            & np.roll(self.shapes == TokenShape.INITIAL, 1)
            & (gaps == GapType.STOP)
        )
        after_abbreviation = after_initial | (self.cues == CueType.TITLE)
        is_sentence_start = (gaps == GapType.LINE) | (
            gaps == GapType.STOP
        ) & ~after_abbreviation
        is_chained = (
            adjacent
            & ((gaps == GapType.SPACE) | (gaps == GapType.JOINER) | after_initial)
            & (is_number == np.roll(is_number, 1))
            & (self.matched == np.roll(self.matched, 1))
            & ~(self.no_name | np.roll(self.no_name, 1))
        )
        conditions = [
            ~is_chained,
            is_number,
            gaps != GapType.SPACE,
            np.roll(is_sentence_start, 1),
        ]
        kinds = [-1, EdgeType.DIGITS, EdgeType.JOINED, EdgeType.AFTER_OPENER]
        return is_sentence_start, np.select(conditions, kinds, EdgeType.WORDS)

    def _graph(
        self,
        traits: np.ndarray,
        gaps: np.ndarray,
        chain_kinds: np.ndarray,
        first_mentions: np.ndarray,
    ) -> Graph:
        phrase_ids = np.cumsum(~self.chained)
        is_long = (
            np.bincount(phrase_ids, self.ends - self.starts)[phrase_ids]
            >= LONG_NUMBER_DIGITS
        )
        shapes = np.where(
            (self.shapes == TokenShape.NUMBER) & is_long,
            TokenShape.LONG_NUMBER,
            self.shapes,
        )
        shared_features = np.arange(_N_TRAITS)[:, None] * len(TokenShape) + shapes
        context_ids = self.cues * len(GapType) + np.where(self.matched, 0, gaps)
        normalizer = (
            np.bincount(first_mentions)[first_mentions]
            * np.bincount(phrase_ids)[phrase_ids]
        )
        chained_nodes = np.flatnonzero(self.chained)
        repeat_nodes = np.flatnonzero(first_mentions != np.arange(len(shapes)))
        return Graph(
            features=np.vstack(
                [
                    shared_features,
                    N_SHARED_FEATURES + context_ids * len(TokenShape) + shapes,
                ]
            ),
            values=np.vstack([traits / normalizer, ~self.no_name & (self.cues > 0)]),
            edges=np.hstack(
                [
                    [chained_nodes - 1, chained_nodes],
                    [first_mentions[repeat_nodes], repeat_nodes],
                ]
            ),
            edge_kinds=np.r_[
                chain_kinds[chained_nodes], np.full(len(repeat_nodes), EdgeType.SKIP)
            ],
        )


def _classify_token_shapes(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Classify tokens by first and last character. A code such as `X1234567` counts as a number."""
    first = _CASE_CLASSES(code_points[starts])
    last = _CASE_CLASSES(code_points[ends - 1])
    shape_masks = {
        TokenShape.NUMBER: last == _DIGIT,
        TokenShape.INITIAL: (first == _CAPITAL) & (ends - starts == 1),
        TokenShape.UPPER: (first == _CAPITAL) & (last == _CAPITAL),
        TokenShape.TITLE: first == _CAPITAL,
    }
    return np.select(list(shape_masks.values()), list(shape_masks), TokenShape.LOWER)


def _find_match_overlaps(
    batch: TextBatch, starts: np.ndarray, ends: np.ndarray, matches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flag tokens that overlap a match, and assign cues in e-mail local parts, cards and phones."""
    rows, match_starts, match_ends, kinds = matches.T
    match_starts = match_starts + batch.bounds[rows]
    match_ends = match_ends + batch.bounds[rows]
    pattern_names = np.array(list(PATTERNS))[kinds]

    def find_overlapping_tokens(
        span_starts: np.ndarray, span_ends: np.ndarray
    ) -> np.ndarray:
        first = np.searchsorted(ends, span_starts, "right")
        return concat_ranges(first, np.searchsorted(starts, span_ends) - first)

    matched = np.zeros(len(starts), bool)
    cues = np.zeros(len(starts), np.int64)
    matched[find_overlapping_tokens(match_starts, match_ends)] = True
    is_number = np.isin(pattern_names, ["card", "phone"])
    email_starts = match_starts[pattern_names == "email"]
    cues[find_overlapping_tokens(match_starts[is_number], match_ends[is_number])] = (
        CueType.DIGITS
    )
    at_offsets = np.flatnonzero(batch.points == ord("@"))
    cues[
        find_overlapping_tokens(
            email_starts, at_offsets[np.searchsorted(at_offsets, email_starts)]
        )
    ] = CueType.MAILBOX
    return matched, cues


def _find_first_mentions(
    mention_keys: np.ndarray, is_linkable: np.ndarray
) -> np.ndarray:
    """Map each node to the first node with the same key. Non-linkable nodes map to themselves.

    Repeats link only to their first mention. This keeps the edge count linear in the number of
    mentions, with any two mentions at most two hops apart.
    """
    first_mentions = np.arange(len(mention_keys))
    linkable_nodes = np.flatnonzero(is_linkable)
    _, first_indices, inverse = np.unique(
        mention_keys[linkable_nodes], return_index=True, return_inverse=True
    )
    first_mentions[linkable_nodes] = linkable_nodes[first_indices[inverse]]
    return first_mentions
