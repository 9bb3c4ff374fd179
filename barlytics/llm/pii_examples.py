"""Synthetic training data for the skip-chain CRF, for corpora without PII annotations.

Random names and numbers are injected into real texts, once with a context cue and again without.
Negative examples have the same formats but no cue. The surrounding real text supplies ordinary
non-PII tokens.
"""

import random
import re
from itertools import cycle, islice
from string import ascii_lowercase, digits

from barlytics.llm.pii_graph import CUE_PHRASES, NAME_STOPWORDS, CueType
from barlytics.llm.pii_patterns import is_card_number

# A text and its PII spans as `(start, end, label)`.
Example = tuple[str, list[tuple[int, int, str]]]
# A prefix, the mention text and an optional label.
_Mention = tuple[str, str, str | None]

# Separators between a cue and the mention that follows it, by cue type.
CUE_SEPARATORS = {
    CueType.TITLE: (" ", ". "),
    CueType.ADDRESS: (" ",),
    CueType.FIELD: (": ",),
    CueType.CLOSING: (", ", ",\n"),
    CueType.NUMBER: (" ", ": "),
}
NAME_TEMPLATES = (
    "{1}",
    "{0} {1}",
    "{0} {2} {1}",
    "{0}-{2} {1}",
    "{0} {2[0]}. {1}",
    "{0[0]}. {1}",
)
NUMBER_TEMPLATES = (
    "###-####",
    "###-###-####",
    "###-##-####",
    "0## ### ####",
    "0# ## ## ## ##",
    "0### #######",
    "#### #### #### ##",
    "#########",
    "X#######",
)


def generate_synthetic_examples(
    texts: list[str], num_examples: int, seed: int = 0
) -> list[Example]:
    """Generate `num_examples` examples, cycling through `texts` as the base texts."""
    rng = random.Random(seed)
    generators = [
        _generate_person_mentions,
        _generate_person_mentions,
        _generate_person_mentions,
        _generate_email_mentions,
        _generate_number_mentions,
        _generate_card_mentions,
        _generate_negative_mentions,
        _generate_negative_mentions,
    ]
    return [
        _inject_mentions(
            text,
            [
                mention
                for generate in rng.choices(generators, k=2)
                for mention in generate(rng)
            ],
            rng,
        )
        for text in islice(cycle(texts or [""]), num_examples)
    ]


def _inject_mentions(
    text: str, mentions: list[_Mention], rng: random.Random
) -> Example:
    word_starts = [0, *(space.end() for space in re.finditer(r"\s+", text))]
    positions = sorted(rng.choices(word_starts, k=len(mentions)))
    rng.shuffle(mentions)
    result, spans, cursor = "", [], 0
    for position, (prefix, mention, label) in zip(positions, mentions):
        result += text[cursor:position] + rng.choice(
            ["", "", f"{_random_word(rng)}. ", f"so. {_random_name(rng)} "]
        )
        result += prefix
        if label:
            spans.append((len(result), len(result) + len(mention), label))
        result += f"{mention} {_random_word(rng)} "
        cursor = position
    return result + text[cursor:], spans


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(ascii_lowercase, k=rng.randint(4, 8)))


def _random_name(rng: random.Random) -> str:
    return _random_word(rng).capitalize()


def _fill_digit_template(template: str, rng: random.Random) -> str:
    return re.sub("#", lambda _: rng.choice(digits), template)


def _random_cue_prefix(cue: CueType, rng: random.Random) -> str:
    phrase = rng.choice(CUE_PHRASES[cue].split(", "))
    return rng.choice([phrase, phrase.capitalize()]) + rng.choice(CUE_SEPARATORS[cue])


def _generate_name_variants(rng: random.Random) -> tuple[list[str], list[str]]:
    """Return the parts of a random name and its mention variants, starting with the full name."""
    parts = [_random_name(rng) for _ in range(3)]
    full_name = rng.choice(NAME_TEMPLATES).format(*parts)
    full_name = full_name.upper() if rng.random() < 0.15 else full_name
    return parts, [
        full_name,
        *rng.choices([full_name, parts[1], parts[1].upper()], k=rng.randint(0, 4)),
    ]


def _generate_person_mentions(rng: random.Random) -> list[_Mention]:
    parts, (full_name, *variants) = _generate_name_variants(rng)
    prefix = _random_cue_prefix(
        rng.choice(
            [
                CueType.TITLE,
                CueType.TITLE,
                CueType.ADDRESS,
                CueType.FIELD,
                CueType.CLOSING,
            ]
        ),
        rng,
    )
    # Some names are also common words, so occasionally add an unlabelled lower-case mention.
    negatives = [("", parts[1].lower(), None)] * (rng.random() < 0.1)
    return [
        (prefix, full_name, "name"),
        *(("", variant, "name") for variant in variants),
        *negatives,
    ]


def _generate_email_mentions(rng: random.Random) -> list[_Mention]:
    first, last = _random_name(rng), _random_name(rng)
    local_part = rng.choice([f"{first}.{last}", f"{first}_{last}", last]).lower()
    variants = rng.choices([f"{first} {last}", last], k=rng.randint(1, 3))
    return [
        ("", f"{local_part}@example.org", None),
        *(("", variant, "name") for variant in variants),
    ]


def _generate_number_mentions(rng: random.Random) -> list[_Mention]:
    number = _fill_digit_template(rng.choice(NUMBER_TEMPLATES), rng)
    variants = rng.choices([number, number.replace("-", "")], k=rng.randint(0, 2))
    repeat_mentions = [
        ("", variant, "number") for variant in variants if number[-4:].isdigit()
    ]
    return [
        (_random_cue_prefix(CueType.NUMBER, rng), number, "number"),
        *repeat_mentions,
    ]


def _generate_card_mentions(rng: random.Random) -> list[_Mention]:
    if rng.random() < 0.5:
        local_number = _fill_digit_template("###-####", rng)
        variant = rng.choice([local_number, local_number.replace("-", "")])
        return [
            ("", _fill_digit_template("+# (###) ", rng) + local_number, None),
            ("", variant, "number"),
        ]
    while not is_card_number(
        card := _fill_digit_template(rng.choice(["#" * 16, "#### " * 3 + "####"]), rng)
    ):
        continue
    return [("", card, None), ("", card[-4:], "number")]


def _generate_negative_mentions(rng: random.Random) -> list[_Mention]:
    numbers = [
        _fill_digit_template(rng.choice([*NUMBER_TEMPLATES, "##", "#.#", "####"]), rng)
    ] * rng.randint(1, 3)
    stopword = rng.choice(NAME_STOPWORDS.split(", ")).capitalize()
    return [
        *(("", mention, None) for mention in _generate_name_variants(rng)[1] + numbers),
        rng.choice(
            [
                (_random_cue_prefix(CueType.ADDRESS, rng), stopword, None),
                (_random_cue_prefix(CueType.NUMBER, rng), "2", None),
            ]
        ),
    ]
