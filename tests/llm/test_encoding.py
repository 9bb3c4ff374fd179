import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barlytics.llm import encoding
from barlytics.llm.encoding import Encoder, Vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, generate_sentences, thorough_settings

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "a",
    "th",
    "'s",
    "1",
    ".",
    "é",
    "\u00a0",
    "\u2003",
    "😀",
    "€",
]
TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, *",'", "<|endoftext|>"]), max_size=14
).map("".join)


@pytest.fixture(
    scope="module", params=["special", "special as text", "word_bpe_49k.json"]
)
def pair(request):
    if request.param.endswith(".json"):
        vocabulary = Vocabulary.read(
            str(Path(os.environ["TOKENIZER_DIR"], request.param))
        )
    else:
        vocabulary = Vocabulary.read(special_as_text=request.param != "special")
    return Encoder(vocabulary), vocabulary.tokenizer()


def assert_same_tokens(encoder, tokenizer, texts):
    tokens = encoder.with_offsets(pa.array(["sliced off", *texts])[1:])
    assert encoder.ids(pa.array(texts, pa.string()))[0].tolist() == tokens.ids.tolist()
    for text, start, end in zip(texts, tokens.bounds, tokens.bounds[1:]):
        expected = tokenizer.encode(text, add_special_tokens=False)
        assert tokens.ids[start:end].tolist() == expected.ids
        assert (
            list(zip(tokens.starts[start:end], tokens.ends[start:end]))
            == expected.offsets
        )


@thorough_settings
@given(texts=st.lists(TEXTS | st.text(max_size=10), max_size=6))
def test_ids_and_offsets_match_reference_tokenizer(pair, texts):
    assert_same_tokens(*pair, texts)


def test_encodes_edge_case_and_long_texts_when_cache_overflows(pair, monkeypatch):
    monkeypatch.setattr(encoding, "REMEMBERED_WORDS", 100)
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        generate_sentences(random.Random(0), 5000),
        "x" * 3000,
    ]
    for _ in range(2):
        assert_same_tokens(*pair, texts)
