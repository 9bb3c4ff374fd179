import pytest

from barlytics.llm.encoding import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.read()


@pytest.fixture(scope="session")
def encode(vocabulary):
    tokenizer = vocabulary.tokenizer()
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False)
