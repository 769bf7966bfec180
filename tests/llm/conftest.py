import pytest

from cotejo.llm.encoding import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_file()


@pytest.fixture(scope="session")
def ids_of(vocabulary):
    """Return a function that encodes text directly with the tokenizer and appends the EOS ID."""
    tokenizer = vocabulary.tokenizer()
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
