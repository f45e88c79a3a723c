import os

import pytest
from tokenizers import Tokenizer

from spendlens.llm.tokens import load_vocabulary, read_tokenizer_definition
from tests.llm.corpus import generate_text


def get_tokenizer_path(suffix: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"byte_bpe_50k{suffix}")


@pytest.fixture(scope="module")
def whole_text_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(".json"))


@pytest.mark.parametrize("suffix", [".tiktoken", ".json"])
def test_chunked_encoding_matches_whole_text_encoding(suffix, whole_text_tokenizer):
    text = generate_text(70_000, 0, "abcé'1.").replace(" ", " \n\n  ")
    token_ids = load_vocabulary(
        *read_tokenizer_definition(get_tokenizer_path(suffix))
    ).encode(text)
    assert token_ids.tolist() == whole_text_tokenizer.encode(text).ids


@pytest.mark.parametrize("character", [" ", "a", ""])
def test_long_whitespace_run_or_word_round_trips(character, whole_text_tokenizer):
    text = character * 2_000_000
    token_ids = load_vocabulary(
        *read_tokenizer_definition(get_tokenizer_path(".tiktoken"))
    ).encode(text)
    assert whole_text_tokenizer.decode(token_ids.tolist()) == text


def test_rejects_unsupported_file_extension():
    with pytest.raises(ValueError, match="must end in"):
        read_tokenizer_definition("pieces.model")
