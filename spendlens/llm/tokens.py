"""Tokenize text with a pretrained vocabulary: a ``tiktoken`` rank file or a ``tokenizers`` JSON file."""

import base64
import re
from array import array
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import tiktoken
from tokenizers import Tokenizer

from spendlens.llm.words import iter_text_blocks

# Pre-tokenization pattern for byte-level BPE. Rank files do not include it.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Safe split point: no token spans a word and the whitespace that follows it.
_WORD_END = re.compile(r"(?<=\S)[ \n]")


class Vocabulary(NamedTuple):
    """A text encoder whose ``size`` is the first unused id. Special token strings are encoded as ordinary text."""

    encode_block: Callable[[str], list[int]]
    size: int

    def encode(self, text: str) -> array:
        """Encode text block by block, because both libraries fail or use excessive memory on very large inputs.

        Blocks end at word boundaries, so the ids are unaffected. Only a word or whitespace run as long
        as a block is split internally, and its ids still decode to the original text.
        """
        ids = array("i")
        for _, block in iter_text_blocks(text, _WORD_END):
            ids.fromlist(self.encode_block(block))
        return ids


def read_tokenizer_definition(tokenizer_path: str) -> tuple[str, str]:
    """Return the file's suffix and content, so ``load_vocabulary`` can run on nodes without access to the file."""
    path = Path(tokenizer_path)
    if path.suffix not in _LOADERS:
        raise ValueError(f"{path.name} must end in one of {', '.join(_LOADERS)}")
    return path.suffix, path.read_text(encoding="utf-8")


def load_vocabulary(suffix: str, content: str) -> Vocabulary:
    return _LOADERS[suffix](content)


def _load_tiktoken_vocabulary(content: str) -> Vocabulary:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    # Models reserve the id after the last rank for the end-of-text token.
    return Vocabulary(encoding.encode_ordinary, encoding.n_vocab + 1)


def _load_json_vocabulary(content: str) -> Vocabulary:
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return Vocabulary(
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
        tokenizer.get_vocab_size(),
    )


_LOADERS = {".tiktoken": _load_tiktoken_vocabulary, ".json": _load_json_vocabulary}
