import numpy as np

from spendlens.llm.words import BLOCK_CHARS, hash_words
from tests.llm.corpus import generate_text


def get_word_hashes(*texts: str, stems=()) -> list[list]:
    batches = hash_words((text.encode() for text in texts), stems)
    return [
        text_hashes.tolist()
        for batch in batches
        for text_hashes in np.split(batch.hashes, batch.bounds[1:-1])
    ]


def test_hashes_ignore_case_punctuation_and_whitespace():
    normalized, formatted, unaccented, empty = get_word_hashes(
        "émile οδος 42", "“ÉMILE”, ΟΔΟΣ—42!", "emile οδος 42", " ... "
    )
    assert normalized == formatted != unaccented
    assert len(normalized) == 3
    assert empty == []


def test_each_cjk_character_is_a_separate_word():
    assert get_word_hashes("数据abc据") == get_word_hashes("数 据 abc 据")


def test_inflections_share_only_stem_hash():
    (walked, walking), *_ = get_word_hashes("walked walking", stems=(4, 5))
    assert [left == right for left, right in zip(walked, walking)] == [
        False,
        True,
        False,
    ]


def test_multi_block_text_matches_concatenated_part_hashes():
    parts = [generate_text(BLOCK_CHARS // 8, seed) for seed in range(6)]
    assert get_word_hashes(" ".join(parts)) == [
        [word_hash for part in get_word_hashes(*parts) for word_hash in part]
    ]
