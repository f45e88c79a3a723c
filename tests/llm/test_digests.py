from pyspark.sql import functions as F

from spendlens.llm import digests
from spendlens.llm.digests import (
    NUM_BUCKETS,
    MAX_DIFFERENCE,
    difference,
    digest_similarity,
    with_digests,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    generate_text,
    with_clashing_columns,
)


def reference_digest(text: str) -> str:
    data = text.encode()
    padded = bytes(4) + data + bytes(4)
    counts = [0] * NUM_BUCKETS
    for start in range(len(data) + 4):
        window = int.from_bytes(padded[start : start + 5], "little")
        for mask, multiplier in zip(digests._TRIPLET_MASKS, digests._MULTIPLIERS):
            counts[(window & int(mask)) * int(multiplier) % 2**64 >> 56] += 1
    quartiles = [sorted(counts)[rank] for rank in (63, 127, 191)]
    header = [
        (len(data) ** 4).bit_length(),
        *(32 * value // max(quartiles[2], 1) for value in quartiles[:2]),
    ]
    body = int(
        "".join(
            str(sum(count > quartile for quartile in quartiles)) for count in counts
        ),
        4,
    )
    return f"{bytes(header).hex()}{body:0128x}"


def test_digests_match_reference_on_edge_cases_and_long_texts(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "é"),
        (2, "\0\0"),
        (3, generate_text(25_000, 3)),
        *((n, generate_text(n, n)) for n in range(10, 40)),
    ]
    result_df = with_digests(
        with_clashing_columns(make_documents(spark, rows)).withColumn(
            "fingerprint", F.lit(0)
        )
    )
    results = result_df.collect()
    assert_columns_preserved(results)
    assert len(results) == len(rows)
    assert all(row.fingerprint == reference_digest(row.text or "") for row in results)


def test_similarity_decreases_as_more_text_is_replaced(spark):
    text = generate_text(1000, 1)
    replacement = generate_text(1000, 2)
    versions = [
        (num_chars, text[: len(text) - num_chars] + replacement[:num_chars])
        for num_chars in (0, 100, 1500, len(text))
    ]
    digests_df = with_digests(make_documents(spark, versions)).orderBy("doc_id")
    scores = [
        row[0]
        for row in digests_df.select(
            digest_similarity("fingerprint", F.lit(reference_digest(text)))
        ).collect()
    ]
    assert 1 == scores[0] > scores[1] > scores[2] > scores[3] >= 0


def test_difference_is_symmetric_and_bounded(spark):
    zero_digest = "00" * 67
    pairs = [
        (zero_digest, zero_digest),
        (zero_digest, "010000" + "1b" + "00" * 63),
        (zero_digest, "ff" + "00" * 66),
        (zero_digest, "ff" * 67),
        (zero_digest, None),
    ]
    scores_df = spark.createDataFrame(pairs, "a string, b string").select(
        difference("a", "b"), difference("b", "a")
    )
    assert [tuple(row) for row in scores_df.collect()] == [
        (n, n) for n in (0, 6 + 1 + 2 + 6, 96, MAX_DIFFERENCE, None)
    ]


def test_handles_empty_input(spark):
    assert (
        with_digests(make_documents(spark, []))
        .select(digest_similarity("fingerprint", "fingerprint"))
        .collect()
        == []
    )
