"""Detect duplicate staged files without collecting any file into a single task.

A cheap, order-independent checksum rules out nearly all files in one scan. Only files with matching
checksums have their lines sorted and a cryptographic fingerprint computed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.plans.lookups import join_lookup
from spendlens.plans.ordering import running_sum
from spendlens.sources.scratch import materialize

_DIGEST_PARTS = 3
_HEX_DIGITS_PER_PART = 15


def repeated_uploads(lines: DataFrame) -> DataFrame:
    """Find files with identical content, ignoring headers. The smallest file name in each group is the original."""
    data_lines = lines.filter(F.col("line_no") != 1)
    candidate_files = _filter_matching_summaries(_checksums(data_lines)).select(
        "file_name"
    )
    candidate_lines = join_lookup(
        data_lines, candidate_files, ["file_name"], "left_semi"
    )
    # Renumber the lines so that gaps in ``line_no`` do not affect the fingerprint.
    return _filter_matching_summaries(
        _fingerprints(
            running_sum(candidate_lines, ["file_name"], ["line_no"], F.lit(1), "place")
        )
    )


def file_versions(lines: DataFrame) -> DataFrame:
    """Return a ``version`` fingerprint of each file's full text, including the header."""
    return _fingerprints(lines.withColumn("place", F.col("line_no"))).selectExpr(
        "file_name", "summary AS version"
    )


def _filter_matching_summaries(summaries: DataFrame) -> DataFrame:
    """Return files that have the same ``line_count`` and ``summary`` as another file."""
    files = materialize(summaries)
    match_keys = ["line_count", "summary"]
    duplicate_groups = (
        files.groupBy(match_keys)
        .agg(F.min("file_name").alias("original_file"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return join_lookup(files, duplicate_groups, match_keys, "inner").select(
        "file_name", "original_file", "copies", "line_count"
    )


def _checksums(lines: DataFrame) -> DataFrame:
    checksum = F.bit_xor(F.xxhash64("line_text"))
    return lines.groupBy("file_name").agg(
        F.count("*").alias("line_count"), checksum.alias("summary")
    )


def _fingerprints(lines: DataFrame) -> DataFrame:
    """Fingerprint each file by summing 180 bits of the SHA-256 of each line's position and text.

    The sum can be computed in any order across executors, while including the position in each hash
    keeps the fingerprint sensitive to line order.
    """
    digest = F.sha2(F.concat_ws(":", "place", "line_text"), 256)
    digest_parts = [
        F.conv(
            F.substring(
                "digest", 1 + index * _HEX_DIGITS_PER_PART, _HEX_DIGITS_PER_PART
            ),
            16,
            10,
        )
        for index in range(_DIGEST_PARTS)
    ]
    fingerprint = F.concat_ws(
        "-", *[F.sum(part.cast("decimal(28,0)")) for part in digest_parts]
    )
    return (
        lines.select("file_name", digest.alias("digest"))
        .groupBy("file_name")
        .agg(F.count("*").alias("line_count"), fingerprint.alias("summary"))
    )
