"""Exact deduplication of long substrings across a corpus, using a distributed sparse suffix array.

Sorting the suffix at every byte offset would shuffle hundreds of times the corpus size. Instead, each
window of ``min_length`` bytes selects a content-defined anchor, so identical windows select the same one.
Consecutive windows that share an anchor form a piece, and only suffixes starting at anchors are sorted:
they are range-partitioned on sampled bounds, each bucket runs a multikey quicksort, and the last suffix of
each bucket is compared with the first of the next. Each piece is classified by its neighbours in sort order:

* if no neighbour shares its anchor, all of its windows are unique;
* if a neighbour is identical, all of its windows are duplicates;
* otherwise it is split into smaller pieces with longer anchors and sorted again, down to single windows.

The first sort shuffles only the anchor bytes, which is enough to filter out most of a corpus. Ties between
equal suffixes are broken by location, so a passage found in every document is spread across many buckets.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm import suffixes
from spendlens.llm.rows import ROW_KEY, document_rows, prepare_documents
from spendlens.llm.suffixes import PIECE_SCHEMA, REPEATED, UNDECIDED
from spendlens.sources.scratch import materialize

_PIECE_DDL = (
    "suffix binary, before binary, id_hash bigint, text_hash bigint, start int, end int"
)
_FIRST, _LAST = "first", "last"
_BYTES_PER_PLACE = 64


def drop_repeated_strings(
    docs: DataFrame,
    min_length: int = 200,
    bucket_bytes: int = 32 * 2**20,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every substring of at least ``min_length`` UTF-8 bytes that occurs more than once in ``docs``.

    All occurrences are removed, including overlapping ones within a document; matches never cross document
    boundaries. Adds ``n_bytes`` (original size), ``n_removed``, the merged ``removed_spans`` and ``kept_bytes``.
    The text column is replaced by the remaining text, minus any character split by a span boundary. Each
    task sorts about ``bucket_bytes`` in memory and needs five times that much memory.

    All rows are returned. Null text is treated as empty, and text shorter than ``min_length`` is unchanged.
    Ids do not affect matching, so a repeated row counts as a duplicate. Other columns pass through unless
    they share a name with a result column.
    """
    aliased = document_rows(docs, id_col, text_col)
    texts_df = aliased.frame.withColumn("data", F.col("text").cast("binary"))
    with_spans_df = prepare_documents(
        texts_df, _find_repeated_spans(texts_df, min_length, bucket_bytes)
    )
    spans = F.coalesce("spans", F.array())
    result_cols = {
        text_col: _remove_spans(spans, whole_characters=True),
        "kept_bytes": _remove_spans(spans, whole_characters=False).cast("binary"),
        "removed_spans": spans,
        "n_bytes": F.octet_length("text").cast("long"),
        "n_removed": F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
    }
    return aliased.restore(with_spans_df, result_cols)


def _find_repeated_spans(
    texts_df: DataFrame, min_length: int, bucket_bytes: int
) -> DataFrame:
    if min_length < 1:
        raise ValueError("length must be at least 1")
    full_texts_df = texts_df.select(*ROW_KEY, F.lit(0).alias("start"), "data")
    anchors_df = _sort_and_classify(
        full_texts_df,
        [math.ceil(min_length / 5), min_length],
        bucket_bytes,
        whole=False,
    )
    candidates_df = prepare_documents(
        texts_df, _merge_repeated_spans(anchors_df), "inner"
    ).select(*ROW_KEY, "data", F.inline("spans"))
    substrings_df = candidates_df.select(
        *ROW_KEY, "start", F.expr("substring(data, start + 1, end - start) AS data")
    )
    sizes = anchors_df.filter(F.col("verdict") == REPEATED).select(
        (F.col("end") - F.col("start")).alias("bytes")
    )

    pass_results = []
    depths = _anchor_depths(min_length)
    while True:
        pass_results.append(
            _sort_and_classify(
                substrings_df, depths[len(pass_results) :], bucket_bytes, sizes=sizes
            )
        )
        undecided_df = pass_results[-1].filter(F.col("verdict") == UNDECIDED)
        if undecided_df.isEmpty():
            return _merge_repeated_spans(reduce(DataFrame.unionByName, pass_results))
        # A piece can be emitted by both its bucket and the boundary check. Deduplicate so it cannot match itself.
        substrings_df = undecided_df.select(
            *ROW_KEY, "start", F.concat("before", "suffix").alias("data")
        ).distinct()
        sizes = None


def _anchor_depths(min_length: int) -> list[int]:
    """Return increasing anchor lengths that reduce the number of candidate anchors per window down to one."""
    candidate_counts = [math.ceil(min_length * 5 / 8)]
    while candidate_counts[-1] > 1:
        candidate_counts.append(math.ceil(candidate_counts[-1] / 5))
    return [min_length - count + 1 for count in candidate_counts]


def _sort_and_classify(
    substrings_df: DataFrame,
    depths: Sequence[int],
    bucket_bytes: int,
    whole: bool = True,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run one distributed sort pass with anchor length ``depths[0]`` and return the pieces that have a ``verdict``.

    Pass ``sizes``, with each substring's length in a ``bytes`` column, when that is cheaper than scanning the input.
    """
    depth, min_length = depths[0], depths[-1]

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from suffixes.split_into_pieces(
                suffixes.iter_chunks(batch), min_length, depth, whole
            )

    def classify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _classify_bucket(batches, depths)
        # The Python worker is reused, and Arrow's pool would otherwise retain the bucket's memory.
        pa.default_memory_pool().release_unused()

    sizes = (
        substrings_df.select(F.octet_length("data").alias("bytes"))
        if sizes is None
        else sizes
    )
    num_buckets = (
        math.ceil(_estimate_piece_bytes(sizes, min_length, depth, whole) / bucket_bytes)
        or 1
    )
    classified_df = materialize(
        substrings_df.mapInArrow(split_partition, _PIECE_DDL)
        .repartitionByRange(num_buckets, *PIECE_SCHEMA.names)
        .mapInArrow(classify_partition, f"{_PIECE_DDL}, verdict string, bucket int")
    )
    within_bucket_df = classified_df.filter(
        F.col("verdict").isin(REPEATED, UNDECIDED)
    ).drop("bucket")
    return within_bucket_df.unionByName(
        materialize(_classify_bucket_boundaries(classified_df, depth))
    )


def _estimate_piece_bytes(
    sizes: DataFrame, min_length: int, depth: int, whole: bool
) -> float:
    """Estimate the pieces' total size in bytes. With n candidate anchors, about (n + 1) / 2 windows share an anchor."""
    windows_per_piece = (min_length - depth + 2) / 2
    piece_count_df = sizes.filter(F.col("bytes") >= min_length).agg(
        F.sum(1 + (F.col("bytes") - min_length) / windows_per_piece)
    )
    return (piece_count_df.first()[0] or 0) * (
        _BYTES_PER_PLACE + (min_length + windows_per_piece if whole else depth)
    )


def _classify_bucket(
    batches: Iterator[pa.RecordBatch], depths: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    bucket_id = pa.scalar(TaskContext.get().partitionId(), pa.int32())
    pieces = pa.Table.from_batches(
        (batch.cast(PIECE_SCHEMA) for batch in batches), PIECE_SCHEMA
    )
    if not pieces.num_rows:
        return
    pieces = suffixes.sort_pieces(pieces)
    boundary_pieces = [(_FIRST, pieces[:1]), (_LAST, pieces[-1:])]
    for verdict, rows in chain(
        boundary_pieces,
        suffixes.classify_sorted_pieces(pieces, depths, has_neighbours=True),
    ):
        content_cols = (
            [pa.nulls(len(rows), pa.binary())] * 2
            if verdict == REPEATED
            else rows.columns[:2]
        )
        label_cols = [pa.repeat(verdict, len(rows)), pa.repeat(bucket_id, len(rows))]
        yield from pa.table(
            [*content_cols, *rows.columns[2:], *label_cols],
            [*PIECE_SCHEMA.names, "verdict", "bucket"],
        ).to_batches()


def _classify_bucket_boundaries(classified_df: DataFrame, depth: int) -> DataFrame:
    """Classify boundary pieces by comparing the last piece of each bucket with the first piece of the next.

    Each range bound is itself a piece in the bucket it ends, so there are no empty buckets between non-empty ones.
    """

    def select_boundary_pieces(verdict: str, boundary_offset: int) -> DataFrame:
        boundary = (F.col("bucket") + boundary_offset).alias("boundary")
        return classified_df.filter(F.col("verdict") == verdict).select(
            boundary, F.struct(*PIECE_SCHEMA.names).alias(verdict)
        )

    last, first = F.col(_LAST), F.col(_FIRST)
    is_equal = (last["suffix"] == first["suffix"]) & (last["before"] == first["before"])
    return (
        select_boundary_pieces(_LAST, 1)
        .join(select_boundary_pieces(_FIRST, 0), "boundary")
        .filter(
            F.substring(last["suffix"], 1, depth)
            == F.substring(first["suffix"], 1, depth)
        )
        .select(
            F.inline(F.array(last, first)),
            F.when(is_equal, REPEATED).otherwise(UNDECIDED).alias("verdict"),
        )
    )


def _merge_repeated_spans(classified_df: DataFrame) -> DataFrame:
    """Return the ``spans`` covered by each document's repeated pieces, merging overlapping or adjacent intervals."""
    pieces_df = (
        classified_df.filter(F.col("verdict") == REPEATED)
        .groupBy(ROW_KEY)
        .agg(F.collect_set(F.struct("start", "end")))
    )
    sorted_df = pieces_df.toDF(*ROW_KEY, "pieces").select(
        *ROW_KEY,
        F.sort_array("pieces.start").alias("starts"),
        F.sort_array("pieces.end").alias("ends"),
    )
    # With starts and ends sorted independently, a gap occurs exactly where a start exceeds the previous end.
    starts = F.filter(
        "starts", lambda start, i: F.coalesce(start > F.get("ends", i - 1), F.lit(True))
    )
    ends = F.filter(
        "ends", lambda end, i: F.coalesce(end < F.get("starts", i + 1), F.lit(True))
    )
    return sorted_df.select(
        *ROW_KEY, F.arrays_zip(starts.alias("start"), ends.alias("end")).alias("spans")
    )


def _remove_spans(spans: Column, whole_characters: bool) -> Column:
    """Concatenate the parts of ``data`` outside the spans into a string. Spark preserves invalid UTF-8 bytes."""
    data = F.col("data")

    def align_boundary(position: Column, step: int) -> Column:
        offsets = [
            position + step * distance
            for distance in range(4 if whole_characters else 0)
        ]
        continuation_flags = [
            F.substring(data, offset + 1, F.lit(1)).between(b"\x80", b"\xbf")
            for offset in offsets
        ]
        return F.coalesce(
            *[
                F.when(~is_continuation, offset)
                for offset, is_continuation in zip(offsets, continuation_flags)
            ],
            position,
        )

    def extract_substring(start: Column, end: Column) -> Column:
        return F.substring(
            data,
            align_boundary(start, 1) + 1,
            align_boundary(end, -1) - align_boundary(start, 1),
        ).cast("string")

    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.octet_length(data))
    return F.array_join(F.zip_with(starts, ends, extract_substring), "")
