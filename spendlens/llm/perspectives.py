"""Format multi-party conversations for training, once from each participant's perspective.

    <|im_start|>user name="Ana"
    Is the report ready?<|im_end|>
    <|im_start|>assistant
    Almost.<|im_end|>

The selected participant gets the assistant role, and everyone else becomes a named user. The loss
mask covers the assistant's content and its end-of-turn marker.
"""

import json
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.rows import text_or_empty
from spendlens.llm.tokens import Vocabulary, load_vocabulary, read_tokenizer_definition
from spendlens.llm.words import iter_values, batch_by_size
from spendlens.plans.lookups import join_lookup
from spendlens.plans.ordering import running_sum
from spendlens.sources.scratch import materialize_with_stats

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"

# Approximate per-turn overhead of the markers and role. It also bounds the size of a part of empty turns.
_CHARS_PER_TURN = 32
_TURN_ORDER = ["unnumbered", "turn", "speaker", "text_hash"]
_CHARS_PER_BATCH = 2**20
_json_encode = json.JSONEncoder(ensure_ascii=False).encode

_RENDERED_COLUMN_TYPES = {
    "text": ("string", pa.string()),
    "loss_spans": (
        "array<struct<start: int, end: int>>",
        pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    ),
    "input_ids": ("array<int>", pa.list_(pa.int32())),
    "loss_mask": ("array<tinyint>", pa.list_(pa.int8())),
}


def rotate_perspectives(
    conversations: DataFrame,
    tokenizer_path: str,
    part_chars: int = 2**18,
    system_speakers: Sequence[str] = ("system",),
    *,
    speaker_col: str = "role",
) -> DataFrame:
    """Return one training row per ``conv_id``, ``perspective`` and ``part``.

    The input has one row per turn, with ``conv_id``, ``turn``, ``text`` and a speaker column.

    Each output row has the rotated ``messages`` (role, name, content), their rendered ``text`` with
    ``loss_spans`` as character offsets, and ``input_ids`` with a ``loss_mask``. ``tokenizer_path`` is a
    ``tiktoken`` rank file or a ``tokenizers`` JSON file (three times slower). The two markers get the
    next two ids after the vocabulary, and a marker inside a message is tokenized as plain text. System
    speakers keep the system role and get no perspective.

    Conversations longer than ``part_chars`` are split at turn boundaries into parts numbered in
    ascending order, so no task holds the whole conversation. All others have a single part 0.

    Null texts are treated as empty, null speakers become ``UNKNOWN_SPEAKER``, and null ids form one
    conversation. Null turn numbers sort last, ties are broken by speaker and then text hash, and
    duplicate rows count once. Conversations without participants produce no rows. Other columns are ignored.
    """
    turns = conversations.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce(F.col(speaker_col).cast("string"), F.lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        F.xxhash64(text_or_empty("text")).alias("text_hash"),
        text_or_empty("text").alias("content"),
    )
    parts = (
        _with_parts(turns, part_chars)
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_set(F.struct(*_TURN_ORDER, "content"))).alias(
                "turns"
            )
        )
    )
    participants = (
        turns.filter(~F.col("speaker").isin(*system_speakers))
        .select("conv_id", "speaker")
        .distinct()
    )
    examples = join_lookup(
        parts, participants.toDF("conv_id", "perspective"), ["conv_id"], "inner"
    )
    messages = F.transform(
        "turns",
        lambda turn: _build_message(turn, F.col("perspective"), system_speakers),
    )
    return _render_conversations(
        examples.select("conv_id", "perspective", "part", messages.alias("messages")),
        tokenizer_path,
    )


def _build_message(
    turn: Column, perspective: Column, system_speakers: Sequence[str]
) -> Column:
    speaker = turn["speaker"]
    role = (
        F.when(speaker == perspective, "assistant")
        .when(speaker.isin(*system_speakers), "system")
        .otherwise("user")
    )
    return F.struct(
        role.alias("role"),
        F.when(role == "user", speaker).alias("name"),
        turn["content"].alias("content"),
    )


def _with_parts(turns: DataFrame, part_chars: int) -> DataFrame:
    """Add ``part``, the total size of preceding turns floor-divided by ``part_chars``. Only sizes are sorted."""
    sizes = turns.select(
        "conv_id",
        *_TURN_ORDER,
        (F.length("content").cast("long") + _CHARS_PER_TURN).alias("chars"),
    )
    oversized = materialize_with_stats(
        sizes.groupBy("conv_id")
        .agg(F.sum("chars").alias("chars"))
        .filter(F.col("chars") > part_chars)
    )
    if not oversized.row_count:
        return turns.withColumn("part", F.lit(0).cast("long"))
    turns_to_split = join_lookup(sizes, oversized, ["conv_id"], "left_semi").distinct()
    turn_offsets = running_sum(
        turns_to_split, ["conv_id"], _TURN_ORDER, F.col("chars"), "end"
    )
    parts = turn_offsets.select(
        "conv_id",
        *_TURN_ORDER,
        F.expr(f"(end - chars) div {part_chars:d}").alias("part"),
    )
    return join_lookup(turns, parts, ["conv_id", *_TURN_ORDER]).fillna({"part": 0})


def _render_conversations(examples: DataFrame, tokenizer_path: str) -> DataFrame:
    tokenizer_definition = examples.sparkSession.sparkContext.broadcast(
        read_tokenizer_definition(tokenizer_path)
    )

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = _ChatTemplate(load_vocabulary(*tokenizer_definition.value))
        for batch in batches:
            offset = 0
            for dialogues in batch_by_size(
                iter_values(batch["messages"]), _CHARS_PER_BATCH, size=_estimate_chars
            ):
                output_batch = batch.slice(offset, len(dialogues))
                for (name, (_, dtype)), values in zip(
                    _RENDERED_COLUMN_TYPES.items(), zip(*template.render_all(dialogues))
                ):
                    output_batch = output_batch.append_column(
                        name, pa.array(values, dtype)
                    )
                offset += len(dialogues)
                yield output_batch

    columns = [
        *examples.dtypes,
        *((name, dtype) for name, (dtype, _) in _RENDERED_COLUMN_TYPES.items()),
    ]
    return examples.mapInArrow(
        render, ", ".join(f"{name} {dtype}" for name, dtype in columns)
    )


def _estimate_chars(messages: list[dict]) -> int:
    return sum(len(message["content"]) + _CHARS_PER_TURN for message in messages)


class _ChatTemplate:
    """Renders messages, tokenizing each segment separately so the loss mask aligns with token boundaries."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._start_id = vocabulary.size
        self._end_id = vocabulary.size + 1

    def render_all(self, dialogues: Sequence[list[dict]]) -> list[tuple]:
        """Return each conversation's ``_RENDERED_COLUMN_TYPES`` columns, caching tokenization across perspectives."""
        encode = cache(self._vocabulary.encode)
        return [self._render(messages, encode) for messages in dialogues]

    def _render(self, messages: list[dict], encode: Callable[[str], array]) -> tuple:
        turns = []
        char_offset = 0
        input_ids = array("i")
        loss_spans = []
        loss_slices = []
        for message in messages:
            role = message["role"]
            name = message["name"]
            content = message["content"]
            header = (
                f"{role}\n" if name is None else f"{role} name={_json_encode(name)}\n"
            )
            turns.append(f"{TURN_START}{header}{content}{TURN_END}\n")
            input_ids.append(self._start_id)
            input_ids += encode(header)
            char_start = char_offset + len(TURN_START) + len(header)
            token_start = len(input_ids)
            input_ids += encode(content)
            input_ids.append(self._end_id)
            if role == "assistant":
                loss_spans.append(
                    (char_start, char_start + len(content) + len(TURN_END))
                )
                loss_slices.append(slice(token_start, len(input_ids)))
            input_ids += encode("\n")
            char_offset += len(turns[-1])

        loss_mask = np.zeros(len(input_ids), np.int8)
        for loss_slice in loss_slices:
            loss_mask[loss_slice] = 1
        return "".join(turns), loss_spans, np.asarray(input_ids), loss_mask
