"""Predefined queries that apply one operator to a full corpus table and return checksums instead of text."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import toxicity
from spendlens.llm.decontamination import flag_contaminated
from spendlens.llm.language import fit_dictionaries, identify_languages
from spendlens.llm.line_dedup import drop_repeated_lines
from spendlens.llm.mixing import sample_mixture
from spendlens.llm.perspectives import rotate_perspectives
from spendlens.llm.recipe import SHARD_TREE, read_table, training_mixture
from spendlens.llm.rows import text_or_empty
from spendlens.llm.sharding import assign_shards
from spendlens.llm.simhash import near_duplicate_groups
from spendlens.llm.suffix_dedup import drop_repeated_strings

CHAT_TOKENIZER = "byte_bpe_50k.tiktoken"

# Storage overhead per document, in addition to its text.
_ID_BYTES = 8

# DuckDB SQL equivalent of ``line_dedup``.
LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), counted AS (
    SELECT key, count(DISTINCT doc_id) AS holders, max(doc_id) AS keeper FROM keyed GROUP BY key
), judged AS (
    SELECT *, length(key) >= 20 AND holders >= 3 AND doc_id < keeper AS dropped FROM keyed JOIN counted USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of boilerplate lines dropped from each document and a checksum of the remaining text."""
    deduped_df = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the matching item."""
    flagged_df = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged_df.select("doc_id", "contaminated", "coverage", "n_items", "item_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity and apply the default and per-language thresholds, holding out 25% of documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(4) == 2
    model = toxicity.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= model.default_threshold).cast("int")
    return toxicity.flag_toxic(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "rejected",
    )


def chat_perspectives(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return one masked view of each conversation per participant. The default tokenizer is in ``TOKENIZER_DIR``."""
    tokenizer_path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], CHAT_TOKENIZER
    )
    return rotate_perspectives(
        read_table(spark, data_dir, "conversations"), tokenizer_path
    ).drop("messages")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mixture, with one row per sampled document per epoch."""
    mixture = training_mixture()
    domain = mixture.levels["domain"].key.alias("domain")
    sampled_df = sample_mixture(read_table(spark, data_dir, "documents"), mixture)
    return sampled_df.select(
        "doc_id", domain, "lang", "source", "epoch", "draw", "n_tokens", "tokens_used"
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard after adding a new single-shard region."""
    text = text_or_empty("text")
    sizes_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + _ID_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    rebalanced_shard = SHARD_TREE.with_shard("region-2", "rack-0").shard_of("doc_id")
    return assign_shards(sizes_df, SHARD_TREE).select(
        *sizes_df.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rebalanced_shard.alias("grown_shard")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate-substring bytes removed per document and a checksum of the remaining bytes."""
    return drop_repeated_strings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest document id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, accepting it unless the margin is low. Holds out 20% from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    return identify_languages(docs, fit_dictionaries(docs.filter(~is_held_out))).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("best_lang").alias("lang_pred"),
        F.col("margin").alias("score"),
        F.col("language").alias("lang_accepted"),
    )


def _assign_fold(num_folds: int) -> Column:
    """Assign each document to a fold deterministically by hashing its id."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
