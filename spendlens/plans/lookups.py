"""Skew-resistant lookup joins that avoid sending all rows of a hot key to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.plans.shapes import shuffle_partitions, sort_partitions, union_by_name
from spendlens.sources.scratch import Measured, materialize, materialize_with_stats

BROADCAST_LIMIT_SETTING = "spark.spendlens.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

# Hot keys are detected by counting rows in this many hash buckets, so the cost is independent of key cardinality.
_BUCKETS = 2**16

# Blocked Bloom filter: a key sets one bit in each word of its block. At this load, the false positive rate is 1%.
_WORDS_PER_BLOCK = 4
_KEYS_PER_BLOCK = 24
_BYTES_PER_BLOCK = 64


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | Measured,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``rows`` to a lookup with one or a few rows per key, using null-safe equality.

    The lookup is materialized first to get its size. If it fits the broadcast limit, ``rows`` is not
    shuffled; otherwise hot keys are salted. ``how`` must be left, inner, left_semi or left_anti.
    """
    return join_lookups(
        rows,
        [
            (
                (
                    lookup
                    if isinstance(lookup, Measured)
                    else materialize_with_stats(lookup)
                ),
                keys,
            )
        ],
        how,
    )


def join_lookups(
    rows: DataFrame,
    lookups: Sequence[tuple[Measured, Sequence[str]]],
    how: str = "left",
) -> DataFrame:
    """Join several lookups as in ``join_lookup``. All join keys must be columns of ``rows``.

    Hot keys for all large lookups are detected in a single scan up front, so each join runs only once.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the salted rows of the lookup")
    if large_lookups := [
        (lookup, keys) for lookup, keys in lookups if not fits_broadcast(lookup)
    ]:
        buckets = [_bucket(rows, keys) for _, keys in large_lookups]
        for (lookup, keys), bucket, hot_buckets in zip(
            large_lookups,
            buckets,
            _find_hot_buckets(rows, buckets, shuffle_partitions(rows)),
        ):
            salted_rows, replicated_lookup = _salt_hot_buckets(
                rows, lookup.frame, bucket, hot_buckets
            )
            rows = join_null_safe(
                salted_rows, replicated_lookup, [*keys, "_salt"], how
            ).drop("_salt")
    # Join the broadcast lookups last to keep their columns out of the shuffles.
    for lookup, keys in lookups:
        if fits_broadcast(lookup):
            rows = join_null_safe(rows, F.broadcast(lookup.frame), keys, how)
    return rows


def join_sparse_lookups(
    rows: DataFrame, lookups: Sequence[tuple[Measured, Sequence[str]]]
) -> DataFrame:
    """Left-join lookups that have a low match rate. The lookups must not contain null keys.

    A row skips shuffling until the first large lookup that may contain its key. ``rows`` is rescanned
    for each large lookup, so it should be materialized.
    """
    small_lookups = [
        (lookup, keys) for lookup, keys in lookups if fits_broadcast(lookup)
    ]
    large_lookups = [
        (lookup, keys) for lookup, keys in lookups if not fits_broadcast(lookup)
    ]
    if not large_lookups:
        return join_lookups(rows, small_lookups)

    if len(large_lookups) > 1:
        # A row that enters one join goes through all later ones, so join the most selective lookup first.
        large_lookups.sort(
            key=lambda entry: mark_possible_matches(rows, *entry, "_joins")
            .filter("_joins")
            .count()
        )
    num_partitions = sort_partitions(rows, rows.count())
    buckets = [_bucket(rows, keys) for _, keys in large_lookups]
    joined, unmatched = [], rows
    for (lookup, keys), bucket, hot_buckets in zip(
        large_lookups, buckets, _find_hot_buckets(rows, buckets, num_partitions)
    ):
        marked = mark_possible_matches(unmatched, lookup, keys, "_joins")
        candidates, unmatched = [
            marked.filter(F.col("_joins") == may_match).drop("_joins")
            for may_match in (True, False)
        ]
        sides = _salt_hot_buckets(
            union_by_name(*joined, candidates), lookup.frame, bucket, hot_buckets
        )
        salted_rows, replicated_lookup = [
            side.repartition(num_partitions, *keys, "_salt") for side in sides
        ]
        joined = [
            salted_rows.join(replicated_lookup, [*keys, "_salt"], "left").drop("_salt")
        ]
    return join_lookups(union_by_name(unmatched, *joined), small_lookups)


def mark_possible_matches(
    rows: DataFrame, lookup: Measured, keys: Sequence[str], dst: str
) -> DataFrame:
    """Add a ``dst`` flag that is true for all matching rows and some false positives, without shuffling ``rows``.

    The lookup keys are broadcast as a Bloom filter capped at the broadcast limit, beyond which false positives rise.
    """
    num_blocks = max(
        min(
            lookup.row_count // _KEYS_PER_BLOCK,
            _broadcast_limit(rows) // _BYTES_PER_BLOCK,
        ),
        1,
    )
    key_hash = _key_hash(rows, keys)
    block_id = F.shiftrightunsigned("_digest", 6 * _WORDS_PER_BLOCK) % num_blocks
    bit_masks = {
        f"_word_{word}": F.expr(
            f"shiftleft(1L, CAST(shiftright(_digest, {6 * word}) & 63 AS INT))"
        )
        for word in range(_WORDS_PER_BLOCK)
    }
    bloom_filter = (
        lookup.frame.select(key_hash.alias("_digest"))
        .groupBy(block_id.alias("_block"))
        .agg(*[F.bit_or(mask).alias(word) for word, mask in bit_masks.items()])
    )
    all_bits_set = F.least(
        *[F.col(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items()]
    )
    return (
        rows.withColumn("_digest", key_hash)
        .join(F.broadcast(bloom_filter), block_id == F.col("_block"), "left")
        .select(*rows.columns, F.coalesce(all_bits_set, F.lit(False)).alias(dst))
    )


def fits_broadcast(materialized: Measured) -> bool:
    return materialized.byte_count <= _broadcast_limit(materialized.frame)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the key columns from ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    # Cast the keys to the same types on both sides, since an int and an equal bigint hash differently.
    return F.xxhash64(*[F.col(key).try_cast(rows.schema[key].dataType) for key in keys])


def _bucket(rows: DataFrame, keys: Sequence[str]) -> Column:
    return F.pmod(_key_hash(rows, keys), F.lit(_BUCKETS))


def _salt_hot_buckets(
    rows: DataFrame, lookup: DataFrame, bucket: Column, hot_buckets: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt the rows in each hot bucket and replicate the bucket's lookup rows once per salt value."""
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(
            F.broadcast(hot_buckets), bucket == F.col("_bucket"), "left"
        )
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    # Salting by partition ID spreads even exact duplicates and, unlike a random salt, is stable across task retries.
    salted_rows = with_salt(rows, F.spark_partition_id() % num_salts)
    replicated_lookup = with_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows, replicated_lookup


def _find_hot_buckets(
    rows: DataFrame, buckets: Sequence[Column], num_partitions: int
) -> list[DataFrame]:
    """For each bucket expression, return buckets larger than half an average shuffle partition, with salt counts."""
    # Cap the split count so an average bucket stays well below the threshold for any number of partitions.
    num_splits = min(2 * num_partitions, _BUCKETS // 2)
    bucketed = rows.select(F.posexplode(F.array(*buckets)).alias("way", "_bucket"))
    counts = materialize(bucketed.groupBy("way", "_bucket").count())
    rows_per_salt = max(
        (counts.agg(F.sum("count")).first()[0] or 0) / len(buckets) / num_splits, 1
    )
    hot_buckets = counts.withColumn(
        "_salts", F.ceil(F.col("count") / rows_per_salt).cast("int")
    ).filter(F.col("_salts") > 1)
    return [
        hot_buckets.filter(F.col("way") == index).select("_bucket", "_salts")
        for index in range(len(buckets))
    ]
