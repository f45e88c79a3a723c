"""Exact quantiles of monetary amounts in two scans, neither of which shuffles the input rows.

``percentile`` collects all of a group's values in one buffer. Here the first scan builds a histogram
of narrow bins ("bands") to locate the band containing each target rank. The second scan filters to
those bands and counts the occurrences of each amount.

The band is the floor of the signed square root of the amount in cents. Window sizes therefore depend on
magnitude, not row count: amounts up to a million need 10,000 bands of at most 20,000 values each.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.plans.lookups import join_lookup


def band_counts(
    df: DataFrame, keys: Sequence[str], col: str, **measures: Column
) -> DataFrame:
    """Compute the ``band_rows`` count and any ``measures`` per group and ``band``. Null amounts have a null band."""
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    return df.groupBy(*keys, _band(col).alias("band")).agg(
        F.count("*").alias("band_rows"), *aggregates
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    quantiles: Mapping[str, Decimal],
    bands: DataFrame | None = None,
) -> DataFrame:
    """Compute linearly interpolated quantiles, one column each, for every group with a non-null amount.

    Pass the precomputed ``band_counts`` of the same rows as ``bands`` to skip the first scan.
    """
    # Each quantile lies between two zero-based ranks.
    positions = {name: F.col("last_rank") * F.lit(p) for name, p in quantiles.items()}
    ranks = {
        f"{name}_{side}": round_fn(position).cast("long")
        for name, position in positions.items()
        for side, round_fn in (("below", F.floor), ("above", F.ceil))
    }
    target_bands = _find_bands_for_ranks(
        band_counts(df, keys, col) if bands is None else bands, keys, ranks
    )

    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys, "band").orderBy("value")
    )
    value_counts = (
        join_lookup(
            df.select(*keys, _band(col).alias("band"), col),
            target_bands,
            [*keys, "band"],
            "inner",
        )
        .groupBy(*target_bands.columns, F.col(col).alias("value"))
        .count()
        .withColumn(
            "first_rank", F.col("band_start") + cumulative_count - F.col("count")
        )
    )
    rank_values = [
        F.max(
            F.when(_contains_rank("first_rank", "count", rank), F.col("value"))
        ).alias(rank)
        for rank in ranks
    ]
    interpolated = [
        _interpolate_quantile(name, position) for name, position in positions.items()
    ]
    return (
        value_counts.groupBy(*keys, "last_rank")
        .agg(*rank_values)
        .select(*keys, *interpolated)
    )


def _band(col: str) -> Column:
    cents = F.col(col).cast("double") * 100
    return F.floor(F.signum(cents) * F.sqrt(F.abs(cents)))


def _find_bands_for_ranks(
    bands: DataFrame, keys: Sequence[str], ranks: Mapping[str, Column]
) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    return (
        bands.filter(F.isnotnull("band"))
        .select(
            *keys,
            "band",
            "band_rows",
            (
                F.sum("band_rows").over(group_window.orderBy("band"))
                - F.col("band_rows")
            ).alias("band_start"),
            (F.sum("band_rows").over(group_window) - 1).alias("last_rank"),
        )
        .withColumns(dict(ranks))
        .filter(
            F.greatest(
                *[_contains_rank("band_start", "band_rows", rank) for rank in ranks]
            )
        )
    )


def _contains_rank(start_col: str, size_col: str, rank_col: str) -> Column:
    return F.col(rank_col).between(
        F.col(start_col), F.col(start_col) + F.col(size_col) - 1
    )


def _interpolate_quantile(name: str, position: Column) -> Column:
    lower = F.col(f"{name}_below")
    upper = F.col(f"{name}_above")
    return (lower + (upper - lower) * (position % 1)).alias(name)
