"""Compute an outlier-resistant mean and standard deviation per expense type by sigma clipping.

Sigma clipping repeatedly drops amounts more than three standard deviations from the mean until it
converges. That often takes twenty iterations, too many to run a Spark job for each.

The retained amounts always form a contiguous range, so Spark aggregates each type's amounts into a
bounded number of adjacent bins, and a task clips on those aggregates while every cutoff falls between
two bins. When a cutoff falls inside a bin, the task estimates the remaining cutoffs, and the next pass
uses finer bins around these focus points. Two to four passes give the exact result, using integer
arithmetic.
"""

import math
import sys
from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spendlens.operators.periods import require_present
from spendlens.plans.lookups import join_lookup
from spendlens.plans.shapes import union_by_name
from spendlens.schemas import MONEY
from spendlens.sources.scratch import materialize, materialize_with_stats

CLIP_STDDEVS = 3

# Bin width grows as 1/_RESOLUTION of the distance from a focus point. This gives under 9,100 bins per
# focus point over the full MONEY range, and so under 600,000 per expense type.
_RESOLUTION = 128
_MAX_FOCUS_POINTS = 64

# Sums of squares are split into high and low parts to avoid decimal overflow at any row count.
_SPLIT_BASE = 10**8

_CLIP_STATE_SCHEMA = pa.schema(
    {
        "expense_type": pa.string(),
        "amount_count": pa.int64(),
        "kept_count": pa.int64(),
        "avg_amount": pa.float64(),
        "stddev_amount": pa.float64(),
        "lowest": pa.int64(),
        "highest": pa.int64(),
        "focus": pa.list_(pa.int64()),
    }
)

# Pickle the task functions below by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def clipped_amount_baseline(expenses: DataFrame) -> DataFrame:
    """Return the count, mean, standard deviation, min and max of the sigma-clipped amounts per expense type."""
    cents = (F.col("amount") * 100).cast("long").alias("cents")
    amount_counts = materialize(
        require_present(expenses, ["amount"]).groupBy("expense_type", cents).count()
    )
    retained = amount_counts.withColumns(
        {
            "focus": F.array(F.lit(0).cast("long")),
            "amount_count": F.lit(None).cast("long"),
        }
    )
    converged = []
    while True:
        state = materialize_with_stats(
            _bin_amounts(retained)
            .groupBy("expense_type")
            .applyInArrow(_sigma_clip, from_arrow_schema(_CLIP_STATE_SCHEMA))
        )
        converged.append(state.frame.filter(F.size("focus") == 0))
        unconverged = state.narrowed(lambda df: df.filter(F.size("focus") > 0))
        if unconverged.frame.isEmpty():
            break
        retained = join_lookup(
            amount_counts, unconverged, ["expense_type"], "inner"
        ).filter("cents BETWEEN lowest AND highest")
    return union_by_name(*converged).select(
        "expense_type",
        "amount_count",
        "kept_count",
        "avg_amount",
        "stddev_amount",
        (F.col("lowest").cast("decimal(15,0)") / 100).cast(MONEY).alias("min_kept"),
        (F.col("highest").cast("decimal(15,0)") / 100).cast(MONEY).alias("max_kept"),
    )


def _bin_amounts(amount_counts: DataFrame) -> DataFrame:
    """Aggregate amounts into adjacent bins that are one cent wide at each focus point and widen with distance."""
    cents = F.col("cents")
    nearest_focus = F.aggregate(
        "focus",
        F.col("focus")[0],
        lambda nearest, point: F.when(
            F.abs(cents - point) < F.abs(cents - nearest), point
        ).otherwise(nearest),
    )
    distance = cents - F.col("nearest_focus")
    bin_index = F.signum(distance) * F.ceil(F.log1p(F.abs(distance)) * _RESOLUTION)
    weighted_cents = cents.cast("decimal(15,0)") * F.col("count")
    return (
        amount_counts.withColumn("nearest_focus", nearest_focus)
        .groupBy(
            "expense_type", "amount_count", "nearest_focus", bin_index.alias("cell")
        )
        .agg(
            F.min(cents).alias("lowest"),
            F.max(cents).alias("highest"),
            F.sum("count").alias("count"),
            F.sum(weighted_cents).alias("sum"),
            F.sum(weighted_cents * F.expr(f"cents div {_SPLIT_BASE}")).alias(
                "squares_high"
            ),
            F.sum(weighted_cents * (cents % _SPLIT_BASE)).alias("squares_low"),
        )
    )


class _Moments(NamedTuple):
    """The count, sum and sum of squares of amounts in cents."""

    size: int
    total: int
    square_sum: int

    def cuts(self) -> tuple[int, int]:
        """Return the min and max integer cents within ``CLIP_STDDEVS`` sample standard deviations of the mean."""
        scaled_margin = math.isqrt(
            CLIP_STDDEVS**2 * self.size * self._scatter() // (self.size - 1)
        )
        return (
            -((scaled_margin - self.total) // self.size),
            (self.total + scaled_margin) // self.size,
        )

    def mean(self) -> float:
        return self.total / (self.size * 100)

    def deviation(self) -> float | None:
        return (
            math.sqrt(self._scatter() / (self.size * (self.size - 1) * 100**2))
            if self.size > 1
            else None
        )

    def _scatter(self) -> int:
        return self.size * self.square_sum - self.total**2


class _SortedBins:
    """One expense type's bins in ascending order. Contiguous bins are addressed by a ``range`` of indices."""

    def __init__(self, table: pa.Table):
        bins = table.sort_by("lowest").to_pydict()
        self.lowest = bins["lowest"]
        self.highest = bins["highest"]
        self._middle = [
            (low + high) // 2 for low, high in zip(self.lowest, self.highest)
        ]
        square_sums = [
            int(high) * _SPLIT_BASE + int(low)
            for high, low in zip(bins["squares_high"], bins["squares_low"])
        ]
        self._running = [
            [0, *accumulate(map(int, column))]
            for column in (bins["count"], bins["sum"], square_sums)
        ]

    def moments(self, bin_range: range) -> _Moments:
        return _Moments(
            *[
                prefix_sums[bin_range.stop] - prefix_sums[bin_range.start]
                for prefix_sums in self._running
            ]
        )

    def is_split_after(self, cents: int) -> bool:
        """Return whether a single bin contains amounts both at or below ``cents`` and above it."""
        index = bisect_right(self.highest, cents)
        return index < len(self.lowest) and self.lowest[index] <= cents

    def within(self, bin_range: range, low: int, high: int) -> range:
        """Return the subrange of ``bin_range`` whose bin midpoints lie between ``low`` and ``high``, inclusive."""
        midpoints = self._middle
        start = bin_range.start
        stop = bin_range.stop
        return range(
            bisect_left(midpoints, low, start, stop),
            bisect_right(midpoints, high, start, stop),
        )


def _sigma_clip(table: pa.Table) -> pa.Table:
    """Clip one expense type's bins and return a ``_CLIP_STATE_SCHEMA`` row. An empty ``focus`` means converged."""
    bins = _SortedBins(table)
    full_range = range(table.num_rows)
    retained_range, focus_points = _sigma_clip_bins(bins, full_range)
    moments = bins.moments(retained_range)
    state = {
        "expense_type": table["expense_type"][0].as_py(),
        "amount_count": table["amount_count"][0].as_py()
        or bins.moments(full_range).size,
        "kept_count": moments.size,
        "avg_amount": moments.mean(),
        "stddev_amount": moments.deviation(),
        "lowest": bins.lowest[retained_range[0]],
        "highest": bins.highest[retained_range[-1]],
        "focus": sorted(focus_points),
    }
    return pa.Table.from_pylist([state], _CLIP_STATE_SCHEMA)


def _sigma_clip_bins(bins: _SortedBins, bin_range: range) -> tuple[range, list[int]]:
    """Return the bin range retained after the last exact iteration and the estimated cutoffs of later iterations."""
    exact_range, estimated_cutoffs = bin_range, []
    while (
        len(estimated_cutoffs) < _MAX_FOCUS_POINTS and bins.moments(bin_range).size > 1
    ):
        low, high = bins.moments(bin_range).cuts()
        cutoffs = [
            cutoff
            for cutoff in (low - 1, high)
            if bins.lowest[bin_range[0]] <= cutoff < bins.highest[bin_range[-1]]
        ]
        if estimated_cutoffs or any(map(bins.is_split_after, cutoffs)):
            estimated_cutoffs += cutoffs
        clipped_range = bins.within(bin_range, low, high)
        if clipped_range == bin_range:
            break
        bin_range = clipped_range
        if not estimated_cutoffs:
            exact_range = bin_range
    return exact_range, estimated_cutoffs
