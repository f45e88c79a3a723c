"""Suggest missing cost centers based on similar expenses in the same area."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.functions.labels import UNKNOWN_COST_CENTER, is_blank
from spendlens.operators.periods import require_present
from spendlens.plans.lookups import join_lookup
from spendlens.sources.scratch import materialize

_AREA_TYPE_KEY = ["area_id", "expense_type"]
_SUGGESTION_BASES = ("area_and_type", "area", "catalog")


def suggest_cost_centers(raw: DataFrame, areas: DataFrame) -> DataFrame:
    """Return each row that is missing a cost center, with a suggested value and its ``basis``.

    The suggestion is the most frequent cost center for the row's area and expense type, falling back to
    the most frequent for its area, then to the area's main cost center in the catalog.
    """
    is_missing = is_blank(F.col("cost_center"))
    counts = materialize(
        raw.groupBy(
            *_AREA_TYPE_KEY,
            F.when(~is_missing, F.col("cost_center")).alias("cost_center")
        ).count()
    )
    catalog_defaults = (
        areas.filter(~is_blank(F.col("main_cost_center")))
        .groupBy("area_id")
        .agg(F.min("main_cost_center").alias("catalog"))
    )
    basis = F.coalesce(
        *[F.when(F.isnotnull(name), name) for name in _SUGGESTION_BASES], F.lit("none")
    )
    suggestions = (
        counts.filter(F.isnull("cost_center"))
        .join(
            _most_frequent_cost_center(counts, _AREA_TYPE_KEY, "area_and_type"),
            _AREA_TYPE_KEY,
            "left",
        )
        .join(
            _most_frequent_cost_center(counts, ["area_id"], "area"), "area_id", "left"
        )
        .join(catalog_defaults, "area_id", "left")
        .select(
            *_AREA_TYPE_KEY,
            F.coalesce(*_SUGGESTION_BASES, F.lit(UNKNOWN_COST_CENTER)).alias(
                "suggested_cost_center"
            ),
            basis.alias("basis")
        )
    )
    return join_lookup(
        raw.filter(is_missing).select("expense_id", *_AREA_TYPE_KEY),
        suggestions,
        _AREA_TYPE_KEY,
    )


def _most_frequent_cost_center(
    counts: DataFrame, keys: Sequence[str], dst: str
) -> DataFrame:
    return (
        require_present(counts, ["cost_center"])
        .groupBy(*keys, "cost_center")
        .agg(F.sum("count").alias("votes"))
        .groupBy(*keys)
        .agg(
            F.min_by("cost_center", F.struct(-F.col("votes"), "cost_center")).alias(dst)
        )
    )
